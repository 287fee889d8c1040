"""Golden listing cases and merge laws for the relational operators."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pagetables.operators import dedup, joins, merge, numbering
from pagetables.schemas import LISTING, ORDER

# batch_id, page_id, pos, link, job_title, company_name, location, listing_date
GOLDEN = [
    (1, 1, 0, "u1", "Analyst", "Acme", "Helsinki", "2023-08-31"),
    (1, 1, 1, "u2", "Analyst", "Acme", "Helsinki", "2023-08-31"),
    (1, 1, 2, "u3", "Engineer", None, "Espoo", "2023-09-01"),
    (2, 2, 0, "u4", "Analyst", "Acme", "Helsinki", "2023-08-31"),
    (2, 2, 1, "u5", "Engineer", None, "Espoo", "2023-09-01"),
    (2, 2, 2, "u6", "Analyst", "Acme", "Helsinki", "2023-09-02"),
    (2, 2, 3, "u7", "analyst", "Acme", "Helsinki", "2023-08-31"),
]


def frame(spark, rows):
    return spark.createDataFrame(rows, LISTING)


def links(df):
    return sorted(r.link for r in df.select("link").collect())


def test_keep_first_and_dropped(spark):
    df = frame(spark, GOLDEN)
    assert links(dedup.keep_first(df)) == ["u1", "u3", "u6", "u7"]
    assert links(dedup.dropped_by_keep_first(df)) == ["u2", "u4", "u5"]


def test_merge_of_second_batch_into_first(spark):
    first = frame(spark, [r for r in GOLDEN if r[0] == 1])
    second = frame(spark, [r for r in GOLDEN if r[0] == 2])
    assert links(merge.merge_listings(first, second)) == ["u1", "u3", "u6", "u7"]
    assert links(merge.merge_listings(second, first)) == ["u1", "u3", "u6", "u7"]


def test_duplicate_members_and_audit(spark):
    df = frame(spark, GOLDEN)
    assert links(dedup.duplicate_members(df)) == ["u1", "u2", "u3", "u4", "u5"]
    audit = dedup.key_uniqueness(
        df, {"key": ["job_title", "company_name", "location", "listing_date"],
             "key_and_link": ["job_title", "company_name", "location", "listing_date", "link"],
             "link": ["link"]},
    )
    assert {r.candidate: r.has_duplicates for r in audit.collect()} == {
        "key": True, "key_and_link": False, "link": False,
    }


def test_pending_is_null_safe(spark):
    kept = dedup.keep_first(frame(spark, GOLDEN))
    stored = frame(spark, [GOLDEN[4]])
    assert links(joins.pending_listings(kept, stored)) == ["u1", "u6", "u7"]
    assert links(joins.pending_listings(kept, frame(spark, []))) == ["u1", "u3", "u6", "u7"]


def test_first_pending_equals_pending_of_kept(spark):
    listings = frame(spark, GOLDEN)
    for stored in ([], [GOLDEN[4]], [GOLDEN[4], GOLDEN[4], GOLDEN[6]], GOLDEN):
        stored = frame(spark, stored)
        kept = joins.pending_listings(dedup.keep_first(listings), stored)
        assert sorted(joins.first_pending(listings, stored).collect()) == sorted(kept.collect())
    assert joins.first_pending(frame(spark, []), listings).isEmpty()


def test_capture_ids_continue_after_store(spark):
    kept = dedup.keep_first(frame(spark, GOLDEN))
    pending = joins.pending_listings(kept, frame(spark, [GOLDEN[4]]))
    store = spark.createDataFrame([(1,), (2,), (10,)], "capture_id bigint")
    numbered = numbering.assign_capture_ids(pending, store, ORDER)
    assert sorted((r.link, r.capture_id) for r in numbered.collect()) == [
        ("u1", 11), ("u6", 12), ("u7", 13)
    ]
    empty = spark.createDataFrame([], "capture_id bigint")
    assert sorted(r.capture_id for r in numbering.assign_capture_ids(pending, empty, ORDER).collect()) == [1, 2, 3]


def test_next_sequence_numbers_on_empty_input(spark):
    raw = spark.createDataFrame([], "capture_id bigint")
    files = spark.createDataFrame([("data/x/.keep",)], "file_path string")
    row = numbering.next_sequence_numbers(raw, files).first()
    assert (row.next_capture_id, row.next_run_number) == (1, 1)


def test_number_rows_is_consecutive_across_partitions(spark):
    df = spark.range(0, 5000).selectExpr("id % 97 AS a", "id AS b").repartition(7)
    numbered = numbering.number_rows(df, ["a", "b"], partitions=5).collect()
    by_order = sorted(numbered, key=lambda r: (r.a, r.b))
    assert [r.row_number for r in by_order] == list(range(1, 5001))


def test_blank_keys_become_null_but_na_stays(spark):
    rows = [(1, 1, 0, "u1", "", "NA", " ", "2023-01-01")]
    out = merge.normalize_blank_keys(frame(spark, rows)).first()
    assert (out.job_title, out.company_name, out.location) == (None, "NA", " ")


# merge laws -----------------------------------------------------------

_text = st.sampled_from(["A", "a", "B", "", None, "NA"])
_row = st.tuples(
    st.integers(1, 4), st.integers(0, 2), st.integers(0, 3),
    st.sampled_from(["l1", "l2", "l3"]), _text, _text, st.sampled_from(["x", None]),
    st.sampled_from(["2023-01-01", ""]),
)


def _unique_lineage(rows):
    seen, out = set(), []
    for r in rows:
        if r[:3] not in seen:
            seen.add(r[:3])
            out.append(r)
    return out


def _as_set(df):
    return sorted(tuple(r) for r in df.collect())


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(_row, min_size=1, max_size=25))
def test_merge_laws(spark, rows):
    rows = _unique_lineage(rows)
    df = frame(spark, rows + rows[:3])  # a few exact copies
    once = merge.merge_listings(None, df)
    # replaying a batch changes nothing
    assert _as_set(merge.merge_listings(once, df)) == _as_set(once)
    # merging run by run, in any order, equals merging everything at once
    history = None
    for batch in sorted({r[0] for r in rows}, reverse=True):
        history = merge.merge_listings(history, df.where(df.batch_id == batch))
    assert _as_set(history) == _as_set(once)
    # kept plus dropped is the input
    kept = dedup.keep_first(df)
    dropped = dedup.dropped_by_keep_first(df)
    assert kept.count() + dropped.count() == df.count()
    assert _as_set(kept.unionByName(dropped)) == _as_set(df)
    # the result does not depend on partitioning
    assert _as_set(dedup.keep_first(df.repartition(3))) == _as_set(kept)
