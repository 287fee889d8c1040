"""Hot keys: one key or one group of exact copies holding a large share of rows.

The rows are made up for the test.  Results are checked against plain-Python
versions, and the plans against the shapes that keep a hot group from landing
whole in one task.
"""

import random
from collections import Counter

from pyspark.sql import functions as F

from table_helpers import rows_of
from pagetables.operators import dedup, joins, numbering
from pagetables.operators.arrow import spread
from pagetables.schemas import LISTING

KEY = ["job_title", "company_name", "location", "listing_date"]
HOT = ("Data Engineer", "Acme", "Remote", "2024-01-02")


def _rows(n=3000, hot_share=0.4, copies_share=0.3, seed=5):
    """Listing rows where ``HOT`` holds ``hot_share`` of the rows under many
    links and batches, one exact row is repeated ``copies_share`` of the time,
    and the rest spread over a few hundred keys, some with nulls or blanks."""
    rnd = random.Random(seed)
    rows = []
    for i in range(int(n * hot_share)):
        rows.append((rnd.randint(1, 9), rnd.randint(1, 50), rnd.randint(0, 24), f"https://x/{i}", *HOT))
    copy = (3, 7, 1, "https://x/copy", "Analyst", "Beta", None, "2024-02-03")
    rows += [copy] * int(n * copies_share)
    while len(rows) < n:
        k = rnd.randint(0, 300)
        title = None if k % 37 == 0 else ("" if k % 41 == 0 else f"title {k}")
        rows.append((rnd.randint(1, 9), rnd.randint(1, 50), rnd.randint(0, 24),
                     f"https://y/{rnd.randint(0, 50)}", title, f"co {k % 11}", "Berlin", "2024-03-01"))
    return rows


def _first_per_key(rows):
    best = {}
    for r in rows:
        k = tuple(r[4:])
        order = (r[0], r[1], r[2], r[3])
        if k not in best or order < (best[k][0], best[k][1], best[k][2], best[k][3]):
            best[k] = r
    return best


def test_keep_first_hot_key(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, LISTING).repartition(8)
    kept = dedup.keep_first(df, KEY)
    assert rows_of(kept) == rows_of(spark.createDataFrame(list(_first_per_key(rows).values()), LISTING))
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "partial_min" in plan


def test_dropped_rows_with_hot_copies(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, LISTING).repartition(8)
    dropped = dedup.dropped_by_keep_first(df, KEY)
    want = Counter(rows) - Counter(_first_per_key(rows).values())
    got = Counter(tuple(r) for r in dropped.collect())
    assert got == want
    assert sum(got.values()) == len(rows) - len(_first_per_key(rows))


def test_numbering_spreads_tied_copies(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, LISTING).repartition(8)
    order = [F.col(c).asc_nulls_last() for c in ("link", "job_title", "company_name", "location",
                                                    "listing_date", "batch_id", "page_id", "pos")]
    numbered = numbering.number_rows(df, order, name="rank", partitions=8)
    got = numbered.collect()
    assert sorted(r["rank"] for r in got) == list(range(1, len(rows) + 1))

    def key(r):
        return tuple((r[c] is None, r[c] if r[c] is not None else 0) for c in
                     ("link", "job_title", "company_name", "location", "listing_date",
                      "batch_id", "page_id", "pos"))

    by_rank = sorted(got, key=lambda r: r["rank"])
    assert all(key(a) <= key(b) for a, b in zip(by_rank, by_rank[1:]))
    assert Counter(tuple(r[c] for c in LISTING.fieldNames()) for r in got) == Counter(rows)
    sizes = numbered.groupBy(F.spark_partition_id()).count().collect()
    assert max(s["count"] for s in sizes) < 0.25 * len(rows)


def test_pending_with_hot_key_on_both_sides(spark):
    rows = _rows()
    listings = spark.createDataFrame(rows, LISTING).repartition(8)
    stored_keys = [HOT] * 500 + [(None, "co 0", "Berlin", "2024-03-01")] + [
        (f"title {k}", f"co {k % 11}", "Berlin", "2024-03-01") for k in range(0, 300, 3)
    ]
    stored = spark.createDataFrame(stored_keys, "job_title string, company_name string, "
                                                "location string, listing_date string")
    pending = joins.pending_listings(listings, stored, KEY)
    known = set(stored_keys)
    want = [r for r in rows if tuple(r[4:]) not in known]
    assert rows_of(pending) == rows_of(spark.createDataFrame(want, LISTING))


def test_dropped_copies_are_written_by_several_tasks(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, LISTING).repartition(8)
    dropped = dedup.dropped_by_keep_first(df, KEY, copies_per_task=50)
    got = dropped.withColumn("_part", F.spark_partition_id()).collect()
    want = Counter(rows) - Counter(_first_per_key(rows).values())
    assert Counter(tuple(r)[:-1] for r in got) == want
    copy_parts = Counter(r["_part"] for r in got if r["link"] == "https://x/copy")
    assert len(copy_parts) > 1
    assert max(copy_parts.values()) < 0.15 * len(rows)


def test_dropped_rows_by_row_identity(spark):
    rows = _rows()
    df = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], f"{LISTING.simpleString()[7:-1]}, _id bigint")
    dropped = dedup.dropped_by_keep_first(df, KEY, row_id=["_id"])
    assert dropped.columns == LISTING.fieldNames()
    want = Counter(rows) - Counter(_first_per_key(rows).values())
    assert Counter(tuple(r) for r in dropped.collect()) == want
    plan = dropped._jdf.queryExecution().executedPlan().toString()
    assert "ReplicateRows" not in plan and "Generate" not in plan


def test_pages_of_one_split_are_dealt_over_all_cores(spark):
    """Also when there are other, empty splits, and when all pages lack an id."""
    pages = spark.range(0, 80, 1, 4).where("id < 20").select(
        F.lit(None).cast("long").alias("page_id"), F.col("id").cast("string").alias("html")
    )
    assert pages.select(F.spark_partition_id()).distinct().count() == 1
    dealt = spread(pages)
    assert dealt.select(F.spark_partition_id()).distinct().count() == spark.sparkContext.defaultParallelism
    assert sorted(int(r.html) for r in dealt.collect()) == list(range(20))
