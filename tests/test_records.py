"""Records and tables, and first-match selection."""

from pyspark.sql import functions as F

from pagetables.operators import extract, records
from pagetables.schemas import SEARCH_PAGES


def test_records_round_trip(spark):
    df = spark.createDataFrame([(1, "a"), (2, None)], "id bigint, name string")
    packed = records.table_to_records(df, ["id", "name"])
    nested = packed.agg(F.collect_list("record").alias("records"))
    back = records.records_to_table(nested, "records")
    assert sorted(back.collect()) == sorted(df.collect())


def test_first_match_of_empty_and_full_arrays(spark):
    pages = spark.createDataFrame(
        [(1, 1, "u", None, "<h3>one</h3><h3>two</h3>"), (2, 1, "u", None, "<p>none</p>")],
        SEARCH_PAGES,
    )
    selected = extract.select_elements(pages, {"h3": "h3"})
    first = selected.select("page_id", records.first_match("h3").alias("m")).select(
        "page_id", F.array_join("m.texts", "").alias("text")
    )
    assert {r.page_id: r.text for r in first.collect()} == {1: "one", 2: None}
