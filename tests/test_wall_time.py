"""Listing dates keep their wall time whatever the session's time zone."""

from pagetables.functions.dates import format_listing_date


def test_skipped_hour_is_kept(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Helsinki")
    try:
        dates = spark.createDataFrame([("2024-03-31T03:30:00.5",), ("2024-03-31",), ("x",), (None,)], "d string")
        found = [r[0] for r in dates.select(format_listing_date("d")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert found == ["2024-03-31 03:30:00", "2024-03-31 00:00:00", None, None]
