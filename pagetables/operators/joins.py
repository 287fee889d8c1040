"""Joins between listings, stored postings and fetched pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetables.operators.keys import anti_join, join_on_key, key_side
from pagetables.operators.number_filter import rows_maybe_listed
from pagetables.schemas import KEY, ORDER
from pagetables.session import new_run_dir, written


def left_join_indicator(
    left: DataFrame, right: DataFrame, key: list[str] = KEY, name: str = "exists"
) -> DataFrame:
    """Left join on ``key`` labelling each output row ``both`` or ``left_only``.

    A left row matching n right rows appears n times, as a left join does.
    """
    right_keys = key_side(right, key, [F.lit(True).alias("_hit")])
    joined = join_on_key(left, right_keys, key, "left")
    label = F.when(F.col("_hit"), F.lit("both")).otherwise(F.lit("left_only"))
    return joined.select(*left.columns, label.alias(name))


def pending_listings(listings: DataFrame, stored: DataFrame, key: list[str] = KEY) -> DataFrame:
    """Listings whose key matches no stored posting: the collection work list.

    Only the key columns of ``stored`` are read, so the HTML column of a raw
    store never reaches this join.
    """
    return anti_join(listings, stored.select(*key), key)


def first_pending(
    listings: DataFrame, stored: DataFrame, key: list[str] = KEY, order: list[str] = ORDER
) -> DataFrame:
    """The first row in ``order`` of each key that matches no stored posting.

    Equals :func:`pending_listings` of the deduplicated listings.  Listings and
    stored keys are aggregated together, so each is shuffled once, and a key with
    many rows shrinks before that.
    """
    rest = [c for c in listings.columns if c not in key and c not in order]
    rows = listings.select(*key, F.struct(*order, *rest).alias("_row"))
    found = rows.unionByName(stored.select(*key), allowMissingColumns=True).groupBy(*key).agg(
        F.min("_row").alias("_first"), F.max(F.col("_row").isNull()).alias("_stored")
    )
    return found.where(~F.col("_stored")).select(*key, "_first.*").select(*listings.columns)


def pick_page_per_url(pages: DataFrame) -> DataFrame:
    """One usable page per address: the lowest ``page_id`` among fetches with
    HTML, its fetch time, and the number of fetches of the address.

    All three are fixed-width aggregates, so Spark hash-aggregates them with
    partial aggregation and no sort.
    """
    usable_id = F.when(F.col("html").isNotNull(), F.col("page_id"))
    return (
        pages.groupBy("url")
        .agg(
            F.min(usable_id).alias("page_id"),
            F.min_by("fetched_at", usable_id).alias("fetched_at"),
            F.count("*").alias("fetches"),
        )
        .where(F.col("page_id").isNotNull())
    )


def attach_page_html(
    listings: DataFrame,
    pages: DataFrame,
    link: str = "link",
    page_id_name: str = "detail_page_id",
    html_name: str = "posting_html",
    time_name: str | None = None,
) -> DataFrame:
    """Inner join of listings to the first usable page at their exact link.

    Listings without such a page drop out (they stay pending).  Pages are chosen
    by their narrow columns, and the HTML is joined by ``page_id``, which must be
    unique.  The choice is written first.  So Spark knows its size and broadcasts a
    small one; for a large one, a filter keeps the HTML of other pages out of the shuffle.
    """
    first = pick_page_per_url(pages).select(F.col("url").alias("_url"), F.col("page_id").alias("_chosen"))
    folder = new_run_dir(listings.sparkSession, "chosen-pages")
    chosen = written(listings.join(first, F.col(link) == F.col("_url")).drop("_url"), folder)
    fetched = rows_maybe_listed(pages, "page_id", chosen, "_chosen").select(
        F.col("page_id").alias("_page_id"), F.col("html").alias("_html"), F.col("fetched_at").alias("_fetched_at")
    )
    extra = [F.col("_page_id").alias(page_id_name), F.col("_html").alias(html_name)]
    if time_name:
        extra.append(F.col("_fetched_at").alias(time_name))
    return chosen.join(fetched, F.col("_chosen") == F.col("_page_id")).select(*listings.columns, *extra)
