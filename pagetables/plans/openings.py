"""Jobs that follow openings: who they are, how long they last and what they say."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagetables.functions.text import cut_address
from pagetables.operators.components import connected_components
from pagetables.operators.extract import extract_descriptions
from pagetables.operators.keys import null_safe_on
from pagetables.operators.merge import normalize_blank_keys
from pagetables.operators.similar_sets import similar_groups
from pagetables.schemas import KEY
from pagetables.session import new_run_dir, written
from pagetables.sources.tables import read_table

# An opening that is not seen for longer than this has vanished.
UNSEEN_HOURS = 168
# Texts are compared by their sequences of so many words.
PHRASE = 5


# identity ----------------------------------------------------------------

def opening_groups(sightings: DataFrame, key: list[str] = KEY) -> DataFrame:
    """Per distinct ``link``: the smallest link of its opening, and how many links that has.

    Links are one opening when they share a listing key, null equal to null, or when a
    chain of such links connects them.  Each key ties its links to one of them, so a key
    with many links gives as many ties, not all pairs.
    """
    folder = new_run_dir(sightings.sparkSession, "openings")
    seen = written(sightings.select("link", *key).distinct(), f"{folder}/seen")
    shared = seen.groupBy(*key).agg(F.min("link").alias("a"), F.max("link").alias("_last")).where("a <> _last")
    shared = shared.select("a", *[F.col(k).alias(f"_r_{k}") for k in key])
    ties = seen.join(shared, null_safe_on(seen, shared, key)).select("a", F.col("link").alias("b"))
    found = connected_components(ties).select(F.col("node").alias("link"), F.col("component").alias("opening"))
    named = seen.select("link").distinct().join(found, "link", "left").select("link", F.coalesce("opening", "link").alias("opening"))
    named = written(named, f"{folder}/named")
    return named.join(named.groupBy("opening").agg(F.count("*").alias("links")), "opening").select("link", "opening", "links")


def unify_openings(spark: SparkSession, root: str) -> DataFrame:
    """One identity for each opening, from the links and keys of listings and stored postings."""
    rows = [read_table(spark, root, name).select(cut_address("link").alias("link"), *KEY) for name in ("listing_batches", "raw_postings")]
    return opening_groups(normalize_blank_keys(rows[0].union(rows[1])))


# lifetimes ---------------------------------------------------------------

OPENING_LIFETIMES_SQL = f"""
WITH seen AS (
  SELECT regexp_extract(link, '^[^?#]*') AS link, captured_at, batch_id FROM listing_batches),
marked AS (
  SELECT *, coalesce(captured_at - lag(captured_at) OVER w > INTERVAL {UNSEEN_HOURS} HOUR, true) AS starts
  FROM seen WINDOW w AS (PARTITION BY link ORDER BY captured_at)),
spells AS (
  SELECT *, sum(starts::int) OVER (PARTITION BY link ORDER BY captured_at) AS spell FROM marked)
SELECT link, spell::int AS spell, min(captured_at) AS first_seen, max(captured_at) AS last_seen,
       count(DISTINCT batch_id) AS runs,
       max(captured_at) >= (SELECT max(captured_at) FROM seen) - INTERVAL {UNSEEN_HOURS} HOUR AS still_open
FROM spells GROUP BY link, spell"""


def spells_of(sightings: DataFrame) -> DataFrame:
    """Periods during which each ``link`` stayed listed, numbered in time order.

    A sighting more than a week after the last one starts a new spell.  Repeated rows
    are dropped before the shuffle, so an opening is sorted by its distinct sightings.
    """
    week = F.expr(f"INTERVAL {UNSEEN_HOURS} HOURS")
    newest = sightings.select(F.max("captured_at")).scalar()
    in_time = Window.partitionBy("link").orderBy("captured_at")
    starts = F.coalesce(F.col("captured_at") - week > F.lag("captured_at").over(in_time), F.lit(True))
    seen = sightings.select("link", "captured_at", "batch_id").distinct().withColumn("_starts", starts.cast("int"))
    return seen.withColumn("spell", F.sum("_starts").over(in_time).cast("int")).groupBy("link", "spell").agg(
        F.min("captured_at").alias("first_seen"), F.max("captured_at").alias("last_seen"),
        F.count_distinct("batch_id").alias("runs"), (F.max("captured_at") >= newest - week).alias("still_open"),
    )


def opening_lifetimes(spark: SparkSession, root: str) -> DataFrame:
    """When each opening was listed, vanished and came back."""
    rows = read_table(spark, root, "listing_batches")
    return spells_of(rows.withColumn("link", cut_address("link")))


# texts -------------------------------------------------------------------

def text_versions(texts: DataFrame) -> DataFrame:
    """Periods during which the ``raw_text`` of each ``url`` stayed the same.

    ``texts`` has ``url``, ``visited_at``, ``visit_id`` and ``raw_text``.  A text that comes back after
    another one is a new version.
    """
    in_time = Window.partitionBy("url").orderBy("visited_at", "visit_id")
    differs = ~F.col("raw_text").eqNullSafe(F.lag("raw_text").over(in_time))
    marked = texts.withColumn("_starts", differs.cast("int")).withColumn("version", F.sum("_starts").over(in_time).cast("int"))
    versions = marked.groupBy("url", "version").agg(
        F.min("visited_at").alias("valid_from"), F.count("*").alias("visits"), F.first("raw_text").alias("raw_text")
    )
    until = F.lead("valid_from").over(Window.partitionBy("url").orderBy("version"))
    return versions.select("url", "version", "valid_from", until.alias("valid_to"), "visits", "raw_text")


def posting_change_history(spark: SparkSession, root: str) -> DataFrame:
    """How the description of each visited posting changed; visits without one interrupt nothing."""
    visits = read_table(spark, root, "page_visits").withColumn("visited_at", F.unix_micros("visited_at"))
    parsed = extract_descriptions(visits, keep=("visit_id", "url", "visited_at"), html="html")
    return text_versions(parsed.where("error is null").withColumn("visited_at", F.timestamp_micros("visited_at")))


def phrases(text: str, size: int = PHRASE) -> Column:
    """The distinct sequences of so many words, as hashes; empty for a shorter text.

    The text is split once, into a variable, and each sequence reads only its own words, so
    the work grows with the length of the text.
    """
    def of_words(words: Column) -> Column:
        starts = F.when(F.size(words) >= size, F.sequence(F.lit(0), F.size(words) - size)).otherwise(F.array().cast("array<int>"))
        return F.array_distinct(F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(size)])))

    words = F.regexp_extract_all(F.lower(text), F.lit(r"([\p{L}\p{Nd}]+)"), 1)
    return F.transform(F.array(words), of_words)[0]


def same_text_groups(texts: DataFrame, similar: float = 0.8) -> DataFrame:
    """Groups of two or more values of ``link`` whose ``raw_text`` is nearly the same.

    Texts match when they share at least that part of the phrases that either has.  An
    address with several texts connects those that match any of them.
    """
    folder = new_run_dir(texts.sparkSession, "same-text")
    # Texts with the same phrases are one set, whatever else differs.
    held = texts.select("link", F.array_sort(phrases("raw_text")).alias("elements"))
    name = F.sha2(F.array_join(F.col("elements").cast("array<string>"), ","), 256)
    # The filter comes after the write, as before it would compute the phrases once more.
    held = written(held.withColumn("set_id", name), f"{folder}/phrases").where(F.size("elements") > 0)
    of_text = held.select("link", "set_id").distinct()
    groups = similar_groups(held.groupBy("set_id").agg(F.first("elements").alias("elements")), similar)
    # Addresses and texts are nodes of one graph.  The mark before a name sorts addresses first.
    address, text = (lambda c: F.concat(F.lit("a"), c)), (lambda c: F.concat(F.lit("t"), c))
    links = of_text.select(address("link").alias("a"), text("set_id").alias("b")).union(
        groups.select(text("node"), text("component"))
    )
    found = connected_components(links).where(F.col("node").startswith("a")).select(
        F.substring("node", 2, 1 << 30).alias("link"), F.substring("component", 2, 1 << 30).alias("group_link")
    )
    found = written(found, f"{folder}/groups")
    sizes = found.groupBy("group_link").agg(F.count("*").alias("links")).where("links > 1")
    return found.join(sizes, "group_link").select("link", "group_link", "links")


def same_text_openings(spark: SparkSession, root: str) -> DataFrame:
    """Openings that share an advertisement, from stored postings and repeated visits."""
    stored = read_table(spark, root, "raw_postings").select("link", F.col("posting_html").alias("html"))
    visited = read_table(spark, root, "page_visits").select(F.col("url").alias("link"), "html")
    parsed = extract_descriptions(stored.union(visited), keep=("link",), html="html")
    return same_text_groups(parsed.where("error is null").select("link", "raw_text"))
