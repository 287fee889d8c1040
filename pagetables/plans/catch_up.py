"""The whole job run month after month, each run picking up everything new.

A ledger holds one small file per finished run: its month and the input files it saw.
A run reads the rows dated within its month.  If files have come since the last finished
run, it reads all rows up to the end of its month, so rows that land late are not skipped;
merging rows that the history has already changes nothing.  When every month has had its
run, new files cause one more run of the last month.

Each run writes to folders with its own number.  One that was stopped has no ledger file,
so it is repeated; the captures that it had fixed are used again.

    cards/, rejects/      cards and rejected pages, postings and cards of each run
    history/v=N           the merged listing history
    captures/, store/     captures of each run, as fixed and as stored
    parsed/, bullets/     parsed postings and bullet lists; run 0 is the store as it was
    ledger/N              finished runs
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetables import session
from pagetables.functions.dates import utc_month
from pagetables.operators import extract, merge
from pagetables.plans import stages
from pagetables.schemas import LISTING, LISTING_COLUMNS, PARSED_POSTINGS, struct
from pagetables.sinks import publish
from pagetables.sources import snapshots
from pagetables.sources.raw_store import RawStore
from pagetables.sources.tables import read_table, table_path

# When the rows of each input arrived.
ARRIVALS = {"listing_batches": "loaded_at", "search_pages": "captured_at", "page_visits": "visited_at"}

PARSED_RUNS = struct(
    "capture_id BIGINT, link STRING, job_title STRING, company_name STRING, location STRING, "
    "listing_date STRING, raw_text STRING, run INT"
)


@dataclass
class CatchUp:
    """A series of runs over the tables of ``tables_root``, kept under ``out_root``."""

    spark: SparkSession
    tables_root: str
    out_root: str

    def folder(self, name: str, run: int) -> str:
        return f"{self.out_root}/{name}/run-{run:04d}"

    def finished(self) -> list[dict]:
        """The ledger, in order of runs."""
        names = sorted(n for n in session.list_files(self.spark, f"{self.out_root}/ledger") if n.isdigit())
        return [json.loads(session.read_text(self.spark, f"{self.out_root}/ledger/{n}")) for n in names]

    def months(self) -> list[str]:
        """Calendar months (UTC) in which anything arrived."""
        found = None
        for name, at in ARRIVALS.items():
            each = read_table(self.spark, self.tables_root, name).select(utc_month(at).alias("month"))
            found = each if found is None else found.union(each)
        return sorted(r.month for r in found.distinct().collect())

    def input_files(self) -> list[str]:
        return [f"{name} {f}" for name in ARRIVALS for f in session.file_stamps(self.spark, table_path(self.tables_root, name))]

    def run_all(self) -> DataFrame:
        """Do every run that is due, and return the parsed postings with the run that captured them."""
        ledger, files = self.finished(), self.input_files()
        due = [m for m in self.months() if not ledger or m > ledger[-1]["month"]]
        if not due and ledger and files != ledger[-1]["files"]:
            due = [ledger[-1]["month"]]
        if not ledger:
            self.parse(RawStore(base=[table_path(self.tables_root, "raw_postings")]).read(self.spark), 0)
        for run, month in enumerate(due, start=len(ledger) + 1):
            self.run(run, month, only_month=bool(ledger) and ledger[-1]["files"] == files)
            entry = {"month": month, "files": files}
            session.write_text(self.spark, f"{self.out_root}/ledger/{run:08d}", json.dumps(entry))
            ledger.append(entry)
        return self.read("parsed", len(ledger), PARSED_RUNS)

    def read(self, name: str, runs: int, schema) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*[self.folder(name, run) for run in range(runs + 1)])

    def arrived(self, name: str, month: str, only_month: bool) -> DataFrame:
        """Rows up to the end of a month, or of that month only."""
        start, end = stages.month_range(month)
        at = F.col(ARRIVALS[name])
        rows = read_table(self.spark, self.tables_root, name)
        return rows.where((at >= start) & (at < end)) if only_month else rows.where(at < end)

    def run(self, run: int, month: str, only_month: bool) -> None:
        """List, collect and parse what a run sees, and publish the results."""
        history = self.merge(run, month, only_month)
        store = RawStore(append_dir=f"{self.out_root}/store", base=[table_path(self.tables_root, "raw_postings")])
        captures = self.folder("captures", run)
        if not session.exists(self.spark, f"{captures}/_SUCCESS"):
            visits = self.arrived("page_visits", month, only_month=False)
            pages = visits.select(F.col("visit_id").alias("page_id"), "url", F.col("visited_at").alias("fetched_at"), "html")
            _, found = stages.captures_for(history, store.read(self.spark), pages)
            found.write.mode("overwrite").parquet(captures)
        found = self.spark.read.schema(stages.CAPTURES).parquet(captures)
        store.put(found, f"run-{run:04d}")
        self.parse(found, run)

        parts = [self.folder("store", r) for r in range(1, run + 1)]
        publish.publish_folders(self.spark, [*store.base, *parts], stages.PUBLISHED_POSTINGS)
        for name, published in (("parsed", stages.PUBLISHED_PARSED), ("bullets", stages.PUBLISHED_BULLETS)):
            publish.publish_folders(self.spark, [self.folder(name, r) for r in range(run + 1)], published)

    def merge(self, run: int, month: str, only_month: bool) -> DataFrame:
        """The history with the rows and cards that a run sees, published as a new version."""
        pages = self.arrived("search_pages", month, only_month)
        pages_read = self.folder("cards", run)
        extract.extract_cards(pages).write.mode("overwrite").parquet(pages_read)
        extracted = self.spark.read.parquet(pages_read)
        extract.rejected_cards(extracted).write.mode("overwrite").parquet(self.folder("rejects/cards", run))
        landed = self.arrived("listing_batches", month, only_month).select(*LISTING_COLUMNS)
        rows = landed.unionByName(extract.good_cards(extracted).select(*LISTING_COLUMNS))
        root = f"{self.out_root}/history"
        version = snapshots.write_version(merge.merge_listings(snapshots.read_latest(self.spark, root, LISTING), rows), root)
        publish.publish_folders(self.spark, [snapshots.version_path(root, version)], stages.PUBLISHED_LISTINGS)
        return snapshots.read_version(self.spark, root, version, LISTING)

    def parse(self, postings: DataFrame, run: int) -> None:
        """Parse postings once, into their texts, bullet lists and rejects."""
        work = self.folder("work/parsed", run)
        stages.parse_rows(postings).write.mode("overwrite").parquet(work)
        parsed = self.spark.read.parquet(work)
        texts = stages.postings_table(parsed).select(*PARSED_POSTINGS.fieldNames(), F.lit(run).alias("run"))
        texts.write.mode("overwrite").parquet(self.folder("parsed", run))
        stages.bullets_table(parsed).write.mode("overwrite").parquet(self.folder("bullets", run))
        rejects = parsed.where("error is not null").select("capture_id", "error")
        rejects.write.mode("overwrite").parquet(self.folder("rejects/descriptions", run))


def catch_up_runs(spark: SparkSession, root: str) -> DataFrame:
    """Parsed postings after a run for every month, with the run that captured each."""
    return CatchUp(spark, root, session.new_run_dir(spark, "catch-up")).run_all()
