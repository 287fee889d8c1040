"""Spark jobs that turn captured job-listing pages into clean, deduplicated tables.

Layers:

* :mod:`pagetables.functions` - column expressions and the per-page HTML and
  per-file CSV helpers that run inside Arrow batches;
* :mod:`pagetables.operators` - ``DataFrame -> DataFrame`` operators
  (deduplication, null-safe joins, numbering, merging, extraction);
* :mod:`pagetables.sources` and :mod:`pagetables.sinks` - reading and writing
  tables, run stores, versioned snapshots and published outputs;
* :mod:`pagetables.plans` - the jobs, each a function of a session and a dataset
  root returning a DataFrame;
* :mod:`pagetables.streaming` - the same merges and extractions as incremental
  Structured Streaming jobs.
"""

__version__ = "0.1.0"
