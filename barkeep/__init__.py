"""barkeep: daily market-price reconciliation and analytics on Apache Spark.

Price bars arrive from several providers into an append-only staging table.
barkeep keeps one preferred bar per symbol and trading day (by configured
source priority, then freshness), derives per-symbol time-series metrics,
screens and summaries from that core table, reports data-quality problems and
keeps an audit trail of every ingestion batch and merge run.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's own
functions, so the same code runs on a laptop or a cluster:

* :mod:`barkeep.operators` -- pure transformations (metrics, reconciliation,
  quality, screens, summaries, run audit).
* :mod:`barkeep.sources` -- table readers, landed vendor files and the
  snapshot store that jobs write to.
* :mod:`barkeep.functions` -- column expressions and distributed ordering
  helpers shared by the operators.
* :mod:`barkeep.plans` -- jobs that read a table folder, run operators and
  write results (merge, ingestion, metric store, configuration, views,
  log compaction).
* :mod:`barkeep.streaming` -- Structured Streaming versions of staging,
  merging and run-state maintenance.
* :mod:`barkeep.cli` -- the command line, ``python -m barkeep``.
"""

__version__ = "0.1.0"
