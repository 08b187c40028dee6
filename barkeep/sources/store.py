"""Where jobs keep their tables: append-only staging and logs, versioned core snapshots.

Layout under one root folder (any Hadoop-compatible file system)::

    price_staging/<write>/       append-only; each staging write is its own sub-folder
    price_core/version=N/        core snapshots; the newest one with _SUCCESS is the base
    price_core_months/           months written since, as trade_month=M/version=V/
    price_core_commits/<write>/  which months a version replaced; a version counts once this is written
    source_priority/version=N/   configuration snapshots, same rule
    batch_runs/<write>/          append-only ingestion log, one row per state change
    merge_runs/<write>/          append-only merge log, one row per state change
    landing_batches/<write>/     which batch staged (or rejected) which landing
    quarantine/<write>/          landed rows of rejected landings
    withdrawn_batches/<write>/   batches whose rows no longer count as staged
    bar_metrics/trade_month=M/version=V/   stored per-bar metrics (see barkeep.plans.metric_store)

Parquet has no transactions. A new core is written to a new ``version=N``
folder and becomes current only when Spark's job commit writes ``_SUCCESS``,
so a failed write leaves the previous version readable. A merge that changes a
few months writes only those, as a version on top of the last snapshot. Appends write a new
sub-folder named by the caller; a write whose folder already holds
``_SUCCESS`` is known to be done, which makes replays idempotent. One writer
per store is assumed.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barkeep.schemas import BATCH_RUNS, CORE, MERGE_RUNS, SOURCE_PRIORITY, STAGING, VENDOR_BARS
from barkeep.sources.tables import TableFolder, read_table, table_path

LEDGER = T.StructType([
    T.StructField("landing_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("write", T.StringType()),
    T.StructField("part", T.IntegerType()),
])
"""Landing ledger; ``part`` is NULL where a landing was taken whole. A row counts only once the write it names (staging or quarantine) is committed."""

QUARANTINE = T.StructType([*VENDOR_BARS.fields, T.StructField("batch_id", T.LongType())])

LINKS = T.StructType([
    T.StructField("table", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("path", T.StringType()),
])
"""Existing table files a store reads in place, as if they were its own first write or version."""

SUPERSEDED = T.StructType([
    T.StructField("table", T.StringType()),
    T.StructField("write", T.StringType()),
    T.StructField("by", T.StringType()),
])
"""Writes whose rows were compacted into write ``by``; they count as gone once ``by`` is committed."""

COMMITS = T.StructType([
    T.StructField("version", T.IntegerType()),
    T.StructField("month", T.DateType()),
])
"""Months that a version of a snapshot table replaced, by their first day."""

WITHDRAWN = T.StructType([T.StructField("batch_id", T.LongType())])

MARKS = T.StructType([
    T.StructField("write", T.StringType()),
    T.StructField("max_batch_id", T.LongType()),
    T.StructField("max_row_id", T.LongType()),
    T.StructField("max_ingested_at", T.TimestampNTZType()),
])
"""Per staging write, the largest ids and stamp it may hold (recorded before the write)."""


def month_of(column: str) -> Column:
    """The first day of a date's month."""
    return F.trunc(column, "month")


class FileSystem:
    """Listing and existence checks through the session's Hadoop file system."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def glob(self, pattern: str) -> list[str]:
        """Paths matching a glob ``pattern``, from one listing call."""
        fs, p = self._path(pattern)
        found = fs.globStatus(p)
        return [] if found is None else [s.getPath().toString() for s in found]

    def _path(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self._conf), p

    def exists(self, path: str) -> bool:
        fs, p = self._path(path)
        return bool(fs.exists(p))

    def committed(self, path: str) -> bool:
        """True when ``path`` holds a completed Spark write (its ``_SUCCESS`` marker)."""
        return self.exists(f"{path.rstrip('/')}/_SUCCESS")

    def committed_children(self, path: str) -> list[str]:
        """Names of the sub-folders of ``path`` holding ``_SUCCESS``, from one glob listing."""
        return [m.rstrip("/").split("/")[-2] for m in self.glob(f"{path.rstrip('/')}/*/_SUCCESS")]

    def children(self, path: str) -> list[str]:
        fs, p = self._path(path)
        if not fs.exists(p):
            return []
        return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]



class PriceStore:
    """The tables of one deployment under ``root``; see the module docstring for the layout."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = FileSystem(spark)
        self._linked: dict[str, list[tuple[str, str]]] | None = None
        self._gone: dict[str, list[tuple[str, str]]] | None = None

    # -- paths ---------------------------------------------------------------
    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    # -- creation ------------------------------------------------------------
    STORED = ("price_staging", "price_core", "source_priority", "batch_runs", "merge_runs")

    @classmethod
    def create_from_tables(
        cls, spark: SparkSession, root: str, tables_dir: str, tables: tuple[str, ...] = STORED, copy: bool = False,
    ) -> "PriceStore":
        """A new store over a folder of ``<name>.parquet`` tables.

        By default the tables are linked in place: the store reads them as its
        first write (or version) and never writes to them, so adopting a large
        existing staging table costs one scan for its high marks, not a copy.
        With ``copy`` the tables are copied into the store instead.
        """
        store = cls(spark, root)
        linked = {} if copy else store.link_many({name: table_path(tables_dir, name) for name in tables})
        for name in tables:
            df = read_table(spark, tables_dir, name)
            write = linked.get(name, "import")
            if copy and name in ("price_core", "source_priority"):
                store.write_version(name, df)
                continue
            if name == "price_staging":
                top = df.agg(F.max("batch_id"), F.max("row_id"), F.max("ingested_at")).first()
                if top[0] is not None:
                    store.record_marks(write, top[0], top[1], top[2])
            if copy:
                store.append(name, df.coalesce(1) if name.endswith("_runs") else df, write)
        return store

    def link(self, table: str, path: str) -> str:
        """Read existing files at ``path`` as part of ``table`` without copying them; returns the link name."""
        return self.link_many({table: path})[table]

    def link_many(self, paths: dict[str, str]) -> dict[str, str]:
        """Link several tables with one write; returns table -> link name."""
        names = {table: f"linked-{uuid.uuid4().hex[:12]}" for table in paths}
        rows = self.spark.createDataFrame([(t, names[t], p) for t, p in paths.items()], LINKS)
        self.append("links", rows.coalesce(1), f"links-{uuid.uuid4().hex[:12]}")
        self._linked = None
        return names

    def _links(self, table: str) -> list[tuple[str, str]]:
        if table == "links":
            return []
        if self._linked is None:
            rows = self.read_appended("links", LINKS).collect()
            self._linked = {}
            for r in sorted(rows, key=lambda r: r["name"]):
                self._linked.setdefault(r["table"], []).append((r["name"], r["path"]))
        return self._linked.get(table, [])

    # -- append-only tables --------------------------------------------------
    def _sources(self, table: str) -> list[tuple[str, str]]:
        """(name, path) of every readable part of an append-only table: links, then committed writes.

        Writes compacted into a committed write are left out, so their rows are read once.
        """
        committed = sorted(self.fs.committed_children(self.path(table)))
        if table not in ("links", "superseded"):
            done = set(committed)
            gone = {
                r["write"] for r in self._superseded(table) if r["by"] in done
            }
            committed = [n for n in committed if n not in gone]
        own = [(n, f"{self.path(table)}/{n}") for n in committed]
        return self._links(table) + own

    def _superseded(self, table: str) -> list[dict]:
        """Superseded writes of ``table`` as {write, by}; read once per store object."""
        if self._gone is None:
            self._gone = {}
            if self.fs.exists(self.path("superseded")):
                for r in self.read_appended("superseded", SUPERSEDED).collect():
                    self._gone.setdefault(r["table"], []).append((r["write"], r["by"]))
        return [{"write": w, "by": b} for w, b in self._gone.get(table, [])]

    def compact(self, table: str, schema: T.StructType, min_writes: int = 2) -> str | None:
        """Rewrite the rows of all own committed writes of ``table`` as one write; returns its name.

        Nothing is deleted: the old writes are recorded as superseded first,
        and readers switch to the compacted write when it commits. Linked
        tables are left as they are. Compacting staging makes the next merge
        rank all staging once, since its kept summary names the old writes.
        """
        if table in ("links", "superseded"):
            raise ValueError(f"{table} records the store's own layout and is not compacted")
        own = [n for n in self._committed_writes(table) if not n.startswith("linked-")]
        if len(own) < min_writes:
            return None
        name = f"compact-{uuid.uuid4().hex[:12]}"
        rows = self.spark.read.schema(schema).parquet(*[f"{self.path(table)}/{n}" for n in own])
        if table == "price_staging":
            top = rows.agg(F.max("batch_id"), F.max("row_id"), F.max("ingested_at")).first()
            if top[0] is not None:
                self.record_marks(name, top[0], top[1], top[2])
        marks = self.spark.createDataFrame([(table, n, name) for n in own], SUPERSEDED)
        self.append("superseded", marks.coalesce(1), f"{name}-superseded")
        self._gone = None
        return self.append(table, rows, name)

    def _committed_writes(self, table: str) -> list[str]:
        return [name for name, _ in self._sources(table)]

    def is_written(self, table: str, write: str) -> bool:
        """True when a write named ``write`` (or a retry of it) was committed to ``table``, compacted or not."""
        names = self.fs.committed_children(self.path(table))
        return any(n == write or n.startswith(f"{write}-retry-") for n in names)

    def append(self, table: str, df: DataFrame, write: str | None = None) -> str:
        """Write ``df`` as a new sub-folder of ``table``; a committed write is never repeated.

        A folder left by an interrupted attempt is not touched: the retry goes
        to a fresh folder and readers skip folders without ``_SUCCESS``.
        """
        write = write or uuid.uuid4().hex
        if self.is_written(table, write):
            return write
        target = f"{self.path(table)}/{write}"
        if self.fs.exists(target):
            write = f"{write}-retry-{uuid.uuid4().hex[:8]}"
            target = f"{self.path(table)}/{write}"
        df.write.mode("errorifexists").parquet(target)
        return write

    def read_appended(self, table: str, schema: T.StructType) -> DataFrame:
        """Every committed write of an append-only table."""
        paths = [path for _, path in self._sources(table)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def staging(self) -> DataFrame:
        """Every staged row but those of withdrawn batches."""
        return self._without_withdrawn(self.all_staged())

    def all_staged(self) -> DataFrame:
        """Every row ever staged, withdrawn ones included."""
        return self.read_appended("price_staging", STAGING)

    def staging_writes(self, writes: list[str], withdrawn: bool = False) -> DataFrame:
        """Staging rows of the given committed writes only; those of ``withdrawn`` batches too if asked for."""
        paths = dict(self._sources("price_staging"))
        if not writes:
            return self.spark.createDataFrame([], STAGING)
        rows = self.spark.read.schema(STAGING).parquet(*[paths[w] for w in writes])
        return rows if withdrawn else self._without_withdrawn(rows)

    def withdrawals(self) -> list[str]:
        """Names of the withdrawals made so far."""
        return self.fs.committed_children(self.path("withdrawn_batches"))

    def _without_withdrawn(self, rows: DataFrame) -> DataFrame:
        if not self.withdrawals():
            return rows
        return rows.join(self.read_appended("withdrawn_batches", WITHDRAWN), "batch_id", "left_anti").select(*rows.columns)

    def batch_runs(self) -> DataFrame:
        return self.read_appended("batch_runs", BATCH_RUNS)

    def merge_runs(self) -> DataFrame:
        return self.read_appended("merge_runs", MERGE_RUNS)

    def ledger(self) -> DataFrame:
        """Ledger rows whose staging or quarantine write was committed (compacted writes included)."""
        done = self.fs.committed_children(self.path("price_staging")) + self.fs.committed_children(self.path("quarantine"))
        committed = self.spark.createDataFrame([(w,) for w in done], "write string")
        return self.read_appended("landing_batches", LEDGER).join(committed, "write", "left_semi")

    def committed_writes(self, table: str) -> list[str]:
        return self._committed_writes(table)

    def quarantine(self) -> DataFrame:
        return self.read_appended("quarantine", QUARANTINE)

    # -- versioned snapshots -------------------------------------------------
    def versions(self, table: str) -> list[int]:
        """Committed whole versions of a snapshot table, oldest first."""
        names = self.fs.committed_children(self.path(table))
        return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith("version="))

    def _month_versions(self, table: str) -> list[tuple[int, dt.date]]:
        """Committed (version, month) pairs: a few for each merge since the last whole version."""
        if not self.fs.exists(self.path(f"{table}_commits")):
            return []
        whole = max(self.versions(table), default=0)
        commits = self.read_appended(f"{table}_commits", COMMITS).where(F.col("version") > whole)
        return sorted((r["version"], r["month"]) for r in commits.collect())

    def current_version(self, table: str) -> int:
        """The newest version, whole or of some months; 0 for a linked table or none."""
        return max([*self.versions(table), *(v for v, _ in self._month_versions(table))], default=0)

    def changed_months(self, table: str, since: int) -> list[dt.date] | None:
        """Months written after version ``since``; None if the whole table was."""
        if max(self.versions(table), default=0) > since:
            return None
        return sorted({month for version, month in self._month_versions(table) if version > since})

    def next_version(self, table: str) -> int:
        """A number above every version, committed or not."""
        used = self.fs.glob(f"{self.path(table)}/version=*") + self.fs.glob(f"{self.path(table)}_months/*/version=*")
        return max((int(p.rstrip("/").rsplit("=", 1)[1]) for p in used), default=0) + 1

    def write_version(self, table: str, df: DataFrame) -> int:
        """Write ``df`` as the next version of ``table``; it becomes current once committed."""
        version = self.next_version(table)
        df.write.mode("errorifexists").parquet(f"{self.path(table)}/version={version:09d}")
        return version

    def write_months(self, table: str, df: DataFrame, months: list[dt.date]) -> int:
        """Replace ``months`` of ``table`` by the rows of ``df``, all dated in them, as its next version.

        Rows stay in their partitions, so ``df`` is computed once, and should be spread by its key.
        """
        version = self.next_version(table)
        self.write_versions(table, df.withColumn("version", F.lit(version)), [(version, m) for m in months])
        return version

    def write_versions(self, table: str, df: DataFrame, months: list[tuple[int, dt.date]]) -> None:
        """Write several versions at once: ``df`` names each row's in ``version``, ``months`` has the (version, month) pairs replaced.

        The versions count from :meth:`next_version` on and are committed together.
        """
        (
            df.withColumn("month", month_of("trade_date"))
            .sortWithinPartitions("month", "version", "symbol", "trade_date")
            .write.mode("append").partitionBy("month", "version").parquet(f"{self.path(table)}_months")
        )
        commit = self.spark.createDataFrame(months, COMMITS)
        self.append(f"{table}_commits", commit.coalesce(1), f"version-{max(v for v, _ in months):09d}")

    def read_version(self, table: str, schema: T.StructType, version: int | None = None, months: list[dt.date] | None = None) -> DataFrame:
        """A committed version, by default the newest, or only some ``months`` of it. A linked table counts as version 0."""
        upto = lambda v: version is None or v <= version
        base, linked = max(filter(upto, self.versions(table)), default=0), self._links(table)
        replaced = {month: v for v, month in self._month_versions(table) if v > base and upto(v)}
        if base or linked:
            whole = self.spark.read.schema(schema).parquet(f"{self.path(table)}/version={base:09d}" if base else linked[-1][1])
        else:
            whole = self.spark.createDataFrame([], schema)
        if months is not None:
            kept = [m for m in months if m not in replaced]
            whole = whole.where(month_of("trade_date").isin(kept) if kept else F.lit(False))
        if not replaced:
            return whole
        folder = f"{self.path(table)}_months"
        paths = [f"{folder}/month={m}/version={v}" for m, v in sorted(replaced.items()) if months is None or m in months]
        paths = [p for p in paths if self.fs.exists(p)]  # a month may have lost all its rows
        if paths and months is not None and not kept:  # the whole version has nothing to add, so it isn't scanned
            return self.spark.read.schema(schema).parquet(*paths)
        if months is None:
            whole = whole.where(~F.coalesce(month_of("trade_date").isin(list(replaced)), F.lit(False)))
        return whole.unionByName(self.spark.read.schema(schema).parquet(*paths)) if paths else whole

    def core(self, version: int | None = None, months: list[dt.date] | None = None) -> DataFrame:
        return self.read_version("price_core", CORE, version, months)

    def core_version(self) -> int:
        """The version that :meth:`core` reads by default; 0 for a linked table or none."""
        return self.current_version("price_core")

    def config(self, version: int | None = None) -> DataFrame:
        return self.read_version("source_priority", SOURCE_PRIORITY, version)

    # -- ids and stamps ------------------------------------------------------
    def record_marks(self, write: str, max_batch_id: int, max_row_id: int, max_ingested_at: dt.datetime) -> None:
        """Record the high marks of a staging write before making it, so later batches skip the scan.

        A mark written for a write that then fails only over-estimates, which
        keeps new ids and stamps above everything staged.
        """
        df = self.spark.createDataFrame([(write, max_batch_id, max_row_id, max_ingested_at)], MARKS)
        self.append("staging_marks", df.coalesce(1), f"{write}-marks")

    def staging_high_marks(self) -> tuple[int, int, dt.datetime | None]:
        """Largest batch_id (staging and batch log), largest row_id and latest stamp in staging.

        Writes with a recorded mark are not read; only the others (such as an
        import) are scanned.
        """
        writes = self._committed_writes("price_staging")
        committed = self.spark.createDataFrame([(w,) for w in writes], "write string")
        marks = committed.join(self.read_appended("staging_marks", MARKS), "write", "left")
        top = marks.agg(
            F.max("max_batch_id"), F.max("max_row_id"), F.max("max_ingested_at"),
            F.collect_list(F.when(F.col("max_row_id").isNull(), F.col("write"))).alias("unmarked"),
        ).first()
        parts, unmarked = [top], top["unmarked"]
        if unmarked:
            scanned = self.staging_writes(unmarked, withdrawn=True)
            parts.append(scanned.agg(F.max("batch_id"), F.max("row_id"), F.max("ingested_at")).first())
        b = self.batch_runs().agg(F.max("batch_id")).first()[0] or 0
        batch = max([b] + [p[0] for p in parts if p[0] is not None])
        row = max([0] + [p[1] for p in parts if p[1] is not None])
        stamps = [p[2] for p in parts if p[2] is not None]
        return batch, row, max(stamps) if stamps else None

    def next_run_id(self) -> int:
        return (self.merge_runs().agg(F.max("run_id")).first()[0] or 0) + 1


class StoreTables:
    """The current tables of a store, by the names they have in a folder of tables; landed files aren't part of it."""

    def __init__(self, store: PriceStore):
        self.price_staging = store.staging()
        self.price_core = store.core()
        self.source_priority = store.config()
        self.batch_runs = store.batch_runs()
        self.merge_runs = store.merge_runs()


def open_tables(spark: SparkSession, root: str) -> TableFolder | StoreTables:
    """The tables under ``root``, which is a store or a folder of ``<table>.parquet`` files."""
    store = PriceStore(spark, root)
    if any(store.fs.exists(store.path(name)) for name in ("links", "price_core", "price_staging")):
        return StoreTables(store)
    return TableFolder(spark, root)
