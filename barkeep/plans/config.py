"""Validate and replace the source-priority configuration.

A new configuration is checked whole before anything is written; when any
rule is broken the load is rejected and the previous configuration stays
current. Otherwise it is written as a new snapshot version and replaces the
old one whole. A history keeps every load with the time from which it held.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barkeep.operators.quality import config_violations
from barkeep.schemas import SOURCE_PRIORITY
from barkeep.sources.store import PriceStore

HISTORY = "source_priority_history"
HISTORY_SCHEMA = T.StructType([
    *SOURCE_PRIORITY.fields, T.StructField("valid_from", T.TimestampNTZType()), T.StructField("version", T.IntegerType()),
])


class ConfigRejected(ValueError):
    """Raised when a new source configuration breaks a rule."""


def prepare_config(config: DataFrame) -> DataFrame:
    """The configuration with ``is_active`` defaulting to true."""
    return config.select("source", "priority", F.coalesce(F.col("is_active"), F.lit(True)).alias("is_active"), "description")


def load_source_config(store: PriceStore, config: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Validate ``config`` and make it the store's configuration from ``now`` on; returns the loaded rows."""
    prepared = prepare_config(config).checkpoint(eager=True)
    problems = config_violations(prepared).limit(20).collect()
    if problems:
        detail = ", ".join(f"{r['rule']}({r['value']})" for r in problems)
        raise ConfigRejected(f"source configuration rejected: {detail}")
    version = store.write_version("source_priority", prepared.coalesce(1))
    # A row without a source tells of the load, also if it has no sources at all.
    load = prepared.unionByName(store.spark.createDataFrame([(None, None, None, None)], SOURCE_PRIORITY))
    since = F.lit(now or dt.datetime.now()).cast("timestamp_ntz")
    store.append(HISTORY, load.select("*", since.alias("valid_from"), F.lit(version).alias("version")).coalesce(1))
    return store.config()


def config_history(store: PriceStore) -> DataFrame:
    """Every configuration loaded so far, as :func:`barkeep.operators.reconcile.rank_by_past_config` takes it."""
    return store.read_appended(HISTORY, HISTORY_SCHEMA)
