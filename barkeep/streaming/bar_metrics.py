"""Per-bar metrics of a stream of core bars.

No metric looks further back than 49 rows, so the state of a symbol is its last
49 bars, however long the stream runs. A stateful step puts them in front of the
symbol's new bars. The metrics then come from the same expressions as in a full
computation, over these rows alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from barkeep.operators import metrics
from barkeep.plans.metric_store import LOOKBACK_ROWS, MEASURED
from barkeep.schemas import CORE
from barkeep.sources.store import PriceStore
from barkeep.streaming.jobs import _file_stream, _run

TABLE, LATE = "streamed_bar_metrics", "late_bars"
BARS = T.StructType([CORE[c] for c in ("symbol", "trade_date", *MEASURED)])
ORDERED = T.StructType([*BARS.fields, T.StructField("arrival", T.StringType())])
PRICE = pa.decimal128(18, 6)
KEPT = pa.schema([("trade_date", pa.date32()), *[(c, pa.int64() if c == "volume" else PRICE) for c in MEASURED]])


def _packed(bars: pd.DataFrame) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, KEPT) as writer:
        writer.write_table(pa.Table.from_pandas(bars[KEPT.names], KEPT, preserve_index=False))
    return sink.getvalue().to_pybytes()


def with_earlier_bars(bars: DataFrame) -> DataFrame:
    """Each micro-batch's bars with the last 49 before them; ``arrival`` is ``new``, ``earlier`` or ``late``.

    A bar is late if its symbol already had one of the same day or a later one
    in an earlier micro-batch. Late bars don't enter the state.
    """

    def extend(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(parts)).sort_values("trade_date", kind="stable").assign(arrival="new")
        if state.exists:
            earlier = pa.ipc.open_stream(state.get[0]).read_all().to_pandas().assign(arrival="earlier")
            rows.loc[rows["trade_date"] <= earlier["trade_date"].iloc[-1], "arrival"] = "late"
            rows = pd.concat([earlier, rows])
        state.update((_packed(rows[rows["arrival"] != "late"].tail(LOOKBACK_ROWS)),))
        yield rows.assign(symbol=key[0])[ORDERED.names]

    return bars.select(*BARS.names).groupBy("symbol").applyInPandasWithState(
        extend, ORDERED, "bars binary", "append", GroupStateTimeout.NoTimeout
    )


def stream_bar_metrics(
    store: PriceStore, bars_folder: str, checkpoint: str, pattern: str | None = None, max_files: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Write the metrics of core bars as they arrive, each bar once, also after a restart.

    If every symbol's bars arrive in date order, over any number of files and
    runs, the table equals :func:`barkeep.operators.metrics.bar_metrics_wide`
    over all of them. A late or corrected bar would change the metrics of up to
    49 bars that are already written, so it is set aside in :func:`late_bars`;
    compute the metrics from its day on anew from core. By default all files
    that are there are taken in; a ``trigger`` such as
    ``{"processingTime": "1 minute"}`` keeps the stream running.
    """
    stream = hashlib.sha256(checkpoint.encode()).hexdigest()[:12]

    def write(batch: DataFrame, epoch: int) -> None:
        name = f"{stream}-{epoch:09d}"
        if store.is_written(TABLE, name):
            return
        rows = batch.checkpoint()
        if not store.is_written(LATE, name):
            store.append(LATE, rows.where("arrival = 'late'").drop("arrival"), name)
        measured = metrics.bar_metrics_wide(rows.where("arrival <> 'late'"), "arrival")
        store.append(TABLE, measured.where("arrival = 'new'").drop("arrival"), name)

    bars = with_earlier_bars(_file_stream(store.spark, bars_folder, CORE, pattern, max_files))
    return _run(bars.writeStream.outputMode("append").foreachBatch(write).option("checkpointLocation", checkpoint), trigger)


def read_streamed_metrics(store: PriceStore) -> DataFrame:
    """The metrics of all bars that streams took in."""
    schema = metrics.bar_metrics_wide(store.spark.createDataFrame([], CORE)).schema
    return store.read_appended(TABLE, schema)


def late_bars(store: PriceStore) -> DataFrame:
    """Bars that came after a later one of their symbol, or again."""
    return store.read_appended(LATE, BARS)
