"""Column expressions used across operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none calls Python per row.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barkeep.schemas import PRICE

WHITESPACE = " \t"
"""Characters trimmed from the ends of tickers and symbols: space and tab."""


def wall_clock(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal holding ``value``'s wall-clock time.

    Built from text, so neither the session time zone nor the Python
    process's zone can shift it (a plain ``lit(datetime)`` is zone-aware).
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio_minus_one(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator / denominator - 1`` computed in double precision."""
    return col(numerator).cast("double") / col(denominator).cast("double") - F.lit(1.0)


def exact_decimal(value: float | str | Decimal) -> Column:
    """A decimal literal holding ``value`` exactly (0.3 stays 0.3, not a binary fraction)."""
    return F.lit(Decimal(str(value)))


def truncate_decimal(c: str | Column, scale: int = 6) -> Column:
    """Truncate a decimal toward zero to ``scale`` places."""
    c = col(c)
    return F.when(c >= 0, F.floor(c, scale)).otherwise(F.ceil(c, scale))


def price_from_double(c: str | Column) -> Column:
    """A vendor double as ``decimal(18,6)``: rounded half away from zero.

    NaN, infinity, NULL or a value too large for the type give NULL, which
    the staging rules then reject, instead of failing the whole job.
    """
    c = col(c)
    bad = c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))
    return F.when(~bad, c.try_cast(PRICE))


def trim_blanks(c: str | Column) -> Column:
    """Remove leading and trailing spaces and tabs, keeping case."""
    return F.btrim(col(c), F.lit(WHITESPACE))


def epoch_millis(c: str | Column) -> Column:
    """Whole milliseconds (floor) since 1970-01-01 of a ``timestamp_ntz``, independent of any time zone."""
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), col(c))
    return (micros - F.pmod(micros, F.lit(1000))).cast("long") / F.lit(1000)


def millis_between(start: str | Column, end: str | Column) -> Column:
    """Millisecond boundaries crossed from ``start`` to ``end``; NULL when either is NULL."""
    return (epoch_millis(end) - epoch_millis(start)).cast("long")


def same(left: Column, right: Column) -> Column:
    """NULL-safe equality: two NULLs are equal."""
    return left.eqNullSafe(right)


def all_same(pairs) -> Column:
    """True when every (left, right) pair is NULL-safe equal."""
    out = F.lit(True)
    for left, right in pairs:
        out = out & same(left, right)
    return out


def flag(condition: Column) -> Column:
    """1 when ``condition`` is true, else 0 (a NULL condition gives 0)."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def broken_rules(*rules: tuple[str | Column, Column]) -> Column:
    """Array of the names of the rules whose condition holds; an empty array when none does."""
    names = [F.when(cond, name if isinstance(name, Column) else F.lit(name)) for name, cond in rules]
    return F.array_compact(F.array(*names))


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Broadcast ``df`` only after checking that it holds at most ``max_rows`` rows.

    The check is one cheap count of a small table. Above the bound the frame is
    returned unchanged and Spark plans an ordinary shuffle join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
