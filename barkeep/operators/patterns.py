"""Find stretches of days on which a symbol's price follows a pattern.

Every bar has a letter for how its price moved, and a pattern is a regular
expression over these letters. It is compiled once into a state machine. A pass
over a symbol's letters from the last to the first then knows, for every state,
where the longest match ends, so the search takes time in proportion to the
number of days whatever the pattern.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barkeep.functions.columns import ratio_minus_one
from barkeep.operators.metrics import previous_close

LETTERS = "UDFN"
"""Up, down, flat, and not known."""

FALL_AND_RECOVERY = "D{3,}U{2,}"
MAX_STATES = 10_000

# An expression is a letter or one of: ("any", parts) for alternatives, ("then", first, rest)
# for a sequence, ("times", part, least, most) for repeats.
NOTHING, EMPTY = ("any", frozenset()), ("empty",)


def _any(*parts):
    flat = frozenset().union(*(p[1] if p[0] == "any" else {p} for p in parts))
    return next(iter(flat)) if len(flat) == 1 else ("any", flat)


def _then(first, rest):
    if NOTHING in (first, rest):
        return NOTHING
    if first == EMPTY:
        return rest
    if first[0] == "then":
        return _then(first[1], _then(first[2], rest))
    return first if rest == EMPTY else ("then", first, rest)


def _times(part, least, most):
    return EMPTY if most == 0 or part == EMPTY else part if least == most == 1 else ("times", part, least, most)


def parse(pattern: str):
    """The expression that ``pattern`` stands for: letters, ``( ) | * + ?`` and ``{m}``, ``{m,}`` or ``{m,n}``."""
    tokens = re.findall(r"\{\d+(?:,\d*)?\}|.", pattern, re.DOTALL)[::-1]

    def alternatives():
        parts = [sequence()]
        while tokens and tokens[-1] == "|":
            tokens.pop()
            parts.append(sequence())
        return _any(*parts)

    def sequence():
        parts = []
        while tokens and tokens[-1] not in "|)":
            parts.append(repeated())
        whole = EMPTY
        for part in reversed(parts):
            whole = _then(part, whole)
        return whole

    def repeated():
        token = tokens.pop()
        if token == "(":
            part = alternatives()
            if not tokens or tokens.pop() != ")":
                raise ValueError(f"unclosed ( in pattern {pattern!r}")
        elif token in LETTERS:
            part = token
        else:
            raise ValueError(f"unexpected {token!r} in pattern {pattern!r}")
        while tokens and tokens[-1][0] in "*+?{":
            bounds = {"*": "0,", "+": "1,", "?": "0,1"}.get(tokens[-1], tokens[-1].strip("{}"))
            least, comma, most = bounds.partition(",")
            least, most = int(least or -1), int(most) if most else None if comma else int(least or -1)
            if least < 0 or most is not None and most < least:
                raise ValueError(f"wrong repeat {tokens[-1]!r} in pattern {pattern!r}")
            tokens.pop()
            part = _times(part, least, most)
        return part

    found = alternatives()
    if tokens:
        raise ValueError(f"unexpected ) in pattern {pattern!r}")
    return found


def _takes_nothing(e) -> bool:
    """Whether the empty sequence matches."""
    if e[0] == "any":
        return any(map(_takes_nothing, e[1]))
    if e[0] == "then":
        return _takes_nothing(e[1]) and _takes_nothing(e[2])
    return e == EMPTY or e[0] == "times" and (e[2] == 0 or _takes_nothing(e[1]))


def _after(e, letter: str):
    """What must follow once ``letter`` was read."""
    if e[0] == "any":
        return _any(*(_after(part, letter) for part in e[1]))
    if e[0] == "then":
        goes_on = _then(_after(e[1], letter), e[2])
        return _any(goes_on, _after(e[2], letter)) if _takes_nothing(e[1]) else goes_on
    if e[0] == "times":
        _, part, least, most = e
        return _then(_after(part, letter), _times(part, max(least - 1, 0), None if most is None else most - 1))
    return EMPTY if e == letter else NOTHING


def compile_pattern(pattern: str) -> tuple[np.ndarray, np.ndarray]:
    """The next state for every letter and state, and which states end a match; state 0 is the start."""
    states, moves = {parse(pattern): 0}, []
    for state in (waiting := list(states)):
        following = [_after(state, letter) for letter in LETTERS]
        for e in following:
            if e not in states:
                states[e] = len(states)
                waiting.append(e)
        moves.append([states[e] for e in following])
        if len(states) > MAX_STATES:
            raise ValueError(f"pattern {pattern!r} needs more than {MAX_STATES} states")
    return np.array(moves).T, np.array([_takes_nothing(e) for e in waiting])


def find_matches(letters: str, moves: np.ndarray, final: np.ndarray) -> list[dict]:
    """``first`` and ``last`` place of the matches: the earliest start counts, then the longest; none overlap."""
    n = len(letters)
    ends, longest = np.where(final, n, -1), []
    for place in range(n - 1, -1, -1):
        ends = ends[moves[LETTERS.index(letters[place])]]
        longest.append(int(ends[0]))
        ends = np.where(final & (ends < 0), place, ends)
    found, place = [], 0
    while place < n:
        end = longest[n - 1 - place]
        if end > place:
            found.append({"first": place, "last": end - 1})
        place = max(end, place + 1)
    return found


def price_patterns(core: DataFrame, pattern: str = FALL_AND_RECOVERY) -> DataFrame:
    """Every match of ``pattern`` in a symbol's price moves, with its dates, length and price change.

    A bar's letter is U, D or F where ``adj_close`` is above, below or equal to
    that of the row before, and N where either is missing. The change is from the
    row before the match to its last, NULL if either price is missing or the
    former isn't above 0. A symbol's series has one entry a trading day.
    """
    moves, final = compile_pattern(pattern)

    def search(letters: pa.Array) -> pa.Array:
        return pa.array([find_matches(s, moves, final) for s in letters.to_pylist()], pa.list_(pa.struct({"first": pa.int32(), "last": pa.int32()})))

    price, before = F.col("adj_close"), F.col("before")
    letter = F.when(price > before, "U").when(price < before, "D").when(price == before, "F").otherwise("N")
    bars = core.select("symbol", "trade_date", "adj_close", previous_close().alias("before")).withColumn("letter", letter)
    series = bars.groupBy("symbol").agg(F.sort_array(F.collect_list(F.struct("trade_date", "letter", "adj_close", "before"))).alias("bars"))
    matches = F.arrow_udf(search, "array<struct<first:int,last:int>>")(F.array_join("bars.letter", ""))
    found = series.withColumn("matches", matches).select("symbol", "bars", F.inline("matches"))
    start, end = F.get("bars", F.col("first")), F.get("bars", F.col("last"))
    return found.select(
        "symbol", start["trade_date"].alias("start_date"), end["trade_date"].alias("end_date"), (F.col("last") - F.col("first") + 1).cast("long").alias("n_rows"),
        F.when(start["before"] > 0, ratio_minus_one(end["adj_close"], start["before"])).alias("price_change"),
    )
