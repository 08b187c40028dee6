"""Find out from the sources' agreement alone how far each one's prices are off.

Truth discovery: a bar's price is estimated as the mean of what the sources
claim, weighted by how reliable they are, and a source's weight follows from how
far its claims lie from the estimates. Both are worked out in turn until the
weights settle. Claims are kept as one array a bar, written once, so a round is a
single pass without a shuffle of claims; only one error for each source comes back.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barkeep.schemas import KEY

LEAST_ERROR = 1e-9
SETTLED = 1e-6
ROUNDS = 100


def source_claims(staging: DataFrame) -> DataFrame:
    """Each source's ``claim`` for a bar: the close of its latest staged version, if that is above 0."""
    latest = F.max(F.struct("ingested_at", "batch_id", "row_id", "close"))
    claims = staging.groupBy(*KEY, "source").agg(latest.alias("latest"))
    return claims.select(*KEY, "source", F.col("latest.close").cast("double").alias("claim")).where("claim > 0")


def source_reliability(staging: DataFrame, config: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Per source: its claims on bars that another source has too, their mean relative error, and its weight.

    ``priority`` and ``is_active`` come from the configuration, NULL for a source
    that isn't in it. Source names are held on the driver, one for each feed.
    """
    spark = staging.sparkSession
    claims = source_claims(staging)
    shared = claims.groupBy(*KEY).agg(F.collect_list(F.struct("source", "claim")).alias("claims")).where(F.size("claims") > 1)
    shared = shared.select("claims").checkpoint()
    counts = {r["source"]: r["n"] for r in shared.select(F.explode("claims.source").alias("source")).groupBy("source").agg(F.count("*").alias("n")).collect()}
    sources = sorted(counts)
    numbers = F.from_json(F.lit("[" + ",".join(f'"{s.encode().hex()}"' for s in sources) + "]"), "array<string>")
    place = lambda c: F.array_position(numbers, F.lower(F.hex(F.encode(c["source"], "UTF-8")))).cast("int")
    numbered = shared.select(F.transform("claims", lambda c: F.struct(place(c).alias("at"), c["claim"].alias("claim"))).alias("claims")).checkpoint()
    weights, errors = [1.0] * len(sources), [0.0] * len(sources)
    for _ in range(rounds if sources else 0):
        # As text, the weights are data to the compiled plan, which all rounds then share.
        weight = F.split(F.lit(",".join(map(repr, weights))), ",").cast("array<double>")
        total = lambda value: F.aggregate("claims", F.lit(0.0), lambda sum_, c: sum_ + value(c))
        by_bar = numbered.select(
            "claims", (total(lambda c: F.element_at(weight, c["at"]) * c["claim"]) / total(lambda c: F.element_at(weight, c["at"]))).alias("estimate")
        )
        off = by_bar.select("estimate", F.inline("claims")).groupBy("at").agg(F.avg(F.abs(F.col("claim") - F.col("estimate")) / F.col("estimate")).alias("error"))
        for row in off.collect():
            errors[row["at"] - 1] = row["error"] + LEAST_ERROR
        before, weights = weights, [-math.log(e / sum(errors)) for e in errors]
        if max(abs(a - b) for a, b in zip(before, weights)) <= SETTLED:
            break
    rows = [(s, counts[s], e, w) for s, e, w in zip(sources, errors, weights)]
    found = spark.createDataFrame(rows, "source string, n_claims long, error double, weight double")
    return found.join(config.select("source", "priority", "is_active"), "source", "left")
