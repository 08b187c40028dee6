"""The operators applied to a folder of tables, each over the whole of its table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barkeep.llm import (
    alignment, credentials, language_model, mixing, packing, repetitions, resampling, set_join, sharding, token_counts, url_filter, vector_search,
)
from barkeep.llm.tables import read


def _text():
    return F.coalesce("text", F.lit(""))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds credentials: counts, a digest of the spans found by form, and all spans."""
    found = credentials.find_secrets(read(spark, folder, "documents").select("doc_id", "text")).drop("text")
    of = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    formed = F.filter("secrets", lambda s: s["kind"] != credentials.RANDOM)
    return found.select(
        "doc_id", *[of(kind).alias(f"n_{kind}") for kind, *_ in credentials.FORMS],
        F.sha2(credentials.spans_text(formed), 256).alias("base_sha256"),
        credentials.spans_text(F.col("secrets")).alias("spans"), of(credentials.RANDOM).alias("n_random"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources by weight takes from every document."""
    documents = read(spark, folder, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    return mixing.mix(documents)[0]


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document in a shuffle over 24 shards with equal row counts."""
    documents = read(spark, folder, "documents").select(
        "doc_id", (F.octet_length(_text()) + 8).cast("long").alias("size"), F.crc32(_text().cast("binary")).alias("text_crc32")
    )
    placed = sharding.place_in_shards(documents, 24, ["doc_id", "text_crc32", "size"])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to keep, by the rules for their URL or else by the reputation of their host."""
    judged = url_filter.judge(read(spark, folder, "pages").select("page_id", "url"))
    return judged.select("page_id", "host", "path", "rule", "verdict", "host_bound")


def corpus_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is under word counts and a byte model learnt from nine tenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    documents = read(spark, folder, "documents").select("doc_id", "text", (~F.coalesce(held_out, F.lit(False))).alias("train"))
    scored = language_model.score(documents)
    return scored.select("doc_id", (~F.col("train")).alias("held_out"), *[c for c in scored.columns if c not in ("doc_id", "train")])


def near_copy_components(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies of one another, directly or through others."""
    return set_join.near_copies(read(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    vectors = read(spark, folder, "embeddings").select("vec_id", vector_search.whole_numbers(F.col("embedding")).alias("vector"))
    return vector_search.nearest(vectors.where(F.col("vec_id") % 50 == 0), vectors, 5)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2048 tokens."""
    return packing.pack(packing.token_pieces(read(spark, folder, "documents")))


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that are kept when all are resampled towards those labelled good."""
    labels = read(spark, folder, "labels").select("doc_id", (F.col("quality") == 1).alias("good"))
    return resampling.resample(read(spark, folder, "documents").select("doc_id", "text"), labels).select("doc_id", "log_weight")


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers overlap in every document, and how common their pairs are in the corpus."""
    aligned = alignment.align(read(spark, folder, "documents"), digest=True)
    return aligned.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"), "n_group_links"
    )


def repeated_words(documents: DataFrame) -> DataFrame:
    """The longest run of repeated words in every document, with digests of all runs and of the text without their repeats."""
    found = repetitions.collapse_runs(documents)
    # Longest first, then the smallest start and period.
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("short"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.before")).alias("start"), F.col("best.length").alias("length"),
        (-F.col("best.short")).alias("period"), F.expr("1000 * best.length div -best.short").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens every document has, and whether that is more than a sequence of 2048 holds."""
    return token_counts.count_tokens(read(spark, folder, "documents")).withColumn("over_limit", F.col("n_tokens") > packing.LENGTH)
