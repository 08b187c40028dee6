"""Turn a table of documents into packed training sequences, stage by stage.

Every stage takes the session, the documents that the stage before kept and the
folder of the other tables. ``run`` writes each stage's result to the shared
folder of ``spark.checkpoint.dir`` and reads it back, so a lost executor costs
no more than the tasks it was running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barkeep.llm import credentials, mixing, packing, resampling, set_join
from barkeep.llm.tables import read
from barkeep.session import work_folder

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw as many documents as look like those labelled good; junk drops out."""
    labels = read(spark, folder, "labels").select("doc_id", (F.col("quality") == 1).alias("good"))
    return resampling.resample(docs, labels).select(*COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of near copies, the one with the smallest ``doc_id``.

    Documents without a ``doc_id`` all stay, copies included. Texts that are NULL
    or have no words are no copies; repeated rows are.
    """
    kept = set_join.near_copies(docs).where("doc_id = component_id").select("doc_id").distinct()
    named = docs.where("doc_id is not null").join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return named.unionByName(docs.where("doc_id is null")).select(*COLUMNS)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts by a mark; no document is dropped."""
    masked = credentials.redacted(F.col("text"), F.col("secrets"))
    found = credentials.find_secrets(docs).withColumn("text", masked)
    return found.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat sources below their target weight: every document stays, and some come twice.

    A source gets what its target asks for beyond one whole pass over it; one
    above its target is neither cut nor repeated. A document comes a second
    time if the mix reads the block in which it begins.
    """
    sized = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    parts = mixing.mix(sized, passes=1)[1]
    again = parts.where("first_word = 0").select("doc_id").distinct()
    return docs.select(*COLUMNS).unionByName(docs.join(again, "doc_id", "left_semi").select(*COLUMNS))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and place them, with their token ids, in sequences of fixed length."""
    return packing.pack(packing.token_pieces(docs, with_ids=True))


STAGES = [
    ("quality", keep_quality),
    ("near copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; returns the packed pieces."""
    docs, work = read(spark, folder, "documents"), work_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{work}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
