"""Read the text, page and vector tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barkeep.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of ``folder`` with its declared schema, so that nothing is inferred and unused columns aren't read."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
