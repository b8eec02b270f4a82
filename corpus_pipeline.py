"""Turn raw documents into packed training tokens: filter, deduplicate, mix and pack.

Every stage takes the Spark session, the previous stage's output and the source directory.
All stages except the last preserve the `documents` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from admart.llm.line_dedup import dedup_lines
from admart.llm.mixing import mix_documents
from admart.llm.near_dedup import drop_near_duplicates
from admart.llm.packing import pack_documents
from admart.llm.tables import read_table, read_training_labels
from admart.llm.toxicity import drop_toxic
from admart.sources.warehouse import Warehouse

LAYER = "corpus"


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold for their language."""
    return drop_toxic(docs, read_training_labels(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate lines from the documents and recompute `n_chars`.

    A document with no remaining lines is kept with empty text. The next two stages drop those.
    """
    deduplicated_df = dedup_lines(docs, with_counts=False)
    return deduplicated_df.withColumn("n_chars", length("text").cast("bigint"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each group of near duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so each source has its target share of words."""
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the documents' tokens into segments that pack into full training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession, sf_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply all stages to `documents` and return the packed segments.

    Each stage writes to `<warehouse_dir>/corpus/<stage>.parquet`, which the next stage reads.
    If `warehouse_dir` is omitted, a new directory under `spark.checkpoint.dir` is used.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = warehouse.replace(LAYER, name, stage(spark, docs, sf_dir))
    return docs
