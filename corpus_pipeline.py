"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes ``(spark, docs, sf_dir)`` and returns a table that is written
as Parquet and read again before the next one works on all of it.  All but the
last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.llm import packing, quality, secrets, simhash
from adtally.sources.tables import read_table
from adtally.workspace import new_work_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the labels of those at hand.

    If none of them has a label, nothing is known of their quality and all stay.
    Null and empty texts are judged like others; repeated rows share their fate.
    """
    model = quality.fit_quality(docs, read_table(spark, sf_dir, "labels"))
    if not model.fitted:
        return docs
    # Whole rows are kept aside, so that no column of theirs can be taken for the score.
    rows = docs.select("text", F.struct(*docs.columns).alias("document"))
    return quality.score_quality(rows, model).where(F.col("quality_score") >= quality.KEEP_FROM).select("document.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    Each row is a document of its own, also when ids repeat; those without an id come last.
    """
    # Stored, because numbers given to rows may change when they are computed again.
    folder = new_work_dir(spark, "numbered")
    docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("document")).write.parquet(folder)
    rows = spark.read.parquet(folder)
    groups = simhash.near_duplicates(rows.select("row", "document.text"), "row").withColumnRenamed("id", "row")
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row")
    first = groups.join(rows.select("row", "document.doc_id"), "row").groupBy("component_id").agg(F.min(order).alias("first"))
    return rows.join(first.select("first.row"), "row", "left_semi").select("document.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with the secrets in their texts replaced by a mark and ``n_chars`` counted anew.

    Null texts stay null, with a null count; repeated rows are each redacted.
    """
    clean = secrets.redact_secrets(docs, secrets.learn_formats(docs))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences of at most 2048 tokens.

    A null or empty text is just its end token; rows with equal ids are documents of their own.
    """
    return packing.pack_texts(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("near duplicates", keep_one_of_near_duplicates),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each one's result is kept in the shared checkpoint folder."""
    folder = new_work_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
