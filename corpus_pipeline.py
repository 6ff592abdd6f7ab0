"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame. ``run`` writes what a
stage returns as Parquet and reads it back for the next one, so a failed run loses one stage at
most. All stages but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm.line_dedup import without_repeated_lines
from wordloom.llm.mixing import mix_sources
from wordloom.llm.near_duplicates import near_duplicates
from wordloom.llm.packing import pack_documents
from wordloom.llm.queries import SEQUENCE_TOKENS, TOXIC_FROM, tokenizer_file
from wordloom.llm.toxicity import toxicity_of, train_toxicity
from wordloom.session import read_table, work_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that a classifier, trained on those in ``labels``, does not find toxic."""
    model = train_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(toxicity_of(model, F.col("text")) < TOXIC_FROM)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take out lines that an earlier document has; every document stays, ``n_chars`` follows its text."""
    shorter = without_repeated_lines(docs).select(docs.columns)
    return shorter.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else shorter


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-copies, and one row of each ``doc_id`` and text.

    Rows without an id all stay.
    """
    copies = near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    left = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    once = left.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"])
    return left.join(repeated, "doc_id", "left_anti").select(docs.columns).union(once)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Bring the sources to their shares; a document that the mix takes twice has two rows."""
    mixed = mix_sources(docs, cut_last=False).where("taken > 0").dropDuplicates(["doc_id"])
    times = mixed.select(F.col("doc_id").alias("_taken_id"), F.expr("cast(taken div size as int)").alias("_times"))
    again = docs.join(times, F.col("doc_id").eqNullSafe(F.col("_taken_id")))
    return again.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times")))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents, placed in training sequences."""
    return pack_documents(docs, tokenizer_file(), SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_repeated_lines),
    ("near duplicates", remove_near_duplicates),
    ("source mix", mix_to_weights),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; their results stay in a new folder under the checkpoint folder."""
    folder = work_dir(spark, "corpus_pipeline")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
