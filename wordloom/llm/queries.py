"""Jobs over the tables ``documents``, ``labels`` and ``embeddings`` with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import read_table
from .fingerprints import as_text, fingerprint, resemblance, with_next
from .language_id import language_of, train_language_filters
from .line_dedup import without_repeated_lines
from .mixing import mix_sources
from .near_duplicates import near_duplicates
from .nearest_neighbours import nearest
from .packing import pack_documents
from .phrases import collocations
from .repeated_passages import without_repeats
from .token_alignment import align_tokens
from .tokens import token_count
from .top_products import top_products
from .toxicity import toxicity_of, train_toxicity

SEQUENCE_TOKENS = 1024
TOXIC_FROM = 0.7


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of those with a known one.

    ``held_out`` marks the last quarter, on which the accuracy can be measured.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(_fold(4) == 2, F.lit(False))
    model = train_language_filters(docs.where(~held_out))
    found = language_of(model, F.col("text"))
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is toxic, learnt from two thirds of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic")
    held_out = F.coalesce(_fold(3) == 1, F.lit(False))
    model = train_toxicity(docs, labels.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), toxicity_of(model, F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= TOXIC_FROM).cast("int")
    )


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds one sequence."""
    text = F.coalesce("text", F.lit(""))
    return (
        read_table(spark, tables_dir, "documents")
        .select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), token_count(spark, text, tokenizer_file()).alias("n_tokens"))
        .withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    packed = pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file(), SEQUENCE_TOKENS)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-copies among all documents, by three-word shingles, and the one to keep."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), words=3, percent=85)


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of 150 per cent of the corpus takes from every document."""
    return mix_sources(read_table(spark, tables_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are.

    The copy's second half comes from the next document by id, so its likeness to the original
    lies between that of equal texts and that of strangers, which ``near_next`` shows.
    """
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", text.alias("text"))
    docs = with_next(docs.withColumn("own", fingerprint(F.col("text"))), ["text", "own"])
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("next.text", F.lit(1), half))
    return (
        docs.select("doc_id", n.cast("long").alias("n_chars"), edited.alias("edited"), "own", F.col("next.own").alias("following"))
        .withColumn("changed", fingerprint(F.col("edited")))
        .select(
            "doc_id",
            "n_chars",
            F.sha2("edited", 256).alias("edited_sha256"),
            as_text(F.col("own")).alias("fingerprint"),
            as_text(F.col("changed")).alias("edited_fingerprint"),
            resemblance(F.col("own"), F.col("changed")).alias("near_edited"),
            resemblance(F.col("own"), F.col("following")).alias("near_next"),
        )
    )


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once passages of 100 bytes that occur earlier are removed."""
    left = without_repeats(read_table(spark, tables_dir, "documents"), length=100)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest other embeddings of every fiftieth one."""
    return nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without lines that occur earlier in the corpus, give or take one edit."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return without_repeated_lines(docs).select("doc_id", "n_lines", "n_removed", "text")


def document_token_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and of a sentencepiece tokenizer cover every document."""
    docs = read_table(spark, tables_dir, "documents")
    aligned = align_tokens(docs, tokenizer_file(), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.withColumn("groups_sha256", digest).drop("groups")


def highest_scoring_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten embeddings with the largest whole-number inner product for every hundredth one."""
    return top_products(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of up to five words that bind most strongly in each language of the documents."""
    return collocations(read_table(spark, tables_dir, "documents"))
