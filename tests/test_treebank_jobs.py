import math

import pytest
from wordloom.plans import treebank_jobs as jobs

CASES = [
    (jobs.treebank_sentences, "treebank_sentences"),
    (jobs.frequency_vocabulary, "treebank_word_vocabulary"),
    (jobs.tag_vocabulary, "treebank_tag_vocabulary"),
    (jobs.flatten_treebank_tokens, "treebank_train_token_ids"),
    (jobs.sentence_length_profile, "sentence_length_counts"),
    (jobs.length_buckets, "evaluation_batches"),
    (jobs.pad_batches, "padded_valid_batches"),
    (jobs.corpus_stats, "treebank_split_stats"),
    (jobs.majority_tag_baseline, "majority_tag_accuracy"),
    (jobs.vocabulary_coverage, "treebank_vocabulary_coverage"),
    (jobs.word_vectors, "pretrained_vectors"),
    (jobs.vector_coverage, "pretrained_vector_coverage"),
    (jobs.tag_ambiguity, "ambiguous_train_words"),
]


def test_load_treebank_quarantines_malformed(spark, odd_dir, out_dir):
    df = jobs.load_treebank(spark, odd_dir, out_dir)
    bad = spark.read.parquet(f"{out_dir}/malformed")
    good_keys = {(r.file, r.first_line_no) for r in df.select("file", "first_line_no").collect()}
    bad_keys = {(r.file, r.first_line_no) for r in bad.collect()}
    assert bad_keys and not (good_keys & bad_keys)
    assert all(len(r.words) == len(r.udtags) == len(r.ptbtags) for r in df.collect())


def test_sentence_boundaries_on_hand_made_lines(spark):
    from wordloom.sources.treebank import parse_treebank

    # Made-up lines: CRLF endings, repeated blanks, a missing final blank, a bad line.
    lines = [
        ("train", "a.tsv", 0, "The\tDET\tDT\r"),
        ("train", "a.tsv", 1, "cat\tNOUN\tNN\r"),
        ("train", "a.tsv", 2, "\r"),
        ("train", "a.tsv", 3, ""),
        ("train", "a.tsv", 4, "runs\tVERB"),
        ("train", "a.tsv", 5, ""),
        ("train", "a.tsv", 6, "Dogs \tNOUN\tNNS"),
        ("train", "b.tsv", 0, "x\tX\tFW\tEXTRA"),
        ("train", "b.tsv", 1, "y\tX\tFW"),
    ]
    df = spark.createDataFrame(lines, "split string, file string, line_no long, line string")
    got = {(r.file, r.first_line_no): (r.words, r.malformed) for r in parse_treebank(df, 3).collect()}
    assert got == {
        ("a.tsv", 0): (["The", "cat"], False),
        ("a.tsv", 4): (["runs"], True),
        ("a.tsv", 6): (["Dogs "], False),
        ("b.tsv", 0): (["x", "y"], True),
    }


def test_load_word_vectors_rejects_and_counts(spark, odd_dir, out_dir):
    df = jobs.load_word_vectors(spark, odd_dir, out_dir=out_dir)
    assert all(len(r.vector) == 100 for r in df.collect())
    rejected = spark.read.parquet(f"{out_dir}/rejected")
    assert set(r.reason for r in rejected.collect()) <= {"wrong width", "bad number"}


def test_random_vectors_are_standard_normal(spark):
    from pyspark.sql import functions as F

    vocab = spark.range(200).select(F.concat(F.lit("w"), F.col("id").cast("string")).alias("token"), F.col("id").cast("int"))
    empty = spark.createDataFrame([], "token string, vector array<float>")
    a = jobs.align_vectors(vocab, empty, seed=7).select(F.explode("vector").alias("v"))
    stats = a.agg(F.avg("v"), F.var_pop("v"), F.count("v")).first()
    assert stats[2] == 20_000
    assert abs(stats[0]) < 0.05 and abs(stats[1] - 1) < 0.05
    again = jobs.align_vectors(vocab.repartition(5), empty, seed=7).orderBy("id").collect()
    first = jobs.align_vectors(vocab, empty, seed=7).orderBy("id").collect()
    assert [r.vector for r in again] == [r.vector for r in first]
    other = jobs.align_vectors(vocab, empty, seed=8).orderBy("id").first()
    assert other.vector != first[0].vector and not any(math.isnan(x) for x in other.vector)
