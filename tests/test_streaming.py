import os
import tempfile

import pytest

from tests.oracle import normalise
from wordloom.plans import run_log, saved_models
from wordloom.streaming import stream_jobs


@pytest.fixture(scope="module")
def chunked_dir(spark, odd_dir):
    """The odd-rows tables with the two streamed tables cut into several files."""
    path = tempfile.mkdtemp(prefix="wordloom-chunked-")
    for name in ["run_batches", "tag_requests"]:
        spark.read.parquet(f"{odd_dir}/{name}.parquet").repartition(4).write.parquet(f"{path}/{name}.parquet")
    for name in ["checkpoints", "checkpoint_vocab"]:
        os.symlink(f"{odd_dir}/{name}.parquet", f"{path}/{name}.parquet")
    return path


def same(a, b):
    assert normalise(a.collect()) == normalise(b.collect())


def test_stream_epoch_metrics_equals_batch(spark, odd_dir, chunked_dir, out_dir):
    same(stream_jobs.stream_epoch_metrics(spark, chunked_dir, out_dir, max_files=1), run_log.epoch_metrics(spark, odd_dir))


def test_stream_best_epoch_equals_batch(spark, odd_dir, chunked_dir, out_dir):
    same(stream_jobs.stream_best_epoch(spark, chunked_dir, out_dir, max_files=1), run_log.best_epoch(spark, odd_dir))


def test_stream_tag_requests_equals_batch(spark, odd_dir, chunked_dir, out_dir):
    got = stream_jobs.stream_tag_requests(spark, chunked_dir, out_dir=out_dir, max_files=1)
    same(got, saved_models.tag_raw_sentences(spark, odd_dir))
    again = stream_jobs.stream_tag_requests(spark, chunked_dir, out_dir=out_dir, max_files=1)
    assert again.count() == got.count()


def test_stream_unknown_word_counts_equals_batch(spark, odd_dir, chunked_dir, out_dir):
    same(
        stream_jobs.stream_unknown_word_counts(spark, chunked_dir, out_dir=out_dir, max_files=1),
        saved_models.unknown_request_words(spark, odd_dir),
    )
