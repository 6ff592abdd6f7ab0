"""The training jobs from tables to side tables, on small invented text and small models."""

import glob

import pytest

from wordloom.plans import run_log, saved_models


@pytest.fixture()
def corpus(spark, tmp_path):
    train = [("train", "a", i, "the cat <unk> sat on the mat" if i % 2 else "a dog ran") for i in range(40)]
    rows = [*train, *[("test", "b", i, "the bird sat") for i in range(20)], ("valid", "c", 0, "  ")]
    spark.createDataFrame(rows, "split string, file string, line_no long, line string").write.parquet(f"{tmp_path}/corpus_lines.parquet")
    return str(tmp_path)


def test_sample_texts_end_as_their_last_word_does(spark, out_dir):
    rows = [(0, 0, "a"), (0, 1, "<eos>"), (1, 0, "<eos>"), (1, 1, "b")]
    saved_models.write_sample_texts(spark.createDataFrame(rows, "sample_id long, step int, word string"), out_dir)
    texts = [open(glob.glob(f"{out_dir}/sample_id={i}/*.txt")[0], newline="").read() for i in (0, 1)]
    assert texts == ["a \n", "\nb "]


def test_chosen_checkpoints_have_the_lowest_logged_loss(spark, odd_dir):
    rows = run_log.select_saved_model(spark, odd_dir).collect()
    assert len({r.ckpt_id for r in rows}) == len(rows) > 0
    for run in {r.run_id for r in rows}:
        usable = [(r.logged_loss, r.epoch, r.ckpt_id) for r in rows if r.run_id == run and r.intact and r.logged_loss is not None and r.logged_loss == r.logged_loss]
        assert [r.ckpt_id for r in rows if r.run_id == run and r.chosen] == [x[2] for x in sorted(usable)[:1]]
