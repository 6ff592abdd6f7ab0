import pytest

from tests.oracle import assert_same
from wordloom.plans import run_log as jobs

CASES = [
    (jobs.epoch_metrics, "batch_log_epoch_metrics"),
    (jobs.best_epoch, "best_validation_epochs"),
    (jobs.run_perplexity, "language_model_run_perplexity"),
    (jobs.run_restarts, "run_restart_summary"),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


def test_best_epoch_rules(spark):
    from wordloom.operators.run_metrics import best_epochs

    nan = float("nan")
    rows = [
        ("r", 1, "valid", nan), ("r", 2, "valid", 0.5), ("r", 3, "valid", 0.5),
        ("r", 4, "valid", None), ("r", 5, "valid", 0.4), ("r", 6, "valid", 0.4),
    ]
    df = spark.createDataFrame(rows, "run_id string, epoch int, split string, loss double")
    got = {r.epoch: (r.improved, r.is_best) for r in best_epochs(df).collect()}
    assert got == {1: (False, False), 2: (True, False), 3: (False, False), 4: (False, False), 5: (True, True), 6: (False, False)}
