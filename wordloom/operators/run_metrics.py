"""Training-log roll-ups: de-duplicated batch rows, epoch metrics, best epochs, restarts.

A batch log may hold identical retried rows and re-logged batches of a restarted
epoch; the row with the latest ``logged_at`` for a (run, epoch, split, batch) counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BATCH_KEY = ["run_id", "epoch", "split", "batch_no"]
EPOCH_KEY = ["run_id", "epoch", "split"]
LOG_COLUMNS = ["run_id", "model", "epoch", "split", "batch_no", "n_sents", "n_tokens", "n_correct", "loss", "logged_at"]


def latest_batches(log: DataFrame) -> DataFrame:
    """One row per (run_id, epoch, split, batch_no): the latest logged one.

    A hash aggregation with a partial step; identical repeats collapse with it.
    """
    rest = [c for c in LOG_COLUMNS if c not in BATCH_KEY and c != "logged_at"]
    latest = log.groupBy(*BATCH_KEY).agg(F.max(F.struct("logged_at", *rest)).alias("r"))
    return latest.select(*BATCH_KEY, *[F.col(f"r.{c}").alias(c) for c in rest], F.col("r.logged_at").alias("logged_at"))


def epoch_rollup(batches: DataFrame) -> DataFrame:
    """Loss (token-weighted and per-batch mean) and accuracy per (run_id, epoch, split)."""
    has_loss = F.col("loss").isNotNull()
    agg = batches.groupBy(*EPOCH_KEY).agg(
        F.first("model").alias("model"),
        F.count(F.lit(1)).alias("batches"),
        F.sum("n_tokens").cast("long").alias("tokens"),
        F.sum(F.when(has_loss, F.col("loss") * F.col("n_tokens"))).alias("_wl"),
        F.sum(F.when(has_loss, F.col("n_tokens"))).alias("_wn"),
        F.avg("loss").alias("batch_loss"),
        F.sum("n_correct").alias("_correct"),
    )
    accuracy = F.when(
        (F.col("model") != "language_model") & (F.col("tokens") > 0), F.try_divide(F.col("_correct"), F.col("tokens"))
    )
    loss = F.when(F.col("_wn").isNotNull(), F.try_divide(F.col("_wl"), F.col("_wn").cast("double")))
    return agg.select(
        *EPOCH_KEY, "model", "batches", "tokens", loss.alias("loss"), "batch_loss", accuracy.cast("double").alias("accuracy")
    )


def best_epochs(metrics: DataFrame) -> DataFrame:
    """Validation-loss improvements and the single kept epoch per run.

    Windows are partitioned by run over epoch-level rows, so each group holds one
    row per epoch of one run.
    """
    valid = metrics.where(F.col("split") == "valid").select("run_id", "epoch", "loss")
    numeric = F.when(F.col("loss").isNotNull() & ~F.isnan("loss"), F.col("loss"))
    by_run = Window.partitionBy("run_id")
    earlier = by_run.orderBy("epoch").rowsBetween(Window.unboundedPreceding, -1)
    marked = valid.withColumn("_num", numeric).withColumn("_prev", F.min("_num").over(earlier)).withColumn(
        "_runmin", F.min("_num").over(by_run)
    )
    marked = marked.withColumn("_best", F.min(F.when(F.col("_num") == F.col("_runmin"), F.col("epoch"))).over(by_run))
    improved = F.col("_num").isNotNull() & (F.col("_prev").isNull() | (F.col("_num") < F.col("_prev")))
    is_best = F.coalesce(F.col("epoch") == F.col("_best"), F.lit(False))
    return marked.select("run_id", "epoch", "loss", improved.alias("improved"), is_best.alias("is_best"))


def restarts(log: DataFrame) -> DataFrame:
    """Per run: last epoch, epochs whose batches were logged again, first diverged epoch."""
    distinct = log.dropDuplicates(["batch_no", "epoch", "logged_at", "run_id", "split"])
    relogged = (
        distinct.groupBy(*BATCH_KEY).agg(F.count_distinct("logged_at").alias("_n"))
        .where(F.col("_n") > 1)
        .groupBy("run_id")
        .agg(F.array_sort(F.collect_set("epoch")).alias("restarted_epochs"))
    )
    runs = distinct.groupBy("run_id").agg(
        F.first("model").alias("model"),
        F.max("epoch").alias("last_epoch"),
        F.min(F.when(F.isnan("loss"), F.col("epoch"))).alias("diverged_epoch"),
    )
    return runs.join(relogged, "run_id", "left").select(
        "run_id",
        "model",
        "last_epoch",
        F.coalesce("restarted_epochs", F.array().cast("array<int>")).alias("restarted_epochs"),
        "diverged_epoch",
    )
