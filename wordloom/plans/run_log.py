"""Jobs over the per-batch training log: epoch metrics, best epochs, perplexity, restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.run_metrics import best_epochs, epoch_rollup, latest_batches, restarts
from ..session import read_table
from ..sources.checkpoints import load_checkpoint


def run_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "run_batches")


def epoch_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loss and accuracy per run, epoch and split after removing repeated and superseded rows."""
    return epoch_rollup(latest_batches(run_batches(spark, tables_dir)))


def best_epoch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Epochs whose validation loss improves on all earlier ones, and the one to keep."""
    return best_epochs(epoch_metrics(spark, tables_dir))


def run_perplexity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity per language-model run, epoch and split."""
    m = epoch_metrics(spark, tables_dir).where(F.col("model") == "language_model")
    return m.select("run_id", "epoch", "split", "tokens", "loss", F.exp("loss").alias("perplexity"))


def run_restarts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs that restarted epochs or diverged, and their last epoch."""
    return restarts(run_batches(spark, tables_dir))


def select_saved_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every saved checkpoint with its epoch's logged validation loss, and the one to use for its run.

    The loss stored with a checkpoint decides nothing: a run's ``chosen`` checkpoint is the intact
    one whose epoch logged the lowest validation loss (the earliest epoch, then the smallest id).
    """
    saved = read_table(spark, tables_dir, "checkpoints").groupBy("ckpt_id").agg(
        F.first("run_id").alias("run_id"), F.first("epoch").alias("epoch"), F.first("loss").alias("saved_loss")
    )
    intact = load_checkpoint(spark, tables_dir).select("ckpt_id", F.col("valid").alias("intact"))
    logged = best_epoch(spark, tables_dir).select(
        "run_id", "epoch", F.col("loss").alias("logged_loss"), F.col("is_best").alias("is_best_epoch")
    )
    usable = F.col("intact") & F.col("logged_loss").isNotNull() & ~F.isnan("logged_loss")
    best = F.min(F.when(usable, F.struct("logged_loss", "epoch", "ckpt_id"))).over(Window.partitionBy("run_id"))
    return saved.join(intact, "ckpt_id").join(logged, ["run_id", "epoch"], "left").select(
        "ckpt_id",
        "run_id",
        "epoch",
        "intact",
        "saved_loss",
        "logged_loss",
        F.coalesce("is_best_epoch", F.lit(False)).alias("is_best_epoch"),
        F.coalesce(best["ckpt_id"] == F.col("ckpt_id"), F.lit(False)).alias("chosen"),
    )
