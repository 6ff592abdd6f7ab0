"""Structured Streaming versions of the request-tagging and training-log jobs.

Inputs are read as file streams; every job runs with a checkpoint location, so a
restart resumes from the last committed micro-batch. Results that must not depend on
lateness or on how arrivals are grouped into micro-batches are kept in tables on
shared storage:

* requests are tagged at most once: each micro-batch drops request ids already in
  the ``seen`` table (an anti join) before writing, so resends and replays add nothing;
* per-epoch and per-run state (latest row of each logged batch) lives in Spark's
  state store through ``applyInPandasWithState`` with no timeout, so a re-logged
  batch replaces the earlier one whenever it arrives and nothing is dropped for
  lateness; updated keys are upserted into a copy-on-write result table.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from ..operators.run_metrics import LOG_COLUMNS
from ..plans import saved_models
from ..session import ensure_workers_can_import, read_table, work_dir
from ..sources.checkpoints import saved_model


def stream_source(spark: SparkSession, tables_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A file stream over one input table (a folder of Parquet files or a single file)."""
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    schema = read_table(spark, tables_dir, name).schema
    local = path[len("file:"):] if path.startswith("file:") else path
    if os.path.isfile(local):
        # A single file: a glob matching exactly that file gives the stream a base folder.
        path = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def _run(query_builder, checkpoint: str):
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def _new_requests(spark: SparkSession, batch: DataFrame, seen_path: str, batch_id: int) -> DataFrame:
    """Requests of this micro-batch not handled by any earlier micro-batch (one row per id).

    ``seen`` is partitioned by micro-batch id; only earlier batches count, so a
    replayed batch recomputes exactly what it wrote the first time.
    """
    fresh = batch.dropDuplicates(["request_id"])
    if _exists(spark, seen_path):
        seen = spark.read.schema("request_id long, batch_id long").parquet(seen_path).where(F.col("batch_id") < batch_id).select("request_id")
        fresh = fresh.join(seen, "request_id", "left_anti")
    return fresh


def _mark_seen(fresh: DataFrame, seen_path: str, batch_id: int) -> None:
    fresh.select("request_id").write.mode("overwrite").parquet(f"{seen_path}/batch_id={batch_id}")


def stream_tag_requests(
    spark: SparkSession, tables_dir: str, ckpt_id: int = saved_models.TAGGER_CKPT, out_dir: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Tag requests as they arrive, once per request id, appending to a result table."""
    out = work_dir(spark, "stream_tag_requests", out_dir)
    model = saved_model(spark, tables_dir, ckpt_id)
    ensure_workers_can_import(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = _new_requests(spark, batch, f"{out}/seen", batch_id).persist()
        toks = saved_models.requests_to_tokens(fresh).persist()
        toks.where(F.col("source") == "rejected").select(
            "request_id", F.lit("no text and no tokens").alias("reason")
        ).write.mode("overwrite").parquet(f"{out}/rejected/batch_id={batch_id}")
        saved_models.tag_requests(spark, toks, model).write.mode("overwrite").parquet(f"{out}/results/batch_id={batch_id}")
        _mark_seen(fresh, f"{out}/seen", batch_id)
        toks.unpersist()
        fresh.unpersist()

    _run(stream_source(spark, tables_dir, "tag_requests", max_files).writeStream.foreachBatch(handle), f"{out}/_checkpoint")
    if not _exists(spark, f"{out}/results"):
        return saved_models.tag_requests(spark, saved_models.request_tokens(spark, tables_dir).limit(0), model)
    return spark.read.parquet(f"{out}/results").select("request_id", "pos", "token", "tag", "unknown")


def stream_unknown_word_counts(
    spark: SparkSession, tables_dir: str, ckpt_id: int = saved_models.TAGGER_CKPT, out_dir: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Counts of request tokens unknown to the saved tagger, upserted by token per micro-batch."""
    out = work_dir(spark, "stream_unknown_word_counts", out_dir)
    vocab = read_table(spark, tables_dir, "checkpoint_vocab").where(
        (F.col("ckpt_id") == ckpt_id) & (F.col("kind") == "word")
    ).persist()

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = _new_requests(spark, batch, f"{out}/seen", batch_id).persist()
        delta = saved_models.unknown_words(saved_models.requests_to_tokens(fresh), vocab)
        merged = delta
        previous = _latest_version(spark, f"{out}/counts", before=batch_id)
        if previous is not None:
            merged = (
                spark.read.parquet(previous).unionByName(delta)
                .groupBy("token")
                .agg(F.sum("occurrences").alias("occurrences"), F.sum("requests").alias("requests"))
            )
        merged.write.mode("overwrite").parquet(f"{out}/counts/v={batch_id:012d}")
        _mark_seen(fresh, f"{out}/seen", batch_id)
        fresh.unpersist()

    _run(stream_source(spark, tables_dir, "tag_requests", max_files).writeStream.foreachBatch(handle), f"{out}/_checkpoint")
    latest = _latest_version(spark, f"{out}/counts")
    if latest is None:
        return spark.createDataFrame([], "token string, occurrences long, requests long")
    return spark.read.parquet(latest).select(
        "token", F.col("occurrences").cast("long"), F.col("requests").cast("long")
    )


def _latest_version(spark: SparkSession, table: str, before: int | None = None) -> str | None:
    """Newest complete ``v=<batch>`` folder of a copy-on-write table (below ``before``), or None."""
    if not _exists(spark, table):
        return None
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(table)
    fs = p.getFileSystem(conf)
    names = sorted(
        s.getPath().getName() for s in fs.listStatus(p) if s.getPath().getName().startswith("v=")
        and fs.exists(jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS"))
        and (before is None or int(s.getPath().getName()[2:]) < before)
    )
    return f"{table}/{names[-1]}" if names else None


def _upsert(spark: SparkSession, table: str, updates: DataFrame, keys: list[str], batch_id: int) -> None:
    """Copy-on-write upsert: rows of ``updates`` replace rows with the same keys."""
    previous = _latest_version(spark, table, before=batch_id)
    merged = updates
    if previous is not None:
        merged = spark.read.parquet(previous).join(updates.select(*keys).distinct(), keys, "left_anti").unionByName(updates)
    merged.write.mode("overwrite").parquet(f"{table}/v={batch_id:012d}")


# ------------------------------------------------------------------ batch-log streams

_STATE_SCHEMA = "batches string"


def _merge_rows(state_json: str | None, pdfs) -> dict:
    """Latest row per (split, batch_no) from the stored state and the new rows.

    Arrow turns null numbers into NaN in pandas, so null losses and counts arrive with
    explicit null flags and NaN losses (diverged batches) stay NaN.
    """
    current = json.loads(state_json) if state_json else {}
    for pdf in pdfs:
        for row in pdf.itertuples(index=False):
            key = f"{row.split}|{row.batch_no}"
            stamp = int(row.logged_at.value) if hasattr(row.logged_at, "value") else int(row.logged_at)
            old = current.get(key)
            if old is None or stamp > old["logged_at"]:
                current[key] = {
                    "logged_at": stamp,
                    "model": row.model,
                    "n_tokens": int(row.n_tokens),
                    "n_correct": None if row.correct_is_null else int(row.n_correct),
                    "loss": None if row.loss_is_null else float(row.loss),
                }
    return current


def _epoch_values(rows: list[dict]):
    """Epoch metrics from the latest batch rows, as the batch job computes them."""
    model = rows[0]["model"]
    tokens = sum(r["n_tokens"] for r in rows)
    with_loss = [r for r in rows if r["loss"] is not None]
    loss = batch_loss = None
    if with_loss:
        wn = sum(r["n_tokens"] for r in with_loss)
        wl = sum(r["loss"] * r["n_tokens"] for r in with_loss)
        loss = wl / wn if wn else None
        batch_loss = sum(r["loss"] for r in with_loss) / len(with_loss)
    correct = [r["n_correct"] for r in rows if r["n_correct"] is not None]
    accuracy = sum(correct) / tokens if model != "language_model" and tokens > 0 and correct else None
    return model, len(rows), tokens, loss, batch_loss, accuracy


def _isnan(x) -> bool:
    return isinstance(x, float) and x != x


def _nan_if(col: str, flag: str):
    return F.when(F.col(flag), F.lit(float("nan"))).otherwise(F.col(col))


def _log_stream(spark: SparkSession, tables_dir: str, max_files: int | None = None) -> DataFrame:
    src = stream_source(spark, tables_dir, "run_batches", max_files)
    return src.select(
        *LOG_COLUMNS, F.col("loss").isNull().alias("loss_is_null"), F.col("n_correct").isNull().alias("correct_is_null")
    )


def stream_epoch_metrics(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Per-run, per-epoch metrics kept current as batch-log rows arrive (late, repeated or re-logged)."""
    out = work_dir(spark, "stream_epoch_metrics", out_dir)
    ensure_workers_can_import(spark)
    schema = (
        "run_id string, epoch int, split string, model string, batches long, tokens long, "
        "loss double, batch_loss double, accuracy double"
    )
    # Arrow turns a pandas NaN into null, so NaN results leave the state function as flags.
    state_out = schema + ", loss_nan boolean, batch_loss_nan boolean"

    def update(key, pdfs, state):
        import pandas as pd

        run_id, epoch, split = key
        merged = _merge_rows(state.get[0] if state.exists else None, pdfs)
        state.update((json.dumps(merged),))
        rows = list(merged.values())
        model, batches, tokens, loss, batch_loss, accuracy = _epoch_values(rows)
        yield pd.DataFrame(
            [(run_id, int(epoch), split, model, batches, tokens, loss, batch_loss, accuracy, _isnan(loss), _isnan(batch_loss))],
            columns=["run_id", "epoch", "split", "model", "batches", "tokens", "loss", "batch_loss", "accuracy", "loss_nan", "batch_loss_nan"],
        )

    src = _log_stream(spark, tables_dir, max_files)
    raw = src.groupBy("run_id", "epoch", "split").applyInPandasWithState(
        update, state_out, _STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout
    )
    metrics = raw.withColumn("loss", _nan_if("loss", "loss_nan")).withColumn(
        "batch_loss", _nan_if("batch_loss", "batch_loss_nan")
    ).drop("loss_nan", "batch_loss_nan")

    def handle(batch: DataFrame, batch_id: int) -> None:
        _upsert(spark, f"{out}/metrics", batch, ["run_id", "epoch", "split"], batch_id)

    _run(metrics.writeStream.outputMode("update").foreachBatch(handle), f"{out}/_checkpoint")
    latest = _latest_version(spark, f"{out}/metrics")
    if latest is None:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(latest)


def stream_best_epoch(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Per run, which epoch holds the best validation loss so far; rows of a run are replaced as batches arrive."""
    import math

    out = work_dir(spark, "stream_best_epoch", out_dir)
    ensure_workers_can_import(spark)
    schema = "run_id string, epoch int, loss double, improved boolean, is_best boolean"
    state_out = schema + ", loss_nan boolean"

    def update(key, pdfs, state):
        import pandas as pd

        (run_id,) = key
        stored = json.loads(state.get[0]) if state.exists else {}
        frames = list(pdfs)
        by_epoch: dict = {}
        for pdf in frames:
            for epoch, g in pdf.groupby("epoch"):
                by_epoch.setdefault(int(epoch), []).append(g)
        for epoch, gs in by_epoch.items():
            stored[str(epoch)] = _merge_rows(json.dumps(stored.get(str(epoch), {})), gs)
        state.update((json.dumps(stored),))
        losses = []
        for epoch in sorted(int(e) for e in stored):
            _, _, _, loss, _, _ = _epoch_values(list(stored[str(epoch)].values()))
            losses.append((epoch, loss))
        numeric = [(e, l) for e, l in losses if l is not None and not math.isnan(l)]
        best = min(numeric, key=lambda x: (x[1], x[0]))[0] if numeric else None
        rows, low = [], None
        for e, l in losses:
            ok = l is not None and not math.isnan(l)
            improved = ok and (low is None or l < low)
            if ok:
                low = l if low is None else min(low, l)
            rows.append((run_id, e, l, improved, e == best, _isnan(l)))
        yield pd.DataFrame(rows, columns=["run_id", "epoch", "loss", "improved", "is_best", "loss_nan"])

    src = _log_stream(spark, tables_dir, max_files).where(F.col("split") == "valid")
    raw = src.groupBy("run_id").applyInPandasWithState(update, state_out, _STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)
    marks = raw.withColumn("loss", _nan_if("loss", "loss_nan")).drop("loss_nan")

    def handle(batch: DataFrame, batch_id: int) -> None:
        # A run's rows are replaced as a whole: its earlier marks may change.
        _upsert(spark, f"{out}/best", batch, ["run_id"], batch_id)

    _run(marks.writeStream.outputMode("update").foreachBatch(handle), f"{out}/_checkpoint")
    latest = _latest_version(spark, f"{out}/best")
    if latest is None:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(latest)
