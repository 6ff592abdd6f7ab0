"""Saved models as tables: tensor blocks, vocabularies and settings.

A checkpoint is ``checkpoints(ckpt_id, run_id, model, epoch, loss, param, block, shape,
values)`` plus ``checkpoint_vocab(ckpt_id, kind, token, id)``. A tensor is its blocks
concatenated in block order, row-major. Validation runs as Spark aggregations; only
a validated model's tensors (bounded by the model size, never by the data) are
brought to the driver and broadcast to scoring tasks.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import read_table

BIDIRECTIONAL = "bilstm_tagger"
OPTIMIZER = "adam."  # prefix of saved optimizer state, such as ``adam.m:linear.weight``


def expected_tensors(t: Column, model: Column) -> Column:
    """Every tensor that a model must have: ``(kind, param, dims)``.

    ``t`` maps the saved tensors' names to their summaries. Taggers that read both directions have as
    many layers as their tensors name, each with its own weights per direction; the layers above the
    first read both directions' outputs. All other models have one layer and one direction.
    """
    both = model == BIDIRECTIONAL
    size = lambda name, i: F.get(t[name]["shape"], i)
    v, e, h, k = size("embedding.weight", 0), size("embedding.weight", 1), size("lstm.weight_hh_l0", 1), size("linear.weight", 0)
    width = h * F.when(both, 2).otherwise(1)
    numbers = F.transform(F.map_keys(t), lambda name: F.regexp_extract(name, r"^lstm\..*_l(\d+)(_reverse)?$", 1))
    top = F.when(both, F.coalesce(F.array_max(F.transform(numbers, lambda n: n.try_cast("int"))), F.lit(0))).otherwise(0)

    def entry(kind, param, *dims):
        return F.struct(F.lit(kind).alias("kind"), param.alias("param"), F.array(*dims).alias("dims"))

    def direction(layer, suffix):
        named = lambda part: F.concat(F.lit(f"lstm.{part}_l"), layer.cast("string"), suffix)
        reads = F.when(layer == 0, e).otherwise(width)
        biases = [entry("bias", named(part), 4 * h) for part in ("bias_ih", "bias_hh")]
        return F.array(entry("ih", named("weight_ih"), 4 * h, reads), entry("hh", named("weight_hh"), 4 * h, h), *biases)

    suffixes = F.when(both, F.array(F.lit(""), F.lit("_reverse"))).otherwise(F.array(F.lit("")))
    layers = F.transform(F.sequence(F.lit(0), top), lambda n: F.flatten(F.transform(suffixes, lambda s: direction(n, s))))
    ends = [entry("embedding", F.lit("embedding.weight"), v, e), entry("linear", F.lit("linear.weight"), k, width)]
    return F.concat(F.array(*ends, entry("linear", F.lit("linear.bias"), k)), F.flatten(layers))


def tensor_summary(checkpoints: DataFrame) -> DataFrame:
    """Per (ckpt_id, param): block numbering, shapes and value count."""
    return checkpoints.groupBy("ckpt_id", "param").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("block").alias("n_blocks"),
        F.min("block").alias("min_block"),
        F.max("block").alias("max_block"),
        F.count_distinct("shape").alias("n_shapes"),
        F.first("shape").alias("shape"),
        F.sum(F.size("values")).cast("long").alias("n_values"),
    )


def validate_checkpoints(checkpoints: DataFrame, vocab: DataFrame) -> DataFrame:
    """One row per ckpt_id: model, epoch, V, E, H, K, valid and the first failed check.

    Checks, in order: all tensors present (see ``expected_tensors``); blocks numbered 0, 1, ... without
    gaps or repeats, with one shape; value counts equal the shape's product; lstm input weights
    [4H, E]; recurrent weights [4H, H]; biases [4H]; linear [K, H] and [K]; word ids 0..V-1 once each;
    K equals the tag vocabulary size (tagger) or V; saved optimizer state has its weights' shapes.
    """
    summary = tensor_summary(checkpoints)
    info = F.struct("n_rows", "n_blocks", "min_block", "max_block", "n_shapes", "shape", "n_values")
    per_ckpt = summary.groupBy("ckpt_id").agg(F.map_from_entries(F.collect_list(F.struct("param", info))).alias("t"))
    meta = checkpoints.groupBy("ckpt_id").agg(F.first("model").alias("model"), F.first("epoch").alias("epoch"))
    words = vocab.where(F.col("kind") == "word").groupBy("ckpt_id").agg(
        F.count(F.lit(1)).alias("w_rows"),
        F.count_distinct("id").alias("w_ids"),
        F.min("id").alias("w_min"),
        F.max("id").alias("w_max"),
    )
    tags = vocab.where(F.col("kind") == "tag").groupBy("ckpt_id").agg(F.count_distinct("id").alias("n_tags"))
    df = meta.join(per_ckpt, "ckpt_id").join(words, "ckpt_id", "left").join(tags, "ckpt_id", "left")

    def t(name):
        return F.col("t")[name]

    def dim(name, i):
        return F.get(t(name)["shape"], i)

    v, e = dim("embedding.weight", 0), dim("embedding.weight", 1)
    h, k = dim("lstm.weight_hh_l0", 1), dim("linear.weight", 0)
    df = df.withColumn("expected", expected_tensors(F.col("t"), F.col("model")))
    state = F.filter(F.map_keys("t"), lambda name: name.startswith(OPTIMIZER))
    used = F.concat(F.transform("expected", lambda x: x["param"]), state)
    present = F.forall("expected", lambda x: F.map_contains_key(F.col("t"), x["param"]))
    blocks_ok = F.forall(
        used,
        lambda p: (F.col("t")[p]["n_rows"] == F.col("t")[p]["n_blocks"])
        & (F.col("t")[p]["min_block"] == 0)
        & (F.col("t")[p]["max_block"] == F.col("t")[p]["n_blocks"] - 1)
        & (F.col("t")[p]["n_shapes"] == 1),
    )
    counts_ok = F.forall(
        used,
        lambda p: F.col("t")[p]["n_values"]
        == F.aggregate(F.col("t")[p]["shape"], F.lit(1).cast("long"), lambda acc, x: acc * x),
    )

    def fits(kind):
        own = F.filter("expected", lambda x: x["kind"] == kind)
        return F.forall(own, lambda x: F.coalesce(F.col("t")[x["param"]]["shape"] == x["dims"], F.lit(False)))

    ih_ok, hh_ok, bias_ok, linear_ok = (fits(kind) for kind in ("ih", "hh", "bias", "linear"))
    state_ok = F.forall(state, lambda p: F.col("t")[p]["shape"] == F.col("t")[F.substring_index(p, ":", -1)]["shape"])
    vocab_ok = (
        F.col("w_rows").isNotNull()
        & (F.col("w_rows") == v)
        & (F.col("w_ids") == v)
        & (F.col("w_min") == 0)
        & (F.col("w_max") == v - 1)
    )
    outputs_ok = F.when(F.col("model") == "language_model", k == v).otherwise(k == F.coalesce("n_tags", F.lit(0)))
    checks = [
        ("missing tensor", present),
        ("bad block numbering", blocks_ok),
        ("value count differs from shape", counts_ok),
        ("lstm.weight_ih_l0 is not [4H, E]", ih_ok),
        ("lstm.weight_hh_l0 is not [4H, H]", hh_ok),
        ("lstm biases are not [4H]", bias_ok),
        ("linear layer is not [K, H] and [K]", linear_ok),
        ("word vocabulary ids are not 0..V-1", vocab_ok),
        ("outputs differ from tag or word vocabulary size", outputs_ok),
        ("optimizer state does not fit its weights", state_ok),
    ]
    reason = F.lit(None).cast("string")
    for name, ok in reversed(checks):
        reason = F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)).otherwise(reason)
    return df.select(
        F.col("ckpt_id").cast("long").alias("ckpt_id"),
        "model",
        F.col("epoch").cast("int").alias("epoch"),
        v.cast("int").alias("vocab_size"),
        e.cast("int").alias("embed_dim"),
        h.cast("int").alias("hidden"),
        k.cast("int").alias("outputs"),
        reason.isNull().alias("valid"),
        reason.alias("reason"),
    )


def load_checkpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation of every saved checkpoint in the tables."""
    return validate_checkpoints(read_table(spark, tables_dir, "checkpoints"), read_table(spark, tables_dir, "checkpoint_vocab"))


@dataclass
class SavedModel:
    """A validated model: NumPy tensors (float64), its vocabularies as tables, and what training needs to go on."""

    ckpt_id: int
    model: str
    epoch: int
    tensors: dict
    words: DataFrame
    tags: DataFrame | None
    settings: dict = field(default_factory=dict)
    optimizer: dict = field(default_factory=dict)

    @property
    def hidden(self) -> int:
        return int(self.tensors["lstm.weight_hh_l0"].shape[1])

    @property
    def vocab_size(self) -> int:
        return int(self.tensors["embedding.weight"].shape[0])

    @property
    def outputs(self) -> int:
        return int(self.tensors["linear.weight"].shape[0])


def read_saved_model(spark: SparkSession, checkpoints: DataFrame, vocab: DataFrame, ckpt_id: int) -> SavedModel:
    """Validate one checkpoint and bring its tensors to the driver; fails when invalid."""
    ck = checkpoints.where(F.col("ckpt_id") == ckpt_id)
    vo = vocab.where(F.col("ckpt_id") == ckpt_id)
    check = validate_checkpoints(ck, vo).collect()
    if not check:
        raise ValueError(f"checkpoint {ckpt_id} not found")
    if not check[0]["valid"]:
        raise ValueError(f"checkpoint {ckpt_id} is invalid: {check[0]['reason']}")
    # Through Arrow the values stay arrays of floats and never become Python objects.
    rows = ck.select("param", "block", "shape", "values").toArrow().combine_chunks().sort_by([("param", "ascending"), ("block", "ascending")])
    parts: dict = {}
    shapes: dict = {}
    for param, shape, values in zip(rows["param"].to_pylist(), rows["shape"].to_pylist(), rows["values"]):
        parts.setdefault(param, []).append(values.values.to_numpy(zero_copy_only=False))
        shapes[param] = shape
    whole = {p: np.concatenate(blocks).reshape(shapes[p]) for p, blocks in parts.items()}
    tensors = {p: a.astype(np.float64) for p, a in whole.items() if not p.startswith(OPTIMIZER)}
    optimizer = {p[len(OPTIMIZER) :]: a for p, a in whole.items() if p.startswith(OPTIMIZER)}
    words = vo.where(F.col("kind") == "word").select("token", "id")
    tags = vo.where(F.col("kind") == "tag").select(F.col("token").alias("tag"), "id")
    return SavedModel(int(ckpt_id), check[0]["model"], int(check[0]["epoch"]), tensors, words, tags, optimizer=optimizer)


def saved_model(spark: SparkSession, tables_dir: str, ckpt_id: int) -> SavedModel:
    return read_saved_model(
        spark, read_table(spark, tables_dir, "checkpoints"), read_table(spark, tables_dir, "checkpoint_vocab"), ckpt_id
    )


def read_checkpoint(spark: SparkSession, path: str, ckpt_id: int = 0) -> SavedModel:
    """Load what ``write_checkpoint`` wrote: a validated model with its settings and optimizer state."""
    model = read_saved_model(spark, spark.read.parquet(f"{path}/tensors"), spark.read.parquet(f"{path}/vocab"), ckpt_id)
    model.settings = dict(spark.read.parquet(f"{path}/settings").collect())
    layers = int(model.settings.get("layers", 1))
    if f"lstm.weight_ih_l{layers - 1}" not in model.tensors:
        raise ValueError(f"{path} has less than the {layers} layers that its settings name")
    if "adam_step" in model.settings:
        model.optimizer["step"] = int(model.settings["adam_step"])
    return model


def write_checkpoint(spark: SparkSession, tensors: DataFrame, vocab: DataFrame, settings: dict, path: str) -> None:
    """Write a checkpoint's tensor rows, vocabulary rows and settings as three tables."""
    tensors.write.mode("overwrite").parquet(f"{path}/tensors")
    vocab.write.mode("overwrite").parquet(f"{path}/vocab")
    spark.createDataFrame([(k, str(v)) for k, v in sorted(settings.items())], "key string, value string").write.mode(
        "overwrite"
    ).parquet(f"{path}/settings")


def tensors_to_rows(spark: SparkSession, tensors: dict, meta: dict, block_size: int = 1024) -> DataFrame:
    """Cut NumPy tensors into checkpoint rows of at most ``block_size`` values.

    The rows go to Spark through Arrow (a pandas frame of float32 arrays), not as
    Python objects, so a model of millions of weights converts in seconds.
    """
    import pandas as pd

    records = {k: [] for k in ["ckpt_id", "run_id", "model", "epoch", "loss", "param", "block", "shape", "values"]}
    for param, arr in tensors.items():
        flat = np.ascontiguousarray(arr, dtype=np.float32).ravel()
        for b, start in enumerate(range(0, max(len(flat), 1), block_size)):
            records["ckpt_id"].append(int(meta["ckpt_id"]))
            records["run_id"].append(meta["run_id"])
            records["model"].append(meta["model"])
            records["epoch"].append(int(meta["epoch"]))
            records["loss"].append(float(meta["loss"]))
            records["param"].append(param)
            records["block"].append(b)
            records["shape"].append(np.asarray(arr.shape, dtype=np.int32))
            records["values"].append(flat[start : start + block_size])
    schema = (
        "ckpt_id long, run_id string, model string, epoch int, loss double, param string, block int, "
        "shape array<int>, values array<float>"
    )
    key = "spark.sql.execution.arrow.pyspark.enabled"
    previous = spark.conf.get(key, "false")
    spark.conf.set(key, "true")
    try:
        return spark.createDataFrame(pd.DataFrame(records), schema)
    finally:
        spark.conf.set(key, previous)
