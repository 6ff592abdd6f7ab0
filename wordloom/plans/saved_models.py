"""Jobs that apply a saved model: tagging, scoring, evaluation, perplexity and sampling.

A checkpoint is validated first; its tensors and vocabularies (bounded by the model
size) are broadcast once, and every scoring job is a single pass in Python tasks over
sentences or lanes: no shuffle once the input is in place, vocabulary lookups done in
the task against the broadcast dictionary, and only per-token results (never a
vocabulary-wide score vector, unless asked for) leave the task.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from ..functions.tags import EOS, PAD, UNK
from ..functions.text import detokenize_piece, has_text, lowercase_tokens, tokenize_text
from ..models import lstm
from ..operators.sampling import draw_index
from ..session import ensure_workers_can_import, read_table, work_dir
from ..sources.checkpoints import SavedModel, saved_model
from ..sources.text_lines import read_text_lines
from ..sources.vectors import parse_vector_lines, pick_vectors
from ..training import bilstm
from . import csv_tagging, language_model_data, treebank_jobs

TAGGER_CKPT = 7002
LANGUAGE_MODEL_CKPT = 7003


def model_bundle(model: SavedModel) -> dict:
    """Everything a scoring task needs: tensors, word ids and tag names."""
    words = {r["token"]: int(r["id"]) for r in model.words.collect()}
    tags = {}
    if model.tags is not None:
        tags = {int(r["id"]): r["tag"] for r in model.tags.collect()}
    tag_list = [tags.get(i) for i in range(model.outputs)] if tags else []
    return {
        "tensors": model.tensors,
        "words": words,
        "unk": words.get(UNK, 0),
        "tags": tag_list,
        "pad": tag_list.index(PAD) if PAD in tag_list else None,
    }


def _broadcast(spark: SparkSession, bundle: dict):
    ensure_workers_can_import(spark)
    return spark.sparkContext.broadcast(bundle)


def _best_excluding(lp: np.ndarray, pad):
    masked = lp.copy()
    if pad is not None:
        masked[:, pad] = -np.inf
    best = masked.argmax(axis=1)
    return best, lp[np.arange(len(best)), best]


SLICE_TOKENS = 16_384  # tokens scored before their rows are handed on


def _token_slices(batch, tokens_col: str):
    """Consecutive rows of an Arrow batch with about ``SLICE_TOKENS`` tokens, and each row's number of tokens.

    What a task holds depends on this number and not on how many sentences a batch has. Slices without
    tokens are left out.
    """
    import pyarrow.compute as pc

    lengths = pc.fill_null(pc.list_value_length(batch.column(tokens_col)), 0).to_numpy()
    number = (np.cumsum(lengths) - lengths) // SLICE_TOKENS
    starts = np.flatnonzero(np.diff(number, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(lengths)]):
        if lengths[start:end].any():
            yield batch.slice(start, end - start), lengths[start:end]


def _lookup(values, ids: dict, missing: int) -> tuple[np.ndarray, np.ndarray]:
    """The id of every value of an Arrow array, ``missing`` if it has none, and whether it has one."""
    import pyarrow as pa
    import pyarrow.compute as pc

    at = pc.index_in(values, value_set=pa.array(list(ids), pa.string()), skip_nulls=True)
    known = at.is_valid().to_numpy(zero_copy_only=False)
    found = np.array([*ids.values(), missing], dtype=np.int64)
    return found[pc.fill_null(at, len(ids)).to_numpy()], known


def tag_tokens(
    spark: SparkSession,
    sentences: DataFrame,
    model: SavedModel,
    key_cols: list[str],
    tokens_col: str,
    gold_col: str | None = None,
    with_log_probs: bool = False,
) -> DataFrame:
    """Score every token of every sentence with a tagger, each sentence read alone.

    ``tokens_col`` holds already-normalised tokens (for example lower-cased). Output:
    keys, ``pos``, ``token``, ``word_id``, ``unknown`` (mapped to <unk>; a literal <unk>
    counts), ``pred`` (best tag except <pad>, lowest id on ties), ``log_prob`` (its
    log-probability), and with ``gold_col`` the gold tag, whether the model knows it
    and its log-probability; optionally the full ``log_probs`` row.
    """
    bc = _broadcast(spark, model_bundle(model))
    cols = key_cols + [tokens_col] + ([gold_col] if gold_col else [])
    src = sentences.select(*cols)
    key_fields = [src.schema[k] for k in key_cols]
    fields = key_fields + [
        StructField("pos", IntegerType()),
        StructField("token", StringType()),
        StructField("word_id", IntegerType()),
        StructField("unknown", BooleanType()),
        StructField("pred", StringType()),
        StructField("log_prob", DoubleType()),
    ]
    if gold_col:
        fields += [
            StructField("gold", StringType()),
            StructField("gold_known", BooleanType()),
            StructField("gold_log_prob", DoubleType()),
        ]
    if with_log_probs:
        fields.append(StructField("log_probs", ArrayType(DoubleType())))
    schema = StructType(fields)

    def score(batches):
        import pyarrow as pa
        import pyarrow.compute as pc

        b = bc.value
        p, unk, tags, pad = b["tensors"], b["unk"], b["tags"], b["pad"]
        log_probs = {"log_probs": bilstm.log_probs} if "lstm.weight_ih_l0_reverse" in p else {}
        tag_ids = {t: i for i, t in enumerate(tags)}
        for batch in batches:
            for part, lengths in _token_slices(batch, tokens_col):
                ends = np.cumsum(lengths)
                row = np.repeat(np.arange(len(lengths)), lengths)
                pos = np.arange(ends[-1]) - (ends - lengths)[row]
                tokens = part.column(tokens_col).flatten()
                ids, known = _lookup(tokens, b["words"], unk)
                lp = np.concatenate(lstm.score_sentences(p, np.split(ids, ends[:-1]), **log_probs))
                best, best_lp = _best_excluding(lp, pad)
                out = [part.column(k).take(pa.array(row)) for k in key_cols]
                unknown = ~known | pc.fill_null(pc.equal(tokens, UNK), True).to_numpy(zero_copy_only=False)
                pred = pa.array(tags, pa.string()).take(pa.array(best)) if tags else pa.nulls(len(ids), pa.string())
                out += [pa.array(pos, pa.int32()), tokens, pa.array(ids, pa.int32()), pa.array(unknown), pred, pa.array(best_lp, pa.float64())]
                if gold_col:
                    given = part.column(gold_col)
                    sizes = pc.fill_null(pc.list_value_length(given), 0).to_numpy()
                    at = (np.cumsum(sizes) - sizes)[row] + pos
                    gold = given.flatten().take(pa.array(at, mask=pos >= sizes[row]))
                    gold_ids, gold_known = _lookup(gold, tag_ids, 0)
                    gold_lp = pa.array(lp[np.arange(len(ids)), gold_ids], pa.float64(), mask=~gold_known)
                    out += [gold, pa.array(gold_known), gold_lp]
                if with_log_probs:
                    starts = pa.array(np.arange(len(ids) + 1) * lp.shape[1], pa.int32())
                    out.append(pa.ListArray.from_arrays(starts, pa.array(lp.ravel(), pa.float64())))
                yield pa.RecordBatch.from_arrays(out, [f.name for f in fields])

    return src.mapInArrow(score, schema)


# ----------------------------------------------------------------- treebank scoring


def _treebank_split(spark: SparkSession, tables_dir: str, split: str | None) -> DataFrame:
    s = treebank_jobs.treebank_sentences(spark, tables_dir, *([split] if split else []))
    return s.select("split", "file", "first_line_no", lowercase_tokens(F.col("words")).alias("words"), "ptbtags")


def score_tokens(spark: SparkSession, tables_dir: str, ckpt_id: int = TAGGER_CKPT) -> DataFrame:
    """Every treebank test token's log-probability for every tag (ids in order, <pad> included)."""
    model = saved_model(spark, tables_dir, ckpt_id)
    scored = tag_tokens(spark, _treebank_split(spark, tables_dir, "test"), model, ["file", "first_line_no"], "words", with_log_probs=True)
    return scored.select("file", "first_line_no", "pos", "log_probs")


def sample_taggings(spark: SparkSession, tables_dir: str, ckpt_id: int = TAGGER_CKPT, draws: int = 10, seed: int = 0) -> DataFrame:
    """Tags of every treebank test token drawn ``draws`` times from the saved tagger's scores.

    Where the tagger is unsure, the draws differ. ``prob`` is the drawn tag's probability among all tags
    but padding, which is never drawn.
    """
    names = {int(r["id"]): r["tag"] for r in saved_model(spark, tables_dir, ckpt_id).tags.collect()}
    tags = F.array(*[F.lit(names[i]) for i in range(len(names))])
    allowed = F.transform("log_probs", lambda x, i: F.when(F.get(tags, i) == PAD, F.lit(float("-inf"))).otherwise(x))
    total = F.aggregate("allowed", F.lit(0.0), lambda acc, x: acc + F.exp(x))
    token = [F.col(c) for c in ("file", "first_line_no", "pos")]
    scored = score_tokens(spark, tables_dir, ckpt_id).select(*token, allowed.alias("allowed")).select("*", total.alias("total"))
    drawn = scored.select("*", F.explode(F.sequence(F.lit(0), F.lit(draws - 1))).alias("draw")).select(
        "*", draw_index(F.col("allowed"), [*token, F.col("draw")], seed).alias("i")
    )
    return drawn.select(*token, "draw", F.get(tags, "i").alias("tag"), (F.exp(F.get("allowed", "i")) / F.col("total")).alias("prob"))


def _treebank_predictions(spark, tables_dir, ckpt_id, split):
    model = saved_model(spark, tables_dir, ckpt_id)
    return tag_tokens(
        spark, _treebank_split(spark, tables_dir, split), model, ["split", "file", "first_line_no"], "words", "ptbtags"
    )


def evaluate_tagger(spark: SparkSession, sentences: DataFrame, model: SavedModel) -> DataFrame:
    """Per split of treebank sentences: sentences, scored tokens, mean cross-entropy and accuracy.

    Tokens whose gold tag the model does not know are read but not scored.
    """
    keys = ["split", "file", "first_line_no"]
    scored = tag_tokens(spark, sentences, model, keys, "words", "ptbtags")
    known = F.col("gold_known")
    per = scored.groupBy("split").agg(
        F.count_if(F.col("pos") == 0).alias("sentences"),
        F.count_if(known).alias("tokens"),
        F.avg(F.when(known, -F.col("gold_log_prob"))).alias("loss"),
        F.avg(F.when(known, (F.col("pred") == F.col("gold")).cast("int"))).alias("accuracy"),
    )
    return per.select("split", "sentences", "tokens", "loss", "accuracy")


def evaluate_saved_tagger(spark: SparkSession, tables_dir: str, ckpt_id: int = TAGGER_CKPT) -> DataFrame:
    """Per split: sentences, scored tokens, mean cross-entropy and accuracy of the saved tagger."""
    return evaluate_tagger(spark, _treebank_split(spark, tables_dir, None), saved_model(spark, tables_dir, ckpt_id))


def prediction_report(spark: SparkSession, tables_dir: str, ckpt_id: int = TAGGER_CKPT) -> DataFrame:
    """Every treebank test token with its predicted and gold tag and whether they match."""
    scored = _treebank_predictions(spark, tables_dir, ckpt_id, "test")
    return scored.select(
        "file",
        "first_line_no",
        "pos",
        F.col("token").alias("word"),
        F.col("pred").alias("predicted"),
        F.col("gold").alias("actual"),
        (F.col("gold_known") & F.coalesce(F.col("pred") == F.col("gold"), F.lit(False))).alias("correct"),
    )


def tag_confusion_counts(spark: SparkSession, tables_dir: str, ckpt_id: int = TAGGER_CKPT) -> DataFrame:
    """How often each gold test tag is predicted as each tag."""
    return prediction_report(spark, tables_dir, ckpt_id).groupBy("actual", "predicted").agg(
        F.count(F.lit(1)).alias("tokens")
    )


def per_tag_accuracy(spark: SparkSession, tables_dir: str, ckpt_id: int = TAGGER_CKPT) -> DataFrame:
    """The saved tagger's test accuracy per gold tag."""
    r = prediction_report(spark, tables_dir, ckpt_id)
    return r.groupBy(F.col("actual").alias("tag")).agg(
        F.count(F.lit(1)).alias("tokens"), F.count_if("correct").alias("correct")
    ).select("tag", "tokens", "correct", (F.col("correct") / F.col("tokens")).alias("accuracy"))


def tag_words_without_context(spark: SparkSession, tables_dir: str, ckpt_id: int = TAGGER_CKPT) -> DataFrame:
    """Each distinct lower-cased test word tagged as a one-token sentence from zero state."""
    model = saved_model(spark, tables_dir, ckpt_id)
    words = _treebank_split(spark, tables_dir, "test").select(F.explode("words").alias("word")).distinct()
    one = words.select("word", F.array("word").alias("toks"))
    scored = tag_tokens(spark, one, model, ["word"], "toks")
    return scored.select("word", F.col("pred").alias("tag"), "log_prob")


# ------------------------------------------------------------- CSV and requests


def rescore_saved_tagger(spark: SparkSession, tables_dir: str, ckpt_id: int = TAGGER_CKPT) -> DataFrame:
    """Held-out CSV sentences tagged by the saved forward tagger: best tag and its log-probability."""
    model = saved_model(spark, tables_dir, ckpt_id)
    split = csv_tagging.ordered_split(csv_tagging.csv_sentences(spark, tables_dir)).where(F.col("split") == "test")
    src = split.select("sentence_key", lowercase_tokens(F.col("words")).alias("lw"), "words", "tags")
    scored = tag_tokens(spark, src, model, ["sentence_key"], "lw")
    written = src.select("sentence_key", F.posexplode(F.arrays_zip("words", "tags")).alias("pos", "z")).select(
        "sentence_key", F.col("pos").cast("int").alias("pos"), F.col("z.words").alias("word"), F.col("z.tags").alias("gold")
    )
    return scored.join(written, ["sentence_key", "pos"]).select(
        "sentence_key", "pos", "word", F.col("pred").alias("predicted"), "log_prob", "gold"
    )


def request_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct request: ``source`` (text, tokens or rejected) and ``tokens``."""
    req = read_table(spark, tables_dir, "tag_requests").dropDuplicates(["request_id"])
    return requests_to_tokens(req)


def requests_to_tokens(req: DataFrame) -> DataFrame:
    use_text = has_text(F.col("text"))
    use_tokens = F.col("tokens").isNotNull() & (F.size("tokens") > 0)
    source = F.when(use_text, F.lit("text")).when(use_tokens, F.lit("tokens")).otherwise(F.lit("rejected"))
    toks = F.when(use_text, tokenize_text(F.col("text"))).when(use_tokens, F.col("tokens"))
    return req.select("request_id", source.alias("source"), toks.alias("tokens"))


def tokenize_request_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct request split into word and punctuation tokens, or its given token list."""
    return request_tokens(spark, tables_dir)


def tag_requests(spark: SparkSession, requests: DataFrame, model: SavedModel) -> DataFrame:
    """Tag accepted requests ``(request_id, source, tokens)``: lower-cased tokens, tags, unknown flags."""
    accepted = requests.where(F.col("source") != "rejected").select(
        "request_id", lowercase_tokens(F.col("tokens")).alias("toks")
    )
    scored = tag_tokens(spark, accepted, model, ["request_id"], "toks")
    return scored.select("request_id", "pos", "token", F.col("pred").alias("tag"), "unknown")


def tag_raw_sentences(spark: SparkSession, tables_dir: str, ckpt_id: int = TAGGER_CKPT, out_dir: str | None = None) -> DataFrame:
    """Tag every distinct request with the saved tagger; rejected requests written apart."""
    out = work_dir(spark, "tag_raw_sentences", out_dir)
    return tag_accepted_requests(spark, tables_dir, saved_model(spark, tables_dir, ckpt_id), out)


def tag_accepted_requests(spark: SparkSession, tables_dir: str, model: SavedModel, out: str) -> DataFrame:
    """Tag every distinct request with ``model``; rejected ones go to ``rejected`` in the output folder."""
    reqs = request_tokens(spark, tables_dir).persist()
    reqs.where(F.col("source") == "rejected").select(
        "request_id", F.lit("no text and no tokens").alias("reason")
    ).write.mode("overwrite").parquet(f"{out}/rejected")
    return tag_requests(spark, reqs, model)


def unknown_words(requests: DataFrame, vocab_words: DataFrame) -> DataFrame:
    """Per distinct lower-cased unknown token: occurrences and distinct requests."""
    toks = requests.where(F.col("source") != "rejected").select(
        "request_id", F.explode(lowercase_tokens(F.col("tokens"))).alias("token")
    )
    known = vocab_words.where(F.col("token") != UNK).select("token").distinct()
    unknown = toks.join(known, "token", "left_anti")
    return unknown.groupBy("token").agg(
        F.count(F.lit(1)).alias("occurrences"), F.count_distinct("request_id").alias("requests")
    )


def unknown_request_words(spark: SparkSession, tables_dir: str, ckpt_id: int = TAGGER_CKPT) -> DataFrame:
    """Request tokens the saved tagger's vocabulary does not know, with counts."""
    vocab = read_table(spark, tables_dir, "checkpoint_vocab").where(
        (F.col("ckpt_id") == ckpt_id) & (F.col("kind") == "word")
    )
    return unknown_words(request_tokens(spark, tables_dir), vocab)


# ------------------------------------------------------------------ language model


def _test_windows(spark, tables_dir, model: SavedModel, lanes: int, seq_length: int) -> DataFrame:
    lines = language_model_data.corpus_lines(spark, tables_dir).where(F.col("split") == "test")
    occ = language_model_data.word_occurrences(lines)
    vocab = model.words.select(F.col("token").alias("word"), F.col("id").alias("_id"))
    unk = model.words.where(F.col("token") == UNK).select("id").first()
    unk_id = int(unk["id"]) if unk else 0
    enc = occ.join(vocab, "word", "left").select("gpos", F.coalesce("_id", F.lit(unk_id)).alias("token_id"))
    return language_model_data.windows_of(language_model_data.lanes_of(enc, lanes), seq_length)


def lane_losses(spark: SparkSession, windows: DataFrame, model: SavedModel) -> DataFrame:
    """Per-window loss sums, each lane read in step order with its state carried along.

    Lanes are range-partitioned (whole lanes per task) and sorted by (step, lane); a
    task advances all of its lanes one window step at a time as one batch, keeping one
    (h, c) per lane, so memory does not grow with the lane length.
    """
    bc = _broadcast(spark, {"tensors": model.tensors})
    parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    ordered = windows.repartitionByRange(parts, "lane").sortWithinPartitions("step", "lane")
    schema = StructType(
        [StructField("lane", IntegerType()), StructField("step", LongType()), StructField("targets", LongType()), StructField("loss_sum", DoubleType())]
    )

    def run(batches):
        import pandas as pd

        p = bc.value["tensors"]
        hidden = p["lstm.weight_hh_l0"].shape[1]
        dt = p["lstm.weight_hh_l0"].dtype
        state = {}
        pending = []

        def score(rows):
            lanes = [r[0] for r in rows]
            x = np.stack([np.asarray(r[2], dtype=np.int64) for r in rows])
            y = np.stack([np.asarray(r[3], dtype=np.int64) for r in rows])
            zero = np.zeros(hidden, dtype=dt)
            h0 = np.stack([state.get(l, (zero, zero))[0] for l in lanes])
            c0 = np.stack([state.get(l, (zero, zero))[1] for l in lanes])
            hs, h, c = lstm.hidden_states(p, x, h0, c0)
            lp = lstm.output_log_probs(p, hs)
            picked = np.take_along_axis(lp, y[..., None], axis=2)[..., 0]
            for j, l in enumerate(lanes):
                state[l] = (h[j], c[j])
            return [(int(l), int(r[1]), int(y.shape[1]), float(-picked[j].astype(np.float64).sum())) for j, (l, r) in enumerate(zip(lanes, rows))]

        current = None
        for pdf in batches:
            out = []
            for lane, step, inputs, targets in zip(pdf["lane"], pdf["step"], pdf["inputs"], pdf["targets"]):
                if current is not None and step != current:
                    out.extend(score(pending))
                    pending = []
                current = step
                pending.append((lane, step, inputs, targets))
            if out:
                yield pd.DataFrame(out, columns=["lane", "step", "targets", "loss_sum"])
        if pending:
            yield pd.DataFrame(score(pending), columns=["lane", "step", "targets", "loss_sum"])

    return ordered.mapInPandas(run, schema)


def lane_test_losses(
    spark: SparkSession, tables_dir: str, ckpt_id: int = LANGUAGE_MODEL_CKPT, lanes: int = 20, seq_length: int = 30
) -> DataFrame:
    """Per lane: windows, targets and summed loss of the saved language model on the test text."""
    model = saved_model(spark, tables_dir, ckpt_id)
    per_window = lane_losses(spark, _test_windows(spark, tables_dir, model, lanes, seq_length), model)
    return per_window.groupBy("lane").agg(
        F.count(F.lit(1)).alias("windows"), F.sum("targets").alias("targets"), F.sum("loss_sum").alias("loss_sum")
    )


def language_model_test_perplexity(
    spark: SparkSession, tables_dir: str, ckpt_id: int = LANGUAGE_MODEL_CKPT, lanes: int = 20, seq_length: int = 30
) -> DataFrame:
    """Mean cross-entropy and perplexity of the saved language model on the test text."""
    per_lane = lane_test_losses(spark, tables_dir, ckpt_id, lanes, seq_length)
    agg = per_lane.agg(
        F.coalesce(F.sum("windows"), F.lit(0)).cast("long").alias("windows"),
        F.coalesce(F.sum("targets"), F.lit(0)).cast("long").alias("targets"),
        F.sum("loss_sum").alias("_ls"),
    )
    loss = F.when(F.col("targets") > 0, F.col("_ls") / F.col("targets"))
    return agg.select("windows", "targets", loss.alias("loss"), F.exp(loss).alias("perplexity"))


def generate_samples(spark: SparkSession, model: SavedModel, sample_ids: DataFrame, n_words: int, seed: int) -> DataFrame:
    """``(sample_id, step, token_id, word)`` for every requested sample id; samples run in parallel."""
    bundle = model_bundle(model)
    id_to_word = {int(r["id"]): r["token"] for r in model.words.collect()}
    bc = _broadcast(spark, {"tensors": bundle["tensors"], "id_to_word": id_to_word})
    schema = StructType(
        [StructField("sample_id", LongType()), StructField("step", IntegerType()), StructField("token_id", IntegerType()), StructField("word", StringType())]
    )

    def run(batches):
        import pandas as pd

        p, words = bc.value["tensors"], bc.value["id_to_word"]
        for pdf in batches:
            if pdf.empty:
                continue
            ids = pdf["sample_id"].to_numpy(dtype=np.int64)
            drawn = lstm.generate(p, ids, n_words, seed)
            yield pd.DataFrame(
                {
                    "sample_id": np.repeat(ids, n_words),
                    "step": np.tile(np.arange(n_words, dtype=np.int32), len(ids)),
                    "token_id": drawn.ravel().astype(np.int32),
                    "word": [words[int(t)] for t in drawn.ravel()],
                }
            )

    return sample_ids.select(F.col("sample_id").cast("long")).mapInPandas(run, schema)


def generate_text_batch(
    spark: SparkSession, tables_dir: str, ckpt_id: int = LANGUAGE_MODEL_CKPT, samples: int = 1000, n_words: int = 200, seed: int = 0
) -> DataFrame:
    """Many independent samples from the saved language model, one per sample id."""
    model = saved_model(spark, tables_dir, ckpt_id)
    ids = spark.range(0, samples, numPartitions=max(1, samples // 64)).select(F.col("id").alias("sample_id"))
    return generate_samples(spark, model, ids, n_words, seed)


def complete_requests(spark: SparkSession, requests: DataFrame, model: SavedModel, n_words: int, seed: int) -> DataFrame:
    """Let a language model read accepted requests ``(request_id, source, tokens)`` and go on writing.

    Returns ``request_id``, ``n_read``, the drawn ``words`` and the sum of their log-probabilities.
    """
    bc = _broadcast(spark, model_bundle(model))
    # Drawing takes far longer than reading, so the few bytes of requests are dealt to all tasks.
    parts = max(4 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    accepted = requests.where(F.col("source") != "rejected").select("request_id", "tokens").repartition(parts, "request_id")

    def run(batches):
        import pandas as pd

        b = bc.value
        words, unk = b["words"], b["unk"]
        names = np.empty(len(words), dtype=object)
        names[list(words.values())] = list(words)
        for pdf in batches:
            for start in range(0, len(pdf), 1024):
                part = pdf.iloc[start : start + 1024]
                texts = [np.array([words.get(t, unk) for t in toks], dtype=np.int64) for toks in part["tokens"]]
                drawn, log_prob = lstm.complete(b["tensors"], texts, part["request_id"].to_numpy(), n_words, seed)
                yield pd.DataFrame(
                    {"request_id": part["request_id"].to_numpy(), "n_read": [len(t) for t in texts], "words": list(names[drawn]), "log_prob": log_prob}
                )

    return accepted.mapInPandas(run, "request_id long, n_read int, words array<string>, log_prob double")


def complete_request_text(
    spark: SparkSession, tables_dir: str, ckpt_id: int = LANGUAGE_MODEL_CKPT, n_words: int = 200, seed: int = 0
) -> DataFrame:
    """Every distinct request continued by ``n_words`` words that the saved language model draws."""
    return complete_requests(spark, request_tokens(spark, tables_dir), saved_model(spark, tables_dir, ckpt_id), n_words, seed)


def write_sample_texts(drawn: DataFrame, path: str) -> None:
    """Write one text file per sample: a newline for <eos>, every other word with one space after it.

    The text writer ends a record with its line separator, so a text's last character, which is
    a newline or a space, is written as that separator.
    """
    texts = drawn.groupBy("sample_id").agg(F.array_sort(F.collect_list(F.struct("step", "word"))).alias("w")).select(
        "sample_id", F.array_join(F.transform("w", lambda x: detokenize_piece(x["word"], EOS)), "").alias("t")
    )
    for last, mode in (("\n", "overwrite"), (" ", "append")):
        ending = texts.where(F.col("t").endswith(last)).select("sample_id", F.expr("left(t, length(t) - 1)").alias("value"))
        ending.repartition("sample_id").write.mode(mode).partitionBy("sample_id").option("lineSep", last).text(path)


def sample_language_model_text(
    spark: SparkSession,
    tables_dir: str,
    ckpt_id: int = LANGUAGE_MODEL_CKPT,
    samples: int = 1,
    n_words: int = 200,
    seed: int = 0,
    out_dir: str | None = None,
) -> DataFrame:
    """Draw ``samples`` texts of ``n_words`` words and write one text file per sample."""
    out = work_dir(spark, "sample_language_model_text", out_dir)
    model = saved_model(spark, tables_dir, ckpt_id)
    ids = spark.range(0, samples).select(F.col("id").alias("sample_id"))
    drawn = generate_samples(spark, model, ids, n_words, seed).persist()
    write_sample_texts(drawn, f"{out}/text")
    return drawn.select("sample_id", "step", "word")


# -------------------------------------------------------------------- word vectors


def export_word_vectors(spark: SparkSession, tables_dir: str, ckpt_id: int = TAGGER_CKPT, out_dir: str | None = None) -> DataFrame:
    """Write the saved tagger's word vectors as a vector text file and return what the file holds.

    One line per word in id order: the word, then its numbers, separated by single spaces. Words that
    such a line can't hold, with a space or a line ending in them, go to ``left_out``. Both the file and
    the model it comes from fit one task.
    """
    import pandas as pd

    out = work_dir(spark, "export_word_vectors", out_dir)
    model = saved_model(spark, tables_dir, ckpt_id)
    weights = model.tensors["embedding.weight"].astype(np.float32)
    vectors = spark.createDataFrame(pd.DataFrame({"id": np.arange(len(weights)), "vector": weights.tolist()}), "id long, vector array<float>")
    fits = ~F.col("token").rlike("[ \\n\\r]")
    model.words.where(~fits).write.mode("overwrite").parquet(f"{out}/left_out")
    # A float's text is the shortest that reads back as the same float.
    line = F.concat_ws(" ", "token", F.col("vector").cast("array<string>"))
    lines = model.words.where(fits).join(vectors, "id").select("id", line.alias("value"))
    lines.repartition(1).sortWithinPartitions("id").select("value").write.mode("overwrite").text(f"{out}/vectors")
    parsed = parse_vector_lines(read_text_lines(spark, f"{out}/vectors"), weights.shape[1])
    return pick_vectors(parsed).select("token", "line_no", "vector")
