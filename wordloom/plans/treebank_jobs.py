"""Jobs over the treebank (sentences with coarse and fine tags) and pretrained vectors.

They feed the bidirectional tagger: sentence loading with quarantine, the word and tag
vocabularies, batching, padding, vector alignment and coverage measures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.tags import PAD, UNK
from ..functions.text import lowercase_tokens
from ..operators.ordering import range_sorted, with_global_rank
from ..operators.vocab import frequency_vocab
from ..session import read_table, work_dir
from ..sources.treebank import parse_treebank, well_formed
from ..sources.vectors import parse_vector_lines, pick_vectors

BATCH_SIZE = 128
WORD_PAD_ID = 1
TAG_PAD_ID = 0


def treebank_sentences(spark: SparkSession, tables_dir: str, *splits: str) -> DataFrame:
    """Well-formed treebank sentences ``(split, file, first_line_no, words, udtags, ptbtags)``.

    With ``splits``, only their lines are read; a file belongs to one split.
    """
    lines = read_table(spark, tables_dir, "treebank_lines")
    return well_formed(parse_treebank(lines.where(F.col("split").isin(*splits)) if splits else lines))


def load_treebank(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse treebank lines into sentences; malformed sentences go to a quarantine table.

    Writes ``sentences`` partitioned by split and ``malformed`` (file, first line) under
    the output folder; returns the sentence table read back.
    """
    out = work_dir(spark, "load_treebank", out_dir)
    parsed = parse_treebank(read_table(spark, tables_dir, "treebank_lines")).persist()
    parsed.where(F.col("malformed")).select("split", "file", "first_line_no").write.mode("overwrite").parquet(
        f"{out}/malformed"
    )
    well_formed(parsed).write.mode("overwrite").partitionBy("split").parquet(f"{out}/sentences")
    parsed.unpersist()
    back = spark.read.parquet(f"{out}/sentences")
    return back.select("split", "file", "first_line_no", "words", "udtags", "ptbtags")


def lower_sentences(sentences: DataFrame) -> DataFrame:
    return sentences.withColumn("words", lowercase_tokens(F.col("words")))


def word_vocabulary(sentences: DataFrame, min_freq: int = 2) -> DataFrame:
    """The tagger's word vocabulary from lower-cased train words: <unk>=0, <pad>=1, then by frequency."""
    train_words = lower_sentences(sentences.where(F.col("split") == "train")).select(
        F.explode("words").alias("token")
    )
    return frequency_vocab(train_words, "token", min_freq, (UNK, PAD))


def fine_tag_vocabulary(sentences: DataFrame) -> DataFrame:
    """Fine-tag ids by train frequency with <pad>=0 and no unknown tag; column ``tag``."""
    train_tags = sentences.where(F.col("split") == "train").select(F.explode("ptbtags").alias("tag"))
    return frequency_vocab(train_tags, "tag", 1, (PAD,))


def frequency_vocabulary(spark: SparkSession, tables_dir: str, min_freq: int = 2) -> DataFrame:
    """Lower-cased train words seen at least twice, after <unk> and <pad>."""
    return word_vocabulary(treebank_sentences(spark, tables_dir, "train"), min_freq)


def tag_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fine-tag label ids by train frequency, <pad> first."""
    return fine_tag_vocabulary(treebank_sentences(spark, tables_dir, "train"))


def sentence_tokens(sentences: DataFrame) -> DataFrame:
    """One row per token: ``split, file, first_line_no, pos, word (lower-cased), udtag, tag``."""
    z = F.arrays_zip(lowercase_tokens(F.col("words")).alias("w"), F.col("udtags").alias("u"), F.col("ptbtags").alias("t"))
    return sentences.select("split", "file", "first_line_no", F.posexplode(z).alias("pos", "z")).select(
        "split",
        "file",
        "first_line_no",
        F.col("pos").cast("int").alias("pos"),
        F.col("z.w").alias("word"),
        F.col("z.u").alias("udtag"),
        F.col("z.t").alias("tag"),
    )


def encode_treebank_tokens(tokens: DataFrame, words: DataFrame, tags: DataFrame) -> DataFrame:
    """Attach ``word_id`` (missing words take <unk> = 0) and ``tag_id`` (null when unknown)."""
    w = words.select(F.col("token").alias("word"), F.col("id").alias("word_id"))
    t = tags.select("tag", F.col("id").alias("tag_id"))
    joined = tokens.join(w, "word", "left").join(t, "tag", "left")
    return joined.withColumn("word_id", F.coalesce("word_id", F.lit(0)))


def flatten_treebank_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train sentences as one row per token with word and fine-tag ids; no padding rows."""
    sentences = treebank_sentences(spark, tables_dir, "train").persist()
    words, tags = word_vocabulary(sentences), fine_tag_vocabulary(sentences)
    tokens = sentence_tokens(sentences.where(F.col("split") == "train"))
    return encode_treebank_tokens(tokens, words, tags).select(
        "file", "first_line_no", "pos", "word", "word_id", "tag", "tag_id"
    )


def sentence_length_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentences and tokens per split and sentence length."""
    s = treebank_sentences(spark, tables_dir).select("split", F.size("words").alias("length"))
    return s.groupBy("split", "length").agg(
        F.count(F.lit(1)).alias("sentences"), F.sum("length").cast("long").alias("tokens")
    )


def assign_length_buckets(sentences: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Evaluation batches: per split, rank by (length, file, first_line_no); batch = rank div size.

    The rank is global over (split, ...) and made per-split by subtracting each split's
    first rank (a one-row-per-split table).
    """
    s = sentences.withColumn("length", F.size("words"))
    ranked = with_global_rank(range_sorted(s, ["split", "length", "file", "first_line_no"]), "_g")
    starts = ranked.groupBy("split").agg(F.min("_g").alias("_s"))
    return ranked.join(F.broadcast(starts), "split").withColumn(
        "batch_id", F.floor((F.col("_g") - F.col("_s")) / batch_size).cast("long")
    ).drop("_g", "_s")


def length_buckets(spark: SparkSession, tables_dir: str, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Treebank sentences in evaluation batches of 128 sentences of similar length, per split."""
    b = assign_length_buckets(treebank_sentences(spark, tables_dir), batch_size)
    return b.select("split", "file", "first_line_no", "length", "batch_id")


def shuffled_batches(sentences: DataFrame, batch_size: int, pool_batches: int, epochs: int, seed: int) -> DataFrame:
    """Batches of similar length in a new order for every epoch: ``(epoch, file, first_line_no, length, pool, batch_id)``.

    Each epoch puts all sentences (``file``, ``first_line_no``, ``length``) in a random order and cuts it into
    pools of ``pool_batches`` batches. A pool is sorted by length, cut into batches, and these come in random
    order. All random numbers are hashes of the seed, the epoch and the row, so the same seed gives the same
    batches however the data is divided. Windows run over one pool at a time.
    """
    n = sentences.count()
    drawn = lambda *what: F.xxhash64(F.lit(seed), "epoch", *what)
    each = sentences.select("file", "first_line_no", "length", F.explode(F.sequence(F.lit(1), F.lit(epochs))).alias("epoch"))
    each = each.withColumn("_drawn", drawn("file", "first_line_no"))
    ranked = with_global_rank(range_sorted(each, ["epoch", "_drawn", "file", "first_line_no"]), "_rank")
    pooled = ranked.withColumn("pool", F.floor((F.col("_rank") - (F.col("epoch") - 1) * n) / (batch_size * pool_batches)).cast("int"))
    pool = Window.partitionBy("epoch", "pool")
    place = F.row_number().over(pool.orderBy("length", "_drawn", "file", "first_line_no"))
    cut = pooled.withColumn("_batch", F.floor((place - 1) / batch_size))
    shuffled = F.dense_rank().over(pool.orderBy(drawn("pool", "_batch"), "_batch")) - 1
    return cut.withColumn("batch_id", F.col("pool").cast("long") * pool_batches + shuffled).select(
        "epoch", "file", "first_line_no", "length", "pool", "batch_id"
    )


def shuffled_training_batches(
    spark: SparkSession, tables_dir: str, batch_size: int = BATCH_SIZE, pool_batches: int = 100, epochs: int = 10, seed: int = 0
) -> DataFrame:
    """The treebank's train sentences in shuffled batches of similar length for ten training epochs."""
    train = treebank_sentences(spark, tables_dir, "train").select("file", "first_line_no", F.size("words").alias("length"))
    return shuffled_batches(train, batch_size, pool_batches, epochs, seed)


def pad_batches(spark: SparkSession, tables_dir: str, batch_size: int = BATCH_SIZE, split: str = "valid") -> DataFrame:
    """Validation sentences encoded to word and tag ids, right-padded to their batch's longest.

    A sentence holding a tag outside the tag vocabulary is left out (batches keep
    their numbers). The batch maximum is a window over one batch (at most
    ``batch_size`` rows), so no group is unbounded.
    """
    sentences = treebank_sentences(spark, tables_dir, "train", "valid").persist()
    words, tags = word_vocabulary(sentences), fine_tag_vocabulary(sentences)
    batched = assign_length_buckets(sentences.where(F.col("split") == split), batch_size)
    tokens = encode_treebank_tokens(sentence_tokens(batched), words, tags)
    keys = ["file", "first_line_no"]
    regrouped = tokens.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("pos", "word_id", "tag_id"))).alias("t"),
        F.count_if(F.col("tag_id").isNull()).alias("_missing"),
    )
    kept = batched.select(*keys, "batch_id", "length").join(regrouped, keys).where(F.col("_missing") == 0)
    longest = F.max("length").over(Window.partitionBy("batch_id"))
    padded = kept.withColumn("_max", longest)
    pad_n = F.col("_max") - F.col("length")
    return padded.select(
        "batch_id",
        "file",
        "first_line_no",
        "length",
        F.concat(F.col("t.word_id"), F.array_repeat(F.lit(WORD_PAD_ID), pad_n)).alias("ids"),
        F.concat(F.col("t.tag_id"), F.array_repeat(F.lit(TAG_PAD_ID), pad_n)).alias("tag_ids"),
    )


def corpus_stats(spark: SparkSession, tables_dir: str, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Sentences, tokens and batches per split, and the three vocabulary sizes."""
    sentences = treebank_sentences(spark, tables_dir).persist()
    splits = spark.createDataFrame([("train",), ("valid",), ("test",)], "split string")
    per = sentences.groupBy("split").agg(
        F.count(F.lit(1)).alias("sentences"), F.sum(F.size("words")).cast("long").alias("tokens")
    )
    per = splits.join(per, "split", "left").select(
        "split",
        F.coalesce("sentences", F.lit(0)).cast("long").alias("sentences"),
        F.coalesce("tokens", F.lit(0)).cast("long").alias("tokens"),
    ).withColumn("batches", F.ceil(F.col("sentences") / batch_size).cast("long"))
    long_form = per.unpivot("split", ["sentences", "tokens", "batches"], "metric", "value")
    n_words = word_vocabulary(sentences).count()
    n_ud = sentences.where(F.col("split") == "train").select(F.explode("udtags")).distinct().count() + 1
    n_ptb = fine_tag_vocabulary(sentences).count()
    sizes = spark.createDataFrame(
        [("all", "word_vocab", n_words), ("all", "udtag_vocab", n_ud), ("all", "ptbtag_vocab", n_ptb)],
        "split string, metric string, value long",
    )
    return long_form.unionByName(sizes)


def majority_tag_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy per split of always predicting the most frequent train fine tag."""
    tokens = sentence_tokens(treebank_sentences(spark, tables_dir)).select("split", "tag").persist()
    top = (
        tokens.where(F.col("split") == "train")
        .groupBy("tag")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("tag").asc())
        .first()
    )
    majority = top["tag"] if top else None
    hit = (F.col("tag") == F.lit(majority)) if majority is not None else F.lit(False)
    return tokens.groupBy("split").agg(
        F.count(F.lit(1)).alias("tokens"), F.count_if(hit).alias("_hits")
    ).select(
        "split",
        F.lit(majority).cast("string").alias("tag"),
        "tokens",
        (F.col("_hits") / F.col("tokens")).alias("accuracy"),
    )


def vocabulary_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per split: tokens and distinct words, and how many of them the train vocabulary knows."""
    sentences = treebank_sentences(spark, tables_dir).persist()
    vocab = word_vocabulary(sentences).where(F.col("id") >= 2).select(
        F.col("token").alias("word"), F.lit(True).alias("_known")
    )
    tokens = sentence_tokens(sentences).select("split", "word").join(vocab, "word", "left")
    known = F.coalesce(F.col("_known"), F.lit(False))
    per_word = tokens.groupBy("split", "word").agg(F.count(F.lit(1)).alias("n"), F.max(known).alias("k"))
    return per_word.groupBy("split").agg(
        F.sum("n").cast("long").alias("tokens"),
        F.sum(F.when(F.col("k"), F.col("n")).otherwise(0)).cast("long").alias("known_tokens"),
        F.count(F.lit(1)).alias("types"),
        F.count_if(F.col("k")).alias("known_types"),
    ).select(
        "split",
        "tokens",
        "known_tokens",
        F.when(F.col("tokens") > 0, F.col("known_tokens") / F.col("tokens")).alias("token_coverage"),
        "types",
        "known_types",
    )


def approx_sentence_length_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile sentence length per split (approximate), exact maximum.

    ``percentile_approx`` keeps a bounded summary per task and merges them; the rank
    error is at most n / accuracy.
    """
    qs = [0.5, 0.9, 0.99]
    s = treebank_sentences(spark, tables_dir).select("split", F.size("words").alias("length"))
    agg = s.groupBy("split").agg(
        F.percentile_approx("length", qs, accuracy).alias("est"), F.max("length").alias("max_length")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("est").alias("e"))
    return agg.select("split", "max_length", F.explode(pairs).alias("p")).select(
        "split",
        F.col("p.q").alias("q"),
        F.col("p.e").cast("int").alias("length_estimate"),
        F.col("max_length").cast("int").alias("max_length"),
    )


# ---------------------------------------------------------------- vectors


def load_word_vectors(spark: SparkSession, tables_dir: str, dim: int = 100, out_dir: str | None = None) -> DataFrame:
    """One ``dim``-wide float vector per token; rejected lines and a repeat count written apart."""
    out = work_dir(spark, "load_word_vectors", out_dir)
    parsed = parse_vector_lines(read_table(spark, tables_dir, "vector_lines"), dim).persist()
    parsed.where(F.col("reason").isNotNull()).select("line_no", "token", "reason").write.mode("overwrite").parquet(
        f"{out}/rejected"
    )
    vectors = pick_vectors(parsed)
    vectors.write.mode("overwrite").parquet(f"{out}/vectors")
    back = spark.read.parquet(f"{out}/vectors")
    valid = parsed.where(F.col("reason").isNull()).count()
    distinct = back.count()
    spark.createDataFrame([{"valid_lines": valid, "tokens": distinct, "repeated_left_out": valid - distinct}]).write.mode(
        "overwrite"
    ).json(f"{out}/report")
    parsed.unpersist()
    return back.select("token", "line_no", "vector")


def word_vectors(spark: SparkSession, tables_dir: str, dim: int = 100) -> DataFrame:
    return pick_vectors(parse_vector_lines(read_table(spark, tables_dir, "vector_lines"), dim))


def seeded_normal_vector(token, seed: int, dim: int):
    """``dim`` standard-normal floats fixed by (seed, token, index): Box-Muller over two
    64-bit hashes, so the values never depend on partitioning."""
    two_53 = float(1 << 53)
    mask = (1 << 53) - 1

    def uniform(i, stream):
        h = F.xxhash64(F.lit(seed), token, i, F.lit(stream)).bitwiseAND(F.lit(mask))
        return (h.cast("double") + F.lit(0.5)) / F.lit(two_53)

    return F.transform(
        F.sequence(F.lit(0), F.lit(dim - 1)),
        lambda i: (F.sqrt(F.lit(-2.0) * F.log(uniform(i, 1))) * F.cos(F.lit(6.283185307179586) * uniform(i, 2))).cast(
            "float"
        ),
    )


def align_vectors(vocab: DataFrame, vectors: DataFrame, seed: int = 0, dim: int = 100) -> DataFrame:
    """Each vocabulary id's vector: zeros for <pad>, the pretrained one, or seeded normal values."""
    joined = vocab.select("token", "id").join(vectors.select("token", F.col("vector").alias("_v")), "token", "left")
    source = (
        F.when(F.col("token") == PAD, F.lit("zero"))
        .when(F.col("_v").isNotNull(), F.lit("pretrained"))
        .otherwise(F.lit("random"))
    )
    vector = (
        F.when(F.col("token") == PAD, F.array_repeat(F.lit(0.0).cast("float"), dim))
        .when(F.col("_v").isNotNull(), F.col("_v"))
        .otherwise(seeded_normal_vector(F.col("token"), seed, dim))
    )
    return joined.select("id", "token", source.alias("source"), vector.alias("vector"))


def align_pretrained_vectors(spark: SparkSession, tables_dir: str, seed: int = 0, dim: int = 100) -> DataFrame:
    """Tagger vocabulary ids with pretrained, random (seeded) or zero vectors."""
    vocab = frequency_vocabulary(spark, tables_dir)
    return align_vectors(vocab, word_vectors(spark, tables_dir, dim), seed, dim)


def embed_tokens(spark: SparkSession, tables_dir: str, seed: int = 0, dim: int = 100) -> DataFrame:
    """Every train token with the aligned vector of its word id."""
    sentences = treebank_sentences(spark, tables_dir, "train").persist()
    words, tags = word_vocabulary(sentences), fine_tag_vocabulary(sentences)
    tokens = encode_treebank_tokens(sentence_tokens(sentences.where(F.col("split") == "train")), words, tags)
    vectors = align_vectors(words, word_vectors(spark, tables_dir, dim), seed, dim).select(
        F.col("id").alias("word_id"), "vector"
    )
    return tokens.join(vectors, "word_id", "left").select("file", "first_line_no", "pos", "word_id", "vector")


def vector_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of vocabulary words, and of train tokens, that have a pretrained vector."""
    sentences = treebank_sentences(spark, tables_dir, "train").persist()
    vocab = word_vocabulary(sentences).where(F.col("id") >= 2).select(F.col("token").alias("word"))
    has_vec = word_vectors(spark, tables_dir).select(F.col("token").alias("word"), F.lit(True).alias("_v"))
    vocab_flag = vocab.join(has_vec, "word", "left").select("word", F.coalesce("_v", F.lit(False)).alias("hv"))
    words = vocab_flag.agg(F.count(F.lit(1)).alias("vocab_words"), F.count_if("hv").alias("with_vector"))
    train = sentence_tokens(sentences.where(F.col("split") == "train")).select("word")
    tok = train.join(vocab_flag.where("hv").select("word", "hv"), "word", "left").agg(
        F.count(F.lit(1)).alias("train_tokens"), F.count_if(F.coalesce("hv", F.lit(False))).alias("tokens_with_vector")
    )
    w, t = words.first(), tok.first()
    row = (
        int(w["vocab_words"]),
        int(w["with_vector"]),
        (w["with_vector"] / w["vocab_words"]) if w["vocab_words"] else None,
        int(t["train_tokens"]),
        int(t["tokens_with_vector"]),
        (t["tokens_with_vector"] / t["train_tokens"]) if t["train_tokens"] else None,
    )
    return spark.createDataFrame(
        [row],
        "vocab_words long, with_vector long, word_share double, train_tokens long, tokens_with_vector long, token_share double",
    )


def tag_ambiguity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased train words seen with more than one fine tag, with per-tag counts.

    These are the words a context-free tagger must get wrong some of the time; the
    share of their tokens bounds what reading words alone can reach.
    """
    tokens = sentence_tokens(treebank_sentences(spark, tables_dir, "train").where(F.col("split") == "train"))
    per_tag = tokens.groupBy("word", "tag").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_tag.groupBy("word")
        .agg(
            F.count(F.lit(1)).alias("n_tags"),
            F.sum("n").cast("long").alias("tokens"),
            F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("neg"), "tag", "n"))).alias("t"),
        )
        .where(F.col("n_tags") > 1)
        .select(
            "word",
            F.col("n_tags").cast("int").alias("n_tags"),
            "tokens",
            F.transform("t", lambda x: x["tag"]).alias("tags"),
            F.transform("t", lambda x: x["n"]).alias("tag_tokens"),
        )
    )
