"""Removing lines that another line of the corpus makes superfluous, as it is equal or one edit away.

Two lines that differ by one inserted, deleted or replaced character agree in their first or in
their second half. So every line is cut into two segments, which are looked up among the lines
of the same length and of one character less; for these, the segments are cut as the shorter
line has them. Lines found together are compared by bit-parallel edit distance.

A segment that very many lines share would pair them all. There the other half is cut again in
the same way, until few lines agree in all but a short rest.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import checkpoint_root
from .prefilter import may_match

_GROUP = 32
_SHORT = 4


def within_one_edit(a: Column, b: Column) -> Column:
    """Whether two texts differ by at most one inserted, deleted or replaced character.

    The band around the diagonal of the distance matrix is three cells wide. Bit ``i`` of the
    first state says that the texts agree up to here with an offset of ``i - 1`` and no edit,
    that of the second with one edit. Each character of ``a`` is compared with the three of
    ``b`` in the band at once, and shifts carry the edits over.
    """

    def compare(chars: Column) -> Column:
        a, b = chars["a"], chars["b"]

        def step(state: Column, i: Column) -> Column:
            here = F.get(a, i)
            same = F.lit(0)
            for bit in range(3):
                same = same.bitwiseOR(F.when(F.get(b, i + bit - 1) == here, 1 << bit).otherwise(0))
            exact = state["exact"].bitwiseAND(same)
            kept = state["edited"].bitwiseAND(same)
            replaced, deleted, inserted = state["exact"], F.shiftright(state["exact"], 1), F.shiftleft(exact, 1)
            edited = kept.bitwiseOR(replaced).bitwiseOR(deleted).bitwiseOR(inserted)
            return F.struct(exact.alias("exact"), edited.alias("edited"))

        start = F.struct(F.lit(2).alias("exact"), F.lit(4).alias("edited"))
        places = F.when(F.size(a) > 0, F.sequence(F.lit(0), F.size(a) - 1)).otherwise(F.array().cast("array<int>"))
        end = F.call_function("shiftleft", F.lit(1), F.size(b) - F.size(a) + 1)
        return F.aggregate(places, start, step, lambda s: s["exact"].bitwiseOR(s["edited"]).bitwiseAND(end) != 0)

    chars = F.struct(_characters(a).alias("a"), _characters(b).alias("b"))
    return (F.abs(F.length(a) - F.length(b)) <= 1) & F.exists(F.array(chars), compare)


def _characters(text: Column) -> Column:
    return F.filter(F.split(text, ""), lambda c: c != "")


def _halves(rest: Column, longer: Column, key: Column) -> list[tuple[Column, Column]]:
    """Both ways to go on from lines that agree under ``key`` up to ``rest``: a new key that one half
    of it joins, and the other half. ``longer`` is 1 for lines looked up among shorter ones."""
    length = F.length(rest) - longer
    first = F.floor(length / 2).cast("int")
    second = length - first
    head, tail = F.substring(rest, F.lit(1), first), F.substring(rest, F.length(rest) - second + 1, second)
    return [
        (F.xxhash64(key, F.lit(1), head), F.substring(rest, first + 1, F.length(rest))),
        (F.xxhash64(key, F.lit(2), tail), F.substring(rest, F.lit(1), F.length(rest) - second)),
    ]


def _begin(text: Column, longer: int) -> list[tuple[Column, Column]]:
    """The halves of a whole line, looked up among lines with ``longer`` characters less."""
    return _halves(text, F.lit(longer), F.xxhash64(F.length(text) - longer))


def segment_keys(text: Column) -> Column:
    """Struct of a line's four segment keys, two for its own length and two for the length below."""
    return F.struct(*[key.alias(f"key{longer}{half}") for longer in (0, 1) for half, (key, _) in enumerate(_begin(text, longer))])


def _shared(rows: DataFrame) -> DataFrame:
    """Rows whose key at least two different lines have, one of them as its own length; adds ``n``."""
    key = Window.partitionBy("key")
    return (
        rows.withColumn("n", F.count("*").over(key))
        .withColumn("shortest", F.min("longer").over(key))
        .where("n > 1 and shortest = 0")
        .drop("shortest")
    )


def similar_lines(keys: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of ids of different lines within one edit.

    ``keys`` has one row per line, ``line`` and its ``segment_keys``. ``texts`` has ``line`` and
    ``text`` and may repeat lines; only lines that share a segment are taken from it.
    """
    sides = [(longer, half) for longer in (0, 1) for half in (0, 1)]
    probes = [F.struct(F.lit(x).alias("longer"), F.lit(h).alias("half"), F.col(f"key{x}{h}").alias("key")) for x, h in sides]
    hits = _shared(keys.select("line", F.inline(F.array(*probes)))).checkpoint()
    lines = hits.select("line").distinct()
    known = may_match(texts, "line", lines).dropDuplicates(["line"])
    rest = F.coalesce(*[F.when((F.col("longer") == x) & (F.col("half") == h), _begin(F.col("text"), x)[h][1]) for x, h in sides])
    rows = hits.join(known, "line").select("line", "longer", "key", "n", rest.alias("rest"))
    found = []
    while True:
        rows = rows.checkpoint()
        few = (F.col("n") <= _GROUP) | (F.length("rest") - F.col("longer") <= _SHORT)
        one = rows.where(few & (F.col("longer") == 0)).select("key", F.col("line").alias("a"), F.col("rest").alias("rest_a"))
        two = rows.where(few).select("key", F.col("line").alias("b"), F.col("rest").alias("rest_b"), "longer")
        pairs = one.join(two, "key").where("(longer = 1 or a < b) and a <> b").where(within_one_edit(F.col("rest_a"), F.col("rest_b")))
        found.append(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")))
        many = rows.where(~few)
        if many.isEmpty():
            break
        parts = [F.struct(k.alias("key"), r.alias("rest")) for k, r in _halves(F.col("rest"), F.col("longer"), F.col("key"))]
        rows = _shared(many.select("line", "longer", F.inline(F.array(*parts))))
    links = found[0]
    for more in found[1:]:
        links = links.union(more)
    return links.distinct()


def superfluous(links: DataFrame, order: DataFrame) -> DataFrame:
    """``(line)``: linked lines that can go, as each of them has a link to one that stays.

    Of the undecided lines, those that come before all linked ones by ``order`` (``line``, ``place``)
    stay, and what they are linked to goes. After ten rounds the order by id decides: ids are hashes,
    so a few more rounds are enough however long a chain of similar lines is.
    """
    places = order.select("line", F.struct("place", "line").alias("place"))
    both = links.union(links.select("b", "a")).toDF("line", "other")
    edges = both.join(places.withColumnRenamed("place", "own"), "line").join(places.toDF("other", "its"), "other").checkpoint()
    gone = [edges.select("line").where("false")]
    while not edges.isEmpty():
        own, its = ("own", "its") if len(gone) <= 10 else ("line", "other")
        stays = edges.groupBy("line").agg(F.min(own).alias("first"), F.min(its).alias("next")).where("first < next").select("line")
        goes = edges.join(stays, "line").select(F.col("other").alias("line")).distinct().checkpoint()
        gone.append(goes)
        # A line that stays has lost all its neighbours, so taking these out decides it too.
        left = edges.join(goes, "line", "left_anti").join(goes.withColumnRenamed("line", "other"), "other", "left_anti")
        edges = left.select("line", "other", "own", "its").checkpoint()
    return functools.reduce(DataFrame.union, gone)


def without_repeated_lines(docs: DataFrame, least_chars: int = 20) -> DataFrame:
    """``docs`` without the lines that another line of the corpus makes superfluous.

    Reads ``doc_id`` and ``text`` and returns all columns, plus ``n_lines`` and ``n_removed``, which take
    the place of columns with these names. Of equal lines, the first one stays: that of the smallest id,
    and the uppermost of its document. A line also goes if it is one edit away from a line that stays,
    an earlier one but for long chains of similar lines, unless it has less than ``least_chars`` characters, as short lines resemble
    each other by chance. Blank lines stay. Every document keeps its row, with an empty text if nothing
    is left; null and empty texts stay as they are, and so do rows without an id. Rows that repeat a
    ``doc_id`` count as one document.
    """
    checkpoint_root(docs.sparkSession)
    split = F.split("text", "\n")
    lines = (
        docs.where("doc_id is not null and text is not null")
        .select("doc_id", F.posexplode(split).alias("at", "text"))
        .where(F.trim("text") != "")
        .withColumn("line", F.xxhash64("text"))
    )
    place = F.struct("doc_id", "at")
    is_long = F.length("text") >= least_chars
    keys = F.when(is_long, segment_keys(F.col("text")))
    keyed = lines.select("line", place.alias("place"), is_long.alias("is_long"), keys.alias("keys")).select("line", "place", "is_long", "keys.*")
    of_line = [F.first(c).alias(c) for c in keyed.columns[2:]]
    firsts = keyed.groupBy("line").agg(F.min("place").alias("first"), F.count("*").alias("n"), *of_line).checkpoint()
    long_firsts = firsts.where("is_long").drop("is_long")
    links = similar_lines(long_firsts, lines.where(is_long).select("line", "text")).checkpoint()
    late = superfluous(links, firsts.select("line", F.col("first").alias("place"))).withColumn("late", F.lit(True))
    doubtful = firsts.join(late, "line", "left").where("n > 1 or late").select("line", "first", "late")
    drop = (
        lines.select("doc_id", "at", "line")
        .join(doubtful, "line")
        .where(F.col("late") | (F.col("first") < place))
        .groupBy("doc_id")
        .agg(F.collect_set("at").alias("at"))
        .select("doc_id", F.struct("at").alias("gone"))
    )
    own = [F.col(f"docs.`{c}`") for c in docs.columns if c not in ("text", "n_lines", "n_removed")]
    text, gone = F.col("docs.text"), F.col("dropped.gone.at")
    kept = F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains(gone, i))
    return (
        docs.alias("docs")
        .join(drop.alias("dropped"), F.col("docs.doc_id") == F.col("dropped.doc_id"), "left")
        .select(
            *own,
            F.when(gone.isNull(), text).otherwise(F.array_join(kept, "\n")).alias("text"),
            F.coalesce(F.size(F.split(text, "\n")), F.lit(0)).alias("n_lines"),
            F.coalesce(F.size(gone), F.lit(0)).alias("n_removed"),
        )
        .select(*[c for c in docs.columns if c not in ("n_lines", "n_removed")], "n_lines", "n_removed")
    )
