"""Language identification with bit-sliced Bloom filters.

Every language has a Bloom filter of its typical character n-grams. The filters are stored
bit-sliced: slot ``s`` of the table holds one bit per language, so looking up an n-gram's
slots and AND-ing them gives all languages that contain it in one step. A text goes to the
language whose filter holds most of its n-grams, after taking off the hits that the filter's
false-positive rate explains.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import ensure_workers_can_import
from .char_grams import gram_hashes

UNDETERMINED = "und"
_SLOT_BITS = 20
_PROBES = 3
_LETTER = regex.compile(r"\p{L}")


@dataclass
class LanguageFilters:
    """``table[slot, language // 64]`` has bit ``language % 64`` set if the slot is taken."""

    languages: list[str]
    table: np.ndarray
    gram: int

    @classmethod
    def build(cls, languages: list[str], grams: Sequence[np.ndarray], gram: int) -> LanguageFilters:
        table = np.zeros((1 << _SLOT_BITS, max(1, -(-len(languages) // 64))), np.uint64)
        for i, hashes in enumerate(grams):
            for slots in _slots(np.asarray(hashes, np.int64).astype(np.uint64)):
                table[slots, i // 64] |= np.uint64(1 << (i % 64))
        return cls(languages, table, gram)

    def _bit(self, masks: np.ndarray, i: int) -> np.ndarray:
        return (masks[:, i // 64] >> np.uint64(i % 64)) & np.uint64(1) != 0

    def predict(self, texts: Sequence[str | None]) -> tuple[list[str], np.ndarray]:
        """The language of each text, and its share of all languages' corrected hits."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        total = np.zeros(len(texts))
        hits = np.zeros((len(texts), len(self.languages)))
        for owner, h in gram_hashes(texts, self.gram):
            total += np.bincount(owner, minlength=len(texts))
            masks = np.bitwise_and.reduce([self.table[s] for s in _slots(h)])
            for i in range(len(self.languages)):
                hits[:, i] += np.bincount(owner[self._bit(masks, i)], minlength=len(texts))
        false_rate = np.array([self._bit(self.table, i).mean() ** _PROBES for i in range(len(self.languages))])
        real = np.maximum(0, (hits - total[:, None] * false_rate) / np.maximum(1e-9, 1 - false_rate))
        sums = real.sum(axis=1)
        best = real.argmax(axis=1)
        score = np.where(sums > 0, real.max(axis=1) / np.maximum(sums, 1e-9), 1 / len(self.languages))
        known = np.array([bool(t and _LETTER.search(t)) for t in texts], bool)
        return [self.languages[b] if k else UNDETERMINED for b, k in zip(best, known)], np.where(known, score, 0.0)


def _slots(h: np.ndarray) -> list[np.ndarray]:
    low = np.uint64((1 << _SLOT_BITS) - 1)
    return [((h >> np.uint64(_SLOT_BITS * j)) & low).astype(np.int64) for j in range(_PROBES)]


def train_language_filters(
    labelled: DataFrame,
    gram: int = 4,
    docs_per_language: int = 3000,
    grams_per_language: int = 20_000,
    typical: float = 0.5,
) -> LanguageFilters:
    """Learn one filter per value of ``lang`` from the columns ``text`` and ``lang``.

    About ``docs_per_language`` documents of each language are read, chosen by a hash of
    their text. An n-gram is typical of a language if it is there at least ``typical`` times
    as frequent as in the language that uses it most; the ``grams_per_language`` most
    frequent of these fill the filter. Both bounds keep the model's size fixed. Rows without
    text or language teach nothing. Languages are ordered by falling number of documents,
    which also decides ties; without any labelled row every text is undetermined.
    """
    spark = labelled.sparkSession
    ensure_workers_can_import(spark)
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(counts, key=lambda x: (-counts[x], x))
    if not languages:
        return LanguageFilters.build([], [], gram)
    index = F.create_map(*[F.lit(x) for i, lang in enumerate(languages) for x in (lang, i)])
    kept = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, docs_per_language / counts[lang]))])
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < kept[F.col("lang")] * 1_000_000).select(
        index[F.col("lang")].alias("language"), "text"
    )

    def count_grams(batches):
        for pdf in batches:
            language = pdf["language"].to_numpy()
            for owner, h in gram_hashes(pdf["text"].tolist(), gram):
                for i in np.unique(language[owner]):
                    grams, n = np.unique(h[language[owner] == i], return_counts=True)
                    yield pd.DataFrame({"language": i, "gram": grams.astype(np.int64), "n": n})

    seen = sample.mapInPandas(count_grams, "language int, gram long, n long")
    seen = seen.groupBy("language", "gram").agg(F.sum("n").alias("n"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy("language"))
    ranked = (
        seen.withColumn("share", share)
        .withColumn("most", F.max("share").over(Window.partitionBy("gram")))
        .where(F.col("share") >= F.col("most") * typical)
        .withColumn("rank", F.row_number().over(Window.partitionBy("language").orderBy(F.desc("n"), "gram")))
        .where(F.col("rank") <= grams_per_language)
        .select("language", "gram")
        .toPandas()
    )
    grams = [ranked["gram"][ranked["language"] == i].to_numpy() for i in range(len(languages))]
    return LanguageFilters.build(languages, grams, gram)


def language_of(model: LanguageFilters, text: Column) -> Column:
    """``struct(lang, score)`` of a text column: ``und`` and 0 where there is no letter."""

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        lang, score = model.predict(texts.tolist())
        return pd.DataFrame({"lang": lang, "score": score})

    return predict(text)
