"""Language identification by rank-order profiles of character n-grams.

A profile lists the most frequent n-grams of a language in order. A text gets the language
whose profile is nearest to the text's own list by out-of-place distance: the sum, over the
text's n-grams, of how far their ranks lie apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.bpe import text_slices
from keelson.llm.schemas import extended

UNDETERMINED = "und"
PROFILE_SIZE = 300
MAX_LANGUAGES = 2_000


def letter_codes(text: str) -> np.ndarray:
    """Lower-case letters of a text as code points; every run of other characters becomes one 0."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    present = np.unique(codes)
    letters = present[[chr(c).isalpha() for c in present]]
    codes = np.where(np.isin(codes, letters, kind="table" if present[-1] < 1 << 17 else None), codes, 0)
    keep = codes != 0
    keep[0] = True
    keep[1:] |= codes[:-1] != 0
    return codes[keep].astype(np.uint64)


def grams(codes: np.ndarray) -> np.ndarray:
    """All n-grams of one to three characters that hold a letter, one 64-bit number each."""
    if len(codes) < 3:
        return np.zeros(0, dtype=np.uint64)
    pairs = codes[:-1] | codes[1:] << np.uint64(21)
    return np.concatenate([codes[codes != 0], pairs, pairs[:-1] | codes[2:] << np.uint64(42)])


def top_grams(codes: np.ndarray, size: int = PROFILE_SIZE) -> np.ndarray:
    """The most frequent n-grams, most frequent first; equal counts in the order of their numbers."""
    found, counts = np.unique(grams(codes), return_counts=True)
    if len(found) > 4 * size:
        least = np.partition(counts, len(counts) - size)[len(counts) - size]
        found, counts = found[counts >= least], counts[counts >= least]
    return found[np.argsort(-counts, kind="stable")[:size]]


def language_profiles(docs: DataFrame, size: int = PROFILE_SIZE) -> dict[str, list[int]]:
    """Learn the profile of each ``lang`` from every document that has one.

    N-grams are counted over all texts; the result is bounded by ``size`` numbers a language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, dict[int, int]] = {}
        for batch in batches:
            for at, texts in text_slices(batch["text"]):
                langs = batch["lang"].slice(at, len(texts)).to_pylist()
                for lang in sorted(set(langs)):
                    found, counts = np.unique(np.concatenate([grams(letter_codes(t)) for t, x in zip(texts, langs) if x == lang]), return_counts=True)
                    own = totals.setdefault(lang, {})
                    for gram, n in zip(found.tolist(), counts.tolist()):
                        own[gram] = own.get(gram, 0) + n
                if sum(map(len, totals.values())) > 500_000:
                    yield from rows(totals)
                    totals = {}
        yield from rows(totals)

    def rows(totals: dict[str, dict[int, int]]) -> Iterator[pa.RecordBatch]:
        for lang, own in totals.items():
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(own), "gram": pa.array(own.keys(), pa.int64()), "n": pa.array(own.values(), pa.int64())})

    known = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
    totals = known.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    best = totals.withColumn("rank", rank).filter(F.col("rank") <= size)
    found = best.groupBy("lang").agg(F.transform(F.array_sort(F.collect_list(F.struct("rank", "gram"))), lambda x: x["gram"]).alias("grams"))
    profiles = {r.lang: r.grams for r in found.limit(MAX_LANGUAGES + 1).collect()}
    if len(profiles) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages to learn")
    return profiles


def identify_language(docs: DataFrame, profiles: dict[str, list[int]], size: int = PROFILE_SIZE) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to documents, from ``text`` alone.

    ``score`` is 1 for a text whose n-grams all have their profile's ranks and 0 for one that
    shares none with it. A NULL text, a text without a letter, or an empty set of profiles
    gives ``und`` and 0. Equal distances go to the language first in alphabetical order.
    """
    names = sorted(profiles)
    places = []
    for name in names:
        order = np.argsort(np.array(profiles[name], dtype=np.uint64))
        places.append((np.array(profiles[name], dtype=np.uint64)[order], order))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_slices(batch["text"]):
                langs, scores = [], []
                for text in texts:
                    own = top_grams(letter_codes(text), size)
                    ranks, best, lang = np.arange(len(own)), 1.0, UNDETERMINED
                    for name, (known, rank) in zip(names, places) if len(own) else ():
                        near = np.minimum(np.searchsorted(known, own), len(known) - 1)
                        apart = np.where(known[near] == own, np.minimum(np.abs(rank[near] - ranks), size), size)
                        distance = float(apart.sum()) / (size * len(own))
                        if distance < best or lang == UNDETERMINED:
                            best, lang = distance, name
                    langs.append(lang)
                    scores.append(1 - best)
                part = batch.slice(at, len(texts))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                                 names=[*part.schema.names, "lang_pred", "score"])

    docs = docs.drop("lang_pred", "score")
    return docs.mapInArrow(predict, extended(docs.schema, "lang_pred string, score double"))
