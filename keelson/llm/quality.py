"""Quality rules for documents, with built-in Spark expressions only.

Two checks decide about a document. The base rules reject texts of a few words and texts
that mostly repeat themselves. The rest is scored by how much better its hashed n-grams fit
a trusted target corpus than the raw corpus: the log-likelihood ratio of the two multinomial
distributions, divided by the number of n-grams. Documents under a fixed score are rejected.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = "\t\n\v\f\r"
VISIBLE = r"[^\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"
BUCKETS = 10_000
MAX_TRUSTED = 20_000
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MIN_SCORE = -0.3


def bucket(buckets: int, *tokens: Column) -> Column:
    """The bucket of an n-gram: one token, or two neighbouring tokens."""
    return F.pmod(F.xxhash64(*tokens), F.lit(buckets)).cast("int")


def with_tokens(docs: DataFrame) -> DataFrame:
    """Add ``_tokens``: runs of letters and digits, and runs of other visible characters, in lower case."""
    return docs.withColumn("_tokens", F.regexp_extract_all(F.lower("text"), F.lit(r"([\p{L}\p{N}]+|[^\s\p{L}\p{N}]+)"), F.lit(1)))


def fit_ratios(docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS, max_trusted: int = MAX_TRUSTED) -> list[float]:
    """The log-likelihood ratio of each bucket: trusted target against the raw corpus.

    The raw distribution counts every document. The target distribution counts the documents
    whose ``doc_id`` is in ``trusted``, at most ``max_trusted`` of them, chosen by a hash of
    the id. Without a trusted document all ratios are 0.
    """
    ids = trusted.filter(F.col("doc_id").isNotNull()).select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_trusted)
    marked = docs.select("doc_id", "text").join(F.broadcast(ids.withColumn("_trusted", F.lit(1))), "doc_id", "left")
    pairs = F.arrays_zip(F.col("_tokens").alias("one"), F.slice("_tokens", 2, (1 << 31) - 1).alias("next"))
    tokens = with_tokens(marked).select("_trusted", F.inline(pairs))
    grams = tokens.select("_trusted", F.explode(F.array(bucket(buckets, F.col("one")), bucket(buckets, F.col("one"), F.col("next")))).alias("bucket"))
    counts = grams.groupBy("bucket").agg(F.count("*").alias("raw"), F.count("_trusted").alias("target")).collect()
    raw, target = np.ones(buckets), np.ones(buckets)
    for r in counts:
        raw[r.bucket] += r.raw
        target[r.bucket] += r.target
    if target.sum() == buckets:
        return [0.0] * buckets
    return (np.log(target / target.sum()) - np.log(raw / raw.sum())).tolist()


def replace_each(text: Column, characters: str, by: str) -> Column:
    """Replace single characters one after another: plain searches, many times faster than ``translate`` or a pattern."""
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(by)), characters, text)


def measure_base(docs: DataFrame) -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` (long).

    Words are runs of characters other than white space; a NULL text has none.
    ``n_repeat_words`` counts the words that lie in a window of five words which occurs at
    least twice in the text.
    """
    text, words = F.coalesce("text", F.lit("")), F.col("_words")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(VISIBLE))
    docs = docs.withColumns({
        "_words": F.array_remove(F.split(replace_each(text, SPACES, " "), " "), ""),
        "word_chars": F.length(replace_each(text, " " + SPACES, "")).cast("long"),
        "n_symbols": (F.octet_length(text) - F.octet_length(replace_each(text, SYMBOLS, ""))).cast("long"),
        "_lines": lines,
    })
    docs = docs.withColumns({
        "n_words": F.size("_words").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_hashes": F.transform(words, lambda w: F.xxhash64(w)),
    })
    hashes = F.col("_hashes")
    docs = docs.withColumn("_windows", F.transform(F.slice(hashes, 1, F.greatest(F.size(hashes) - 4, F.lit(0))),
                                                   lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, 5)])))
    windows, placed, starts = F.col("_windows"), F.col("_placed"), F.col("_starts")
    repeats = F.size(F.array_distinct(windows)) < F.size(windows)
    docs = docs.withColumn("_placed", F.when(repeats, F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    same = lambda p, i: (F.get(placed, i - 1)["h"] == p["h"]) | (F.get(placed, i + 1)["h"] == p["h"])
    docs = docs.withColumn("_starts", F.array_sort(F.transform(F.filter(placed, lambda p, i: F.coalesce(same(p, i), F.lit(False))), lambda p: p["i"])))
    covered = F.aggregate(F.transform(starts, lambda s, i: F.least(F.lit(5), F.coalesce(F.get(starts, i + 1) - s, F.lit(5)))),
                          F.lit(0), lambda a, x: a + x)
    return docs.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("_words", "_lines", "_hashes", "_windows", "_placed", "_starts")


def judge_documents(docs: DataFrame, ratios: list[float], min_score: float = MIN_SCORE) -> DataFrame:
    """Add the base measures, ``base_failed``, ``score`` and ``kept`` to every document.

    ``score`` is the mean ratio of the text's n-grams, 0 for a text without any. A document
    is kept if it passes the base rules and scores at least ``min_score``. The numbers of judged
    and kept documents are observed as ``quality_rules``; this also keeps later filters from
    being moved into the measures, which would compute them many times over.
    """
    table = F.lit(np.array(ratios, dtype=np.float64))
    measured, tokens = measure_base(with_tokens(docs)), F.col("_tokens")
    ratio = lambda t, i: F.get(table, bucket(len(ratios), t)) + F.get(table, bucket(len(ratios), t, F.get(tokens, i + 1)))
    total = F.aggregate(F.transform(tokens, ratio), F.lit(0.0), lambda a, b: a + b)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    scored = measured.withColumns({"base_failed": failed, "score": F.when(F.size("_tokens") > 0, total / (2 * F.size("_tokens"))).otherwise(0.0)})
    judged = scored.withColumn("kept", ~F.col("base_failed") & (F.col("score") >= min_score)).drop("_tokens")
    return judged.observe("quality_rules", F.count("*").alias("judged"), F.count_if("kept").alias("kept"))
