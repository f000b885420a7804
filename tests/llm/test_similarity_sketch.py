"""Near-duplicate removal by fast similarity sketches against brute force on made-up texts."""

import random

import numpy as np
import pytest

from keelson.llm import similarity_sketch
from keelson.llm.similarity_sketch import UNFILLED, band_keys, fast_sketches, remove_near_copies


def shingles(text, size):
    words = (text or "").encode().lower().decode().split()  # bytes only lower A-Z
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def expected(texts, size, percent):
    sets, group = [shingles(t, size) for t in texts], list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {i: (len(sets[i]), group[i], group[i] == i) for i in range(len(texts))}


def family(words, copies, share):
    return [" ".join(f"e{random.randrange(10**6)}" if random.random() < share else w for w in words) for _ in range(copies)]


@pytest.mark.parametrize("block_rows", [1024, 5])
def test_groups_equal_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(similarity_sketch, "BLOCK_ROWS", block_rows)
    random.seed(11)
    texts = [None, "", " \t", "one two", "One  TWO", "one two three", "é ß", "É ß"]
    for size in (5, 9, 14, 40, 150, 600):
        for share in (0.01, 0.04):  # near copies, and relatives about the threshold
            texts += family([f"w{random.randrange(10**6)}" for _ in range(size)], 9, share)
    random.shuffle(texts)
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)], "doc_id long, text string, n int, keys string")
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in remove_near_copies(docs, 4, 80).collect()}
    assert found == expected(texts, 4, 80)


def test_empty_table_repeated_rows_and_missing_ids(spark):
    schema = "doc_id long, text string"
    assert remove_near_copies(spark.createDataFrame([], schema)).count() == 0
    rows = [(3, "a b c d e f"), (3, "a b c d e f"), (None, "a b c d e f"), (2, "a b c d e f"), (None, "alone"), (7, None)]
    found = sorted(map(tuple, remove_near_copies(spark.createDataFrame(rows, schema)).collect()), key=str)
    assert found == sorted([(3, 2, 2, False), (3, 2, 2, False), (None, 2, 2, False), (2, 2, 2, True), (None, 1, None, False), (7, 0, 7, True)], key=str)


def test_coordinates_fill_and_agree_as_often_as_the_sets():
    rng = np.random.default_rng(3)
    for size in (1, 4, 30, 2000):
        members = rng.integers(1 << 62, size=(200, size + size // 4)).astype(np.uint64)
        sets = [members[:, :size], members[:, size // 4:]]
        one, other = (fast_sketches(np.repeat(np.arange(200), size), s.ravel(), 200, 160) for s in sets)
        assert not (one == UNFILLED).any()
        similarity = (size - size // 4) / (size + size // 4)
        assert abs((one == other).mean() - similarity) < 0.03
        assert (band_keys(one, 32, 5) == band_keys(other, 32, 5)).any(axis=1).all() or similarity < 0.8
    assert (fast_sketches(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64), 2, 8) == UNFILLED).all()
