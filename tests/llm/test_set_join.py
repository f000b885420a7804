"""Lists and sketches of large sets: what is told apart before the exact comparison never loses a link."""

import random

import numpy as np

from keelson.llm.set_join import SKETCH_BYTES, least_apart, link_documents, post, sketch, subset_boundary


def near_sets(rng, n, fewer, more):
    """Made-up sorted hashes: a set of ``n``, and the same with some left out and others added."""
    grams = rng.integers(1 << 63, size=n + more).astype(np.uint64) << np.uint64(1)
    return np.sort(grams[:n]), np.sort(grams[fewer:])


def test_sketches_never_overstate_a_difference():
    rng = np.random.default_rng(3)
    for n in (1, 60, 900, 1020, 1030, 3000, 40_000, 200_000):
        for share in (0.0, 0.01, 0.1):
            fewer, more = int(n * share), int(n * share / 2)
            one, other = near_sets(rng, n, fewer, more)
            rows = [np.frombuffer(sketch(s), dtype=np.uint8).reshape(1, SKETCH_BYTES) for s in (one, other)]
            assert least_apart(np.array([len(one)]), np.array([len(other)]), *rows)[0] <= fewer + more


def test_sketches_tell_unrelated_large_sets_apart():
    rng = np.random.default_rng(4)
    for n in (1100, 3000, 10_000):
        rows = [np.frombuffer(sketch(near_sets(rng, n, 0, 0)[0]), dtype=np.uint8).reshape(1, SKETCH_BYTES) for _ in range(2)]
        assert least_apart(np.array([n]), np.array([n]), *rows)[0] > 2 * n * 0.2 / 1.8


def test_linked_large_sets_share_a_list_even_where_differences_are_spread():
    """The added n-grams each fall into another one of the first parts, which no random edit would do."""
    rng, boundary = np.random.default_rng(5), subset_boundary(0.8)
    for n in (300, 1000, 5000):
        grams = rng.integers(1 << 63, size=n).astype(np.uint64) << np.uint64(1)
        more = n // 4
        level = int(n * 2.25 * 0.2 / 1.8).bit_length()
        added = (np.arange(more, dtype=np.uint64) << np.uint64(64 - level)) + np.uint64(12345)
        one, other = np.sort(grams), np.sort(np.concatenate([grams, added]))
        assert np.intersect1d(post(one, boundary, 0.8, None), post(other, boundary, 0.8, None)).size


def test_all_parts_posted_give_the_same_groups(spark):
    random.seed(8)
    texts = []
    for n in (30, 400, 1500):
        words = [f"n{n}w{i}" for i in range(n)]
        texts += [" ".join(words), " ".join(words[: n * 9 // 10]), " ".join(words[n // 2:])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in link_documents(docs, 5, 80, posted_parts=None).collect()}
    assert found == {i: i - 1 if i % 3 == 1 else i for i in range(len(texts))}
