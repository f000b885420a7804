"""Collocations against plain counting on made-up texts, and the automata that hold the counts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from keelson.llm import collocations
from keelson.llm.collocations import mine_collocations
from keelson.llm.count_automata import add_equal, build, compose, sequences, unite


def ascii_lower(text):
    return text.encode().lower().decode()


def expected(rows, longest, least=10, top=2000):
    f, n = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        for piece in re.split("[.,;:!?\n\v\f\r]", ascii_lower(text or "")):
            words = re.findall("[^ \t]+", piece)
            n[lang or "und"] += len(words)
            for k in range(1, longest + 1):
                f[lang or "und"].update(zip(*(words[i:] for i in range(k))))
    out = []
    for lang, counts in f.items():
        phrases = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        around = Counter()
        for p, a in phrases.items():
            for length in range(2, len(p)):
                for i in range(len(p) - length + 1):
                    around[p[i:i + length]] = max(a, around[p[i:i + length]])
        ranked = []
        for p, a in phrases.items():
            if 100 * around[p] >= 50 * a:
                continue
            score, _, l, r = min((10**6 * a * a // (counts[p[:k]] * counts[p[k:]]), k, counts[p[:k]], counts[p[k:]]) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


def made_up_rows():
    random.seed(13)
    words = ["New", "york", "City", "é", "É", "the", "of", "a", "\U0001f600", "don't", "x-y", "(b)", "ﬁ"]
    rows = []
    for i in range(500):
        text = "".join(random.choices(words, weights=range(len(words), 0, -1))[0] + random.choice([" ", " ", "  ", "\t", ", ", ".", "\n", "\x0b"]) for _ in range(random.randrange(60)))
        rows.append((i, text, random.choice(["en", "de", None])))
    return rows + [(900, None, "en"), (901, "", "fr"), (902, "only few words", "fr"), (903, " ".join(["again"] * 3000), "la")]


@pytest.mark.parametrize("longest, top, shard_words", [(3, 2000, 1 << 20), (4, 20, 500), (2, 5, 1 << 20)])
def test_equals_plain_counting(spark, monkeypatch, longest, top, shard_words):
    monkeypatch.setattr(collocations, "SHARD_WORDS", shard_words)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, lang string, f int, path string").repartition(3)
    assert sorted(map(tuple, mine_collocations(docs, longest=longest, top=top).collect())) == expected(rows, longest, top=top)


def test_empty_table(spark):
    assert mine_collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_automata_add_up_and_look_up():
    rng = np.random.default_rng(1)
    for depth in (1, 2, 3, 4):
        total, shards = Counter(), []
        for _ in range(4):
            rows = rng.integers(0, 6, (depth, rng.integers(0, 200))).astype(np.uint64)
            total.update(map(tuple, rows.T.tolist()))
            shards.append(build(*add_equal(rows, np.ones(rows.shape[1], dtype=np.int64))))
        united = unite(shards)
        rows, counts = sequences(united)
        assert dict(zip(map(tuple, rows.T.tolist()), counts.tolist())) == total
        asked = rng.integers(0, 8, (depth, 500)).astype(np.uint64)
        assert compose(united, asked).tolist() == [total[tuple(x)] for x in asked.T.tolist()]
        assert not compose(unite(shards, least=10**9), asked).any()
