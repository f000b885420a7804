"""Hard negatives against brute force on made-up vectors."""

import math
import random

import pytest
from pyspark.sql import functions as F

from keelson.llm import hard_negatives
from keelson.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score double"


def expected(rows, positives=5, negatives=10):
    rows = [(i, [math.floor(256 * x) for x in v], label) for i, v, label, _ in rows
            if i is not None and v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor, vector, label in rows:
        if anchor % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other == label) for i, v, other in rows if i != anchor)
        for minus, positive, _ in [s for s in scored if s[2]][:positives]:
            hard = [(i, -m) for m, i, same in scored if not same and 30 * -minus <= 100 * -m <= 90 * -minus][:negatives]
            out += [(anchor, positive, rank, i, -minus, s) for rank, (i, s) in enumerate(hard, 1)]
    return sorted(out)


@pytest.mark.parametrize("at_once", [4096, 7])
def test_equals_brute_force(spark, monkeypatch, at_once):
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", at_once)
    random.seed(4)
    centres = [[random.gauss(0, 0.2) for _ in range(20)] for _ in range(4)]
    rows = []
    for i in range(400):
        label = random.randrange(4)
        near = centres[label if random.random() < 0.7 else random.randrange(4)]
        rows.append((i, [round(x + random.gauss(0, 0.1), 1) for x in near], label, 0.5))  # rounded, so that scores tie
    odd = [None, [], [None] * 20, [math.nan] + [0.1] * 19, [math.inf] * 20, [1e30] + [0.0] * 19, [0.5, 0.5]]
    rows += [(1000 + i, v, 1, 0.5) for i, v in enumerate(odd[:5])] + [(1010, odd[6], 1, 0.5), (1020, [0.1] * 20, None, 0.5), (None, [0.1] * 20, 1, 0.5)]
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == expected(rows)


def test_empty_table_repeated_rows_and_huge_components(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    rows = [(10, [1.0, 0.0], 1, 0.0)] * 2 + [(11, [1.0, 0.0], 1, 0.0), (12, [0.5, 0.0], 2, 0.0), (12, [0.5, 0.0], 2, 0.0), (13, [1e30, 0.0], 2, 0.0)]
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 10)
    assert sorted(map(tuple, found.collect())) == [(10, 11, 1, 12, 65536, 32768), (10, 11, 2, 12, 65536, 32768)]
