"""Connected components against a plain union of sets."""

import random

from keelson.llm.components import connect


def expected(edges):
    group = {}
    for a, b in edges:
        merged = group.get(a, {a}) | group.get(b, {b})
        group.update(dict.fromkeys(merged, merged))
    return {node: min(nodes) for node, nodes in group.items()}


def test_components_of_chains_stars_and_random_graphs(spark):
    random.seed(4)
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(500, i) for i in range(501, 530)] + [(499, 520)]
    sparse = [(random.randrange(1000, 1200), random.randrange(1000, 1200)) for _ in range(110)]
    edges = [e for e in chain + star + sparse if e[0] != e[1]]
    random.shuffle(edges)
    found = {r.node: r.component for r in connect(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == expected(edges)


def test_no_edges_and_loops_give_no_nodes(spark):
    assert connect(spark.createDataFrame([], "a long, b long")).count() == 0
    assert connect(spark.createDataFrame([(1, 1)], "a long, b long")).count() == 0
