"""Counts of many sequences as weighted acyclic automata.

An automaton holds sequences of equal length, given as rows of 64-bit labels in sorted order.
Sequences that begin alike share their states, so that each level stores only labels that are
new there, the number of arcs that leave each state, and at the end the weight (count) of each
sequence. Automata of many shards are united by adding the weights of equal sequences, and
composed with a set of sequences to look up their weights.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

COLUMNS = "sizes array<int>, labels array<long>, arcs array<long>"


class Automaton(NamedTuple):
    """``sizes``: states of each level; ``labels``: of all levels; ``arcs``: arcs that leave each
    state, and the weights of the last level's states."""

    sizes: np.ndarray
    labels: np.ndarray
    arcs: np.ndarray

    def levels(self) -> list[tuple[np.ndarray, np.ndarray]]:
        ends = np.cumsum(self.sizes)
        return [(self.labels[a:b], self.arcs[a:b]) for a, b in zip(ends - self.sizes, ends)]


def add_equal(rows: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct columns of ``rows`` (a sequence each) in sorted order, with the sums of their counts."""
    if not rows.shape[1]:
        return rows, counts
    order = np.lexsort(rows[::-1])
    rows, counts = rows[:, order], counts[order]
    first = np.flatnonzero(np.append(True, (rows[:, 1:] != rows[:, :-1]).any(axis=0)))
    return rows[:, first], np.add.reduceat(counts, first)


def build(rows: np.ndarray, counts: np.ndarray) -> Automaton:
    """The automaton of distinct sorted sequences."""
    begins = np.zeros(rows.shape[1], dtype=bool)
    begins[:1] = True
    states = []
    for row in rows:
        begins[1:] |= row[1:] != row[:-1]
        states.append(np.flatnonzero(begins))
    arcs = [np.diff(np.append(np.searchsorted(after, at), len(after))) for at, after in zip(states, states[1:])]
    return Automaton(np.array([len(s) for s in states]), np.concatenate([row[s] for row, s in zip(rows, states)]), np.concatenate([*arcs, counts]))


def sequences(automaton: Automaton) -> tuple[np.ndarray, np.ndarray]:
    """All sequences in sorted order, and their weights."""
    rows, leaving = [], None
    for labels, arcs in automaton.levels():
        rows = [np.repeat(r, leaving) for r in rows] + [labels]
        leaving = arcs
    return np.stack(rows), leaving


def unite(automata: list[Automaton], least: int = 1) -> Automaton:
    """One automaton with the added weights of all; sequences that weigh less than ``least`` go."""
    rows, counts = (np.concatenate(x, axis=-1) for x in zip(*map(sequences, automata)))
    rows, counts = add_equal(rows, counts)
    return build(rows[:, counts >= least], counts[counts >= least])


def compose(automaton: Automaton, rows: np.ndarray) -> np.ndarray:
    """The weight of each column of ``rows``; 0 if the automaton doesn't have it."""
    low, high = np.zeros(rows.shape[1], dtype=np.int64), np.full(rows.shape[1], automaton.sizes[0])
    for wanted, (labels, arcs) in zip(rows, automaton.levels()):
        end = high
        while (low < high).any():  # binary search among the arcs of each state
            middle = (low + high) // 2
            below = (low < high) & (labels[np.minimum(middle, len(labels) - 1)] < wanted)
            low, high = np.where(below, middle + 1, low), np.where(below, high, middle)
        found = low < end
        found[found] = labels[low[found]] == wanted[found]
        state = np.where(found, low, 0)
        begins = np.cumsum(arcs) - arcs
        low, high = begins[state] if len(arcs) else low, np.where(found, (begins + arcs)[state] if len(arcs) else 0, 0)
        low = np.where(found, low, 0)
        weight = np.where(found, arcs[state] if len(arcs) else 0, 0)
    return weight


def as_columns(automata: list[Automaton]) -> list[pa.Array]:
    """The columns ``COLUMNS`` of a table of automata."""
    def lists(parts: list, kind) -> pa.Array:
        ends = np.cumsum([0, *map(len, parts)]).astype(np.int32)
        return pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.zeros(0, dtype=np.int64), *(p.view(np.int64) for p in parts)]), kind))

    return [lists([a.sizes for a in automata], pa.int32()), *(lists([a[k] for a in automata], pa.int64()) for k in (1, 2))]


def from_table(table: pa.Table | pa.RecordBatch) -> list[Automaton]:
    """The automata of a table's rows."""
    columns = []
    for name, kind in (("sizes", np.int64), ("labels", np.uint64), ("arcs", np.int64)):
        column = table[name].combine_chunks() if isinstance(table, pa.Table) else table[name]
        lengths = pa.compute.list_value_length(column).to_numpy(zero_copy_only=False)
        values = pa.compute.list_flatten(column).to_numpy(zero_copy_only=False)
        values = values.astype(np.int64) if kind is np.int64 else values.view(np.uint64)
        columns.append(np.split(values, np.cumsum(lengths)[:-1]) if len(lengths) else [])
    return [Automaton(*parts) for parts in zip(*columns)]
