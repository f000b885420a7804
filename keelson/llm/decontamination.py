"""Benchmark items hidden in documents, found by edit distance.

A text is compared with an item window by window, each as long as the item and placed where
the two share a few words in a row; a window within the allowed distance always shares some.
A CGK random walk turns a sequence of words into a longer one such that a small edit
distance becomes a small Hamming distance. Sampling a few places of that sequence gives a
hash key; with enough walks, a near window meets its item under one of the keys. The windows
that meet an item are then compared with it by exact edit distance over words.

Longer walks drift further apart, so long items are cut into pieces, each placed and walked
by itself. If the whole item is within the allowed share of edits, so is one of its pieces.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from keelson.llm.schemas import extended
from keelson.llm.word_windows import mix, text_groups

MAX_EDIT_SHARE = 0.2
WALKS = 48
PIECE_WORDS = 32
"""Items with more words are cut into even pieces of at most so many."""
SAMPLED_PLACES = 3
PADDING = 16
"""Pieces and their windows are padded to a multiple of so many words, to be walked together."""
MAX_ITEM_BYTES = 64 << 20


def shared_run(length: int, edits: int) -> int:
    """The most words in a row (3 at most) that survive in an item after this many edits."""
    return next((q for q in (3, 2) if length - q + 1 - q * edits >= 1), 1)


def walk_keys(sequences: np.ndarray, walks: int = WALKS, places: int = SAMPLED_PLACES) -> np.ndarray:
    """One hash key per walk for each row of equally long word sequences (``walks`` columns).

    A walk writes the word under its pointer, then moves on or stays by a random bit of the
    step and the word. The key samples ``places`` of its steps. Sequences are padded with zeros.
    """
    n, length = sequences.shape
    padded = np.concatenate([sequences, np.zeros((n, 1), dtype=np.uint64)], axis=1)
    keys = np.zeros((n, walks), dtype=np.uint64)
    rows = np.arange(n)
    for walk in range(walks):
        sampled = set((mix(np.arange(places, dtype=np.uint64) + np.uint64(1000 * walk + 7)) % np.uint64(2 * length)).tolist())
        at, key = np.zeros(n, dtype=np.int64), np.zeros(n, dtype=np.uint64)
        for step in range(max(sampled) + 1):
            word = padded[rows, at]
            if step in sampled:
                key = mix(key + word + np.uint64(step))
            at = np.minimum(at + (mix(word ^ np.uint64((walk << 32) + step)) >> np.uint64(63)).astype(np.int64), length)
        keys[:, walk] = mix(key ^ np.uint64(walk))
    return keys


def least_edits(item: list[int], words: list[int]) -> tuple[int, int]:
    """(edits, end): the fewest word edits between the item and any part of ``words``, and where
    that part ends. One big integer holds a whole column of the distance table."""
    last, full = 1 << (len(item) - 1), (1 << len(item)) - 1
    where = defaultdict(int)
    for i, word in enumerate(item):
        where[word] |= 1 << i
    up, down, edits = full, 0, len(item)
    best = (edits, 0)
    for end, word in enumerate(words, 1):
        same = where.get(word, 0)
        level = (((same & up) + up) ^ up) | same | down
        right_up, right_down = down | ~(level | up) & full, up & level
        edits += bool(right_up & last) - bool(right_down & last)
        right_up, right_down = right_up << 1 & full, right_down << 1 & full
        up, down = right_down | ~(level | right_up) & full, right_up & level
        best = min(best, (edits, end))
    return best


def padded_width(length: int) -> int:
    return -(-length // PADDING) * PADDING


class ItemIndex:
    """Items and their pieces, with the shared runs and walk keys of the pieces."""

    def __init__(self, items: list[tuple[int, str]], max_edit_share: float):
        self.share, self.items, self.pieces, self.runs = max_edit_share, [], [], {1: {}, 2: {}, 3: {}}
        for item_id, text in items:
            for _, words in text_groups(pa.array([text or ""]), punctuation=False):
                n = len(words.hash)
                if not n:
                    continue
                cuts = np.linspace(0, n, -(-n // PIECE_WORDS) + 1).astype(int).tolist()
                for first, last in zip(cuts[:-1], cuts[1:]):
                    size = shared_run(last - first, int(max_edit_share * (last - first)))
                    _, runs = words.windows(size, whole_if_short=False)
                    for at in range(first, last - size + 1):
                        self.runs[size].setdefault(int(runs[at]), []).append((len(self.pieces), at - first))
                    self.pieces.append((len(self.items), first, words.hash[first:last]))
                self.items.append((item_id, words.hash))
        self.keys = np.zeros((len(self.pieces), WALKS), dtype=np.uint64)
        widths = [padded_width(len(piece)) for _, _, piece in self.pieces]
        for width in set(widths):
            own = [i for i, w in enumerate(widths) if w == width]
            padded = np.zeros((len(own), width), dtype=np.uint64)
            for row, i in enumerate(own):
                padded[row, : len(self.pieces[i][2])] = self.pieces[i][2]
            self.keys[own] = walk_keys(padded)
        self.known = {size: np.array(sorted(runs), dtype=np.uint64) for size, runs in self.runs.items() if runs}


def find_items(docs: DataFrame, items: DataFrame, max_edit_share: float = MAX_EDIT_SHARE) -> DataFrame:
    """One row per document and item whose text it holds: ``doc_id``, ``item_id``, ``edits``, ``item_words``.

    A document holds an item if some part of its text differs by at most ``max_edit_share``
    of the item's words (added, removed or changed); case and punctuation don't count. NULL
    or empty texts and items match nothing. The items must be a small table: beyond
    ``MAX_ITEM_BYTES`` of text they are refused.
    """
    size = items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    if size > MAX_ITEM_BYTES:
        raise ValueError(f"items of more than {MAX_ITEM_BYTES} bytes")
    index = ItemIndex([tuple(r) for r in items.select("item_id", "text").collect()], max_edit_share)
    shared = docs.sparkSession.sparkContext.broadcast(index.__dict__)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = ItemIndex.__new__(ItemIndex)
        own.__dict__.update(shared.value)
        for batch in batches:
            for at, words in text_groups(batch["text"], punctuation=False):
                rows = [(at + text, *row) for text, *row in matches(own, words)]
                if rows:
                    which, ids, edits, lengths = zip(*rows)
                    yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(which)), pa.array(ids, item_type),
                                                      pa.array(edits, pa.int32()), pa.array(lengths, pa.int32())],
                                                     names=["doc_id", "item_id", "edits", "item_words"])

    def matches(own: ItemIndex, words) -> list[tuple[int, int, int, int]]:
        placed = set()
        for size, known in own.known.items():
            start, runs = words.windows(size, whole_if_short=False)
            near = known[np.minimum(np.searchsorted(known, runs), len(known) - 1)] == runs
            for first, run in zip(start[near].tolist(), runs[near].tolist()):
                placed.update((piece, int(words.text[first]), first - offset) for piece, offset in own.runs[size][run])
        groups = defaultdict(list)
        for piece, text, first in sorted(placed):
            groups[padded_width(len(own.pieces[piece][2]))].append((piece, text, first))
        near = set()
        for width, places in groups.items():
            which, texts, firsts = (np.array(x) for x in zip(*places))
            low, high = words.first[texts], words.first[texts + 1]
            lengths = np.array([len(own.pieces[piece][2]) for piece in which.tolist()])
            at = firsts[:, None] + np.arange(width)
            inside = (at >= low[:, None]) & (at < np.minimum(high, firsts + lengths)[:, None])
            sequences = np.where(inside, words.hash[np.clip(at, 0, len(words.hash) - 1)], np.uint64(0))
            met = (walk_keys(sequences) == own.keys[which]).any(axis=1)
            for piece, text, first in zip(*(x[met].tolist() for x in (which, texts, firsts))):
                item, offset, _ = own.pieces[piece]
                near.add((item, text, first - offset))
        best = {}
        for item, text, first in sorted(near):
            pattern, slack = own.items[item][1], int(own.share * len(own.items[item][1]))
            if best.get((text, item), 1) > 0:
                low, high = words.first[text], words.first[text + 1]
                part = words.hash[max(low, first - slack): max(low, min(high, first + len(pattern) + slack))].tolist()
                edits, _ = least_edits(pattern.tolist(), part)
                if edits <= slack:
                    best[text, item] = min(edits, best.get((text, item), edits))
        return [(text, own.items[item][0], edits, len(own.items[item][1])) for (text, item), edits in sorted(best.items())]

    rows = docs.select("doc_id", "text")
    schema = extended(StructType([rows.schema["doc_id"], items.schema["item_id"]]), "edits int, item_words int")
    item_type = to_arrow_type(items.schema["item_id"].dataType)
    return rows.mapInArrow(find, schema)
