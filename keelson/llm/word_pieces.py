"""Token counts of whole texts by greedy longest-match word pieces, in linear time.

The vocabulary becomes a trie with failure links. When a word leaves the trie, the link of
the last node says where matching goes on, and a count stored with the node says how many
pieces are complete by then. So each byte of a word is read once and no piece is ever built.
All words of a group of texts walk through the trie together, one byte at a time; once few
are left, each of these long words goes on alone.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from keelson.llm.bpe import token_bytes
from keelson.llm.schemas import extended
from keelson.llm.word_windows import Words, text_groups

UNKNOWN = -1

FEW_WORDS = 32
"""So many words or fewer are faster walked one after another than together."""


class PieceCounter:
    """Counts the pieces of words.

    ``first`` holds the pieces that may begin a word, ``later`` those that may go on with one.
    A word that the pieces can't spell counts as one unknown piece.
    """

    def __init__(self, first: list[bytes], later: list[bytes]):
        children: list[dict[int, int]] = [{}, {}]
        is_piece = [False, False]
        for root, pieces in ((0, first), (1, later)):
            for piece in filter(None, pieces):
                node = root
                for byte in piece:
                    if byte not in children[node]:
                        children[node][byte] = len(children)
                        children.append({})
                        is_piece.append(False)
                    node = children[node][byte]
                is_piece[node] = True
        n = len(children)
        link, pops = [UNKNOWN] * n, [0] * n
        waiting = [0, 1]
        for node in waiting:
            for byte, child in children[node].items():
                waiting.append(child)
                if is_piece[child]:
                    link[child], pops[child] = 1, 1
                    continue
                to, popped = link[node], pops[node]
                while to != UNKNOWN and byte not in children[to]:
                    to, popped = link[to], popped + pops[to]
                if to != UNKNOWN:
                    link[child], pops[child] = children[to][byte], popped
        rest = [UNKNOWN] * n
        rest[1] = 0
        for node in range(n):
            at, total = node, 0
            while at not in (1, UNKNOWN):
                total, at = total + pops[at], link[at]
            if at == 1:
                rest[node] = total
        inner = [i for i in range(n) if children[i]]
        self.row = np.zeros(n, dtype=np.int32)
        self.row[inner] = np.arange(1, len(inner) + 1)
        self.next = np.full((len(inner) + 1, 256), UNKNOWN, dtype=np.int32)
        for i in inner:
            self.next[self.row[i], list(children[i])] = list(children[i].values())
        self.link, self.pops, self.rest = (np.array(x, dtype=np.int32) for x in (link, pops, rest))

    def count(self, words: Words) -> np.ndarray:
        """The number of pieces of each word."""
        length = words.end - words.start
        order = np.argsort(-length, kind="stable")
        start, length = words.start[order], length[order]
        state, total = np.zeros(len(order), dtype=np.int32), np.zeros(len(order), dtype=np.int64)
        together = int(length[FEW_WORDS]) if len(length) > FEW_WORDS else 0
        shorter = -length
        for k in range(together):
            active = int(np.searchsorted(shorter, -k, side="left"))
            byte, now = words.data[start[:active] + k], state[:active]
            to = self.next[self.row[now], byte]
            stuck = np.flatnonzero((to == UNKNOWN) & (now != UNKNOWN))
            while len(stuck):
                at = now[stuck]
                total[stuck] += self.pops[at]
                now[stuck] = self.link[at]
                stuck = stuck[now[stuck] != UNKNOWN]
                to[stuck] = self.next[self.row[now[stuck]], byte[stuck]]
                stuck = stuck[to[stuck] == UNKNOWN]
            state[:active] = np.where(now == UNKNOWN, UNKNOWN, to)
        for i in range(int(np.searchsorted(shorter, -together, side="left"))):
            state[i], popped = self.walk(words.data[start[i] + together: start[i] + length[i]].tobytes(), int(state[i]))
            total[i] += popped
        lost = (state == UNKNOWN) | (self.rest[state] == UNKNOWN)
        out = np.empty(len(order), dtype=np.int64)
        out[order] = np.where(lost, 1, total + self.rest[state])
        return out

    def walk(self, data: bytes, node: int) -> tuple[int, int]:
        """The node to which the bytes lead from ``node``, and the number of pieces completed on the way."""
        following, row, link, pops = map(memoryview, (self.next, self.row, self.link, self.pops))
        popped = 0
        for byte in data:
            while node != UNKNOWN and (to := following[row[node], byte]) == UNKNOWN:
                popped += pops[node]
                node = link[node]
            if node == UNKNOWN:
                break
            node = to
        return node, popped


def byte_level_counter(definition: str) -> PieceCounter:
    """Pieces of a byte-level vocabulary: those with a leading space begin words, the others go on."""
    special = {t["id"] for t in json.loads(definition).get("added_tokens") or []}
    pieces = [p for i, p in enumerate(token_bytes(definition)) if i not in special]
    return PieceCounter([p[1:] for p in pieces if p[:1] == b" "] + [bytes([b]) for b in range(256)],
                        [p for p in pieces if p and not p[:1].isspace()])


def count_tokens(docs: DataFrame, counter: PieceCounter) -> DataFrame:
    """Replace ``text`` by ``n_words`` and ``n_tokens`` (long); all other columns stay.

    A NULL text, or one without words, has 0 of both.
    """
    shared = docs.sparkSession.sparkContext.broadcast(counter.__dict__)
    kept = [c for c in docs.columns if c != "text"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = PieceCounter.__new__(PieceCounter)
        pieces.__dict__.update(shared.value)
        for batch in batches:
            for at, words in text_groups(batch["text"], lower=False):
                totals = np.concatenate([[0], np.cumsum(pieces.count(words))])
                n = len(words.first) - 1
                columns = [batch[c].slice(at, n) for c in kept]
                numbers = [np.diff(words.first), totals[words.first[1:]] - totals[words.first[:-1]]]
                yield pa.RecordBatch.from_arrays(columns + [pa.array(x, pa.int64()) for x in numbers], names=[*kept, "n_words", "n_tokens"])

    return docs.select(*kept, "text").mapInArrow(count, extended(docs.select(*kept).schema, "n_words long, n_tokens long"))
