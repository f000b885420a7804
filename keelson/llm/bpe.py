"""Byte-level BPE: encode document texts to token ids and decode ids back to bytes.

A byte-level vocabulary spells every byte as one printable character, so any text can be
encoded and nothing is ever unknown. Encoding runs the ``tokenizers`` library over Arrow
batches; decoding reverses the byte table and joins the bytes, so characters whose bytes
are split over several tokens come back whole.
"""

from __future__ import annotations

import base64
import json
import os
import sys
from collections.abc import Iterator
from itertools import chain
from types import ModuleType

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from keelson.llm.schemas import extended
from keelson.llm.word_windows import byte_groups, span_hashes

MAX_VOCABULARY_BYTES = 64 << 20
"""A vocabulary is read once and sent to every task; larger files are refused."""

GROUP_BYTES = 1 << 20
"""Texts are encoded in groups of about this many bytes, which bounds a task's memory."""

REMEMBERED_WORDS = 400_000
"""A worker remembers the ids of about this many distinct words, or ten times as many ids, then starts afresh."""

WORD_GROUP_BYTES = 1 << 19
"""Texts are split into words in groups of about this many bytes: the arrays for it take some 40 times as much."""

WORDS_AT_ONCE = 4096
"""New words are encoded in blocks, as the library's results take far more memory than the ids in them."""


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Bytes that are visible Latin-1 characters stand for themselves; the others take the
    code points from 256 on, in byte order.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(b) if b in visible else chr(next(spare)) for b in range(256)]


def read_vocabulary(path: str) -> bytes:
    """The contents of a vocabulary file, refused beyond ``MAX_VOCABULARY_BYTES``."""
    with open(path, "rb") as f:
        data = f.read(MAX_VOCABULARY_BYTES + 1)
    if len(data) > MAX_VOCABULARY_BYTES:
        raise ValueError(f"vocabulary {path} is larger than {MAX_VOCABULARY_BYTES} bytes")
    return data


def tokenizer_from_ranks(data: bytes) -> str:
    """Tokenizer definition (JSON) for a rank file: lines of a base64 token and its rank.

    A rank file merges whichever neighbours form the token of the lowest rank, so every way
    to cut a token into two tokens becomes a merge, in the order of the ranks.
    """
    from tokenizers import Tokenizer, decoders, models, pre_tokenizers

    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) if token}
    spell = byte_characters()
    text = {token: "".join(spell[b] for b in token) for token in ranks}
    merges = [
        (text[token[:cut]], text[token[cut:]])
        for token in sorted(ranks, key=ranks.__getitem__)
        for cut in range(len(token) - 1, 0, -1)
        if token[:cut] in ranks and token[cut:] in ranks
    ]
    tokenizer = Tokenizer(models.BPE({text[t]: r for t, r in ranks.items()}, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
    tokenizer.decoder = decoders.ByteLevel()
    return tokenizer.to_str()


def load_tokenizer(path: str) -> str:
    """Tokenizer definition (JSON) from a ``.json`` definition or a ``.tiktoken`` rank file."""
    data = read_vocabulary(path)
    return tokenizer_from_ranks(data) if path.endswith(".tiktoken") else data.decode("utf-8")


def text_slices(texts: pa.Array, size: int = GROUP_BYTES) -> Iterator[tuple[int, list[str]]]:
    """(position of the first text, texts) in groups of about ``size`` bytes; NULL counts as empty."""
    texts = texts.fill_null("")
    ends = np.cumsum(np.asarray(pa.compute.binary_length(texts), dtype=np.int64)) if len(texts) else []
    at = 0
    while at < len(texts):
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + size, side="right")))
        yield at, texts.slice(at, to - at).to_pylist()
        at = to


def open_tokenizer(definition: str):
    """A tokenizer that treats the spelling of a special token inside a text as ordinary text.

    It uses one thread unless the environment says otherwise, as Spark runs a task on each core.
    """
    from tokenizers import Tokenizer

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


def word_cuts(data: np.ndarray) -> np.ndarray:
    """Where a space follows a visible character, or ASCII punctuation follows a letter.

    Byte-level splitting always cuts there, so that the ids of a text are those of the parts
    between the cuts. Characters that may be white space (those that begin with the bytes C2,
    E1, E2 or E3, and ASCII controls) don't count as visible, and beyond ASCII only those of
    Latin-1 count as letters: a cut too few changes no id.
    """
    at = np.flatnonzero(_MAY_CUT[data])
    at = at[at > 2]
    last, before = data[at - 1], data[at - 2]
    visible = (last > 0x20) & (last < 0x7F) | (last >= 0x80) & (before != 0xC2) & ~np.isin(data[at - 3], (0xE1, 0xE2, 0xE3))
    letter = _IS_LETTER[last] | (before == 0xC3) & (last >= 0x80) & (last != 0x97) & (last != 0xB7)
    return at[np.where(data[at] == 0x20, visible, letter)]


_IS_LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
_MAY_CUT = np.array([b == 0x20 or 0x20 < b < 0x7F and not chr(b).isalnum() for b in range(256)])


class WordEncoder:
    """Encodes texts by their words and remembers the ids of each distinct word.

    Words repeat far more often than whole texts. The ids are those of the whole texts.
    """

    def __init__(self, definition: str):
        self.tokenizer = open_tokenizer(definition)
        self.forget()

    def forget(self) -> None:
        self.hashes, self.begins, self.lengths = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.ids = np.zeros(0, np.int32)

    def learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Remember the ids of new words; their hashes come in ascending order, and all are kept so."""
        found, lengths = [self.ids], []
        for at in range(0, len(words), WORDS_AT_ONCE):
            ids = [e.ids for e in self.tokenizer.encode_batch_fast(words[at: at + WORDS_AT_ONCE], add_special_tokens=False)]
            lengths += map(len, ids)
            found.append(np.fromiter(chain.from_iterable(ids), dtype=np.int32))
        at = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.begins = np.insert(self.begins, at, len(self.ids) + np.cumsum([0, *lengths[:-1]]))
        self.lengths = np.insert(self.lengths, at, lengths)
        self.ids = np.concatenate(found)

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(position of the first text, where the ids of each text begin and their end, ids) for groups of texts."""
        for at, data, offsets in byte_groups(texts, WORD_GROUP_BYTES):
            begins = np.zeros(len(data) + 1, dtype=bool)
            begins[offsets], begins[word_cuts(data)], begins[-1] = True, True, False
            start = np.flatnonzero(begins)
            end = np.append(start[1:], len(data))[: len(start)]
            hashes, sample, which = np.unique(span_hashes(data, start, end), return_index=True, return_inverse=True)
            if len(self.hashes) > REMEMBERED_WORDS or len(self.ids) > 10 * REMEMBERED_WORDS:
                self.forget()
            new = np.flatnonzero(np.searchsorted(self.hashes, hashes) == np.searchsorted(self.hashes, hashes, side="right"))
            if len(new):
                raw = data.tobytes()
                self.learn(hashes[new], [raw[a:b].decode("utf-8") for a, b in zip(start[sample[new]].tolist(), end[sample[new]].tolist())])
            word = np.searchsorted(self.hashes, hashes)[which]
            places, counts = self.begins[word], self.lengths[word]
            ends = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
            yield at, ends[np.searchsorted(start, offsets)], self.ids[np.arange(ends[-1]) + np.repeat(places - ends[:-1], counts)]


def word_encoder(definition: str) -> WordEncoder:
    """The encoder of a definition; a worker process keeps the last one from task to task.

    Functions shipped by value get new globals with each task, so the encoder is kept in a module
    of its own that exists in the worker only.
    """
    kept = vars(sys.modules.setdefault("keelson_worker_state", ModuleType("keelson_worker_state")))
    if kept.get("definition") != definition:
        kept.update(definition=definition, encoder=WordEncoder(definition))
    return kept["encoder"]


def id_lists(rows: list) -> pa.ListArray:
    lengths = np.fromiter(map(len, rows), dtype=np.int32, count=len(rows))
    values = np.concatenate([np.asarray(r, dtype=np.int32) for r in rows]) if rows else np.zeros(0, np.int32)
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values)


def encode_texts(docs: DataFrame, definition: str, with_offsets: bool = False) -> DataFrame:
    """Replace ``text`` by ``token_ids`` (array of int); all other columns stay.

    A NULL or empty text gives an empty list. With ``with_offsets``, ``token_starts`` holds
    the position of the character in which each token begins; tokens that share a character
    have the same position. Special tokens are neither added nor recognized.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    kept = [c for c in docs.columns if c != "text"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_encoder(shared.value)
        for batch in batches:
            for at, bounds, ids in words.encode(batch["text"]):
                columns = [batch[c].slice(at, len(bounds) - 1) for c in kept]
                yield pa.RecordBatch.from_arrays([*columns, pa.ListArray.from_arrays(bounds.astype(np.int32), ids)], names=[*kept, "token_ids"])

    def encode_with_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = open_tokenizer(shared.value)
        for batch in batches:
            for at, texts in text_slices(batch["text"]):
                found = tokenizer.encode_batch(texts, add_special_tokens=False)
                columns = [*(batch[c].slice(at, len(texts)) for c in kept), id_lists([e.ids for e in found]),
                           id_lists([[start for start, _ in e.offsets] for e in found])]
                yield pa.RecordBatch.from_arrays(columns, names=[*kept, "token_ids", "token_starts"])

    added = "token_ids array<int>" + ", token_starts array<int>" * with_offsets
    return docs.select(*kept, "text").mapInArrow(encode_with_offsets if with_offsets else encode, extended(docs.select(*kept).schema, added))


def token_bytes(definition: str) -> list[bytes]:
    """The bytes of every token id of a byte-level vocabulary; ids without a token are empty."""
    model = json.loads(definition)
    byte_of = {c: b for b, c in enumerate(byte_characters())}
    table = [b""] * (1 + max([*model["model"]["vocab"].values(), *(t["id"] for t in model.get("added_tokens") or [])]))
    for token, i in model["model"]["vocab"].items():
        table[i] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode("utf-8")
    for token in model.get("added_tokens") or []:
        table[token["id"]] = token["content"].encode("utf-8")
    return table


def decode_tokens(encoded: DataFrame, definition: str) -> DataFrame:
    """Add ``decoded`` (binary): the bytes that ``token_ids`` spell; NULL ids give NULL.

    The bytes of a whole text are valid UTF-8. A part of a text may begin or end inside a
    character; ``decoded.decode("utf-8", "replace")`` shows such halves as U+FFFD.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(token_bytes(definition))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.array(shared.value, dtype=object)
        for batch in batches:
            step = 256
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                lists = part["token_ids"]
                joined = [None if ids is None or not ids.is_valid else b"".join(table[ids.values.to_numpy(zero_copy_only=False)]) for ids in lists]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(joined, pa.binary())], names=[*part.schema.names, "decoded"])

    return encoded.mapInArrow(decode, extended(encoded.schema, "decoded binary"))
