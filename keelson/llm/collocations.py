"""Collocations: phrases whose words stand together more often than by chance, for each language.

Tasks count the word sequences of their share of the texts and store them as automata
(``count_automata``), cut into ranges by the hash of a sequence's beginning. Automata of one
range are united and their weights added; sequences under the smallest count go. Longer
sequences are only counted where both shorter ones inside them are frequent, which a bit table
of fixed size tells; it may let others pass, but holds no frequent one back. The parts that a
phrase can be cut into are looked up by composing them with the automata.

Sequences consist of 64-bit hashes. At the end the texts are read once more for the spelling
of the reported words.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.count_automata import COLUMNS, add_equal, as_columns, build, compose, from_table, sequences, unite
from keelson.llm.word_windows import Words, byte_groups, mix
from keelson.sources import new_table_path, write_table

SHARD_WORDS = 1 << 18
"""A task counts about this many words before it passes its counts on."""

BIT_SLICES, SLICE_BYTES = 64, 1 << 18
"""A bit table has 16 MB; with more than some ten million entries it lets more and more pass."""

PIECE_ENDS = b".,;:!?\n\v\f\r"
_AS_BREAK = np.arange(256, dtype=np.uint8)
_AS_BREAK[list(PIECE_ENDS)] = 10
_ENDS_PIECE = np.isin(np.arange(256), list(PIECE_ENDS))


def language_id(lang: str) -> int:
    return int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little")


def word_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Words, np.ndarray, np.ndarray]]:
    """(words, language of each word, piece of each word) for groups of texts."""
    for batch in (whole.slice(at, 1000) for whole in batches for at in range(0, whole.num_rows, 1000)):
        coded = batch["lang"].dictionary_encode()
        lang = np.array([language_id(x) for x in coded.dictionary.to_pylist()], dtype=np.uint64)[coded.indices.to_numpy()]
        for at, data, offsets in byte_groups(batch["text"]):
            words = Words(_AS_BREAK[data], offsets, lower=True)
            piece = np.cumsum(_ENDS_PIECE[data])[words.start] + words.text
            yield words, lang[at + words.text], piece


def in_range(rows: np.ndarray, ranges: int) -> np.ndarray:
    """The range of each sequence: by its beginning and six bits of its last label, so that no
    beginning puts all its sequences into one range."""
    place = rows[-1] >> np.uint64(58)
    for row in rows[:-1]:
        place = mix(place * np.uint64(31) + row)
    return (mix(place) % np.uint64(ranges)).astype(np.int64)


def sequence_hash(rows: np.ndarray | list[np.ndarray]) -> np.ndarray:
    total = np.zeros(len(rows[0]), dtype=np.uint64)
    for row in rows:
        total = mix(total + row)
    return total


def has_bit(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes % np.uint64(8 * len(bits))
    return (bits[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def count_codes(codes: list[np.ndarray], sizes: list[int]) -> tuple[list[np.ndarray], np.ndarray]:
    """The distinct sequences of small codes (``codes[k]`` under ``sizes[k]``) in sorted order, and their counts."""
    if math.prod(sizes) >= 1 << 64:
        rows, counts = add_equal(np.stack(codes), np.ones(len(codes[0]), dtype=np.int64))
        return list(rows), counts
    key = np.zeros(len(codes[0]), dtype=np.uint64)
    for code, size in zip(codes, sizes):
        key = key * np.uint64(size) + code.astype(np.uint64)
    key.sort()
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.zeros(0, dtype=np.int64)
    left, found = key[first], []
    for size in reversed(sizes):
        left, code = np.divmod(left, np.uint64(size))
        found.append(code.astype(np.int64))
    return found[::-1], np.diff(np.append(first, len(key)))


def count_shards(batches: Iterator[pa.RecordBatch], orders: tuple, ranges: int, bits=None) -> Iterator[pa.RecordBatch]:
    """Automata of the counts of all sequences of the language and ``order`` words, by range.

    With ``bits``, only sequences whose first and last ``order`` - 1 words are in the bit table.
    """
    def shard(parts: list) -> Iterator[pa.RecordBatch]:
        word, lang, piece = (np.concatenate(x) for x in zip(*parts))
        (names, word_code), (langs, lang_code) = (np.unique(x, return_inverse=True) for x in (word, lang))
        for order in orders:
            ends = len(word) - max(order, 1) + 1
            at = np.flatnonzero(piece[:ends] == piece[len(word) - ends:]) if ends > 0 else np.zeros(0, dtype=np.int64)
            if bits is not None and len(at):
                known = has_bit(bits.value, sequence_hash([lang[: ends + 1], *(word[k: ends + 1 + k] for k in range(order - 1))]))
                at = at[known[at] & known[at + 1]]
            codes, counts = count_codes([lang_code[at], *(word_code[at + k] for k in range(order))], [len(langs)] + [len(names)] * order)
            if not len(counts):
                continue
            rows = np.stack([langs[codes[0]], *(names[c] for c in codes[1:])])
            place = in_range(rows, ranges)
            by_range = np.argsort(place.astype(np.uint16), kind="stable")
            place, rows, counts = place[by_range], rows[:, by_range], counts[by_range]
            cuts = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
            automata = [build(rows[:, a:b], counts[a:b]) for a, b in zip(cuts, [*cuts[1:], len(place)])]
            yield pa.RecordBatch.from_arrays([pa.array([order] * len(cuts), pa.int32()), pa.array(place[cuts].astype(np.int32)), *as_columns(automata)],
                                             names=["order", "range", "sizes", "labels", "arcs"])

    parts, n_words, n_pieces = [], 0, 0
    for words, lang, piece in word_groups(batches):
        if len(piece):
            parts.append((words.hash, lang, piece + n_pieces))
            n_words, n_pieces = n_words + len(piece), n_pieces + piece[-1] + 1
        if n_words >= SHARD_WORDS:
            yield from shard(parts)
            parts, n_words = [], 0
            pa.default_memory_pool().release_unused()
    if parts:
        yield from shard(parts)


def unite_range(table: pa.Table, least: int) -> pa.Table:
    """The automata of one range as one, without rare sequences."""
    united = unite(from_table(table), least)
    return pa.Table.from_arrays([table["order"][:1].combine_chunks(), table["range"][:1].combine_chunks(), *as_columns([united])], names=table.schema.names)


def list_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for order, automaton in zip(batch["order"].to_pylist(), from_table(batch)):
            rows, counts = sequences(automaton)
            for at in range(0, len(counts), 50_000):
                part = np.ascontiguousarray(rows[:, at: at + 50_000].T)
                path = pa.ListArray.from_arrays(np.arange(0, part.size + 1, part.shape[1], dtype=np.int32), pa.array(part.ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array([order] * len(part), pa.int32()), path, pa.array(counts[at: at + 50_000], pa.int64())], names=["order", "path", "f"])


def paths(column: pa.Array | pa.ChunkedArray, order: int) -> np.ndarray:
    values = pa.compute.list_flatten(column)
    return np.ascontiguousarray(np.asarray(values).astype(np.int64).view(np.uint64).reshape(-1, order + 1).T)


def add_range(batches: Iterator[pa.RecordBatch], order: int, ranges: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(in_range(paths(batch["path"], order), ranges).astype(np.int32))], names=["order", "path", "range"])


def look_up(asked: pa.Table, counts: pa.Table) -> pa.Table:
    """The weights of the asked sequences of one range."""
    if not len(asked) or not len(counts):
        return pa.table({"path": pa.array([], pa.list_(pa.int64())), "f": pa.array([], pa.int64())})
    found = compose(from_table(counts)[0], paths(asked["path"], asked["order"][0].as_py()))
    return pa.table({"path": asked["path"], "f": pa.array(found)})


def hashed_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slice and bit of each path in a bit table."""
    for batch in batches:
        if batch.num_rows:
            place = sequence_hash(paths(batch["path"], len(batch["path"][0]) - 1)) % np.uint64(8 * BIT_SLICES * SLICE_BYTES)
            yield pa.RecordBatch.from_pydict({"slice": (place // np.uint64(8 * SLICE_BYTES)).astype(np.int32), "bit": (place % np.uint64(8 * SLICE_BYTES)).astype(np.int32)})


def fill_slice(table: pa.Table) -> pa.Table:
    bits = np.zeros(8 * SLICE_BYTES, dtype=bool)
    bits[table["bit"].to_numpy()] = True
    return pa.table({"slice": table["slice"][:1], "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())})


def bit_table(rows: DataFrame):
    """A broadcast bit table of the ``path`` column; the driver only gets the bits."""
    places = rows.select("path").mapInArrow(hashed_places, "slice int, bit int").distinct()
    bits = np.zeros(BIT_SLICES * SLICE_BYTES, dtype=np.uint8)
    for r in places.groupBy("slice").applyInArrow(fill_slice, "slice int, bits binary").toLocalIterator():
        bits[r.slice * SLICE_BYTES: (r.slice + 1) * SLICE_BYTES] = np.frombuffer(r.bits, dtype=np.uint8)
    return rows.sparkSession.sparkContext.broadcast(bits)


def spell(batches: Iterator[pa.RecordBatch], bits) -> Iterator[pa.RecordBatch]:
    """The distinct words of a task that are in the bit table, with their hashes."""
    known = np.zeros(0, dtype=np.uint64)
    for words, _, _ in word_groups(batches):
        hashes, at = np.unique(words.hash, return_index=True)
        new = has_bit(bits.value, sequence_hash(hashes[None])) & ~np.isin(hashes, known)
        spans = zip(words.start[at[new]].tolist(), words.end[at[new]].tolist())
        known = np.union1d(known, hashes[new])
        yield pa.RecordBatch.from_pydict({"word": hashes[new].view(np.int64), "spelling": pa.array([words.data[a:b].tobytes().lower().decode() for a, b in spans], pa.string())})


def mine_collocations(docs: DataFrame, longest: int = 3, least: int = 10, covered_percent: int = 50, top: int = 2000) -> DataFrame:
    """``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score`` of each language's best phrases.

    Words are runs of characters other than white space and ``.,;:!?``; only A-Z are lower-cased,
    and no phrase reaches over punctuation or a line's end. ``n`` counts all words of the language.
    Phrases of 2 to ``longest`` words that occur at least ``least`` times (``a``) are candidates.
    Cutting one into two parts that occur ``l`` and ``r`` times gives floor(1000000 a a / (l r)),
    and the lowest-scoring cut counts (of equal ones, the first). A candidate goes if a longer one
    around it has at least ``covered_percent`` of its occurrences. Each language's first ``top``
    phrases by score, ``a`` and spelling stay.

    A NULL text is empty and a NULL ``lang`` is ``und``; other columns play no part, and repeated
    rows count each time.
    """
    spark = docs.sparkSession
    texts = docs.select("text", F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"))
    ranges = min(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), 1 << 16)
    row = f"order int, range int, {COLUMNS}"

    def stored(df: DataFrame, name: str) -> DataFrame:
        return write_table(df, new_table_path(spark, name))

    def count(orders: tuple, bits=None) -> DataFrame:
        shards = texts.mapInArrow(partial(count_shards, orders=orders, ranges=ranges, bits=bits), row)
        return stored(shards.groupBy("order", "range").applyInArrow(lambda table: unite_range(table, least), row), "phrase_counts")

    counts = count((0, 1, 2))
    for order in range(3, longest + 1):
        shorter = counts.filter(F.col("order") == order - 1).mapInArrow(list_sequences, "order int, path array<long>, f long")
        counts = counts.unionByName(count((order,), bit_table(shorter)))
    frequent = stored(counts.mapInArrow(list_sequences, "order int, path array<long>, f long"), "frequent_phrases")
    candidates = frequent.filter("order >= 2")

    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("order") - 1))).select(
        "path", F.col("f").alias("a"), "k", F.expr("slice(path, 1, k + 1)").alias("first"), F.expr("concat(slice(path, 1, 1), slice(path, k + 2, order - k))").alias("rest"))
    asked = cuts.select(F.explode(F.array("first", "rest")).alias("path")).distinct().select((F.size("path") - 1).alias("order"), "path")
    by_order = [asked.filter(F.col("order") == k).mapInArrow(partial(add_range, order=k, ranges=ranges), "order int, path array<long>, range int") for k in range(1, longest)]
    ranged = by_order[0]
    for more in by_order[1:]:
        ranged = ranged.unionByName(more)
    parts = stored(ranged.groupBy("order", "range").cogroup(counts.groupBy("order", "range")).applyInArrow(look_up, "path array<long>, f long"), "phrase_parts")

    wide = "decimal(13,0)"
    score = F.expr(f"cast(1000000 as decimal(7,0)) * (cast(a as {wide}) * cast(a as {wide})) div (cast(l as {wide}) * cast(r as {wide}))")
    scored = (
        cuts.join(parts.select(F.col("path").alias("first"), F.col("f").alias("l")), "first").join(parts.select(F.col("path").alias("rest"), F.col("f").alias("r")), "rest")
        .withColumn("score", score).groupBy("path", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("path", "a", "cut.score", "cut.l", "cut.r")
    )
    inside = candidates.filter("order > 2").withColumn("length", F.explode(F.sequence(F.lit(2), F.col("order") - 1))).withColumn(
        "at", F.explode(F.sequence(F.lit(0), F.col("order") - F.col("length"))))
    longer = inside.groupBy(F.expr("concat(slice(path, 1, 1), slice(path, at + 2, length))").alias("path")).agg(F.max("f").alias("around"))
    left = scored.join(longer, "path", "left").filter(F.coalesce(100 * F.col("around") < covered_percent * F.col("a"), F.lit(True)))

    by_score = Window.partitionBy("language").orderBy(F.desc("score"), F.desc("a"))
    best = stored(left.withColumn("language", F.col("path")[0]).withColumn("rank", F.rank().over(by_score)).filter(F.col("rank") <= top).drop("rank", "around"), "best_phrases")
    words = best.select("path", F.posexplode(F.slice("path", 2, longest)).alias("at", "word"))
    spelled = texts.mapInArrow(partial(spell, bits=bit_table(words.select(F.array("word").alias("path")))), "word long, spelling string").distinct()
    phrases = words.join(spelled, "word").groupBy("path").agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "spelling"))), lambda x: x["spelling"]), " ").alias("phrase"))

    names = texts.select("lang").distinct().mapInArrow(name_languages, "lang string, language long")
    totals = frequent.filter("order = 0").select(F.col("path")[0].alias("language"), F.col("f").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return best.join(phrases, "path").join(names, "language").join(totals, "language").withColumn("rank", F.row_number().over(order).cast("long")).filter(
        F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def name_languages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = np.array([language_id(x) for x in batch["lang"].to_pylist()], dtype=np.uint64)
        yield pa.RecordBatch.from_arrays([batch["lang"], pa.array(ids.view(np.int64))], names=["lang", "language"])
