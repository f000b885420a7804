"""Near-duplicate removal with fast similarity sketches.

A sketch has a fixed number of coordinates, and two sets agree in a coordinate with a
probability equal to their Jaccard similarity. Instead of hashing a set once for every
coordinate, each round deals all its n-grams to coordinates at random, and a coordinate keeps
the smallest hash of the first round that reaches it. A large set is done after a few rounds;
later rounds deal everything to one coordinate each, so that small sets fill up too.

Coordinates are grouped into bands. Documents that agree in a whole band meet in a bucket:

1. each member of a bucket is compared with the bucket's smallest document, which connects
   groups of near copies by about one pair a document;
2. members of a bucket that are still in different groups are compared with each other by their
   sketches: first only nearest neighbours become pairs, which connects families without listing
   all their pairs, then all pairs that are still apart. Large buckets are cut into blocks, and
   each pair of blocks is a piece of work of limited size.

Every link is confirmed on the full sets of n-grams. Each step is a written table.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.components import connect
from keelson.llm.set_join import verify_pairs
from keelson.llm.word_windows import distinct_per_text, mix, text_groups
from keelson.sources import new_table_path, write_table

BANDS, BAND_ROWS = 32, 5
"""Sets with a similarity of 0.8 share none of the 32 bands with a probability of 3 in a million."""

PARTS = 512

BLOCK_ROWS = 1024
"""Members of a bucket that are compared with each other in one piece, about."""

UNFILLED = np.uint64(0xFFFFFFFFFFFFFFFF)


def fast_sketches(text: np.ndarray, value: np.ndarray, n_texts: int, size: int) -> np.ndarray:
    """The sketches of many sets: ``value[i]`` is a member of the set of text ``text[i]``.

    The result has a row of ``size`` 64-bit coordinates for each text; empty sets keep
    ``UNFILLED``.
    """
    out = np.full(n_texts * size, UNFILLED)
    for turn in range(2 * size):
        if not len(text):
            break
        found = mix(value ^ mix(np.array([turn + 1], dtype=np.uint64)))
        at = ((found >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64) if turn < size else turn - size
        dealt = np.full(n_texts * size, UNFILLED)
        np.minimum.at(dealt, text * size + at, found)
        new = np.flatnonzero((out == UNFILLED) & (dealt != UNFILLED))
        out[new] = mix(dealt[new] + np.uint64(turn))
        unfinished = (out.reshape(n_texts, size) == UNFILLED).any(axis=1)[text]
        text, value = text[unfinished], value[unfinished]
    return out.reshape(n_texts, size)


def band_keys(sketches: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit key for each band of each sketch."""
    keys = np.tile(np.arange(1, bands + 1, dtype=np.uint64), (len(sketches), 1))
    for k in range(rows):
        keys = mix(keys + sketches.reshape(-1, bands, rows)[:, :, k])
    return keys


def least_agreement(size: int, threshold: float) -> int:
    """Linked sets agree in fewer coordinates than this with a probability of about 1e-9."""
    return int(size * threshold - 6 * np.sqrt(size * threshold * (1 - threshold)))


def ngram_groups(texts: pa.Array, size: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(position of the first text, number of texts, text of each n-gram, its hash) for groups of texts."""
    for at, words in text_groups(texts):
        start, value = words.windows(size)
        yield at, len(words.first) - 1, *distinct_per_text(words.text[start], value)


def added_up(place: np.ndarray, value: np.ndarray, n: int) -> np.ndarray:
    total = np.zeros(n, dtype=np.uint64)
    np.add.at(total, place, value)
    return total


def profile(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Number of n-grams, a 128-bit sum of them and the band keys of each text."""
    for batch in batches:
        for at, n_texts, text, value in ngram_groups(batch["text"], size):
            counts = np.bincount(text, minlength=n_texts)
            keys = band_keys(fast_sketches(text, value, n_texts, BANDS * BAND_ROWS), BANDS, BAND_ROWS)[counts > 0]
            offsets = np.concatenate([[0], np.cumsum(np.where(counts > 0, BANDS, 0))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"].slice(at, n_texts), pa.array(counts, pa.int64()),
                *(pa.array(added_up(text, mix(value ^ np.uint64(k)), n_texts).view(np.int64)) for k in (1, 2)),
                pa.ListArray.from_arrays(offsets, keys.ravel().view(np.int64)),
            ], names=["doc_id", "n", "one", "two", "keys"])


def read_sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The distinct n-gram hashes of each text, with two short forms for comparing many sets.

    ``sketch`` has one byte a coordinate. ``parts`` has one byte for each of ``PARTS`` parts of
    the hash range, so that one n-gram more or less changes one byte at most.
    """
    for batch in batches:
        for at, n_texts, text, value in ngram_groups(batch["text"], size):
            cuts = np.searchsorted(text, np.arange(n_texts + 1))
            sketches = fast_sketches(text, value, n_texts, BANDS * BAND_ROWS)
            spread = mix(value ^ np.uint64(3))
            parts = mix(added_up(text * PARTS + (spread % np.uint64(PARTS)).astype(np.int64), spread, n_texts * PARTS))
            short = ((x.reshape(n_texts, -1) >> np.uint64(56)).astype(np.uint8) for x in (sketches, parts))
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"].slice(at, n_texts), pa.array(np.diff(cuts), pa.int64()), *(pa.array([r.tobytes() for r in x], pa.binary()) for x in short),
                pa.array([value[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary()),
            ], names=["doc_id", "n", "sketch", "parts", "grams"])


def rows_of_bytes(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint8).reshape(len(column), -1)


def agreeing_pairs(batches: Iterator[pa.RecordBatch], threshold: float, nearest_only: bool) -> Iterator[pa.RecordBatch]:
    """Pairs ``a`` < ``b`` of one cell, of different groups, whose short forms are near enough for a link.

    With ``nearest_only``, each row is only paired with the one of its cell that agrees most.
    Rows come sorted by cell; a batch's last cell waits for the next batch.
    """
    rest = None
    for batch in batches:
        columns = [np.asarray(batch[c]) for c in ("key", "low", "high", "block", "doc_id", "component", "n")]
        columns += [rows_of_bytes(batch["sketch"]), rows_of_bytes(batch["parts"])]
        if rest is not None:
            columns = [np.concatenate(x) for x in zip(rest, columns)]
        if not len(columns[0]):
            continue
        last = np.logical_and.reduce([c == c[-1] for c in columns[:3]])
        rest = [c[last] for c in columns]
        yield compare_cells([c[~last] for c in columns], threshold, nearest_only)
    if rest is not None:
        yield compare_cells(rest, threshold, nearest_only)


def compare_cells(columns: list[np.ndarray], threshold: float, nearest_only: bool) -> pa.RecordBatch:
    """Compare each row with the next one, then the one after and so on to the end of its cell,
    for all cells at once."""
    key, low, high, block, doc, component, n, sketch, parts = columns
    least = least_agreement(sketch.shape[1], threshold)
    most, nearest = np.full(len(key), least - 1), np.full(len(key), -1)
    found, step, at = [], 1, np.arange(max(0, len(key) - 1))
    while len(at):
        other = at + step
        at = at[(key[at] == key[other]) & (low[at] == low[other]) & (high[at] == high[other])]
        other = at + step
        fits = (component[at] != component[other]) & ((low[at] == high[at]) | (block[at] != block[other]))
        one, two = at[fits], other[fits]
        agree = np.count_nonzero(sketch[one] == sketch[two], axis=1)
        one, two, agree = (x[agree >= least] for x in (one, two, agree))
        near = np.count_nonzero(parts[one] != parts[two], axis=1) <= (1 - threshold) / (1 + threshold) * (n[one] + n[two]) + 1e-6
        one, two, agree = (x[near] for x in (one, two, agree))
        if nearest_only:
            for row, partner in ((one, two), (two, one)):
                better = agree > most[row]
                most[row[better]], nearest[row[better]] = agree[better], partner[better]
        else:
            found.append(np.stack([doc[one], doc[two]]))
        step += 1
        at = at[at + step < len(key)]
    if nearest_only:
        found.append(np.stack([doc, doc[nearest]])[:, nearest >= 0])
    pairs = np.concatenate([np.zeros((2, 0), dtype=np.int64), *found], axis=1)
    return pa.RecordBatch.from_pydict({"a": pairs.min(axis=0), "b": pairs.max(axis=0)})


def near_pairs(met: DataFrame, groups: DataFrame, sets: DataFrame, threshold: float, nearest_only: bool) -> DataFrame:
    """Pairs that share a bucket, lie in different groups and have near sketches, without the buckets' heads."""
    grouped = met.filter("rows > 2 AND doc_id <> head").drop("rows").join(
        groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    mixed = write_table(
        grouped.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("rows"))
        .filter("low < high").select("key", F.ceil(F.col("rows") / BLOCK_ROWS).cast("int").alias("blocks")),
        new_table_path(met.sparkSession, "sketch_mixed"))
    cells = (
        grouped.join(mixed, "key").join(sets.drop("grams"), "doc_id")
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "doc_id", "component", "n", "sketch", "parts")
    )
    order = ("key", "low", "high")
    compare = partial(agreeing_pairs, threshold=threshold, nearest_only=nearest_only)
    return cells.repartition(*order).sortWithinPartitions(*order).mapInArrow(compare, "a long, b long").filter("a < b").distinct()


def remove_near_copies(docs: DataFrame, size: int = 5, threshold_percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Two documents are linked if their sets of ``size``-word n-grams have a Jaccard similarity of
    at least ``threshold_percent`` / 100. ``component_id`` is the smallest id that links reach,
    and only the document with that id is ``kept``. A text with fewer words is one n-gram; a text
    without words, or NULL, has none, is linked with nothing and kept.

    Other columns of ``docs`` play no part. Repeated rows have the same component. If an id
    stands for several texts, links of one of them count for all. A row with a NULL id joins the
    component of equal texts, if one of them has an id, and is never kept.
    """
    threshold = threshold_percent / 100
    texts = docs.select(F.col("doc_id").cast("long"), "text")

    def stored(df: DataFrame, name: str) -> DataFrame:
        return write_table(df, new_table_path(docs.sparkSession, name))

    profiles = stored(texts.mapInArrow(partial(profile, size=size), "doc_id long, n long, one long, two long, keys array<long>"), "sketch_profiles")
    same = ["n", "one", "two"]
    copied = stored(profiles.filter("n > 0").groupBy(*same).agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
                    .filter("copies > 1").drop("copies"), "sketch_copies")
    members = stored(profiles.join(copied, same, "left").withColumn("first", F.coalesce("first", "doc_id")), "sketch_members")

    originals = members.filter("n > 0 AND doc_id = first")
    posted = originals.select(F.explode("keys").alias("key"), "doc_id")
    buckets = stored(posted.groupBy("key").agg(F.min("doc_id").alias("head"), F.max("doc_id").alias("last"), F.count("*").alias("rows"))
                     .filter("head < last").drop("last"), "sketch_buckets")
    met = stored(posted.join(buckets, "key"), "sketch_met")
    sets = stored(texts.join(met.select("doc_id").distinct(), "doc_id", "left_semi")
                  .mapInArrow(partial(read_sets, size=size), "doc_id long, n long, sketch binary, parts binary, grams binary"), "sketch_sets")

    to_heads = met.filter("doc_id <> head").select(F.col("head").alias("a"), F.col("doc_id").alias("b")).distinct()
    links = stored(verify_pairs(to_heads, sets, threshold_percent), "sketch_links")
    for nearest_only in (True, False):
        near = near_pairs(met, connect(links), sets, threshold, nearest_only)
        links = links.union(stored(verify_pairs(near, sets, threshold_percent), "sketch_links"))
    components = connect(links).withColumnRenamed("node", "first")
    return members.join(components, "first", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "first").alias("component_id")
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))
