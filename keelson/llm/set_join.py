"""Near-duplicate documents: a size-aware join on the Jaccard similarity of word n-grams.

Documents with the same set of n-grams count as one. For the others, pairs that could be
similar enough meet in lists:

* Small sets enumerate fixed-size subsets: two small linked sets differ by one n-gram at
  most, so one of them is the other, or a subset of it with one n-gram left out.
* Large sets post to inverted lists. N-grams are dealt to parts by hash, a few to a part, and
  each part's contents are the key of a list. Linked sets agree on many of their parts.

The boundary is the size from which subsets would cost more rows than lists. Members of a
list are compared by short sketches, then exactly. First each member is only compared with
its nearest neighbour, which connects groups of near copies without listing all their pairs;
then the pairs that are still in different groups follow.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.components import connect
from keelson.llm.word_windows import distinct_per_text, mix, text_groups
from keelson.sources import new_table_path, write_table

POSTED_PARTS = 48
"""A large set posts this many of its parts at most. Linked sets agree on nearly four parts in
ten or more, so that none of these agree has a probability of about 1e-10."""

DEALT_PARTS = 32
"""Sets with fewer parts deal their n-grams several times, to this many parts altogether: a
single dealing may leave linked sets without a common part that holds anything."""

SKETCH_BYTES = 512
COUNTED_FROM = 1024
BLOOM_WORDS = 1 << 18


def subset_boundary(threshold: float) -> int:
    """The largest set that enumerates subsets: one n-gram apart at most, and no more rows than lists take."""
    apart = (1 - threshold) / (1 + threshold)
    return max((n for n in range(1, POSTED_PARTS) if int(apart * 2 * n + 1e-9) <= 1 and n + 1 <= POSTED_PARTS), default=1)


def part_level(n: int, threshold: float) -> int:
    """Sets of this size have 2 ** level parts: more than the n-grams in which two of them may differ."""
    return max(2, int((1 - threshold) / (1 + threshold) * 2 * n + 1e-9).bit_length())


def post(hashes: np.ndarray, boundary: int, threshold: float, most: int | None = POSTED_PARTS) -> np.ndarray:
    """The keys of all lists that a set of (sorted, distinct) n-gram hashes belongs to.

    A large set posts ``most`` parts a level, or all of them for None.
    """
    n, keys = len(hashes), []
    if n <= boundary + 1:
        total = hashes.sum(dtype=np.uint64)
        keys.append(mix(np.concatenate([[total], total - hashes]).astype(np.uint64)))
    smallest, largest = math.ceil(n * threshold - 1e-9), int(n / threshold + 1e-9)
    if largest > boundary + 1:
        for level in range(part_level(smallest, threshold), part_level(largest, threshold) + 1):
            shift = np.uint64(64 - level)
            if 1 << level <= DEALT_PARTS:
                dealing = np.arange(DEALT_PARTS >> level, dtype=np.uint64)[:, None]
                part = (mix(hashes ^ mix(dealing + np.uint64(1))) >> shift) + (dealing << np.uint64(level))
                sums = np.zeros(DEALT_PARTS, dtype=np.uint64)
                np.add.at(sums, part.ravel().astype(np.int64), np.tile(mix(hashes), len(dealing)))
            else:
                parts = min(1 << level, most or 1 << level)
                cuts = np.searchsorted(hashes >> shift, np.arange(parts + 1, dtype=np.uint64))
                total = np.zeros(cuts[-1] + 1, dtype=np.uint64)
                np.cumsum(mix(hashes[: cuts[-1]]), out=total[1:])
                sums = total[cuts[1:]] - total[cuts[:-1]]
            posted = np.arange(len(sums), dtype=np.uint64)
            keys.append(mix(mix(sums) + (posted << np.uint64(8)) + np.uint64(level + 1))[sums != 0])
    return np.unique(np.concatenate(keys))


def sketch(hashes: np.ndarray) -> bytes:
    """One byte for each of ``SKETCH_BYTES`` parts of the hash range: what a set holds there or, for
    sets of ``COUNTED_FROM`` n-grams or more, how many. One n-gram more or less changes one byte,
    and a count by 1 at most."""
    spread = mix(hashes ^ np.uint64(0x5EED))
    part = (spread >> np.uint64(55)).astype(np.int64)
    if len(hashes) >= COUNTED_FROM:
        return np.minimum(np.bincount(part, minlength=SKETCH_BYTES), 255).astype(np.uint8).tobytes()
    out = np.zeros(SKETCH_BYTES, dtype=np.uint64)
    np.add.at(out, part, spread | np.uint64(1))
    return (mix(out) >> np.uint64(56)).astype(np.uint8).tobytes()


def least_apart(sizes: np.ndarray, others: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The least number of n-grams in which sets of these sizes and sketches can differ.

    A sketch of counts and one of contents can't be compared; then only the sizes tell.
    """
    out = np.abs(sizes - others)
    counts = np.minimum(sizes, others) >= COUNTED_FROM
    contents = np.maximum(sizes, others) < COUNTED_FROM
    out[contents] = (one[contents] != other[contents]).sum(axis=1)
    out[counts] = np.abs(one[counts].astype(np.int16) - other[counts]).sum(axis=1)
    return out


def ngram_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """(position, sorted distinct n-gram hashes) of each text."""
    for at, words in text_groups(texts):
        start, value = words.windows(size)
        text, value = distinct_per_text(words.text[start], value)
        cuts = np.searchsorted(text, np.arange(len(words.first)))
        for i, (a, b) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist())):
            yield at + i, value[a:b]


def link_documents(docs: DataFrame, size: int = 5, threshold_percent: int = 80,
                   posted_parts: int | None = POSTED_PARTS) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``copies_of`` for every document.

    Two documents are linked if their sets of ``size``-word n-grams have a Jaccard similarity
    of at least ``threshold_percent`` / 100. ``component_id`` is the smallest id that links can
    reach, and ``copies_of`` the smallest id with the same set. A text with fewer words is one
    n-gram; a text without words, or NULL, has none and is linked with nothing.

    ``posted_parts`` bounds the lists that a large set joins, at a chance of about 1e-10 that a link
    is missed. With None, it joins those of all its parts. These outnumber the n-grams in which linked
    sets may differ, so that some always agree, and a link is only missed if all of these are empty.
    This takes several times the rows.
    """
    spark, threshold = docs.sparkSession, threshold_percent / 100
    boundary = subset_boundary(threshold)

    def stored(df: DataFrame, name: str) -> DataFrame:
        return write_table(df, new_table_path(spark, name))

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for at, hashes in ngram_sets(batch["text"], size):
                sums = [int(mix(hashes ^ np.uint64(x)).sum(dtype=np.uint64).astype(np.int64)) for x in (1, 2)]
                rows.append((len(hashes), *sums, post(hashes, boundary, threshold, posted_parts).view(np.int64) if len(hashes) else []))
            if rows:
                n, one, two, keys = zip(*rows)
                yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(n, pa.int64()), pa.array(one, pa.int64()), pa.array(two, pa.int64()),
                                                  pa.array(keys, pa.list_(pa.int64()))], names=["doc_id", "n", "one", "two", "keys"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = [np.concatenate(x) for x in zip(*((np.asarray(b["key"]), np.asarray(b["doc_id"])) for b in batches))]
        if not columns:
            return
        order = np.lexsort(columns[::-1])
        key, doc = (c[order] for c in columns)
        first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        count = np.diff(np.append(first, len(key)))
        members = np.add.reduceat(mix(doc.view(np.uint64)) | np.uint64(1), first)  # no id adds 0
        _, unique = np.unique(members, return_index=True)
        keep = np.zeros(len(first), dtype=bool)
        keep[unique] = True
        keep = np.repeat(keep & (count > 1), count)
        yield pa.RecordBatch.from_pydict({"members": np.repeat(members, count)[keep].view(np.int64), "key": key[keep], "doc_id": doc[keep]})

    def read_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = mix(np.asarray(batch["doc_id"]).view(np.uint64)) % np.uint64(64 * BLOOM_WORDS)
            near = (bloom.value[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63))) & np.uint64(1) == 1
            batch = batch.filter(pa.array(near))
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                hashes = [h for _, h in ngram_sets(part["text"], size)]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array([len(h) for h in hashes], pa.int64()), pa.array([sketch(h) for h in hashes], pa.binary()),
                                                  pa.array([h.tobytes() for h in hashes], pa.binary())], names=["doc_id", "n", "sketch", "grams"])

    profiles = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(profile, "doc_id long, n long, one long, two long, keys array<long>"), "ngram_profiles")
    same = ["n", "one", "two"]
    originals = profiles.filter("n > 0").groupBy(*same).agg(F.min("doc_id").alias("copies_of"))
    members = stored(profiles.select("doc_id", *same).join(originals, same, "left").select("doc_id", "n", F.coalesce("copies_of", "doc_id").alias("copies_of")), "ngram_copies")

    posted = profiles.select("doc_id", "keys").join(members.filter("doc_id = copies_of AND n > 0").select("doc_id"), "doc_id", "left_semi")
    gathered = stored(posted.select(F.explode("keys").alias("key"), "doc_id").repartition("key").mapInArrow(gather, "members long, key long, doc_id long"), "ngram_lists")
    chosen = gathered.groupBy("members").agg(F.min("key").alias("key"))
    lists = stored(gathered.join(chosen, ["members", "key"], "left_semi").select("key", "doc_id"), "ngram_lists")

    mixed = lists.select("doc_id").distinct().mapInArrow(bloom_places, "word int, bit long")
    bits = np.zeros(BLOOM_WORDS, dtype=np.uint64)
    for row in mixed.groupBy("word").agg(F.bit_or("bit").alias("bits")).collect():
        bits[row.word] = np.int64(row.bits).view(np.uint64)
    bloom = spark.sparkContext.broadcast(bits)
    sets = stored(docs.filter("text IS NOT NULL").select(F.col("doc_id").cast("long"), "text").mapInArrow(read_sets, "doc_id long, n long, sketch binary, grams binary"), "ngram_sets")

    groups = lists.select("doc_id").distinct().withColumn("component", F.col("doc_id"))
    links = None
    for nearest_only in (True, False):
        pairs = near_pairs(lists, sets, groups, threshold, nearest_only)
        found = stored(verify_pairs(pairs, sets, threshold_percent), "ngram_links")
        links = found if links is None else links.union(found)
        joined = connect(links).withColumnRenamed("node", "doc_id")
        groups = groups.select("doc_id").join(joined, "doc_id", "left").select("doc_id", F.coalesce("component", "doc_id").alias("component"))
    components = joined.select(F.col("doc_id").alias("copies_of"), "component")
    return members.join(components, "copies_of", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "copies_of").alias("component_id"), "copies_of")


def bloom_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bit that stands for each id in a Bloom filter of ``BLOOM_WORDS`` 64-bit words."""
    for batch in batches:
        place = mix(np.asarray(batch["doc_id"]).view(np.uint64)) % np.uint64(64 * BLOOM_WORDS)
        bit = np.left_shift(np.uint64(1), place & np.uint64(63)).view(np.int64)
        yield pa.RecordBatch.from_pydict({"word": pa.array((place >> np.uint64(6)).astype(np.int32)), "bit": bit})


def near_pairs(lists: DataFrame, sets: DataFrame, groups: DataFrame, threshold: float, nearest_only: bool) -> DataFrame:
    """Distinct pairs ``a`` < ``b`` that share a list, lie in different groups and have near sketches.

    With ``nearest_only``, a member of a list is only paired with the nearest of those before it.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, members, found = None, [], set()
        for batch in batches:
            columns = [np.asarray(batch[c]) for c in ("key", "doc_id", "component", "n")]
            sketches = np.frombuffer(b"".join(batch["sketch"].to_pylist()), dtype=np.uint8).reshape(-1, SKETCH_BYTES)
            cuts = np.flatnonzero(columns[0][1:] != columns[0][:-1]) + 1
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
                if b > a and columns[0][a] != key:
                    key, members = columns[0][a], []
                for at in range(a, b, 64):
                    new = [c[at: min(b, at + 64)] for c in (*columns[1:], sketches)]
                    members.append(new)
                    found.update(pairs_with(members, new))
                if len(found) > 100_000:
                    yield as_rows(found)
                    found = set()
        yield as_rows(found)

    def pairs_with(members: list, new: list) -> Iterator[tuple[int, int]]:
        best = [(math.inf, None)] * len(new[0])
        for old in members:
            small = np.minimum(old[2][:, None], new[2]), np.maximum(old[2][:, None], new[2])
            fits = (old[1][:, None] != new[1]) & (small[0] >= threshold * small[1] - 1e-6) & (old[0][:, None] < new[0])
            rows, cols = np.nonzero(fits)
            if not len(rows):
                continue
            sizes, others = old[2][rows], new[2][cols]
            apart = least_apart(sizes, others, old[3][rows], new[3][cols])
            near = apart <= (1 - threshold) / (1 + threshold) * (sizes + others) + 1e-6
            for row, col, distance in zip(rows[near].tolist(), cols[near].tolist(), apart[near].tolist()):
                if not nearest_only:
                    yield int(old[0][row]), int(new[0][col])
                elif distance < best[col][0]:
                    best[col] = distance, int(old[0][row])
        if nearest_only:
            yield from ((other, int(new[0][col])) for col, (_, other) in enumerate(best) if other is not None)

    def as_rows(found: set) -> pa.RecordBatch:
        pairs = np.array(sorted(found), dtype=np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_pydict({"a": pairs[:, 0], "b": pairs[:, 1]})

    grouped = lists.join(groups, "doc_id")
    mixed = grouped.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high").select("key")
    rows = grouped.join(mixed, "key", "left_semi").join(sets.select("doc_id", "n", "sketch"), "doc_id").select("key", "doc_id", "component", "n", "sketch")
    return rows.repartition("key").sortWithinPartitions("key", "doc_id").mapInArrow(compare, "a long, b long").distinct()


def verify_pairs(pairs: DataFrame, sets: DataFrame, threshold_percent: int) -> DataFrame:
    """The pairs whose sets have at least the asked similarity, counted exactly."""
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["grams_a"], batch["grams_b"]):
                one, other = (np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in (x, y))
                common = len(np.intersect1d(one, other, assume_unique=True))
                keep.append(100 * common >= threshold_percent * (len(one) + len(other) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    one = sets.select(F.col("doc_id").alias("a"), F.col("grams").alias("grams_a"))
    other = sets.select(F.col("doc_id").alias("b"), F.col("grams").alias("grams_b"))
    return pairs.join(one, "a").join(other, "b").select("a", "b", "grams_a", "grams_b").mapInArrow(verify, "a long, b long")
