"""Hard negatives for contrastive training: rows of other labels that score close to a positive.

Vectors are stored in blocks by dimension (column by column). For each anchor a block's
dimensions are read in descending order of the anchor's components, so that the first few
decide most of the score. The smallest and largest values of the unread dimensions bound what
can still be added; rows whose bounds leave every wanted window, or fall behind the best rows
found so far, drop out. Scores of the remaining rows are exact.

Anchors are taken in groups of limited size. Each group is sent to all tasks, which scan their
own blocks and return their best rows; Spark merges these.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.sources import new_table_path, write_table

ANCHORS_AT_ONCE = 4096
"""About this many anchors, with their vectors and positives, are on the driver and in each task at a time."""

BLOCK_ROWS = 16384
DIMENSIONS_AT_ONCE = 8

LARGEST = 1 << 26
"""Components beyond this count as this, so that scores of up to 2,048 dimensions fit 64 bits."""

ANY_SCORE = (-(1 << 62), 1 << 62)


def whole_vectors(batch: pa.RecordBatch, scale: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``vec_id``, ``label`` and integer components ``floor(scale * x)`` (a row each) of the rows that take part."""
    batch = batch.filter(pa.compute.and_(pa.compute.and_(batch["vec_id"].is_valid(), batch["label"].is_valid()), batch["embedding"].is_valid()))
    lengths = pa.compute.list_value_length(batch["embedding"]).to_numpy(zero_copy_only=False).astype(np.int64)
    values = pa.compute.list_flatten(batch["embedding"]).cast(pa.float64()).to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    finite = np.ones(len(lengths), dtype=bool)
    finite[row[~np.isfinite(values)]] = False
    out = np.zeros((len(lengths), lengths.max(initial=0)), dtype=np.int32)
    out[row, place] = np.clip(np.floor(scale * np.where(np.isfinite(values), values, 0)), -LARGEST, LARGEST)
    return np.asarray(batch["vec_id"])[finite], np.asarray(batch["label"])[finite], out[finite]


def to_rows(batches: Iterator[pa.RecordBatch], scale: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, labels, vectors = whole_vectors(batch, scale)
        yield pa.RecordBatch.from_pydict({"vec_id": ids, "label": labels, "vector": pa.array(list(vectors), pa.list_(pa.int32()))})


def to_blocks(batches: Iterator[pa.RecordBatch], scale: int) -> Iterator[pa.RecordBatch]:
    """One row for each block: its ids, its labels and its components, dimension by dimension."""
    def block(parts: list) -> pa.RecordBatch:
        wide = max(p[2].shape[1] for p in parts)
        columns = np.concatenate([np.pad(p[2], ((0, 0), (0, wide - p[2].shape[1]))) for p in parts]).T
        ids, labels = (np.concatenate([p[k] for p in parts]).astype(np.int64) for k in (0, 1))
        return pa.RecordBatch.from_pydict({"ids": [ids.tobytes()], "labels": [labels.tobytes()], "dimensions": [np.ascontiguousarray(columns).tobytes()]})

    parts = []
    for batch in batches:
        parts.append(whole_vectors(batch, scale))
        if sum(len(p[0]) for p in parts) >= BLOCK_ROWS:
            yield block(parts)
            parts = []
    if sum(len(p[0]) for p in parts):
        yield block(parts)


def scan_block(columns: np.ndarray, bounds: tuple[np.ndarray, np.ndarray], anchor: np.ndarray, rows: np.ndarray,
               low: np.ndarray, high: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``rows`` that may be among the ``most`` best of any window ``low`` to ``high``, and their exact scores."""
    anchor = anchor[: len(columns)].astype(np.int64)
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = np.stack([anchor * bounds[0][: len(anchor)], anchor * bounds[1][: len(anchor)]])
    unread = [np.append(np.cumsum(e[order][::-1])[::-1], 0) for e in (ends.min(axis=0), ends.max(axis=0))]
    score = np.zeros(len(rows), dtype=np.int64)
    for at in range(0, len(order), DIMENSIONS_AT_ONCE):
        for d in order[at: at + DIMENSIONS_AT_ONCE]:
            score += anchor[d] * columns[d, rows]
        done = min(at + DIMENSIONS_AT_ONCE, len(order))
        least, greatest = score + unread[0][done], score + unread[1][done]
        keep = np.zeros(len(rows), dtype=bool)
        for lo, hi in zip(low, high):
            sure = least[(least >= lo) & (greatest <= hi)]
            if len(sure) >= most:
                lo = max(lo, np.partition(sure, len(sure) - most)[len(sure) - most])
            keep |= (greatest >= lo) & (least <= hi)
        if not keep.all():
            rows, score = rows[keep], score[keep]
    return rows, score


def best_rows(batches: Iterator[pa.RecordBatch], shared, most: int, same_label: bool) -> Iterator[pa.RecordBatch]:
    """The ``most`` best rows of a task's blocks for each window of each anchor."""
    ids, labels, vectors, low, high = shared.value
    best = {}
    for batch in batches:
        for row in batch.to_pylist():
            row_ids, row_labels = (np.frombuffer(row[c], dtype=np.int64) for c in ("ids", "labels"))
            columns = np.frombuffer(row["dimensions"], dtype=np.int32).reshape(-1, len(row_ids))
            bounds = columns.min(axis=1).astype(np.int64), columns.max(axis=1).astype(np.int64)
            by_label = {x: np.flatnonzero((row_labels == x) == same_label) for x in np.unique(labels)}
            for a in range(len(ids)):
                rows = by_label[labels[a]]
                rows = rows[row_ids[rows] != ids[a]]
                floor = [best[a, w][0][-1] if len(best.get((a, w), ((),))[0]) == most else ANY_SCORE[0] for w in range(len(low[a]))]
                rows, score = scan_block(columns, bounds, vectors[a], rows, np.maximum(low[a], floor), high[a], most)
                for w in range(len(low[a])):
                    fits = (score >= low[a][w]) & (score <= high[a][w])
                    known = best.get((a, w), (np.zeros(0, np.int64), np.zeros(0, np.int64)))
                    scores, names = np.concatenate([known[0], score[fits]]), np.concatenate([known[1], row_ids[rows[fits]]])
                    first = np.lexsort((names, -scores))[:most]
                    best[a, w] = scores[first], names[first]
    for (a, w), (scores, names) in best.items():
        if len(names):
            yield pa.RecordBatch.from_pydict({"anchor_id": np.full(len(names), ids[a]), "place": np.full(len(names), w, dtype=np.int32), "vec_id": names, "score": scores})


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, scale: int = 256, positives: int = 5, negatives: int = 10,
                        low_percent: int = 30, high_percent: int = 90) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    ``vectors`` has ``vec_id``, ``label`` (whole numbers) and ``embedding``; other columns play no
    part. A score is the inner product of two vectors with integer components ``floor(scale * x)``;
    higher ones come first, ties by smaller id. The positives of an anchor are its best rows of
    the same label. The hard negatives of a positive are the best rows of other labels that score
    between ``low_percent`` and ``high_percent`` of the positive's score. An anchor without
    positives, or a positive without such rows, gives no row.

    Rows without id, label or vector, or with a missing or non-finite component, take no part.
    Missing dimensions of shorter vectors count as 0. Rows that share an id count separately as
    candidates, never for an anchor of that id; of such anchors the one with the smallest label
    and vector counts.
    """
    spark = vectors.sparkSession
    root = new_table_path(spark, "hard_negatives")
    typed = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>"), is_anchor.alias("is_anchor"))
    anchors = write_table(
        typed.filter("is_anchor").drop("is_anchor").mapInArrow(partial(to_rows, scale=scale), "vec_id long, label long, vector array<int>")
        .groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*"), f"{root}/anchors")
    blocks = write_table(typed.drop("is_anchor").mapInArrow(partial(to_blocks, scale=scale), "ids binary, labels binary, dimensions binary"), f"{root}/blocks")
    groups = -(-anchors.count() // ANCHORS_AT_ONCE)

    def best(wanted: tuple, most: int, same_label: bool) -> DataFrame:
        shared = spark.sparkContext.broadcast(wanted)
        found = blocks.mapInArrow(partial(best_rows, shared=shared, most=most, same_label=same_label), "anchor_id long, place int, vec_id long, score long")
        order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)

    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    result = spark.createDataFrame([], schema)
    for group in range(groups):
        rows = anchors.filter(F.pmod(F.xxhash64("vec_id"), F.lit(groups)) == group).collect()
        ids, labels, own = [r.vec_id for r in rows], np.array([r.label for r in rows]), [np.array(r.vector, dtype=np.int32) for r in rows]
        everything = [[np.array([x]) for _ in rows] for x in ANY_SCORE]
        near = {i: [] for i in ids}
        for r in best((ids, labels, own, *everything), positives, True).orderBy("anchor_id", "rank").collect():
            near[r.anchor_id].append((r.vec_id, r.score))
        low = [np.array([-(-low_percent * s // 100) for _, s in near[i]], dtype=np.int64) for i in ids]
        high = [np.array([high_percent * s // 100 for _, s in near[i]], dtype=np.int64) for i in ids]
        known = spark.createDataFrame([(i, place, *p) for i in ids for place, p in enumerate(near[i])],
                                      "anchor_id long, place int, positive_id long, positive_score long")
        found = best((ids, labels, own, low, high), negatives, False).join(F.broadcast(known), ["anchor_id", "place"]).select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
        write_table(found, f"{root}/found/group={group}")
        result = spark.read.schema(schema).parquet(f"{root}/found/*")
    return result
