"""Token files for training loaders: flat unsigned integers plus 64-bit document offsets.

A dataset is a folder of parts. Part ``p`` has three files: ``p.ids`` (token ids of its
documents one after another, 2 bytes each if the vocabulary allows it, else 4), ``p.offsets``
(int64: where each document begins inside the part, and the part's length at the end) and
``p.docs`` (int64 document ids). All numbers are little-endian, so a loader maps the files
into memory and slices them. Parts follow each other in ascending document order; a part's
``base`` in the manifest is the number of ids in all parts before it, so that ``base`` plus
offset is a document's place in the whole dataset.
"""

from __future__ import annotations

import itertools
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.bpe import token_bytes, word_encoder

NO_ID = -(1 << 63)
"""Stands for a NULL document id in ``.docs`` files."""

MANIFEST_SCHEMA = "part int, stem string, base long, n_docs long, n_tokens long, id_bytes int"


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI and the path inside it."""
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


def write_token_files(docs: DataFrame, definition: str, folder: str, end_id: int = 0) -> DataFrame:
    """Encode ``text`` of every document in ascending ``doc_id`` order and write a dataset to ``folder``.

    ``end_id`` follows each document's ids; a NULL or empty text has only that. Equal ids are
    ordered by text; NULL ids come first. Returns the manifest, one row per part. A task that
    runs again writes files of its own, and only files of successful tasks are in the manifest.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    width = 2 if max(len(token_bytes(definition)), end_id + 1) <= 1 << 16 else 4

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, stem = TaskContext.get().partitionId(), f"{folder}/{uuid.uuid4().hex}"
        store, at = open_folder(stem)
        words, total, n_docs, files = None, 0, 0, []
        for batch in batches:
            if words is None and batch.num_rows:
                store.create_dir(at.rpartition("/")[0], recursive=True)
                words, files = word_encoder(shared.value), [store.open_output_stream(f"{at}.{x}") for x in ("ids", "offsets", "docs")]
            for first, bounds, found in words.encode(batch["text"]):
                n = len(bounds) - 1
                ends = bounds[1:] + np.arange(1, n + 1)
                ids = np.insert(found.astype(f"<u{width}"), bounds[1:], end_id)
                files[0].write(ids.tobytes())
                files[1].write((total + np.concatenate([[0], ends[:-1]])).astype("<i8").tobytes())
                files[2].write(np.asarray(batch["doc_id"].slice(first, n).fill_null(NO_ID)).astype("<i8").tobytes())
                total, n_docs = total + int(ends[-1]), n_docs + n
        if files:
            files[1].write(np.array([total], dtype="<i8").tobytes())
            for f in files:
                f.close()
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "stem": [stem], "n_docs": [n_docs], "n_tokens": [total]})

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    parts = sorted(ordered.mapInArrow(write, "part int, stem string, n_docs long, n_tokens long").collect())
    bases = itertools.accumulate((p.n_tokens for p in parts), initial=0)
    manifest = [(i, p.stem, base, p.n_docs, p.n_tokens, width) for i, (p, base) in enumerate(zip(parts, bases))]
    table = docs.sparkSession.createDataFrame(manifest, MANIFEST_SCHEMA)
    table.coalesce(1).write.parquet(f"{folder}/manifest")
    return table


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of a written dataset."""
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def map_numbers(path: str, kind: str) -> np.ndarray:
    """A file of numbers, mapped into memory where the file system allows it."""
    store, at = open_folder(path)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(at, dtype=kind, mode="r")
    with store.open_input_file(at) as f:
        return np.frombuffer(f.read(), dtype=kind)


def read_token_files(manifest: DataFrame) -> DataFrame:
    """One row per document of the dataset: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` (with the end id) and ``ids_crc32`` (unsigned CRC-32 of its ids as 32-bit integers)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in itertools.chain.from_iterable(b.to_pylist() for b in batches):
            ids = map_numbers(f"{part['stem']}.ids", f"<u{part['id_bytes']}")
            offsets, docs = (map_numbers(f"{part['stem']}.{x}", "<i8") for x in ("offsets", "docs"))
            for at in range(0, len(docs), 10_000):
                names, cuts = docs[at: at + 10_000], offsets[at: at + 10_001]
                sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(cuts[:-1], cuts[1:])]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(names, pa.int64(), mask=np.asarray(names == NO_ID)),
                    "start": pa.array(part["base"] + cuts[:-1], pa.int64()),
                    "n_tokens": pa.array(np.diff(cuts), pa.int64()),
                    "ids_crc32": pa.array(sums, pa.int64()),
                })

    return manifest.repartition(max(1, manifest.count())).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
