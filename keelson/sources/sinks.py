"""Table sinks on plain Parquet folders.

Parquet folders have no row-level MERGE or UPDATE, so every mutation writes the
table's *next state* to a new folder and callers pass that path on; a path being read
is never overwritten. Output folders live under the shared folder the cluster names
in ``spark.checkpoint.dir``, which every executor can reach.
"""

from __future__ import annotations

import datetime as _dt
import os
import tempfile
import uuid
from collections.abc import Callable, Iterator
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs (``spark.checkpoint.dir``).

    On a cluster the setting must name shared storage. Only a local session without
    the setting (a developer run or a test) gets a fresh local folder of its own.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if path:
        return path.rstrip("/")
    try:
        sc = spark.sparkContext
    except Exception as exc:
        raise RuntimeError("spark.checkpoint.dir is not set; keelson jobs write their outputs under it") from exc
    path = sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; keelson jobs write their outputs under it")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="keelson-shared-"))
        path = sc.getCheckpointDir()
    return path.rstrip("/")


def new_table_path(spark: SparkSession, name: str, root: str | None = None) -> str:
    """A fresh folder for one version of table ``name``: ``<root>/keelson/<name>/<stamp>-<id>``."""
    base = (root or shared_dir(spark)).rstrip("/")
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{base}/keelson/{name}/{stamp}-{uuid.uuid4().hex[:8]}"


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by=None) -> DataFrame:
    """Write ``df`` as Parquet and return the written table (lineage cut at the write)."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    writer.parquet(path)
    # With the written schema, partition values keep their type: run "0001" stays text.
    return df.sparkSession.read.schema(df.schema).parquet(path)


def mounted_folder(table: DataFrame) -> str | None:
    """The local path of a written table's folder, or None if it lies in another store than mounted disks."""
    files = table.inputFiles()
    at = urlsplit(files[0]) if files else None
    return os.path.dirname(unquote(at.path)) if at and at.scheme == "file" else None


def _key_files(folder: str, key: str) -> Callable[[Iterator[Row]], None]:
    """A task's function that writes its rows (value of ``key`` and line, ordered by value) to one file per value.

    It stands by itself, so that workers need nothing from this package. A file gets its name when it
    is complete, and a task that runs again replaces its files.
    """
    escaped = {c: f"%{c:02X}" for c in [*range(1, 32), 127, *map(ord, "\"#%'*/:=?\\{[]^")]}

    def write(rows: Iterator[Row]) -> None:
        import itertools
        import os

        from pyspark import TaskContext

        name = f"part-{TaskContext.get().partitionId():05d}.json"
        for value, group in itertools.groupby(rows, lambda row: row[0] or None):
            place = f"{folder}/{key}={value.translate(escaped) if value else '__HIVE_DEFAULT_PARTITION__'}"
            os.makedirs(place, exist_ok=True)
            unfinished = f"{place}/.{name}.{TaskContext.get().taskAttemptId()}"
            with open(unfinished, "w", encoding="utf-8", newline="") as f:
                f.writelines(f"{row[1]}\n" for row in group)
            os.replace(unfinished, f"{place}/{name}")

    return write


def write_json_by_key(df: DataFrame, path: str, key: str, mounted: str | None = None) -> None:
    """Write JSON Lines in folders ``<key>=<value>`` of a text column, one file each if a task has all rows of a value.

    On local disks Spark's writer starts processes to set each file's permissions, which takes far
    longer than a small file itself. So if ``path`` is on a disk that all tasks share, at the local
    path ``mounted``, they write the same files directly. Elsewhere Spark's writer does it.
    """
    if mounted is None:
        df.write.partitionBy(key).json(path)
        return
    os.makedirs(mounted)
    line = F.to_json(F.struct(*[c for c in df.columns if c != key]))
    df.select(key, line.alias("line")).sortWithinPartitions(key).foreachPartition(_key_files(mounted, key))
    with open(f"{mounted}/_SUCCESS", "w"):
        pass


def clustered(df: DataFrame, cols, partitions: int | None = None, tiebreak=()) -> DataFrame:
    """``df`` laid out by ``cols`` (range partitions, sorted within) so range scans of its files skip most.

    Parquet min/max statistics per file and row group then prune reads on those columns.
    ``tiebreak`` columns join the range key so a large group of equal values (NULL dates
    of customers without orders, say) is split over several files instead of one.
    """
    cols = [cols] if isinstance(cols, str) else list(cols)
    keys = [*cols, *([tiebreak] if isinstance(tiebreak, str) else list(tiebreak))]
    ordered = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    return ordered.sortWithinPartitions(*keys)


def write_clustered(df: DataFrame, path: str, cols, mode: str = "errorifexists", partitions: int | None = None,
                    tiebreak=()) -> DataFrame:
    """Write ``df`` as Parquet, laid out by ``cols``, and return the written table."""
    clustered(df, cols, partitions, tiebreak).write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)
