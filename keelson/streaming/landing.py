"""Landing CSV files from a stage into landing tables, with dead letters.

Files are read with a fixed all-text schema, as a stream (each run takes what arrived since the
last run, at most 10,000 files or a number of bytes per micro-batch) or all at once. Records are
normalized in flight. A record that cannot be landed (malformed line, an id that is no integer,
over-long text) goes to the dead-letter table with its reason and its text as read; the rest go
to the landing table. Each micro-batch is parsed once for both tables and writes them under its
number, so that a batch that is repeated after a failure replaces its own rows.

Stage layouts:

* ``flat`` - any folder tree; ``_loaded_at`` is the file's modification time and
  ``_source_file`` its path.
* ``arrival`` - one file per delivery, named ``<arrival>~<scheme>~<bucket and key>``
  where the arrival instant is ``yyyyMMdd'T'HHmmssSSSSSS`` and the key's ``/`` are
  written as ``~`` (``...~s3~bucket~dir~key.csv`` for ``s3://bucket/dir/key.csv``). ``_loaded_at`` is the
  arrival instant and ``_source_file`` the original URL; a re-delivery of the same
  object is a new file. One flat folder keeps listing cheap on every file system.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions import instant_to_ntz, is_integer_text, strip_control
from keelson.operators.changes import latest_change_per_key
from keelson.operators.cleanse import normalize_customer_fields, normalize_order_status, type_orders
from keelson.schemas import CUSTOMER_FILE_FIELDS, CUSTOMER_TEXT_LIMITS, ORDER_FILE_FIELDS, ORDER_TEXT_LIMITS, all_text
from keelson.sources import publish_table
from keelson.sources.stages import CSV_OPTIONS, null_tokens_to_null, read_csv_stage
from keelson.streaming.incremental import append_batches

CORRUPT = "_corrupt_record"
MAX_FILES_PER_TRIGGER = 10_000
MAX_BYTES_PER_TRIGGER = 1 << 30
ARRIVAL_FORMAT = "yyyyMMdd'T'HHmmssSSSSSS"


def arrival_file_name(loaded_at, source_url: str) -> str:
    """File name of one delivery in the ``arrival`` layout."""
    stamp = loaded_at.strftime("%Y%m%dT%H%M%S%f") if loaded_at is not None else "unknown"
    scheme, sep, rest = source_url.partition("://")
    if not sep:
        scheme, rest = "", source_url
    return f"{stamp}~{scheme}~{rest.replace('/', '~')}"


def file_lineage(layout: str) -> dict[str, Column]:
    path = F.col("_metadata.file_path")
    if layout == "arrival":
        parts = r"^.*/(\d{8}T\d{12}|unknown)~([^~]*)~(.*)$"
        stamp, scheme, rest = (F.regexp_extract(path, parts, i) for i in (1, 2, 3))
        url = F.when(scheme != "", F.concat(scheme, F.lit("://"), F.regexp_replace(rest, "~", "/"))).when(
            rest != "", F.regexp_replace(rest, "~", "/"))
        return {
            "_loaded_at": F.when(stamp.rlike(r"^\d"), F.to_timestamp_ntz(stamp, F.lit(ARRIVAL_FORMAT))),
            "_source_file": url,
        }
    if layout == "flat":
        return {"_loaded_at": instant_to_ntz(F.col("_metadata.file_modification_time")), "_source_file": path}
    raise ValueError(f"unknown stage layout {layout!r}")


def with_lineage(records: DataFrame, fields, layout: str) -> DataFrame:
    """Records of a stage with lineage columns and ``record``: the text of each field as read."""
    return records.withColumns(file_lineage(layout)).withColumn(
        "record", F.create_map(*[x for c in fields for x in (F.lit(c), F.col(c))]))


def read_stage(spark: SparkSession, stage_path: str, fields, layout: str = "flat", multiline: bool = True) -> DataFrame:
    """All CSV files of a stage as one batch of records."""
    options = {"multiLine": str(multiline).lower()}
    if layout == "flat":
        options |= {"recursiveFileLookup": "true", "pathGlobFilter": "*.csv"}
    return with_lineage(read_csv_stage(spark, stage_path, all_text(fields, CORRUPT), CORRUPT, **options), fields, layout)


def read_stage_stream(spark: SparkSession, stage_path: str, fields, layout: str = "flat",
                      max_files: int = MAX_FILES_PER_TRIGGER, max_bytes: int | None = None,
                      glob: str | None = None, multiline: bool = True) -> DataFrame:
    """Newly arrived CSV files of a stage as a stream of text records with lineage columns.

    A micro-batch takes at most ``max_files`` files, or, when ``max_bytes`` is given, at
    most that many bytes (Spark's file source accepts one of the two limits at a time).
    With ``multiline`` (the default) quoted fields may span lines, so each file is
    parsed whole and small files are packed into shared tasks; a stage whose fields
    never hold line breaks can pass ``multiline=False`` so large files split across tasks.
    """
    reader = (
        spark.readStream.options(**CSV_OPTIONS)
        .option("multiLine", "true" if multiline else "false")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .schema(all_text(fields, CORRUPT))
    )
    if max_bytes:
        reader = reader.option("maxBytesPerTrigger", str(int(max_bytes)))
    else:
        reader = reader.option("maxFilesPerTrigger", str(int(max_files)))
    if layout == "flat":
        reader = reader.option("recursiveFileLookup", "true").option("pathGlobFilter", glob or "*.csv")
    elif glob:
        reader = reader.option("pathGlobFilter", glob)
    return with_lineage(null_tokens_to_null(reader.csv(stage_path), fields), fields, layout)


def bad_id(key: str) -> Column:
    """True for an id that is present but no integer of 64 bits."""
    text = strip_control(F.col(key))
    return F.col(key).isNotNull() & (~is_integer_text(text) | text.try_cast("bigint").isNull())


def too_long(limits: dict[str, int]) -> list[tuple[Column, str]]:
    return [(F.length(c) > limit, f"{c} too long") for c, limit in limits.items()]


def reject_reason(keys, limits: dict[str, int]) -> Column:
    """The first rule that a normalized record breaks, or NULL; a missing id breaks none."""
    reason = F.when(F.col(CORRUPT).isNotNull(), F.lit("malformed record"))
    for broken, name in [*((bad_id(k), f"bad {k}") for k in keys), *too_long(limits)]:
        reason = reason.when(broken, F.lit(name))
    return reason


class Feed(NamedTuple):
    """What is landed from one kind of file: its fields, its ids, its text limits and its normalization."""

    fields: tuple
    keys: tuple
    limits: dict
    normalize: Callable[[DataFrame], DataFrame]

    def judged(self, records: DataFrame) -> DataFrame:
        """Normalized records with typed ids and the ``reason`` of those that can't be landed."""
        reason = reject_reason(self.keys, self.limits)
        typed = {k: strip_control(F.col(k)).try_cast("bigint") for k in self.keys}
        return self.normalize(records).withColumn("reason", reason).withColumns(typed)

    def landed(self, judged: DataFrame) -> DataFrame:
        return judged.filter("reason IS NULL").select(*self.fields, "_loaded_at", "_source_file")


CUSTOMER_FEED = Feed(CUSTOMER_FILE_FIELDS, ("customer_id",), CUSTOMER_TEXT_LIMITS, normalize_customer_fields)
ORDER_FEED = Feed(ORDER_FILE_FIELDS, ("order_id", "customer_id"), ORDER_TEXT_LIMITS, normalize_order_status)


def dead_letters(judged: DataFrame) -> DataFrame:
    """Records that can't be landed: reason, text of each field as read, arrival and file."""
    return judged.filter("reason IS NOT NULL").select("reason", "record", "_loaded_at", "_source_file")


def land_files(spark: SparkSession, feed: Feed, stage_path: str, landing_path: str, dead_letter_path: str,
               checkpoint_root: str, layout: str = "flat", max_bytes: int | None = None) -> int | None:
    """Land newly arrived files of a feed; returns the number of the last batch, None if nothing was new.

    ``max_bytes`` limits a micro-batch by size instead of by number of files.
    """
    judged = feed.judged(read_stage_stream(spark, stage_path, feed.fields, layout, max_bytes=max_bytes))
    return append_batches(judged, {landing_path: feed.landed, dead_letter_path: dead_letters}, f"{checkpoint_root}/landing")


def land_customer_files(spark: SparkSession, stage_path: str, landing_path: str, dead_letter_path: str,
                        checkpoint_root: str, layout: str = "flat", max_bytes: int | None = None) -> int | None:
    """Land newly arrived customer files: normalize names and e-mails, route bad records."""
    return land_files(spark, CUSTOMER_FEED, stage_path, landing_path, dead_letter_path, checkpoint_root, layout, max_bytes)


def land_order_files(spark: SparkSession, stage_path: str, landing_path: str, dead_letter_path: str,
                     checkpoint_root: str, layout: str = "flat", max_bytes: int | None = None) -> int | None:
    """Land newly arrived order files: normalize status, route bad records."""
    return land_files(spark, ORDER_FEED, stage_path, landing_path, dead_letter_path, checkpoint_root, layout, max_bytes)


def backfill_orders(spark: SparkSession, stage_path: str, orders_table: str, dead_letter_table: str, layout: str = "flat") -> int:
    """Rebuild the curated orders table from all staged order files; returns the number of orders.

    Each order appears once, as its latest record has it (by arrival, then file, then values), so
    that files delivered twice change nothing. Records without an order or customer id are left
    out, and bad ones go to the dead-letter table. Both tables are replaced as a whole.
    """
    judged = ORDER_FEED.judged(read_stage(spark, stage_path, ORDER_FILE_FIELDS, layout))
    publish_table(dead_letters(judged), dead_letter_table)
    values = ["customer_id", "order_date", "total_amount", "status"]
    return publish_table(latest_change_per_key(type_orders(ORDER_FEED.landed(judged)), "order_id", ["_loaded_at", "_source_file"], values), orders_table)


def dead_letter_summary(dead: DataFrame, landed: DataFrame) -> DataFrame:
    """``dead_letters`` per file and reason, with the number of all records of the file."""
    counted = dead.groupBy("_source_file", "reason").agg(F.count("*").alias("dead_letters"))
    files = dead.select("_source_file").unionAll(landed.select("_source_file")).groupBy("_source_file").agg(F.count("*").alias("file_records"))
    return counted.join(files.withColumnRenamed("_source_file", "_file"), F.col("_source_file").eqNullSafe(F.col("_file"))).drop("_file")
