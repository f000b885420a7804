"""Continuous monitoring: error-rate windows over query history and daily model health.

Both jobs read their log as a stream of arriving Parquet files, aggregate event-time
windows with a watermark and emit each window once, in append mode, when no later row
can still fall into it. State lives in the checkpoint, so a restart neither loses nor
repeats windows. ``withWatermark`` needs instants, so the wall-clock UTC event times
are converted to ``timestamp`` and back without reading the session time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keelson.functions import instant_to_ntz, ntz_to_instant
from keelson.operators.usage import AGENT_PATTERN
from keelson.streaming.incremental import read_appended

EVENT_TIME = "_event_time"


def error_rate_alert_stream(history: DataFrame, minutes: int = 15, pct: float = 5.0, lateness: str = "15 minutes",
                            pattern: str = AGENT_PATTERN) -> DataFrame:
    """Streaming error-rate alert: fixed windows over agent queries, emitted once closed.

    Every query of the history moves event time forward, so the window aggregates all
    rows with conditional counts (a filter before the watermark would let only agent
    queries advance it) and keeps windows with at least one agent query.
    """
    timed = history.withColumn(EVENT_TIME, ntz_to_instant(F.col("start_time"))).withWatermark(EVENT_TIME, lateness)
    is_agent = F.col("query_text").ilike(pattern)
    windows = timed.groupBy(F.window(EVENT_TIME, f"{minutes} minutes").alias("w")).agg(
        F.count_if(is_agent).alias("queries"),
        F.count_if(is_agent & F.col("error_code").isNotNull()).alias("errors"),
    ).filter(F.col("queries") > 0)
    return windows.select(
        instant_to_ntz(F.col("w.start")).alias("window_start"),
        instant_to_ntz(F.col("w.end")).alias("window_end"),
        "queries", "errors",
        (F.col("errors") * F.lit(100.0) / F.col("queries")).alias("error_rate_pct"),
    ).filter(F.col("error_rate_pct") > pct)


def model_health_stream(log: DataFrame, lateness: str = "1 day") -> DataFrame:
    """Streaming daily model health (approximate p95), each day emitted once it closes."""
    timed = log.withColumn(EVENT_TIME, ntz_to_instant(F.col("event_ts"))).withWatermark(EVENT_TIME, lateness)
    daily = timed.groupBy(F.window(EVENT_TIME, "1 day").alias("w"), "model_name", "model_version").agg(
        F.count(F.lit(1)).alias("request_count"),
        F.round(F.avg("latency_ms"), 6).cast("decimal(14,6)").alias("avg_latency_ms"),
        F.percentile_approx("latency_ms", 0.95, 10000).alias("p95_latency_ms"),
        F.avg("quality_signal").alias("avg_quality_signal"),
        F.avg("drift_score").alias("avg_drift_score"),
    )
    return daily.select(
        instant_to_ntz(F.col("w.start")).cast("date").alias("event_day"),
        "model_name", "model_version", "request_count", "avg_latency_ms", "p95_latency_ms",
        "avg_quality_signal", "avg_drift_score",
    )


def run_to_table(result: DataFrame, output_path: str, checkpoint: str, schema: StructType | None = None,
                 state_partitions: int | None = None) -> DataFrame:
    """Run a windowed streaming result over everything available, appending closed windows.

    ``state_partitions`` sets the number of state partitions when the query first starts
    (Spark keeps that number in the checkpoint for every restart); size it to the state,
    not to the input. Without it the session's shuffle partition count applies.
    """
    spark = result.sparkSession
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    if state_partitions:
        spark.conf.set(key, str(state_partitions))
    try:
        query = (
            result.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start(output_path)
        )
    finally:
        spark.conf.set(key, previous)
    query.awaitTermination()
    return read_appended(spark, output_path, schema or result.schema)


def stream_parquet(spark: SparkSession, source_dir: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def stream_error_rate_alert(spark: SparkSession, source_dir: str, schema: StructType, output_path: str,
                            checkpoint: str, max_files_per_trigger: int | None = None,
                            state_partitions: int | None = None) -> DataFrame:
    """Consume newly arrived query-history files; append newly closed alert windows; return all alerts."""
    result = error_rate_alert_stream(stream_parquet(spark, source_dir, schema, max_files_per_trigger))
    return run_to_table(result, output_path, checkpoint, state_partitions=state_partitions)


def stream_model_health(spark: SparkSession, source_dir: str, schema: StructType, output_path: str,
                        checkpoint: str, max_files_per_trigger: int | None = None,
                        state_partitions: int | None = None) -> DataFrame:
    """Consume newly arrived prediction-log files; append newly closed days; return all days."""
    result = model_health_stream(stream_parquet(spark, source_dir, schema, max_files_per_trigger))
    return run_to_table(result, output_path, checkpoint, state_partitions=state_partitions)
