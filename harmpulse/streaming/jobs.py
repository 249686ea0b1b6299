"""Streaming surveillance: daily harm tables and verdicts refreshed as reports stream in.

Reports are read as a file stream from a landing folder (new Parquet files of
incident rows). A stateful aggregation without a watermark keeps running sums
per day (or per day and unit) in the checkpointed state store, so a report
that arrives hundreds of days after it occurred still lands on its own day.
Every micro-batch upserts the changed keys into a stored table
(``harmpulse.streaming.upsert``); the verdict and hotspot jobs then recompute
their figures from that stored table, because a centred trend and a baseline
move with every new day, and append the refreshed result to a history table.
The checkpoint makes a restart resume exactly where the last committed batch
ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harmpulse.functions.scoring import with_scores
from harmpulse.plans.dashboard import control_series_from_daily, strategic_status
from harmpulse.plans.median import hotspot_brief, panel_from_daily
from harmpulse.sources.tables import INCIDENT_SCHEMA, is_file
from harmpulse.streaming.upsert import compact, read_current, store_changes

# Version of the state kept by these streams; change it whenever the aggregations change.
STATE_LAYOUT = "state1"

# Batches between snapshots of a stored table.
COMPACT_EVERY = 20

# Spark passes over files that are older than the newest one by more than this.
OLDEST_FILE = "36500d"

DAILY_STATE = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("weight_sum", T.LongType()),
        T.StructField("level_sum", T.LongType()),
        T.StructField("level_count", T.LongType()),
    ]
)
UNIT_STATE = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("unit", T.StringType()),
        T.StructField("level_sum", T.LongType()),
    ]
)


def incident_stream(spark: SparkSession, landing_dir: str, pattern: str | None = None, files_per_batch: int | None = None, bytes_per_batch: int = 4 << 30) -> DataFrame:
    """Incident reports as a stream of the Parquet files in a folder, or of a table that is a single file.

    Every file counts unless ``pattern`` names some, however old its date is: a
    copied or restored file keeps the date it had before. A batch takes files up to
    ``bytes_per_batch``, or a fixed number of them if ``files_per_batch`` is set.
    """
    stream = spark.readStream.schema(INCIDENT_SCHEMA)
    if is_file(spark, landing_dir):  # Spark streams folders only: take the file's own, and nothing else in it
        landing_dir, pattern = landing_dir.rsplit("/", 1)
    if pattern:
        stream = stream.option("pathGlobFilter", pattern)
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", bytes_per_batch)
    return stream.option(*limit).option("maxFileAge", OLDEST_FILE).parquet(landing_dir)


def daily_sums(stream: DataFrame) -> DataFrame:
    """Running weight sum, level sum and level count per day of a report stream."""
    return with_scores(stream).groupBy("day").agg(
        F.sum("weighted_score").cast("bigint").alias("weight_sum"),
        F.sum("raw_level").cast("bigint").alias("level_sum"),
        F.count("raw_level").alias("level_count"),
    )


def unit_sums(stream: DataFrame) -> DataFrame:
    """Running level sum per day and unit of a report stream."""
    return (
        with_scores(stream)
        .where(F.col("unit").isNotNull())
        .groupBy("day", "unit")
        .agg(F.sum("raw_level").cast("bigint").alias("level_sum"))
    )


def current_daily_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """Stored whole-hospital daily totals: day, weighted_score, raw_level."""
    state = read_current(spark, table_dir, DAILY_STATE, ["day"])
    return state.select(
        "day",
        F.coalesce(F.col("weight_sum"), F.lit(0)).cast("bigint").alias("weighted_score"),
        (F.col("level_sum") / F.when(F.col("level_count") > 0, F.col("level_count"))).alias("raw_level"),
    )


def current_unit_daily(spark: SparkSession, table_dir: str) -> DataFrame:
    """Stored per-unit daily linear totals: day, unit, total_rpn."""
    state = read_current(spark, table_dir, UNIT_STATE, ["day", "unit"])
    return state.select("day", "unit", F.coalesce(F.col("level_sum"), F.lit(0)).cast("bigint").alias("total_rpn"))


def _store(spark: SparkSession, changed: DataFrame, batch_id: int, table_dir: str, schema, keys, every: int) -> None:
    store_changes(changed, batch_id, table_dir)
    if every and (batch_id + 1) % every == 0:
        compact(spark, table_dir, schema, keys, batch_id)


def _run(sums: DataFrame, on_batch, checkpoint_dir: str, name: str) -> None:
    query = (
        sums.writeStream.outputMode("update")
        .foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint_dir)
        .queryName(name)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def run_daily_totals_stream(
    spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str, compact_every: int = COMPACT_EVERY, **source
) -> DataFrame:
    """Keep the stored whole-hospital daily totals current; returns the stored table."""

    def on_batch(changed: DataFrame, batch_id: int) -> None:
        _store(spark, changed, batch_id, table_dir, DAILY_STATE, ["day"], compact_every)

    _run(daily_sums(incident_stream(spark, landing_dir, **source)), on_batch, checkpoint_dir, "daily_totals")
    return current_daily_totals(spark, table_dir)


def run_unit_daily_stream(
    spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str, compact_every: int = COMPACT_EVERY, **source
) -> DataFrame:
    """Keep the stored per-unit daily linear totals current; returns the stored table."""

    def on_batch(changed: DataFrame, batch_id: int) -> None:
        _store(spark, changed, batch_id, table_dir, UNIT_STATE, ["day", "unit"], compact_every)

    _run(unit_sums(incident_stream(spark, landing_dir, **source)), on_batch, checkpoint_dir, "unit_daily_rpn")
    return current_unit_daily(spark, table_dir)


def _append_history(result: DataFrame, batch_id: int, history_dir: str) -> None:
    stamped = result.withColumns({"batch_id": F.lit(batch_id).cast("bigint"), "batch_time": F.current_timestamp()})
    stamped.write.mode("overwrite").parquet(f"{history_dir.rstrip('/')}/batch={batch_id}")


def run_control_status_stream(
    spark: SparkSession, landing_dir: str, table_dir: str, history_dir: str, checkpoint_dir: str,
    w: int = 7, k: int = 2, compact_every: int = COMPACT_EVERY, **source,
) -> DataFrame:
    """Refresh the whole-hospital verdict after every batch; returns the final verdict."""

    def verdict() -> DataFrame:
        return strategic_status(control_series_from_daily(current_daily_totals(spark, table_dir), w, k), k)

    def on_batch(changed: DataFrame, batch_id: int) -> None:
        _store(spark, changed, batch_id, table_dir, DAILY_STATE, ["day"], compact_every)
        _append_history(verdict(), batch_id, history_dir)

    _run(daily_sums(incident_stream(spark, landing_dir, **source)), on_batch, checkpoint_dir, "control_status")
    return verdict()


def run_hotspot_watch_stream(
    spark: SparkSession, landing_dir: str, table_dir: str, history_dir: str, checkpoint_dir: str,
    w: int = 7, compact_every: int = COMPACT_EVERY, **source,
) -> DataFrame:
    """Refresh the fastest-accelerating unit after every batch; returns the final pick."""

    def pick() -> DataFrame:
        return hotspot_brief(panel_from_daily(current_unit_daily(spark, table_dir).select("unit", "day", "total_rpn"), w))

    def on_batch(changed: DataFrame, batch_id: int) -> None:
        _store(spark, changed, batch_id, table_dir, UNIT_STATE, ["day", "unit"], compact_every)
        _append_history(pick(), batch_id, history_dir)

    _run(unit_sums(incident_stream(spark, landing_dir, **source)), on_batch, checkpoint_dir, "hotspot_watch")
    return pick()
