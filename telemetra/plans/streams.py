"""Streaming jobs over landed tables, each run to completion and then restarted from its checkpoint.

The second run of every job finds nothing new in its source and must leave
the output unchanged, which is the restart guarantee the jobs rely on.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.streaming import alert_delivery, jobs
from telemetra.workspace import checkpoint_root, read_table, run_path


def _source(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def sensor_message_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and validate the message stream; valid readings land, rejects are quarantined."""
    out = run_path(spark, "message_ingest")
    for _ in range(2):  # the second run restarts from the checkpoint
        jobs.ingest_messages(spark, _source(data_dir, "sensor_messages"), out, f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/readings").select(*jobs.READING_OUT)


def stream_recent_buffer(spark: SparkSession, data_dir: str, size: int = 1000) -> DataFrame:
    """Each vehicle's latest ``size`` arrivals, kept as bounded per-vehicle streaming state."""
    src = _source(data_dir, "sensor_readings")
    schema = spark.read.parquet(src).schema
    out = run_path(spark, "recent_buffer")
    for _ in range(2):
        stream = jobs.table_stream(spark, src, schema)
        emitted = jobs.recent_buffer_stream(stream, size)
        jobs.run_available(emitted, f"{out}/_checkpoint", jobs._batch_writer(out, lambda b: {"emitted": b}), "update")
    return jobs.latest_buffers(spark.read.parquet(f"{out}/emitted"))


def stream_rul_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every arriving test cycle from its unit's latest ten-cycle window with the saved regressor."""
    from telemetra.models import cycle_rul
    from telemetra.plans.engine_models import ensure_cycle_model

    model, _ = ensure_cycle_model(spark, data_dir)
    checkpoint_root(spark)
    src = _source(data_dir, "engine_cycles")
    schema = spark.read.parquet(src).schema
    out = run_path(spark, "cycle_scoring")

    def score(batch: DataFrame) -> dict[str, DataFrame]:
        scored = cycle_rul.score(model, batch)
        return {"scores": scored.select("unit_number", "time_in_cycles", "rul_raw", "rul_clipped", "urgency")}

    for _ in range(2):
        stream = jobs.table_stream(spark, src, schema).filter(F.col("subset") == "test")
        feats = jobs.cycle_feature_stream(stream)
        jobs.run_available(feats, f"{out}/_checkpoint", jobs._batch_writer(out, score))
    return jobs.latest_versions(spark.read.parquet(f"{out}/scores"), ["unit_number", "time_in_cycles"])


def stream_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hand each decoded message batch to registered processors in order; report what each produced."""
    src = _source(data_dir, "sensor_messages")
    schema = spark.read.parquet(src).schema
    out = run_path(spark, "fan_out")
    fan = jobs.StreamFanOut()
    fan.register("validity", lambda b, i: b.groupBy(F.col("reason").isNull().alias("valid")).agg(
        F.count(F.lit(1)).alias("rows")).select(F.col("valid").cast("string").alias("key"), "rows"))
    fan.register("per_vehicle", lambda b, i: b.filter(F.col("reason").isNull()).groupBy(
        F.col("vehicle_id").alias("key")).agg(F.count(F.lit(1)).alias("rows")))
    for _ in range(2):
        decoded = jobs.message_ingest_stream(spark, src, schema)
        jobs.run_available(decoded, f"{out}/_checkpoint", fan.sink(out))
    parts = [spark.read.parquet(f"{out}/{name}").drop("batch") for name, _ in fan.processors]
    return parts[0].unionByName(parts[1]).select("processor", "position", "batch_id", "key", "rows")


def stream_alert_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise alerts from the predictions as they arrive, store each and deliver it once to every subscriber."""
    source = _source(data_dir, "prediction_log")
    schema = spark.read.parquet(source).schema
    out = run_path(spark, "alert_delivery")
    for _ in range(2):
        predictions = jobs.table_stream(spark, source, schema)
        alert_delivery.deliver_stream(predictions, read_table(spark, data_dir, "alert_subscriptions"), out, f"{out}/_checkpoint")
    return alert_delivery.read_output(spark, out, "deliveries", alert_delivery.DELIVERIES).select(
        "prediction_id", "subscriber_id", "channel", "vehicle_id", "alert_type", "severity", "message"
    )
