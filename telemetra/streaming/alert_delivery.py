"""Alerts from a stream of model predictions, stored once and delivered once to every subscriber.

Two tables grow with the stream: ``alerts``, by batch and day of prediction, and
``deliveries``, by batch.  A batch that is run again after a failure overwrites its
own folders.  A prediction that arrives again in a later batch is recognised by the
alert stored on its day, so it is neither stored nor delivered a second time, however
late it comes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.functions.columns import fixed_decimals, nan_to_null
from telemetra.operators.alerts import deliver_alerts
from telemetra.streaming.jobs import run_available
from telemetra.workspace import exists

ALERTS = "prediction_id bigint, vehicle_id string, alert_type string, severity string, message string, batch bigint, day date"
DELIVERIES = (
    "prediction_id bigint, vehicle_id string, alert_type string, severity string, message string, "
    "subscriber_id string, channel string, batch bigint"
)
_NO_DAY = "1970-01-01"


def prediction_alerts(predictions: DataFrame) -> DataFrame:
    """The alert that each prediction raises by itself, if any.

    Remaining life of up to 7 days, flagged anomalies and failures predicted with a
    confidence above 0.7 raise alerts.  A prediction that lacks a value its message
    would show raises none.
    """
    rul, score, confidence = map(nan_to_null, ("rul_days_pred", "anomaly_score", "confidence"))
    vehicle, failure = F.col("vehicle_id"), F.col("failure_type_pred")

    def alert(kind: str, severity: Column, *message: Column | str) -> Column:
        text = F.concat(*[F.lit(m) if isinstance(m, str) else m for m in message])
        return F.struct(F.lit(kind).alias("alert_type"), severity.alias("severity"), text.alias("message"))

    raised = (
        F.when(
            (F.col("task") == "rul") & (rul <= 7),
            alert("rul_warning", F.when(rul <= 3, "critical").otherwise("urgent"),
                  "Vehicle ", vehicle, " has ", fixed_decimals(rul, 1), " days remaining useful life"),
        )
        .when(
            (F.col("task") == "anomaly") & F.col("is_anomaly"),
            alert("anomaly_detected", F.when(score > 0.9, "critical").when(score > 0.7, "high").otherwise("medium"),
                  "Anomaly detected for vehicle ", vehicle, " (score: ", fixed_decimals(score, 2), ")"),
        )
        .when(
            (F.col("task") == "failure") & (confidence > 0.7),
            alert("failure_prediction", F.lit("high"), "Potential ", failure, " failure predicted for vehicle ", vehicle),
        )
    )
    found = predictions.select("prediction_id", "vehicle_id", "predicted_at", raised.alias("alert"))
    return found.filter(F.col("alert.message").isNotNull()).select("prediction_id", "vehicle_id", "predicted_at", "alert.*")


def read_output(spark: SparkSession, out: str, name: str, schema: str) -> DataFrame:
    """One of the stream's tables; empty before the first batch."""
    path = f"{out}/{name}"
    return spark.read.schema(schema).parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)


def store_and_deliver(out: str, subscriptions: DataFrame):
    """A sink for batches of predictions, which writes their new alerts and the deliveries of these."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        day = F.coalesce(F.to_date("predicted_at"), F.lit(_NO_DAY).cast("date"))
        raised = prediction_alerts(batch.dropDuplicates(["prediction_id"])).withColumn("day", day).drop("predicted_at")
        raised = raised.persist()
        first, last = raised.agg(F.min("day"), F.max("day")).first()
        stored = read_output(spark, out, "alerts", ALERTS).filter(
            F.col("day").between(F.lit(first), F.lit(last)) & (F.col("batch") != batch_id)
        )
        new = raised.join(stored.select("prediction_id", "day"), ["prediction_id", "day"], "left_anti")
        new.select("prediction_id", "vehicle_id", "alert_type", "severity", "message", "day").write.mode("overwrite").partitionBy(
            "day"
        ).parquet(f"{out}/alerts/batch={batch_id}")
        kept = read_output(spark, out, "alerts", ALERTS).filter(F.col("batch") == batch_id).drop("batch", "day")
        deliver_alerts(kept, subscriptions).write.mode("overwrite").parquet(f"{out}/deliveries/batch={batch_id}")
        raised.unpersist()

    return write


def deliver_stream(predictions: DataFrame, subscriptions: DataFrame, out: str, checkpoint: str) -> None:
    """Raise, store and deliver the alerts of all predictions that have arrived; a later call goes on from there."""
    run_available(predictions, checkpoint, store_and_deliver(out, subscriptions))
