"""Streamed alerts are stored once and delivered once, whatever the batches, their order and failures in between."""

import random
import tempfile

import pytest
from pyspark.sql import functions as F

from telemetra.compare import duckdb_result
from telemetra.operators.alerts import route_alerts
from telemetra.plans.statements import SQL_STATEMENTS
from telemetra.streaming import alert_delivery
from telemetra.workspace import read_table

KEYS = ["prediction_id", "subscriber_id", "channel", "severity", "message"]


@pytest.fixture(scope="module")
def expected(small_dir):
    names, rows = duckdb_result(SQL_STATEMENTS["stream_alert_delivery"], small_dir)
    return sorted(tuple(r[names.index(k)] for k in KEYS) for r in rows)


def _land(log, folder, part, number):
    log.filter(part).coalesce(1).write.parquet(f"{folder}/source/{number}")


def _stream(spark, schema, folder):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", True).parquet(f"{folder}/source")


def _delivered(spark, folder):
    rows = alert_delivery.read_output(spark, f"{folder}/out", "deliveries", alert_delivery.DELIVERIES)
    return sorted(tuple(r[k] for k in KEYS) for r in rows.collect())


@pytest.mark.parametrize("seed", [1, 2])
def test_any_batches_and_repeated_arrivals_give_the_same_deliveries(spark, small_dir, expected, seed):
    log, subscriptions = (read_table(spark, small_dir, t) for t in ("prediction_log", "alert_subscriptions"))
    folder, parts = tempfile.mkdtemp(prefix="delivery-"), list(range(5))
    random.Random(seed).shuffle(parts)
    part = F.pmod(F.xxhash64("prediction_id", F.lit(seed)), F.lit(5))
    for number, k in enumerate([*parts, parts[0]]):  # the first part arrives again at the end
        _land(log, folder, part == k, number)
        if number % 2:
            alert_delivery.deliver_stream(_stream(spark, log.schema, folder), subscriptions, f"{folder}/out", f"{folder}/checkpoint")
    assert _delivered(spark, folder) == expected


def test_a_batch_that_failed_halfway_is_delivered_once(spark, small_dir, expected, monkeypatch):
    log, subscriptions = (read_table(spark, small_dir, t) for t in ("prediction_log", "alert_subscriptions"))
    folder = tempfile.mkdtemp(prefix="delivery-")
    for k in range(2):
        _land(log, folder, F.col("prediction_id") % 2 == k, k)

    def fail(*_):
        raise RuntimeError("subscriptions can't be read")

    with monkeypatch.context() as broken:
        broken.setattr(alert_delivery, "deliver_alerts", fail)
        with pytest.raises(Exception, match="subscriptions"):
            alert_delivery.deliver_stream(_stream(spark, log.schema, folder), subscriptions, f"{folder}/out", f"{folder}/checkpoint")
    alert_delivery.deliver_stream(_stream(spark, log.schema, folder), subscriptions, f"{folder}/out", f"{folder}/checkpoint")
    assert _delivered(spark, folder) == expected


def test_alerts_without_subscribers_are_stored_once(spark, small_dir):
    log = read_table(spark, small_dir, "prediction_log")
    nobody = read_table(spark, small_dir, "alert_subscriptions").limit(0)
    folder = tempfile.mkdtemp(prefix="delivery-")
    for k in range(2):
        _land(log, folder, F.lit(True), k)
        alert_delivery.deliver_stream(_stream(spark, log.schema, folder), nobody, f"{folder}/out", f"{folder}/checkpoint")
    stored = alert_delivery.read_output(spark, f"{folder}/out", "alerts", alert_delivery.ALERTS)
    raised = alert_delivery.prediction_alerts(log)
    assert sorted(r[0] for r in stored.select("prediction_id").collect()) == sorted(r[0] for r in raised.select("prediction_id").collect())
    assert not _delivered(spark, folder)


def test_missing_values_raise_no_alert(spark):
    nan = float("nan")
    rows = [
        (1, "V", "rul", 3.0, None, None, None, None), (2, "V", "rul", nan, None, None, None, None), (3, None, "rul", 1.0, None, None, None, None),
        (4, "V", "anomaly", None, nan, True, None, None), (5, "V", "anomaly", None, 0.9, True, None, None), (6, "V", "anomaly", None, 0.95, False, None, None),
        (7, "V", "failure", None, None, None, "tire", nan), (8, "V", "failure", None, None, None, None, 0.9), (9, "V", "failure", None, None, None, "tire", 0.71),
    ]
    schema = (
        "prediction_id long, vehicle_id string, task string, rul_days_pred double, anomaly_score double, is_anomaly boolean,"
        " failure_type_pred string, confidence double"
    )
    log = spark.createDataFrame(rows, schema).withColumn("predicted_at", F.lit("2025-03-01").cast("timestamp_ntz"))
    got = {r["prediction_id"]: r["severity"] for r in alert_delivery.prediction_alerts(log).collect()}
    assert got == {1: "critical", 5: "high", 9: "high"}


def test_message_counts_equal_the_deliveries_without_listing_them(spark):
    alerts = spark.createDataFrame([("a1", "v1"), ("a2", "v2"), ("a3", None), ("a1", "v2"), (None, "v1")], "alert_id string, vehicle_id string")
    subs = [("s1", "v1"), ("s1", "v1"), ("s2", "v1"), ("s2", None), ("s3", None), (None, "v2"), (None, None)]
    for kept in (subs, subs[:3]):
        deliveries, counts = route_alerts(alerts, spark.createDataFrame(kept, "subscriber_id string, vehicle_id string"))
        want = deliveries.groupBy("alert_id").agg(F.count(F.lit(1)), F.countDistinct("subscriber_id"))
        assert sorted(map(str, map(tuple, counts.collect()))) == sorted(map(str, map(tuple, want.collect())))
    assert "explode" not in counts._jdf.queryExecution().optimizedPlan().toString()
