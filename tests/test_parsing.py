"""Parsers on hand-written odd inputs: parts lists, log lines, sensor payloads, registry replay."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from telemetra.operators.alerts import registry_snapshot
from telemetra.sources.maintenance import parse_parts_list
from telemetra.sources.sensors import decode_sensor_payloads


def test_parts_lists(spark):
    cases = [
        ('["tire", "rotor"]', ["tire", "rotor"]),
        ("['air filter', 'spark plug']", ["air filter", "spark plug"]),
        ("wheel bearing, clutch plate", ["wheel bearing", "clutch plate"]),
        (" a ,, b ", ["a", "b"]),
        ("", []),
        ("   ", []),
        (None, []),
        ('["tire"', ['["tire"']),
    ]
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "i int, t string")
    got = {r["i"]: r["p"] for r in df.select("i", parse_parts_list(F.col("t")).alias("p")).collect()}
    for i, (_, want) in enumerate(cases):
        assert got[i] == want, (cases[i], got[i])


def test_sensor_payloads(spark):
    # made-up device payloads for the test
    base = ('"vehicle_id":"V-1","timestamp":"2025-03-01T01:02:03","engine_temp":80,"vibration_level":"2.5",'
            '"oil_pressure":40,"rpm":2500.9,"mileage":100,"battery_voltage":13.5,"brake_wear":20,'
            '"tire_pressure":[32,32.5,31,32],"ambient_temp":10,"load_weight":500')
    payloads = [
        (1, "{" + base + "}"),
        (2, "{" + base.replace('"engine_temp":80', '"engine_temp":"n/a"') + "}"),
        (3, "{" + base.replace("2025-03-01T01:02:03", "2025-02-30 01:02:03") + "}"),
        (4, "{" + base.replace('"engine_temp":80,', "") + "}"),
        (5, "{" + base.replace('"engine_temp":80', '"engine_temp":null') + "}"),
        (6, "{" + base[:60]),
        (7, "{" + base.replace('"engine_temp":80', '"engine_temp":250') + "}"),
        (8, "{" + base.replace("2025-03-01T01:02:03", "2025-03-01 01:02:03.5") + "}"),
        (9, "{" + base.replace("[32,32.5,31,32]", '"32"') + "}"),
    ]
    df = spark.createDataFrame(payloads, "msg_offset bigint, payload string")
    got = {r["msg_offset"]: r for r in decode_sensor_payloads(df).collect()}
    assert got[1]["reason"] is None and got[1]["rpm"] == 2500 and got[1]["vibration_level"] == 2.5
    assert got[8]["reason"] is None
    for bad in (2, 3, 4, 5, 6, 7, 9):
        assert got[bad]["reason"] is not None, bad


def test_registry_replay(spark):
    t = [datetime(2025, 1, d) for d in range(1, 12)]
    changes = [
        (1, "A", "register", t[0], "truck", "M1", "X", "2019", "D1"),
        (2, "A", "update", t[1], None, None, None, "MY2020", None),
        (3, "B", "update", t[1], "van", None, None, None, None),  # never registered
        (4, "C", "register", t[2], "van", "M2", "Y", "2018", "D2"),
        (5, "C", "delete", t[3], None, None, None, None, None),
        (6, "C", "update", t[4], "bus", None, None, None, None),  # after delete: ignored
        (7, "D", "register", t[5], "car", "M3", "Z", "2017", "D3"),
        (8, "D", "delete", t[6], None, None, None, None, None),
        (9, "D", "register", t[7], "car", None, "Z2", "2021", None),
        (10, "D", "update", t[7], None, "M4", None, None, None),
    ]
    df = spark.createDataFrame(changes, "change_id bigint, vehicle_id string, action string, changed_at timestamp_ntz, "
                                        "asset_type string, make string, model string, model_year string, depot string")
    got = {r["vehicle_id"]: r for r in registry_snapshot(df).collect()}
    assert set(got) == {"A", "D"}
    assert got["A"]["model_year"] == "MY2020" and got["A"]["registered_at"] == t[0] and got["A"]["updated_at"] == t[1]
    assert got["D"]["make"] == "M4" and got["D"]["depot"] is None and got["D"]["registered_at"] == t[7]


@pytest.fixture
def small_blocks(spark):
    """Files are cut into blocks of a few lines, each read by a task of its own."""
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "300b")
    yield
    spark.conf.set(key, before)
