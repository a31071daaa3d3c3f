"""Payload decoding equals an independent decoder written with the json module, message by message."""

import json
import math
import os
import re
from datetime import datetime

import pytest

from telemetra.sources.sensors import decode_sensor_payloads

KEYS = ["vehicle_id","timestamp","engine_temp","vibration_level","oil_pressure","rpm","mileage","battery_voltage","brake_wear","tire_pressure","ambient_temp","load_weight"]
RANGES = {"engine_temp":(0,200),"vibration_level":(0,50),"oil_pressure":(0,100),"rpm":(0,10000),"battery_voltage":(0,20),"brake_wear":(0,100)}
def num(v):
    if isinstance(v, bool): return None
    if isinstance(v, (int, float)): return float(v)
    if isinstance(v, str):
        try: return float(v.strip())
        except ValueError: return None
    return None
TS = re.compile(r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?$")
def ref(p):
    try: o = json.loads(p)
    except Exception: return None, "json"
    if not isinstance(o, dict): return None, "obj"
    for k in KEYS:
        if k not in o or o[k] is None: return None, "missing " + k
    out = {"vehicle_id": o["vehicle_id"] if isinstance(o["vehicle_id"], str) else json.dumps(o["vehicle_id"])}
    m = TS.match(o["timestamp"].strip()) if isinstance(o["timestamp"], str) else None
    if not m: return None, "ts"
    try: out["timestamp"] = datetime(*map(int, m.groups()[:6]), int((m.group(7) or ".0")[1:].ljust(6, "0")))
    except ValueError: return None, "ts2"
    for k in KEYS[2:]:
        if k == "tire_pressure":
            t = o[k]
            if not isinstance(t, list) or any(num(x) is None for x in t): return None, "tire"
            out[k] = [num(x) for x in t]; continue
        v = num(o[k])
        if v is None: return None, "num " + k
        out[k] = v
    out["rpm"] = int(out["rpm"]) if math.isfinite(out["rpm"]) else None
    for k, (lo, hi) in RANGES.items():
        if out[k] is None or math.isnan(out[k]) or not (lo <= out[k] <= hi): return None, "range " + k
    return out, None


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_decoding_matches_the_json_module(spark, request, folder):
    d = request.getfixturevalue(folder)
    msgs = spark.read.parquet(os.path.join(d, "sensor_messages.parquet"))
    got = {r["msg_offset"]: r for r in decode_sensor_payloads(msgs).collect()}
    for r in msgs.collect():
        want, why = ref(r["payload"])
        g = got[r["msg_offset"]]
        assert (want is None) == (g["reason"] is not None), (r["payload"], why, g["reason"])
        if want is not None:
            for k in KEYS:
                a, b = want[k], g[k]
                if k == "tire_pressure":
                    b = list(b)
                assert a == b or (isinstance(a, float) and math.isclose(a, b)), (k, a, b)
