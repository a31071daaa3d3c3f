"""Column lists, thresholds and defaults shared by the telemetry jobs.

Values that define the results (feature lists, valid ranges, urgency bands)
are stated here once, in natural order, so every job and test uses the same
definition.
"""

from __future__ import annotations

# ---------------------------------------------------------------- engine cycles
CYCLE_KEYS = ["subset", "unit_number", "time_in_cycles"]
OP_SETTINGS = ["op_setting_1", "op_setting_2", "op_setting_3"]
ALL_SENSORS = [f"sensor_{i}" for i in range(1, 22)]
# Cycle file column order: unit, cycle, three settings, 21 sensors.
CYCLE_FILE_COLUMNS = ["unit_number", "time_in_cycles", *OP_SETTINGS, *ALL_SENSORS]
CYCLE_FEATURES_ALL = OP_SETTINGS + ALL_SENSORS  # the 24 numeric cycle columns
# Sensors that stay (near) constant over an engine's life and carry no signal.
FLAT_SENSORS = ["sensor_1", "sensor_5", "sensor_6", "sensor_10", "sensor_16", "sensor_18", "sensor_19"]
# The 17 base features kept for remaining-life models: 3 settings and 14 sensors.
BASE_FEATURES = OP_SETTINGS + [s for s in ALL_SENSORS if s not in FLAT_SENSORS]
ROLL_WINDOW = 10
RUL_CLIP = 125
# 51-feature vector: the 17 base features, then a (mean, std) pair for each.
MODEL_FEATURES = BASE_FEATURES + [f"{c}_roll_{s}" for c in BASE_FEATURES for s in ("mean", "std")]

# Urgency of remaining engine cycles: inclusive upper bounds.
CYCLE_URGENCY_BANDS = [(10, "critical"), (20, "urgent"), (40, "warning"), (80, "monitoring")]
# Urgency of remaining days predicted for vehicles: inclusive upper bounds.
CALENDAR_URGENCY_BANDS = [(3, "critical"), (7, "urgent"), (14, "warning"), (30, "monitoring")]
# Category of days to the next recorded failure: inclusive upper bounds.
RUL_CATEGORY_BANDS = [(7, "critical"), (14, "urgent"), (30, "warning"), (60, "monitoring")]
HEALTHY = "healthy"

# ---------------------------------------------------------------- vehicle readings
READING_KEY = "vehicle_id"
READING_NUMERIC = [
    "engine_temp", "vibration_level", "oil_pressure", "rpm", "mileage",
    "battery_voltage", "brake_wear", "ambient_temp", "load_weight",
]
READING_COLUMNS = [
    "vehicle_id", "timestamp", "engine_temp", "vibration_level", "oil_pressure", "rpm",
    "mileage", "battery_voltage", "brake_wear", "tire_pressure", "ambient_temp", "load_weight",
]
# Inclusive valid ranges of the checked sensors, in check order.
VALID_RANGES = {
    "engine_temp": (0.0, 200.0),
    "vibration_level": (0.0, 50.0),
    "oil_pressure": (0.0, 100.0),
    "rpm": (0.0, 10000.0),
    "battery_voltage": (0.0, 20.0),
    "brake_wear": (0.0, 100.0),
    "load_weight": (0.0, 10000.0),
}
# Single readings are validated on the first six ranges (load is not checked).
READING_CHECKS = ["engine_temp", "vibration_level", "oil_pressure", "rpm", "battery_voltage", "brake_wear"]
DEFAULT_TIRE_PRESSURE = [32.0, 32.0, 32.0, 32.0]
IQR_COLUMNS = [c for c in READING_NUMERIC if c != "rpm"]
ROLLING_SENSORS = ["engine_temp", "vibration_level", "oil_pressure", "rpm", "battery_voltage", "brake_wear"]
ROLLING_SIZES = [5, 10, 30, 60]
ROC_SENSORS = ["engine_temp", "vibration_level", "oil_pressure", "rpm", "battery_voltage"]
SHAPE_SENSORS = ["engine_temp", "vibration_level", "oil_pressure", "rpm"]
ZSCORE_SENSORS = ["engine_temp", "vibration_level", "oil_pressure", "rpm"]
SEQUENCE_FEATURES = ["engine_temp", "vibration_level", "oil_pressure", "rpm", "battery_voltage", "brake_wear"]

# ---------------------------------------------------------------- operations and repairs
EVENT_TYPES = ["start", "stop", "idle", "acceleration", "braking", "turn"]
FAILURE_TYPES = ["engine", "brake", "electrical", "transmission", "tire", "battery"]
SEVERITIES = ["low", "medium", "high", "critical"]
MAINTENANCE_COLUMNS = [
    "record_id", "vehicle_id", "date", "maintenance_type", "failure_type", "severity",
    "parts_replaced", "repair_cost", "downtime_hours", "technician_id", "workshop_id",
    "root_cause", "action_taken", "notes", "next_maintenance_date",
]
LOG_COLUMNS = [
    "vehicle_id", "timestamp", "event_type", "duration_seconds", "location", "speed",
    "fuel_consumption", "driver_id", "route_id", "weather_condition", "road_condition", "notes",
]
AVG_FEATURES = [f"avg_{c}" for c in READING_NUMERIC]
ALERT_COLUMNS = [
    "alert_id", "vehicle_id", "alert_type", "severity", "message", "details",
    "acknowledged", "created_at", "acknowledged_at",
]

# ---------------------------------------------------------------- business pricing of errors
FALSE_POSITIVE_COST = 100.0
FALSE_NEGATIVE_COST = 1000.0
TRUE_POSITIVE_COST = -50.0
TRUE_POSITIVE_SAVINGS = 5000.0
