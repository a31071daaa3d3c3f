SELECT vehicle_id, timestamp, engine_temp, vibration_level, oil_pressure, rpm, mileage, battery_voltage, brake_wear,
       tire_pressure, ambient_temp, load_weight, received_at, ingest_seq
FROM sensor_readings
QUALIFY row_number() OVER (PARTITION BY vehicle_id, timestamp, engine_temp, vibration_level, oil_pressure, rpm, mileage,
        battery_voltage, brake_wear, tire_pressure, ambient_temp, load_weight ORDER BY ingest_seq) = 1
