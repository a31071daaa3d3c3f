SELECT ingest_seq, vehicle_id, timestamp, engine_temp, vibration_level, oil_pressure, rpm, mileage, battery_voltage,
       brake_wear, tire_pressure, ambient_temp, load_weight
FROM sensor_readings
WHERE engine_temp BETWEEN 0 AND 200 AND NOT (lower(CAST(engine_temp AS VARCHAR)) LIKE '%nan')
  AND vibration_level BETWEEN 0 AND 50 AND NOT (lower(CAST(vibration_level AS VARCHAR)) LIKE '%nan')
  AND oil_pressure BETWEEN 0 AND 100 AND NOT (lower(CAST(oil_pressure AS VARCHAR)) LIKE '%nan')
  AND rpm BETWEEN 0 AND 10000
  AND battery_voltage BETWEEN 0 AND 20 AND NOT (lower(CAST(battery_voltage AS VARCHAR)) LIKE '%nan')
  AND brake_wear BETWEEN 0 AND 100 AND NOT (lower(CAST(brake_wear AS VARCHAR)) LIKE '%nan')
  AND load_weight BETWEEN 0 AND 10000 AND NOT (lower(CAST(load_weight AS VARCHAR)) LIKE '%nan')
