WITH r AS (SELECT ingest_seq,
  CASE WHEN (lower(CAST(engine_temp AS VARCHAR)) LIKE '%nan') THEN NULL ELSE engine_temp END AS t,
  CASE WHEN (lower(CAST(vibration_level AS VARCHAR)) LIKE '%nan') THEN NULL ELSE vibration_level END AS v,
  CASE WHEN (lower(CAST(load_weight AS VARCHAR)) LIKE '%nan') THEN NULL ELSE load_weight END AS l,
  CASE WHEN (lower(CAST(oil_pressure AS VARCHAR)) LIKE '%nan') THEN NULL ELSE oil_pressure END AS o,
  CASE WHEN (lower(CAST(battery_voltage AS VARCHAR)) LIKE '%nan') THEN NULL ELSE battery_voltage END AS b,
  CAST(rpm AS DOUBLE) AS r FROM sensor_readings)
SELECT ingest_seq, t * r / 1000 AS temp_rpm_interaction, v * l / 1000 AS vibration_load_interaction,
       o * r / 1000 AS oil_rpm_interaction, CASE WHEN t + 1 = 0 THEN NULL ELSE b / (t + 1) END AS battery_temp_interaction
FROM r
