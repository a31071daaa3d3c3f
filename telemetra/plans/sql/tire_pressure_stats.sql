SELECT ingest_seq, CAST(coalesce(len(tire_pressure), 0) AS INTEGER) AS tire_count,
       CASE WHEN len(tire_pressure) > 0 THEN list_avg(tire_pressure) END AS tire_pressure_mean,
       CASE WHEN len(tire_pressure) > 0 THEN list_aggregate(tire_pressure, 'stddev_pop') ELSE 0.0 END AS tire_pressure_std,
       CASE WHEN len(tire_pressure) > 0 THEN list_max(tire_pressure) - list_min(tire_pressure) ELSE 0.0 END AS tire_pressure_diff
FROM sensor_readings
