SELECT ingest_seq, CAST(hour(timestamp) AS INTEGER) AS hour, CAST(isodow(timestamp) - 1 AS INTEGER) AS day_of_week,
       CAST(dayofmonth(timestamp) AS INTEGER) AS day_of_month, CAST(month(timestamp) AS INTEGER) AS month,
       CASE WHEN isodow(timestamp) >= 6 THEN 1 ELSE 0 END AS is_weekend,
       CASE WHEN hour(timestamp) >= 20 OR hour(timestamp) < 6 THEN 1 ELSE 0 END AS is_night
FROM sensor_readings
