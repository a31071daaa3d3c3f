SELECT vehicle_id, CAST(timestamp AS DATE) AS reading_date,
       arg_max(mileage, (timestamp, ingest_seq)) - arg_min(mileage, (timestamp, ingest_seq)) AS daily_mileage,
       count(*) AS reading_count
FROM sensor_readings WHERE mileage IS NOT NULL AND NOT (lower(CAST(mileage AS VARCHAR)) LIKE '%nan')
GROUP BY vehicle_id, CAST(timestamp AS DATE)
