WITH v AS (SELECT ingest_seq, timestamp, row_number() OVER (ORDER BY ingest_seq) - 1 AS position,
                   count(*) OVER () AS total_count FROM sensor_readings WHERE vehicle_id = 'VEH-0000042')
SELECT ingest_seq, position, timestamp, total_count FROM v WHERE position >= 200 AND position < 300
