SELECT vehicle_id, ingest_seq, timestamp, recent_pos FROM (
  SELECT vehicle_id, ingest_seq, timestamp,
         CAST(row_number() OVER (PARTITION BY vehicle_id ORDER BY ingest_seq DESC) AS INTEGER) AS recent_pos
  FROM sensor_readings) WHERE recent_pos <= 100
