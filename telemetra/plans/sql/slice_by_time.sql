SELECT * FROM operational_logs
WHERE vehicle_id = 'VEH-0000042' AND timestamp IS NOT NULL
  AND timestamp >= TIMESTAMP '2025-04-01 00:00:00' AND timestamp <= TIMESTAMP '2025-04-30 23:59:59'
