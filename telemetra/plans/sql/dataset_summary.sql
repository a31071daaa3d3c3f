SELECT 'sensor_readings' AS table_name, count(*) AS row_count, count(DISTINCT vehicle_id) AS vehicle_count,
       min(timestamp) AS first_time, max(timestamp) AS last_time, count(DISTINCT CAST(timestamp AS DATE)) AS days_covered FROM sensor_readings
UNION ALL SELECT 'operational_logs', count(*), count(DISTINCT vehicle_id), min(timestamp), max(timestamp), count(DISTINCT CAST(timestamp AS DATE)) FROM operational_logs
UNION ALL SELECT 'maintenance_records', count(*), count(DISTINCT vehicle_id), min(date), max(date), count(DISTINCT CAST(date AS DATE)) FROM maintenance_records
