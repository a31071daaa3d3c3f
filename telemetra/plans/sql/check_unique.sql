SELECT 'sensor_readings' AS table_name, 'vehicle_id,timestamp' AS key_columns,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT vehicle_id, timestamp FROM sensor_readings)) AS duplicate_rows FROM sensor_readings
UNION ALL SELECT 'maintenance_records', 'record_id', count(*) - (SELECT count(*) FROM (SELECT DISTINCT record_id FROM maintenance_records)) FROM maintenance_records
UNION ALL SELECT 'asset_registry_changes', 'change_id', count(*) - (SELECT count(*) FROM (SELECT DISTINCT change_id FROM asset_registry_changes)) FROM asset_registry_changes
