WITH f AS (SELECT driver_id AS v, count(*) / (SELECT count(driver_id) FROM operational_logs) AS freq FROM operational_logs WHERE driver_id IS NOT NULL GROUP BY 1)
SELECT vehicle_id, driver_id, coalesce(freq, 0.0) AS driver_id_freq FROM operational_logs LEFT JOIN f ON driver_id = f.v
