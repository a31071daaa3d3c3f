WITH w AS (SELECT * FROM prediction_log WHERE predicted_at <= TIMESTAMP '2025-05-29 23:59:00'
           QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY predicted_at DESC, prediction_id DESC) = 1)
SELECT vehicle_id, prediction_id, predicted_at, task FROM w
WHERE epoch_us(TIMESTAMP '2025-05-29 23:59:00') - epoch_us(predicted_at) < 300000000
