WITH p AS (
  SELECT * REPLACE (
    CASE WHEN lower(CAST(rul_days_pred AS VARCHAR)) LIKE '%nan' THEN NULL ELSE rul_days_pred END AS rul_days_pred,
    CASE WHEN lower(CAST(anomaly_score AS VARCHAR)) LIKE '%nan' THEN NULL ELSE anomaly_score END AS anomaly_score,
    CASE WHEN lower(CAST(confidence AS VARCHAR)) LIKE '%nan' THEN NULL ELSE confidence END AS confidence)
  FROM prediction_log),
alerts AS (
  SELECT prediction_id, vehicle_id, 'rul_warning' AS alert_type, CASE WHEN rul_days_pred <= 3 THEN 'critical' ELSE 'urgent' END AS severity,
    'Vehicle ' || vehicle_id || ' has ' || CAST(CAST(round(CAST(rul_days_pred AS DECIMAL(38,10)), 1) AS DECIMAL(38,1)) AS VARCHAR) || ' days remaining useful life' AS message
  FROM p WHERE task = 'rul' AND rul_days_pred <= 7
  UNION ALL
  SELECT prediction_id, vehicle_id, 'anomaly_detected', CASE WHEN anomaly_score > 0.9 THEN 'critical' WHEN anomaly_score > 0.7 THEN 'high' ELSE 'medium' END,
    'Anomaly detected for vehicle ' || vehicle_id || ' (score: ' || CAST(CAST(round(CAST(anomaly_score AS DECIMAL(38,10)), 2) AS DECIMAL(38,2)) AS VARCHAR) || ')'
  FROM p WHERE task = 'anomaly' AND is_anomaly
  UNION ALL
  SELECT prediction_id, vehicle_id, 'failure_prediction', 'high', 'Potential ' || failure_type_pred || ' failure predicted for vehicle ' || vehicle_id
  FROM p WHERE task = 'failure' AND confidence > 0.7),
s AS (SELECT DISTINCT subscriber_id, vehicle_id FROM alert_subscriptions)
SELECT a.prediction_id, s.subscriber_id, CASE WHEN s.vehicle_id IS NULL THEN 'all' ELSE 'vehicle' END AS channel,
  a.vehicle_id, a.alert_type, a.severity, a.message
FROM alerts a JOIN s ON s.vehicle_id IS NULL OR s.vehicle_id = a.vehicle_id
WHERE a.message IS NOT NULL
