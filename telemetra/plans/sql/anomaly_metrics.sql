WITH a AS (SELECT * FROM prediction_log WHERE task = 'anomaly' AND is_anomaly IS NOT NULL AND anomaly_score IS NOT NULL),
c AS (SELECT model_name, count(*) AS n, count(*) FILTER (WHERE is_anomaly) AS flagged, avg(anomaly_score) AS mean_score,
        max(anomaly_score) AS max_score, count(actual_anomaly) AS labelled,
        count(*) FILTER (WHERE is_anomaly AND actual_anomaly) AS tp, count(*) FILTER (WHERE is_anomaly AND NOT actual_anomaly) AS fp,
        count(*) FILTER (WHERE NOT is_anomaly AND actual_anomaly) AS fn, count(*) FILTER (WHERE is_anomaly = actual_anomaly) AS ok
      FROM a GROUP BY model_name),
m AS (SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
             CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall FROM c)
SELECT model_name, n, flagged, CASE WHEN n > 0 THEN flagged / n ELSE 0.0 END AS flag_rate, mean_score, max_score, labelled,
       CASE WHEN labelled > 0 THEN ok / labelled ELSE 0.0 END AS accuracy, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1
FROM m
