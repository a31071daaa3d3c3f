WITH reg AS (WITH rr AS (SELECT model_name, rul_days_pred AS p, actual_rul_days AS y FROM prediction_log
       WHERE task = 'rul' AND rul_days_pred IS NOT NULL AND actual_rul_days IS NOT NULL)
SELECT model_name, count(*) AS n, avg((p - y) * (p - y)) AS mse, sqrt(avg((p - y) * (p - y))) AS rmse, avg(abs(p - y)) AS mae,
  CASE WHEN var_pop(y) > 0 THEN 1 - sum((p - y) * (p - y)) / (var_pop(y) * count(*)) ELSE 0.0 END AS r2,
  100 * avg(abs(p - y) / (y + 1e-8)) AS mape, 100 * avg(2 * abs(p - y) / (abs(p) + abs(y) + 1e-8)) AS smape,
  100 * avg(CASE WHEN abs(p - y) <= 1 THEN 1.0 ELSE 0.0 END) AS within_1,
  100 * avg(CASE WHEN abs(p - y) <= 3 THEN 1.0 ELSE 0.0 END) AS within_3,
  100 * avg(CASE WHEN abs(p - y) <= 7 THEN 1.0 ELSE 0.0 END) AS within_7
FROM rr GROUP BY model_name),
an AS (WITH a AS (SELECT * FROM prediction_log WHERE task = 'anomaly' AND is_anomaly IS NOT NULL AND anomaly_score IS NOT NULL),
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
FROM m),
au AS (WITH a AS (SELECT model_name, anomaly_score AS s, actual_anomaly AS l FROM prediction_log
           WHERE task = 'anomaly' AND is_anomaly IS NOT NULL AND anomaly_score IS NOT NULL AND actual_anomaly IS NOT NULL),
pairs AS (SELECT p.model_name, sum(CASE WHEN p.s > n.s THEN 1.0 WHEN p.s = n.s THEN 0.5 ELSE 0.0 END) AS u
          FROM a p JOIN a n ON p.model_name = n.model_name AND p.l AND NOT n.l GROUP BY p.model_name),
c AS (SELECT model_name, count(*) FILTER (WHERE l) AS positives, count(*) FILTER (WHERE NOT l) AS negatives FROM a GROUP BY 1)
SELECT c.model_name, positives, negatives,
       CASE WHEN positives > 0 AND negatives > 0 THEN coalesce(u, 0) / (positives * negatives) ELSE 0.0 END AS auc
FROM c LEFT JOIN pairs USING (model_name)),
cl AS (WITH f AS (SELECT model_name, actual_failure_type AS actual, failure_type_pred AS predicted FROM prediction_log
      WHERE task = 'failure' AND failure_type_pred IS NOT NULL AND actual_failure_type IS NOT NULL),
cls AS (SELECT DISTINCT model_name, actual AS c FROM f UNION SELECT DISTINCT model_name, predicted FROM f),
per AS (SELECT cls.model_name, cls.c,
          (SELECT count(*) FROM f WHERE f.model_name = cls.model_name AND f.actual = cls.c) AS support,
          (SELECT count(*) FROM f WHERE f.model_name = cls.model_name AND f.predicted = cls.c) AS pc,
          (SELECT count(*) FROM f WHERE f.model_name = cls.model_name AND f.actual = cls.c AND f.predicted = cls.c) AS tp
        FROM cls),
pr AS (SELECT *, CASE WHEN pc > 0 THEN tp / pc ELSE 0.0 END AS p, CASE WHEN support > 0 THEN tp / support ELSE 0.0 END AS r FROM per),
prf AS (SELECT *, CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0.0 END AS f1 FROM pr),
agg AS (SELECT model_name, sum(support) AS n, sum(tp) AS tp, avg(p) AS macro_precision, avg(r) AS macro_recall, avg(f1) AS macro_f1,
          sum(p * support) AS wp, sum(r * support) AS wr, sum(f1 * support) AS wf FROM prf GROUP BY model_name)
SELECT model_name, CAST(n AS BIGINT) AS n, CASE WHEN n > 0 THEN tp / n ELSE 0.0 END AS accuracy, macro_precision, macro_recall, macro_f1,
       CASE WHEN n > 0 THEN wp / n ELSE 0.0 END AS weighted_precision, CASE WHEN n > 0 THEN wr / n ELSE 0.0 END AS weighted_recall,
       CASE WHEN n > 0 THEN wf / n ELSE 0.0 END AS weighted_f1 FROM agg)
SELECT model_name, 'rul' AS task, 'rmse' AS metric, rmse AS value FROM reg
UNION ALL SELECT model_name, 'rul', 'mae', mae FROM reg
UNION ALL SELECT model_name, 'rul', 'r2', r2 FROM reg
UNION ALL SELECT an.model_name, 'anomaly', 'precision', precision FROM an JOIN au USING (model_name) WHERE labelled > 0
UNION ALL SELECT an.model_name, 'anomaly', 'recall', recall FROM an JOIN au USING (model_name) WHERE labelled > 0
UNION ALL SELECT an.model_name, 'anomaly', 'f1', f1 FROM an JOIN au USING (model_name) WHERE labelled > 0
UNION ALL SELECT an.model_name, 'anomaly', 'auc', auc FROM an JOIN au USING (model_name) WHERE labelled > 0
UNION ALL SELECT model_name, 'failure', 'accuracy', accuracy FROM cl
UNION ALL SELECT model_name, 'failure', 'macro_f1', macro_f1 FROM cl
