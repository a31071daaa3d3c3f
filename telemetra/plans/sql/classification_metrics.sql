WITH f AS (SELECT model_name, actual_failure_type AS actual, failure_type_pred AS predicted FROM prediction_log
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
       CASE WHEN n > 0 THEN wf / n ELSE 0.0 END AS weighted_f1 FROM agg
