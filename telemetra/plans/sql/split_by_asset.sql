WITH u AS (SELECT DISTINCT unit_number FROM engine_cycles WHERE subset = 'train'),
r AS (SELECT unit_number, row_number() OVER (ORDER BY md5('42:' || CAST(unit_number AS VARCHAR)), unit_number) AS k,
             count(*) OVER () AS n FROM u)
SELECT unit_number, CASE WHEN k <= floor(0.2 * n) THEN 'validation' ELSE 'train' END AS split FROM r
