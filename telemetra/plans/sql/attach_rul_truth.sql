WITH u AS (SELECT unit_number, max(time_in_cycles) AS last_cycle FROM engine_cycles WHERE subset = 'test' GROUP BY 1),
ru AS (SELECT *, row_number() OVER (ORDER BY unit_number) AS k FROM u),
rt AS (SELECT rul, row_number() OVER (ORDER BY line_no) AS k FROM engine_truth)
SELECT unit_number, last_cycle, rul FROM ru JOIN rt USING (k)
