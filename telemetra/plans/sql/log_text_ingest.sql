WITH l AS (SELECT source_file, line_no, regexp_replace(line, '^\s+|\s+$', '', 'g') AS t FROM log_lines WHERE regexp_matches(line, '\S')),
m AS (SELECT source_file, line_no, regexp_extract(t, '^\[(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\] ([A-Za-z0-9_-]+):? (\w+): (\{.*\})$', ['ts', 'vid', 'ev', 'body']) AS g
      FROM l WHERE regexp_full_match(t, '^\[(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\] ([A-Za-z0-9_-]+):? (\w+): (\{.*\})$')),
p AS (SELECT source_file, line_no, g.vid AS vehicle_id, try_strptime(g.ts, '%Y-%m-%d %H:%M:%S') AS timestamp, g.ev AS event_type, g.body AS body FROM m)
SELECT source_file, line_no, vehicle_id, timestamp, event_type,
  TRY_CAST(json_extract(body, '$.duration_seconds') AS DOUBLE) AS duration_seconds, TRY_CAST(json_extract(body, '$.speed') AS DOUBLE) AS speed,
  TRY_CAST(json_extract(body, '$.fuel_consumption') AS DOUBLE) AS fuel_consumption, json_extract_string(body, '$.driver_id') AS driver_id,
  CASE WHEN json_extract(body, '$.location') IS NULL OR json_type(json_extract(body, '$.location')) = 'NULL' THEN NULL
       ELSE {'lat': TRY_CAST(json_extract(body, '$.location.lat') AS DOUBLE), 'lon': TRY_CAST(json_extract(body, '$.location.lon') AS DOUBLE)} END AS location
FROM p WHERE timestamp IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
