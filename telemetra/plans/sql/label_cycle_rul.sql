SELECT unit_number, time_in_cycles,
       CAST(least(max(time_in_cycles) OVER (PARTITION BY unit_number) - time_in_cycles, 125) AS INTEGER) AS rul
FROM engine_cycles WHERE subset = 'train'
