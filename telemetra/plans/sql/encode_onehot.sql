SELECT vehicle_id, timestamp,
  CAST(coalesce(weather_condition = 'clear', false) AS INTEGER) AS weather_condition_clear,
  CAST(coalesce(weather_condition = 'cloudy', false) AS INTEGER) AS weather_condition_cloudy,
  CAST(coalesce(weather_condition = 'rain', false) AS INTEGER) AS weather_condition_rain,
  CAST(coalesce(weather_condition = 'snow', false) AS INTEGER) AS weather_condition_snow,
  CAST(coalesce(road_condition = 'fair', false) AS INTEGER) AS road_condition_fair,
  CAST(coalesce(road_condition = 'good', false) AS INTEGER) AS road_condition_good,
  CAST(coalesce(road_condition = 'poor', false) AS INTEGER) AS road_condition_poor
FROM operational_logs
