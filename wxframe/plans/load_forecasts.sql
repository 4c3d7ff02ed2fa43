-- Forecasts table after loading model_forecasts: latest run per station, date and horizon.
WITH latest AS (
    SELECT * FROM model_forecasts
    QUALIFY row_number() OVER (PARTITION BY station_id, forecast_date, forecast_day ORDER BY generated_at DESC) = 1
)
SELECT station_id, forecast_date, generated_at, CAST(forecast_day AS SMALLINT) AS horizon_days,
       CAST(round(max_temp_c, 2) AS DECIMAL(5,2)) AS pred_max_temp_c,
       CAST(round(min_temp_c, 2) AS DECIMAL(5,2)) AS pred_min_temp_c,
       CAST(round(rain_mm, 2) AS DECIMAL(7,2)) AS pred_rain_mm,
       CAST(round((max_humidity_pct + min_humidity_pct) / 2, 2) AS DECIMAL(5,2)) AS pred_humidity_pct,
       CAST(round(wind_speed_ms, 2) AS DECIMAL(5,2)) AS pred_wind_speed_ms
FROM latest
