"""DuckDB reference queries for `features`."""

from gridtide.plans.shared_sql import HISTORY, TIME_ORDERED_WINDOW, rolling

ENGINEER_FEATURES = f"""
WITH {HISTORY}
SELECT *, lag(actual, 1) OVER w AS lag_1, lag(actual, 48) OVER w AS lag_48, lag(actual, 96) OVER w AS lag_96,
    {rolling("avg", "actual", 48)} AS roll7d_same_time, {rolling("stddev_samp", "actual", 48)} AS roll7d_std,
    sin(hour(start_time) * pi() / 12) AS hour_sin, cos(hour(start_time) * pi() / 12) AS hour_cos,
    (isodow(start_time) - 1)::SMALLINT AS dow, (isodow(start_time) > 5)::TINYINT AS is_weekend,
    lag(actual - forecast, 48) OVER w AS forecast_error_lag1
FROM history {TIME_ORDERED_WINDOW}"""

VOLATILITY_REGIME_FEATURES = f"""
WITH {HISTORY},
bands AS (SELECT *, {rolling("avg", "actual")} AS m, {rolling("stddev_samp", "actual")} AS s FROM history),
scored AS (SELECT *, (actual - m) / nullif(s, 0) AS z FROM bands)
SELECT area_id, series, start_time, lag(z, 48) OVER w AS zscore_lag48, lag(s, 48) OVER w AS volatility_lag48,
    lag(actual - m, 48) OVER w AS trend_dev_lag48, (lag(abs(z) > 2.5, 48) OVER w)::TINYINT AS anomaly_lag48,
    lag(m, 48) OVER w - lag(m, 96) OVER w AS mean_diff_lag48,
    (hour(start_time) BETWEEN 16 AND 21)::TINYINT AS is_peak, (month(start_time) IN (12, 1, 2))::TINYINT AS is_winter
FROM scored {TIME_ORDERED_WINDOW}"""

SAME_TIME_FEATURES = f"""
WITH {HISTORY},
offsets AS (SELECT area_id, series, start_time, unnest([1] || generate_series(48, 336, 48)) AS back FROM history),
earlier AS (
    SELECT o.*, h.actual, h.forecast FROM offsets o LEFT JOIN history h
    ON h.area_id = o.area_id AND h.series = o.series AND h.start_time = o.start_time - to_minutes(30 * back)),
by_clock AS (
    SELECT area_id, series, start_time, max(actual) FILTER (back = 1) AS lag_30m,
        max(actual) FILTER (back = 48) AS lag_24h, max(actual) FILTER (back = 96) AS lag_48h,
        max(actual - forecast) FILTER (back = 48) AS error_24h,
        CASE WHEN count(actual) FILTER (back > 1) >= 3 THEN avg(actual) FILTER (back > 1) END AS same_time_mean,
        CASE WHEN count(actual) FILTER (back > 1) >= 3 THEN stddev_samp(actual) FILTER (back > 1) END AS same_time_std
    FROM earlier GROUP BY area_id, series, start_time),
by_row AS (
    SELECT area_id, series, start_time,
        coalesce(lag(start_time, 48) OVER w <> start_time - INTERVAL 24 HOURS, false) AS row_lag_shifted
    FROM history {TIME_ORDERED_WINDOW})
SELECT * FROM by_clock JOIN by_row USING (area_id, series, start_time)"""
