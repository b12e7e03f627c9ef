"""DuckDB reference queries for the `forecasting` jobs that don't require matrix algebra."""

from gridtide.plans.features_sql import ENGINEER_FEATURES
from gridtide.plans.shared_sql import HISTORY, error_metrics_sql, split

DESIGN_MATRIX = f"""
WITH labelled AS (SELECT *, hour(start_time) AS hour, {split()} AS split FROM ({ENGINEER_FEATURES})),
usable AS (SELECT * FROM labelled WHERE actual + forecast + lag_48 + lag_96 + roll7d_same_time IS NOT NULL),
levels AS (
    SELECT area_id, series, list(DISTINCT hour ORDER BY hour) AS hours, list(DISTINCT dow ORDER BY dow) AS days
    FROM usable WHERE split = 'train' GROUP BY ALL)
SELECT area_id, series, start_time, split, actual, forecast, lag_48, lag_96, roll7d_same_time,
    is_weekend::INT AS is_weekend, (4 + list_position(hours, hour))::INT AS hour_index,
    (4 + len(hours) + list_position(days, dow))::INT AS dow_index, (5 + len(hours) + len(days))::INT AS width
FROM usable JOIN levels USING (area_id, series)"""

LINEAR_FITS = f"""{HISTORY},
pairs AS (SELECT *, {split(min_train=1)} AS split FROM history WHERE actual - forecast IS NOT NULL),
lines AS (
    SELECT area_id, series, count(*) AS n_train,
        CASE WHEN count(DISTINCT forecast) > 1 THEN regr_slope(actual, forecast) ELSE 0 END AS slope,
        avg(actual) - slope * avg(forecast) AS intercept
    FROM pairs WHERE split = 'train' GROUP BY area_id, series)"""

SLOPE_CORRECTION = f"""
WITH {LINEAR_FITS}
SELECT area_id, series, n_train, count(actual) AS n_valid, intercept, slope,
    {error_metrics_sql("actual - forecast", "_published")}, {error_metrics_sql("actual - intercept - slope * forecast", "_corrected")}
FROM lines LEFT JOIN (SELECT * FROM pairs WHERE split = 'valid') USING (area_id, series)
GROUP BY ALL"""
