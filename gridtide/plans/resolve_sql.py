"""DuckDB SQL equivalents of the `resolve` jobs."""

from gridtide.plans.shared_sql import DAY_AHEAD, PUBLISHED, finite, qualify_latest, utc

CLEAN_LATEST_PUBLICATIONS = f"""
WITH {PUBLISHED}
SELECT * EXCLUDE (fetched_at), start_time::DATE AS settlement_date,
    (hour(start_time) * 2 + minute(start_time) // 30 + 1)::SMALLINT AS settlement_period
FROM published WHERE start_time IS NOT NULL
{qualify_latest("area_id, series, kind, start_time")}"""

LATEST_ACTUALS = f"""
WITH {PUBLISHED}
SELECT * EXCLUDE (kind, fetched_at) FROM published WHERE kind = 'actual' AND start_time IS NOT NULL
{qualify_latest("area_id, series, start_time")}"""

DAY_AHEAD_FORECASTS = f"""
WITH {PUBLISHED}
SELECT * EXCLUDE (kind, fetched_at) FROM published WHERE kind = 'forecast' AND {DAY_AHEAD}
{qualify_latest("area_id, series, start_time")}"""

END_OF_DAY_FORECASTS = f"""
WITH {PUBLISHED},
evening AS (
    SELECT *, max(hour(publish_time)) OVER (PARTITION BY area_id, series, publish_time::DATE) < 22 AS widened
    FROM published WHERE kind = 'forecast' AND publish_time::TIME BETWEEN TIME '18:00:00' AND TIME '23:59:59')
SELECT * EXCLUDE (kind, fetched_at) FROM evening
WHERE start_time::DATE = publish_time::DATE + 1 AND (widened OR hour(publish_time) >= 22)
{qualify_latest("area_id, series, start_time")}"""

WIDE_AS_PUBLISHED = f"""
WITH {PUBLISHED},
known AS (
    SELECT * FROM published WHERE start_time IS NOT NULL AND publish_time <= TIMESTAMP '2025-11-09 23:59:59'
    {qualify_latest("area_id, series, kind, start_time")})
SELECT area_id, series, start_time, a.value_mw AS actual, f.value_mw AS forecast,
    a.publish_time AS actual_published, f.publish_time AS forecast_published
FROM (SELECT * FROM known WHERE kind = 'actual') a
FULL JOIN (SELECT * FROM known WHERE kind = 'forecast') f USING (area_id, series, start_time)"""

_FUELS = f"""fuels AS (
    SELECT area_id, fuel_type, {utc("start_time")} AS start_time, {utc("publish_time")} AS publish_time,
        {finite("generation_mw")} AS mw
    FROM (SELECT DISTINCT * FROM fuel_outturns) WHERE start_time IS NOT NULL AND publish_time IS NOT NULL)"""

ACTUAL_SUPPLY_TOTALS = f"""
WITH {_FUELS},
totals AS (
    SELECT area_id, start_time, publish_time, coalesce(sum(mw), 0) AS value_mw, count(DISTINCT fuel_type) AS n_fuels
    FROM fuels GROUP BY ALL)
SELECT * FROM totals {qualify_latest("area_id, start_time")}"""

PARTIAL_FUEL_REVISIONS = f"""
WITH {_FUELS},
dated AS (
    SELECT *, max(publish_time) OVER (PARTITION BY area_id, start_time) AS period_latest,
        max(publish_time) OVER (PARTITION BY area_id, start_time, fuel_type) AS fuel_latest
    FROM fuels WHERE fuel_type IS NOT NULL)
SELECT area_id, start_time, max(publish_time) AS publish_time,
    count(DISTINCT fuel_type) FILTER (fuel_latest < period_latest) AS n_fuels_missing,
    coalesce(sum(mw) FILTER (publish_time = period_latest), 0) AS latest_total_mw,
    coalesce(sum(mw) FILTER (publish_time = fuel_latest), 0) AS carried_total_mw
FROM dated GROUP BY area_id, start_time HAVING n_fuels_missing > 0"""

ZONE_TOTALS = f"""zone_totals AS (
    SELECT area_id, series, {utc("start_time")} AS start_time, {utc("publish_time")} AS publish_time,
        coalesce(sum({finite("value_mw")}), 0) AS value_mw, count(DISTINCT zone_code) AS n_zones
    FROM (SELECT DISTINCT * FROM zone_forecasts) WHERE start_time IS NOT NULL AND publish_time IS NOT NULL
    GROUP BY ALL)"""

ZONE_FORECAST_TOTALS = f"""
WITH {ZONE_TOTALS}
SELECT * FROM zone_totals WHERE {DAY_AHEAD} {qualify_latest("area_id, series, start_time")}"""
