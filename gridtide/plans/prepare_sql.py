"""DuckDB SQL equivalents of the `prepare` jobs."""

from gridtide.plans.ingest_sql import BACKFILL_FEEDS
from gridtide.plans.shared_sql import (
    HISTORY,
    PUBLISHED,
    parse_number_sql,
    split,
    parse_timestamp_sql,
    wide,
)

_SPLIT_COUNTS = """count(*) AS wide_rows, count(*) FILTER (split = 'train') AS train_rows,
    count(*) FILTER (split = 'valid') AS valid_rows, min(start_time) FILTER (split = 'valid') AS valid_from"""

COMBINE_SERIES_TREE = f"""
SELECT area_id, series, kind, {parse_timestamp_sql("publish_time")} AS publish_time, {parse_timestamp_sql("start_time")} AS start_time,
    {parse_number_sql("value_mw")} AS value_mw
FROM feed_csv_rows"""

PREPROCESS_COMBINED = (
    f"WITH {PUBLISHED} SELECT *, {split()} AS split FROM ({wide('published')})"
)

PREPARE_DEMAND = f"""
WITH lines AS (SELECT * FROM ({COMBINE_SERIES_TREE}) WHERE series = 'demand'),
days AS (
    SELECT area_id, kind, start_time::DATE AS day, count(DISTINCT start_time) AS n
    FROM lines WHERE start_time IS NOT NULL GROUP BY ALL),
line_counts AS (
    SELECT area_id, count(*) FILTER (kind = 'actual') AS actual_rows,
        count(*) FILTER (kind = 'forecast') AS forecast_rows
    FROM lines GROUP BY ALL),
day_counts AS (
    SELECT area_id, sum(n)::BIGINT AS clean_rows, count(*) FILTER (n NOT IN (46, 48, 50)) AS bad_days
    FROM days GROUP BY ALL),
split_counts AS (
    SELECT area_id, {_SPLIT_COUNTS} FROM (SELECT *, {split()} AS split FROM ({wide("lines")})) GROUP BY ALL)
SELECT area_id, actual_rows, forecast_rows, coalesce(clean_rows, 0) AS clean_rows, coalesce(bad_days, 0) AS bad_days,
    coalesce(wide_rows, 0) AS wide_rows, coalesce(train_rows, 0) AS train_rows, coalesce(valid_rows, 0) AS valid_rows,
    valid_from
FROM line_counts LEFT JOIN day_counts USING (area_id) LEFT JOIN split_counts USING (area_id)"""

INGEST_AND_PREPARE = f"""
WITH feeds AS ({BACKFILL_FEEDS})
SELECT * EXCLUDE (series), {split()} AS split FROM ({wide("feeds")}) WHERE series = 'demand'"""

SPLIT_COUNTS = f"""
WITH {HISTORY}
SELECT area_id, series, {_SPLIT_COUNTS} FROM (SELECT *, {split()} AS split FROM history) GROUP BY ALL"""
