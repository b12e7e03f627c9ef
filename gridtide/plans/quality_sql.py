"""DuckDB SQL equivalents of the `quality` jobs."""

from gridtide.plans.shared_sql import (
    HISTORY,
    PUBLISHED,
    parse_number_sql,
    parse_timestamp_sql,
    utc,
)


def _local_date(timestamp: str) -> str:
    return f"timezone('Europe/London', timezone('UTC', {timestamp}))::DATE"


def _periods_since_midnight(date: str, timestamp: str) -> str:
    return f"(epoch_us({timestamp}) - epoch_us(timezone('Europe/London', {date}::TIMESTAMP))) // 1800000000"


def _periods_in_day(date: str) -> str:
    return _periods_since_midnight(
        date, utc(f"timezone('Europe/London', ({date} + 1)::TIMESTAMP)")
    )


FEED_COUNTS = """
WITH counts AS (
    SELECT 'series' AS dimension, series AS label, count(*) AS n_rows FROM publications GROUP BY ALL
    UNION ALL SELECT 'kind', kind, count(*) FROM publications GROUP BY ALL
    UNION ALL SELECT 'feed', series || '/' || kind, count(*) FROM publications GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY n_rows DESC, label)::INT AS place FROM counts"""

COERCION_REPORT = f"""
WITH cells AS (
    SELECT area_id, series, kind, unnest(['publish_time', 'start_time', 'value_mw']) AS column_name,
        coalesce(trim(unnest([publish_time, start_time, value_mw]), ' '), '') = '' AS missing,
        unnest([({parse_timestamp_sql("publish_time")}) IS NOT NULL, ({parse_timestamp_sql("start_time")}) IS NOT NULL,
            ({parse_number_sql("value_mw")}) IS NOT NULL]) AS readable
    FROM feed_csv_rows)
SELECT area_id, series, kind, column_name, count(*) AS n_rows, count(*) FILTER (missing) AS n_missing,
    count(*) FILTER (readable) AS n_readable, count(*) FILTER (NOT missing AND NOT readable) AS n_unreadable
FROM cells GROUP BY ALL"""

DAY_COUNT_AUDIT = f"""
WITH {PUBLISHED},
days AS (
    SELECT area_id, series, kind, start_time::DATE AS settlement_date, count(DISTINCT start_time) AS n
    FROM published WHERE start_time IS NOT NULL GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY area_id, series ORDER BY kind, settlement_date) <= 10 AS in_preview
FROM days WHERE n NOT IN (46, 48, 50)"""

LOCAL_DAY_AUDIT = f"""
WITH {PUBLISHED},
seen AS (
    SELECT area_id, series, kind, {_local_date("start_time")} AS settlement_date,
        count(DISTINCT time_bucket(INTERVAL 30 MINUTES, start_time)) AS n
    FROM published WHERE start_time IS NOT NULL GROUP BY ALL),
spans AS (
    SELECT area_id, series, kind, min(settlement_date) AS first, max(settlement_date) AS last FROM seen GROUP BY ALL),
days AS (
    SELECT area_id, series, kind, first + unnest(generate_series(0, last - first))::INT AS settlement_date FROM spans),
audited AS (
    SELECT days.*, ({_periods_in_day("settlement_date")})::INT AS expected, coalesce(n, 0)::INT AS n
    FROM days LEFT JOIN seen USING (area_id, series, kind, settlement_date))
SELECT * FROM audited WHERE n < expected"""

LOCAL_SETTLEMENT_PERIODS = f"""
WITH {HISTORY}
SELECT area_id, series, start_time, {_local_date("start_time")} AS settlement_date,
    ({_periods_since_midnight("settlement_date", "start_time")} + 1)::SMALLINT AS settlement_period,
    ({_periods_in_day("settlement_date")})::SMALLINT AS periods_in_day
FROM history"""

MISSING_PERIOD_RUNS = f"""
WITH {HISTORY},
slots AS (
    SELECT area_id, series, time_bucket(INTERVAL 30 MINUTES, start_time) AS slot, count(actual) > 0 AS covered
    FROM history GROUP BY ALL),
gaps AS (
    SELECT area_id, series, slot + INTERVAL 30 MINUTES AS gap_start,
        lead(slot) OVER (PARTITION BY area_id, series ORDER BY slot) AS gap_end
    FROM slots WHERE covered QUALIFY gap_end > gap_start)
SELECT *, date_diff('minute', gap_start, gap_end) // 30 AS n_periods,
    n_periods - (
        SELECT count(*) FROM slots
        WHERE slots.area_id = gaps.area_id AND slots.series = gaps.series AND slot >= gap_start AND slot < gap_end
    ) AS n_absent
FROM gaps"""

REVISION_SUMMARY = f"""
WITH {PUBLISHED},
versions AS (
    SELECT area_id, series, kind, start_time, publish_time, max(value_mw) AS mw, min(fetched_at) AS arrived
    FROM published WHERE start_time IS NOT NULL AND publish_time IS NOT NULL AND value_mw IS NOT NULL GROUP BY ALL),
periods AS (
    SELECT area_id, series, kind, start_time, count(*) AS n,
        abs(last(mw ORDER BY publish_time) - first(mw ORDER BY publish_time)) AS change,
        count(*) FILTER (arrived > publish_time + INTERVAL 24 HOURS) AS late
    FROM versions GROUP BY ALL)
SELECT area_id, series, kind, count(*) AS n_periods, sum(n)::BIGINT AS n_versions,
    count(*) FILTER (change <> 0) AS n_changed, avg(change) AS mean_abs_change, max(change) AS max_abs_change,
    sum(late)::BIGINT AS n_late
FROM periods GROUP BY ALL"""

EXACT_FEED_COVERAGE = f"""
WITH {PUBLISHED}
SELECT series, kind, date_trunc('month', start_time)::DATE AS month_start, count(*) AS n_rows,
    count(DISTINCT (area_id, start_time)) AS periods, count(DISTINCT (area_id, start_time, publish_time)) AS versions
FROM published WHERE start_time IS NOT NULL GROUP BY ALL"""
