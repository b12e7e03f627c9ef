"""DuckDB SQL equivalents of the `ingest` jobs."""

from gridtide.plans.shared_sql import (
    DAY_AHEAD,
    qualify_latest,
    parse_number_sql,
    parse_timestamp_sql,
    utc,
)

_VALIDATED_PAYLOADS = """
documents AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS document,
        CASE series || ' ' || kind
            WHEN 'demand forecast' THEN 'nationalDemand'
            WHEN 'demand actual' THEN 'initialTransmissionSystemDemandOutturn'
            WHEN 'supply forecast' THEN 'indicatedGeneration'
            ELSE 'generation' END AS value_member
    FROM feed_payloads),
bodies AS (
    SELECT *, CASE WHEN list_contains(json_keys(document), 'data') THEN json_extract(document, '$.data')
        ELSE document END AS body
    FROM documents),
shaped AS (
    SELECT *, json_type(body) AS shape, json_array_length(body, '$.*') AS lengths,
        CASE json_type(body)
            WHEN 'ARRAY' THEN CASE WHEN list_has_all(['OBJECT'], json_type(body, '$[*]'))
                THEN json_array_length(body) END
            WHEN 'OBJECT' THEN CASE WHEN list_has_all(['ARRAY'], json_type(body, '$.*')) AND list_unique(lengths) <= 1
                THEN coalesce(lengths[1], 0) END
        END::BIGINT AS n_records
    FROM bodies),
checked AS (
    SELECT *, CASE WHEN n_records > 0 THEN 'ok' WHEN n_records = 0 THEN 'empty'
        WHEN coalesce(trim(payload, ' '), '') = '' THEN 'missing' ELSE 'malformed' END AS status
    FROM shaped)"""


def _extract_json_field(field_expr: str) -> str:
    return f"""unnest(CASE shape
        WHEN 'ARRAY' THEN [json_extract_string(item, {field_expr}) FOR item IN json_extract(body, '$[*]')]
        ELSE json_extract_string(json_extract(body, {field_expr}), '$[*]') END)"""


RECORDS = f"""{_VALIDATED_PAYLOADS},
cells AS (
    SELECT payload_id, area_id, series, kind, request_day, unnest(range(n_records))::INT AS record_no,
        {_extract_json_field("'publishTime'")} AS publish_cell, {_extract_json_field("'startTime'")} AS start_cell,
        {_extract_json_field("'fuelType'")} AS fuel_type, {_extract_json_field("value_member")} AS value_cell,
        {_extract_json_field("'initialDemandOutturn'")} AS narrow_cell
    FROM checked WHERE status = 'ok'),
records AS MATERIALIZED (
    SELECT payload_id, record_no, area_id, series, kind, request_day,
        {parse_timestamp_sql("publish_cell")} AS publish_time, {parse_timestamp_sql("start_cell")} AS start_time, fuel_type,
        {parse_number_sql("value_cell")} AS value_mw, {parse_number_sql("narrow_cell")} AS narrow_mw
    FROM cells)"""

RECORD_FILTER = f"start_time IS NOT NULL AND (kind = 'actual' OR start_time::DATE = request_day AND {DAY_AHEAD})"

AREA_LEVEL = f"""{RECORDS},
area_level AS (
    SELECT payload_id, area_id, series, kind, request_day, start_time, publish_time, value_mw
    FROM records WHERE series <> 'supply' OR kind <> 'actual'
    UNION ALL
    SELECT payload_id, area_id, series, kind, request_day, start_time, publish_time, coalesce(sum(value_mw), 0)
    FROM records WHERE series = 'supply' AND kind = 'actual' AND start_time IS NOT NULL AND publish_time IS NOT NULL
    GROUP BY payload_id, area_id, series, kind, request_day, start_time, publish_time)"""

BACKFILL_FEEDS = f"""
WITH {AREA_LEVEL}
SELECT * EXCLUDE (payload_id, request_day) FROM area_level
WHERE request_day BETWEEN DATE '2023-11-11' AND DATE '2025-11-10' AND {RECORD_FILTER}
{qualify_latest("area_id, series, kind, start_time")}"""

EXTRACT_FEED_RANGE = f"""
WITH {AREA_LEVEL}
SELECT * FROM area_level WHERE request_day BETWEEN DATE '2024-03-31' AND DATE '2025-11-03'"""

PAYLOAD_RECORDS = (
    f"WITH {RECORDS} SELECT * EXCLUDE (request_day, narrow_mw) FROM records"
)

PAYLOAD_AUDIT = f"""
WITH {RECORDS}
SELECT payload_id, status, count(record_no) AS n_records,
    count(record_no) FILTER (publish_time IS NULL OR start_time IS NULL) AS n_bad_times,
    count(record_no) FILTER (value_mw IS NULL) AS n_bad_values
FROM checked LEFT JOIN records USING (payload_id)
GROUP BY ALL"""

_CALLS = """
days AS (
    SELECT request_id, area_id,
        today_utc - unnest(generate_series(0, coalesce(nullif(days_back, 0), 730)))::INT AS request_day
    FROM backfill_requests),
calls AS (
    SELECT *, unnest(['demand', 'demand', 'supply', 'supply']) AS series,
        unnest(['actual', 'forecast', 'actual', 'forecast']) AS kind
    FROM days)"""

BACKFILL_MANIFEST = f"""
WITH {_CALLS}
SELECT *,
    CASE kind WHEN 'actual' THEN request_day::VARCHAR ELSE (request_day - 1) || 'T22:00:00Z' END AS bound_from,
    CASE kind WHEN 'actual' THEN request_day::VARCHAR ELSE (request_day - 1) || 'T23:59:59Z' END AS bound_to,
    CASE kind WHEN 'forecast' THEN (request_day - 1) || 'T18:00:00Z' END AS fallback_from
FROM calls"""

BACKFILL_OUTSTANDING = f"""
WITH {_VALIDATED_PAYLOADS}, {_CALLS}
SELECT area_id, request_day, series, kind, count(payload_id) AS attempts, max({utc("fetched_at")}) AS last_fetched_at
FROM (SELECT DISTINCT area_id, request_day, series, kind FROM calls)
LEFT JOIN checked USING (area_id, request_day, series, kind)
GROUP BY ALL
HAVING count(*) FILTER (status = 'ok') = 0"""


def _feed_query(series: str, kind: str) -> str:
    return f"""WITH {AREA_LEVEL}
        SELECT area_id, publish_time, start_time, value_mw FROM area_level
        WHERE series = '{series}' AND kind = '{kind}'"""


FEED_FORECAST_SUPPLY = _feed_query("supply", "forecast")
FEED_ACTUAL_SUPPLY = _feed_query("supply", "actual")
FEED_FORECAST_DEMAND = _feed_query("demand", "forecast")
FEED_ACTUAL_DEMAND = _feed_query("demand", "actual")
