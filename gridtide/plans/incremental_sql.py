"""DuckDB reference queries for `incremental`, computed with a full rebuild."""

from gridtide.plans.features_sql import ENGINEER_FEATURES
from gridtide.plans.shared_sql import PUBLISHED, qualify_latest, wide

_EARLIER = (
    "earlier AS (SELECT * FROM published WHERE fetched_at < TIMESTAMP '2025-11-10')"
)
_LATEST = f"WHERE start_time IS NOT NULL {qualify_latest('area_id, series, kind, start_time')}"

UPSERT_CLEAN_TABLE = f"""
WITH {PUBLISHED}, {_EARLIER}
SELECT area_id, series, kind, start_time, n.publish_time, n.value_mw,
    CASE WHEN o.fetched_at IS NULL THEN 'inserted'
        WHEN n.publish_time IS DISTINCT FROM o.publish_time OR n.value_mw IS DISTINCT FROM o.value_mw THEN 'updated'
        ELSE 'unchanged' END AS outcome
FROM (SELECT * FROM published {_LATEST}) n
LEFT JOIN (SELECT * FROM earlier {_LATEST}) o USING (area_id, series, kind, start_time)"""

REFRESH_WIDE_TABLE = f"""
WITH {PUBLISHED}, {_EARLIER}
SELECT area_id, series, start_time, CASE WHEN stored THEN 'updated' ELSE 'inserted' END AS outcome,
    o.actual AS old_actual, o.forecast AS old_forecast, n.actual, n.forecast
FROM ({wide("published")}) n
LEFT JOIN (SELECT *, true AS stored FROM ({wide("earlier")})) o USING (area_id, series, start_time)
WHERE stored IS NULL OR n.actual IS DISTINCT FROM o.actual OR n.forecast IS DISTINCT FROM o.forecast"""

APPEND_ENGINEERED_FEATURES = (
    f"SELECT * FROM ({ENGINEER_FEATURES}) WHERE start_time >= TIMESTAMP '2025-11-03'"
)

FEATURES_OF_PUBLICATIONS = f"""
WITH {PUBLISHED}, load_history AS ({wide("published")})
SELECT * FROM ({ENGINEER_FEATURES})"""

RESTATE_ENGINEERED_FEATURES = f"""
SELECT f.*, coalesce(outcome, 'follows') AS reason
FROM ({FEATURES_OF_PUBLICATIONS}) f LEFT JOIN ({REFRESH_WIDE_TABLE}) USING (area_id, series, start_time)
QUALIFY count(outcome) OVER (PARTITION BY area_id, series ORDER BY start_time ROWS 383 PRECEDING) > 0"""
