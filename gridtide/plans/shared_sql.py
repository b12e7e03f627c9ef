"""DuckDB SQL fragments shared by several jobs' queries.

The queries expect each input table to be registered as a view of the same name. They use naive UTC timestamps, so
results don't depend on the connection's time zone. They favour readability over performance.
"""


def finite(value: str) -> str:
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def parse_timestamp_sql(column: str) -> str:
    trimmed = f"trim({column}, ' ')"
    time_of_day = r"([01]\d|2[0-3]):([0-5]\d)(?::([0-5]\d)(?:\.(\d+))?)?"
    pattern = rf"(\d\d\d\d-\d\d-\d\d)(?:[T ]{time_of_day}(?:Z|([+-])(\d\d):(\d\d))?)?"

    def extract_str(group: int) -> str:
        return f"regexp_extract({trimmed}, '{pattern}', {group})"

    def extract_int(group: int) -> str:
        return f"('0' || {extract_str(group)})::BIGINT"

    offset = f"CASE {extract_str(6)} WHEN '-' THEN -1 ELSE 1 END * ({extract_int(7)} * 3600 + {extract_int(8)} * 60)"
    return f"""CASE WHEN regexp_full_match({trimmed}, '{pattern}') THEN
        try_cast({extract_str(1)} AS DATE)::TIMESTAMP
        + to_seconds({extract_int(2)} * 3600 + {extract_int(3)} * 60 + {extract_int(4)} - {offset})
        + to_microseconds(left({extract_str(5)} || '000000', 6)::BIGINT) END"""


def parse_number_sql(column: str) -> str:
    trimmed = f"trim({column}, ' ')"
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return f"CASE WHEN regexp_full_match({trimmed}, '{pattern}') THEN {finite(f'try_cast({trimmed} AS DOUBLE)')} END"


def qualify_latest(keys: str, tiebreaker: str = "value_mw DESC NULLS LAST") -> str:
    """Build a QUALIFY clause that keeps the latest row per key."""
    return f"QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY publish_time DESC NULLS FIRST, {tiebreaker}) = 1"


def wide(table: str) -> str:
    """Build a query that pivots the publications in `table` to the latest actual and forecast per period."""
    return f"""
        SELECT area_id, series, start_time,
            max(value_mw) FILTER (kind = 'actual') AS actual,
            max(value_mw) FILTER (kind = 'forecast') AS forecast
        FROM (SELECT * FROM {table} WHERE start_time IS NOT NULL {qualify_latest("area_id, series, kind, start_time")})
        GROUP BY ALL"""


def split(min_train: int = 0) -> str:
    """Label the earliest 80% of each series' rows (at least `min_train`) as 'train' and the rest as 'valid'."""
    return f"""CASE WHEN row_number() OVER (PARTITION BY area_id, series ORDER BY start_time)
        <= greatest({min_train}, 4 * count(*) OVER (PARTITION BY area_id, series) // 5) THEN 'train' ELSE 'valid' END"""


def error_metrics_sql(error: str, suffix: str = "") -> str:
    return (
        f"avg(abs({error})) AS mae{suffix}, sqrt(avg(pow({error}, 2))) AS rmse{suffix}"
    )


def rolling(aggregate: str, value: str, shift: int = 0) -> str:
    """Build a 336-row rolling aggregate lagged by `shift` rows, requiring at least 144 non-null values."""
    frame = f"ROWS BETWEEN {shift + 335} PRECEDING AND {shift} PRECEDING"
    window = f"(PARTITION BY area_id, series ORDER BY start_time {frame})"
    result = f"{aggregate}({value}) OVER {window}"
    if aggregate == "stddev_samp":
        result = f"CASE WHEN min({value}) OVER {window} = max({value}) OVER {window} THEN 0 ELSE {result} END"
    return f"CASE WHEN count({value}) OVER {window} >= 144 THEN {result} END"


def average_rank(value: str, keys: str) -> str:
    tie_count = f"count(*) OVER (PARTITION BY {keys}, {value})"
    return f"rank() OVER (PARTITION BY {keys} ORDER BY {value}) + ({tie_count} - 1) / 2"


DAY_AHEAD = "publish_time <= start_time::DATE - INTERVAL 1 SECOND"
TIME_ORDERED_WINDOW = "WINDOW w AS (PARTITION BY area_id, series ORDER BY start_time)"
RANK_CORRELATION = "CASE WHEN count(*) >= 3 AND min(rx) < max(rx) AND min(ry) < max(ry) THEN corr(rx, ry) END"

PUBLISHED = f"""published AS (
    SELECT area_id, series, kind, {utc("start_time")} AS start_time, {utc("publish_time")} AS publish_time,
        {finite("value_mw")} AS value_mw, {utc("fetched_at")} AS fetched_at
    FROM publications)"""

HISTORY = f"""history AS (
    SELECT area_id, series, {utc("start_time")} AS start_time,
        {finite("actual")} AS actual, {finite("forecast")} AS forecast
    FROM load_history)"""

SEGMENTED = f"""{HISTORY},
segmented AS (
    SELECT *, actual - forecast AS error, abs(actual - forecast) AS abs_error,
        hour(start_time)::INT AS hour, (isodow(start_time) - 1)::INT AS dow, month(start_time)::INT AS month,
        abs(hour(start_time) - 18)::INT AS peak_distance,
        isodow(start_time) <= 5 AS weekday, isodow(start_time) > 5 AS weekend,
        hour(start_time) BETWEEN 16 AND 21 AS peak, hour(start_time) NOT BETWEEN 16 AND 21 AS offpeak,
        month(start_time) IN (12, 1, 2) AS winter, month(start_time) IN (6, 7, 8) AS summer
    FROM history)"""

DAY_AHEAD_WIDE = f"""{PUBLISHED},
known AS (SELECT * FROM published WHERE kind = 'actual' OR {DAY_AHEAD}),
day_ahead_wide AS ({wide("known")})"""
