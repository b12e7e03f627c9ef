"""DuckDB reference queries for `analysis`. P-values are omitted because DuckDB has no t-distribution."""

from gridtide.plans.features_sql import ENGINEER_FEATURES
from gridtide.plans.shared_sql import (
    HISTORY,
    TIME_ORDERED_WINDOW,
    PUBLISHED,
    RANK_CORRELATION,
    SEGMENTED,
    average_rank,
    rolling,
    wide,
)

_PROFILE_AGGREGATES = """avg(actual) AS actual_mean, stddev_samp(actual) AS actual_std, avg(forecast) AS forecast_mean,
    stddev_samp(forecast) AS forecast_std, stddev_samp(forecast) - stddev_samp(actual) AS std_diff"""


def _profile_query(group_expr: str) -> str:
    return f"WITH {HISTORY} SELECT area_id, series, {group_expr}, {_PROFILE_AGGREGATES} FROM history GROUP BY ALL"


def _summary_statistics(column: str) -> str:
    std = f"CASE WHEN count({column}) > 1 AND min({column}) = max({column}) THEN 0 ELSE stddev_samp({column}) END"
    percentiles = ", ".join(
        f"quantile_cont({column}, {quantile})"
        for quantile in (0.05, 0.25, 0.5, 0.75, 0.95)
    )
    return f"[count({column})::DOUBLE, avg({column}), {std}, min({column}), {percentiles}, max({column})]"


def _anomaly_ctes(baseline: str) -> str:
    return f"""{HISTORY},
        bands AS (SELECT *, {rolling("avg", baseline)} AS m, {rolling("stddev_samp", baseline)} AS s FROM history),
        anomalies AS (SELECT *, (actual - m) / nullif(s, 0) AS zscore_7d FROM bands WHERE abs(zscore_7d) > 2.5)"""


SERIES_PREVIEW = f"""
WITH {HISTORY} SELECT *, (row_number() OVER w)::INT AS row_no FROM history {TIME_ORDERED_WINDOW} QUALIFY row_no <= 5"""

SUMMARY_COMPARE = f"""
WITH {HISTORY},
lists AS (
    SELECT area_id, series, {_summary_statistics("actual")} AS a, {_summary_statistics("forecast")} AS f
    FROM history GROUP BY ALL),
listed AS (
    SELECT area_id, series, unnest(generate_series(1, 10))::INT AS stat_order,
        unnest(['count', 'mean', 'std', 'min', '5%', '25%', '50%', '75%', '95%', 'max']) AS stat,
        unnest(a) AS actual, unnest(f) AS forecast
    FROM lists)
SELECT *, forecast - actual AS delta, 100 * (forecast - actual) / nullif(actual, 0) AS delta_pct FROM listed"""

PROFILE_HOUR = _profile_query("hour(start_time)::INT AS hour_of_day")
PROFILE_DOW = _profile_query("(isodow(start_time) - 1)::INT AS dow")
PROFILE_MONTH = _profile_query("month(start_time)::INT AS month_of_year")

HOURLY_PROFILE_FROM_REVISIONS = f"""
WITH {PUBLISHED}
SELECT area_id, series, hour(start_time)::INT AS hour_of_day, count(*) AS n_periods, {_PROFILE_AGGREGATES}
FROM ({wide("published")}) GROUP BY ALL"""

MONTHLY_PERCENTILES = f"""
WITH {HISTORY}
SELECT area_id, series, month(start_time)::INT AS month_of_year, count(*) AS n,
    quantile_cont(actual, 0.05) AS p05, quantile_cont(actual, 0.5) AS p50, quantile_cont(actual, 0.95) AS p95
FROM history WHERE actual IS NOT NULL GROUP BY ALL"""

POOLED_MONTHLY_ACTUALS = f"""
WITH {HISTORY}
SELECT series, month(start_time)::INT AS month_of_year, actual AS value FROM history WHERE actual IS NOT NULL"""

SEASONAL_DECOMPOSITION = f"""
WITH {HISTORY},
offsets AS (SELECT *, unnest(generate_series(-24, 24)) AS away FROM history),
trended AS (
    SELECT o.area_id, o.series, o.start_time, o.actual, hour(o.start_time) * 2 + minute(o.start_time) // 30 AS slot,
        CASE WHEN count(h.actual) = 49 THEN sum(h.actual / CASE abs(away) WHEN 24 THEN 96 ELSE 48 END) END AS trend
    FROM offsets o LEFT JOIN history h
    ON h.area_id = o.area_id AND h.series = o.series AND h.start_time = o.start_time + to_minutes(30 * away)
    GROUP BY ALL),
effects AS (SELECT area_id, series, slot, avg(actual - trend) AS effect FROM trended GROUP BY ALL),
pattern AS (SELECT *, effect - avg(effect) OVER (PARTITION BY area_id, series) AS seasonal FROM effects)
SELECT area_id, series, start_time, actual, trend, seasonal, actual - trend - seasonal AS residual
FROM trended JOIN pattern USING (area_id, series, slot)"""

ROLLING_TREND_VOLATILITY = f"""
WITH {HISTORY}
SELECT area_id, series, start_time,
    {rolling("avg", "actual")} AS actual_mean_7d, {rolling("stddev_samp", "actual")} AS actual_std_7d,
    {rolling("avg", "forecast")} AS forecast_mean_7d, {rolling("stddev_samp", "forecast")} AS forecast_std_7d
FROM history"""

ZSCORE_ANOMALIES = f"""
WITH {_anomaly_ctes("forecast")}
SELECT area_id, series, start_time, actual, zscore_7d, row_number() OVER w AS anomaly_no
FROM anomalies {TIME_ORDERED_WINDOW}"""

ZSCORE_ANOMALIES_OWN_BASELINE = f"""
WITH {_anomaly_ctes("actual")}
SELECT area_id, series, start_time, actual, m AS roll_mean_7d, s AS roll_std_7d, zscore_7d FROM anomalies"""

ANOMALY_SPELLS = f"""
WITH {_anomaly_ctes("forecast")},
marked AS (
    SELECT *, coalesce(lag(start_time) OVER w < start_time - INTERVAL 24 HOURS, true) AS opens
    FROM anomalies {TIME_ORDERED_WINDOW}),
spells AS (SELECT *, max(start_time) FILTER (opens) OVER w AS spell_start FROM marked {TIME_ORDERED_WINDOW})
SELECT area_id, series, spell_start, max(start_time) AS spell_end, count(*) AS n_anomalies,
    count(*) FILTER (zscore_7d > 0) AS n_high, max(abs(zscore_7d)) AS max_abs_zscore, avg(abs(actual - forecast)) AS mae
FROM spells GROUP BY ALL"""

SEGMENT_FLAGS = f"WITH {SEGMENTED} SELECT * FROM segmented"

WELCH_STATISTICS = f"""
WITH {SEGMENTED},
samples AS (
    SELECT area_id, series,
        unnest(['weekday_vs_weekend (actual)', 'peak_vs_offpeak (actual)', 'winter_vs_summer (actual)',
            'winter_vs_summer_error', 'weekday_vs_weekend_error']) AS test_name,
        unnest([actual, actual, actual, error, error]) AS x,
        unnest([weekday, peak, winter, winter, weekday]) AS in_1,
        unnest([weekend, offpeak, summer, summer, weekend]) AS in_2
    FROM segmented),
summed AS (
    SELECT area_id, series, test_name, count(x) FILTER (in_1) AS n1, count(x) FILTER (in_2) AS n2,
        avg(x) FILTER (in_1) - avg(x) FILTER (in_2) AS difference,
        var_samp(x) FILTER (in_1) / n1 AS u1, var_samp(x) FILTER (in_2) / n2 AS u2,
        greatest(count(DISTINCT x) FILTER (in_1), count(DISTINCT x) FILTER (in_2)) > 1 AS varies
    FROM samples GROUP BY area_id, series, test_name)
SELECT area_id, series, test_name, n1, n2, CASE WHEN varies THEN difference / sqrt(u1 + u2) END AS t,
    CASE WHEN varies THEN pow(u1 + u2, 2) / (u1 * u1 / (n1 - 1) + u2 * u2 / (n2 - 1)) END AS dof
FROM summed"""


def _rank_correlation_query(keys: str) -> str:
    return f"""
        WITH {SEGMENTED},
        pairs AS (
            SELECT {keys},
                unnest(['actual_vs_forecast', 'error_vs_hour', 'error_vs_month', 'error_vs_abs_hour',
                    'error_vs_load_level']) AS test_name,
                unnest([actual, error, error, error, error]) AS x,
                unnest([forecast, hour, month, peak_distance, actual]) AS y
            FROM segmented),
        ranked AS (
            SELECT {keys}, test_name, {average_rank("x", f"{keys}, test_name")} AS rx,
                {average_rank("y", f"{keys}, test_name")} AS ry
            FROM pairs WHERE x IS NOT NULL AND y IS NOT NULL),
        measured AS (SELECT {keys}, test_name, count(*) AS n, {RANK_CORRELATION} AS rho FROM ranked GROUP BY ALL)
        SELECT {keys}, test_name, coalesce(n, 0) AS n, rho
        FROM (SELECT DISTINCT {keys}, test_name FROM pairs) LEFT JOIN measured USING ({keys}, test_name)"""


RANK_CORRELATIONS = _rank_correlation_query("area_id, series")
POOLED_RANK_CORRELATIONS = _rank_correlation_query("series")

FUNDAMENTALS_REPORT = f"""
WITH {HISTORY},
levels AS (
    SELECT area_id, series, count(*) AS n_periods,
        100 * (avg(forecast) - avg(actual)) / nullif(avg(actual), 0) AS mean_delta_pct,
        stddev_samp(forecast) - stddev_samp(actual) AS std_diff
    FROM history GROUP BY ALL),
counted AS (SELECT area_id, series, count(*) AS n_anomalies FROM ({ZSCORE_ANOMALIES}) GROUP BY ALL),
tested AS (SELECT area_id, series, t FROM ({WELCH_STATISTICS}) WHERE test_name = 'weekday_vs_weekend_error'),
correlated AS (
    SELECT area_id, series, max(rho) FILTER (test_name = 'actual_vs_forecast') AS rho_actual_forecast,
        max(rho) FILTER (test_name = 'error_vs_hour') AS rho_error_hour,
        max(rho) FILTER (test_name = 'error_vs_load_level') AS rho_error_actual
    FROM ({RANK_CORRELATIONS}) GROUP BY ALL)
SELECT levels.*, coalesce(n_anomalies, 0) AS n_anomalies, t AS weekday_error_t,
    rho_actual_forecast, rho_error_hour, rho_error_actual
FROM levels LEFT JOIN counted USING (area_id, series) JOIN tested USING (area_id, series)
JOIN correlated USING (area_id, series)"""

WIDE_FILES_TO_FINDINGS = f"""
WITH engineered AS ({ENGINEER_FEATURES}),
extents AS (
    SELECT area_id, series, min(start_time) AS first_start, max(start_time) AS last_start FROM engineered GROUP BY ALL),
complete AS (
    SELECT area_id, series, count(*) AS n, min(start_time) AS complete_from
    FROM engineered WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL)
SELECT area_id, series, n_periods, first_start, last_start, coalesce(n, 0) AS n_complete, complete_from,
    mean_delta_pct, n_anomalies, rho_actual_forecast
FROM ({FUNDAMENTALS_REPORT}) JOIN extents USING (area_id, series) LEFT JOIN complete USING (area_id, series)"""
