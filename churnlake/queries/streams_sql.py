"""DuckDB reference SQL for the results of the streaming queries after all input is processed."""

from churnlake.queries.drift_sql import build_period_stats_sql
from churnlake.queries.lakehouse_sql import LAYERS
from churnlake.queries.telemetry_sql import (
    CALLS_CTE,
    LATENCY_BOUNDS,
    build_bucket_percentiles_sql,
)

_WINDOWED = f"""{CALLS_CTE}, windowed AS (
    SELECT *, to_timestamp((floor(epoch(ts) / 30) - unnest(range(10))) * 30) AS window_start FROM calls
)"""

STREAM_CURRENT_CUSTOMERS = f"""
WITH {LAYERS} SELECT *, customer_id IN (SELECT customer_id FROM silver) AS is_valid FROM latest
"""

STREAM_REQUEST_RATES = f"""
WITH {_WINDOWED}
SELECT window_start, path, count(*) AS requests, requests / 300 AS request_rate,
    100 * count(*) FILTER (status_code BETWEEN 500 AND 599) / requests AS error_pct,
    coalesce(sum(churn_count), 0) / 300 AS churn_rate, coalesce(sum(no_churn_count), 0) / 300 AS no_churn_rate
FROM windowed GROUP BY window_start, path
"""

STREAM_LATENCY_QUANTILES = f"""
WITH {_WINDOWED}, buckets AS (
    SELECT window_start, bound, count(*) FILTER (duration_s <= bound) AS n
    FROM (SELECT *, ltrim(unnest({LATENCY_BOUNDS}), '+')::DOUBLE AS bound FROM windowed WHERE isfinite(duration_s))
    GROUP BY ALL
)
SELECT * RENAME (total AS n) FROM ({build_bucket_percentiles_sql("buckets")})
"""

STREAM_DAILY_DRIFT = f"""
WITH {build_period_stats_sql("day")}
SELECT grp AS log_date, column_name, n_cur, jensen_shannon AS drift_score, drift_score >= 0.1 AS drift_detected
FROM figures WHERE column_name IN ('gender', 'subscription_type', 'contract_length', 'prediction')
"""

SELECT_CONTAINER_LOGS = """
SELECT ts, container[2:] AS container_name, coalesce(compose_service, '') AS service,
    coalesce(compose_project, '') AS compose_project, coalesce(log_stream, '') AS logstream, line
FROM container_logs WHERE regexp_full_match(container, '/(scoring-.*|airflow-.*|node_exporter)')
"""
