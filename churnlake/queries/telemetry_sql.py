"""DuckDB reference SQL for the telemetry queries."""

CALLS_CTE = "calls AS (SELECT DISTINCT ON (call_id) * FROM api_calls)"
LATENCY_BOUNDS = (
    "['0.005', '0.01', '0.025', '0.05', '0.1', '0.25', '0.5', '1', '2.5', '5', '+Inf']"
)

_HOUR_START = "to_timestamp(floor(epoch(ts) / 3600) * 3600)"
_WINDOW_START = "to_timestamp(floor(epoch(ts) / 300) * 300)"


def _steps(condition: str) -> str:
    return f"""
steps AS (
    SELECT *, coalesce(labels['instance'], '') AS instance, {_WINDOW_START} AS window_start,
        CASE WHEN reading < lag(reading) OVER series THEN reading ELSE reading - lag(reading) OVER series END AS growth,
        (epoch_us(ts) - lag(epoch_us(ts)) OVER series) / 1e6 AS seconds
    FROM (SELECT DISTINCT ON (series_id, ts) * FROM metric_samples WHERE isfinite(reading) AND ({condition}))
    WINDOW series AS (PARTITION BY series_id ORDER BY ts)
)"""


def build_bucket_percentiles_sql(buckets_table: str) -> str:
    """Build SQL for per-window percentiles from a table of ``window_start``, ``bound`` and cumulative ``n``."""
    percentile_exprs = ", ".join(
        f"""first(CASE WHEN isinf(bound) THEN lo ELSE lo + (bound - lo) * ({q} * total - below) / (n - below) END
            ORDER BY bound) FILTER (n >= {q} * total) AS {name}"""
        for name, q in (
            ("p50", "0.5::DOUBLE"),
            ("p95", "0.95::DOUBLE"),
            ("p99", "0.99::DOUBLE"),
        )
    )
    return f"""
SELECT window_start, total, {percentile_exprs}
FROM (
    SELECT *, lag(bound, 1, 0) OVER rising AS lo, lag(n, 1, 0) OVER rising AS below,
        max(n) FILTER (isinf(bound)) OVER (PARTITION BY window_start) AS total
    FROM {buckets_table} WINDOW rising AS (PARTITION BY window_start ORDER BY bound)
) WHERE total > 0 GROUP BY window_start, total HAVING isfinite(min(bound))
"""


API_REQUEST_COUNTERS = f"""
WITH {CALLS_CTE}
SELECT (3 - grouping(method) - grouping(path) - grouping(status_code))::INTEGER AS level, method, path, status_code,
    count(*) AS requests, count(*) FILTER (status_code BETWEEN 500 AND 599) AS server_errors,
    100 * server_errors / requests AS error_pct
FROM calls GROUP BY ROLLUP (method, path, status_code) HAVING requests > 0
"""

API_BUSINESS_COUNTERS = f"""
WITH {CALLS_CTE}, named AS (
    SELECT *, {_HOUR_START} AS hour_start, CASE path WHEN '/predict/' THEN 'single' WHEN '/predict/batch' THEN 'batch'
        WHEN '/predict/by-customer-id' THEN 'customer_id' END AS name
    FROM calls WHERE name IS NOT NULL
)
SELECT hour_start, coalesce(name, 'all') AS endpoint, coalesce(sum(churn_count), 0)::BIGINT AS churn,
    coalesce(sum(no_churn_count), 0)::BIGINT AS no_churn, 100 * churn / nullif(churn + no_churn, 0) AS churn_pct,
    count(lookup_status) AS lookups, 100 * avg((lookup_status = 'success')::INTEGER) AS lookup_success_pct
FROM named GROUP BY hour_start, ROLLUP (name)
"""

API_CUMULATIVE_HISTOGRAMS = f"""
WITH {CALLS_CTE}, observed AS (
    SELECT 'latency' AS histogram, method, path, duration_s AS x, unnest({LATENCY_BOUNDS}) AS le FROM calls
    UNION ALL SELECT 'batch_size', method, path, batch_size,
        unnest(['1', '5', '10', '25', '50', '100', '250', '500', '1000', '+Inf']) FROM calls
)
SELECT histogram, method, path, le, count(*) FILTER (x <= ltrim(le, '+')::DOUBLE) AS bucket_count,
    count(*) AS total_count, sum(x) AS total_sum
FROM observed WHERE isfinite(x) GROUP BY ALL
"""

BATCH_SIZE_QUANTILES = f"""
WITH {CALLS_CTE}, windowed AS (
    SELECT batch_size, to_timestamp((floor(epoch(ts) / 30) - unnest(range(20))) * 30) AS window_start
    FROM calls WHERE batch_size IS NOT NULL
), buckets AS (
    SELECT window_start, bound, count(*) FILTER (batch_size <= bound) AS n
    FROM (SELECT *, unnest([1, 5, 10, 25, 50, 100, 250, 500, 1000, 'inf'::DOUBLE]) AS bound FROM windowed) GROUP BY ALL
)
SELECT window_start, total AS n, p50, p95 FROM ({build_bucket_percentiles_sql("buckets")})
"""

SERVER_ERROR_SHARE = f"""
WITH {_steps("metric = 'http_requests_total'")}
SELECT window_start, instance, sum(growth) AS requests,
    100 * coalesce(sum(growth) FILTER (labels['status_code'] LIKE '5__'), 0) / nullif(requests, 0) AS error_pct
FROM steps WHERE growth IS NOT NULL GROUP BY window_start, instance
"""

TARGET_AVAILABILITY = f"""
WITH {_steps("metric = 'up'")}
SELECT coalesce(labels['job'], '') AS job, instance, count(*) AS scrapes, 100 * avg((reading = 1)::INTEGER) AS up_pct,
    last(reading = 1 ORDER BY ts, reading = 1) AS is_up, max(ts) FILTER (reading <> 1) AS last_down
FROM steps GROUP BY ALL
"""

COUNTER_RATES = f"""
WITH {_steps("ends_with(metric, '_total')")}
SELECT to_timestamp((floor(epoch(ts) / 30) - back) * 30) AS window_start, metric, coalesce(labels['job'], '') AS job,
    count(DISTINCT series_id) AS series, sum(growth) AS increase, sum(growth) / 300 AS rate
FROM (SELECT * EXCLUDE (window_start), unnest(range(10)) AS back FROM steps WHERE growth IS NOT NULL) GROUP BY ALL
"""

COUNTER_RATES_BY_LABEL = f"""
WITH {_steps("ends_with(metric, '_total')")},
names AS (SELECT DISTINCT metric, unnest(map_keys(labels)) AS label_name FROM steps)
SELECT to_timestamp((floor(epoch(ts) / 30) - back) * 30) AS window_start, metric, label_name,
    coalesce(labels[label_name], '') AS label_value,
    count(DISTINCT series_id) AS series, sum(growth) AS increase, sum(growth) / 300 AS rate
FROM (SELECT * EXCLUDE (window_start), unnest(range(10)) AS back FROM steps WHERE growth IS NOT NULL)
JOIN names USING (metric) GROUP BY ALL
"""

_IS_LATENCY_BUCKET = r"""metric = 'http_request_duration_seconds_bucket'
    AND regexp_full_match(labels['le'], '[0-9]+(\.[0-9]+)?|\+Inf')"""

LATENCY_QUANTILES_FROM_BUCKETS = f"""
WITH {_steps(_IS_LATENCY_BUCKET)}, buckets AS (
    SELECT window_start, ltrim(labels['le'], '+')::DOUBLE AS bound,
        max(sum(growth)) OVER (PARTITION BY window_start ORDER BY bound) AS n
    FROM steps WHERE growth IS NOT NULL GROUP BY window_start, bound
)
{build_bucket_percentiles_sql("buckets")}
"""

LATEST_GAUGES = """
SELECT series_id, metric, coalesce(labels['job'], '') AS job, coalesce(labels['instance'], '') AS instance, ts, reading,
    (epoch_us(TIMESTAMPTZ '2025-04-01 00:00:00+00') - epoch_us(ts)) / 1e6 AS age_seconds
FROM metric_samples
WHERE age_seconds >= 0 AND isfinite(reading) AND NOT ends_with(metric, '_total') AND NOT ends_with(metric, '_bucket')
QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY ts DESC) = 1
"""

SCHEDULER_LIVENESS = f"""
WITH {_steps("ends_with(metric, '_scheduler_heartbeat_total')")}, checks AS (
    SELECT *, to_timestamp((floor(epoch(ts) / 30) + unnest(range(11))) * 30) AS check_time FROM steps
)
SELECT series_id, check_time, coalesce(sum(growth) FILTER (ts > check_time - INTERVAL 2 MINUTE), 0) AS increase,
    least(increase, 1) AS alive
FROM checks WHERE ts > check_time - INTERVAL 5 MINUTE AND ts <= check_time GROUP BY series_id, check_time
"""

_IS_CPU_OR_MEMORY = """(metric = 'node_cpu_seconds_total' AND labels['mode'] = 'idle')
    OR metric IN ('node_memory_MemAvailable_bytes', 'node_memory_MemTotal_bytes')"""

HOST_UTILISATION = f"""
WITH {_steps(_IS_CPU_OR_MEMORY)}, per_series AS (
    SELECT instance, window_start, series_id, metric, sum(growth) / sum(seconds) AS rate,
        max(ts) AS last_ts, arg_max(reading, ts) AS reading
    FROM steps GROUP BY ALL
)
SELECT instance, window_start, 100 * (1 - avg(rate) FILTER (metric = 'node_cpu_seconds_total')) AS cpu_pct,
    100 * (1 - last(reading ORDER BY last_ts, series_id) FILTER (metric = 'node_memory_MemAvailable_bytes')
        / nullif(last(reading ORDER BY last_ts, series_id) FILTER (metric = 'node_memory_MemTotal_bytes'), 0)
    ) AS memory_pct
FROM per_series GROUP BY ALL
"""

_IS_NETWORK_OR_DISK = """
    (metric IN ('node_network_receive_bytes_total', 'node_network_transmit_bytes_total')
        AND labels['device'] IS DISTINCT FROM 'lo')
    OR (metric = 'node_filesystem_avail_bytes'
        AND NOT regexp_full_match(coalesce(labels['fstype'], ''), 'tmpfs|overlay')
        AND NOT regexp_full_match(coalesce(labels['mountpoint'], ''), '/run.*|/sys.*|/proc.*'))"""

HOST_DISK_AND_NETWORK = f"""
WITH {_steps(_IS_NETWORK_OR_DISK)}
SELECT instance, window_start,
    sum(growth) FILTER (metric = 'node_network_receive_bytes_total') / 300 AS receive_rate,
    sum(growth) FILTER (metric = 'node_network_transmit_bytes_total') / 300 AS transmit_rate,
    min(reading) FILTER (metric = 'node_filesystem_avail_bytes') AS min_disk_avail
FROM steps GROUP BY ALL
"""

MAP_STATSD_METRICS = r"""
WITH packets AS (
    SELECT packet_id, ts, split_part(line, ':', 1) AS name, string_split(name, '.') AS part,
        regexp_extract(line, ':([0-9.]+)', 1)::DOUBLE / CASE WHEN line LIKE '%ms' THEN 1000 ELSE 1 END AS amount,
        CASE WHEN regexp_full_match(name, 'airflow\.dagrun\.duration\.(success|failed)\.[^.]+')
                THEN 'dagrun_duration_seconds'
            WHEN regexp_full_match(name, 'airflow\.dagrun\.schedule_delay\.[^.]+') THEN 'dagrun_schedule_delay_seconds'
            WHEN regexp_full_match(name, 'airflow\.ti\.finish(\.[^.]+){3}') THEN 'task_finish_total'
            WHEN regexp_full_match(name, 'airflow\.ti\.start(\.[^.]+){2}') THEN 'task_start_total'
            WHEN regexp_full_match(name, 'airflow\.scheduler[._]heartbeat') THEN 'scheduler_heartbeat_total'
            WHEN name = 'airflow.dag_processing.total_parse_time' THEN 'dag_processing_parse_time_seconds'
            WHEN regexp_full_match(name, 'airflow\.pool\.(open|queued|running)_slots\.[^.]+')
                THEN 'pool_' || part[3] END AS target
    FROM statsd_lines WHERE regexp_full_match(line, '[^:\t-\r\x{85}\p{Z}]+:[0-9]+(\.[0-9]+)?\|(c|g|ms)')
)
SELECT packet_id, ts, coalesce('airflow_' || target, replace(name, '.', '_')) AS metric,
    CASE WHEN target LIKE 'dagrun%' THEN part[-1] WHEN target LIKE 'task%' THEN part[4] END AS dag_id,
    CASE WHEN target LIKE 'task%' THEN part[5] END AS task_id,
    CASE target WHEN 'dagrun_duration_seconds' THEN part[4] WHEN 'task_finish_total' THEN part[6] END AS status,
    CASE WHEN target LIKE 'pool%' THEN part[4] END AS pool_name, amount
FROM packets
"""

TASK_FINISH_RATES = f"""
SELECT {_WINDOW_START} AS window_start, dag_id, coalesce(sum(amount) FILTER (status = 'success'), 0) / 300 AS success_rate,
    coalesce(sum(amount) FILTER (status = 'failed'), 0) / 300 AS failed_rate
FROM ({MAP_STATSD_METRICS}) JOIN (SELECT packet_id FROM statsd_lines WHERE line LIKE '%|c') USING (packet_id)
WHERE metric = 'airflow_task_finish_total' GROUP BY ALL
"""

_SEGMENT_PATTERN = r"([^.:\t-\r\x{85}\p{Z}]+)"

FAILED_TASK_RANKING = rf"""
WITH failed AS (
    SELECT unnest(regexp_extract(
        line, '^airflow\.ti\.finish\.{_SEGMENT_PATTERN}\.{_SEGMENT_PATTERN}\.failed:([0-9]{{1,9}})\|c$', ['dag_id', 'task_id', 'n']))
    FROM statsd_lines WHERE ts > TIMESTAMPTZ '2025-03-31 00:00:00+00' AND ts <= TIMESTAMPTZ '2025-04-01 00:00:00+00'
)
SELECT dag_id, task_id, sum(try_cast(n AS BIGINT))::BIGINT AS failures, rank() OVER (ORDER BY failures DESC) AS place
FROM failed GROUP BY dag_id, task_id HAVING failures > 0
"""

SCHEDULED_RUN_STATS = rf"""
WITH timers AS (
    SELECT {_HOUR_START} AS hour_start, unnest(regexp_extract(
        line, '^airflow\.dagrun\.(duration\.success|duration\.failed|schedule_delay)\.{_SEGMENT_PATTERN}:(\d+(?:\.\d+)?)\|ms$',
        ['kind', 'dag_id', 'ms']))
    FROM statsd_lines
)
SELECT hour_start, dag_id,
    count(*) FILTER (kind = 'duration.success') AS success_runs,
    count(*) FILTER (kind = 'duration.failed') AS failed_runs,
    quantile_cont(ms::DOUBLE, 0.95) FILTER (kind = 'duration.success') / 1000 AS duration_p95_s,
    quantile_cont(ms::DOUBLE, 0.95) FILTER (kind = 'schedule_delay') / 1000 AS delay_p95_s
FROM timers WHERE kind <> '' GROUP BY ALL
"""

GAUGE_TIMELINES = f"""
WITH points AS (
    SELECT 'scrape' AS source, series_id::VARCHAR AS series, metric, coalesce(labels['instance'], '') AS instance,
        ts, reading, 0 AS packet_id
    FROM metric_samples WHERE isfinite(reading) AND NOT ends_with(metric, '_total') AND NOT ends_with(metric, '_bucket')
    UNION ALL
    SELECT 'statsd', split_part(line, ':', 1), metric, '', ts, amount, packet_id
    FROM ({MAP_STATSD_METRICS}) JOIN statsd_lines USING (packet_id, ts) WHERE ends_with(line, '|g')
)
SELECT source, series, to_timestamp(((epoch_us(ts) + 29999999) // 30000000 + later) * 30) AS check_time,
    metric, instance, ts, reading
FROM (SELECT *, unnest(range(10)) AS later FROM points)
QUALIFY row_number() OVER (PARTITION BY source, series, check_time ORDER BY ts DESC, packet_id DESC) = 1
"""
