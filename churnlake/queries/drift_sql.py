"""DuckDB reference SQL for the drift queries."""

_NUMERIC_COLUMNS = "age, tenure_months, usage_frequency, support_calls, payment_delay_days, total_spend, last_interaction_days"
_CATEGORICAL_COLUMNS = "gender, subscription_type, contract_length"
_COLUMNS = f"{_NUMERIC_COLUMNS}, {_CATEGORICAL_COLUMNS}, churned, prediction"

TIMED_LOG = r"""
timed AS (
    SELECT *, CASE WHEN regexp_full_match(logged_at, '\d\d\d\d-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d')
        THEN try_cast(logged_at AS TIMESTAMP) END AS ts
    FROM prediction_log
)"""


def build_stats_sql(samples_sql: str) -> str:
    """Build CTEs of drift statistics per ``grp`` and column from a query of ``side``, ``grp`` and the data columns."""
    return f"""
sides AS ({samples_sql}), numbers AS (
    SELECT side, grp, column_name, x FROM sides UNPIVOT (x FOR column_name IN ({_NUMERIC_COLUMNS})) WHERE isfinite(x)
), cells AS (
    SELECT *, NULL AS category FROM numbers
    UNION ALL SELECT side, grp, column_name, NULL, category
    FROM (SELECT * REPLACE (churned::VARCHAR AS churned, prediction::VARCHAR AS prediction) FROM sides)
        UNPIVOT (category FOR column_name IN ({_CATEGORICAL_COLUMNS}, churned, prediction))
), counts AS (
    SELECT grp, column_name, x, category,
        count(*) FILTER (side = 'reference') AS r, count(*) FILTER (side = 'current') AS c
    FROM cells GROUP BY ALL
), shares AS (
    SELECT *, r / sum(r) OVER whole AS p, c / sum(c) OVER whole AS q,
        abs(sum(r) OVER upto / sum(r) OVER whole - sum(c) OVER upto / sum(c) OVER whole) AS gap,
        lead(x) OVER upto - x AS step, x - sum(x * r) OVER whole / sum(r) OVER whole AS deviation
    FROM counts WINDOW whole AS (PARTITION BY grp, column_name), upto AS (whole ORDER BY x, category)
    QUALIFY sum(r) OVER whole > 0 AND sum(c) OVER whole > 0
), figures AS (
    SELECT grp, column_name, sum(r)::BIGINT AS n_ref, sum(c)::BIGINT AS n_cur, count(*) AS categories,
        count(x) > 0 AS is_numeric, count(*) FILTER (r = 0) AS unseen, max(gap) AS ks,
        coalesce(sum(gap * step), 0) AS distance, sqrt(sum(p * deviation ^ 2)) AS ref_std,
        distance / greatest(ref_std, 0.001) AS wasserstein,
        sqrt(greatest(sum(CASE WHEN p > 0 THEN p * ln(2 * p / (p + q)) ELSE 0 END
            + CASE WHEN q > 0 THEN q * ln(2 * q / (p + q)) ELSE 0 END) / 2, 0)) AS jensen_shannon,
        CASE WHEN unseen = 0 THEN n_cur * sum((q - p) ^ 2 / p) END AS chi_square,
        max(r + c) / (n_ref + n_cur) AS pooled,
        CASE WHEN pooled = 1 THEN 0
            ELSE max(abs(q - p)) / sqrt(pooled * (1 - pooled) * (1 / n_ref + 1 / n_cur)) END AS z,
        CASE WHEN is_numeric THEN wasserstein ELSE jensen_shannon END AS any_distance
    FROM shares GROUP BY grp, column_name
)"""


def _build_chi_square_tail_sql(statistic: str, dof: str) -> str:
    """Build the chi-square p-value as one minus the lower incomplete gamma series; suits low degrees of freedom."""
    x, a = f"({statistic} / 2)", f"({dof} / 2)"
    cdf = f"list_sum(list_transform(range(2000), lambda k: exp(({a} + k) * ln({x}) - {x} - lgamma({a} + k + 1))))"
    return f"""CASE WHEN {dof} = 0 OR {statistic} = 0 THEN 1 WHEN {x} > 500 OR 1 - {cdf} < 1e-9 THEN 0
        ELSE 1 - {cdf} END"""


_SCALED_KS = "(ks * sqrt(n_ref * n_cur / (n_ref + n_cur)))"
_KS_SERIES = f"2 * list_sum(list_transform(range(1, 200), lambda k: (-1) ^ (k - 1) * exp(-2 * (k * {_SCALED_KS}) ^ 2)))"
_KS_P = f"CASE WHEN {_SCALED_KS} < 0.1 THEN 1 WHEN {_KS_SERIES} < 1e-9 THEN 0 ELSE {_KS_SERIES} END"
_CHI_SQUARE_P = f"CASE WHEN unseen > 0 THEN 0 ELSE {_build_chi_square_tail_sql('chi_square', '(categories - 1)')} END"
_Z_P = _build_chi_square_tail_sql("(z * z)", "1")

_BASELINE = f"SELECT 'reference' AS side, 0 AS grp, {_COLUMNS} FROM drift_baseline"
_FULL_LOG_STATS = build_stats_sql(
    f"{_BASELINE} UNION ALL SELECT 'current', 0, {_COLUMNS} FROM prediction_log"
)
_RECENT_STATS = build_stats_sql(
    f"""{_BASELINE} UNION ALL SELECT 'current', 0, {_COLUMNS} FROM timed
    WHERE ts >= TIMESTAMP '2025-03-02' OR (SELECT count(ts) FROM timed) = 0"""
)

TESTED_COLUMNS = f"""
{TIMED_LOG}, {_RECENT_STATS}, tested AS (
    SELECT column_name,
        CASE WHEN is_numeric AND categories > 5 THEN CASE WHEN n_ref > 1000 THEN 'wasserstein' ELSE 'ks' END
            WHEN n_ref > 1000 THEN 'jensen_shannon' WHEN categories > 2 THEN 'chi_square' ELSE 'z' END AS test_name,
        n_ref, n_cur,
        CASE test_name WHEN 'wasserstein' THEN wasserstein WHEN 'jensen_shannon' THEN jensen_shannon
            WHEN 'ks' THEN {_KS_P} WHEN 'chi_square' THEN {_CHI_SQUARE_P} ELSE {_Z_P} END AS drift_score,
        CASE WHEN n_ref > 1000 THEN drift_score >= 0.1 WHEN test_name = 'ks' THEN drift_score <= 0.05
            ELSE drift_score < 0.05 END AS drift_detected
    FROM figures
)"""

DRIFT_VERDICT = f"""
WITH {TESTED_COLUMNS}
SELECT count(*) AS total_features, count(*) FILTER (drift_detected) AS drifted_features,
    drifted_features / greatest(total_features, 1) AS overall_drift_score,
    CASE WHEN overall_drift_score > 0.5 THEN 'HIGH' WHEN overall_drift_score > 0.2 THEN 'MEDIUM' ELSE 'LOW' END
        AS drift_status,
    overall_drift_score >= 0.5 AS dataset_drift,
    bool_or(drift_detected) FILTER (column_name = 'churned') AS target_drift,
    bool_or(drift_detected) FILTER (column_name = 'prediction') AS prediction_drift,
    (SELECT count(*) FROM drift_baseline) AS reference_size,
    (SELECT count(*) FROM sides WHERE side = 'current') AS current_size
FROM tested
"""

DRIFT_PERFORMANCE_COMPARISON = f"""
WITH {TIMED_LOG}, {_RECENT_STATS}
SELECT side, count(*) AS n, avg((churned = prediction)::INTEGER) AS accuracy_score,
    coalesce(avg(churned) FILTER (prediction = 1), 0) AS precision_score,
    coalesce(avg(prediction) FILTER (churned = 1), 0) AS recall_score,
    2 * sum(churned * prediction) / greatest(sum(churned + prediction), 1) AS f1_score
FROM sides WHERE churned IN (0, 1) AND prediction IN (0, 1) GROUP BY side QUALIFY count(*) OVER () = 2
"""

DRIFT_KS_TEST = f"""
WITH {_FULL_LOG_STATS}
SELECT column_name, n_ref, n_cur, ks AS statistic, {_KS_P} AS p_value, p_value <= 0.05 AS drift_detected
FROM figures WHERE is_numeric
"""

DRIFT_WASSERSTEIN = f"""
WITH {_FULL_LOG_STATS}
SELECT column_name, n_ref, n_cur, distance, ref_std, wasserstein AS drift_score, drift_score >= 0.1 AS drift_detected
FROM figures WHERE is_numeric
"""

DRIFT_JENSEN_SHANNON = f"""
WITH {_FULL_LOG_STATS}
SELECT column_name, n_ref, n_cur, categories, jensen_shannon AS drift_score, drift_score >= 0.1 AS drift_detected
FROM figures WHERE NOT is_numeric
"""

DRIFT_CHI_SQUARE = f"""
WITH {_FULL_LOG_STATS}
SELECT column_name, categories - 1 AS degrees, unseen, chi_square AS statistic, {_CHI_SQUARE_P} AS p_value,
    p_value < 0.05 AS drift_detected
FROM figures WHERE column_name IN ('gender', 'subscription_type', 'contract_length')
"""

DRIFT_PROPORTION_Z = f"""
WITH {_FULL_LOG_STATS}, proportions AS (
    SELECT column_name, sum(r)::BIGINT AS n_ref, sum(c)::BIGINT AS n_cur,
        coalesce(sum(r) FILTER (category = '1'), 0) / n_ref AS share_ref,
        coalesce(sum(c) FILTER (category = '1'), 0) / n_cur AS share_cur,
        coalesce(sum(r + c) FILTER (category = '1'), 0) / (n_ref + n_cur) AS pooled,
        CASE WHEN pooled IN (0, 1) THEN 0
            ELSE (share_cur - share_ref) / sqrt(pooled * (1 - pooled) * (1 / n_ref + 1 / n_cur)) END AS z
    FROM counts WHERE column_name IN ('churned', 'prediction') AND category IN ('0', '1') GROUP BY column_name
)
SELECT * EXCLUDE (pooled), {_Z_P} AS p_value, p_value < 0.05 AS drift_detected
FROM proportions WHERE n_ref > 0 AND n_cur > 0
"""


def build_period_stats_sql(unit: str) -> str:
    """Build the :func:`build_stats_sql` CTEs comparing each week or day of the log with a copy of the baseline."""
    period = f"date_trunc('{unit}', ts)::DATE"
    samples_sql = f"""SELECT 'current' AS side, {period} AS grp, {_COLUMNS} FROM timed WHERE ts IS NOT NULL
    UNION ALL SELECT 'reference', unnest((SELECT list(DISTINCT {period}) FROM timed)), {_COLUMNS} FROM drift_baseline"""
    return f"{TIMED_LOG}, {build_stats_sql(samples_sql)}"


DRIFT_WEEKLY_BACKFILL = f"""
WITH {build_period_stats_sql("week")}
SELECT grp AS week_start, column_name, n_cur, any_distance AS drift_score, drift_score >= 0.1 AS drift_detected
FROM figures WHERE column_name NOT IN ('churned', 'prediction')
"""

_SEGMENT_STATS = build_stats_sql(
    f"""
    SELECT 'reference' AS side, [subscription_type, contract_length] AS grp, {_COLUMNS} FROM drift_baseline
    UNION ALL SELECT 'current', [subscription_type, contract_length], {_COLUMNS} FROM prediction_log"""
)

DRIFT_BY_SEGMENT = f"""
WITH {_SEGMENT_STATS}
SELECT grp[1] AS subscription_type, grp[2] AS contract_length, column_name, n_ref, n_cur,
    any_distance AS drift_score, drift_score >= 0.1 AS drift_detected
FROM figures WHERE (is_numeric OR column_name = 'gender') AND grp[1] IS NOT NULL AND grp[2] IS NOT NULL
"""

TWO_SAMPLE_SUMMARY = f"""
WITH {_FULL_LOG_STATS}, every_cell AS (
    SELECT side, column_name, CASE WHEN isfinite(cell) THEN cell END AS x
    FROM sides UNPIVOT INCLUDE NULLS (cell FOR column_name IN ({_NUMERIC_COLUMNS}))
)
SELECT side, column_name, count(*) AS row_count, count(x) AS n, min(x) AS min_value, max(x) AS max_value,
    avg(x) AS mean, stddev_samp(x) AS std
FROM every_cell GROUP BY ALL
"""

TWO_SAMPLE_HISTOGRAM = f"""
WITH {_FULL_LOG_STATS}, ranges AS (
    SELECT side, column_name, CASE WHEN min(x) = max(x) THEN 0.5 ELSE 0 END AS pad,
        min(x) - pad AS lo, max(x) + pad AS hi
    FROM numbers GROUP BY side, column_name
), binned AS (
    SELECT side, column_name, lo, hi, least(floor(50 * (x - lo) / (hi - lo)), 49)::INTEGER AS bin, x
    FROM numbers JOIN ranges USING (side, column_name)
    UNION ALL SELECT side, column_name, lo, hi, unnest(range(50))::INTEGER, NULL FROM ranges
)
SELECT side, column_name, bin, lo + bin * (hi - lo) / 50 AS lower_edge, lo + (bin + 1) * (hi - lo) / 50 AS upper_edge,
    count(x) AS n
FROM binned GROUP BY ALL
"""

RANK_BINNED_MEANS = f"""
WITH {_FULL_LOG_STATS}, placed AS (
    SELECT *, row_number() OVER (one_sample ORDER BY x) - 1 AS i, count(*) OVER one_sample AS m
    FROM numbers WINDOW one_sample AS (PARTITION BY side, column_name)
), means AS (
    SELECT side, column_name,
        (CASE WHEN m = 1 THEN 0 ELSE greatest((150 * i + m - 2) // (m - 1) - 1, 0) END)::INTEGER AS bin,
        count(*) AS n, avg(x) AS bin_mean
    FROM placed GROUP BY ALL
)
SELECT *, var_samp(bin_mean) OVER (PARTITION BY side, column_name) AS variance_of_means FROM means
"""
