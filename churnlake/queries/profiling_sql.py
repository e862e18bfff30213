"""DuckDB reference SQL for the profiling queries."""

_NUMERIC_VALUES = """
cells AS (
    SELECT row_id, label, column_name, CASE WHEN isfinite(cell) THEN cell END AS x
    FROM (SELECT *, churn AS label FROM customer_exports) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        age, tenure, usage_frequency, support_calls, payment_delay, total_spend, last_interaction, churn))
)"""

CATEGORICAL_VALUES = """
texts AS (
    SELECT row_id, churn, column_name, category
    FROM customer_exports UNPIVOT (category FOR column_name IN (gender, subscription_type, contract_length))
)"""

NULL_AND_TYPE_PROFILE = """
SELECT source_file, column_name,
    CASE WHEN column_name = 'customer_id' THEN 'bigint'
        WHEN column_name IN ('gender', 'subscription_type', 'contract_length') THEN 'string'
        ELSE 'double' END AS data_type,
    CASE WHEN data_type = 'string' THEN 'categorical' ELSE 'numeric' END AS kind,
    count(*) AS row_count,
    count(*) FILTER (cell IS NULL OR (cell LIKE '%nan' AND column_name NOT IN (
        'gender', 'subscription_type', 'contract_length'))) AS null_count,
    100 * null_count / row_count AS null_pct
FROM (SELECT COLUMNS(* EXCLUDE (row_id, exported_at))::VARCHAR FROM customer_exports)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE source_file)))
GROUP BY source_file, column_name
"""

NUMERIC_SUMMARY = f"""
WITH {_NUMERIC_VALUES}
SELECT column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
    quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max_value
FROM cells GROUP BY column_name
"""

CATEGORICAL_SUMMARY = f"""
WITH {CATEGORICAL_VALUES}, counts AS (SELECT column_name, category, count(*) AS freq FROM texts GROUP BY ALL)
SELECT *, (sum(freq) OVER each_column)::BIGINT AS non_null, count(*) OVER each_column AS n_distinct,
    freq / non_null AS share, row_number() OVER (each_column ORDER BY freq DESC, category) = 1 AS is_top
FROM counts WINDOW each_column AS (PARTITION BY column_name)
"""

_IQR_FENCES = f"""
{_NUMERIC_VALUES}, grouped AS (
    SELECT column_name, 'all' AS churn_group, x FROM cells WHERE column_name <> 'churn'
    UNION ALL SELECT column_name, label::INTEGER::VARCHAR, x FROM cells
    WHERE label IN (0, 1) AND column_name IN ('age', 'tenure', 'payment_delay', 'total_spend')
), fences AS (
    SELECT column_name, churn_group, count(x) AS n,
        quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM grouped GROUP BY column_name, churn_group
), fenced AS (
    SELECT *, x BETWEEN lower_fence AND upper_fence AS inside
    FROM grouped JOIN fences USING (column_name, churn_group) WHERE x IS NOT NULL
)"""

IQR_OUTLIER_REPORT = f"""
WITH {_IQR_FENCES}
SELECT column_name, n, q1, q3, lower_fence, upper_fence,
    count(*) FILTER (NOT inside) AS outliers, 100 * avg((NOT inside)::INTEGER) AS outlier_pct
FROM fenced WHERE churn_group = 'all' AND column_name <> 'last_interaction' GROUP BY ALL
"""

BOX_STATS_BY_CHURN = f"""
WITH {_IQR_FENCES}
SELECT column_name, churn_group, n, q1, median, q3, min(x) FILTER (inside) AS whisker_low,
    max(x) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS outliers
FROM fenced GROUP BY ALL
"""

CORRELATION_MATRIX = f"""
WITH {_NUMERIC_VALUES}
SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.x + b.x) AS n,
    nullif(corr(a.x, b.x), 'NaN'::DOUBLE) AS correlation
FROM cells a JOIN cells b USING (row_id) GROUP BY ALL
"""

CHURN_CROSSTABS = f"""
WITH {CATEGORICAL_VALUES}
SELECT column_name, category, count(*) FILTER (churn = 0) AS active, count(*) FILTER (churn = 1) AS churned,
    avg(churn) AS churn_rate
FROM texts WHERE churn IN (0, 1) GROUP BY ALL
"""

SUPPORT_CALLS_BINNED_CHURN = """
WITH calls AS (
    SELECT churn, min(support_calls) OVER () AS lo, max(support_calls) OVER () AS hi,
        CASE WHEN hi = lo THEN 0 ELSE greatest(ceil(5 * (support_calls - lo) / (hi - lo)) - 1, 0) END AS own_bin
    FROM customer_exports WHERE isfinite(support_calls)
)
SELECT bin, lo + bin * (hi - lo) / 5 AS lower_edge, lo + (bin + 1) * (hi - lo) / 5 AS upper_edge,
    count(*) FILTER (own_bin = bin AND churn = 0) AS active, count(*) FILTER (own_bin = bin AND churn = 1) AS churned
FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS bin FROM calls) GROUP BY ALL
"""
