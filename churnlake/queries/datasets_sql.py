"""DuckDB reference SQL for the data preparation queries."""

from churnlake.queries.lakehouse_sql import LAYERS, OUTER_WHITESPACE
from churnlake.queries.profiling_sql import CATEGORICAL_VALUES

CLEANED_EXTRACTS = """
kept AS (
    SELECT * REPLACE (
        trunc(age)::BIGINT AS age, trunc(tenure)::BIGINT AS tenure,
        trunc(support_calls)::BIGINT AS support_calls, trunc(last_interaction)::BIGINT AS last_interaction)
    FROM (FROM customer_exports WHERE COLUMNS(*) IS NOT NULL)
    WHERE list_bool_and(list_transform(
        [age, tenure, usage_frequency, support_calls, payment_delay, total_spend, last_interaction, churn],
        lambda x: isfinite(x) AND abs(x) <= 1e18))
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY row_id) = 1
), cleaned AS (
    SELECT * EXCLUDE (row_id, source_file),
        tenure / nullif(age + 1, 0) AS tenure_age_ratio,
        total_spend / nullif(usage_frequency + 1, 0) AS spend_per_usage,
        support_calls / nullif(tenure + 1, 0) AS support_calls_per_tenure,
        CASE WHEN total_spend <= (SELECT quantile_cont(total_spend, 0.25) FROM kept) THEN 'Low'
            WHEN total_spend <= (SELECT quantile_cont(total_spend, 0.5) FROM kept) THEN 'Medium'
            WHEN total_spend <= (SELECT quantile_cont(total_spend, 0.75) FROM kept) THEN 'High'
            ELSE 'Very High' END AS spending_group,
        CASE WHEN tenure <= 0 THEN NULL WHEN tenure <= 12 THEN '<1yr' WHEN tenure <= 24 THEN '1-2yr'
            WHEN tenure <= 36 THEN '2-3yr' WHEN tenure <= 100 THEN '3+yr' END AS tenure_group
    FROM kept
)"""

BUILD_FEATURE_FILE = f"""
WITH {CLEANED_EXTRACTS}
SELECT customer_id::VARCHAR AS customer_id, exported_at AS event_timestamp,
    TIMESTAMPTZ '2025-04-01 00:00:00+00' AS created_timestamp, age::DOUBLE AS age, gender,
    tenure::DOUBLE AS tenure_months, usage_frequency, support_calls::DOUBLE AS support_calls,
    payment_delay AS payment_delay_days, subscription_type, contract_length, total_spend,
    last_interaction::DOUBLE AS last_interaction_days, tenure_age_ratio, spend_per_usage, support_calls_per_tenure,
    total_spend / greatest(tenure, 1) AS avg_monthly_spend,
    least(greatest(
        payment_delay * 0.3 + support_calls / greatest(tenure, 1) * 0.2 + (1 - last_interaction / 30) * 0.5, 0), 1
    ) AS churn_risk_score,
    churn AS churned
FROM cleaned
"""

CLASS_BALANCE_WEIGHTS = f"""
WITH {LAYERS}
SELECT customer_id::VARCHAR AS customer_id, churn AS churned, count(*) OVER (PARTITION BY churn) AS class_count,
    class_count / count(*) OVER () AS class_share, 1 / (count(DISTINCT churn) OVER () * class_share) AS weight
FROM gold
"""

_TITLE_CASED = ", ".join(
    rf"""coalesce(array_to_string(list_transform(
        regexp_extract_all(regexp_replace({name}, {OUTER_WHITESPACE}, '', 'g'), '[\p{{Lu}}\p{{Ll}}]+|(?s:.)'),
        lambda run: upper(run[1]) || lower(run[2:])), ''), '') AS {name}"""
    for name in ("subscription_type", "contract_length")
)

NORMALIZE_CATEGORIES = rf"""
SELECT row_id,
    CASE WHEN gender IN ('Male', 'male') OR code = 1 THEN 'Male'
        WHEN gender IN ('Female', 'female') OR code = 0 THEN 'Female' ELSE coalesce(gender, '') END AS gender,
    {_TITLE_CASED}
FROM (
    SELECT *, CASE WHEN regexp_full_match(gender, '[+-]?[0-9]+(\.[0-9]+)?') THEN trunc(gender::DOUBLE) END AS code
    FROM customer_exports
)
"""

LABEL_ENCODE_CATEGORIES = """
WITH vocabulary AS (
    SELECT list_sort(list(DISTINCT coalesce(COLUMNS('gender|subscription_type|contract_length'), 'None')))
    FROM drift_baseline
), words (genders, subscriptions, contracts) AS (FROM vocabulary)
SELECT *, (gender_code IS NULL)::INTEGER + (subscription_code IS NULL)::INTEGER + (contract_code IS NULL)::INTEGER
    AS unseen_count
FROM (
    SELECT log_id,
        list_position((SELECT genders FROM words), coalesce(gender, 'None')) - 1 AS gender_code,
        list_position((SELECT subscriptions FROM words), coalesce(subscription_type, 'None')) - 1 AS subscription_code,
        list_position((SELECT contracts FROM words), coalesce(contract_length, 'None')) - 1 AS contract_code
    FROM prediction_log
)
"""

ONE_HOT_ENCODE_CATEGORIES = f"""
WITH {CATEGORICAL_VALUES}, kept AS (
    SELECT * FROM texts QUALIFY category > min(category) OVER (PARTITION BY column_name)
), slots AS (
    SELECT row_id, (dense_rank() OVER (
            ORDER BY list_position(['gender', 'subscription_type', 'contract_length'], column_name), category
        ) - 1)::INTEGER AS slot, column_name || '_' || category AS indicator
    FROM kept
)
SELECT *, max(slot) OVER () + 1 AS width FROM slots
"""
