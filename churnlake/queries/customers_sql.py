"""DuckDB reference SQL for the customer reports."""

from churnlake.queries.lakehouse_sql import LAKEHOUSE_REFRESH_GOLD, LAYERS

CHURN_BY_CONTRACT_AND_TENURE = f"""
SELECT contract_length, tenure_group, count(*) AS customers,
    count(*) FILTER (g.churned = 1) AS churned, count(*) FILTER (g.churned <> 1) AS active,
    100 * avg((g.churned = 1)::INTEGER) AS churn_pct, 100 * avg((g.churned <> 1)::INTEGER) AS active_pct
FROM ({LAKEHOUSE_REFRESH_GOLD}) g GROUP BY contract_length, tenure_group
"""

DUPLICATE_COUNTS = """
WITH sizes (key_set, n) AS (
    SELECT 'customer', count(*) FROM customer_events GROUP BY customer_id
    UNION ALL SELECT 'snapshot', count(*) FROM customer_events GROUP BY customer_id, created_at
    UNION ALL SELECT 'content', count(*) FROM customer_events
    GROUP BY age, gender, tenure, usage_frequency, support_calls, payment_delay, subscription_type, contract_length,
        total_spend, last_interaction, churn
    UNION ALL SELECT 'whole_row', n FROM (SELECT *, count(*) AS n FROM customer_events GROUP BY ALL)
    UNION ALL SELECT unnest(['customer', 'snapshot', 'content', 'whole_row']), 0
)
SELECT key_set, sum(n)::BIGINT AS row_count, count(*) FILTER (n > 0) AS distinct_count,
    row_count - distinct_count AS duplicate_count, count(*) FILTER (n > 1) AS repeated_keys, max(n) AS largest_group
FROM sizes GROUP BY key_set
"""

REPEATED_CUSTOMER_ROWS = """
SELECT *, count(*) OVER (PARTITION BY customer_id) AS copies FROM customer_events QUALIFY copies > 1
"""

RULE_SET_AGREEMENT = f"""
WITH {LAYERS}, flags AS (
    SELECT customer_id IN (SELECT customer_id FROM silver) AS passes_silver,
        (age BETWEEN 18 AND 65 AND tenure BETWEEN 1 AND 60 AND usage_frequency BETWEEN 1 AND 30
            AND support_calls BETWEEN 0 AND 10 AND payment_delay BETWEEN 0 AND 30
            AND total_spend BETWEEN 100 AND 1000 AND last_interaction BETWEEN 1 AND 30
            AND gender IN ('Male', 'Female') AND subscription_type IN ('Basic', 'Standard', 'Premium')
            AND contract_length IN ('Monthly', 'Quarterly', 'Annual')) IS TRUE AS passes_request,
        ((age BETWEEN 18 AND 100 AND tenure BETWEEN 0 AND 72 AND usage_frequency BETWEEN 0 AND 30
            AND support_calls BETWEEN 0 AND 20 AND payment_delay BETWEEN 0 AND 60
            AND total_spend BETWEEN 0 AND 10000 AND last_interaction BETWEEN 0 AND 365) IS NOT FALSE
            AND gender IN ('Male', 'Female', 'male', 'female')
            AND subscription_type IN ('Basic', 'Standard', 'Premium', 'basic', 'standard', 'premium')
            AND contract_length IN ('Monthly', 'Quarterly', 'Annual', 'monthly', 'quarterly', 'annual')
        ) IS TRUE AS passes_serving
    FROM latest
)
SELECT *, count(*) AS customers, count(*) / (SELECT count(*) FROM flags) AS share
FROM flags GROUP BY passes_silver, passes_request, passes_serving
"""

_TERMS = """
terms AS (
    SELECT customer_id::VARCHAR AS customer_id,
        0.03 * support_calls::DOUBLE AS support_calls, payment_delay / 150 AS payment_delay,
        0.15 * (1 - usage_frequency / 30) AS usage_frequency, 0.1 * (1 - least(tenure, 36) / 36) AS tenure,
        (CASE contract_length WHEN 'Monthly' THEN 0.1 WHEN 'Annual' THEN -0.1 ELSE 0 END)::DOUBLE AS contract_length
    FROM gold
)"""
_TOTAL = (
    "0.18 + support_calls + payment_delay + usage_frequency + tenure + contract_length"
)

RULE_PROPENSITY_SCORES = f"""
WITH {LAYERS}, {_TERMS}
SELECT customer_id,
    CASE WHEN {_TOTAL} IS NOT NULL THEN round(least(greatest({_TOTAL}, 0.05), 0.95), 6) END AS propensity,
    (propensity >= 0.5)::BIGINT AS prediction, ['ACTIVE', 'CHURN'][prediction + 1] AS outcome
FROM terms
"""

SHAPLEY_RULE_ATTRIBUTION = f"""
WITH {LAYERS}, {_TERMS}, long AS (
    SELECT *, avg(term) OVER (PARTITION BY feature) AS mean, 1 << (dense_rank() OVER (ORDER BY feature) - 1) AS flag
    FROM (UNPIVOT (FROM terms WHERE {_TOTAL} IS NOT NULL)
        ON COLUMNS(* EXCLUDE customer_id) INTO NAME feature VALUE term)
), worths AS (
    SELECT customer_id, feature, coalition, (coalition & flag) > 0 AS inside, bit_count(coalition)::INTEGER AS members,
        least(greatest(0.18 + sum(CASE WHEN (coalition & flag) > 0 THEN term ELSE mean END)
            OVER (PARTITION BY customer_id, coalition), 0.05), 0.95) AS worth
    FROM (SELECT *, unnest(range(32)) AS coalition FROM long)
)
SELECT customer_id, feature,
    sum(worth * CASE WHEN inside THEN factorial(members - 1) * factorial(5 - members)
        ELSE -factorial(members) * factorial(4 - members) END) / 120 AS attribution,
    max(worth) FILTER (coalition = 0) AS base_value, max(worth) FILTER (coalition = 31) AS propensity
FROM worths GROUP BY customer_id, feature
"""
