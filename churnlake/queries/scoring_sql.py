"""DuckDB reference SQL for the request validation queries. Scoring needs a fitted model and has no SQL equivalent."""

from churnlake.queries.lakehouse_sql import JSON_NUMBER

_FIELDS = """
fields (place, name, gold, low, high, serving_low, serving_high, allowed) AS (VALUES
    (1, 'Age', 'age', 18, 65, 18, 100, NULL),
    (2, 'Gender', 'gender', NULL, NULL, NULL, NULL, ['Male', 'Female']),
    (3, 'Tenure', 'tenure_months', 1, 60, 0, 72, NULL),
    (4, 'Usage_Frequency', 'usage_frequency', 1, 30, 0, 30, NULL),
    (5, 'Support_Calls', 'support_calls', 0, 10, 0, 20, NULL),
    (6, 'Payment_Delay', 'payment_delay_days', 0, 30, 0, 60, NULL),
    (7, 'Subscription_Type', 'subscription_type', NULL, NULL, NULL, NULL, ['Basic', 'Standard', 'Premium']),
    (8, 'Contract_Length', 'contract_length', NULL, NULL, NULL, NULL, ['Monthly', 'Quarterly', 'Annual']),
    (9, 'Total_Spend', 'total_spend', 100, 1000, 0, 10000, NULL),
    (10, 'Last_Interaction', 'last_interaction_days', 1, 30, 0, 365, NULL)
)"""

_MEMBER_VALUES = f"""
    json_type(member) AS kind, CASE WHEN kind = 'VARCHAR' THEN member ->> '$' END AS word,
    CASE WHEN regexp_full_match(member ->> '$', {JSON_NUMBER}) THEN (member ->> '$')::DOUBLE END AS x"""

REQUEST_CONTRACT_VIOLATIONS = f"""
WITH {_FIELDS}, bodies AS (
    SELECT request_id, try_cast(body AS JSON) AS doc, CASE WHEN endpoint = 'single' THEN [doc]
        WHEN json_array_length(doc) > 0 THEN json_extract(doc, '$[*]') ELSE [NULL] END AS docs
    FROM scoring_requests WHERE endpoint IN ('single', 'batch')
), records AS (
    SELECT request_id, (generate_subscripts(docs, 1) - 1)::INTEGER AS record_no, unnest(docs) AS doc FROM bodies
), members AS (
    SELECT *, json_extract(doc, '$.' || name) AS member, {_MEMBER_VALUES}
    FROM (SELECT *, unnest(range(1, 11)) AS place FROM records WHERE json_type(doc) = 'OBJECT')
    JOIN fields USING (place)
)
SELECT request_id, record_no, name AS field,
    CASE WHEN NOT json_exists(doc, '$.' || name) THEN 'missing' WHEN coalesce(kind, 'NULL') = 'NULL' THEN 'null'
        WHEN allowed IS NOT NULL THEN CASE WHEN list_contains(allowed, word) IS NOT TRUE THEN 'category' END
        WHEN x IS NULL THEN 'not_number' WHEN x <> trunc(x) AND name <> 'Total_Spend' THEN 'not_whole'
        WHEN x NOT BETWEEN low AND high THEN 'range' END AS violation
FROM members WHERE violation IS NOT NULL
UNION ALL SELECT request_id, record_no, 'body', 'malformed' FROM records WHERE json_type(doc) IS DISTINCT FROM 'OBJECT'
"""

_RESOLVED = f"""
{_FIELDS}, singles AS (
    SELECT request_id, try_cast(body AS JSON) AS doc, json_keys(doc) AS names
    FROM scoring_requests WHERE endpoint = 'single'
), spelled AS (
    SELECT *, CASE WHEN list_contains(names, name) THEN name
        ELSE coalesce(list_filter(names, lambda given: lower(given) = lower(name))[-1], gold) END AS spelling
    FROM (SELECT *, unnest(range(1, 11)) AS place FROM singles WHERE json_type(doc) = 'OBJECT')
    JOIN fields USING (place)
), members AS (
    SELECT *, NOT list_contains(names, spelling) AS absent, json_extract(doc, '$.' || spelling) AS member,
        {_MEMBER_VALUES}
    FROM spelled
)"""

RESOLVE_REQUEST_ALIASES = f"""
WITH {_RESOLVED}
SELECT request_id, max(x) FILTER (place = 1) AS age, max(word) FILTER (place = 2) AS gender,
    max(x) FILTER (place = 3) AS tenure_months, max(x) FILTER (place = 4) AS usage_frequency,
    max(x) FILTER (place = 5) AS support_calls, max(x) FILTER (place = 6) AS payment_delay_days,
    max(word) FILTER (place = 7) AS subscription_type, max(word) FILTER (place = 8) AS contract_length,
    max(x) FILTER (place = 9) AS total_spend, max(x) FILTER (place = 10) AS last_interaction_days,
    (count(*) FILTER (absent))::INTEGER AS missing_count
FROM members GROUP BY request_id
"""

SERVING_FIRST_ERROR = f"""
WITH {_RESOLVED}, failures AS (
    SELECT request_id, gold AS field, CASE WHEN absent THEN 'missing'
        WHEN allowed IS NOT NULL THEN CASE WHEN
            list_contains(allowed || list_transform(allowed, lambda one: lower(one)), word) IS NOT TRUE
            THEN 'category' END
        WHEN kind NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN 'not_number'
        WHEN x NOT BETWEEN serving_low AND serving_high THEN 'range' END AS failure
    FROM members WHERE failure IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY request_id ORDER BY CASE WHEN absent THEN 0 WHEN allowed IS NULL THEN 1 ELSE 2 END, place) = 1
)
SELECT request_id, CASE WHEN json_type(doc) = 'OBJECT' THEN failure ELSE 'malformed' END AS error, field
FROM singles LEFT JOIN failures USING (request_id)
"""
