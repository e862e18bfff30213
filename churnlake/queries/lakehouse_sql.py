"""DuckDB reference SQL for the lakehouse queries."""

from churnlake.schemas import LONG, SNAPSHOT, CATEGORICAL_FEATURES

LAYERS = """
latest AS (
    SELECT * FROM customer_events
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY created_at DESC NULLS LAST, seq DESC) = 1
), silver AS (
    SELECT * FROM latest
    WHERE age BETWEEN 18 AND 100 AND tenure BETWEEN 0 AND 120
      AND total_spend > 0 AND NOT isnan(total_spend) AND churn IS NOT NULL
), gold AS (
    SELECT * FROM silver WHERE created_at IS NOT NULL
)"""

JSON_NUMBER = r"'-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?'"
OUTER_WHITESPACE = r"'^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$'"

REQUESTED_IDS = f"""
requested AS (
    SELECT request_id, CASE WHEN json_type(try_cast(body AS JSON), '$.customer_id') = 'VARCHAR' THEN
        nullif(regexp_replace(body ->> '$.customer_id', {OUTER_WHITESPACE}, '', 'g'), '') END AS id
    FROM scoring_requests WHERE endpoint = 'customer_id'
)"""

_GOLD_FILTER = """created_at IS NOT NULL AND age BETWEEN 18 AND 100 AND tenure BETWEEN 0 AND 120
    AND total_spend > 0 AND NOT isnan(total_spend) AND churn IS NOT NULL"""

_GOLD_FEATURES = """
    age::FLOAT AS age, gender, tenure::FLOAT AS tenure_months, usage_frequency::FLOAT AS usage_frequency,
    support_calls::FLOAT AS support_calls, payment_delay::FLOAT AS payment_delay_days, subscription_type,
    contract_length, total_spend, last_interaction::FLOAT AS last_interaction_days"""

_INTEGER_COLUMNS = [field.name for field in SNAPSHOT if field.dataType == LONG]
_INTEGER_FIELDS = ", ".join(
    f"CASE WHEN regexp_full_match(doc ->> '{name}', {JSON_NUMBER}) THEN "
    f"try_cast(trunc(try_cast(doc ->> '{name}' AS DECIMAL(38, 18))) AS BIGINT) END AS {name}"
    for name in _INTEGER_COLUMNS
)
_TEXT_FIELDS = ", ".join(
    f"""CASE WHEN json_type(doc, '{name}') = 'DOUBLE' THEN regexp_extract(msg_value, '"{name}": *([-+.eE0-9]+)', 1)
        ELSE doc ->> '{name}' END AS {name}"""
    for name in CATEGORICAL_FEATURES
)
_FIRST_INVALID_FIELD = " ".join(
    f"WHEN {name} IS NULL AND ({name in _INTEGER_COLUMNS} OR (doc ->> '{name}') IS NOT NULL) THEN '{name}'"
    for name in SNAPSHOT.names
)
_DECODED = rf"""
typed AS (
    SELECT msg_offset, try_cast(msg_value AS JSON) AS doc, {_INTEGER_FIELDS}, {_TEXT_FIELDS},
        CASE WHEN regexp_full_match(doc ->> 'total_spend', {JSON_NUMBER})
            THEN try_cast(doc ->> 'total_spend' AS FLOAT) END AS total_spend,
        CASE WHEN regexp_full_match(doc ->> 'ingest_date', '\d\d\d\d-\d\d-\d\d')
            THEN try_cast(doc ->> 'ingest_date' AS DATE) END AS ingest_date,
        CASE WHEN regexp_full_match(doc ->> 'created_at', '\d\d\d\d-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
            THEN try_cast(doc ->> 'created_at' AS TIMESTAMPTZ) END AS created_at
    FROM topic_messages
), decoded AS (
    SELECT *, CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed' {_FIRST_INVALID_FIELD} END AS reason
    FROM typed
)"""
_FIELDS = ", ".join(SNAPSHOT.names)
_FIELDS_IF_ACCEPTED = ", ".join(
    f"CASE WHEN reason IS NULL THEN {name} END AS {name}" for name in SNAPSHOT.names
)

INGEST_TOPIC_TO_BRONZE = f"""
WITH {_DECODED} SELECT msg_offset, reason AS reject_reason, {_FIELDS_IF_ACCEPTED} FROM decoded
"""

BRONZE_TO_SILVER = f"WITH {LAYERS} SELECT * EXCLUDE (seq) FROM silver"

LAKEHOUSE_REFRESH_GOLD = f"""
WITH {LAYERS}
SELECT customer_id::VARCHAR AS customer_id, created_at AS event_timestamp,
    TIMESTAMPTZ '2025-04-01 00:00:00+00' AS created_timestamp, {_GOLD_FEATURES}, churn AS churned,
    (tenure / greatest(age, 1))::FLOAT AS tenure_age_ratio,
    (total_spend::DOUBLE / CASE WHEN usage_frequency < 1 THEN 1 ELSE usage_frequency END)::FLOAT AS spend_per_usage,
    (support_calls / greatest(tenure, 1))::FLOAT AS support_calls_per_tenure,
    CASE WHEN total_spend <= 250 THEN 'Low' WHEN total_spend <= 500 THEN 'Medium'
        WHEN total_spend <= 750 THEN 'High' ELSE 'Very High' END AS spending_group,
    CASE WHEN tenure = 0 THEN 'nan' WHEN tenure <= 12 THEN '<1yr' WHEN tenure <= 24 THEN '1-2yr'
        WHEN tenure <= 36 THEN '2-3yr' ELSE '3+yr' END AS tenure_group
FROM gold
"""

LAYER_RECONCILIATION = f"""
WITH {LAYERS}, marked AS (
    SELECT 'bronze' AS layer, ingest_date, customer_id FROM customer_events
    UNION ALL SELECT 'latest', ingest_date, customer_id FROM latest
    UNION ALL SELECT 'silver', ingest_date, customer_id FROM silver
    UNION ALL SELECT 'gold', ingest_date, customer_id FROM gold
)
SELECT ingest_date,
    count(*) FILTER (layer = 'bronze') AS bronze_rows,
    count(DISTINCT customer_id) AS bronze_customers,
    count(*) FILTER (layer = 'bronze') - count(*) FILTER (layer = 'latest') AS superseded_rows,
    count(*) FILTER (layer = 'latest') - count(*) FILTER (layer = 'silver') AS invalid_rows,
    count(*) FILTER (layer = 'silver') AS silver_rows,
    count(*) FILTER (layer = 'gold') AS gold_rows
FROM marked GROUP BY ingest_date
"""

MATERIALIZE_ONLINE_FEATURES = f"""
WITH runs (since, until) AS (
    VALUES (DATE '0001-01-01', DATE '2025-02-01'), ('2025-02-01', '2025-03-01'), ('2025-03-01', '2025-04-01')
), sources AS (
    SELECT * FROM customer_events JOIN runs ON ingest_date IS NULL OR ingest_date < until
    QUALIFY row_number() OVER (PARTITION BY until, customer_id ORDER BY created_at DESC NULLS LAST, seq DESC) = 1
)
SELECT customer_id::VARCHAR AS customer_id, created_at AS event_timestamp,
    timezone('UTC', until::TIMESTAMP) AS created_timestamp, {_GOLD_FEATURES}, churn AS churned
FROM sources
WHERE {_GOLD_FILTER} AND timezone('UTC', created_at) >= since AND timezone('UTC', created_at) < until
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY until DESC) = 1
"""

DAILY_REFRESH_TOPIC_TO_STORE = f"""
WITH {LAYERS}, {_DECODED}, bronze AS (
    SELECT {_FIELDS}, seq, false AS appended FROM customer_events
    UNION ALL SELECT {_FIELDS}, msg_offset, true FROM decoded WHERE reason IS NULL
), newest AS (
    SELECT * FROM bronze QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY created_at DESC NULLS LAST, appended DESC, seq DESC) = 1
), new_gold AS (
    SELECT * FROM newest WHERE {_GOLD_FILTER}
), store AS (
    SELECT {_FIELDS}, CASE WHEN customer_id NOT IN (SELECT customer_id FROM gold) THEN 'inserted'
        WHEN appended THEN 'updated' ELSE 'unchanged' END AS change
    FROM new_gold
    UNION ALL SELECT {_FIELDS}, 'stale' FROM gold WHERE customer_id NOT IN (SELECT customer_id FROM new_gold)
)
SELECT customer_id::VARCHAR AS customer_id, change, created_at AS event_timestamp, {_GOLD_FEATURES}, churn AS churned
FROM store
"""

LOOKUP_FEATURE_VIEWS = f"""
WITH {LAYERS}, {REQUESTED_IDS}
SELECT request_id, id AS customer_id,
    CASE WHEN id IS NULL THEN 'invalid_id' WHEN seq IS NULL THEN 'not_found' ELSE 'found' END AS lookup_status,
    created_at AS event_timestamp, {_GOLD_FEATURES}
FROM requested LEFT JOIN gold ON id = gold.customer_id::VARCHAR
"""

SAMPLE_CUSTOMER_IDS = f"""
WITH {LAYERS}
SELECT (row_number() OVER (ORDER BY customer_id::VARCHAR))::INTEGER AS sample_no,
    customer_id::VARCHAR AS customer_id, count(*) OVER () AS total_ids
FROM gold QUALIFY sample_no <= 10
"""
