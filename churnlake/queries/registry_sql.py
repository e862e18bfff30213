"""DuckDB reference SQL for the training run and model version queries."""

_EVALUATIONS = """
evaluations AS (
    SELECT tags['source_run_id'] AS run_id, training_runs.run_id AS eval_run_id,
        map_from_entries(list_filter(map_entries(metrics), lambda entry: isfinite(entry.value))) AS scores
    FROM training_runs WHERE status = 'FINISHED'
    QUALIFY row_number() OVER (
        PARTITION BY tags['source_run_id'] ORDER BY end_time DESC NULLS LAST, training_runs.run_id) = 1
)"""

SELECT_CHAMPION_RUN = """
WITH counting AS (
    SELECT experiment[7:] AS family, run_id, start_time, metrics['training_f1_score'] AS training_f1_score,
        list_position(['churn_logistic_regression', 'churn_decision_tree', 'churn_random_forest', 'churn_boost_fixed',
            'churn_boost_balanced', 'churn_boost_best_f1'], experiment) AS family_order
    FROM training_runs
    WHERE status = 'FINISHED' AND tags['task'] = 'churn_prediction' AND isfinite(training_f1_score)
        AND start_time >= TIMESTAMPTZ '2025-03-29 21:00:00+00' AND family_order > 0
), best AS (
    SELECT *, count(*) OVER (PARTITION BY family) AS candidates FROM counting
    QUALIFY row_number() OVER (PARTITION BY family ORDER BY training_f1_score DESC, start_time DESC, run_id) = 1
)
SELECT family, run_id, training_f1_score, candidates,
    row_number() OVER (ORDER BY training_f1_score DESC, family_order) = 1 AS is_champion
FROM best
"""

PROMOTE_MODEL_VERSIONS = f"""
WITH {_EVALUATIONS}, scored AS (
    SELECT *, scores['f1_score'] AS f1 FROM model_versions LEFT JOIN evaluations USING (run_id)
), candidates AS (
    SELECT model_name, version, f1 AS candidate_f1, (
        SELECT f1 FROM scored WHERE list_contains(aliases, 'champion')
        ORDER BY created_at DESC, model_name, version DESC LIMIT 1
    ) AS champion_f1
    FROM scored QUALIFY version = max(version) OVER (PARTITION BY model_name)
)
SELECT *, CASE WHEN candidate_f1 IS NULL THEN 'no_metric'
        WHEN champion_f1 IS NULL OR champion_f1 < candidate_f1 THEN 'eligible' ELSE 'not_better' END AS decision,
    decision = 'eligible' AND row_number() OVER (ORDER BY candidate_f1 DESC NULLS LAST, model_name) = 1 AS promoted
FROM candidates
"""

FORCE_PROMOTE_VERSION = f"""
WITH standing AS (
    SELECT model_name, version, true AS stood FROM model_versions WHERE list_contains(aliases, 'champion')
    ORDER BY created_at DESC, model_name, version DESC LIMIT 1
), chosen AS (
    SELECT model_name, version AS chosen FROM ({PROMOTE_MODEL_VERSIONS}) JOIN model_versions USING (model_name, version)
    WHERE decision = 'not_better' AND model_name <> (SELECT model_name FROM standing)
    ORDER BY created_at DESC, model_name LIMIT 1
), changed AS (
    SELECT *, list_filter(coalesce(aliases, []), lambda name: (chosen IS NOT NULL AND name IN ('staging', 'champion'))
        OR (stood AND forced AND name = 'champion')) AS lost
    FROM (SELECT *, EXISTS (FROM chosen) AS forced FROM model_versions)
    LEFT JOIN chosen USING (model_name) LEFT JOIN standing USING (model_name, version)
)
SELECT model_name, version, run_id, stage, created_at,
    coalesce(array_to_string(list_sort(list_distinct(list_append(
        list_filter(coalesce(changed.aliases, []), lambda name: NOT list_contains(lost, name)),
        CASE WHEN version = chosen THEN 'champion' END))), ','), '') AS aliases,
    CASE WHEN version = chosen THEN 'promoted' WHEN list_contains(lost, 'champion') THEN 'demoted'
        WHEN list_contains(lost, 'staging') THEN 'unstaged' ELSE 'unchanged' END AS change
FROM changed
"""

THRESHOLD_GATE = f"""
WITH {_EVALUATIONS}, gated AS (
    SELECT run_id, eval_run_id, scores['accuracy_score'] AS accuracy_score, scores['f1_score'] AS f1_score,
        list_count([accuracy_score, f1_score])::INTEGER AS checked,
        ((accuracy_score < 0.8) IS TRUE)::INTEGER + ((f1_score < 0.8) IS TRUE)::INTEGER AS failed, failed = 0 AS passed
    FROM evaluations
)
SELECT * FROM (SELECT run_id FROM training_runs WHERE tags['task'] = 'churn_prediction') LEFT JOIN gated USING (run_id)
"""

COMPARE_VERSIONS_TO_PREVIOUS = f"""
WITH {_EVALUATIONS}, paired AS (
    SELECT model_name, version, eval_run_id, scores,
        lag(version) OVER history AS baseline_version, lag(scores) OVER history AS baseline_scores
    FROM model_versions LEFT JOIN evaluations USING (run_id)
    WINDOW history AS (PARTITION BY model_name ORDER BY version)
)
SELECT model_name, version, baseline_version, metric, baseline_scores[metric] AS baseline,
    coalesce(scores[metric], 0) AS candidate, candidate - baseline AS improvement,
    CASE WHEN baseline = 0 THEN 0 ELSE 100 * improvement / baseline END AS improvement_pct
FROM (SELECT *, unnest(map_keys(baseline_scores)) AS metric FROM paired WHERE eval_run_id IS NOT NULL)
"""

SEARCH_RUNS = """
SELECT experiment, (row_number() OVER (
        PARTITION BY experiment ORDER BY metrics['test_accuracy'] DESC, start_time DESC, run_id))::INTEGER AS place,
    run_id, start_time, metrics['test_accuracy'] AS test_accuracy,
    tags['model_family'] AS model_family, params['max_depth'] AS max_depth
FROM training_runs WHERE status = 'FINISHED' AND isfinite(test_accuracy) AND test_accuracy > 0.8 QUALIFY place <= 100
"""

BEST_RUN_PER_EXPERIMENT = """
WITH logged AS (
    SELECT experiment, run_id, start_time, unnest(map_keys(metrics)) AS metric, unnest(map_values(metrics)) AS x
    FROM training_runs
)
SELECT experiment, metric, direction, run_id, x AS best_value, count(*) OVER contest AS runs
FROM (SELECT *, unnest(['max', 'min']) AS direction FROM logged WHERE isfinite(x))
WINDOW contest AS (PARTITION BY experiment, metric, direction)
QUALIFY row_number() OVER (contest ORDER BY CASE direction WHEN 'max' THEN -x ELSE x END, start_time DESC, run_id) = 1
"""

MODEL_VERSION_CATALOG = """
SELECT model_name, count(*) AS version_count, max(version) AS latest_version,
    last(run_id ORDER BY version) AS latest_run_id, last(stage ORDER BY version) AS latest_stage,
    max(version) FILTER (stage = 'Production') AS production_version,
    max(version) FILTER (list_contains(aliases, 'champion')) AS champion_version,
    max(version) FILTER (list_contains(aliases, 'staging')) AS staging_version,
    min(created_at) AS first_created, max(created_at) AS last_created
FROM model_versions GROUP BY model_name
"""

EARLY_STOPPING_FROM_CURVES = """
WITH listed AS (
    SELECT run_id, unnest(curve) AS point, generate_subscripts(curve, 1) AS place FROM training_runs
), points AS (
    SELECT run_id, 'f1' AS metric, point.iter, place, point.f1 AS x, point.f1 AS merit FROM listed
    UNION ALL SELECT run_id, 'logloss', point.iter, place, point.logloss, -point.logloss FROM listed
), records AS (
    SELECT *, row_number() OVER walk AS step,
        (merit <= max(merit) OVER (walk ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) IS NOT TRUE AS better
    FROM points WHERE iter IS NOT NULL AND isfinite(x) WINDOW walk AS (PARTITION BY run_id, metric ORDER BY iter, place)
), states AS (
    SELECT run_id, metric, step, max(iter) FILTER (better) OVER walk AS best_iter,
        arg_max(x, merit) OVER walk AS best_value, iter AS last_iter, NOT better AND iter - best_iter >= 50 AS stopped
    FROM records WINDOW walk AS (PARTITION BY run_id, metric ORDER BY step)
)
SELECT * EXCLUDE (step) FROM states
QUALIFY row_number() OVER (
    PARTITION BY run_id, metric ORDER BY stopped DESC, CASE WHEN stopped THEN step ELSE -step END) = 1
"""
