"""Queries and updates for the model registry's versions table."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from churnlake.functions.numeric import finite_or_null
from churnlake.operators.dedup import latest_per_key
from churnlake.operators.evaluation import compare_metrics
from churnlake.operators.ordering import GroupOrder
from churnlake.operators.runs import with_latest_evaluation
from churnlake.sources.storage import materialize

CHAMPION, STAGING = "champion", "staging"


def has_alias(alias: str) -> Column:
    """Return whether a version has the alias, or null if ``aliases`` is null."""
    return F.array_contains("aliases", alias)


def is_version(version: Row | None) -> Column:
    """Return whether a row matches the given ``model_name`` and ``version``; false for ``None``."""
    if version is None:
        return F.lit(False)
    return (F.col("model_name") == version["model_name"]) & (
        F.col("version") == version["version"]
    )


def get_version_by_alias(versions_df: DataFrame, alias: str) -> Row | None:
    """Return the most recently created version with the alias, across all models."""
    return (
        versions_df.filter(has_alias(alias))
        .orderBy(F.desc("created_at"), "model_name", F.desc("version"))
        .first()
    )


def catalog(versions_df: DataFrame) -> DataFrame:
    """Return one row per model with its latest, production and aliased versions."""
    version = F.col("version")
    return versions_df.groupBy("model_name").agg(
        F.count("*").alias("version_count"),
        F.max(version).alias("latest_version"),
        F.max_by("run_id", version).alias("latest_run_id"),
        F.max_by("stage", version).alias("latest_stage"),
        F.max(F.when(F.col("stage") == "Production", version)).alias(
            "production_version"
        ),
        F.max(F.when(has_alias(CHAMPION), version)).alias("champion_version"),
        F.max(F.when(has_alias(STAGING), version)).alias("staging_version"),
        F.min("created_at").alias("first_created"),
        F.max("created_at").alias("last_created"),
    )


def compare_to_previous(versions_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Compare each evaluated version's metrics with those of the previous version of the same model."""
    evaluated_df = with_latest_evaluation(
        versions_df.select("model_name", "version", "run_id"), runs_df
    )
    version_order = GroupOrder.plan(versions_df, ["model_name"], ["version"])
    paired_df = version_order.scan(
        evaluated_df.withColumn("own", F.struct("version", "evaluation")),
        previous=["own"],
    )
    paired_df = paired_df.filter(F.isnotnull("eval_run_id")).withColumn(
        "baseline_version", F.col("own_previous.version")
    )
    keys = ["model_name", "version", "baseline_version"]
    return compare_metrics(paired_df, "own_previous.evaluation", "evaluation", keys)


def decide_promotions(
    versions_df: DataFrame,
    runs_df: DataFrame,
    champion: Row | None,
    metric_name: str = "f1_score",
    condition: Column | str = "true",
) -> DataFrame:
    """Compare each model's latest version matching ``condition`` with the ``champion`` on an evaluation metric.

    ``decision`` is ``no_metric`` if the candidate has no score, ``eligible`` if it is strictly better or
    there is no champion score, and ``not_better`` otherwise. The best eligible candidate is ``promoted``.
    """
    candidates_df = latest_per_key(
        versions_df.filter(condition), ["model_name"], ["version"]
    )
    candidates_df = candidates_df.withColumn("is_candidate", F.lit(True))
    champion_df = versions_df.filter(is_version(champion)).withColumn(
        "is_candidate", F.lit(False)
    )
    scored_df = materialize(
        with_latest_evaluation(candidates_df.unionByName(champion_df), runs_df).select(
            "model_name",
            "version",
            "is_candidate",
            finite_or_null(F.col("evaluation")[metric_name]).alias("candidate_score"),
        )
    )
    score = F.col("candidate_score")
    champion_score = F.lit(
        scored_df.filter(~F.col("is_candidate")).agg(F.max(score)).first()[0]
    ).cast("double")
    is_eligible = score.isNotNull() & (
        champion_score.isNull() | (score > champion_score)
    )
    candidates_df = scored_df.filter("is_candidate").drop("is_candidate")
    best_candidate = (
        candidates_df.filter(is_eligible).orderBy(score.desc(), "model_name").first()
    )
    decision = (
        F.when(score.isNull(), "no_metric")
        .when(is_eligible, "eligible")
        .otherwise("not_better")
    )
    return candidates_df.withColumns(
        {
            "champion_score": champion_score,
            "decision": decision,
            "promoted": is_version(best_candidate),
        }
    )


def diff_aliases(
    before_df: DataFrame, after_df: DataFrame, promoted: Row | None
) -> DataFrame:
    """Return the post-promotion registry with each version's aliases as a sorted string and its ``change``."""

    def was_removed(alias: str) -> Column:
        return F.array_contains("earlier", alias) & ~has_alias(alias).eqNullSafe(True)

    change = (
        F.when(is_version(promoted), "promoted")
        .when(was_removed(CHAMPION), "demoted")
        .when(was_removed(STAGING), "unstaged")
    )
    aliases_str = F.concat_ws(",", F.sort_array(F.array_distinct("aliases")))
    previous_aliases_df = before_df.select(
        "model_name", "version", F.col("aliases").alias("earlier")
    )
    return after_df.join(previous_aliases_df, ["model_name", "version"]).select(
        *after_df.drop("aliases").columns,
        aliases_str.alias("aliases"),
        change.otherwise("unchanged").alias("change")
    )


def remove_alias(versions_df: DataFrame, alias: str, condition: Column) -> DataFrame:
    """Remove an alias from the versions matching ``condition``."""
    return versions_df.withColumn(
        "aliases",
        F.when(condition, F.array_remove("aliases", alias)).otherwise(F.col("aliases")),
    )


def with_alias(versions_df: DataFrame, alias: str, target_version: Row) -> DataFrame:
    """Assign an alias to ``target_version`` and remove it from all other versions of the same model."""
    updated_aliases = F.array_append(F.coalesce("aliases", F.array()), alias)
    cleared_df = remove_alias(
        versions_df, alias, F.col("model_name") == target_version["model_name"]
    )
    return cleared_df.withColumn(
        "aliases",
        F.when(is_version(target_version), updated_aliases).otherwise(F.col("aliases")),
    )
