"""Parse the job scheduler's StatsD packets, map metric names to labels and build reports."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlake.config import PRESETS_DIR, read_settings
from churnlake.functions.logic import first_match, evaluate_once
from churnlake.functions.text import UNSIGNED_DECIMAL, matches
from churnlake.functions.times import HOUR, floor_time, timestamp_literal
from churnlake.operators.joins import join_group_columns
from churnlake.operators.ordering import compute_running_totals
from churnlake.operators.quantiles import compute_exact_quantiles
from churnlake.sources.storage import materialize

# Mapped metric names used by the reports.
TASK_FINISH = "airflow_task_finish_total"
RUN_DURATION = "airflow_dagrun_duration_seconds"
SCHEDULE_DELAY = "airflow_dagrun_schedule_delay_seconds"

_PACKET_PATTERN = rf"[^:\p{{IsWhite_Space}}]++:{UNSIGNED_DECIMAL}\|(?:c|g|ms)"


@dataclass(frozen=True)
class MappingRule:
    """Maps dotted names matching the ``match`` pattern to ``metric``. Each ``<label>`` captures one segment."""

    match: str
    metric: str
    labels: Mapping[str, str] = field(default_factory=dict)

    @property
    def captures(self) -> dict[str, int]:
        """Mapping of each captured label to its segment index in the name."""
        return {
            part[1:-1]: index
            for index, part in enumerate(self.match.split("."))
            if part.startswith("<")
        }

    def fits(self, name: Column) -> Column:
        """Return whether a name matches the rule. A prefix check short-circuits the regex for most names."""
        pattern = r"\.".join(
            "[^.]+" if part.startswith("<") else re.escape(part)
            for part in self.match.split(".")
        )
        return name.startswith(self.match.partition("<")[0]) & matches(name, pattern)


def load_mapping(
    path: Path | str = PRESETS_DIR / "statsd_mapping.toml",
) -> list[MappingRule]:
    """Load rules from a mapping file, defaulting to the job scheduler preset."""
    return [MappingRule(**rule) for rule in read_settings(path)["rules"]]


def map_packets(packets_df: DataFrame, rules: Sequence[MappingRule]) -> DataFrame:
    """Parse each ``NAME:NUMBER|TYPE`` line and apply the first matching rule, dropping malformed lines.

    The result has ``metric``, one column per rule label, and the packet's ``name``, ``kind``, raw
    ``number`` and parsed ``amount`` (in seconds for timers). If no rule matches, the metric is
    the packet name with dots replaced by underscores.
    """
    name = F.col("name")
    payload = F.substring_index("line", ":", -1)
    parsed_df = (
        packets_df.filter(matches("line", _PACKET_PATTERN))
        .withColumn("name", F.substring_index("line", ":", 1))
        .withColumn(
            "rule",
            evaluate_once(
                first_match(
                    (rule.fits(name), index) for index, rule in enumerate(rules)
                )
            ),
        )
        .withColumns(
            {
                "number": F.substring_index(payload, "|", 1),
                "kind": F.substring_index(payload, "|", -1),
            }
        )
    )

    def lookup_by_rule(values: list, dtype: str = "string") -> Column:
        return F.get(F.lit(values).cast(f"array<{dtype}>"), "rule")

    def extract_label(label: str) -> Column:
        segment_index = lookup_by_rule(
            [rule.captures.get(label) for rule in rules], "int"
        )
        segment = F.substring_index(
            F.call_function("substring_index", name, F.lit("."), segment_index + 1),
            ".",
            -1,
        )
        return F.coalesce(
            segment, lookup_by_rule([rule.labels.get(label) for rule in rules])
        ).alias(label)

    labels = dict.fromkeys(
        label for rule in rules for label in (*rule.captures, *rule.labels)
    )
    metric = F.coalesce(
        lookup_by_rule([rule.metric for rule in rules]),
        F.replace(name, F.lit("."), F.lit("_")),
    )
    amount = F.col("number").try_cast("double") / F.when(
        F.col("kind") == "ms", 1000
    ).otherwise(1)
    packet_cols = ("name", "kind", "number", amount.alias("amount"))
    return parsed_df.select(
        "packet_id",
        "ts",
        metric.alias("metric"),
        *map(extract_label, labels),
        *packet_cols,
    )


def rank_task_failures(
    metrics_df: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Rank tasks that failed in ``(start, end]`` by their ``failures`` count. Ties share the same ``place``."""
    in_period = (F.col("ts") > timestamp_literal(start)) & (
        F.col("ts") <= timestamp_literal(end)
    )
    is_valid_counter = (F.col("kind") == "c") & matches("number", "[0-9]{1,9}")
    failures_df = materialize(
        metrics_df.filter(
            in_period
            & is_valid_counter
            & (F.col("metric") == TASK_FINISH)
            & (F.col("status") == "failed")
        )
        .groupBy("dag_id", "task_id")
        .agg(F.sum(F.col("number").cast("long")).alias("failures"))
        .filter(F.col("failures") > 0)
    )
    running_counts_df = compute_running_totals(
        failures_df.groupBy("failures").count(), [], ["failures"], ["count"]
    )
    ranks_df = running_counts_df.select(
        "failures", (F.col("count_total") - F.col("count_running") + 1).alias("place")
    )
    return join_group_columns(failures_df, ranks_df, ["failures"])


def compute_task_finish_rates(metrics_df: DataFrame, window_seconds: int) -> DataFrame:
    """Compute successful and failed tasks per second for each job and epoch-aligned window."""
    finished_df = metrics_df.filter(
        (F.col("metric") == TASK_FINISH) & (F.col("kind") == "c")
    )
    rates = (
        (
            F.sum(F.when(F.col("status") == status, F.col("amount")).otherwise(0.0))
            / window_seconds
        ).alias(f"{status}_rate")
        for status in ("success", "failed")
    )
    return finished_df.groupBy(
        floor_time("ts", window_seconds).alias("window_start"), "dag_id"
    ).agg(*rates)


def compute_run_statistics(metrics_df: DataFrame) -> DataFrame:
    """Compute run counts by status and the exact p95 of successful run duration and schedule delay per hour and job."""
    timers_df = metrics_df.filter(
        (F.col("kind") == "ms") & F.col("metric").isin(RUN_DURATION, SCHEDULE_DELAY)
    )
    values_df = timers_df.filter(F.col("dag_id").isNotNull()).select(
        floor_time("ts", HOUR).alias("hour_start"),
        "dag_id",
        F.coalesce("status", F.lit("delay")).alias("timer"),
        F.col("amount").alias("value"),
    )

    def get_timer_stat(timer: str, stat_col: str) -> Column:
        return F.max(F.when(F.col("timer") == timer, F.col(stat_col)))

    return (
        compute_exact_quantiles(
            values_df, ["hour_start", "dag_id", "timer"], {"p95": 0.95}
        )
        .groupBy("hour_start", "dag_id")
        .agg(
            F.zeroifnull(get_timer_stat("success", "n")).alias("success_runs"),
            F.zeroifnull(get_timer_stat("failed", "n")).alias("failed_runs"),
            get_timer_stat("success", "p95").alias("duration_p95_s"),
            get_timer_stat("delay", "p95").alias("delay_p95_s"),
        )
    )
