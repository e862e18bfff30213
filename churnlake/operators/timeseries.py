"""Operators for scraped metrics: label selection, counter increases, sliding windows and latest values.

Samples have columns ``series_id, ts, metric, labels, reading``. Duplicate rows are counted once and
non-finite readings are skipped. Values are not extrapolated to window boundaries.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlake.functions.numeric import is_finite, percent
from churnlake.functions.text import UNSIGNED_DECIMAL, matches
from churnlake.functions.times import (
    floor_time,
    timestamp_literal,
    seconds_between,
    to_period_index,
    from_period_index,
)
from churnlake.operators.dedup import latest_per_key
from churnlake.operators.histograms import quantiles_from_buckets
from churnlake.operators.ordering import GroupOrder
from churnlake.sources.storage import materialize

_CHECKS_PER_CHUNK = 1024


def label(name: str) -> Column:
    """Return the value of a series label, or an empty string if it is missing or null."""
    return F.coalesce(F.col("labels")[name], F.lit(""))


def label_matches(name: str, pattern: str) -> Column:
    """Return whether the label value fully matches a regular expression."""
    return matches(label(name), pattern)


def select_finite_samples(samples: DataFrame, labels: Sequence[str] = ()) -> DataFrame:
    """Select finite samples, replacing the label map with one column per requested label."""
    finite_df = samples.filter(is_finite("reading"))
    return finite_df.select(
        "series_id",
        "ts",
        "metric",
        "reading",
        *(label(name).alias(name) for name in labels),
    )


def compute_counter_deltas(samples: DataFrame, labels: Sequence[str] = ()) -> DataFrame:
    """Return :func:`select_finite_samples` with the ``growth`` and ``seconds`` since the series' previous sample.

    A decrease is treated as a counter reset, so the growth equals the new reading. Deltas span gaps
    of any length. Both columns are null for the first sample of a series.
    """
    points_df = select_finite_samples(samples, labels)
    return _steps(points_df, GroupOrder.plan(points_df, ["series_id"], ["ts"]))


def compute_sliding_increase(
    samples: DataFrame, labels: Sequence[str], window: int, slide: int
) -> DataFrame:
    """Compute the counter ``increase``, per-second ``rate`` and ``series`` count by metric, labels and window.

    Windows are ``window`` seconds long and start every ``slide`` seconds. Deltas are pre-aggregated
    across series into panes of one slide interval, then exploded into the overlapping windows.
    """
    points_df = select_finite_samples(samples, labels)
    time_order = GroupOrder.plan(points_df, ["series_id"], ["ts"])
    return _compute_sliding_sums(
        _steps(points_df, time_order), time_order, ["metric", *labels], window, slide
    )


def compute_sliding_increase_by_label(
    samples: DataFrame, labels: Sequence[str] | None, window: int, slide: int
) -> DataFrame:
    """Like :func:`compute_sliding_increase`, but for each label separately, keyed by ``label_name`` and ``label_value``.

    If ``labels`` is None, each metric is broken down by every label found in any of its finite samples.
    """
    finite_df = samples.filter(is_finite("reading"))
    points_df = finite_df.select(
        "series_id",
        "ts",
        "metric",
        "reading",
        F.sort_array(F.map_entries("labels")).alias("pairs"),
    )
    time_order = GroupOrder.plan(points_df, ["series_id"], ["ts"])
    panes_df = _aggregate_panes(
        _steps(points_df, time_order), ["metric", "pairs"], slide
    )
    if labels is None:
        label_names_df = finite_df.select(
            "metric", F.explode(F.map_keys("labels")).alias("label_name")
        )
        label_panes_df = panes_df.join(materialize(label_names_df.distinct()), "metric")
    else:
        label_panes_df = panes_df.withColumn(
            "label_name", F.explode(F.lit(sorted(set(labels))).cast("array<string>"))
        )
    label_value = F.coalesce(
        F.try_element_at(F.map_from_entries("pairs"), "label_name"), F.lit("")
    )
    keys = ["metric", "label_name", "label_value"]
    return _compute_sliding_sums(
        label_panes_df.withColumn("label_value", label_value),
        time_order,
        keys,
        window,
        slide,
    )


def resample_series(
    points_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    every: int,
    hold: int,
) -> DataFrame:
    """Forward-fill each series' latest point to each ``check_time`` until the point is ``hold`` seconds old.

    Check times are multiples of ``every`` seconds, and ``order_by`` must start with ``ts``. A point is
    emitted only for the checks before the next point supersedes it. The next point is looked up within
    a time chunk, so no single task has to process all of a long series.
    """
    hold_checks = _divide_exactly(hold, every)
    check = F.col("check")
    chunk = F.col("stretch")
    latest_df = latest_per_key(
        points_df.withColumn("check", _next_check_index(every)),
        [*keys, "check"],
        order_by,
    )
    chunks = F.sequence(
        F.floor(check / _CHECKS_PER_CHUNK),
        F.floor((check + hold_checks - 1) / _CHECKS_PER_CHUNK),
    )
    superseded_at = F.lead("check").over(
        Window.partitionBy(*keys, "stretch").orderBy("check")
    )
    bounds = {
        "first": F.greatest(check, chunk * _CHECKS_PER_CHUNK),
        "last": F.least(
            superseded_at, check + hold_checks, (chunk + 1) * _CHECKS_PER_CHUNK
        )
        - 1,
    }
    return (
        latest_df.withColumn("stretch", F.explode(chunks))
        .withColumns(bounds)
        .filter(F.col("first") <= F.col("last"))
        .withColumn("check", F.explode(F.sequence("first", "last")))
        .select(
            *keys,
            from_period_index(check, every).alias("check_time"),
            *points_df.drop(*keys).columns,
        )
    )


def compute_increase_share(
    samples: DataFrame,
    label_name: str,
    pattern: str,
    labels: Sequence[str],
    window: int,
) -> DataFrame:
    """Compute the counter ``increase`` by labels and window, and the ``share_pct`` from series whose label matches."""
    matching_increase = F.sum(
        F.when(matches(label_name, pattern), F.col("growth")).otherwise(0.0)
    )
    return (
        compute_counter_deltas(samples, [*labels, label_name])
        .filter(F.col("growth").isNotNull())
        .groupBy(floor_time("ts", window).alias("window_start"), *labels)
        .agg(
            F.sum("growth").alias("increase"),
            percent(matching_increase, F.sum("growth")).alias("share_pct"),
        )
    )


def compute_availability(probes: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Compute the uptime percentage, latest state and last failure from a gauge that is 1 per successful scrape."""
    is_up = F.col("reading") == 1
    return (
        select_finite_samples(probes, labels)
        .distinct()
        .groupBy(*labels)
        .agg(
            F.count("*").alias("scrapes"),
            percent(F.count_if(is_up), F.count("*")).alias("up_pct"),
            F.max(F.when(is_up, F.col("ts"))).eqNullSafe(F.max("ts")).alias("is_up"),
            F.max(F.when(~is_up, F.col("ts"))).alias("last_down"),
        )
    )


def compute_histogram_quantiles(
    buckets: DataFrame,
    labels: Sequence[str],
    window: int,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute quantiles by labels and epoch-aligned window from one histogram's bucket counters.

    The ``le`` label holds each bucket's upper bound; series with an unparseable bound are ignored.
    """
    valid_buckets_df = buckets.filter(label_matches("le", rf"{UNSIGNED_DECIMAL}|\+Inf"))
    bucket_counts_df = (
        compute_counter_deltas(valid_buckets_df, [*labels, "le"])
        .filter(F.col("growth").isNotNull())
        .groupBy(
            floor_time("ts", window).alias("window_start"),
            *labels,
            F.col("le").cast("double").alias("bound"),
        )
        .agg(F.sum("growth").alias("count"))
    )
    return quantiles_from_buckets(
        bucket_counts_df, ["window_start", *labels], quantiles
    )


def check_liveness(
    heartbeats: DataFrame, every: int, beat_within: int, forget_after: int
) -> DataFrame:
    """Report whether each heartbeat counter increased in the ``beat_within`` seconds up to each check.

    Check times are multiples of ``every`` seconds. A series that stops reporting is marked as dead
    until ``forget_after`` seconds after its last sample, then omitted.
    """
    retention_checks = _divide_exactly(forget_after, every)
    lookback_checks = _divide_exactly(beat_within, every)
    increase = F.coalesce(
        F.sum(F.when(F.col("later") < lookback_checks, F.col("growth"))), F.lit(0.0)
    )
    return (
        compute_counter_deltas(heartbeats)
        .groupBy("series_id", _next_check_index(every).alias("check"))
        .agg(F.sum("growth").alias("growth"))
        .withColumn(
            "later", F.explode(F.sequence(F.lit(0), F.lit(retention_checks - 1)))
        )
        .groupBy(
            "series_id",
            from_period_index(F.col("check") + F.col("later"), every).alias(
                "check_time"
            ),
        )
        .agg(increase.alias("increase"), F.least(increase, F.lit(1.0)).alias("alive"))
    )


def get_latest_samples(
    samples: DataFrame, labels: Sequence[str], as_of: datetime
) -> DataFrame:
    """Return each series' latest finite sample at or before ``as_of``, however old, with its ``age_seconds``."""
    latest_df = latest_per_key(
        select_finite_samples(
            samples.filter(F.col("ts") <= timestamp_literal(as_of)), labels
        ),
        ["series_id"],
        ["ts"],
    )
    age = seconds_between("ts", timestamp_literal(as_of))
    return latest_df.select(
        "series_id", "metric", *labels, "ts", "reading", age.alias("age_seconds")
    )


def _steps(points_df: DataFrame, time_order: GroupOrder) -> DataFrame:
    reading = F.col("reading")
    previous_reading = F.col("reading_previous")
    return time_order.scan(points_df.distinct(), previous=["reading", "ts"]).select(
        *points_df.columns,
        F.when(reading < previous_reading, reading)
        .otherwise(reading - previous_reading)
        .alias("growth"),
        seconds_between("ts_previous", "ts").alias("seconds"),
    )


def _aggregate_panes(
    deltas_df: DataFrame, keys: Sequence[str], slide: int
) -> DataFrame:
    pane_groups = deltas_df.filter(F.isnotnull("growth")).groupBy(
        "series_id", *keys, to_period_index("ts", slide).alias("pane")
    )
    return pane_groups.agg(F.sum("growth").alias("growth"), F.max("ts").alias("ts"))


def _compute_sliding_sums(
    deltas_df: DataFrame,
    time_order: GroupOrder,
    keys: Sequence[str],
    window: int,
    slide: int,
) -> DataFrame:
    panes_per_window = _divide_exactly(window, slide)
    # Count a series only at its first pane in each window, i.e. for the windows that start after
    # its previous pane. This turns the distinct count into a sum.
    new_window_count = F.least(
        F.col("pane") - F.col("pane_previous"), F.lit(panes_per_window)
    )
    return (
        time_order.within(*keys)
        .scan(_aggregate_panes(deltas_df, keys, slide), previous=["pane"])
        .groupBy(*keys, "pane", new_window_count.alias("first_in"))
        .agg(F.sum("growth").alias("growth"), F.count("*").alias("series"))
        .withColumn(
            "back", F.explode(F.sequence(F.lit(0), F.lit(panes_per_window - 1)))
        )
        .groupBy(
            from_period_index(F.col("pane") - F.col("back"), slide).alias(
                "window_start"
            ),
            *keys,
        )
        .agg(
            F.sum(F.when(F.col("back") < F.col("first_in"), F.col("series"))).alias(
                "series"
            ),
            F.sum("growth").alias("increase"),
            (F.sum("growth") / window).alias("rate"),
        )
    )


def _next_check_index(every: int) -> Column:
    """Return the index of the first multiple of ``every`` seconds at or after ``ts``."""
    return to_period_index(F.col("ts") - F.expr("INTERVAL 1 MICROSECOND"), every) + 1


def _divide_exactly(duration: int, step: int) -> int:
    if step <= 0 or duration <= 0 or duration % step:
        raise ValueError(
            f"{duration} seconds is not a positive multiple of {step} seconds"
        )
    return duration // step
