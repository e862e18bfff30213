"""Exact, deterministic train/test splits and class weights.

Rows are sampled by a seeded hash of their key, so a split does not depend on row order or partitioning
and is stable across task retries. The rows with the lowest hashes are selected. To avoid a global
sort, hashes are counted in range buckets and only the bucket containing the cutoff is ranked.
"""

import math
from collections import Counter
from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlake.functions.numeric import integer_divide
from churnlake.operators.joins import join_group_columns, join_null_safe
from churnlake.operators.ordering import compute_running_totals
from churnlake.sources.storage import materialize

# Hashes are counted in 2 ** 14 buckets, so only about one row in 16,000 is ranked.
_RANGE_BITS = 14


def draw(key_col: str, seed: int) -> Column:
    """Return a pseudo-random 64-bit hash that depends only on the seed and the key cast to string."""
    return F.xxhash64(F.lit(seed), F.col(key_col).cast("string"))


def stratified_split(
    df: DataFrame, key_col: str, label_col: str, test_size: float = 0.2, seed: int = 42
) -> DataFrame:
    """Add a ``split`` column: ``test`` for exactly ``ceil(test_size * n)`` rows, otherwise ``train``.

    Each class gets the floor of its proportional quota. Remaining slots go to the largest remainders,
    with ties going to the lower label. ``key_col`` must be unique and ``df`` must be cheap to rescan.
    """
    flagged_df = _mark_sampled_rows(
        df, key_col, F.col(label_col), lambda n: math.ceil(_share(test_size) * n), seed
    )
    return flagged_df.withColumn(
        "split", F.when(F.col("_chosen"), "test").otherwise("train")
    ).drop("_chosen")


def sample_split(
    df: DataFrame, key_col: str, train_size: float = 0.8, seed: int = 123
) -> DataFrame:
    """Add a ``split`` column: ``train`` for a sample of exactly ``round(train_size * n)`` rows, otherwise ``test``."""
    flagged_df = _mark_sampled_rows(
        df, key_col, F.lit(0), lambda n: round(_share(train_size) * n), seed
    )
    return flagged_df.withColumn(
        "split", F.when(F.col("_chosen"), "train").otherwise("test")
    ).drop("_chosen")


def stratified_sample(
    df: DataFrame, key_col: str, label_col: str, size: int, seed: int = 42
) -> DataFrame:
    """Sample exactly ``size`` rows (all if there are fewer), allocated to classes as in :func:`stratified_split`."""
    return (
        _mark_sampled_rows(df, key_col, F.col(label_col), lambda n: min(size, n), seed)
        .filter("_chosen")
        .drop("_chosen")
    )


def with_class_weights(df: DataFrame, label_col: str) -> DataFrame:
    """Add ``class_count``, ``class_share`` and a balanced ``weight`` that gives every class the same total weight."""
    class_count = F.col("class_count")
    class_counts_df = materialize(
        df.groupBy(label_col).agg(F.count("*").alias("class_count"))
    )
    total, num_classes = class_counts_df.agg(F.sum(class_count), F.count("*")).first()
    weights = {
        "class_share": class_count / F.lit(total),
        "weight": F.lit(total) / (float(num_classes) * class_count),
    }
    return join_null_safe(df, class_counts_df.withColumns(weights), [label_col])


def _share(proportion: float) -> Fraction:
    """Convert to an exact decimal fraction, since in floating point 7% of 100 is slightly more than 7."""
    if not 0 <= proportion <= 1:
        raise ValueError(f"A share must lie in 0..1, not {proportion}")
    return Fraction(str(proportion))


def _mark_sampled_rows(
    df: DataFrame,
    key_col: str,
    stratum: Column,
    sample_size_fn: Callable[[int], int],
    seed: int,
) -> DataFrame:
    """Add a ``_chosen`` flag for the rows with the lowest hashes, up to each stratum's quota."""
    key_hash = draw(key_col, seed)
    bucketed_df = df.withColumns(
        {"_stratum": stratum, "_range": F.shiftright(key_hash, 64 - _RANGE_BITS)}
    )
    running_window = Window.partitionBy("_stratum").orderBy("_range")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {
        "before": F.sum("count").over(running_window) - F.col("count"),
        "size": F.sum("count").over(full_window),
    }
    bucket_counts_df = materialize(
        bucketed_df.groupBy("_stratum", "_range").count().withColumns(totals)
    )
    strata_df = bucket_counts_df.filter(F.col("before") == 0).select("_stratum", "size")
    cutoffs_df = (
        bucket_counts_df.withColumn(
            "_places", _allocate_quota(strata_df, sample_size_fn) - F.col("before")
        )
        .filter(F.col("_places").between(1, F.col("count")))
        .select("_stratum", F.col("_range").alias("_cut"), "_places")
    )
    joined_df = join_group_columns(bucketed_df, cutoffs_df, ["_stratum"])
    in_cutoff_bucket = F.col("_range").eqNullSafe(F.col("_cut"))
    rank = F.row_number().over(
        Window.partitionBy("_stratum", "_range").orderBy(key_hash, key_col)
    )
    other_buckets_df = joined_df.filter(~in_cutoff_bucket).withColumn(
        "_chosen", F.col("_range") < F.col("_cut")
    )
    cutoff_bucket_df = joined_df.filter(in_cutoff_bucket).withColumn(
        "_chosen", rank <= F.col("_places")
    )
    return other_buckets_df.unionByName(cutoff_bucket_df).select(*df.columns, "_chosen")


def _allocate_quota(
    strata_df: DataFrame, sample_size_fn: Callable[[int], int]
) -> Column:
    """Compute each stratum's sample quota from its ``size`` using the largest remainder method."""
    # Safe to collect: n rows form at most sqrt(2n) distinct stratum sizes, regardless of the number of strata.
    strata_count_by_size = dict(strata_df.groupBy("size").count().collect())
    total = sum(size * count for size, count in strata_count_by_size.items())
    sample_size, total = sample_size_fn(total), max(total, 1)
    remaining_slots = sample_size - sum(
        sample_size * size // total * count
        for size, count in strata_count_by_size.items()
    )
    strata_count_by_remainder = Counter()
    for size, count in strata_count_by_size.items():
        strata_count_by_remainder[sample_size * size % total] += count

    # Find the remainder at which slots run out; the first `remaining_slots` strata tied there get one each.
    cutoff_remainder = 0
    for cutoff_remainder in sorted(strata_count_by_remainder, reverse=True):
        if strata_count_by_remainder[cutoff_remainder] > remaining_slots:
            break
        remaining_slots -= strata_count_by_remainder[cutoff_remainder]

    quota_numerator = F.col("size").cast("decimal(19,0)") * sample_size
    gets_extra_slot = quota_numerator % total > cutoff_remainder
    if remaining_slots:
        is_tied = quota_numerator % total == cutoff_remainder
        tied_df = compute_running_totals(
            strata_df.filter(is_tied).withColumn("one", F.lit(1)),
            [],
            ["_stratum"],
            ["one"],
        )
        cutoff_stratum_df = materialize(
            tied_df.filter(F.col("one_running") == remaining_slots).select(
                F.struct("_stratum").alias("last")
            )
        )
        gets_extra_slot |= is_tied & (
            F.struct("_stratum") <= cutoff_stratum_df.scalar()
        )
    return integer_divide(quota_numerator, total) + gets_extra_slot.cast("long")
