"""Running totals and lagged values within groups that may be too large for one task.

A window function processes each group in a single task, and exact quantiles, ROC curves and
distribution distances have only a few groups. :class:`GroupOrder` first checks the group sizes. It
range-partitions oversized groups into slices of roughly equal size, runs the window within each slice,
and propagates one summary row per slice to the subsequent slices. Smaller groups are not split.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from churnlake.sources.storage import estimate_size_bytes, materialize

# Session config: the maximum number of rows from one group that a single task should sort.
SLICE_ROWS_SETTING = "spark.churnlake.sliceRows"
DEFAULT_SLICE_ROWS = 250_000

# Assumed row size, used to skip counting groups when the whole table fits in one slice.
_BYTES_PER_ROW = 8
# Together these limit the size of the sample used to choose slice boundaries.
_MAX_SLICES = 16_384
_SAMPLES_PER_SLICE = 32


def get_slice_rows(spark: SparkSession) -> int:
    """Return the row count above which a group is split across multiple tasks."""
    return int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))


@dataclass(frozen=True)
class GroupOrder:
    """A plan for scanning each group of a table in ascending order. Slicing never changes the result.

    ``ties`` breaks ties in ``order``. Its columns may be wide because they are not part of the slice boundaries.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    ties: tuple[str, ...] = ()
    is_large: Column | None = None
    edges: Column | None = None
    edge_count: int = 0

    @classmethod
    def plan(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_cols: Sequence[str],
        ties: Sequence[str] = (),
    ) -> "GroupOrder":
        """Count the rows per group and choose slice boundaries for oversized groups. ``df`` should be materialized."""
        max_rows = get_slice_rows(df.sparkSession)
        unsliced_plan = cls(tuple(keys), tuple(order_cols), tuple(ties))
        if estimate_size_bytes(df) <= max_rows * _BYTES_PER_ROW:
            return unsliced_plan
        group_hash = F.xxhash64(F.lit(0), *keys)
        # Large groups are hashed into a fixed number of buckets; small groups in the same bucket are sliced too.
        large_groups_df = (
            df.groupBy(group_hash.alias("group"))
            .count()
            .filter(F.col("count") > max_rows)
        )
        bucket_sizes = dict(
            large_groups_df.groupBy(F.pmod("group", F.lit(_MAX_SLICES)))
            .sum("count")
            .collect()
        )
        if not bucket_sizes:
            return unsliced_plan
        is_large = F.pmod(group_hash, F.lit(_MAX_SLICES)).isin(list(bucket_sizes))
        large_row_count = sum(bucket_sizes.values())
        num_slices = min(math.ceil(large_row_count / max_rows), _MAX_SLICES)
        sample_df = (
            df.filter(is_large)
            .select(*order_cols)
            .sample(min(1.0, num_slices * _SAMPLES_PER_SLICE / large_row_count), seed=0)
        )
        sorted_sample_df = sample_df.agg(
            F.sort_array(F.collect_list(F.struct(*order_cols))).alias("points")
        )
        sample_quantiles = F.transform(
            F.sequence(F.lit(1), F.lit(num_slices - 1)),
            lambda edge_index: F.get(
                "points", (edge_index / num_slices * F.size("points")).cast("int")
            ),
        )
        edges = materialize(
            sorted_sample_df.select(sample_quantiles.alias("edges"))
        ).scalar()
        return replace(
            unsliced_plan, is_large=is_large, edges=edges, edge_count=num_slices - 1
        )

    def within(self, *extra_keys: str) -> "GroupOrder":
        """Return a copy of this plan with additional grouping keys."""
        return replace(self, keys=(*self.keys, *extra_keys))

    def scan(
        self,
        df: DataFrame,
        sums: Sequence[str] = (),
        previous: Sequence[str] = (),
        carry: Sequence[str] = (),
    ) -> DataFrame:
        """Compute running totals, lagged values and forward fills. The sort key must be unique within each group.

        Each column ``x`` in ``sums`` adds ``x_running``, its sum up to and including the current row, and
        ``x_total``, its sum over the group. Each column in ``previous`` adds ``x_previous``, its last
        non-null value before the current row. Columns in ``carry`` are forward-filled with that value.
        """
        lag_cols = [*previous, *carry]
        if self.edges is None:
            window = Window.partitionBy(*self.keys).orderBy(*self.order, *self.ties)
            windowed_df = df.withColumns(
                _walk(window, sums, lag_cols) | _build_total_columns(window, sums)
            )
        else:
            windowed_df = self._scan_slices(df, sums, lag_cols)
        filled_cols = {name: F.coalesce(name, f"{name}_previous") for name in carry}
        return (
            windowed_df.withColumns(filled_cols).drop(
                *(f"{name}_previous" for name in carry)
            )
            if carry
            else windowed_df
        )

    def _scan_slices(
        self, df: DataFrame, sums: Sequence[str], lag_cols: Sequence[str]
    ) -> DataFrame:
        # Use one struct as both the window partition key and the join key, so they share a shuffle and nulls match.
        sliced_df = self._with_slice(df).withColumn(
            "_part", F.struct(*self.keys, "_slice")
        )
        sort_key = F.struct(*self.order, *self.ties)
        summaries_df = (
            sliced_df.filter(self.is_large)
            .groupBy("_part")
            .agg(
                *(F.sum(name).alias(name) for name in sums),
                *(
                    F.max_by(name, F.when(F.col(name).isNotNull(), sort_key)).alias(
                        name
                    )
                    for name in lag_cols
                ),
            )
        )
        group_window = Window.partitionBy(
            *(F.col("_part")[key] for key in self.keys)
        ).orderBy("_part._slice")
        offsets_df = summaries_df.withColumns(
            _walk(group_window, sums, lag_cols)
            | _build_total_columns(group_window, sums)
        ).select(
            "_part",
            *(F.col(f"{name}_total").alias(f"_{name}_overall") for name in sums),
            *(
                F.sum(name)
                .over(_preceding_rows_window(group_window))
                .alias(f"_{name}_offset")
                for name in sums
            ),
            *(
                F.col(f"{name}_previous").alias(f"_{name}_inherited")
                for name in lag_cols
            ),
        )
        slice_window = Window.partitionBy("_part").orderBy(*self.order, *self.ties)
        windowed_df = sliced_df.withColumns(
            _walk(slice_window, sums, lag_cols)
            | _build_total_columns(slice_window, sums)
        )
        return windowed_df.join(offsets_df, "_part", "left").select(
            *df.columns,
            *(
                (F.col(f"{name}_running") + F.zeroifnull(f"_{name}_offset")).alias(
                    f"{name}_running"
                )
                for name in sums
            ),
            *(
                F.coalesce(f"{name}_previous", f"_{name}_inherited").alias(
                    f"{name}_previous"
                )
                for name in lag_cols
            ),
            *(
                F.coalesce(f"_{name}_overall", f"{name}_total").alias(f"{name}_total")
                for name in sums
            ),
        )

    def _with_slice(self, df: DataFrame) -> DataFrame:
        """Add ``_slice`` for large groups: the number of edges at or below the sort key, found by binary search."""
        sort_key = F.struct(*self.order)
        slice_index = F.col("_slice")
        df = df.withColumn("_slice", F.when(self.is_large, 0))
        for step in (
            2**power for power in reversed(range(self.edge_count.bit_length()))
        ):
            should_advance = F.get(self.edges, slice_index + (step - 1)) <= sort_key
            df = df.withColumn(
                "_slice",
                F.when(should_advance, slice_index + step).otherwise(slice_index),
            )
        return df


def compute_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    sums: Sequence[str],
    previous: Sequence[str] = (),
) -> DataFrame:
    """Materialize ``df``, typically counts per distinct value, and apply :meth:`GroupOrder.scan`."""
    materialized_df = materialize(df)
    return GroupOrder.plan(materialized_df, keys, order_cols).scan(
        materialized_df, sums, previous
    )


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _walk(
    window: WindowSpec, sums: Sequence[str], lag_cols: Sequence[str]
) -> dict[str, Column]:
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running_totals = {
        f"{name}_running": F.sum(name).over(cumulative_window) for name in sums
    }
    return running_totals | {
        f"{name}_previous": F.last(name, ignorenulls=True).over(
            _preceding_rows_window(window)
        )
        for name in lag_cols
    }


def _build_total_columns(window: WindowSpec, sums: Sequence[str]) -> dict[str, Column]:
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return {f"{name}_total": F.sum(name).over(unbounded_window) for name in sums}
