"""Interleave sources to match target weights using proportionate-fair scheduling (Baruah et al., 1996).

Block ``j`` of a source with weight ``w`` is released at slot ``floor(j / w)`` and due by slot
``ceil((j + 1) / w)``. Each slot is assigned the released block with the earliest deadline. No deadline is
missed, so in every prefix of the mix each source is less than one block away from its target share.

Weights are converted to integer slot counts per period without rounding, and the schedule repeats every
period. One period is computed in parallel over slot ranges, then joined to the corpus to assign each block a slot.
"""

import heapq
import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, islice, takewhile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from churnlake.llm.draws import with_random_draw
from churnlake.llm.tables import broadcast_if_small, stored
from churnlake.operators.ordering import compute_running_totals
from churnlake.sources.storage import create_small_df

# Limit the number of sources because per-source settings are held in driver memory.
MAX_SOURCES = 50_000
# Blocks scheduled per task: a base count plus a per-source count, since each task reports on every source.
_RANGE_BLOCKS = 32_768
_RANGE_BLOCKS_PER_SOURCE = 64
_TURNS = pa.schema(
    [
        ("source", pa.string()),
        *((name, pa.int64()) for name in ("turn", "release", "deadline", "slot")),
    ]
)
_SLICE_ROWS = 2048


def compute_temperature_weights(
    documents: DataFrame,
    exponent: float,
    source_column: str = "source",
    size_column: str | None = None,
) -> dict[str, float]:
    """Weight each source by its size, damping sizes above the mean with the power ``exponent``.

    An exponent of 1 keeps the original proportions, and 0 caps large sources at the mean. Small sources
    are not upweighted, since they would be exhausted first and end the mix early.
    """
    sizes = _collect_source_sizes(
        _with_source_and_size(
            documents.select(F.struct("*").alias("record")), source_column, size_column
        )
    )
    mean = sum(sizes.values()) / max(len(sizes), 1)
    return {
        source: min(size, round(mean * (size / mean) ** exponent))
        for source, size in sizes.items()
    }


def compute_slots_per_period(weights: Mapping[str, float]) -> dict[str, int]:
    """Return the smallest integer slot counts exactly proportional to the positive weights."""
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("Weights must be finite and not negative")
    exact_weights = {
        source: Fraction(str(weight))
        for source, weight in sorted(weights.items())
        if weight > 0
    }
    total = sum(exact_weights.values())
    period = math.lcm(
        *((weight / total).denominator for weight in exact_weights.values())
    )
    return {
        source: period * weight // total for source, weight in exact_weights.items()
    }


def earliest_deadline_first(
    slots: Mapping[str, int], blocks: Mapping[str, range] | None = None, start: int = 0
) -> Iterator[tuple[str, int]]:
    """Yield each block's source and index in earliest-deadline-first order, beginning at slot ``start``.

    ``blocks`` defaults to the blocks of one full period.
    """
    period = sum(slots.values())
    if blocks is None:
        blocks = {source: range(count) for source, count in slots.items()}
    unreleased = sorted(
        (indices[0] * period // slots[source], source, indices[0])
        for source, indices in blocks.items()
        if indices
    )
    released: list[tuple[int, str, int]] = []
    slot = start
    while unreleased or released:
        if not released:
            slot = max(slot, unreleased[0][0])
        while unreleased and unreleased[0][0] <= slot:
            _, source, block = heapq.heappop(unreleased)
            heapq.heappush(
                released, (-(-(block + 1) * period // slots[source]), source, block)
            )
        _, source, block = heapq.heappop(released)
        yield source, block
        slot += 1
        if block + 1 in blocks[source]:
            heapq.heappush(
                unreleased, ((block + 1) * period // slots[source], source, block + 1)
            )


@dataclass(frozen=True)
class _RangeCarryover:
    """Result of scheduling only the blocks released within a slot range. Blocks are ``(deadline, source)`` tuples.

    ``free`` counts unused slots, ``left`` lists blocks that did not fit, and ``early`` lists scheduled
    blocks that could be deferred past the range.
    """

    free: int
    left: list[tuple[int, str]]
    early: list[tuple[int, str]]

    def waiting_after(self, waiting: list[tuple[int, str]]) -> list[tuple[int, str]]:
        """Return the blocks to carry over. ``waiting`` blocks fill free slots; any excess defers the latest deadlines."""
        return self.left + heapq.nlargest(
            max(len(waiting) - self.free, 0), waiting + self.early
        )


@dataclass(frozen=True)
class _SchedulePeriod:
    """One schedule period covering each source's first ``turns`` blocks, split into ranges of about ``range_blocks``.

    At most one block per source carries over a range boundary. A first pass over the ranges finds
    those blocks, so the second assigns the same slots as scheduling the whole period sequentially.
    """

    slots: Mapping[str, int]
    turns: Mapping[str, int]
    range_blocks: int

    @cached_property
    def length(self) -> int:
        return sum(self.slots.values())

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the ``release``, ``deadline`` and ``slot`` for each ``source`` and ``turn``."""

        def assign_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            entries = (
                entry
                for batch in batches
                for row in batch.to_pylist()
                for entry in self.placed(**row)
            )
            while chunk := list(islice(entries, _RANGE_BLOCKS)):
                sources, *int_columns = zip(*chunk)
                yield pa.record_batch(
                    [
                        list(sources),
                        *(list(map(_as_long, values)) for values in int_columns),
                    ],
                    _TURNS,
                )

        n_parts = -(-sum(self.turns.values()) // self.range_blocks)
        non_final_parts = range(n_parts - 1)
        carryovers = (
            spark.sparkContext.parallelize(non_final_parts, n_parts - 1)
            .map(self.handover)
            .collect()
            if non_final_parts
            else []
        )
        waiting = accumulate(
            carryovers, lambda acc, carryover: carryover.waiting_after(acc), initial=[]
        )
        initial_states = [
            (part, [source for _, source in blocks])
            for part, blocks in enumerate(waiting)
        ]
        ranges = _create_lookup_table(
            spark, "part long, waiting array<string>", initial_states
        )
        output_schema = (
            "source string, turn long, release long, deadline long, slot long"
        )
        return ranges.repartition(len(initial_states)).mapInArrow(
            assign_slots, output_schema
        )

    def handover(self, part: int) -> _RangeCarryover:
        """Compute a range's carryover, assuming no blocks are waiting at its start."""
        start = self._start_of(part)
        stop = self._start_of(part + 1)
        free_slots = stop - start
        overflow = []
        deferrable = []
        for source, _, _, deadline, slot in self._walk(start, stop, set()):
            free_slots -= slot < stop
            if deadline > stop:
                (deferrable if slot < stop else overflow).append((deadline, source))
        return _RangeCarryover(free_slots, overflow, deferrable)

    def placed(
        self, part: int, waiting: Iterable[str]
    ) -> Iterator[tuple[str, int, int, int, int]]:
        """Return the :meth:`table` rows for one range, given the sources with a block waiting at its start."""
        start = self._start_of(part)
        stop = self._start_of(part + 1)
        return takewhile(
            lambda entry: entry[-1] < stop, self._walk(start, stop, set(waiting))
        )

    def _walk(
        self, start: int, stop: int, waiting: set[str]
    ) -> Iterator[tuple[str, int, int, int, int]]:
        blocks = {
            source: range(
                self._released_by(start, source) - (source in waiting),
                self._released_by(stop, source),
            )
            for source in self.slots
        }
        slot = start - 1
        for source, turn in earliest_deadline_first(self.slots, blocks, start):
            release = turn * self.length // self.slots[source]
            slot = max(slot + 1, release)
            yield source, turn, release, -(
                -(turn + 1) * self.length // self.slots[source]
            ), slot

    def _released_by(self, slot: int, source: str) -> int:
        return min(-(-slot * self.slots[source] // self.length), self.turns[source])

    def _start_of(self, part: int) -> int:
        """Binary search for the first slot before which enough blocks are released to fill all earlier ranges."""
        low, high = 0, self.length
        while low < high:
            middle = (low + high) // 2
            if (
                sum(self._released_by(middle, source) for source in self.slots)
                < part * self.range_blocks
            ):
                low = middle + 1
            else:
                high = middle
        return low


@dataclass(frozen=True)
class Mixer:
    """Interleaves sources in proportion to ``weights``, in blocks of ``block_size``.

    Size is measured in rows, or in the units of ``size_column`` (e.g. tokens); null sizes and sizes
    below 1 count as 1. Each source's rows are shuffled using ``seed``, and each row belongs to the block
    containing its start offset. The mix ends at the first slot whose source is exhausted, so no row is reused.
    Weights for empty sources are ignored, and a null source is treated as ``""``.
    Duplicate rows and rows with a null id are scheduled like any other row.
    """

    weights: Mapping[str, float]
    block_size: int = 1
    size_column: str | None = None
    seed: int = 0
    id_column: str = "doc_id"
    source_column: str = "source"

    def __post_init__(self) -> None:
        if self.block_size < 1:
            raise ValueError("A block needs a size of at least 1")

    def schedule(self, documents: DataFrame) -> DataFrame:
        """Add the ``target_weight``, ``block``, ``release``, ``deadline``, ``slot`` and ``in_mix`` columns.

        ``in_mix`` is false for rows past the end of the mix and for rows without a positive weight; the
        latter get a null slot. Release, deadline and slot values that overflow 64 bits are null.
        """
        schedule_columns = (
            "target_weight",
            "block",
            "release",
            "deadline",
            "slot",
            "in_mix",
        )
        input_columns = [
            F.col("record")[name].alias(name)
            for name in documents.drop(*schedule_columns).columns
        ]
        return self._scheduled(documents).select(*input_columns, *schedule_columns)

    def mix(self, documents: DataFrame) -> DataFrame:
        """Return the rows included in the mix, unchanged and ordered by slot."""
        return (
            self._scheduled(documents)
            .filter("in_mix")
            .orderBy("slot", "offset")
            .select("record.*")
        )

    def _scheduled(self, documents: DataFrame) -> DataFrame:
        spark = documents.sparkSession
        records = with_random_draw(documents, self.id_column, self.seed, "mix")
        rows = _with_source_and_size(records, self.source_column, self.size_column)
        sizes = _collect_source_sizes(rows)
        slots = compute_slots_per_period(
            {
                source: weight
                for source, weight in self.weights.items()
                if source in sizes
            }
        )
        block_counts = {
            source: -(-sizes[source] // self.block_size) for source in slots
        }
        # A period can be far longer than the corpus, so stop at each source's first missing block.
        # Later blocks do not affect the mix.
        turns = {
            source: min(count, block_counts[source] + 1)
            for source, count in slots.items()
        }
        period = _SchedulePeriod(
            slots, turns, _RANGE_BLOCKS + _RANGE_BLOCKS_PER_SOURCE * len(slots)
        )
        period_schedule = broadcast_if_small(period.table(spark))
        source_lookup = _create_lookup_table(
            spark,
            "source string, target_weight double, turns long, blocks long",
            (
                (source, count / period.length, turns[source], block_counts[source])
                for source, count in slots.items()
            ),
        )

        def join_schedule(blocks: DataFrame) -> DataFrame:
            period_index = F.expr("block div turns")
            period_length = F.lit(_as_long(period.length)).cast("long")
            period_start = F.when(period_index == 0, 0).otherwise(
                F.try_multiply(period_index, period_length)
            )
            return (
                blocks.withColumn("turn", F.col("block") % F.col("turns"))
                .join(period_schedule, ["source", "turn"], "left")
                .withColumns(
                    {
                        name: F.try_add(period_start, name)
                        for name in ("release", "deadline", "slot")
                    }
                )
            )

        end_slot = (
            join_schedule(source_lookup.withColumnRenamed("blocks", "block"))
            .agg(F.min("slot"))
            .first()[0]
            or 0
        )
        with_blocks = _with_offsets(rows).withColumn(
            "block", F.expr(f"offset div {self.block_size}")
        )
        scheduled = join_schedule(
            with_blocks.join(F.broadcast(source_lookup), "source", "left")
        )
        return scheduled.withColumn(
            "in_mix", (F.col("slot") < end_slot).eqNullSafe(True)
        )


def _as_long(number: int) -> int | None:
    return number if number < 2**63 else None


def _with_source_and_size(
    records: DataFrame, source_column: str, size_column: str | None
) -> DataFrame:
    """Add ``source`` and ``size`` columns derived from the ``record`` struct."""
    record = F.col("record")
    size = F.greatest(record[size_column], F.lit(1)) if size_column else F.lit(1)
    return records.withColumns(
        {
            "source": F.coalesce(record[source_column], F.lit("")),
            "size": size.cast("long"),
        }
    )


def _collect_source_sizes(rows: DataFrame) -> dict[str, int]:
    sizes = stored(rows.groupBy("source").agg(F.sum("size").alias("size")))
    if sizes.count() > MAX_SOURCES:
        raise ValueError(f"A mix takes at most {MAX_SOURCES} sources; group them first")
    return dict(sizes.collect())


def _with_offsets(rows: DataFrame) -> DataFrame:
    """Add each row's ``offset`` within its source, using per-slice running totals to avoid sorting a whole source."""
    slice_counts = rows.groupBy("source").agg(
        F.ceil(F.count("*") / _SLICE_ROWS).alias("slices")
    )
    sliced = rows.join(broadcast_if_small(slice_counts), "source").withColumn(
        "slice", F.pmod("draw", "slices")
    )
    slice_sizes = sliced.groupBy("source", "slice").agg(F.sum("size").alias("size"))
    slice_starts = compute_running_totals(
        slice_sizes, ["source"], ["slice"], ["size"]
    ).select(
        "source", "slice", (F.col("size_running") - F.col("size")).alias("slice_start")
    )
    window = (
        Window.partitionBy("source", "slice")
        .orderBy("draw", "size")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_offsets = sliced.withColumn("offset", F.sum("size").over(window)).join(
        broadcast_if_small(slice_starts), ["source", "slice"]
    )
    return with_offsets.withColumn(
        "offset", F.col("slice_start") + F.zeroifnull("offset")
    )


def _create_lookup_table(
    spark: SparkSession, columns: str, records: Iterable[tuple]
) -> DataFrame:
    """Create a small DataFrame with one row per source or slot range."""
    schema = StructType.fromDDL(columns)
    return create_small_df(
        spark, [dict(zip(schema.names, record)) for record in records], schema
    )
