"""Exact top-k search with pruning based on the means and standard deviations of vector segments.

For two vectors split into the same segments, the squared distance is at least the sum, over segments,
of ``length * ((difference of means) ** 2 + (difference of deviations) ** 2)`` (Hwang, Han and Ahn,
2012), and shorter segments give a tighter bound. Candidates are tested from coarse to fine against
the current k-th best score, and only unpruned candidates are scored exactly. The bound also applies
to inner products, since ``2 q.x = |q| ** 2 + |x| ** 2 - |q - x| ** 2``.

Queries and candidates are hash-partitioned into blocks, and a task searches one block pair at a time. A
vector is shuffled once per block of the other side, so blocks are as large as memory and cores allow.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from churnlake.llm.batches import find_run_starts
from churnlake.llm.tables import deduplicate_by_id

INNER_PRODUCT = "inner_product"
EUCLIDEAN = "euclidean"

# Maximum size of a vector block, and the minimum row count that justifies a separate task.
_BLOCK_BYTES = 16 * 1024 * 1024
_MIN_BLOCK_ROWS = 2048
# Queries per batch; limits the size of the pairwise matrices.
_QUERY_BATCH_SIZE = 1024
# Candidates per batch; each batch tightens the pruning thresholds for the next.
_CANDIDATE_BATCH_SIZE = 512
# Maximum number of vector components gathered at once for exact scoring.
_MAX_GATHER_SIZE = 2**17
# Bounds are widened by this fraction of the summed squared norms to allow for rounding error.
_BOUND_TOLERANCE = 1e-9


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    metric: str = INNER_PRODUCT,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_rows: tuple[int, int] | None = None,
) -> DataFrame:
    """Return up to ``k`` best candidates per query as ``query_id``, ``rank``, the candidate id and ``score``.

    Results are ranked by inner product (descending) or squared distance (ascending). Ties go to
    the smaller id, and a candidate with the query's own id is excluded. Integer vectors produce
    integer scores, which are exact if they fit in 64 bits. Only vectors of equal length are compared.
    Rows with a null id are ignored, as are vectors that are null, empty or contain a null or non-finite
    component. Duplicate ids keep their smallest vector. ``block_rows`` overrides the number of queries
    and candidates per task and does not affect the results.
    """
    if k < 1 or metric not in (INNER_PRODUCT, EUCLIDEAN):
        raise ValueError(
            f"k must be positive and the metric {INNER_PRODUCT} or {EUCLIDEAN}"
        )
    inputs = (queries, candidates)
    is_integer = all(
        isinstance(df.schema[vector_column].dataType.elementType, IntegralType)
        for df in inputs
    )
    element_type = "long" if is_integer else "double"
    query_df, candidate_df = (
        deduplicate_by_id(_usable(df, id_column, vector_column, element_type))
        for df in inputs
    )
    num_rows, num_columns = _compute_grid_shape(query_df, candidate_df, block_rows)
    schema = pa.schema(
        {
            "query_id": pa.int64(),
            "id": pa.int64(),
            "gain": pa.int64() if is_integer else pa.float64(),
        }
    )

    def search(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        if not query_block.num_rows or not candidate_block.num_rows:
            return schema.empty_table()
        candidate_vectors = Vectors.from_arrow(candidate_block)
        batches = (
            query_block.slice(start, _QUERY_BATCH_SIZE)
            for start in range(0, query_block.num_rows, _QUERY_BATCH_SIZE)
        )
        results = (
            search_block(Vectors.from_arrow(batch), candidate_vectors, k, metric)
            for batch in batches
        )
        return pa.concat_tables(
            pa.table(list(result), schema=schema) for result in results
        )

    group_keys = ["row", "column", "dimensions"]
    query_groups = _replicate_blocks(
        query_df, "row", num_rows, "column", num_columns
    ).groupBy(*group_keys)
    matches_df = query_groups.cogroup(
        _replicate_blocks(candidate_df, "column", num_columns, "row", num_rows).groupBy(
            *group_keys
        )
    ).applyInArrow(search, f"query_id long, id long, gain {element_type}")
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("gain"), "id")
    )
    score = F.col("gain") if metric == INNER_PRODUCT else F.abs("gain")
    top_k_df = matches_df.withColumn("rank", rank).filter(F.col("rank") <= k)
    return top_k_df.select(
        "query_id", "rank", F.col("id").alias(id_column), score.alias("score")
    )


def _usable(
    df: DataFrame, id_column: str, vector_column: str, number: str
) -> DataFrame:
    vector = F.col(vector_column).cast(f"array<{number}>")
    vectors_df = df.select(
        F.col(id_column).cast("long").alias("id"), vector.alias("vector")
    )
    is_finite = F.forall(
        "vector", lambda component: F.abs(component.cast("double")) < math.inf
    )
    return vectors_df.filter(
        F.col("id").isNotNull() & (F.size("vector") > 0) & is_finite
    )


def _compute_grid_shape(
    queries: DataFrame, candidates: DataFrame, block_rows: tuple[int, int] | None
) -> tuple[int, ...]:
    """Return the number of query blocks and candidate blocks."""
    sizes = [
        df.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))).first()
        for df in (queries, candidates)
    ]
    counts, lengths = zip(*sizes)
    block_size = choose_block_size(
        *counts, max(lengths), queries.sparkSession.sparkContext.defaultParallelism
    )
    return tuple(
        max(1, math.ceil(count / size))
        for count, size in zip(counts, block_rows or (block_size, block_size))
    )


def choose_block_size(
    num_queries: int, num_candidates: int, dimensions: int, num_cores: int
) -> int:
    """Return the largest block size, in rows, that fits in memory and gives each core a few block pairs."""
    parallelism_cap = max(
        _MIN_BLOCK_ROWS, math.isqrt(num_queries * num_candidates // (4 * num_cores))
    )
    return max(1, min(parallelism_cap, _BLOCK_BYTES // (8 * dimensions)))


def _replicate_blocks(
    df: DataFrame, key: str, num_blocks: int, other_key: str, num_other_blocks: int
) -> DataFrame:
    """Hash-partition the vectors into blocks and replicate each block once per block of the other side."""
    blocked_df = df.withColumns(
        {key: F.pmod(F.hash("id"), F.lit(num_blocks)), "dimensions": F.size("vector")}
    )
    return blocked_df.withColumn(
        other_key, F.explode(F.sequence(F.lit(0), F.lit(num_other_blocks - 1)))
    )


@dataclass(frozen=True)
class Vectors:
    """A block of vectors sorted by id, with squared norms and per-level segment statistics."""

    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray
    levels: Sequence[np.ndarray]

    @classmethod
    def from_arrow(cls, block: pa.Table) -> "Vectors":
        """Build a block from a table of ``id`` and ``vector``, deduplicating by id."""
        ids, first_indices = np.unique(block["id"].to_numpy(), return_index=True)
        values = (
            block["vector"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(block.num_rows, -1)[first_indices]
        )
        floats = values.astype(np.float64)
        lengths = [length for length in (128, 32, 8) if length < values.shape[1]] + [2]
        return cls(
            ids,
            values,
            np.square(floats).sum(axis=1),
            [compute_segment_statistics(floats, size) for size in lengths],
        )


def compute_segment_statistics(vectors: np.ndarray, segment_length: int) -> np.ndarray:
    """Return each segment's mean and standard deviation, scaled by the square root of its length.

    This scaling preserves the vector's norm and makes the distance between two results the lower bound.
    """
    starts = np.arange(0, vectors.shape[1], segment_length)
    lengths = np.diff(starts, append=vectors.shape[1])
    means = np.add.reduceat(vectors, starts, axis=1) / lengths
    sum_squares = np.add.reduceat(
        np.square(vectors - np.repeat(means, lengths, axis=1)), starts, axis=1
    )
    return np.hstack([means * np.sqrt(lengths), np.sqrt(sum_squares)])


def search_block(
    queries: Vectors, candidates: Vectors, k: int, metric: str
) -> tuple[np.ndarray, ...]:
    """Return the query id, candidate id and gain (inner product or negative squared distance) of the top-k pairs."""
    top_queries, top_candidates, top_gains = (
        np.empty(0, np.int64),
        np.empty(0, np.int64),
        np.empty(0, queries.values.dtype),
    )
    thresholds = np.full(len(queries.ids), -np.inf)
    for batch in np.array_split(
        np.arange(len(candidates.ids)),
        math.ceil(len(candidates.ids) / _CANDIDATE_BATCH_SIZE),
    ):
        rows, columns = prune_candidate_pairs(
            queries, candidates, batch, thresholds, metric
        )
        gains = _compute_exact_gains(
            queries.values, candidates.values, rows, columns, metric
        )
        is_eligible = (gains >= thresholds[rows]) & (
            queries.ids[rows] != candidates.ids[columns]
        )
        merged = [
            np.concatenate([old, new[is_eligible]])
            for old, new in zip(
                (top_queries, top_candidates, top_gains), (rows, columns, gains)
            )
        ]
        order = np.lexsort((merged[1], -merged[2], merged[0]))
        starts = find_run_starts(merged[0][order])
        ranks = np.arange(len(order)) - np.repeat(
            starts, np.diff(starts, append=len(order))
        )
        top_queries, top_candidates, top_gains = (
            column[order[ranks < k]] for column in merged
        )
        kth_indices = order[ranks == k - 1]
        thresholds[merged[0][kth_indices]] = merged[2][kth_indices]
    return queries.ids[top_queries], candidates.ids[top_candidates], top_gains


def prune_candidate_pairs(
    queries: Vectors,
    candidates: Vectors,
    batch: np.ndarray,
    thresholds: np.ndarray,
    metric: str,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the batch's query-candidate index pairs whose gain bounds meet ``thresholds`` at every level.

    Each level is one matrix product over the queries and candidates that still have an unpruned pair.
    """
    rows, columns = np.arange(len(queries.ids)), batch
    norms = queries.norms[:, None] + candidates.norms[columns]
    cutoffs = (
        thresholds[:, None]
        if metric == INNER_PRODUCT
        else (thresholds[:, None] + norms) / 2
    ) - _BOUND_TOLERANCE * norms
    for query_stats, candidate_stats in zip(queries.levels, candidates.levels):
        mask = query_stats[rows] @ candidate_stats[columns].T >= cutoffs
        row_mask = mask.any(axis=1)
        column_mask = mask.any(axis=0)
        if not (row_mask.all() and column_mask.all()):
            active = np.ix_(row_mask, column_mask)
            rows = rows[row_mask]
            columns = columns[column_mask]
            cutoffs = cutoffs[active]
            mask = mask[active]
    row_indices, column_indices = np.nonzero(mask)
    return rows[row_indices], columns[column_indices]


def _compute_exact_gains(
    queries: np.ndarray,
    candidates: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
    metric: str,
) -> np.ndarray:
    gains = np.empty(len(rows), queries.dtype)
    batch_size = max(1, _MAX_GATHER_SIZE // queries.shape[1])
    for batch in (
        slice(start, start + batch_size) for start in range(0, len(rows), batch_size)
    ):
        left = queries[rows[batch]]
        right = candidates[columns[batch]]
        if metric == EUCLIDEAN:
            left, right = left - right, right - left
        gains[batch] = np.einsum("ij,ij->i", left, right)
    return gains
