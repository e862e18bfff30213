"""Exact Jaccard similarity self-join on word shingles, using pigeonhole filtering on parity sketches.

1. Deduplicate documents with identical shingle sets, keeping the smallest id as the representative.
2. Count block frequencies across all sketches. A set with more unique blocks than its allowance (the
   maximum symmetric difference) has no match. This prunes most of a corpus before any shingles are
   stored or shuffled.
3. Assign each remaining set to the buckets of its rarest ``allowance + 1`` blocks (prefix filtering),
   so common passages generate no candidates. Each bucket's most typical set is its pivot, and
   buckets with the same pivot form one candidate group.
4. Verify each set against one pivot, which resolves a dense group of any size in linear time.
5. Split unresolved groups into tiles of bounded size. Within each tile, filter pairs by the Hamming
   distance of their sketches, then verify them on their shingles.

Comparing shingles by their 64-bit hashes is the only approximation.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlake.llm.batches import split_text_batches
from churnlake.llm.components import connected_components
from churnlake.llm.parity_sketch import ParitySketcher
from churnlake.llm.shingles import ShingleSets
from churnlake.llm.tables import (
    select_id_and_text,
    broadcast_if_small,
    deduplicate_by_id,
    stored,
    semi_join_ids,
    anti_join_ids,
)

_BLOCK_SCHEMA = "key long, band int, allowance long"
# Approximate maximum number of shingles per chunk (half a tile), regardless of document length.
_CHUNK_SHINGLES = 1_000_000


def cluster_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
    chunk_sets: int = 512,
) -> DataFrame:
    """Return each row's id, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Two documents are connected if the Jaccard similarity of their shingle sets is at least ``threshold``.
    Text is split on ASCII whitespace with A-Z lowercased, and a text shorter than ``shingle_words``
    forms a single shingle. Null or blank texts match nothing. Rows with a null id also match nothing
    and get a null component. Duplicate rows are preserved. ``chunk_sets`` only controls the size of
    the tasks that compare a large group.
    """
    join = _SketchJoin(
        select_id_and_text(documents, id_column, text_column),
        shingle_words,
        threshold,
        chunk_sets,
    )
    components = connected_components(join.spanning_links()).withColumnRenamed(
        "id", "representative"
    )
    return join.members.join(components, "representative", "left").select(
        F.col("id").alias(id_column),
        "n_shingles",
        F.coalesce("component", "representative").alias("component_id"),
    )


def similar_pairs(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
    chunk_sets: int = 512,
) -> tuple[DataFrame, DataFrame]:
    """Find all similar pairs of distinct shingle sets, as defined in :func:`cluster_near_duplicates`.

    Returns the ``(left_id, right_id, similarity)`` pairs of representatives, smaller id first, and
    a mapping from each row's id to its ``representative_id``. Unlike the cluster output, the number
    of pairs is quadratic in the size of a near-duplicate group.
    """
    join = _SketchJoin(
        select_id_and_text(documents, id_column, text_column),
        shingle_words,
        threshold,
        chunk_sets,
    )
    return join.all_links(), join.members.select("id", "representative").toDF(
        id_column, "representative_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one row with the smallest id per :func:`cluster_near_duplicates` cluster, plus all rows with a null id."""
    clusters = cluster_near_duplicates(
        documents, shingle_words, threshold, id_column, text_column
    )
    id_counts = (
        clusters.groupBy(F.col(id_column).alias("id"), "component_id")
        .count()
        .filter(F.col("id").isNotNull())
    )
    is_canonical = F.col("id") == F.col("component_id")
    duplicates = stored(id_counts.filter(~is_canonical | (F.col("count") > 1)))
    unique_docs = anti_join_ids(documents, id_column, duplicates.select("id"))
    repeated_ids = duplicates.filter(is_canonical).select("id")
    if repeated_ids.isEmpty():
        return unique_docs
    return unique_docs.union(
        semi_join_ids(documents, id_column, repeated_ids).dropDuplicates([id_column])
    )


class _SketchJoin:
    """Materialized tables for a similarity join: exact-duplicate ``members``, candidate ``sets`` and ``groups``."""

    def __init__(
        self, texts: DataFrame, shingle_words: int, threshold: float, chunk_sets: int
    ):
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "A shingle needs at least one word, and the threshold must be in (0, 1]"
            )
        self.sketcher = ParitySketcher(Fraction(threshold).limit_denominator(1_000_000))
        self.chunk_sets = chunk_sets
        self.members = _group_exact_duplicates(texts, shingle_words, self.sketcher)
        # The pigeonhole filter counts blocks per set, so each id must appear only once.
        unique_texts = deduplicate_by_id(texts)
        candidates = _find_candidates(
            unique_texts, self.members, shingle_words, self.sketcher
        )
        self.sets = _build_shingle_sets(
            unique_texts.join(broadcast_if_small(candidates), "id"), shingle_words
        )
        self.groups = _build_candidate_groups(self.sets, self.sketcher)

    def all_links(self) -> DataFrame:
        """Return all similar pairs of representatives."""
        return self._compare(
            self.groups.withColumn("label", F.col("id")), merge=False
        ).distinct()

    def spanning_links(self) -> DataFrame:
        """Return a subset of similar pairs with the same connected components as :meth:`all_links`."""
        pivot_edges = broadcast_if_small(self._links_to_pivots())
        labelled_groups = self.groups.join(pivot_edges, "id", "left").withColumn(
            "label", F.coalesce("label", "id")
        )
        return (
            self._compare(labelled_groups, merge=True)
            .select("left_id", "right_id")
            .union(pivot_edges)
        )

    def _links_to_pivots(self) -> DataFrame:
        """Return each ``id`` that is similar to the best-ranked pivot of its groups, with that pivot as ``label``."""
        non_pivots = self.groups.filter(F.col("id") != F.col("pivot"))
        pairs = stored(
            non_pivots.groupBy("id").agg(F.min_by("pivot", "pivot_rank").alias("label"))
        )
        pivots = self.sets.select(
            F.col("id").alias("label"), F.col("shingles").alias("pivot_shingles")
        )
        overlap = F.size(F.array_intersect("shingles", "pivot_shingles")).cast("long")
        total_size = F.size("shingles").cast("long") + F.size("pivot_shingles")
        pairs_with_shingles = pairs.join(self.sets, "id").join(pivots, "label")
        return pairs_with_shingles.filter(
            self.sketcher.is_similar(overlap, total_size)
        ).select("id", "label")

    def _compare(self, labelled_groups: DataFrame, merge: bool) -> DataFrame:
        """Find similar pairs with different labels within each group."""
        sketcher = self.sketcher

        def compare_tile(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("id")
            sets = ShingleSets.from_arrow(tile["shingles"].combine_chunks())
            probes = np.flatnonzero(tile["chunk"].to_numpy() == tile["low"].to_numpy())
            pairs = sketcher.similar_pairs(
                sets, tile["band"][0].as_py(), probes, tile["label"].to_numpy(), merge
            )
            matches = np.array(list(pairs)).reshape(-1, 3)
            ids = tile["id"].to_numpy()[matches[:, :2].astype(np.int64)]
            return pa.table(
                {
                    "left_id": ids.min(axis=1),
                    "right_id": ids.max(axis=1),
                    "similarity": matches[:, 2],
                }
            )

        tiles = stored(_assign_tiles(labelled_groups, self.chunk_sets)).join(
            self.sets.select("id", "shingles"), "id"
        )
        by_tile = tiles.groupBy("band", "pivot", "low", "high")
        return by_tile.applyInArrow(
            compare_tile, "left_id long, right_id long, similarity double"
        )


def _group_exact_duplicates(
    texts: DataFrame, shingle_words: int, sketcher: ParitySketcher
) -> DataFrame:
    """Return each row's ``id``, ``n_shingles``, ``n_bands`` and ``representative`` (smallest id with the same set)."""

    def summarize_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            sets = ShingleSets.of_texts(batch["text"], shingle_words)
            min_bands, max_bands = sketcher.bands(sets.sizes)
            columns = {
                "n_shingles": sets.sizes,
                "n_bands": max_bands - min_bands + 1,
                "digest": sets.digests(),
            }
            yield pa.record_batch({"id": batch["id"], **columns})

    summaries = stored(
        texts.mapInArrow(
            summarize_sets, "id long, n_shingles long, n_bands int, digest binary"
        )
    )
    by_digest = summaries.filter(F.col("n_shingles") > 0).groupBy("digest")
    duplicates = by_digest.agg(
        F.min("id").alias("first"), F.max("id").alias("last")
    ).filter(F.col("first") < F.col("last"))
    representative = F.when(F.col("first") < F.col("id"), F.col("first")).otherwise(
        F.col("id")
    )
    return summaries.join(
        broadcast_if_small(duplicates.drop("last")), "digest", "left"
    ).select("id", "n_shingles", "n_bands", representative.alias("representative"))


def _find_candidates(
    texts: DataFrame, members: DataFrame, shingle_words: int, sketcher: ParitySketcher
) -> DataFrame:
    """Return representatives with enough shared blocks to allow a match. Fewer unique blocks give a lower ``rank``."""
    is_duplicate = F.col("id") != F.col("representative")
    distinct_texts = anti_join_ids(
        texts, "id", members.filter(is_duplicate).select("id").distinct()
    )
    shared_counts = (
        _find_shared_blocks(distinct_texts, shingle_words, sketcher)
        .groupBy("id", "band", "n_blocks")
        .count()
    )
    representatives = members.filter(
        ~is_duplicate & (F.col("n_shingles") > 0)
    ).dropDuplicates(["id"])
    n_unique_blocks = F.col("n_blocks") - F.col("count")
    size_in_band = F.least("n_shingles", F.pow(2, "band").cast("long") - 1)
    candidate_stats = (
        representatives.join(shared_counts, "id")
        .groupBy("id")
        .agg(
            F.bool_or(sketcher.within_allowance(n_unique_blocks, size_in_band)).alias(
                "is_suspect"
            ),
            F.floor(1000 * F.sum(n_unique_blocks) / F.sum("n_shingles")).alias(
                "own_per_mille"
            ),
        )
    )
    # Pack the rank into a long instead of a struct so pivot selection stays a hash aggregate; the id hash breaks ties.
    rank = F.shiftleft("own_per_mille", 50) + F.shiftrightunsigned(F.xxhash64("id"), 14)
    return candidate_stats.filter("is_suspect").select("id", rank.alias("rank"))


def _find_shared_blocks(
    texts: DataFrame, shingle_words: int, sketcher: ParitySketcher
) -> DataFrame:
    """Return one row per block shared with another set: the set's ``id``, ``band`` and ``n_blocks`` in that band.

    Most blocks are unique to one set and spread across all partitions. Counting those instead would
    shuffle one row per set per partition, and both factors grow with the corpus.
    """

    def compute_block_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            for set_indices, blocks in sketcher.block_keys(
                ShingleSets.of_texts(batch["text"], shingle_words)
            ):
                # Pre-aggregate to avoid skew on common blocks: the first occurrence in a batch carries
                # the count. The rest are known to be shared, so they are partitioned by id instead.
                _, first_indices, counts = np.unique(
                    blocks["key"], return_index=True, return_counts=True
                )
                partial_counts = np.zeros(len(set_indices), np.int64)
                partial_counts[first_indices] = counts
                ids = batch["id"].to_numpy()[set_indices]
                keys = np.where(partial_counts > 0, blocks["key"], ids)
                set_columns = {
                    "id": ids,
                    "band": blocks["band"],
                    "n_blocks": np.bincount(set_indices)[set_indices],
                }
                yield pa.record_batch(
                    {"key": keys, **set_columns, "stands_for": partial_counts}
                )

    blocks = texts.mapInArrow(
        compute_block_keys,
        "key long, id long, band int, n_blocks long, stands_for long",
    )
    with_counts = blocks.withColumn(
        "holders", F.sum("stands_for").over(Window.partitionBy("key"))
    )
    return with_counts.filter(
        (F.col("holders") > 1) | (F.col("stands_for") == 0)
    ).select("id", "band", "n_blocks")


def _build_shingle_sets(ranked_texts: DataFrame, shingle_words: int) -> DataFrame:
    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            sets = ShingleSets.of_texts(batch["text"], shingle_words)
            yield pa.record_batch(
                {"id": batch["id"], "rank": batch["rank"], "shingles": sets.to_arrow()}
            )

    return stored(
        ranked_texts.mapInArrow(
            compute_shingles, "id long, rank long, shingles array<long>"
        )
    )


def _build_candidate_groups(sets: DataFrame, sketcher: ParitySketcher) -> DataFrame:
    """Assign ids to groups keyed by ``band`` and ``pivot`` so that any two similar sets share a group.

    Uses prefix filtering: all sets sort their blocks in the same order, so the first block that two
    similar sets share is among the first ``allowance + 1`` blocks of both.
    """

    def compute_block_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for set_indices, blocks in sketcher.block_keys(
                ShingleSets.from_arrow(batch["shingles"])
            ):
                yield pa.record_batch(
                    {
                        "id": batch["id"].take(set_indices),
                        "rank": batch["rank"].take(set_indices),
                        **blocks,
                    }
                )

    blocks = sets.mapInArrow(compute_block_keys, f"id long, rank long, {_BLOCK_SCHEMA}")
    buckets = blocks.groupBy("key").agg(
        F.count("*").alias("holders"),
        F.min_by("id", "rank").alias("pivot"),
        F.min("rank").alias("pivot_rank"),
    )
    frequency_window = Window.partitionBy("id", "band").orderBy(
        F.asc_nulls_first("holders"), "key"
    )
    ranked_blocks = blocks.join(
        stored(buckets.filter(F.col("holders") > 1)), "key", "left"
    ).withColumn("place", F.row_number().over(frequency_window))
    prefix_blocks = ranked_blocks.filter(
        (F.col("place") <= F.col("allowance") + 1) & F.col("pivot").isNotNull()
    )
    return stored(prefix_blocks.select("band", "pivot", "pivot_rank", "id").distinct())


def _assign_tiles(labelled_groups: DataFrame, chunk_sets: int) -> DataFrame:
    """Split each group into chunks and replicate each member to the ``(low, high)`` tiles of its ``chunk``.

    Members with the group's most frequent label are already connected. Their chunks are numbered last
    and paired only with the chunks of other members. A group with a single label produces no tiles.
    """
    label_counts = labelled_groups.groupBy("band", "pivot", "label").count()
    group_stats = label_counts.groupBy("band", "pivot").agg(
        F.sum("count").alias("size"), F.max(F.struct("count", "label")).alias("settled")
    )
    chunk_size = F.least(F.lit(chunk_sets), F.ceil(_CHUNK_SHINGLES / F.pow(2, "band")))
    layouts = group_stats.filter(F.col("size") > F.col("settled.count")).select(
        "band",
        "pivot",
        F.col("settled.label").alias("settled_label"),
        F.ceil((F.col("size") - F.col("settled.count")) / chunk_size).alias(
            "open_chunks"
        ),
        F.ceil(F.col("settled.count") / chunk_size).alias("settled_chunks"),
    )
    is_unresolved = F.col("label") != F.col("settled_label")
    n_unresolved = F.col("open_chunks")
    id_hash = F.hash("id")
    chunk = F.when(is_unresolved, F.pmod(id_hash, n_unresolved)).otherwise(
        n_unresolved + F.pmod(id_hash, "settled_chunks")
    )
    n_paired_chunks = F.when(
        is_unresolved, n_unresolved + F.col("settled_chunks")
    ).otherwise(n_unresolved)
    chunked = labelled_groups.join(
        broadcast_if_small(layouts), ["band", "pivot"]
    ).withColumn("chunk", chunk)
    chunk_pairs = chunked.withColumn(
        "other", F.explode(F.sequence(F.lit(0), n_paired_chunks - 1))
    )
    tile_columns = F.least("chunk", "other").alias("low"), F.greatest(
        "chunk", "other"
    ).alias("high")
    return chunk_pairs.filter(F.col("other") != F.col("chunk")).select(
        "band", "pivot", *tile_columns, "chunk", "id", "label"
    )
