"""Helpers for materializing intermediate tables and joining them without unnecessary corpus shuffles."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlake.sources.storage import materialize

# Session config: the maximum row count at which a narrow table is broadcast.
BROADCAST_ROWS_SETTING = "spark.churnlake.broadcastRows"
DEFAULT_BROADCAST_ROWS = 1_000_000

# The Bloom filter is at most 64 MB, with a false positive rate of about 1% at 30 million hashes.
_FILTER_BLOCKS, _BLOCK_WORDS = 2**20, 8
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage so it survives executor loss, and clean up its shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a narrow table and add a broadcast hint if its row count is within the threshold.

    Larger tables use a shuffle join, where adaptive query execution splits skewed partitions.
    """
    materialized_df = stored(df)
    return (
        F.broadcast(materialized_df)
        if _can_broadcast(materialized_df)
        else materialized_df
    )


def join_with_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, hash_column: str
) -> DataFrame:
    """Run a selective inner join on a 64-bit hash, filtering out unmatched rows before any shuffle.

    If ``lookup_df`` is too large to broadcast, a blocked Bloom filter of its hashes is broadcast instead.
    """
    materialized_df = stored(lookup_df)
    if _can_broadcast(materialized_df):
        return df.join(F.broadcast(materialized_df), hash_column)

    def extract_bits(shift: int, modulus: int) -> Column:
        return F.pmod(F.shiftright(hash_column, shift), F.lit(modulus)).cast("int")

    block = extract_bits(0, _FILTER_BLOCKS)
    word = extract_bits(32, _BLOCK_WORDS)
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), extract_bits(shift, 64))
        for shift in (40, 46, 52)
    )
    mask = reduce(lambda left, right: left.bitwiseOR(right), bits)
    words = (
        F.bit_or(F.when(word == index, mask).otherwise(0))
        for index in range(_BLOCK_WORDS)
    )
    bloom_df = F.broadcast(
        stored(
            materialized_df.groupBy(block.alias("_block")).agg(
                F.array(*words).alias("_words")
            )
        )
    )
    might_contain = (F.col("_block") == block) & (
        F.get("_words", word).bitwiseAND(mask) == mask
    )
    return df.join(bloom_df, might_contain, "left_semi").join(
        materialized_df, hash_column
    )


def semi_join_ids(df: DataFrame, id_column: str, ids_df: DataFrame) -> DataFrame:
    """Return the rows whose id is in the single-column ``ids_df``."""
    return _join_ids(df, id_column, ids_df, "left_semi")


def anti_join_ids(df: DataFrame, id_column: str, ids_df: DataFrame) -> DataFrame:
    """Return the rows whose id is null or not in the single-column ``ids_df``."""
    return _join_ids(df, id_column, ids_df, "left_anti")


def select_id_and_text(df: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select ``id`` and ``text``, replacing null text with an empty string."""
    return df.select(
        F.col(id_column).cast("long").alias("id"),
        F.coalesce(text_column, F.lit("")).alias("text"),
    )


def deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Keep the minimum of the single value column per non-null ``id``, shuffling values only for duplicate ids."""
    (value_column,) = df.drop("id").columns
    valid_df = df.filter(F.col("id").isNotNull())
    duplicates_df = stored(
        valid_df.groupBy("id").count().filter(F.col("count") > 1).select("id")
    )
    if duplicates_df.isEmpty():
        return valid_df
    merged_df = stored(
        semi_join_ids(valid_df, "id", duplicates_df)
        .groupBy("id")
        .agg(F.min(value_column).alias(value_column))
    )
    return anti_join_ids(valid_df, "id", duplicates_df).unionByName(merged_df)


def _can_broadcast(df: DataFrame) -> bool:
    return df.count() <= int(
        df.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS))
    )


def _join_ids(df: DataFrame, id_column: str, ids_df: DataFrame, how: str) -> DataFrame:
    lookup_df = broadcast_if_small(ids_df.toDF("id"))
    return df.join(lookup_df, df[id_column] == lookup_df["id"], how)
