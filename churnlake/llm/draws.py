"""Seeded per-row random numbers that are deterministic across repartitioning and retries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.llm.tables import stored, semi_join_ids, anti_join_ids
from churnlake.operators.ordering import compute_running_totals


def with_random_draw(df: DataFrame, id_column: str, seed: int, salt: str) -> DataFrame:
    """Wrap each row in a ``record`` struct and add a 64-bit random ``draw``. Different salts give independent draws.

    The draw is a hash of the row's id, which avoids reading text columns. Rows with duplicate or
    null ids are numbered in content hash order and rehashed with that row number, so they stay
    uniformly distributed however many share an id.
    """
    hashed = df.select(
        F.xxhash64(F.lit(salt), F.lit(seed), id_column).alias("draw"),
        F.struct("*").alias("record"),
    )
    duplicate_draws = stored(
        hashed.groupBy("draw").count().filter(F.col("count") > 1).select("draw")
    )
    if duplicate_draws.isEmpty():
        return hashed
    sort_keys = {
        "content": F.xxhash64(F.to_json("record")),
        "arrival": F.monotonically_increasing_id(),
    }
    colliding_rows = semi_join_ids(hashed, "draw", duplicate_draws).withColumns(
        {**sort_keys, "one": F.lit(1)}
    )
    numbered = compute_running_totals(
        colliding_rows, ["draw"], list(sort_keys), ["one"]
    )
    rehashed = stored(
        numbered.select(F.xxhash64("draw", "one_running").alias("draw"), "record")
    )
    return anti_join_ids(hashed, "draw", duplicate_draws).union(rehashed)
