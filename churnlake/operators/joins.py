"""Joining per-group results back onto the rows of their groups."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.sources.storage import materialize


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """An equi-join in which null is a key like any other, as it is in ``groupBy``."""
    aliases = {key: f"_right_{key}" for key in keys}
    same_group = reduce(
        operator.and_,
        (F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()),
    )
    return left.join(right.withColumnsRenamed(aliases), same_group, how).drop(
        *aliases.values()
    )


def join_group_columns(
    rows: DataFrame, per_group: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the columns of a table with one row per group to every row of that group.

    That table is materialized first. It is therefore broadcast only if it proves to be small, and
    otherwise joined by a shuffle in which adaptive execution splits the large groups. Without keys
    it has a single row, which is attached as a scalar subquery.
    """
    if keys:
        return join_null_safe(rows, materialize(per_group), keys, "left")
    overall = materialize(per_group).select(F.struct("*")).scalar()
    return rows.withColumn("_overall", overall).select(*rows.columns, "_overall.*")
