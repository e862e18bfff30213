"""Predefined queries over a directory of the service's tables.

Every query is a function ``(spark, data_dir) -> DataFrame``. Queries that write tables use a new
scratch directory, so ``data_dir`` is never modified. Each ``*_sql`` module holds the DuckDB
reference SQL for the matching query module, and the tests compare each query with its reference.
"""

from datetime import UTC, datetime

# Default reference timestamp that queries use as the current time.
AS_OF = datetime(2025, 4, 1, tzinfo=UTC)
