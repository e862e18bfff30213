"""Helpers for building small synthetic test corpora."""

import random
import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.helpers import get_physical_plan, table

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id record rank label key band chunk bucket draw position shard slot score passages tokens seed shift count "
    "start end kind findings n_chunks n_shingles component_id host paths block turn_count size fault vector"
).split()


def generate_words(rng: random.Random, count: int) -> list[str]:
    """Generate random words that are unlikely to repeat."""
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
        for _ in range(count)
    ]


def replace_random_words(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` random substitutions."""
    replacements = dict(
        zip(rng.sample(range(len(words)), num_edits), generate_words(rng, num_edits))
    )
    return [replacements.get(i, word) for i, word in enumerate(words)]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with the operators' internal column names. They must not affect results."""
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def documents(spark, rows) -> DataFrame:
    """Create a multi-partition DataFrame of ``doc_id`` and ``text``, with conflicting columns added."""
    return with_conflicting_columns(
        table(spark, "doc_id long, text string", rows).repartition(3)
    )


def assert_native_plan(df: DataFrame) -> None:
    """Assert that the physical plan has no Python operators, Cartesian products or nested loop joins."""
    plan = get_physical_plan(df)
    assert not any(
        operator in plan
        for operator in ("Python", "Arrow", "Pandas", "CartesianProduct", "NestedLoop")
    )
