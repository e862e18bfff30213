"""Test conflict resolution and shuffle behavior of upserts that keep the latest record per key."""

from unittest.mock import patch

import pytest

from churnlake.schemas import LONG, STRING, struct
from churnlake.sources.snapshots import KEY_BUCKETS_SETTING, SnapshotTable
from tests.helpers import get_physical_plan, table, collect_sorted_tuples

SCHEMA = struct(id=LONG, version=LONG, note=STRING)


def customers(spark, count, version):
    return spark.range(count).selectExpr("id", f"{version}L AS version", "'' AS note")


@pytest.mark.parametrize("bucketed", [True, False])
def test_upsert_keeps_latest_row_prefers_incoming_on_ties_and_never_matches_null_keys(
    spark, tmp_path, bucketed
):
    table_args = (spark, str(tmp_path), SCHEMA)
    target = (
        SnapshotTable.bucketed(*table_args, "id")
        if bucketed
        else SnapshotTable(*table_args)
    )
    old = [
        (None, 1, "old"),
        (1, 5, "old"),
        (2, 5, "old"),
        (3, 5, "old"),
        (4, None, "old"),
        (5, 5, "old"),
        (6, 5, None),
    ]
    new = [
        (None, 2, "new"),
        (1, 6, "new"),
        (2, 4, "new"),
        (3, 5, "new"),
        (4, 0, "new"),
        (5, None, "new"),
        (7, 1, ""),
    ]
    for batch in (old, [], new * 2, [(None, 0, "last")]):
        target.upsert(table(spark, SCHEMA.toDDL(), batch), ["id"], ["version"])
    assert collect_sorted_tuples(target.read()) == [
        *[(None, 0, "last"), (None, 1, "old"), (None, 2, "new")],
        *[
            (1, 6, "new"),
            (2, 5, "old"),
            (3, 5, "new"),
            (4, 0, "new"),
            (5, 5, "old"),
            (6, 5, None),
            (7, 1, ""),
        ],
    ]


def test_upsert_shuffles_existing_rows_once_without_join(awkward_spark, tmp_path):
    target = SnapshotTable.bucketed(awkward_spark, str(tmp_path), SCHEMA, "id")
    target.write(customers(awkward_spark, 100, 1))
    with patch.object(SnapshotTable, "write") as mock_write:
        target.upsert(customers(awkward_spark, 10, 2), ["id"], ["version"])
    plan = get_physical_plan(mock_write.call_args.args[0])
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Join")) == (
        1,
        1,
        0,
    )
    assert mock_write.call_args.kwargs == {"arranged": True}


def test_large_bucket_is_merged_by_multiple_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(KEY_BUCKETS_SETTING, "1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    target = SnapshotTable.bucketed(session, str(tmp_path), SCHEMA, "id")
    target.write(customers(session, 5000, 1))
    target.upsert(customers(session, 50, 2), ["id"], ["version"])
    assert len(target.read().inputFiles()) == int(
        session.conf.get("spark.sql.shuffle.partitions")
    )
    assert collect_sorted_tuples(target.read().groupBy("version").count()) == [
        (1, 4950),
        (2, 50),
    ]
