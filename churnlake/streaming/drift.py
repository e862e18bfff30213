"""Incrementally compute daily drift of categorical features and predictions from the prediction log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnlake.functions.times import parse_log_time, utc_date
from churnlake.operators.drift import with_distance_flag
from churnlake.operators.period_drift import (
    count_categories,
    compute_jensen_shannon_by_period,
)
from churnlake.schemas import (
    BOOLEAN,
    DATE,
    DOUBLE,
    LONG,
    STRING,
    CATEGORICAL_FEATURES,
    struct,
)
from churnlake.sources.snapshots import SnapshotTable
from churnlake.sources.storage import cached, materialize
from churnlake.streaming.batches import for_each_batch

_COUNTS_SCHEMA = struct(log_date=DATE, column_name=STRING, category=STRING, n=LONG)
_SCORES_SCHEMA = struct(
    log_date=DATE,
    column_name=STRING,
    n_cur=LONG,
    drift_score=DOUBLE,
    drift_detected=BOOLEAN,
)


class DailyDriftMonitor:
    """Tracks daily category counts and their Jensen-Shannon distance from a fixed baseline.

    Late-arriving rows always count toward their log date. Each batch rescores only the dates it contains.
    """

    def __init__(
        self,
        baseline: DataFrame,
        path: str,
        columns: Sequence[str] = (*CATEGORICAL_FEATURES, "prediction"),
    ):
        spark = baseline.sparkSession
        month = F.trunc("log_date", "month")
        self._columns = columns
        self._baseline_counts = materialize(count_categories(baseline, columns))
        self._counts = SnapshotTable(spark, f"{path}/counts", _COUNTS_SCHEMA, month)
        self._scores = SnapshotTable(spark, f"{path}/scores", _SCORES_SCHEMA)

    def scores(self) -> DataFrame:
        """Return the drift scores, one row per date and monitored column."""
        return self._scores.read()

    def watch(
        self,
        log_df: DataFrame,
        checkpoint_dir: str,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start a streaming query that updates drift scores from the prediction log."""
        return for_each_batch(
            log_df.select("logged_at", *self._columns),
            self.add,
            checkpoint_dir,
            trigger_interval,
        )

    def add(self, batch_df: DataFrame, load_id: str) -> None:
        """Add a batch of log rows to the counts and rescore its dates. Replaying the last batch is idempotent."""
        dated_df = batch_df.withColumn(
            "log_date", utc_date(parse_log_time("logged_at"))
        )
        with cached(
            count_categories(dated_df, self._columns, ["log_date"]).dropna(
                subset="log_date"
            )
        ) as batch_counts_df:
            months = self._counts.parts_of(batch_counts_df)
            if self._counts.notes().get("load_id") != load_id:
                grouped_counts = (
                    self._counts.read(months)
                    .unionByName(batch_counts_df)
                    .groupBy("log_date", "column_name", "category")
                )
                self._counts.write(
                    grouped_counts.agg(F.sum("n").alias("n")), load_id=load_id
                )
            affected_counts_df = self._counts.read(months).join(
                batch_counts_df, "log_date", "left_semi"
            )
            scores_df = with_distance_flag(
                compute_jensen_shannon_by_period(
                    self._baseline_counts, affected_counts_df, "log_date"
                )
            )
            self._scores.upsert(scores_df, ["log_date", "column_name"], load_id=load_id)
