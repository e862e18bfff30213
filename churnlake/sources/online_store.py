"""Online feature store that serves each customer's latest features by ID."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType

from churnlake.functions.logic import all_of
from churnlake.functions.times import to_utc, timestamp_literal
from churnlake.operators.dedup import latest_per_key
from churnlake.operators.shaping import conform_to_schema, require_columns
from churnlake.schemas import FLOAT, LONG, STRING, TIMESTAMP, struct
from churnlake.sources.snapshots import SnapshotTable

EVENT_TIME = "event_timestamp"
CREATED_TIME = "created_timestamp"


@dataclass(frozen=True)
class FeatureView:
    """A named group of typed features."""

    name: str
    features: Mapping[str, DataType]

    @property
    def handles(self) -> list[str]:
        """The ``view:feature`` references used to look up these features."""
        return [f"{self.name}:{feature}" for feature in self.features]

    def check(self, source_df: DataFrame) -> None:
        """Validate that the source has every feature with its declared type. Numeric types are interchangeable."""
        require_columns(source_df, self.features, f"the source of view {self.name}")
        for name, declared in self.features.items():
            actual = source_df.schema[name].dataType
            if actual != declared and not (
                isinstance(actual, NumericType) and isinstance(declared, NumericType)
            ):
                raise TypeError(
                    f"{self.name}:{name} must be {declared.simpleString()}, not {actual.simpleString()}"
                )


DEMOGRAPHICS = FeatureView(
    "customer_demographics",
    {
        "age": FLOAT,
        "gender": STRING,
        "tenure_months": FLOAT,
        "subscription_type": STRING,
        "contract_length": STRING,
    },
)
BEHAVIOR = FeatureView(
    "customer_behavior",
    dict.fromkeys(
        (
            "usage_frequency",
            "support_calls",
            "payment_delay_days",
            "total_spend",
            "last_interaction_days",
        ),
        FLOAT,
    ),
)
TARGET = FeatureView("churn_target", {"churned": LONG})
CHURN_VIEWS = (DEMOGRAPHICS, BEHAVIOR, TARGET)
MODEL_INPUTS = (*DEMOGRAPHICS.handles, *BEHAVIOR.handles)


class OnlineStore:
    """A feature store with one row per key covering all views. Rows have no TTL and are never deleted."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        views: Sequence[FeatureView] = CHURN_VIEWS,
        key: str = "customer_id",
    ):
        feature_types = {
            name: dtype for view in views for name, dtype in view.features.items()
        }
        schema = struct(
            **{key: STRING, EVENT_TIME: TIMESTAMP, CREATED_TIME: TIMESTAMP},
            **feature_types,
        )
        self.location = location
        self.views = views
        self.key = key
        self._table = SnapshotTable.bucketed(spark, location, schema, key)

    def read(self) -> DataFrame:
        """Read all rows in the store."""
        return self._table.read()

    def high_water_mark(self) -> datetime | None:
        """Return the timestamp up to which the store is loaded, or ``None`` before the first load."""
        timestamp = self._table.notes().get("high_water_mark")
        return datetime.fromisoformat(timestamp) if timestamp else None

    def materialize(self, source_df: DataFrame, end: datetime) -> None:
        """Upsert each key's latest row with an event time from the high-water mark up to, but excluding, ``end``.

        The rows and the new high-water mark are committed atomically, so an interrupted run can be retried
        and repeating a completed run is a no-op. Use :meth:`upsert` for late-arriving rows.
        """
        start = self.high_water_mark()
        if start and to_utc(end) <= start:
            return
        updates_df = self._conformed(source_df).filter(
            F.col(EVENT_TIME) < timestamp_literal(end)
        )
        if start:
            updates_df = updates_df.filter(
                F.col(EVENT_TIME) >= timestamp_literal(start)
            )
        keys = [self.key]
        order_by = [EVENT_TIME, CREATED_TIME]
        self._table.upsert(
            latest_per_key(updates_df, keys, order_by),
            keys,
            order_by,
            high_water_mark=to_utc(end).isoformat(),
        )

    def upsert(self, source_df: DataFrame, as_of: datetime) -> None:
        """Upsert all source rows regardless of event time. The source must have one row per key."""
        high_water_mark = max(to_utc(as_of), self.high_water_mark() or to_utc(as_of))
        self._table.upsert(
            self._conformed(source_df),
            [self.key],
            high_water_mark=high_water_mark.isoformat(),
        )

    def lookup(
        self, requests_df: DataFrame, feature_refs: Sequence[str] = MODEL_INPUTS
    ) -> DataFrame:
        """Add ``lookup_status``, the event time and the requested ``view:feature`` values to every request.

        The status is ``invalid_id`` for a null key, ``not_found`` if the store has none of the
        features for the key, and ``found`` otherwise. Join keys are compared as strings. The store is a
        plain scan of known size, so adaptive query execution (AQE) can split a join skewed by a hot key.
        """
        known_refs = {ref for view in self.views for ref in view.handles}
        if unknown_refs := [ref for ref in feature_refs if ref not in known_refs]:
            raise LookupError(f"Unknown features: {', '.join(unknown_refs)}")
        feature_names = [ref.partition(":")[2] for ref in feature_refs]
        status = (
            F.when(F.col(self.key).isNull(), "invalid_id")
            .when(all_of(F.col(name).isNull() for name in feature_names), "not_found")
            .otherwise("found")
        )
        keyed_df = requests_df.withColumn(self.key, F.col(self.key).cast("string"))
        joined_df = keyed_df.join(
            self.read().select(self.key, EVENT_TIME, *feature_names), self.key, "left"
        )
        return joined_df.select(
            *requests_df.columns,
            status.alias("lookup_status"),
            EVENT_TIME,
            *feature_names,
        )

    def _conformed(self, source_df: DataFrame) -> DataFrame:
        for view in self.views:
            view.check(source_df)
        return conform_to_schema(source_df, self._table.schema)
