"""The bronze, silver and gold layers as tables in Spark's catalog."""

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from churnlake.schemas import (
    BOOLEAN,
    BRONZE,
    GOLD,
    SNAPSHOT,
    STRING,
    TOPIC_MESSAGES,
    get_field_types,
    struct,
)
from churnlake.sources import storage

CUSTOMER_EVENTS = "bronze.customer_events"
EVENT_HISTORY = "bronze.event_history"
TOPIC_EVENTS = "bronze.topic_events"
REJECTED_MESSAGES = "bronze.rejected_messages"
CUSTOMERS = "silver.customers"
UNTIMED_CUSTOMERS = "silver.untimed_customers"
CHURN_FEATURES = "gold.churn_features"

LAYERS = {"bronze": CUSTOMER_EVENTS, "silver": CUSTOMERS, "gold": CHURN_FEATURES}

_APPEND_TABLE_SCHEMAS = {
    TOPIC_EVENTS: BRONZE,
    REJECTED_MESSAGES: struct(**get_field_types(TOPIC_MESSAGES), reject_reason=STRING),
}
_FULL_REFRESH_TABLE_SCHEMAS = {
    CUSTOMERS: struct(**get_field_types(SNAPSHOT), from_topic=BOOLEAN),
    UNTIMED_CUSTOMERS: SNAPSHOT,
    CHURN_FEATURES: GOLD,
}


class Lakehouse:
    """The three medallion layers under one root directory.

    ``bronze.customer_events`` contains every snapshot ever loaded. It is the union of ``history``,
    existing Parquet data registered in place as an external table, and the loads appended from
    the topic. The ``from_topic`` column distinguishes the two.

    ``prefix`` is prepended to the namespace names so that several lakehouses can share a catalog. By
    default it is derived from the root. A prefix already registered with other locations is rejected.
    ``table_format`` can be any format the session supports.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        history: str | None = None,
        prefix: str | None = None,
        table_format: str = "parquet",
    ):
        if not re.fullmatch(r"[\w.]*", (prefix or "") + table_format):
            raise ValueError(
                "The prefix and the table format may hold only letters, digits, '_' and '.'"
            )
        self.spark = spark
        self.root = storage.qualify_path(spark, root)
        self._history = history and storage.qualify_path(spark, history)
        self._prefix = (
            f"lake_{hashlib.sha256(self.root.encode()).hexdigest()[:12]}_"
            if prefix is None
            else prefix
        )
        self._format = table_format
        self._is_in_catalog()

    @classmethod
    def in_scratch(cls, spark: SparkSession, history: str | None = None) -> "Lakehouse":
        """Return an isolated, temporary lakehouse that lasts for the lifetime of the application."""
        return cls(spark, storage.create_scratch_dir(spark, "lakehouse"), history)

    def create(self) -> None:
        """Create any missing namespaces and tables, preserving existing data under the root."""
        if self._is_in_catalog():
            return
        for layer in LAYERS:
            quoted_location = _quote_sql_string(f"{self.root}/{layer}")
            self.spark.sql(
                f"CREATE NAMESPACE IF NOT EXISTS {self.name(layer)} LOCATION {quoted_location}"
            )
        for table in _FULL_REFRESH_TABLE_SCHEMAS | _APPEND_TABLE_SCHEMAS:
            storage.make_dirs(self.spark, self._location(table))
        for table, schema in _FULL_REFRESH_TABLE_SCHEMAS.items():
            self._create_table(
                table, schema, f"USING {self._format}", self._location(table)
            )
        for table, schema in _APPEND_TABLE_SCHEMAS.items():
            storage_clause = f"USING {self._format} PARTITIONED BY (load_id STRING)"
            self._create_table(table, schema, storage_clause, self._location(table))
            if self._format in ("parquet", "orc") and storage.list_names(
                self.spark, self._location(table)
            ):
                self.spark.catalog.recoverPartitions(self.name(table))
        sources = {TOPIC_EVENTS: True}
        if self._history:
            self._create_table(EVENT_HISTORY, BRONZE, "USING parquet", self._history)
            sources[EVENT_HISTORY] = False
        columns = ", ".join(BRONZE.names)
        selects = (
            f"SELECT {columns}, {from_topic} AS from_topic FROM {self.name(source)}"
            for source, from_topic in sources.items()
        )
        properties = f"lake_root = {_quote_sql_string(self.root)}, lake_history = {_quote_sql_string(self._history or '')}"
        view = f"{self.name(CUSTOMER_EVENTS)} TBLPROPERTIES ({properties})"
        self.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {view} AS {' UNION ALL '.join(selects)}"
        )

    def name(self, table: str) -> str:
        """Return the prefixed catalog name of a table or namespace."""
        return self._prefix + table

    def read(self, table: str) -> DataFrame:
        """Refresh and read a table, so that writes from other sessions are included."""
        if not self.spark.catalog.tableExists(self.name(table)):
            raise LookupError(f"Table {self.name(table)} does not exist")
        if table == CUSTOMER_EVENTS:
            self.spark.catalog.refreshTable(self.name(TOPIC_EVENTS))
        else:
            self.spark.catalog.refreshTable(self.name(table))
        return self.spark.table(self.name(table))

    def overwrite(self, table: str, df: DataFrame) -> None:
        """Replace all rows of a silver or gold table."""
        df.select(*_FULL_REFRESH_TABLE_SCHEMAS[table].names).write.insertInto(
            self.name(table), overwrite=True
        )

    def append(self, table: str, df: DataFrame, load_id: str) -> None:
        """Append a load to a bronze table. Reusing a ``load_id`` overwrites its partition, so retries are idempotent."""
        target = (
            f"{self.name(table)} PARTITION (load_id = {_quote_sql_string(load_id)})"
        )
        load_df = df.select(
            *(
                F.col(field.name).cast(field.dataType)
                for field in _APPEND_TABLE_SCHEMAS[table]
            )
        )
        load_df.sparkSession.sql(
            f"INSERT OVERWRITE TABLE {target} SELECT * FROM {{load}}", load=load_df
        )

    def sql(self, query: str) -> DataFrame:
        """Run a SQL query with the layers also available as the temp views ``bronze``, ``silver`` and ``gold``."""
        self.create()
        for layer, table in LAYERS.items():
            self.read(table).createOrReplaceTempView(layer)
        return self.spark.sql(query)

    def _is_in_catalog(self) -> bool:
        """Return whether the layers are already registered. Raise if their root or history differs."""
        if not self.spark.catalog.tableExists(self.name(CUSTOMER_EVENTS)):
            return False
        properties = dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self.name(CUSTOMER_EVENTS)}").collect()
        )
        for name, expected in (
            ("lake_root", self.root),
            ("lake_history", self._history),
        ):
            if expected and properties.get(name) != expected:
                raise ValueError(
                    f"{self.name(CUSTOMER_EVENTS)} has the {name} {properties.get(name)!r}, not {expected!r}"
                )
        return True

    def _create_table(
        self, table: str, schema: StructType, storage_clause: str, location: str
    ) -> None:
        definition = f"{self.name(table)} ({schema.toDDL()}) {storage_clause} LOCATION {_quote_sql_string(location)}"
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {definition}")

    def _location(self, table: str) -> str:
        return f"{self.root}/{table.replace('.', '/')}"


def _quote_sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
