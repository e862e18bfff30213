"""The wire format of the snapshot topic: one JSON object per snapshot, keyed by customer ID."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.functions import json_text
from churnlake.functions.logic import first_match
from churnlake.functions.numeric import finite_or_null
from churnlake.functions.times import parse_iso_date, parse_iso_time
from churnlake.schemas import LONG, SNAPSHOT, CATEGORICAL_FEATURES

_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_INTEGER_COLUMNS = [field.name for field in SNAPSHOT if field.dataType == LONG]


def encode_snapshots(events_df: DataFrame) -> DataFrame:
    """Serialize each bronze row to a message. JSON has no NaN or infinity, so non-finite spend is sent as null."""
    fields = [
        finite_or_null(name).alias(name) if name == "total_spend" else F.col(name)
        for name in SNAPSHOT.names
    ]
    return events_df.select(
        "seq",
        F.col("customer_id").cast("string").alias("msg_key"),
        F.to_json(F.struct(*fields), _WRITE_OPTIONS).alias("msg_value"),
    )


def decode_snapshots(messages_df: DataFrame) -> DataFrame:
    """Add ``reject_reason`` and the parsed snapshot fields to each message. Invalid messages never fail the batch.

    For a rejected message, the reason is ``malformed`` or the name of the first invalid field, and all
    snapshot fields are null. Integer fields are required, and fractional values are truncated. Other fields
    may be null or missing, but must otherwise parse. Numbers may be quoted, and unknown fields are ignored.
    """
    raw_fields = {name: F.col(f"_payload.{name}") for name in SNAPSHOT.names}
    optional_fields = {
        **{name: raw_fields[name] for name in CATEGORICAL_FEATURES},
        "total_spend": json_text.to_double(raw_fields["total_spend"]).cast("float"),
        "ingest_date": parse_iso_date(raw_fields["ingest_date"]),
        "created_at": parse_iso_time(raw_fields["created_at"]),
    }
    integer_values = F.transform(
        F.array(*(raw_fields[name] for name in _INTEGER_COLUMNS)), json_text.to_long
    )
    reject_conditions = {
        name: (
            F.isnull(name)
            if name in _INTEGER_COLUMNS
            else F.isnull(name) & F.isnotnull(raw_fields[name])
        )
        for name in raw_fields
    }
    parsed_df = (
        json_text.with_json_fields(messages_df, "msg_value", SNAPSHOT.names, "_payload")
        .withColumns({"_integers": integer_values, **optional_fields})
        .withColumns(
            {
                name: F.get("_integers", index)
                for index, name in enumerate(_INTEGER_COLUMNS)
            }
        )
        .withColumn(
            "reject_reason",
            first_match(
                [
                    (F.isnull("_payload"), "malformed"),
                    *zip(reject_conditions.values(), reject_conditions),
                ]
            ),
        )
    )
    is_valid = F.isnull("reject_reason")
    return parsed_df.select(
        *messages_df.columns,
        "reject_reason",
        *(F.when(is_valid, F.col(name)).alias(name) for name in SNAPSHOT.names),
    )
