"""Score streaming requests using the same code as batch scoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from churnlake.plans.scoring import ScoringService
from churnlake.schemas import DOUBLE, INT, LONG, STRING, TIMESTAMP, struct
from churnlake.sources import storage
from churnlake.sources.online_store import OnlineStore
from churnlake.streaming.batches import for_each_batch

_RESPONSE_SCHEMA = struct(
    request_id=LONG,
    received_at=TIMESTAMP,
    record_no=INT,
    customer_id=STRING,
    error=STRING,
    p_churn=DOUBLE,
    prediction=LONG,
)


def score_record_stream(
    requests_df: DataFrame,
    service: ScoringService,
    output_dir: str,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Validate, score and log each record in ``single`` and ``batch`` requests exactly once."""

    def score_batch(batch_df: DataFrame, load_id: str) -> None:
        service.score_records(batch_df, f"{output_dir}/{load_id}", load_id)

    return for_each_batch(requests_df, score_batch, checkpoint_dir, trigger_interval)


def score_id_stream(
    requests_df: DataFrame,
    service: ScoringService,
    online_store: OnlineStore,
    output_dir: str,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Score and log ``customer_id`` requests. Each micro-batch reads the current state of the online store."""

    def score_batch(batch_df: DataFrame, load_id: str) -> None:
        service.score_ids(batch_df, online_store, f"{output_dir}/{load_id}", load_id)

    return for_each_batch(requests_df, score_batch, checkpoint_dir, trigger_interval)


def read_responses(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the responses written so far by either scoring stream, including rejected requests."""
    if not storage.exists(spark, output_dir):
        return storage.create_small_df(spark, [], _RESPONSE_SCHEMA)
    return spark.read.schema(_RESPONSE_SCHEMA).parquet(
        output_dir, recursiveFileLookup=True
    )
