"""Storage for experiment runs, their artifacts and the model registry."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime
from functools import lru_cache, partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from churnlake.ml.model import ChurnModel
from churnlake.operators import registry
from churnlake.operators.runs import FAILED, FINISHED
from churnlake.schemas import MODEL_VERSIONS, RUNS
from churnlake.sources import storage
from churnlake.sources.snapshots import SnapshotTable

# Enough for one model per family. A cached forest reuses its broadcast variable, which is expensive to recreate.
_MAX_CACHED_MODELS = 6


@dataclass
class Run:
    """The record of one training, evaluation or comparison run, populated during execution."""

    experiment: str
    tags: dict[str, str]
    params: dict[str, str] = field(default_factory=dict)
    metrics: dict[str, float] = field(default_factory=dict)
    curve: list[dict[str, float]] | None = None
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    start_time: datetime = field(default_factory=lambda: datetime.now(UTC))


class ModelStore:
    """A directory containing the ``runs`` and ``registry`` tables and ``artifacts/<run_id>/``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.registry = SnapshotTable(spark, f"{root}/registry", MODEL_VERSIONS)
        self._load_once = lru_cache(_MAX_CACHED_MODELS)(partial(ChurnModel.load, spark))

    @contextmanager
    def run(self, experiment: str, tags: Mapping[str, str]) -> Iterator[Run]:
        """Start a run and record it on exit as finished, or as failed if the block raises."""
        run, status = Run(experiment, dict(tags)), FAILED
        try:
            yield run
            status = FINISHED
        finally:
            record = asdict(run) | {"status": status, "end_time": datetime.now(UTC)}
            # Write each run to its own directory to avoid conflicts between concurrent writers.
            storage.create_small_df(self.spark, [record], RUNS).write.parquet(
                f"{self.root}/runs/{run.run_id}"
            )

    def runs(self) -> DataFrame:
        """Return all recorded runs."""
        if not storage.exists(self.spark, f"{self.root}/runs"):
            return storage.create_small_df(self.spark, [], RUNS)
        return self.spark.read.schema(RUNS).parquet(
            f"{self.root}/runs", recursiveFileLookup=True
        )

    def artifact(self, run_id: str, name: str) -> str:
        """Return the path of a run artifact, such as ``model``."""
        return f"{self.root}/artifacts/{run_id}/{name}"

    def run_of(self, model_ref: str) -> str | None:
        """Resolve a run ID, ``@alias``, ``name@alias`` or ``name@version`` to a run ID; return ``None`` for a path."""
        if "/" in model_ref:
            return None
        name, separator, selector = model_ref.rpartition("@")
        if not separator:
            return model_ref
        versions = (
            self.registry.read().filter(F.col("model_name") == name)
            if name
            else self.registry.read()
        )
        if name and selector.isdecimal():
            entry = versions.filter(F.col("version") == int(selector)).first()
        else:
            entry = registry.get_version_by_alias(versions, selector)
        if entry is None:
            raise LookupError(f"No registered model is {model_ref}")
        return entry["run_id"]

    def load_model(self, model_ref: str) -> ChurnModel:
        """Load a model by path or by any reference that :meth:`run_of` accepts, such as ``@champion``.

        Aliases are resolved on every call. A run's model is immutable, so recently used models are cached.
        """
        run_id = self.run_of(model_ref)
        return (
            self._load_once(self.artifact(run_id, "model"))
            if run_id
            else ChurnModel.load(self.spark, model_ref)
        )

    def register(self, model_name: str, run_id: str, alias: str | None = None) -> int:
        """Register a run as the model's next version, moving ``alias`` to it in the same commit.

        This is a no-op if the run is already registered for the model. Returns the run's version.
        """
        versions = self.registry.read()
        run_version = F.when(F.col("run_id") == run_id, F.col("version"))
        model_versions = versions.filter(F.col("model_name") == model_name)
        latest_version, existing_version = model_versions.agg(
            F.max("version"), F.max(run_version)
        ).first()
        if existing_version is not None:
            return existing_version
        entry = Row(
            model_name=model_name,
            version=(latest_version or 0) + 1,
            run_id=run_id,
            stage="None",
            aliases=[],
            created_at=datetime.now(UTC),
        )
        versions = versions.unionByName(
            storage.create_small_df(self.spark, [entry.asDict()], MODEL_VERSIONS)
        )
        self.registry.write(
            registry.with_alias(versions, alias, entry) if alias else versions
        )
        return entry["version"]

    def set_alias(self, model_name: str, version: int, alias: str) -> None:
        """Point a model's alias at the given version."""
        versions = self.registry.read()
        target = Row(model_name=model_name, version=version)
        if versions.filter(registry.is_version(target)).isEmpty():
            raise LookupError(f"{model_name} has no version {version}")
        self.registry.write(registry.with_alias(versions, alias, target))
