"""Customer churn analytics on Spark: lakehouse, feature store, models, drift and telemetry."""

__version__ = "0.1.0"
