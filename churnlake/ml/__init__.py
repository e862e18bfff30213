"""Churn classifiers: configuration, training with Spark ML, persistence, scoring and explainability."""
