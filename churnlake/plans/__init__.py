"""Batch jobs that apply the churn rules to stored data and write the results."""
