"""Cleaning, auditing and summarizing call-detail records with Spark."""

from callsieve.plans.batch import BatchResult, run_batch, run_on_rows

__all__ = ["BatchResult", "run_batch", "run_on_rows"]
