"""Batch jobs that read paths or DataFrames and write their results. All are safe to rerun."""
