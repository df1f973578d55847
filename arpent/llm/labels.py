"""Labelled examples for the classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_held_out(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string maps to `fold`. False for null ids."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % n_folds).eqNullSafe(fold)


def get_consistent_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one binary `label` per `doc_id`.

    Rows with a null id or a label other than 0 or 1 are ignored. Documents with conflicting labels
    are dropped.
    """
    return (
        labels.filter(F.col("doc_id").isNotNull() & F.col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(
            F.min(label_col).cast("int").alias("label"),
            F.max(label_col).alias("highest"),
        )
        .filter(F.col("label") == F.col("highest"))
        .drop("highest")
    )
