"""Mappings from property type code to label for each yearly file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arpent.functions.conditions import first_match
from arpent.functions.text import type_slug
from arpent.operators.scratch import materialize
from arpent.operators.skew import lookup_join

_TYPE_KEY = ["source_year", "code_type_local"]


def type_dictionary(lines: DataFrame) -> DataFrame:
    """Return the label and column-name slug for each year and type code.

    If a code has several labels, the least frequent is used, so anomalous labels show up here.
    """
    return _rarest_and_commonest_labels(lines).select(
        *_TYPE_KEY,
        F.col("dictionary_label").alias("type_local"),
        type_slug(F.col("dictionary_label")).alias("slug"),
        "n_lines",
        "n_labels",
    )


def with_type_labels(lines: DataFrame) -> DataFrame:
    """Add the usual_label and the dictionary_label of each line's year and type code."""
    labels = _rarest_and_commonest_labels(lines).select(
        *_TYPE_KEY, "usual_label", "dictionary_label"
    )
    return lookup_join(lines, materialize(labels), _TYPE_KEY, "left")


def label_conflicts(lines: DataFrame) -> DataFrame:
    """Return lines with only one of code and label, or not using their code's most common label."""
    code = F.col("code_type_local")
    label = F.col("type_local")
    problem = first_match(
        no_code=code.isNull() & label.isNotNull(),
        no_label=code.isNotNull() & label.isNull(),
        unusual_label=label != F.col("usual_label"),
    )
    source_columns = ["line_id", *_TYPE_KEY, "type_local"]
    return (
        with_type_labels(lines.select(*source_columns))
        .select(
            *source_columns, "usual_label", "dictionary_label", problem.alias("problem")
        )
        .filter(F.col("problem").isNotNull())
    )


def _rarest_and_commonest_labels(lines: DataFrame) -> DataFrame:
    """Return the least and most frequent label per year and code; ties pick the smallest label."""
    labelled = lines.dropna(subset=["code_type_local", "type_local"])
    counts = labelled.groupBy(*_TYPE_KEY, "type_local").agg(F.count("*").alias("n"))
    return counts.groupBy(*_TYPE_KEY).agg(
        F.min_by("type_local", F.struct("n", "type_local")).alias("dictionary_label"),
        F.min_by("type_local", F.struct(-F.col("n"), "type_local")).alias(
            "usual_label"
        ),
        F.min("n").alias("n_lines"),
        F.count("*").alias("n_labels"),
    )
