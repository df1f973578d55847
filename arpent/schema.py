"""Schemas and key columns shared across modules."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from arpent.rules import DEFAULT_RULES, LEVELS, Rules

# Columns present in every yearly file, feed row and correction.
CORE_COLUMNS = {
    "id_mutation": "string",
    "date_mutation": "string",
    "code_departement": "string",
    "code_commune": "string",
    "id_parcelle": "string",
    "nature_mutation": "string",
    "code_type_local": "int",
    "type_local": "string",
    "valeur_fonciere": "double",
    "surface_reelle_bati": "double",
}

# Adds source metadata: line_id increases in file order and source_year is the year of the file.
LINE_COLUMNS = {"line_id": "bigint", "source_year": "int", **CORE_COLUMNS}

# Deed ids restart in each yearly file, so the transaction key includes the year.
TRANSACTION_KEY = ["source_year", "id_mutation"]

# The year comes from the source file; only the month comes from the deed date.
PERIOD_KEY = ["source_year", "sale_month"]

AREA_KEY = ["echelle_geo", "code_geo"]
REPORT_KEY = ["annee_mois", *AREA_KEY]

# Report column prefixes: sale count, mean price and median price.
MEASURES = ("nb_ventes", "moy_prix_m2", "med_prix_m2")


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format a mapping of column names to types as a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def measure_columns(rules: Rules = DEFAULT_RULES) -> list[str]:
    """Return the report's measure column names: counts, then means, then medians."""
    return [
        f"{measure}_{slug}"
        for measure in MEASURES
        for slug in rules.type_slugs.values()
    ]


def report_columns(rules: Rules = DEFAULT_RULES) -> dict[str, str]:
    """Return the report's column names and types in output order."""
    measures = dict.fromkeys(measure_columns(rules), "bigint")
    return {
        "code_geo": "string",
        **measures,
        "echelle_geo": "string",
        "annee_mois": "string",
    }


def report_order() -> list[Column]:
    """Return the report's sort keys: month, then geographic level, then area code."""
    level_rank = F.array_position(F.lit(list(LEVELS)), F.col("echelle_geo"))
    return [F.col("annee_mois"), level_rank, F.col("code_geo")]
