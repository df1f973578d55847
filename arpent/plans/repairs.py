"""Repairs for data entry errors that have an unambiguous correction."""

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arpent.functions.conditions import count_true
from arpent.functions.dates import sale_date, sale_month
from arpent.functions.geo import COMMUNE_CODE_LENGTH
from arpent.operators.scratch import materialize
from arpent.operators.skew import lookup_join
from arpent.plans.transactions import lines_of_transactions
from arpent.rules import DEFAULT_RULES, Rules
from arpent.schema import LINE_COLUMNS, TRANSACTION_KEY

REPAIRED_COLUMNS = {**LINE_COLUMNS, "n_repairs": "int"}

_DAY_FIRST_DATE = r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z"


def repair_lines(
    lines: DataFrame, communes: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Apply the following repairs and add `n_repairs`, the number of columns changed per line.

    * Normalise the case, Unicode form, apostrophes and surrounding spaces of sale natures.
    * Convert DD/MM/YYYY dates to ISO format. Replace any other date with no parseable month with
      its transaction's date, if the transaction has exactly one distinct valid date.
    * Trim an unknown commune code and restore its leading zero, if that yields a known code.
    * Derive the department from the commune, if the commune is known.
    """
    date = F.col("date_mutation")
    is_undated = sale_month(date).isNull()
    iso_date = F.regexp_replace(date, _DAY_FIRST_DATE, "$3-$2-$1")
    repaired_date = F.coalesce(
        F.when(sale_date(iso_date).isNotNull(), iso_date), "deed_date"
    )
    transaction_dates = materialize(
        _deed_dates(lines_of_transactions(lines, lines.filter(is_undated)))
    )
    enriched = lookup_join(
        lines.select(*LINE_COLUMNS), transaction_dates, TRANSACTION_KEY, "left"
    )

    trimmed = F.trim("code_commune")
    needs_padding = F.length(trimmed) == COMMUNE_CODE_LENGTH - 1
    enriched = _lookup_commune(enriched, communes, "as_written", F.col("code_commune"))
    padded = F.when(needs_padding, F.concat(F.lit("0"), trimmed)).otherwise(trimmed)
    enriched = _lookup_commune(enriched, communes, "as_mended", padded)
    commune = F.coalesce("as_written", "as_mended")

    repairs = {
        "date_mutation": F.when(is_undated, repaired_date),
        "nature_mutation": _canonical_nature(F.col("nature_mutation"), rules),
        "code_commune": commune["code_commune"],
        "code_departement": commune["code_departement"],
    }
    repaired = {name: F.coalesce(value, name) for name, value in repairs.items()}
    n_repairs = count_true(
        *(~value.eqNullSafe(F.col(name)) for name, value in repaired.items())
    )
    return enriched.withColumns({**repaired, "n_repairs": n_repairs}).select(
        *REPAIRED_COLUMNS
    )


def _deed_dates(lines: DataFrame) -> DataFrame:
    """Return the `deed_date` of each transaction with exactly one distinct valid date."""
    return (
        lines.filter(sale_date(F.col("date_mutation")).isNotNull())
        .groupBy(*TRANSACTION_KEY)
        .agg(
            F.min("date_mutation").alias("deed_date"),
            F.max("date_mutation").alias("latest"),
        )
        .filter(F.col("deed_date") == F.col("latest"))
        .drop("latest")
    )


def _lookup_commune(
    df: DataFrame, communes: DataFrame, output_column: str, code: Column
) -> DataFrame:
    """Look up `code` and add its commune and department as the struct `output_column`."""
    commune_struct = F.struct("code_commune", "code_departement").alias(output_column)
    commune_lookup = communes.select(
        F.col("code_commune").alias("_code"), commune_struct
    )
    return lookup_join(
        df.withColumn("_code", code), commune_lookup, ["_code"], "left"
    ).drop("_code")


def _canonical_nature(text: Column, rules: Rules) -> Column:
    """Return the canonical sale nature matching the normalised text, or null if none matches."""
    canonical = {
        unicodedata.normalize("NFC", nature).lower(): nature for nature in rules.natures
    }
    normalised = F.replace(
        F.lower(F.trim(text)), F.lit("\N{RIGHT SINGLE QUOTATION MARK}"), F.lit("'")
    )
    for char in sorted(set("".join(canonical))):
        if (decomposed := unicodedata.normalize("NFD", char)) != char:
            normalised = F.replace(normalised, F.lit(decomposed), F.lit(char))
    nature_map = F.map_from_arrays(
        F.lit(list(canonical)), F.lit(list(canonical.values()))
    )
    return F.try_element_at(nature_map, normalised)
