"""Filters that select sale lines from the lines of all transactions.

A sale line has one of the sale natures and a date with a parseable month. Text is matched
exactly: nothing is trimmed, case-folded or normalised.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arpent.errors import InvalidMonthError
from arpent.functions.dates import sale_date, sale_month
from arpent.functions.geo import section_code
from arpent.functions.numbers import nan_to_null
from arpent.rules import DEFAULT_RULES, Rules


def prepare_lines(lines: DataFrame) -> DataFrame:
    """Add sale_month, sale_date and code_section, and convert NaN prices and areas to null."""
    return lines.withColumns(
        {
            "valeur_fonciere": nan_to_null(F.col("valeur_fonciere")),
            "surface_reelle_bati": nan_to_null(F.col("surface_reelle_bati")),
            "code_section": section_code(F.col("id_parcelle")),
            "sale_month": sale_month(F.col("date_mutation")),
            "sale_date": sale_date(F.col("date_mutation")),
        }
    )


def has_sale_nature(rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether a line's transaction nature counts as a sale."""
    return F.col("nature_mutation").isin(*rules.natures)


def has_reported_type(rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether a row's property type is included in the report."""
    return F.col("code_type_local").isin(*rules.types)


def in_reported_year(rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether a row's source year is included in the report."""
    return F.col("source_year").isin(*rules.years)


def in_reported_period(rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether a row falls in a valid month of a reported year."""
    return in_reported_year(rules) & F.col("sale_month").between(1, 12)


def is_reportable(rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether a sale line or transaction has a reported property type and period."""
    return has_reported_type(rules) & in_reported_period(rules)


def sale_lines(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the prepared sale lines for all years and property types."""
    return prepare_lines(lines).filter(
        has_sale_nature(rules) & F.col("sale_month").isNotNull()
    )


def is_undatable_sale(rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether a line has a sale nature but no parseable month."""
    return has_sale_nature(rules) & sale_month(F.col("date_mutation")).isNull()


def unreadable_sale_lines(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the unmodified lines that have a sale nature but no parseable month."""
    return lines.filter(is_undatable_sale(rules))


def require_readable_months(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> None:
    """Raise `InvalidMonthError` identifying the first sale with no parseable month, if any."""
    if (
        line := unreadable_sale_lines(lines, rules)
        .orderBy("source_year", "line_id")
        .first()
    ):
        raise InvalidMonthError(
            f"transaction {line.id_mutation} of {line.source_year} (line {line.line_id}) "
            f"has no readable month in its date {line.date_mutation!r}"
        )
