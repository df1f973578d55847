"""Validate sale dates so that sales are not silently dropped from the statistics."""

from pyspark.sql import DataFrame

from arpent.operators.scratch import materialize
from arpent.plans.lines import (
    in_reported_year,
    require_readable_months,
    unreadable_sale_lines,
)
from arpent.plans.transactions import irregular_lines
from arpent.rules import DEFAULT_RULES, Rules


def line_quarantine_path(output_dir: str) -> str:
    """Return the Parquet path where `validate_sale_dates` writes quarantined lines."""
    return f"{output_dir}/quarantine/sale_lines"


def validate_sale_dates(
    lines: DataFrame,
    output_dir: str,
    rules: Rules = DEFAULT_RULES,
    strict: bool = False,
) -> DataFrame:
    """Quarantine sale lines with an unparseable month.

    Returns all `irregular_lines`, computed in the same pass, for reuse in pricing.

    Raises:
        InvalidMonthError: Instead of quarantining, if `strict` is set. The message identifies the
            first invalid transaction.
    """
    irregular = materialize(irregular_lines(lines, rules))
    if strict:
        require_readable_months(irregular, rules)
    invalid_lines = unreadable_sale_lines(irregular, rules)
    invalid_lines.write.parquet(line_quarantine_path(output_dir), mode="overwrite")
    return irregular


def validate_report_sale_dates(
    lines: DataFrame,
    output_dir: str,
    rules: Rules = DEFAULT_RULES,
    strict: bool = False,
) -> DataFrame:
    """Run `validate_sale_dates` on the reported years, ignoring lines from other years."""
    return validate_sale_dates(
        lines.filter(in_reported_year(rules)), output_dir, rules, strict
    )
