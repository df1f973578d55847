"""Reconciliation of input lines with the report: row counts per stage and exclusion reasons."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arpent.functions.conditions import first_match
from arpent.functions.dates import period_label
from arpent.operators.order_statistics import median, summarise
from arpent.operators.scratch import materialize
from arpent.plans.areas import code_columns
from arpent.plans.calendar import reported_months, reported_years
from arpent.plans.lines import (
    has_reported_type,
    has_sale_nature,
    in_reported_period,
    in_reported_year,
    prepare_lines,
    sale_lines,
)
from arpent.plans.report import line_counts, report_areas
from arpent.plans.transactions import (
    flag_mixed,
    has_unlisted_type,
    count_lines_per_type,
    priced_transactions,
    aggregate_lines,
    build_transactions,
    with_unit_price,
)
from arpent.rules import DEFAULT_RULES, DEPARTEMENT, NATION, Rules
from arpent.schema import AREA_KEY, PERIOD_KEY, TRANSACTION_KEY


def stage_counts(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count rows per year after filtering sales, dropping mixed transactions and taking first lines.

    Lines with a null deed id are kept in the second stage and count as a single row in the third.
    """
    return count_stages(tallies_with_unidentified_lines(lines, [], rules, lines), rules)


def tallies_with_unidentified_lines(
    lines: DataFrame,
    first_line_columns: Sequence[str],
    rules: Rules,
    irregular: DataFrame,
) -> DataFrame:
    """Build the reported years' transactions, plus one row per year for lines with a null deed id.

    That row is never flagged as mixed. `irregular` must contain at least the `irregular_lines`.
    """
    year_filter = in_reported_year(rules)
    tallies = aggregate_lines(
        sale_lines(lines.filter(year_filter), rules),
        TRANSACTION_KEY,
        first_line_columns,
    )
    unlisted_type_lines = sale_lines(
        irregular.filter(year_filter & has_unlisted_type()), rules
    )
    deeds = flag_mixed(tallies, count_lines_per_type(unlisted_type_lines), rules)
    return deeds.withColumn(
        "is_mixed", F.col("is_mixed") & F.col("id_mutation").isNotNull()
    )


def count_stages(tallies: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute `stage_counts` from the output of `tallies_with_unidentified_lines`."""
    stages = {
        "all_sales": F.sum("n_lines"),
        "without_mixed": F.sum(F.when(~F.col("is_mixed"), F.col("n_lines"))),
        "first_lines": F.count("n_lines"),
    }
    return (
        tallies.select("source_year", "n_lines", "is_mixed")
        .unionByName(
            reported_years(tallies.sparkSession, rules), allowMissingColumns=True
        )
        .groupBy("source_year")
        .agg(*[F.zeroifnull(count).alias(stage) for stage, count in stages.items()])
        .unpivot("source_year", list(stages), "stage", "n_rows")
    )


def pricing_funnel(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count lines and transactions by year and outcome: reported, or the first exclusion reason."""
    line_outcome = first_match(
        other_nature=~has_sale_nature(rules).eqNullSafe(True),
        unreadable_month=F.col("sale_month").isNull(),
        no_id=F.col("id_mutation").isNull(),
    )
    excluded_line_counts = (
        prepare_lines(lines)
        .groupBy("source_year", line_outcome.alias("outcome"))
        .agg(F.count("*").alias("n_lines"))
        .filter(F.col("outcome").isNotNull())
    )
    deed_outcome = first_match(
        mixed=F.col("is_mixed"),
        no_price=F.col("valeur_fonciere").isNull(),
        no_surface=F.col("prix_m2").isNull(),
        other_type=~has_reported_type(rules).eqNullSafe(True),
        outside_period=~in_reported_period(rules),
        reported=F.lit(True),
    )
    first_line_columns = ["sale_month", "code_type_local", "valeur_fonciere"]
    return (
        with_unit_price(
            build_transactions(sale_lines(lines, rules), first_line_columns, rules)
        )
        .groupBy("source_year", deed_outcome.alias("outcome"))
        .agg(F.sum("n_lines").alias("n_lines"), F.count("*").alias("n_transactions"))
        .unionByName(excluded_line_counts, allowMissingColumns=True)
    )


def count_reconciliation(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Break down each national count into the department total and four exclusion categories."""
    exclusion_reason = first_match(
        n_no_label=F.col("type_local").isNull(),
        n_no_departement=F.col("code_departement").isNull(),
        n_no_price=F.col("valeur_fonciere").isNull(),
    )
    group_key = [*PERIOD_KEY, "code_type_local"]
    counts = (
        line_counts(lines, rules)
        .groupBy(
            *group_key,
            F.col("code_departement").alias("code_geo"),
            exclusion_reason.alias("gap"),
        )
        .agg(F.count("*").alias("n"))
    )
    reported = _reported_areas(lines, replace(rules, levels=(DEPARTEMENT,)))
    category = F.coalesce(
        "gap",
        F.when(F.col("echelle_geo").isNull(), "n_area_dropped").otherwise(
            "n_departements"
        ),
    )
    categories = (
        "n_no_label",
        "n_no_departement",
        "n_no_price",
        "n_area_dropped",
        "n_departements",
    )
    calendar = reported_months(lines.sparkSession, rules).withColumn(
        "code_type_local", F.explode(F.lit(list(rules.types)))
    )
    return (
        counts.join(reported, [*PERIOD_KEY, "code_geo"], "left")
        .unionByName(calendar, allowMissingColumns=True)
        .groupBy(period_label(), "code_type_local")
        .agg(
            F.zeroifnull(F.sum("n")).alias("n_nation"),
            *[
                F.zeroifnull(F.sum(F.when(category == name, F.col("n")))).alias(name)
                for name in categories
            ],
        )
    )


def unreported_areas(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the areas and months with sale lines but no report row, as none could be priced."""
    rules = replace(
        rules, levels=tuple(level for level in rules.levels if level != NATION)
    )
    group_key = [*PERIOD_KEY, *AREA_KEY]
    return (
        report_areas(line_counts(lines, rules), rules.levels)
        .groupBy(*group_key)
        .agg(
            F.count("*").alias("n_lines"),
            F.count("valeur_fonciere").alias("n_with_price"),
            F.count_distinct("id_mutation").alias("n_transactions"),
        )
        .join(_reported_areas(lines, rules), group_key, "left_anti")
        .select(period_label(), *AREA_KEY, "n_lines", "n_with_price", "n_transactions")
    )


def first_line_bias(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Measure the price bias from excluding deeds whose first line is, e.g., a cellar or a garden.

    A priced transaction is `overlooked` if its first line has no reported type but its other
    lines have exactly one. For each year, department and type, return the median price of the
    reported sales, the overlooked sales and both combined.
    """
    group_key = ["source_year", "code_departement", "code_type_local"]
    reported_type = F.when(has_reported_type(rules), F.col("code_type_local"))
    unique_type = F.when(
        F.min(reported_type) == F.max(reported_type), F.min(reported_type)
    )
    first_line_columns = [*group_key, "sale_month", "valeur_fonciere"]
    prices = (
        with_unit_price(
            build_transactions(
                sale_lines(lines, rules), first_line_columns, rules, only=unique_type
            )
        )
        .filter(in_reported_period(rules))
        .select(
            *group_key[:2],
            F.coalesce(reported_type, "only").alias("code_type_local"),
            "prix_m2",
            F.when(reported_type.isNotNull(), F.col("prix_m2")).alias("reported"),
            F.when(reported_type.isNull(), F.col("prix_m2")).alias("overlooked"),
        )
        .dropna(subset=[*group_key, "prix_m2"])
    )
    return summarise(
        materialize(prices),
        group_key,
        n_reported=F.count("reported"),
        n_overlooked=F.count("overlooked"),
        median_reported=median("reported"),
        median_overlooked=median("overlooked"),
        median_together=median("prix_m2"),
    )


def _reported_areas(lines: DataFrame, rules: Rules) -> DataFrame:
    """Return the period and area keys present in the report, without computing its metrics."""
    priced = priced_transactions(
        lines, rules, [*PERIOD_KEY, *code_columns(rules.levels), "type_local"]
    )
    return (
        report_areas(priced.filter("reportable"), rules.levels)
        .select(*PERIOD_KEY, *AREA_KEY)
        .distinct()
    )
