"""Aggregate sale lines into one row per transaction and compute the price per square metre.

A transaction is the set of sale lines sharing a source year and deed id. Every line repeats the
total deed price, so values are taken from the first line in file order, while built areas are
summed. A transaction with two or more repeated property types is mixed and has no unit price.

All aggregates use fixed-size buffers and are partially computed before the shuffle. A heavily
skewed key, even one with a billion lines, therefore shuffles only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arpent.functions.conditions import count_true
from arpent.functions.dates import sale_month
from arpent.functions.numbers import unit_price
from arpent.operators.scratch import materialize
from arpent.operators.skew import lookup_join
from arpent.plans.lines import (
    has_sale_nature,
    in_reported_year,
    is_reportable,
    require_readable_months,
    sale_lines,
)
from arpent.rules import DEFAULT_RULES, HOME_TYPES, PREMISES_TYPES, TYPE_SLUGS, Rules
from arpent.schema import LINE_COLUMNS, PERIOD_KEY, TRANSACTION_KEY

# Schema of a priced transaction.
PRICED_COLUMNS = {
    "source_year": "int",
    "id_mutation": "string",
    "line_id": "bigint",
    "sale_month": "int",
    "sale_date": "date",
    "nature_mutation": "string",
    "code_departement": "string",
    "code_commune": "string",
    "code_section": "string",
    "code_type_local": "int",
    "type_local": "string",
    "valeur_fonciere": "double",
    "surface_totale_mutation": "double",
    "prix_m2": "double",
}


def filter_identified_lines(sales: DataFrame) -> DataFrame:
    """Drop lines with a null deed id, since they belong to no transaction."""
    return sales.filter(F.col("id_mutation").isNotNull())


def has_unlisted_type() -> Column:
    """Return a predicate matching property type codes other than the four official ones."""
    return ~F.col("code_type_local").isin(*TYPE_SLUGS)


def irregular_lines(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the rare sale lines with an unparseable month or an unofficial type code."""
    is_irregular = sale_month(F.col("date_mutation")).isNull() | has_unlisted_type()
    return lines.filter(has_sale_nature(rules) & is_irregular).select(*LINE_COLUMNS)


def lines_of_transactions(lines: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Return the core columns of all lines whose transaction key appears in `lookup_df`."""
    keys = materialize(
        filter_identified_lines(lookup_df).select(*TRANSACTION_KEY).distinct()
    )
    return lookup_join(lines.select(*LINE_COLUMNS), keys, TRANSACTION_KEY, "left_semi")


def aggregate_lines(
    sales: DataFrame,
    keys: Sequence[str],
    first_line_columns: Sequence[str],
    **aggregates: Column,
) -> DataFrame:
    """Aggregate batch or streaming lines by `keys`, given from least to most selective.

    Each row contains `first_line_columns` from the lowest line_id, including nulls; the total
    built area (0 if missing); n_lines; line counts per official type (n_maison, etc.); the
    combined count for houses, flats and commercial premises (n_premises); and any `aggregates`.
    """
    type_code = F.col("code_type_local")
    non_key_columns = [
        column for column in dict.fromkeys(first_line_columns) if column not in keys
    ]
    measures = {
        "surface_totale_mutation": F.coalesce(F.sum("surface_reelle_bati"), F.lit(0.0)),
        "n_lines": F.count("*"),
        **{
            f"n_{slug}": F.count_if(type_code == code)
            for code, slug in TYPE_SLUGS.items()
        },
        "n_premises": F.count_if(type_code.isin(*PREMISES_TYPES)),
        **aggregates,
    }
    first_line = F.min_by(F.struct(*non_key_columns), "line_id")
    # Spark sorts by the grouping keys, which is fastest with the most selective key first.
    return sales.groupBy(*reversed(keys)).agg(
        *[first_line[column].alias(column) for column in non_key_columns],
        *[measure.alias(name) for name, measure in measures.items()],
    )


def count_lines_per_type(sales: DataFrame) -> DataFrame:
    """Count lines (n_lines) per transaction and non-null property type code."""
    typed = filter_identified_lines(sales).filter(F.col("code_type_local").isNotNull())
    return typed.groupBy(*TRANSACTION_KEY, "code_type_local").agg(
        F.count("*").alias("n_lines")
    )


def flag_mixed(
    df: DataFrame, unlisted_counts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add n_repeated_types and is_mixed to aggregated transactions.

    Unofficial type codes also count as types. They are rare and have unbounded cardinality, so
    their `count_lines_per_type` rows are passed as `unlisted_counts` instead of adding a column
    per code.
    """
    repeated_unlisted = (
        unlisted_counts.filter(F.col("n_lines") >= rules.min_lines_per_type)
        .groupBy(*TRANSACTION_KEY)
        .agg(F.count("*").cast("int").alias("n_unlisted"))
    )
    n_listed = count_true(
        *[
            F.col(f"n_{slug}") >= rules.min_lines_per_type
            for slug in TYPE_SLUGS.values()
        ]
    )
    return (
        df.join(repeated_unlisted, TRANSACTION_KEY, "left")
        .withColumn("n_repeated_types", n_listed + F.zeroifnull("n_unlisted"))
        .withColumn("is_mixed", F.col("n_repeated_types") >= 2)
        .drop("n_unlisted")
    )


def build_transactions(
    sales: DataFrame,
    first_line_columns: Sequence[str] = (),
    rules: Rules = DEFAULT_RULES,
    irregular: DataFrame | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Build one row per transaction, with the columns of `aggregate_lines` and `flag_mixed`.

    Unselected counts are pruned from the plan and add no cost. Pass materialized
    `irregular_lines` as `irregular` to avoid a second scan for unofficial type codes.
    """
    agg_df = aggregate_lines(
        filter_identified_lines(sales),
        TRANSACTION_KEY,
        first_line_columns,
        **aggregates,
    )
    candidates = sales if irregular is None else sale_lines(irregular, rules)
    return flag_mixed(
        agg_df, count_lines_per_type(candidates.filter(has_unlisted_type())), rules
    )


def without_mixed(sales: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Drop the sale lines of mixed transactions, keeping lines with a null deed id."""
    mixed_keys = (
        build_transactions(sales, rules=rules)
        .filter("is_mixed")
        .select(*TRANSACTION_KEY)
    )
    return lookup_join(sales, materialize(mixed_keys), TRANSACTION_KEY, "left_anti")


def with_unit_price(transactions: DataFrame) -> DataFrame:
    """Add prix_m2, which is null for mixed transactions and non-finite results.

    Zero, negative and extreme prices are preserved.
    """
    price = unit_price(F.col("valeur_fonciere"), F.col("surface_totale_mutation"))
    return transactions.withColumn("prix_m2", F.when(~F.col("is_mixed"), price))


def priced_transactions(
    lines: DataFrame,
    rules: Rules = DEFAULT_RULES,
    columns: Sequence[str] = tuple(PRICED_COLUMNS),
    strict: bool = False,
    irregular: DataFrame | None = None,
) -> DataFrame:
    """Return transactions that have a price per square metre, with a `reportable` flag.

    `columns` may include any line column (taken from the first line) or any output column of
    `build_transactions`, which also documents `irregular`. Sales with an unparseable month are
    dropped, or raise `InvalidMonthError` if `strict` is set.
    """
    if strict:
        require_readable_months(lines, rules)
    sales = sale_lines(lines, rules)
    required_columns = [*columns, "sale_month", "code_type_local", "valeur_fonciere"]
    first_line_columns = [
        column for column in required_columns if column in sales.columns
    ]
    transactions = build_transactions(sales, first_line_columns, rules, irregular)
    return (
        with_unit_price(transactions)
        .filter(F.col("prix_m2").isNotNull())
        .select(
            *columns, F.coalesce(is_reportable(rules), F.lit(False)).alias("reportable")
        )
    )


def reportable_sales(
    lines: DataFrame,
    columns: Sequence[str] = tuple(PRICED_COLUMNS),
    rules: Rules = DEFAULT_RULES,
    store: bool = True,
    irregular: DataFrame | None = None,
) -> DataFrame:
    """Return reportable priced transactions, the `sales` input to the statistics and analyses.

    The result contains the period key, code_type_local, prix_m2 and `columns`. Most analyses
    read it more than once, so it is eagerly materialized unless `store` is False.
    """
    columns = list(dict.fromkeys([*PERIOD_KEY, "code_type_local", "prix_m2", *columns]))
    filtered_lines = lines.filter(in_reported_year(rules))
    priced = priced_transactions(filtered_lines, rules, columns, irregular=irregular)
    sales = priced.filter("reportable").select(*columns)
    return materialize(sales) if store else sales


def is_single_home() -> Column:
    """Return a predicate matching sales of one house or flat, plus any outbuildings or land."""
    return F.col("code_type_local").isin(*HOME_TYPES) & (F.col("n_premises") == 1)
