"""Data quality checks on loaded lines: dates, column profiles, area codes and coverage gaps."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arpent.functions.conditions import all_matches, first_match
from arpent.functions.dates import month_label, period_index, period_indexes
from arpent.functions.geo import COMMUNE_CODE_LENGTH, PARCEL_ID_LENGTH
from arpent.functions.numbers import nan_to_null
from arpent.operators.skew import lookup_join
from arpent.plans.lines import (
    has_sale_nature,
    in_reported_period,
    prepare_lines,
    sale_lines,
)
from arpent.rules import DEFAULT_RULES, Rules
from arpent.schema import CORE_COLUMNS


def sale_date_audit(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return lines with a sale nature whose date is missing, malformed or outside source_year."""
    month = F.col("sale_month")
    date = F.col("sale_date")
    problem = first_match(
        missing=F.col("date_mutation").isNull(),
        unreadable_month=month.isNull(),
        month_out_of_range=~month.between(1, 12),
        not_a_date=date.isNull(),
        other_year=F.year(date) != F.col("source_year"),
    )
    source_columns = ["line_id", "source_year", "id_mutation", "date_mutation"]
    return (
        prepare_lines(lines.filter(has_sale_nature(rules)))
        .select(
            *source_columns,
            problem.alias("problem"),
            month.isNull().alias("stops_strict_run")
        )
        .filter(F.col("problem").isNotNull())
    )


def column_profile(lines: DataFrame) -> DataFrame:
    """Profile each core column by year: nulls, exact distinct count, mode frequency and range."""

    def to_value_struct(name: str, is_text: bool) -> Column:
        text = F.col(name) if is_text else F.lit(None).cast("string")
        number = (
            F.lit(None).cast("double")
            if is_text
            else nan_to_null(F.col(name).cast("double"))
        )
        return F.struct(
            F.lit(name).alias("column_name"), text.alias("text"), number.alias("number")
        )

    value_structs = F.array(
        *[
            to_value_struct(name, dtype == "string")
            for name, dtype in CORE_COLUMNS.items()
        ]
    )
    value_counts = (
        lines.select("source_year", F.inline(value_structs))
        .groupBy("source_year", "column_name", "text", "number")
        .agg(F.count("*").alias("n"))
    )
    is_null = F.col("text").isNull() & F.col("number").isNull()
    return value_counts.groupBy("source_year", "column_name").agg(
        F.sum("n").alias("n_lines"),
        F.sum(F.when(is_null, F.col("n")).otherwise(0)).alias("n_null"),
        F.count_if(~is_null).alias("n_distinct"),
        F.max(F.when(is_null, 0).otherwise(F.col("n"))).alias("top_count"),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
        F.max(F.length("text")).alias("max_length"),
    )


def geo_code_audit(
    lines: DataFrame, departements: DataFrame, communes: DataFrame, parcels: DataFrame
) -> DataFrame:
    """Count lines per year whose area codes conflict with each other or the reference tables."""
    # Pre-aggregate to a few rows per parcel before joining the large parcel reference table.
    parcel_counts = (
        _with_geo_code_errors(lines, departements, communes)
        .groupBy("id_parcelle", "source_year", "faults")
        .agg(F.count("*").alias("n_lines"), F.min("line_id").alias("first_line_id"))
    )
    parcel_lookup = parcels.select("id_parcelle", F.lit(True).alias("is_listed"))
    extra_flags = all_matches(
        unknown_parcel=F.col("id_parcelle").isNotNull() & F.col("is_listed").isNull(),
        every_line=F.lit(True),
    )
    year_total = F.max("n_lines").over(Window.partitionBy("source_year"))
    return (
        parcel_counts.join(parcel_lookup, "id_parcelle", "left")
        .withColumn("fault", F.explode(F.concat("faults", extra_flags)))
        .groupBy("source_year", "fault")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.min("first_line_id").alias("first_line_id"),
        )
        .withColumn("line_share", F.col("n_lines") / year_total)
        .filter(F.col("fault") != "every_line")
    )


def _with_geo_code_errors(
    lines: DataFrame, departements: DataFrame, communes: DataFrame
) -> DataFrame:
    """Add `faults`, the validation errors detectable without the parcel reference table."""
    codes = ["code_departement", "code_commune", "ancien_code_commune", "id_parcelle"]
    departement, commune, former_commune, parcel = map(F.col, codes)
    departement_lookup = departements.select(
        "code_departement", F.lit(True).alias("is_known")
    )
    commune_lookup = communes.select(
        "code_commune", departement.alias("listed_departement")
    )
    enriched = lines.select("line_id", "source_year", *codes)
    enriched = lookup_join(enriched, departement_lookup, ["code_departement"], "left")
    enriched = lookup_join(enriched, commune_lookup, ["code_commune"], "left")

    parcel_commune = F.substring(parcel, 1, COMMUNE_CODE_LENGTH)
    errors = all_matches(
        missing_code=departement.isNull() | commune.isNull() | parcel.isNull(),
        unknown_departement=departement.isNotNull() & F.col("is_known").isNull(),
        unknown_commune=commune.isNotNull() & F.col("listed_departement").isNull(),
        wrong_departement=departement != F.col("listed_departement"),
        parcel_length=F.length(parcel) != PARCEL_ID_LENGTH,
        parcel_elsewhere=(parcel_commune != commune)
        & ~parcel_commune.eqNullSafe(former_commune),
    )
    return enriched.withColumn("faults", errors)


def coverage_gaps(
    lines: DataFrame, departements: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each run of consecutive months in which a known department has no sale lines."""
    covered_months = (
        sale_lines(lines, rules)
        .filter(in_reported_period(rules))
        .select("code_departement", period_index().alias("period"))
        .distinct()
    )
    expected_months = departements.select(
        "code_departement", F.explode(period_indexes(rules.years)).alias("period")
    )
    # Gaps and islands: period minus rank is constant across consecutive missing months.
    rank = F.row_number().over(Window.partitionBy("code_departement").orderBy("period"))
    return (
        expected_months.join(
            covered_months, ["code_departement", "period"], "left_anti"
        )
        .withColumn("run", F.col("period") - rank)
        .groupBy("code_departement", "run")
        .agg(
            month_label(F.min("period")).alias("first_month"),
            month_label(F.max("period")).alias("last_month"),
            F.count("*").cast("int").alias("n_months"),
        )
        .drop("run")
    )
