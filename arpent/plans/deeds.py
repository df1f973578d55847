"""Transaction-level summaries and data quality checks, including for unpriced transactions."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arpent.functions.conditions import all_matches, count_true
from arpent.operators.scratch import materialize
from arpent.operators.skew import lookup_join
from arpent.plans.lines import sale_lines
from arpent.plans.transactions import (
    filter_identified_lines,
    priced_transactions,
    build_transactions,
)
from arpent.rules import DEFAULT_RULES, TYPE_SLUGS, Rules
from arpent.schema import TRANSACTION_KEY

# The columns shared by duplicate publications of a deed, and the key of the original publication.
_SIGNATURE_COLUMNS = ["sale_date", "valeur_fonciere", "n_parcels", "parcel_digest"]
_ORIGINAL_KEY = ["original_year", "original_id"]

# Attributes that the report takes from a transaction's first line.
_SHARED_ATTRIBUTES = (
    "code_commune",
    "code_departement",
    "code_section",
    "nature_mutation",
    "sale_month",
    "valeur_fonciere",
)

# Lines of a transaction that match on these columns describe the same property.
_PROPERTY = (
    "id_parcelle",
    "lot1_numero",
    "code_type_local",
    "surface_reelle_bati",
    "nombre_pieces_principales",
)


def transaction_summary(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one row per transaction with its first-line attributes, size metrics and mixed flag."""
    first_line_columns = [
        "line_id",
        "sale_month",
        "sale_date",
        "nature_mutation",
        "code_departement",
        "code_commune",
        "code_type_local",
        "valeur_fonciere",
    ]
    sales = filter_identified_lines(sale_lines(lines, rules))
    # Multiple distinct counts expand their input rows, so compute them on a separate narrow projection.
    distinct_counts = sales.groupBy("id_mutation", "source_year").agg(
        F.count_distinct("id_parcelle").alias("n_parcels"),
        F.count_distinct("code_commune").alias("n_communes"),
    )
    size_columns = ["surface_totale_mutation", "n_lines", "n_parcels", "n_communes"]
    deeds = build_transactions(sales, first_line_columns, rules).join(
        distinct_counts, TRANSACTION_KEY
    )
    return deeds.select(
        *TRANSACTION_KEY, *first_line_columns, *size_columns, "is_mixed"
    )


def mixed_transactions(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count lines per type (null if zero) for transactions that span several property types."""
    count_columns = [f"n_{slug}" for slug in TYPE_SLUGS.values()]
    has_several_types = F.min("code_type_local") < F.max("code_type_local")
    return (
        build_transactions(
            sale_lines(lines, rules), rules=rules, has_several_types=has_several_types
        )
        .filter("has_several_types")
        .select(
            *TRANSACTION_KEY,
            *[F.nullifzero(name).alias(name) for name in count_columns],
            count_true(*[F.col(name) == 0 for name in count_columns]).alias("n_absent"),
            "n_repeated_types",
            F.col("is_mixed").alias("excluded"),
        )
    )


def conflicting_transactions(
    lines: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find transactions with conflicting lines, whose price or location depends on file order."""

    def has_conflict(name: str) -> Column:
        partly_null = F.count(name).between(1, F.count("*") - 1)
        return partly_null | (F.min(name) != F.max(name))

    return (
        filter_identified_lines(sale_lines(lines, rules))
        .groupBy(*TRANSACTION_KEY)
        .agg(
            all_matches(
                **{name: has_conflict(name) for name in _SHARED_ATTRIBUTES}
            ).alias("conflicts"),
            F.count("*").alias("n_lines"),
            F.min("valeur_fonciere").alias("min_price"),
            F.max("valeur_fonciere").alias("max_price"),
        )
        .filter(F.size("conflicts") > 0)
    )


def repeated_line_impact(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Price reportable transactions with duplicate property lines before and after deduplication."""
    surface = F.col("surface_reelle_bati")
    n_lines = F.col("n_lines")
    n_retained = F.when(surface > 0, 1).otherwise(n_lines)
    duplicates = (
        filter_identified_lines(sale_lines(lines, rules))
        .filter(surface.isNotNull())
        .groupBy(*TRANSACTION_KEY, *_PROPERTY)
        .agg(F.count("*").alias("n_lines"))
        .groupBy(*TRANSACTION_KEY)
        .agg(
            F.sum(n_lines - n_retained).alias("n_repeats"),
            F.sum(surface * n_retained).alias("surface_without_repeats"),
        )
        .filter(F.col("n_repeats") > 0)
    )
    columns = [
        *TRANSACTION_KEY,
        "valeur_fonciere",
        "surface_totale_mutation",
        "prix_m2",
    ]
    priced = priced_transactions(lines, rules, columns).filter("reportable")
    return priced.join(duplicates, TRANSACTION_KEY).select(
        *TRANSACTION_KEY,
        "n_repeats",
        "surface_totale_mutation",
        "surface_without_repeats",
        "prix_m2",
        F.try_divide("valeur_fonciere", "surface_without_repeats").alias(
            "prix_m2_without_repeats"
        ),
    )


def republished_deeds(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Find transactions that duplicate the date, price and parcels of one in an earlier file.

    Parcel digests can collide, so they only identify candidates. Each is compared, parcel by parcel,
    with the earliest deed that has the same signature; mismatches are then compared with each other.
    """
    first_line = F.min(F.struct("line_id", "sale_date", "valeur_fonciere")).alias(
        "first"
    )
    parcels = materialize(
        filter_identified_lines(sale_lines(lines, rules))
        .groupBy(*TRANSACTION_KEY, "id_parcelle")
        .agg(first_line)
    )
    pass_results = [
        materialize(
            _compare_with_earliest(materialize(_deed_signatures(parcels)), parcels)
        )
    ]
    while not (mismatches := pass_results[-1].filter(~F.col("is_same"))).isEmpty():
        unmatched = mismatches.select(*TRANSACTION_KEY, "line_id", *_SIGNATURE_COLUMNS)
        pass_results.append(materialize(_compare_with_earliest(unmatched, parcels)))
    return (
        reduce(DataFrame.unionByName, pass_results)
        .filter(F.col("is_same") & (F.col("source_year") > F.col("original_year")))
        .select(*TRANSACTION_KEY, *_ORIGINAL_KEY, *_SIGNATURE_COLUMNS)
        .drop("parcel_digest")
    )


def _parcel_digest() -> Column:
    """Aggregate parcel ids into a fixed-size hash, to avoid collecting or sorting large parcel sets."""
    return F.bit_xor(
        F.when(F.col("id_parcelle").isNotNull(), F.xxhash64("id_parcelle"))
    )


def _deed_signatures(parcels: DataFrame) -> DataFrame:
    """Return the first line_id and signature of each transaction with a date, price and parcel."""
    return (
        parcels.groupBy(*TRANSACTION_KEY)
        .agg(
            F.min("first").alias("first"),
            F.count("id_parcelle").alias("n_parcels"),
            _parcel_digest().alias("parcel_digest"),
        )
        .select(*TRANSACTION_KEY, "first.*", "n_parcels", "parcel_digest")
        .filter(F.col("n_parcels") > 0)
        .dropna(subset=["sale_date", "valeur_fonciere"])
    )


def _compare_with_earliest(signatures: DataFrame, parcels: DataFrame) -> DataFrame:
    """Pair each deed with the earliest of its signature, setting `is_same` if their parcels match.

    Only signatures that span several years are included.
    """
    originals = (
        signatures.groupBy(*_SIGNATURE_COLUMNS)
        .agg(
            F.min("source_year").alias("original_year"),
            F.min_by("id_mutation", F.struct("source_year", "line_id")).alias(
                "original_id"
            ),
            F.max("source_year").alias("last_year"),
        )
        .filter(F.col("last_year") > F.col("original_year"))
    )
    candidates = materialize(
        lookup_join(signatures, materialize(originals), _SIGNATURE_COLUMNS)
    )
    candidate_parcels = materialize(
        lookup_join(
            parcels.drop("first"),
            candidates.select(*TRANSACTION_KEY, *_ORIGINAL_KEY),
            TRANSACTION_KEY,
        )
    )
    original_parcels = candidate_parcels.select(*TRANSACTION_KEY, "id_parcelle").toDF(
        *_ORIGINAL_KEY, "id_parcelle"
    )
    shared_parcel_counts = (
        lookup_join(
            candidate_parcels, original_parcels, original_parcels.columns, "left_semi"
        )
        .groupBy(*TRANSACTION_KEY)
        .count()
    )
    is_same = F.col("count").eqNullSafe(F.col("n_parcels"))
    return candidates.join(shared_parcel_counts, TRANSACTION_KEY, "left").withColumn(
        "is_same", is_same
    )
