"""Allocation of a deed's total price across its premises."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arpent.functions.numbers import is_positive
from arpent.operators.order_statistics import median, summarise
from arpent.operators.scratch import materialize
from arpent.operators.skew import lookup_join, salted_join
from arpent.plans.lines import is_reportable, sale_lines
from arpent.plans.transactions import (
    filter_identified_lines,
    build_transactions,
    with_unit_price,
)
from arpent.rules import DEFAULT_RULES, PREMISES_TYPES, Rules
from arpent.schema import TRANSACTION_KEY

_MARKET_KEY = ["source_year", "code_type_local"]
_LOCAL_MARKET_KEY = [*_MARKET_KEY, "code_departement"]


def apportion_deed_prices(
    lines: DataFrame, rules: Rules = DEFAULT_RULES, min_sales: int = 5
) -> DataFrame:
    """Allocate each deed's price across its house, flat and commercial lines with a positive area.

    This also gives mixed sales a price per square metre. Each line is weighted by its area times
    the median price for its year and type: the department median given at least `min_sales`, else
    the national one. If any line of a deed has no reference price, all its lines are weighted by
    area alone. The allocated values sum to the deed's price.
    """
    sales = sale_lines(lines, rules)
    first_line_columns = [
        "sale_month",
        "code_type_local",
        "code_departement",
        "valeur_fonciere",
    ]
    deeds = with_unit_price(build_transactions(sales, first_line_columns, rules))
    deeds = materialize(deeds.select(*TRANSACTION_KEY, *first_line_columns, "prix_m2"))
    reference_sales = deeds.filter(is_reportable(rules) & (F.col("prix_m2") > 0))

    area = F.col("surface_reelle_bati")
    reference_price = F.col("reference_prix_m2")
    premises = filter_identified_lines(sales).filter(
        F.col("code_type_local").isin(*PREMISES_TYPES) & is_positive(area)
    )
    premises = premises.select("line_id", "id_mutation", *_LOCAL_MARKET_KEY, area)
    premises = materialize(_with_reference_price(premises, reference_sales, min_sales))
    totals = (
        premises.groupBy(*TRANSACTION_KEY)
        .agg(
            F.sum(area).alias("total_area"),
            F.when(
                F.every(reference_price.isNotNull()), F.sum(area * reference_price)
            ).alias("total_worth"),
        )
        .join(deeds.select(*TRANSACTION_KEY, "valeur_fonciere"), TRANSACTION_KEY)
        .filter(is_positive(F.col("valeur_fonciere")))
    )
    share = F.coalesce(
        F.try_divide(area * reference_price, "total_worth"), area / F.col("total_area")
    )
    allocated_value = F.col("valeur_fonciere") * share
    return salted_join(premises, totals, TRANSACTION_KEY).select(
        "line_id",
        *TRANSACTION_KEY,
        "code_type_local",
        reference_price,
        allocated_value.alias("allocated_value"),
        (allocated_value / area).alias("allocated_prix_m2"),
    )


def _with_reference_price(
    premises: DataFrame, reference_sales: DataFrame, min_sales: int
) -> DataFrame:
    local_medians = summarise(
        reference_sales,
        _LOCAL_MARKET_KEY,
        n_peers=F.count("*"),
        local=median("prix_m2"),
    )
    local_medians = materialize(local_medians.filter(F.col("n_peers") >= min_sales))
    national_medians = materialize(
        summarise(reference_sales, _MARKET_KEY, national=median("prix_m2"))
    )
    with_local = lookup_join(premises, local_medians, _LOCAL_MARKET_KEY, "left")
    return lookup_join(with_local, national_medians, _MARKET_KEY, "left").select(
        *premises.columns, F.coalesce("local", "national").alias("reference_prix_m2")
    )
