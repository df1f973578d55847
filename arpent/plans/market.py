"""Market breakdowns: transaction natures, largest sales, home sizes and undeveloped land."""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arpent.functions.numbers import finite_or_null, is_positive
from arpent.operators.order_statistics import median, summarise
from arpent.operators.scratch import materialize
from arpent.operators.skew import lookup_join
from arpent.plans.lines import sale_lines
from arpent.plans.transactions import (
    filter_identified_lines,
    is_single_home,
    aggregate_lines,
    build_transactions,
)
from arpent.rules import BUILDING_LAND_SALE, DEFAULT_RULES, ORDINARY_SALE, Rules
from arpent.schema import TRANSACTION_KEY

_DEPARTEMENT_YEAR_KEY = ["source_year", "code_departement"]


def market_value_by_nature(lines: DataFrame) -> DataFrame:
    """Sum transaction values by year, department and nature, including non-sale natures."""
    first_line_columns = ["code_departement", "nature_mutation", "valeur_fonciere"]
    price = finite_or_null(F.col("valeur_fonciere"))
    year_total = F.sum("total_value").over(Window.partitionBy("source_year"))
    return (
        aggregate_lines(
            filter_identified_lines(lines), TRANSACTION_KEY, first_line_columns
        )
        .groupBy(*_DEPARTEMENT_YEAR_KEY, "nature_mutation")
        .agg(
            F.count("*").alias("n_deeds"),
            F.count(price).alias("n_with_price"),
            F.zeroifnull(F.sum(price)).alias("total_value"),
        )
        .withColumn("value_share", F.try_divide("total_value", year_total))
    )


def largest_transactions(
    lines: DataFrame, rules: Rules = DEFAULT_RULES, top: int = 10
) -> DataFrame:
    """Return the `top` transactions by value per year and department, with their value share."""
    first_line_columns = ["line_id", "code_departement", "valeur_fonciere"]
    transactions = materialize(
        build_transactions(sale_lines(lines, rules), first_line_columns, rules)
        .filter(
            F.col("code_departement").isNotNull()
            & is_positive(F.col("valeur_fonciere"))
        )
        .select(*TRANSACTION_KEY, *first_line_columns, "n_lines")
    )
    totals = transactions.groupBy(*_DEPARTEMENT_YEAR_KEY).agg(
        F.sum("valeur_fonciere").alias("total")
    )
    # Compute only the rank over this window, so each task shuffles just its local top rows.
    rank_window = Window.partitionBy(*_DEPARTEMENT_YEAR_KEY).orderBy(
        F.desc("valeur_fonciere"), "line_id"
    )
    return (
        transactions.withColumn("rank_no", F.row_number().over(rank_window))
        .filter(F.col("rank_no") <= top)
        .join(totals, _DEPARTEMENT_YEAR_KEY)
        .select(
            *_DEPARTEMENT_YEAR_KEY,
            "rank_no",
            "id_mutation",
            "valeur_fonciere",
            "n_lines",
            (F.col("valeur_fonciere") / F.col("total")).alias("value_share"),
        )
    )


def price_by_rooms(sales: DataFrame) -> DataFrame:
    """Compute the median price, area and unit price of single-home sales by number of rooms."""
    rooms = F.col("nombre_pieces_principales")
    band = (
        F.when(rooms >= 5, "5+")
        .when(rooms >= 1, rooms.cast("string"))
        .otherwise("unknown")
    )
    homes = sales.filter(is_single_home()).dropna(subset="code_departement")
    return summarise(
        homes.withColumn("rooms_band", band),
        [*_DEPARTEMENT_YEAR_KEY, "code_type_local", "rooms_band"],
        n_priced=F.count("*"),
        median_price=median("valeur_fonciere"),
        median_surface=median("surface_totale_mutation"),
        median_prix_m2=median("prix_m2"),
    )


def off_plan_and_auction_gap(sales: DataFrame, min_sales: int = 3) -> DataFrame:
    """Compute other natures' median price ratio to ordinary sales of the same commune and type."""
    join_keys = ["source_year", "code_type_local", "code_commune"]
    is_ordinary = F.col("nature_mutation") == ORDINARY_SALE
    valid_sales = sales.filter(F.col("prix_m2") > 0)
    benchmarks = summarise(
        valid_sales.filter(is_ordinary).dropna(subset="code_commune"),
        join_keys,
        n_ordinary=F.count("*"),
        benchmark=median("prix_m2"),
    ).filter(F.col("n_ordinary") >= min_sales)

    group_keys = ["source_year", "code_type_local", "nature_mutation"]
    joined = lookup_join(
        valid_sales.filter(~is_ordinary), materialize(benchmarks), join_keys, "left"
    )
    ratios = joined.select(
        *group_keys, (F.col("prix_m2") / F.col("benchmark")).alias("ratio")
    )
    return summarise(
        materialize(ratios),
        group_keys,
        n_priced=F.count("*"),
        n_compared=F.count("ratio"),
        median_ratio=median("ratio"),
    )


def land_prices(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute prices per square metre of undeveloped land by year, department and land use."""
    rules = replace(
        rules, natures=tuple(dict.fromkeys([*rules.natures, BUILDING_LAND_SALE]))
    )
    group_keys = [*_DEPARTEMENT_YEAR_KEY, "land_use"]
    land_sales = _land_sales(sale_lines(lines, rules)).select(
        *group_keys, "area", (F.col("valeur_fonciere") / F.col("area")).alias("prix_m2")
    )
    return summarise(
        materialize(land_sales),
        group_keys,
        n_transactions=F.count("*"),
        total_area=F.sum("area"),
        median_prix_m2=median("prix_m2"),
    )


def _land_sales(sales: DataFrame) -> DataFrame:
    """Return land-only transactions with the `area` and `land_use` of their deduplicated plots."""
    land_transactions = (
        aggregate_lines(
            filter_identified_lines(sales),
            TRANSACTION_KEY,
            ["code_departement", "valeur_fonciere"],
            n_built=F.count("code_type_local"),
        )
        .filter((F.col("n_built") == 0) & is_positive(F.col("valeur_fonciere")))
        .dropna(subset="code_departement")
    )
    use_code = F.col("code_nature_culture")
    land_use = (
        F.when(F.count(use_code) == 0, "unknown")
        .when(
            (F.count(use_code) == F.count("*")) & (F.min(use_code) == F.max(use_code)),
            F.min(use_code),
        )
        .otherwise("mixed")
    )
    plots = (
        filter_identified_lines(sales)
        .filter(
            F.col("code_type_local").isNull() & is_positive(F.col("surface_terrain"))
        )
        .select(*TRANSACTION_KEY, "id_parcelle", use_code, "surface_terrain")
        .distinct()
        .groupBy(*TRANSACTION_KEY)
        .agg(F.sum("surface_terrain").alias("area"), land_use.alias("land_use"))
    )
    return land_transactions.join(plots, TRANSACTION_KEY)
