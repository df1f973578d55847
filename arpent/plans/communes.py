"""Commune-level price analyses: rankings, mergers, imputation from neighbours and price zones.

`sales` is always the output of `reportable_sales`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arpent.functions.numbers import round_price
from arpent.operators.graphs import (
    connected_components,
    transitive_closure,
    propagate_values_bfs,
)
from arpent.operators.order_statistics import median, summarise
from arpent.operators.scratch import materialize
from arpent.operators.skew import lookup_join
from arpent.plans.calendar import explode_combinations
from arpent.rules import DEFAULT_RULES, HOME_TYPES, HOUSE, Rules

_MARKET_KEY = ["source_year", "code_type_local"]


def commune_ranking(
    sales: DataFrame, communes: DataFrame, min_sales: int = 5, n_classes: int = 5
) -> DataFrame:
    """Rank `communes` by median price within each department and assign national quantile classes.

    Window partitions hold at most one row per commune, regardless of the number of sales.
    """
    medians = (
        _yearly_medians(sales)
        .filter(F.col("n_priced") >= min_sales)
        .withColumn("med_prix_m2", round_price(F.col("median_prix_m2")))
    )
    department_window = Window.partitionBy(*_MARKET_KEY, "code_departement").orderBy(
        F.desc("med_prix_m2")
    )
    national_window = Window.partitionBy(*_MARKET_KEY)
    n_cheaper = F.rank().over(national_window.orderBy("med_prix_m2")) - 1
    map_class = 1 + F.floor(n_classes * n_cheaper / F.count("*").over(national_window))
    return medians.join(communes, "code_commune").select(
        *_MARKET_KEY,
        "code_commune",
        "nom_commune",
        "code_departement",
        "n_priced",
        "med_prix_m2",
        F.rank().over(department_window).alias("rank_in_departement"),
        map_class.cast("int").alias("map_class"),
    )


def resolve_current_communes(mergers: DataFrame) -> DataFrame:
    """Map each code_commune that was ever merged into another to its current_commune.

    Only the latest merger of each code is used. If reverted mergers form a cycle, all codes that
    lead into it resolve to the smallest code in the cycle.
    """
    src = F.col("ancien_code_commune")
    dst = F.col("nouveau_code_commune")
    successors = (
        mergers.filter(src != dst)
        .groupBy(src.alias("src"))
        .agg(F.min_by(dst, F.struct(-F.unix_date("date_effet"), dst)).alias("dst"))
    )
    paths = transitive_closure(successors)
    superseded_codes = (
        paths.groupBy(F.col("src").alias("code"))
        .agg(F.bool_or(F.col("src") == F.col("dst")).alias("on_cycle"))
        .filter(~F.col("on_cycle"))
    )
    return (
        paths.join(superseded_codes, F.col("dst") == F.col("code"), "left_anti")
        .groupBy(F.col("src").alias("code_commune"))
        .agg(F.min("dst").alias("current_commune"))
    )


def stats_on_current_communes(sales: DataFrame, mergers: DataFrame) -> DataFrame:
    """Compute yearly median prices after mapping each sale to its current commune."""
    successors = materialize(resolve_current_communes(mergers))
    sales_with_commune = sales.dropna(subset="code_commune")
    restated = lookup_join(sales_with_commune, successors, ["code_commune"], "left")
    return summarise(
        restated.withColumn(
            "current_commune", F.coalesce("current_commune", "code_commune")
        ),
        ["current_commune", *_MARKET_KEY],
        n_priced=F.count("*"),
        n_codes=F.count_distinct("code_commune"),
        median_prix_m2=median("prix_m2"),
    )


def fill_prices_from_neighbours(
    sales: DataFrame,
    communes: DataFrame,
    borders: DataFrame,
    rules: Rules = DEFAULT_RULES,
    min_sales: int = 3,
) -> DataFrame:
    """A yearly house and flat price for every listed commune: its own, or one passed on to it."""
    join_key = ["code_commune", *_MARKET_KEY]
    commune_codes = communes.select("code_commune")
    medians = _yearly_medians(sales.filter(F.col("code_type_local").isin(*HOME_TYPES)))
    grid = explode_combinations(
        commune_codes, source_year=rules.years, code_type_local=HOME_TYPES
    )
    grid = materialize(grid.join(medians, join_key, "left").fillna(0, ["n_priced"]))

    seeds = grid.filter(F.col("n_priced") >= min_sales).withColumnsRenamed(
        {"code_commune": "node", "median_prix_m2": "value"}
    )
    edges = (
        _border_edges(borders)
        .join(commune_codes.toDF("src"), "src", "left_semi")
        .join(commune_codes.toDF("dst"), "dst", "left_semi")
    )
    estimates = propagate_values_bfs(seeds, edges, _MARKET_KEY).withColumnRenamed(
        "node", "code_commune"
    )
    return grid.join(estimates, join_key, "left").select(
        *join_key, "n_priced", "ring", F.col("value").alias("estimated_prix_m2")
    )


def price_zones(
    sales: DataFrame, borders: DataFrame, max_gap_percent: int = 10
) -> DataFrame:
    """Group adjacent communes with similar median house prices into connected components."""
    houses = sales.filter((F.col("code_type_local") == HOUSE) & (F.col("prix_m2") > 0))
    houses = houses.dropna(subset="code_commune").select("code_commune", "prix_m2")
    medians = summarise(houses, ["code_commune"], price=median("prix_m2"))
    medians = materialize(medians.withColumn("price", F.rint("price")))

    prices = F.col("src_price"), F.col("dst_price")
    similar_price_edges = (
        _border_edges(borders)
        .join(medians.toDF("src", "src_price"), "src")
        .join(medians.toDF("dst", "dst_price"), "dst")
        .filter(100 * F.greatest(*prices) <= (100 + max_gap_percent) * F.least(*prices))
    )
    components = connected_components(similar_price_edges).withColumnRenamed(
        "node", "code_commune"
    )
    members = materialize(
        medians.join(components, "code_commune", "left").select(
            "code_commune",
            round_price(F.col("price")).alias("med_prix_m2"),
            F.coalesce("component", "code_commune").alias("zone"),
        )
    )
    zones = summarise(
        lookup_join(houses, members, ["code_commune"]),
        ["zone"],
        zone_code=F.min("code_commune"),
        n_communes=F.count_distinct("code_commune"),
        zone_median=median("prix_m2"),
    )
    return members.join(zones, "zone").drop("zone")


def _yearly_medians(sales: DataFrame) -> DataFrame:
    return summarise(
        sales.dropna(subset="code_commune"),
        [*_MARKET_KEY, "code_commune"],
        n_priced=F.count("*"),
        median_prix_m2=median("prix_m2"),
    )


def _border_edges(borders: DataFrame) -> DataFrame:
    return borders.select(
        F.col("code_commune").alias("src"), F.col("code_voisine").alias("dst")
    )
