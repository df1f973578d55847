"""Quarterly national constant-quality price indices: hedonic and repeat-sales.

Both are least-squares fits with about one unknown per quarter. Spark aggregates the sales into the
normal equations, whose size depends only on the number of quarters, and NumPy solves them.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arpent.functions.dates import period_index, quarter_label, quarter_of
from arpent.operators.scratch import materialize
from arpent.rules import DEFAULT_RULES, HOME_TYPES, Rules
from arpent.sources.tables import create_local_table

PLAUSIBLE_PRIX_M2 = (100, 50_000)

_RIDGE = 1
_SIZE_TERM = "log_surface"


def hedonic_price_index(sales: DataFrame) -> DataFrame:
    """Fit ln(prix_m2) = quarter + commune + b * ln(surface) separately for houses and flats.

    Commune effects and b have a ridge penalty of 1. `price_index` is 100 in each type's first
    quarter. `doubling_factor` multiplies the price per square metre when the surface doubles.
    """
    valid_sales = sales.dropna(subset="code_commune").where(
        F.col("code_type_local").isin(*HOME_TYPES)
        & (F.col("surface_totale_mutation") > 0)
        & F.col("prix_m2").between(*PLAUSIBLE_PRIX_M2)
    )
    x = F.log("surface_totale_mutation")
    y = F.log("prix_m2")
    sums = {"n": F.lit(1), "x": x, "y": y, "xx": x * x, "xy": x * y}
    stats = materialize(
        valid_sales.groupBy(
            "code_type_local",
            "code_commune",
            quarter_label(period_index()).alias("term"),
        ).agg(*[F.sum(value).alias(name) for name, value in sums.items()])
    )
    quarter_stats = stats.groupBy("code_type_local", "term").agg(
        *[F.sum(s).alias(s) for s in sums]
    )
    corrections = _absorb_commune_effects(stats).toPandas()

    rows = []
    for type_code, totals in quarter_stats.toPandas().groupby("code_type_local"):
        totals = totals.set_index("term").sort_index()
        *effects, slope = _solve_hedonic(
            totals, corrections[corrections["code_type_local"] == type_code]
        )
        rows += [
            (type_code, quarter, n, 100 * np.exp(effect - effects[0]), 2**slope)
            for (quarter, n), effect in zip(totals["n"].items(), effects)
        ]
    schema = {
        "code_type_local": "int",
        "quarter_label": "string",
        "n_priced": "bigint",
        "price_index": "double",
        "doubling_factor": "double",
    }
    return create_local_table(sales.sparkSession, schema, rows)


def _absorb_commune_effects(stats: DataFrame) -> DataFrame:
    """Compute the corrections to subtract from the normal equations to absorb commune effects.

    Each effect involves only its own commune's sales, so it is eliminated per commune (a Schur
    complement) and the size of the system is independent of the number of communes.
    """
    quarter_term = F.struct("term", F.col("n").cast("double").alias("total"))
    size_term = F.struct(F.lit(_SIZE_TERM).alias("term"), F.sum("x").alias("total"))
    commune_stats = stats.groupBy("code_type_local", "code_commune").agg(
        F.array_append(F.collect_list(quarter_term), size_term).alias("terms"),
        F.sum("y").alias("y"),
        (F.sum("n") + _RIDGE).alias("weight"),
    )
    multiplier = F.col("row.total") / F.col("weight")
    return (
        commune_stats.withColumn("row", F.explode("terms"))
        .withColumn("column", F.explode("terms"))
        .groupBy(
            "code_type_local",
            F.col("row.term").alias("i"),
            F.col("column.term").alias("j"),
        )
        .agg(
            F.sum(multiplier * F.col("column.total")).alias("left"),
            F.sum(multiplier * F.col("y")).alias("right"),
        )
    )


def _solve_hedonic(totals: pd.DataFrame, corrections: pd.DataFrame) -> np.ndarray:
    """Return the effect of each quarter in `totals`, followed by the slope on log surface."""
    x = totals[["x"]].to_numpy()
    lhs = np.block([[np.diag(totals["n"]), x], [x.T, totals["xx"].sum() + _RIDGE]])
    rhs = np.append(totals["y"], totals["xy"].sum())
    term_index = {term: i for i, term in enumerate([*totals.index, _SIZE_TERM])}
    for entry in corrections.itertuples():
        lhs[term_index[entry.i], term_index[entry.j]] -= entry.left
        if entry.i == entry.j:
            rhs[term_index[entry.i]] -= entry.right
    return np.linalg.solve(lhs, rhs)


def repeat_sales_index(
    pairs: DataFrame,
    rules: Rules = DEFAULT_RULES,
    ratio_bounds: tuple[float, float] = (0.2, 5),
) -> DataFrame:
    """Compute the Bailey, Muth and Nourse (1963) index from the `pairs` of `repeat_sales`.

    The index is 100 in the earliest quarter, and null in quarters no chain of pairs connects to it.
    """
    buy_date = F.col("previous_date")
    sell_date = F.col("sale_date")
    quarter_pairs = (
        pairs.where(F.col("price_ratio").between(*ratio_bounds))
        .where(
            F.year(buy_date).isin(*rules.years) & F.year(sell_date).isin(*rules.years)
        )
        .groupBy(
            quarter_of(buy_date).alias("start"), quarter_of(sell_date).alias("end")
        )
        .agg(F.count("*").alias("n"), F.sum(F.log("price_ratio")).alias("change"))
        .where(F.col("start") != F.col("end"))
        .toPandas()
    )
    schema = {"quarter_label": "string", "n_pairs": "bigint", "price_index": "double"}
    rows = [] if quarter_pairs.empty else _solve_repeat_sales(quarter_pairs)
    return create_local_table(pairs.sparkSession, schema, rows)


def _solve_repeat_sales(quarter_pairs: pd.DataFrame) -> list[tuple]:
    quarters = np.union1d(quarter_pairs["start"], quarter_pairs["end"])
    is_start, is_end = (
        quarter_pairs[[name]].to_numpy() == quarters for name in ("start", "end")
    )
    design_matrix = is_end.astype(float) - is_start
    lhs = design_matrix.T @ (quarter_pairs[["n"]].to_numpy() * design_matrix)
    rhs = design_matrix.T @ quarter_pairs["change"].to_numpy()

    is_connected = np.linalg.matrix_power(lhs != 0, len(quarters))[0]
    free_vars = np.flatnonzero(is_connected)[1:]
    log_index = np.zeros(len(quarters))
    log_index[free_vars] = np.linalg.solve(
        lhs[np.ix_(free_vars, free_vars)], rhs[free_vars]
    )
    return [
        (
            quarter,
            round(lhs[i, i]),
            100 * np.exp(log_index[i]) if is_connected[i] else None,
        )
        for i, quarter in enumerate(quarters)
    ]
