"""Approximate aggregates from bounded-size sketches that can be merged across tasks and periods."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arpent.functions.dates import period_label
from arpent.plans.areas import explode_by_level
from arpent.plans.lines import sale_lines
from arpent.rules import ALL, DEFAULT_RULES, DEPARTEMENT, NATION, Rules
from arpent.schema import AREA_KEY, PERIOD_KEY

# Each bucket of a price summary is 1% wider than the one below, so its centre is within 0.5% of
# every price in it.
_LOG_BUCKET_WIDTH = math.log(1.01)

# 2**14 registers give a standard error of 0.8%.
_HLL_LOG_REGISTERS = 14


def approx_price_quantiles(
    sales: DataFrame, rules: Rules = DEFAULT_RULES, rank_error: float = 0.002
) -> DataFrame:
    """Estimate monthly p10, p50 and p90 prices at each level in a single pass over `sales`."""
    deciles = F.percentile_approx("prix_m2", [0.1, 0.5, 0.9], math.ceil(1 / rank_error))
    return (
        explode_by_level(sales, rules.levels)
        .groupBy("code_geo", "echelle_geo", *PERIOD_KEY, "code_type_local")
        .agg(F.count("*").alias("n_priced"), deciles.alias("deciles"))
        .select(
            period_label(),
            *AREA_KEY,
            "code_type_local",
            "n_priced",
            *[
                F.col("deciles")[i].alias(name)
                for i, name in enumerate(("p10", "p50", "p90"))
            ],
        )
    )


def monthly_price_summaries(sales: DataFrame) -> DataFrame:
    """Build a map from logarithmic price bucket to count for each month, department and type."""
    group_keys = [*PERIOD_KEY, "code_departement", "code_type_local"]
    return (
        sales.filter(F.col("prix_m2") > 0)
        .groupBy(
            *group_keys,
            F.floor(F.log("prix_m2") / _LOG_BUCKET_WIDTH).cast("int").alias("bucket"),
        )
        .count()
        .groupBy(*group_keys)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bucket", "count"))).alias(
                "buckets"
            )
        )
    )


def medians_from_summaries(summaries: DataFrame) -> DataFrame:
    """Estimate yearly and all-time department and national medians to within 0.5%."""
    group_keys = ["period_label", *AREA_KEY, "code_type_local"]
    window = Window.partitionBy(*group_keys)
    n = F.col("n")
    cumulative_count = F.col("up_to")
    median_rank = F.col("n_priced") / 2
    return (
        _explode_by_period_and_level(summaries)
        .select(*group_keys, F.explode("buckets").alias("bucket", "n"))
        .groupBy(*group_keys, "bucket")
        .agg(F.sum(n).alias("n"))
        .withColumn("n_priced", F.sum(n).over(window))
        .withColumn("up_to", F.sum(n).over(window.orderBy("bucket")))
        .filter(median_rank.between(cumulative_count - n, cumulative_count))
        .groupBy(*group_keys, "n_priced")
        .agg(
            F.avg(F.exp((F.col("bucket") + 0.5) * _LOG_BUCKET_WIDTH)).alias(
                "approx_median"
            )
        )
    )


def approx_distinct_parcels(
    lines: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate distinct parcels sold by merging one HyperLogLog sketch per year and department."""
    sketches = (
        sale_lines(lines, rules)
        .dropna(subset="id_parcelle")
        .groupBy("code_departement", "source_year")
        .agg(
            F.count("*").alias("n_lines"),
            F.hll_sketch_agg("id_parcelle", _HLL_LOG_REGISTERS).alias("parcels"),
        )
    )
    return (
        _explode_by_period_and_level(sketches)
        .groupBy("period_label", *AREA_KEY)
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.hll_sketch_estimate(F.hll_union_agg("parcels")).alias("approx_parcels"),
        )
    )


def _explode_by_period_and_level(df: DataFrame) -> DataFrame:
    labels = F.array(F.col("source_year").cast("string"), F.lit(ALL))
    return explode_by_level(
        df.withColumn("period_label", F.explode(labels)), (DEPARTEMENT, NATION)
    )
