"""Sales history of land parcels and their lineage across splits and merges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arpent.functions.geo import PARCEL_ID_LENGTH, section_code
from arpent.operators.graphs import connected_components, transitive_closure
from arpent.operators.scratch import materialize
from arpent.operators.skew import grid_join, lookup_join, salted_join
from arpent.plans.calendar import explode_combinations
from arpent.plans.lines import sale_lines
from arpent.plans.transactions import filter_identified_lines, lines_of_transactions
from arpent.rules import DEFAULT_RULES, Rules
from arpent.schema import TRANSACTION_KEY


def section_turnover(
    lines: DataFrame, parcels: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the count and area of registered parcels, total and sold, per section and year."""
    sold_parcels = (
        sale_lines(lines.filter(F.col("source_year").isin(*rules.years)), rules)
        .groupBy("id_parcelle")
        .agg(F.collect_set("source_year").alias("years_sold"))
    )
    registered_parcels = parcels.join(sold_parcels, "id_parcelle", "left").select(
        section_code(F.col("id_parcelle")).alias("code_section"),
        "contenance",
        "years_sold",
    )
    is_sold = F.array_contains("years_sold", F.col("source_year"))
    return (
        explode_combinations(registered_parcels, source_year=rules.years)
        .groupBy("code_section", "source_year")
        .agg(
            F.count("*").alias("n_parcels"),
            F.count_if(is_sold).alias("n_sold"),
            (F.count_if(is_sold) / F.count("*")).alias("turnover"),
            F.zeroifnull(F.sum("contenance")).alias("area_total"),
            F.zeroifnull(F.sum(F.when(is_sold, F.col("contenance")))).alias(
                "area_sold"
            ),
        )
    )


def parcel_sales(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one row per transaction and id_parcelle, including null parcel ids.

    n_lines counts the transaction's lines for that parcel. line_id, sale_date and valeur_fonciere
    come from the transaction's first line, which may belong to another parcel.
    """
    first_line_columns = ["line_id", "sale_date", "valeur_fonciere"]
    first_line_aggs = [
        F.min_by(column, "line_id").alias(column) for column in first_line_columns
    ]
    transaction_parcels = materialize(
        filter_identified_lines(sale_lines(lines, rules))
        .groupBy("id_parcelle", *TRANSACTION_KEY)
        .agg(F.count("*").alias("n_lines"), *first_line_aggs)
    )
    transactions = transaction_parcels.groupBy(*TRANSACTION_KEY).agg(*first_line_aggs)
    return salted_join(
        transaction_parcels.drop(*first_line_columns), transactions, TRANSACTION_KEY
    )


def parcel_histories(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one row per parcel with its transactions sorted by date, nulls last.

    Each history is one array and must fit in task memory; `parcel_sales` has the same data as rows.
    """
    fields = [*TRANSACTION_KEY, "sale_date", "valeur_fonciere", "n_lines"]
    sortable_entry = F.struct(
        F.isnull("sale_date"), "sale_date", F.struct(*fields).alias("entry")
    )
    return (
        parcel_sales(lines, rules)
        .dropna(subset="id_parcelle")
        .groupBy("id_parcelle")
        .agg(
            F.count("*").alias("n_transactions"),
            F.sort_array(F.collect_list(sortable_entry))["entry"].alias("history"),
        )
    )


def parcel_ancestor_sales(
    lines: DataFrame, links: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarise each derived parcel's ancestors and the sales recorded under their ids."""
    child = F.col("id_parcelle")
    parent = F.col("ancien_id_parcelle")
    edges = links.filter(child != parent).select(
        child.alias("src"), parent.alias("dst")
    )
    representatives = materialize(_representative_parcels(edges))
    source_nodes = representatives.filter(child == F.col("heir")).select(
        child.alias("src")
    )
    edges = lookup_join(edges, source_nodes, ["src"], "left_semi")
    paths = transitive_closure(edges).filter(F.col("src") != F.col("dst"))
    ancestry = paths.withColumnsRenamed({"src": "heir", "dst": "id_parcelle"})

    sales = _sales_of_ancestors(lines, ancestry, rules)
    is_main = F.col("id_parcelle") == F.col("main_parcel")
    derived_parcels = source_nodes.select(
        F.col("src").alias("id_parcelle"), F.lit(True).alias("has_parent")
    )
    ancestor_stats = (
        sales.unionByName(derived_parcels, allowMissingColumns=True)
        .groupBy("id_parcelle")
        .agg(
            F.count_if(is_main).alias("n_main"),
            F.max("sale_date").alias("sale_date"),
            F.max("has_parent").alias("has_parent"),
        )
    )
    descendant_stats = (
        salted_join(ancestry, ancestor_stats, ["id_parcelle"], "left")
        .groupBy("heir")
        .agg(
            F.count("*").alias("n_ancestors"),
            F.count_if(F.col("has_parent").isNull()).alias("n_roots"),
            F.max("hops").alias("generations"),
            F.sum("n_main").alias("n_transactions"),
            F.max("sale_date").alias("last_sale_date"),
        )
        .join(
            _count_secondary_parcel_sales(ancestry, sales.filter(~is_main)),
            "heir",
            "left",
        )
        .withColumn(
            "n_transactions", F.zeroifnull("n_transactions") + F.zeroifnull("n_side")
        )
    )
    return salted_join(representatives, descendant_stats, ["heir"]).drop(
        "heir", "n_side"
    )


def _representative_parcels(edges: DataFrame) -> DataFrame:
    """Map each id_parcelle with a parent to the representative (`heir`) used to trace its ancestry.

    Leaf parcels with the same single parent share all their ancestors, so the smallest id
    represents them all. Every other parcel maps to itself.
    """
    endpoints = F.stack(F.lit(2), "src", "dst", "dst", F.lit(None)).alias(
        "id_parcelle", "parent"
    )
    is_single_parent_leaf = (F.min("parent") == F.max("parent")) & F.bool_and(
        F.col("parent").isNotNull()
    )
    parcels = materialize(
        edges.select(endpoints)
        .groupBy("id_parcelle")
        .agg(F.min("parent").alias("origin"), is_single_parent_leaf.alias("is_lot"))
        .dropna()
    )
    leaves = parcels.filter("is_lot")
    representatives = leaves.groupBy("origin").agg(F.min("id_parcelle").alias("heir"))
    other_parcels = parcels.filter(~F.col("is_lot")).withColumn(
        "heir", F.col("id_parcelle")
    )
    return (
        salted_join(leaves, representatives, ["origin"])
        .unionByName(other_parcels)
        .select("id_parcelle", "heir")
    )


def _sales_of_ancestors(
    lines: DataFrame, ancestry: DataFrame, rules: Rules
) -> DataFrame:
    """Return the `parcel_sales` of parcels with descendants, adding each sale's main_parcel.

    A multi-parcel sale must count only once for a descendant of several of its parcels. It is
    attributed to the parcel with the most descendants, so high fan-out ancestors can be joined as
    pre-aggregated counts instead of individual sales.
    """
    descendant_counts = materialize(
        ancestry.groupBy("id_parcelle").agg(F.count("*").alias("n_heirs"))
    )
    parcel_lines = sale_lines(lines, rules).select(
        *TRANSACTION_KEY, "line_id", "id_parcelle"
    )
    ancestor_lines = lookup_join(
        parcel_lines, descendant_counts, ["id_parcelle"], "left_semi"
    )
    sales = parcel_sales(lines_of_transactions(lines, ancestor_lines), rules)
    sales = sales.select("id_parcelle", "line_id", "sale_date")
    sales = materialize(lookup_join(sales, descendant_counts, ["id_parcelle"]))
    main_parcel = F.max_by("id_parcelle", F.struct("n_heirs", "id_parcelle")).alias(
        "main_parcel"
    )
    return salted_join(sales, sales.groupBy("line_id").agg(main_parcel), ["line_id"])


def _count_secondary_parcel_sales(
    ancestry: DataFrame, secondary_sales: DataFrame
) -> DataFrame:
    """Count, as n_side, each descendant's ancestor sales whose main_parcel is not its ancestor."""
    main_parcel_ancestry = ancestry.withColumnRenamed("id_parcelle", "main_parcel")
    return (
        grid_join(ancestry, secondary_sales, ["id_parcelle"])
        .groupBy("heir", "main_parcel")
        .agg(F.count_distinct("line_id").alias("n"))
        .join(main_parcel_ancestry, ["heir", "main_parcel"], "left_anti")
        .groupBy("heir")
        .agg(F.sum("n").alias("n_side"))
    )


def linked_transactions(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Group transactions into connected components by shared, well-formed parcel ids.

    Each transaction is linked only to the first transaction on each of its parcels, so a parcel
    sold n times adds n - 1 edges.
    """
    transaction_parcels = materialize(
        parcel_sales(lines, rules).select(*TRANSACTION_KEY, "line_id", "id_parcelle")
    )
    first_sales = (
        transaction_parcels.filter(F.length("id_parcelle") == PARCEL_ID_LENGTH)
        .groupBy("id_parcelle")
        .agg(F.min("line_id").alias("first_sale"))
    )
    edges = salted_join(transaction_parcels, first_sales, ["id_parcelle"], "left")
    edges = materialize(edges.drop("id_parcelle"))
    components = connected_components(
        edges.select("line_id", "first_sale").toDF("src", "dst")
    )

    # Count each parcel only at its first sale to avoid double counting within a component.
    is_first_sale = F.col("line_id") == F.col("first_sale")
    nodes = materialize(
        edges.groupBy(*TRANSACTION_KEY, F.col("line_id").alias("node"))
        .agg(F.count_if(is_first_sale).alias("n_new_parcels"))
        .join(components, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    component_stats = nodes.groupBy("component").agg(
        F.min("node").alias("group_id"),
        F.count("*").alias("n_transactions"),
        F.sum("n_new_parcels").alias("n_parcels"),
    )
    transaction_components = nodes.select(*TRANSACTION_KEY, "component")
    return salted_join(transaction_components, component_stats, ["component"]).drop(
        "component"
    )
