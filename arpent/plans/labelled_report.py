"""The monthly report, pivoted by property type label instead of type code."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arpent.errors import InputError
from arpent.functions.text import type_slug
from arpent.operators.scratch import materialize, materialize_with_count
from arpent.operators.skew import lookup_join
from arpent.plans.areas import explode_by_level, is_nation
from arpent.plans.labels import type_dictionary
from arpent.plans.lines import has_reported_type, in_reported_year
from arpent.plans.report import (
    contributions,
    national_zeros,
    place_columns,
    place_counts,
    widen,
)
from arpent.plans.transactions import reportable_sales
from arpent.rules import DEFAULT_RULES, Rules

_TYPE_KEY = ["source_year", "code_type_local"]


def label_named_report(
    lines: DataFrame,
    rules: Rules = DEFAULT_RULES,
    irregular: DataFrame | None = None,
    max_slugs: int = 1000,
) -> DataFrame:
    """Build `market_report` with three columns per label slug, such as nb_ventes_villa.

    Below the national level, lines and transactions are grouped by the slug of their own label.
    The national level uses the `type_dictionary` slug for their year and code. Labels with the
    same slug are aggregated together. See `build_transactions` for `irregular`.

    Raises:
        InputError: if the labels produce more than `max_slugs` distinct slugs.
    """
    reported_lines = lines.filter(in_reported_year(rules) & has_reported_type(rules))
    slug_lookup = materialize(
        type_dictionary(reported_lines).select(*_TYPE_KEY, "slug")
    )

    def explode_with_slug(df: DataFrame) -> DataFrame:
        joined = lookup_join(df, slug_lookup, _TYPE_KEY, "left")
        materialized = materialize(
            joined.withColumn("own_slug", type_slug(F.col("type_local")))
        )
        slug = F.when(is_nation(), F.col("slug")).otherwise(F.col("own_slug"))
        return (
            explode_by_level(materialized, rules.levels)
            .withColumn("slug", slug)
            .dropna(subset="slug")
        )

    counts = explode_with_slug(place_counts(lines, rules))
    sales = reportable_sales(
        lines, place_columns(rules), rules, store=False, irregular=irregular
    )
    zero_rows = national_zeros(slug_lookup.drop("code_type_local"), rules)
    used_slugs = counts.select("slug").union(zero_rows.select("slug"))
    slugs, n_slugs = materialize_with_count(used_slugs.distinct())
    if n_slugs > max_slugs:
        raise InputError(
            f"the type labels make {n_slugs} column names; see label_conflicts"
        )
    report_inputs = contributions(counts, explode_with_slug(sales), "slug")
    return widen(
        report_inputs.unionByName(zero_rows, allowMissingColumns=True),
        {slug: F.col("slug") == slug for (slug,) in sorted(slugs.collect())},
    )
