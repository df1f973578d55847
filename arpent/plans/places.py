"""Price statistics by region, street, section and map tile.

`sales` is always the output of `reportable_sales`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arpent.functions.dates import period_label
from arpent.functions.geo import is_valid_position, section_code, tile_x, tile_y
from arpent.functions.text import street_name
from arpent.operators.order_statistics import median, summarise
from arpent.operators.scratch import materialize
from arpent.operators.skew import lookup_join
from arpent.plans.areas import (
    explode_by_area,
    explode_by_level,
    code_columns,
    is_nation,
)
from arpent.plans.calendar import explode_combinations
from arpent.rules import COMMUNE, DEFAULT_RULES, DEPARTEMENT, NATION, SECTION, Rules
from arpent.schema import AREA_KEY, REPORT_KEY

_LEVELS_FINE_TO_COARSE = (SECTION, COMMUNE, DEPARTEMENT, NATION)


def region_and_epci_stats(
    sales: DataFrame, departements: DataFrame, communes: DataFrame
) -> DataFrame:
    """Compute monthly prices by region and EPCI (group of communes), or 'unknown' if unmatched."""
    region_lookup = departements.select("code_departement", "code_region")
    epci_lookup = communes.select("code_commune", "code_epci")
    enriched = lookup_join(sales, region_lookup, ["code_departement"], "left")
    enriched = lookup_join(enriched, epci_lookup, ["code_commune"], "left")
    codes = {
        level: F.coalesce(f"code_{level}", F.lit("unknown"))
        for level in ("region", "epci")
    }
    return summarise(
        explode_by_area(enriched.select("*", period_label()), codes),
        [*REPORT_KEY, "code_type_local"],
        n_priced=F.count("*"),
        n_communes=F.count_distinct("code_commune"),
        mean_prix_m2=F.avg("prix_m2"),
        median_prix_m2=median("prix_m2"),
    )


def street_prices(sales: DataFrame) -> DataFrame:
    """Compute the median price by commune, normalised street name and type across all years."""
    street_sales = (
        sales.dropna(subset="code_commune")
        .withColumn("street", street_name(F.col("adresse_nom_voie")))
        .filter(F.col("street") != "")
    )
    return summarise(
        street_sales,
        ["code_commune", "street", "code_type_local"],
        n_priced=F.count("*"),
        median_prix_m2=median("prix_m2"),
        last_sale_date=F.max("sale_date"),
    )


def price_map_grid(sales: DataFrame, zooms: Sequence[int] = (8, 11, 14)) -> DataFrame:
    """Compute the median price by zoom level, web map tile and type across all years."""
    longitude = F.col("longitude")
    latitude = F.col("latitude")
    zoom = F.col("zoom")
    sales_by_zoom = explode_combinations(
        sales.filter(is_valid_position(longitude, latitude)), zoom=zooms
    )
    return summarise(
        sales_by_zoom.withColumns(
            {"tile_x": tile_x(longitude, zoom), "tile_y": tile_y(latitude, zoom)}
        ),
        ["zoom", "tile_x", "tile_y", "code_type_local"],
        n_priced=F.count("*"),
        median_prix_m2=median("prix_m2"),
    )


def section_reference_price(
    sales: DataFrame,
    parcels: DataFrame,
    communes: DataFrame,
    rules: Rules = DEFAULT_RULES,
    min_sales: int = 5,
) -> DataFrame:
    """Return the median per section, year and type, using the finest level with enough sales."""
    segment_keys = ["source_year", "code_type_local"]
    medians = summarise(
        explode_by_level(sales, _LEVELS_FINE_TO_COARSE),
        [*segment_keys, *AREA_KEY],
        n_priced=F.count("*"),
        median_prix_m2=median("prix_m2"),
    )
    medians = materialize(
        medians.filter(is_nation() | (F.col("n_priced") >= min_sales))
    )

    sections = materialize(
        parcels.groupBy(section_code(F.col("id_parcelle")).alias("code_section")).agg(
            F.min("code_commune").alias("code_commune")
        )
    )
    commune_lookup = communes.select("code_commune", "code_departement")
    enriched = lookup_join(sections, commune_lookup, ["code_commune"], "left")
    enriched = explode_combinations(
        enriched, source_year=rules.years, code_type_local=rules.types
    )
    for level in _LEVELS_FINE_TO_COARSE:
        join_keys = [*segment_keys, *code_columns([level])]
        prices = (
            medians.filter(F.col("echelle_geo") == level)
            .withColumnRenamed("code_geo", f"code_{level}")
            .select(
                *join_keys,
                F.struct("echelle_geo", "n_priced", "median_prix_m2").alias(level),
            )
        )
        enriched = lookup_join(enriched, prices, join_keys, "left")
    return (
        enriched.withColumn("price", F.coalesce(*_LEVELS_FINE_TO_COARSE))
        .select("code_section", *segment_keys, "price.*")
        .fillna({"echelle_geo": NATION, "n_priced": 0})
    )
