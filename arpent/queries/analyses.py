"""Price and sales volume analyses: trends, distributions, and breakdowns by area and property."""

from pyspark.sql import DataFrame, SparkSession

from arpent.operators.scratch import create_scratch_folder
from arpent.plans import (
    apportionment,
    communes,
    comparisons,
    distributions,
    market,
    parcels,
    places,
    sketches,
    trends,
)
from arpent.queries.inputs import read_sales
from arpent.sources.tables import read_lines, read_table

_COARSE_CODE_COLUMNS = ("code_departement", "code_commune")
_CODE_COLUMNS = (*_COARSE_CODE_COLUMNS, "code_section")


def longer_period_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarterly, yearly and all-time price means and exact quartiles at four levels."""
    sales = read_sales(
        spark, data_dir, *_CODE_COLUMNS, "valeur_fonciere", "surface_totale_mutation"
    )
    return trends.longer_period_stats(sales)


def rolling_year_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact rolling 12-month median at commune, department and national level."""
    return trends.rolling_year_median(
        read_sales(spark, data_dir, *_COARSE_CODE_COLUMNS)
    )


def year_on_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each department's monthly sale count and median price year on year."""
    return trends.year_on_year_change(read_sales(spark, data_dir, "code_departement"))


def seasonally_adjusted_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each department's monthly count of priced sales into trend and seasonality."""
    sales = read_sales(spark, data_dir, "code_departement", store=False)
    return trends.seasonally_adjusted_counts(sales)


def mix_adjusted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a quarterly price index per department, adjusted for location and type mix."""
    return trends.mix_adjusted_index(read_sales(spark, data_dir, *_COARSE_CODE_COLUMNS))


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build price histograms for plotting at commune, department and national level."""
    return distributions.price_histogram(
        read_sales(spark, data_dir, *_COARSE_CODE_COLUMNS, store=False)
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales whose price is an outlier for their department, year and property type."""
    sales = read_sales(spark, data_dir, "id_mutation", "code_departement")
    return distributions.price_outliers(sales)


def trimmed_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly mean prices with trimmed means, robust to nominal and mistyped prices."""
    return distributions.trimmed_price_stats(
        read_sales(spark, data_dir, *_COARSE_CODE_COLUMNS)
    )


def clipped_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price statistics by department, year and property type after removing outliers."""
    return distributions.clipped_price_stats(
        read_sales(spark, data_dir, "code_departement")
    )


def median_confidence_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each commune's yearly median price with a 95% confidence interval."""
    return distributions.median_confidence_interval(
        read_sales(spark, data_dir, "code_commune")
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate monthly price percentiles (p10, p50, p90) at four geographic levels."""
    return sketches.approx_price_quantiles(
        read_sales(spark, data_dir, *_CODE_COLUMNS, store=False)
    )


def merged_price_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly and all-time medians by merging compact monthly summaries."""
    path = f"{create_scratch_folder(spark)}/price_summaries"
    sales = read_sales(spark, data_dir, "code_departement", store=False)
    sketches.monthly_price_summaries(sales).write.parquet(path)
    return sketches.medians_from_summaries(spark.read.parquet(path))


def approx_distinct_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct parcels sold per department and nationwide."""
    return sketches.approx_distinct_parcels(read_lines(spark, data_dir))


def market_value_by_nature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total transaction value by year, department and deed type."""
    return market.market_value_by_nature(read_lines(spark, data_dir))


def largest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest sales per department and year, with their market share."""
    return market.largest_transactions(read_lines(spark, data_dir))


def price_by_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the price and size of houses and flats by number of rooms."""
    size_columns = (
        "nombre_pieces_principales",
        "surface_totale_mutation",
        "n_premises",
    )
    sales = read_sales(
        spark, data_dir, "code_departement", "valeur_fonciere", *size_columns
    )
    return market.price_by_rooms(sales)


def off_plan_and_auction_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the off-plan premium and auction discount relative to nearby ordinary sales."""
    sales = read_sales(spark, data_dir, "code_commune", "nature_mutation")
    return market.off_plan_and_auction_gap(sales)


def apportion_deed_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each sale's price across its houses, flats and commercial premises."""
    return apportionment.apportion_deed_prices(read_lines(spark, data_dir))


def land_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly price per square metre of undeveloped land by department and land use."""
    return market.land_prices(read_lines(spark, data_dir))


def repeat_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each home sale with the previous sale of the same property."""
    sales = read_sales(spark, data_dir, *comparisons.REPEAT_SALE_COLUMNS, store=False)
    return comparisons.repeat_sales(sales)


def resale_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise home resale gains and losses by sale year and holding period."""
    return comparisons.resale_gains(repeat_sales(spark, data_dir))


def comparable_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest comparable sales in the preceding year for each house or flat sale."""
    sales = read_sales(spark, data_dir, "line_id", "sale_date", "longitude", "latitude")
    return comparisons.comparable_sales(sales)


def price_against_last_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sale's price with its commune's most recent prior monthly median."""
    sales = read_sales(spark, data_dir, "id_mutation", "code_commune")
    return comparisons.price_against_last_median(sales)


def region_and_epci_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly price statistics by region and EPCI (group of communes)."""
    ref_tables = [
        read_table(spark, data_dir, name) for name in ("departements", "communes")
    ]
    return places.region_and_epci_stats(
        read_sales(spark, data_dir, *_COARSE_CODE_COLUMNS), *ref_tables
    )


def street_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median price per street after normalizing street names."""
    sales = read_sales(spark, data_dir, "code_commune", "adresse_nom_voie", "sale_date")
    return places.street_prices(sales)


def price_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median price per map tile at three zoom levels."""
    return places.price_map_grid(read_sales(spark, data_dir, "longitude", "latitude"))


def section_reference_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly cadastral section prices, falling back to a wider area for small samples."""
    ref_tables = [read_table(spark, data_dir, name) for name in ("parcels", "communes")]
    return places.section_reference_price(
        read_sales(spark, data_dir, *_CODE_COLUMNS), *ref_tables
    )


def commune_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank communes by yearly median within each department and add a national class for maps."""
    sales = read_sales(spark, data_dir, "code_commune")
    return communes.commune_ranking(sales, read_table(spark, data_dir, "communes"))


def stats_on_current_communes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly prices on current commune boundaries, resolving mergers transitively."""
    sales = read_sales(spark, data_dir, "code_commune")
    return communes.stats_on_current_communes(
        sales, read_table(spark, data_dir, "commune_mergers")
    )


def fill_prices_from_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly prices for all communes, imputing from neighbours where sales are sparse."""
    ref_tables = [
        read_table(spark, data_dir, name) for name in ("communes", "commune_borders")
    ]
    sales = read_sales(spark, data_dir, "code_commune")
    return communes.fill_prices_from_neighbours(sales, *ref_tables)


def price_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent communes with similar house prices into contiguous market zones."""
    sales = read_sales(spark, data_dir, "code_commune")
    return communes.price_zones(sales, read_table(spark, data_dir, "commune_borders"))


def section_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of parcels sold per cadastral section and year."""
    parcels_df = read_table(spark, data_dir, "parcels")
    return parcels.section_turnover(read_lines(spark, data_dir), parcels_df)


def parcel_ancestor_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each parcel's lineage through splits and merges, with sales under its former ids."""
    links = read_table(spark, data_dir, "parcel_links")
    return parcels.parcel_ancestor_sales(read_lines(spark, data_dir), links)


def linked_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sales linked by shared parcels to track properties over time."""
    return parcels.linked_transactions(read_lines(spark, data_dir))
