"""Test that approximate queries stay within their documented error bounds."""

import math

import pandas as pd

from arpent.queries import analyses
from tests.support import expected_rows


def sorted_prices(
    sales_pdf: pd.DataFrame, group_cols: list[str]
) -> dict[tuple, list[float]]:
    return sales_pdf.groupby(group_cols)["prix_m2"].agg(sorted).to_dict()


def value_at_rank(values: list[float], rank: int) -> float:
    """Return the value at a 1-based rank, clamping the rank to the list bounds."""
    return values[min(max(rank, 1), len(values)) - 1]


def expand_by_period_and_level(pdf: pd.DataFrame) -> pd.DataFrame:
    geo_codes_by_level = {"departement": pdf["code_departement"], "nation": "all"}
    return pd.concat(
        pdf.assign(period_label=label, echelle_geo=level, code_geo=code)
        for label in (pdf["source_year"].astype(str), "all")
        for level, code in geo_codes_by_level.items()
    )


def test_quantile_rank_error_is_within_one_percent(spark, data_dir):
    result_df = analyses.approx_price_quantiles(spark, data_dir)
    prices_by_group = sorted_prices(
        expected_rows("sales_by_level", data_dir), result_df.columns[:4]
    )
    for row in result_df.collect():
        values = prices_by_group.pop(row[:4])
        n = len(values)
        assert row.n_priced == n
        assert row.p10 <= row.p50 <= row.p90
        for p, estimate in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            assert value_at_rank(values, math.floor((p - 0.01) * n)) <= estimate
            assert estimate <= value_at_rank(values, 1 + math.ceil((p + 0.01) * n))
    assert not prices_by_group


def test_medians_from_summaries_are_within_half_a_percent(spark, data_dir):
    result_df = analyses.merged_price_summaries(spark, data_dir)
    sales_pdf = expand_by_period_and_level(
        expected_rows("sales WHERE prix_m2 > 0", data_dir)
    )
    prices_by_group = sorted_prices(sales_pdf, result_df.columns[:4])
    for row in result_df.collect():
        values = pd.Series(prices_by_group.pop(row[:4]))
        assert row.n_priced == len(values)
        assert math.isclose(row.approx_median, values.median(), rel_tol=0.005)
    assert not prices_by_group


def test_distinct_parcel_counts_are_within_five_percent(spark, data_dir):
    result_df = analyses.approx_distinct_parcels(spark, data_dir)
    lines_pdf = expand_by_period_and_level(
        expected_rows("sale_lines WHERE id_parcelle IS NOT NULL", data_dir)
    )
    parcels_by_group = (
        lines_pdf.groupby(result_df.columns[:3])["id_parcelle"].agg(list).to_dict()
    )
    for row in result_df.collect():
        parcels = parcels_by_group.pop(row[:3])
        assert row.n_lines == len(parcels)
        assert abs(row.approx_parcels - len(set(parcels))) <= max(
            3, 0.05 * len(set(parcels))
        )
    assert not parcels_by_group


def test_confidence_bounds_are_about_sqrt_n_ranks_from_median(spark, data_dir):
    result_df = analyses.median_confidence_interval(spark, data_dir)
    prices_by_group = sorted_prices(
        expected_rows("sales", data_dir), result_df.columns[:3]
    )
    for row in result_df.collect():
        values = prices_by_group.pop(row[:3])
        median_rank = len(values) / 2
        sqrt_n = math.sqrt(len(values))
        assert row.n_priced == len(values) >= 10
        assert (
            row.ci_low
            <= row.median_prix_m2
            == pd.Series(values).median()
            <= row.ci_high
        )
        for bound, min_factor, max_factor in (
            (row.ci_low, -1.25, -0.75),
            (row.ci_high, 0.75, 1.25),
        ):
            assert (
                value_at_rank(values, math.floor(median_rank + min_factor * sqrt_n))
                <= bound
            )
            assert bound <= value_at_rank(
                values, 1 + math.ceil(median_rank + max_factor * sqrt_n)
            )
    assert all(len(values) < 10 for values in prices_by_group.values())
