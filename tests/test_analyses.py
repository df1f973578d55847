"""Test the analysis queries on small synthetic datasets against hand-calculated results."""

from datetime import date

from arpent.rules import AUCTION, BUILDING_LAND_SALE, OFF_PLAN_SALE
from tests.examples import line_overrides, make_records, sales_at_unit_prices
from tests.support import assert_same_rows

NATION_FILTER = "echelle_geo = 'nation'"
AREA_AND_TYPE = ("echelle_geo", "code_geo", "code_type_local")


def test_longer_periods_aggregate_sales_rather_than_monthly_stats(query):
    lines = [
        *sales_at_unit_prices(1000, 2000),
        *sales_at_unit_prices(3000, month="2020-03"),
    ]
    lines.append(
        line_overrides(
            day="2020-04-01", price=200_000.0, area=20.0, commune=None, label=None
        )
    )
    stats_df = query("longer_period_stats", lines)
    overall_stats = (4, 4000.0, 2500.0, 1750.0, 2500.0, 4750.0)
    assert_same_rows(
        stats_df.filter(NATION_FILTER).drop(*AREA_AND_TYPE),
        [
            ("2020-Q1", 3, 2000.0, 2000.0, 1500.0, 2000.0, 2500.0),
            ("2020-Q2", 1, *[10_000.0] * 5),
            ("2020", *overall_stats),
            ("all", *overall_stats),
        ],
    )
    assert stats_df.filter("period_label = '2020-Q2'").count() == 3


def test_rolling_median_uses_twelve_month_window(query):
    lines = [
        *sales_at_unit_prices(1000, 2000, month="2021-11"),
        *sales_at_unit_prices(6000, month="2022-10"),
    ]
    months = ["2021-11", "2021-12", *(f"2022-{month:02d}" for month in range(1, 13))]
    expected_stats = (
        [(2, 1500.0, 1500.0)] * 11 + [(3, 3000.0, 2000.0)] + [(1, 6000.0, 6000.0)] * 2
    )
    assert_same_rows(
        query("rolling_year_median", lines).filter(NATION_FILTER).drop(*AREA_AND_TYPE),
        [(month, *month_stats) for month, month_stats in zip(months, expected_stats)],
    )


def test_year_on_year_ratios_are_null_for_zero_or_missing_denominator(query):
    lines = [
        *sales_at_unit_prices(0, month="2019-01"),
        *sales_at_unit_prices(1000, 3000),
        *sales_at_unit_prices(3000, month="2021-01"),
    ]
    changes_df = query(
        "year_on_year_change", [*lines, line_overrides(departement=None)]
    )
    assert changes_df.count() == 60
    assert_same_rows(
        changes_df.filter("n_priced + n_year_before > 0").drop(
            "code_departement", "code_type_local"
        ),
        [
            ("2019-01", 1, 0, 0.0, None, None, None),
            ("2020-01", 2, 1, 2000.0, 0.0, 2.0, None),
            ("2021-01", 1, 2, 3000.0, 2000.0, 0.5, 1.5),
            ("2022-01", 0, 1, None, 3000.0, 0.0, None),
        ],
    )


def test_seasonal_adjustment_treats_july_only_sales_as_purely_seasonal(query):
    lines = [
        sale
        for year in range(2017, 2023)
        for sale in sales_at_unit_prices(*[1] * 12, month=f"{year}-07")
    ]
    counts_df = query("seasonally_adjusted_counts", lines).drop("code_departement")
    assert counts_df.filter("trend IS NULL").count() == 12
    assert_same_rows(
        counts_df.filter("annee_mois IN ('2017-06', '2017-07', '2018-01', '2022-07')"),
        [
            ("2017-06", 0, None, 0.0, None),
            ("2017-07", 12, 1.0, 12.0, 1.0),
            ("2018-01", 0, 1.0, 0.0, None),
            ("2022-07", 12, None, 12.0, 1.0),
        ],
    )


def test_mix_adjusted_index_weights_strata_by_base_year(query):
    lines = [
        *sales_at_unit_prices(1000, 1000, 1000, month="2017-01", commune="A"),
        *sales_at_unit_prices(5000, month="2017-02", commune="B"),
        *sales_at_unit_prices(1100, 0, commune="A"),
        *sales_at_unit_prices(*[7500] * 5, commune="B"),
        *sales_at_unit_prices(9000, commune="without base"),
        *sales_at_unit_prices(10_000, month="2020-04", commune="B"),
    ]
    assert_same_rows(
        query("mix_adjusted_index", lines).drop("code_departement"),
        [
            ("2017-Q1", 2, 100.0, 1.0),
            ("2020-Q1", 2, 120.0, 1.0),
            ("2020-Q2", 1, 200.0, 0.25),
        ],
    )


def test_histogram_bins_include_their_lower_edge(query):
    lines = sales_at_unit_prices(-9000, 0, 499, 500, 14_999, 15_000, 15_000, 99_000)
    assert_same_rows(
        query("price_histogram", lines).filter(NATION_FILTER).drop(*AREA_AND_TYPE),
        [
            (-1, 1, 1 / 8, 1 / 8),
            (0, 2, 2 / 8, 3 / 8),
            (1, 1, 1 / 8, 4 / 8),
            (29, 1, 1 / 8, 5 / 8),
            (30, 3, 3 / 8, 1.0),
        ],
    )


def test_outliers_are_strictly_outside_iqr_bounds_and_require_ten_peers(query):
    lines = sales_at_unit_prices(499, 500, *[2000] * 4, *[3000] * 5, 4500, 4501)
    lines += sales_at_unit_prices(*[2000] * 8, 90_000, departement="02")
    assert_same_rows(
        query("price_outliers", lines).select("prix_m2", "q1", "q3", "n_peers", "side"),
        [(499.0, 2000.0, 3000.0, 13, "low"), (4501.0, 2000.0, 3000.0, 13, "high")],
    )


def test_trimming_removes_tied_values_individually(query):
    lines = [
        *sales_at_unit_prices(10, 10, *[50] * 7, 630),
        *sales_at_unit_prices(*[10] * 8, 100, month="2020-02"),
    ]
    assert_same_rows(
        query("trimmed_price_stats", lines).filter(NATION_FILTER).drop(*AREA_AND_TYPE),
        [
            ("2020-01", 10, 8, 100.0, 45.0, 10.0, 50.0),
            ("2020-02", 9, 9, 20.0, 20.0, 10.0, 100.0),
        ],
    )


def test_iterative_clipping_removes_masked_outliers(query):
    lines = [
        *sales_at_unit_prices(*[1000] * 20, 2000, 1e9),
        *sales_at_unit_prices(100, 10_000, 0, departement="02"),
    ]
    assert_same_rows(
        query("clipped_price_stats", lines).drop("source_year", "code_type_local"),
        [
            ("01", 22, 20, 2, 1000.0, 1000.0, 1000.0),
            ("02", 2, 2, 0, 1000.0, 100.0, 10_000.0),
        ],
    )


def test_market_value_deduplicates_deeds_keeping_first_line(query):
    lines = [
        line_overrides(deed="A", price=300.0),
        line_overrides(deed="A", price=999.0, nature="Echange"),
        line_overrides(price=float("inf")),
        line_overrides(price=100.0, nature=None, day=None),
        line_overrides(deed=None),
        line_overrides(year=2021, price=None),
    ]
    assert_same_rows(
        query("market_value_by_nature", lines).drop("code_departement"),
        [
            (2020, "Vente", 2, 1, 300.0, 0.75),
            (2020, None, 1, 1, 100.0, 0.25),
            (2021, "Vente", 1, 0, 0.0, None),
        ],
    )


def test_largest_transactions_break_ties_by_file_order_and_report_total_market_share(
    query,
):
    lines = [
        *[line_overrides(price=5.0)] * 12,
        *[line_overrides(deed="X", price=40.0, area=None)] * 2,
    ]
    lines.append(line_overrides(price=-9.0))
    assert_same_rows(
        query("largest_transactions", lines).drop("source_year", "code_departement"),
        [
            (1, "X", 40.0, 2, 0.4),
            *((n + 1, f"D{n}", 5.0, 1, 0.05) for n in range(1, 10)),
        ],
    )


def test_room_counts_are_binned_for_single_dwelling_sales(query):
    lines = [
        line_overrides(nombre_pieces_principales=rooms) for rooms in (None, 0, 4, 5)
    ]
    lines.append(
        line_overrides(
            deed="A", nombre_pieces_principales=9, price=600_000.0, area=140.0
        )
    )
    lines += [
        line_overrides(deed="A", type=3, area=10.0),
        line_overrides(deed="two"),
        line_overrides(deed="two"),
    ]
    assert_same_rows(
        query("price_by_rooms", lines).drop(
            "source_year", "code_departement", "code_type_local"
        ),
        [
            ("unknown", 2, 200_000.0, 100.0, 2000.0),
            ("4", 1, 200_000.0, 100.0, 2000.0),
            ("5+", 2, 400_000.0, 125.0, 3000.0),
        ],
    )


def test_price_premium_requires_three_baseline_sales(query):
    lines = [
        *sales_at_unit_prices(1000, 2000, 9000),
        *sales_at_unit_prices(2200, 2600, nature=OFF_PLAN_SALE),
    ]
    lines += [
        *sales_at_unit_prices(1000, 1000, commune="B"),
        *sales_at_unit_prices(500, commune="B", nature=AUCTION),
    ]
    lines += sales_at_unit_prices(500, commune=None, nature=OFF_PLAN_SALE)
    assert_same_rows(
        query("off_plan_and_auction_gap", lines),
        [(2020, 1, OFF_PLAN_SALE, 3, 2, 1.2), (2020, 1, AUCTION, 1, 0, None)],
    )


def test_land_prices_deduplicate_plots(query):
    def make_plot(deed, land_use, land_area, **overrides):
        return line_overrides(
            deed=deed,
            type=None,
            code_nature_culture=land_use,
            surface_terrain=land_area,
            **overrides,
        )

    lines = [
        make_plot("A", "T", 400.0),
        make_plot("A", "T", 400.0),
        make_plot("A", "T", 600.0, parcel="other"),
    ]
    lines += [make_plot("B", "T", 100.0), make_plot("B", None, 100.0)]
    lines += [
        make_plot("C", None, 500.0, nature=BUILDING_LAND_SALE),
        make_plot("no land", "T", 0.0),
    ]
    lines += [make_plot("built on", "T", 100.0), line_overrides(deed="built on")]
    assert_same_rows(
        query("land_prices", lines).drop("source_year", "code_departement"),
        [
            ("T", 1, 1000.0, 200.0),
            ("mixed", 1, 200.0, 1000.0),
            ("unknown", 1, 500.0, 400.0),
        ],
    )


def test_resale_is_paired_with_previous_sale(query):
    lines = [
        *sales_at_unit_prices(1500, month="2021-01"),
        *sales_at_unit_prices(2000, 7000),
        *sales_at_unit_prices(1000, month="2018-01"),
    ]
    lines += [
        *sales_at_unit_prices(9000, month="2022-01", area=101.0),
        line_overrides(type=2),
        line_overrides(type=2, year=2019),
    ]
    assert_same_rows(
        query("repeat_sales", lines).drop("id_parcelle", "code_type_local"),
        [
            (2, 4, date(2020, 1, 15), date(2018, 1, 15), 730, 2.0),
            (1, 2, date(2021, 1, 15), date(2020, 1, 15), 366, 0.75),
        ],
    )
    assert_same_rows(
        query("resale_gains", lines),
        [
            (2020, 1, 2, 1, 0.0, 1.0, 1.0, 1.0),
            (2021, 1, 1, 1, 1.0, -0.25, -0.25, -0.25),
        ],
    )


def test_comparables_rank_by_distance_then_date_then_line(query):
    def make_sale(latitude, day):
        return line_overrides(longitude=2.0, latitude=latitude, day=day)

    lines = [
        make_sale(45.0, "2020-12-31"),
        make_sale(45.001, "2020-06-01"),
        make_sale(45.001, "2020-07-01"),
    ]
    lines += [
        make_sale(44.999, "2020-07-01"),
        make_sale(45.0, "2020-01-01"),
        make_sale(45.0, "2019-12-31"),
    ]
    lines += [make_sale(45.0, "2020-12-31"), make_sale(45.009, "2020-06-01")]
    assert_same_rows(
        query("comparable_sales", lines)
        .filter("line_id = 1")
        .drop("line_id", "comparable_prix_m2"),
        [(1, 5, 0), (2, 3, 111), (3, 4, 111), (4, 2, 111)],
    )


def test_benchmark_uses_latest_prior_month_with_at_least_three_sales(query):
    lines = [
        *sales_at_unit_prices(500, 1000, 4000, month="2018-05"),
        *sales_at_unit_prices(2000, 2000, month="2019-12"),
    ]
    comparison_df = query(
        "price_against_last_median",
        [*lines, *sales_at_unit_prices(3000), line_overrides(commune=None)],
    )
    assert_same_rows(
        comparison_df.select("benchmark_month", "benchmark_prix_m2", "price_ratio"),
        [(None, None, None)] * 4
        + [("2018-05", 1000.0, ratio) for ratio in (2.0, 2.0, 3.0)],
    )


def test_unmatched_geo_codes_default_to_unknown_region_and_epci(query):
    lines = [
        *sales_at_unit_prices(1000, 2000),
        *sales_at_unit_prices(6000, commune="B"),
        line_overrides(commune=None, departement="9"),
    ]
    stats_df = query(
        "region_and_epci_stats",
        lines,
        communes=make_records("code_commune code_epci", ("01001", "E"), ("B", None)),
        departements=make_records("code_departement code_region", ("01", "R")),
    )
    assert_same_rows(
        stats_df.drop("annee_mois", "code_type_local"),
        [
            ("region", "R", 3, 2, 3000.0, 2000.0),
            ("region", "unknown", 1, 0, 2000.0, 2000.0),
            ("epci", "E", 2, 1, 1500.0, 1500.0),
            ("epci", "unknown", 2, 1, 4000.0, 4000.0),
        ],
    )


def test_street_prices_group_by_normalised_name(query):
    names = ["Rue de l'Été", " RUE  DE\xa0L'ÉTÉ, bât. 2", "R de l'Eté", ", x", None]
    assert_same_rows(
        query(
            "street_prices", [line_overrides(adresse_nom_voie=name) for name in names]
        ),
        [
            ("01001", "RUE DE L'ETE", 1, 2, 2000.0, date(2020, 1, 15)),
            ("01001", "R DE L'ETE", 1, 1, 2000.0, date(2020, 1, 15)),
        ],
    )


def test_map_tiles_exclude_invalid_coordinates(query):
    coordinates = [
        (-180.0, 0.0),
        (0.001, 0.001),
        (0.0, 0.0),
        (180.0, 1.0),
        (1.0, 85.1),
        (None, 1.0),
    ]
    lines = [line_overrides(longitude=lon, latitude=lat) for lon, lat in coordinates]
    assert_same_rows(
        query("price_map_grid", lines).select("zoom", "tile_x", "tile_y"),
        [(8, 0, 128), (11, 0, 1024), (14, 0, 8192)]
        + [(8, 128, 127), (11, 1024, 1023), (14, 8192, 8191)],
    )


def test_section_price_falls_back_to_first_level_with_at_least_five_sales(query):
    lines = [
        *sales_at_unit_prices(*[1000] * 5),
        *sales_at_unit_prices(*[3000] * 4, parcel="01001000BB0001"),
    ]
    lines += sales_at_unit_prices(3000, 3000, parcel="01002000AA0001", commune="01002")
    parcels = ["01001000AA0001", "01001000BB0001", "01002000AA0001", "09009000AA0001"]
    prices_df = query(
        "section_reference_price",
        lines,
        parcels=make_records(
            "id_parcelle code_commune", *((code, code[:5]) for code in parcels)
        ),
        communes=make_records(
            "code_commune code_departement", ("01001", "01"), ("01002", "01")
        ),
    )
    assert (
        prices_df.filter(
            f"{NATION_FILTER} AND n_priced = 0 AND median_prix_m2 IS NULL"
        ).count()
        == 4 * 17
    )
    assert_same_rows(
        prices_df.filter("n_priced > 0").drop("source_year", "code_type_local"),
        [
            ("01001000AA", "section", 5, 1000.0),
            ("01001000BB", "commune", 9, 1000.0),
            ("01002000AA", "departement", 11, 3000.0),
            ("09009000AA", "nation", 11, 3000.0),
        ],
    )


def test_communes_with_equal_rounded_medians_share_rank_and_class(query):
    medians = {"A": 2000.5, "B": 2000, "C": 1000, "D": 5000, "unlisted": 1}
    lines = [
        sale
        for code in medians
        for sale in sales_at_unit_prices(*[medians[code]] * 5, commune=code)
    ]
    lines += sales_at_unit_prices(*[9000] * 4, commune="E")
    communes = make_records("code_commune code_departement", *zip("ABCDE", "11121"))
    ranking_df = query("commune_ranking", lines, communes=communes)
    assert_same_rows(
        ranking_df.select(
            "code_commune", "med_prix_m2", "rank_in_departement", "map_class"
        ),
        [("A", 2000, 1, 2), ("B", 2000, 1, 2), ("C", 1000, 3, 1), ("D", 5000, 1, 4)],
    )


def test_commune_mergers_resolve_transitively_and_handle_cycles(query):
    edges = ["AX1", "AB2", "AB2", "AY2", "BC1", "CC3", "PR1", "RQ1", "QR2"]
    mergers = make_records(
        "ancien_code_commune nouveau_code_commune date_effet",
        *((old, new, date(2020, 1, int(day))) for old, new, day in edges),
    )
    lines = [line_overrides(commune=code) for code in [*"AACPRZ", None]]
    stats_df = query("stats_on_current_communes", lines, commune_mergers=mergers)
    assert_same_rows(
        stats_df.select("current_commune", "n_priced", "n_codes"),
        [("C", 3, 2), ("Q", 2, 2), ("Z", 1, 1)],
    )


def test_missing_prices_are_imputed_breadth_first_across_known_communes(query):
    lines = [
        *sales_at_unit_prices(*[1000] * 3, commune="A"),
        *sales_at_unit_prices(*[3000] * 3, commune="B"),
    ]
    imputed_df = query(
        "fill_prices_from_neighbours",
        [*lines, *sales_at_unit_prices(9000, 9000, commune="C")],
        communes=make_records("code_commune", *"ABCDE"),
        commune_borders=make_records(
            "code_commune code_voisine", "AC", "CA", "CB", "DC", "DX", "XE"
        ),
    )
    houses_2020_df = imputed_df.filter("source_year = 2020 AND code_type_local = 1")
    assert_same_rows(
        houses_2020_df.drop("source_year", "code_type_local"),
        [
            ("A", 3, 0, 1000.0),
            ("B", 3, 0, 3000.0),
            ("C", 2, 1, 2000.0),
            ("D", 0, 2, 2000.0),
            ("E", 0, None, None),
        ],
    )


def test_price_zones_transitively_connect_neighbours_within_ten_percent(query):
    prices = {"C": 1000, "B": 1100, "A": 1210, "D": 1332, "E": 1000}
    lines = [
        sale
        for code, price in prices.items()
        for sale in sales_at_unit_prices(price, commune=code)
    ]
    borders = make_records("code_commune code_voisine", "CB", "AB", "AD", "EE")
    assert_same_rows(
        query("price_zones", lines, commune_borders=borders),
        [(code, prices[code], "A", 3, 1100.0) for code in "ABC"]
        + [("D", 1332, "D", 1, 1332.0), ("E", 1000, "E", 1, 1000.0)],
    )


def test_turnover_counts_distinct_parcels_per_year(query):
    parcels = [
        {"id_parcelle": f"01001000AA{n}", "contenance": n or None} for n in (0, 2, 3, 5)
    ]
    lines = [line_overrides(parcel=f"01001000AA{n}", price=None) for n in (0, 2, 2, 9)]
    lines.append(line_overrides(parcel="01001000AA3", nature="Echange"))
    assert_same_rows(
        query("section_turnover", lines, parcels=parcels).filter(
            "source_year IN (2020, 2021)"
        ),
        [
            ("01001000AA", 2020, 4, 2, 0.5, 10, 2),
            ("01001000AA", 2021, 4, 0, 0.0, 10, 0),
        ],
    )


def test_only_well_formed_parcel_ids_link_transactions(query):
    first_parcel, second_parcel = "1" * 14, "2" * 14
    deed_parcels = [
        ("A", first_parcel),
        ("B", first_parcel),
        ("B", second_parcel),
        ("D", "short"),
        ("E", "short"),
        ("E", None),
    ]
    lines = [line_overrides(deed=deed, parcel=parcel) for deed, parcel in deed_parcels]
    assert_same_rows(
        query(
            "linked_transactions",
            [*lines, line_overrides(deed="A", parcel=second_parcel, year=2021)],
        ),
        [(2020, "A", 1, 3, 2), (2020, "B", 1, 3, 2), (2021, "A", 1, 3, 2)]
        + [(2020, "D", 4, 1, 0), (2020, "E", 5, 1, 0)],
    )


def test_parcel_history_uses_first_line_dates_and_sorts_nulls_last(query):
    lines = [line_overrides(deed="A", parcel=None, day="2020-1-1", price=None)]
    lines += [
        *[line_overrides(deed="A", parcel="P")] * 2,
        line_overrides(deed="B", parcel="P", year=2021),
    ]
    assert_same_rows(
        query("parcel_history_export", lines),
        [
            (
                "P",
                2,
                [
                    (2021, "B", date(2020, 1, 15), 200_000.0, 1),
                    (2020, "A", None, None, 2),
                ],
            )
        ],
    )


def test_ancestor_sales_are_deduplicated_and_exclude_self_references(query):
    edges = ["AB", "AC", "BD", "CD", "CD", "DD", "XY", "YX", (None, "N")]
    lines = [line_overrides(deed="both", parcel=parcel) for parcel in "BC"]
    lines += [
        line_overrides(parcel="A", day="2019-03-01"),
        line_overrides(parcel="D"),
        line_overrides(parcel="X"),
    ]
    links = make_records("ancien_id_parcelle id_parcelle", *edges)
    assert_same_rows(
        query("parcel_ancestor_sales", lines, parcel_links=links),
        [
            ("B", 1, 1, 1, 1, date(2019, 3, 1)),
            ("C", 1, 1, 1, 1, date(2019, 3, 1)),
            ("D", 3, 1, 2, 2, date(2020, 1, 15)),
            ("X", 1, 0, 1, 0, None),
            ("Y", 1, 0, 1, 1, date(2020, 1, 15)),
        ],
    )


def test_deed_price_is_apportioned_by_estimated_value_with_area_fallback(query):
    lines = [
        *sales_at_unit_prices(*[1000] * 5),
        *sales_at_unit_prices(*[9000] * 6, departement="02"),
    ]
    lines += [
        *sales_at_unit_prices(8000, type=2),
        *sales_at_unit_prices(3000, 3000, type=2, departement="02"),
    ]
    lines += [
        line_overrides(deed="worth", type=code, price=400_000.0, area=50.0)
        for code in (1, 1, 2, 2, 3)
    ]
    lines += [
        line_overrides(deed="area", type=3),
        line_overrides(deed="area", area=75.0),
    ]
    lines += [
        line_overrides(deed="area", type=4, area=25.0),
        line_overrides(deed="free", price=0.0),
    ]
    apportioned_df = query("apportion_deed_prices", lines).filter(
        "id_mutation NOT LIKE 'D%'"
    )
    assert_same_rows(
        apportioned_df.drop("line_id", "source_year"),
        [
            ("worth", 1, 1000.0, 50_000.0, 1000.0),
            ("worth", 2, 3000.0, 150_000.0, 3000.0),
        ]
        * 2
        + [("area", 1, 1000.0, 150_000.0, 2000.0), ("area", 4, None, 50_000.0, 2000.0)],
    )
