"""Test audits and repairs on small, deliberately invalid inputs against hand-calculated results."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from arpent.jobs.repair import repair_and_store_lines
from arpent.plans import deeds
from arpent.rules import OFF_PLAN_SALE
from tests.examples import line_overrides, make_records, sales_at_unit_prices, table
from tests.support import assert_same_rows

NAN = float("nan")


def test_date_audit_reports_first_failed_check(query):
    expected = [
        (None, "missing", True),
        ("05/01/2020", "unreadable_month", True),
        ("2020- 1-05", "unreadable_month", True),
        ("2019-13-01", "month_out_of_range", False),
        ("2020-1-5", "not_a_date", False),
        ("2019-02-29", "not_a_date", False),
        ("2019-12-31", "other_year", False),
    ]
    lines = [line_overrides(day=day) for day, *_ in expected] + [
        line_overrides(),
        line_overrides(day=None, nature="Echange"),
    ]
    audit_df = query("sale_date_audit", lines)
    assert_same_rows(
        audit_df.select("date_mutation", "problem", "stops_strict_run"), expected
    )


def test_column_profile_counts_nan_as_null_and_empty_string_as_non_null(query):
    values = [(NAN, ""), (-5.0, ""), (7.0, "é😀"), (7.0, None)]
    profile_df = query(
        "column_profile",
        [
            line_overrides(price=price, label=label, area=None)
            for price, label in values
        ],
    )
    assert profile_df.count() == 10
    assert_same_rows(
        profile_df.filter("n_null > 0").drop("source_year"),
        [
            ("valeur_fonciere", 4, 1, 2, 2, -5.0, 7.0, None),
            ("type_local", 4, 1, 2, 2, None, None, 2),
            ("surface_reelle_bati", 4, 4, 0, 0, None, None, None),
        ],
    )


def test_geo_code_audit_reports_multiple_violations_per_line(query):
    lines = [
        line_overrides(),
        line_overrides(departement="1"),
        line_overrides(parcel="02002"),
        line_overrides(commune=None),
    ]
    lines.append(line_overrides(commune="01009", ancien_code_commune="01001"))
    audit_df = query(
        "geo_code_audit",
        lines,
        departements=make_records("code_departement", ("01",)),
        communes=make_records("code_commune code_departement", ("01001", "01")),
        parcels=make_records("id_parcelle", ("01001000AA0001",)),
    )
    first_line_ids = {
        "unknown_departement": 2,
        "wrong_departement": 2,
        "unknown_parcel": 3,
        "parcel_length": 3,
        "parcel_elsewhere": 3,
        "missing_code": 4,
        "unknown_commune": 5,
    }
    assert_same_rows(
        audit_df,
        [
            (2020, violation, 1, line_id, 0.2)
            for violation, line_id in first_line_ids.items()
        ],
    )


def test_coverage_gaps_span_year_boundaries(query):
    lines = [*sales_at_unit_prices(1, month="2017-01"), line_overrides(type=None)]
    lines.append(line_overrides(day="2020-05-01", nature="Echange"))
    departements = make_records("code_departement", ("01",), ("02",))
    assert_same_rows(
        query("coverage_gaps", lines, departements=departements),
        [
            ("01", "2017-02", "2019-12", 35),
            ("01", "2020-02", "2022-12", 35),
            ("02", "2017-01", "2022-12", 72),
        ],
    )


def test_mixed_type_transaction_breakdown_and_filtering(query):
    type_codes_by_deed = {
        "A": [1] * 5 + [2],
        "B": [2, 2, 3, 3],
        "C": [8, 8, 9, 9],
        "D": [1, None],
        None: [1, 2],
    }
    lines = [
        line_overrides(deed=deed, type=code)
        for deed, type_codes in type_codes_by_deed.items()
        for code in type_codes
    ]
    assert_same_rows(
        query("mixed_transactions", lines).drop("source_year"),
        [
            ("A", 5, 1, None, None, 2, 1, False),
            ("B", None, 2, 2, None, 2, 2, True),
            ("C", None, None, None, None, 4, 2, True),
        ],
    )
    assert_same_rows(
        query("rows_per_type", lines)
        .filter("id_mutation IN ('A', 'D')")
        .drop("source_year"),
        [("A", 1, 5), ("A", 2, 1), ("D", 1, 1)],
    )
    filtered_counts_df = query("exclude_mixed", lines).groupBy("id_mutation").count()
    assert_same_rows(filtered_counts_df, [("A", 6), ("D", 2), (None, 2)])
    assert_same_rows(
        query("total_surface", lines), [(2020, "A", 600.0), (2020, "D", 200.0)]
    )
    first_lines_df = query("first_row_per_transaction", lines).select(
        "id_mutation", "line_id"
    )
    assert_same_rows(first_lines_df, [("A", 1), ("B", 7), ("C", 11), ("D", 15)])


def test_null_conflicts_with_a_value_but_not_with_nan(query):
    lines = [
        line_overrides(deed="A", price=None),
        line_overrides(deed="A", price=NAN, day="2020-01-31"),
    ]
    lines += [
        line_overrides(deed="B"),
        line_overrides(deed="B", commune=None, day="2020-02-01", price=5.0),
    ]
    assert_same_rows(
        query("conflicting_transactions", lines),
        [
            (
                2020,
                "B",
                ["code_commune", "sale_month", "valeur_fonciere"],
                2,
                5.0,
                200_000.0,
            )
        ],
    )


def test_duplicate_detection_ignores_lines_without_area(query):
    lines = [*[line_overrides(deed="A")] * 3, line_overrides(deed="A", lot1_numero="2")]
    lines += [
        line_overrides(deed="B"),
        *[line_overrides(deed="B", type=None, area=None)] * 2,
    ]
    assert_same_rows(
        query("repeated_line_impact", lines),
        [(2020, "A", 2, 400.0, 200.0, 500.0, 1000.0)],
    )


@pytest.mark.parametrize("digests_collide", [False, True])
def test_republished_deeds_require_identical_parcel_sets(
    query, monkeypatch, digests_collide
):
    if digests_collide:
        monkeypatch.setattr(deeds, "_parcel_digest", lambda: F.lit(0))
    published_deeds = [
        (2018, "first", "AB"),
        (2018, "same year", "AB"),
        (2019, "again", ["B", "A", "A", None]),
        (2019, "overlapping", "AC"),
        (2019, "other", "XY"),
        (2020, "other again", "YX"),
        (2020, "fewer", "A"),
    ]
    lines = [
        line_overrides(year=year, deed=deed, parcel=parcel)
        for year, deed, parcels in published_deeds
        for parcel in parcels
    ]
    lines += [
        line_overrides(year=2021, deed="dearer", parcel=parcel, price=1e6)
        for parcel in "AB"
    ]
    common_fields = (date(2020, 1, 15), 200_000.0, 2)
    assert_same_rows(
        query("republished_deeds", lines),
        [
            (2019, "again", 2018, "first", *common_fields),
            (2020, "other again", 2019, "other", *common_fields),
        ],
    )


def test_transaction_summary_preserves_nulls_from_first_line(query):
    lines = [
        line_overrides(deed="A", price=NAN, commune=None, type=None, area=None),
        line_overrides(deed=None),
    ]
    lines += [
        line_overrides(deed="A", parcel="other"),
        line_overrides(deed="A", year=2021, area=None, parcel=None),
    ]
    summary_df = query("transaction_summary", lines)
    assert_same_rows(
        summary_df.drop(
            "sale_month", "sale_date", "nature_mutation", "code_departement"
        ),
        [
            (2020, "A", 1, None, None, None, 100.0, 2, 2, 1, False),
            (2021, "A", 4, "01001", 1, 200_000.0, 0.0, 1, 0, 1, False),
        ],
    )


def test_labels_are_compared_with_most_frequent_label_per_year(query):
    lines = [
        line_overrides(),
        line_overrides(),
        line_overrides(label="Villa"),
        line_overrides(label="MAISON"),
        line_overrides(label=None),
    ]
    lines += [
        line_overrides(type=None),
        line_overrides(type=None, label=None),
        line_overrides(label="Villa", year=2021),
    ]
    assert_same_rows(
        query("label_conflicts", lines).drop("source_year", "code_type_local"),
        [
            (3, "Villa", "Maison", "MAISON", "unusual_label"),
            (4, "MAISON", "Maison", "MAISON", "unusual_label"),
            (5, None, "Maison", "MAISON", "no_label"),
            (6, "Maison", None, None, "no_code"),
        ],
    )
    assert_same_rows(
        query("attach_type_label", lines).filter("line_id IN (1, 8)"),
        [
            (1, 2020, 1, "Maison", "Maison", "MAISON"),
            (8, 2021, 1, "Villa", "Villa", "Villa"),
        ],
    )


def test_report_names_columns_by_label_and_uses_least_frequent_label_nationally(query):
    special_char_label = 'v.`,"a'
    lines = [
        *sales_at_unit_prices(1000, 2000),
        *sales_at_unit_prices(3000, 3000, label="MAISON"),
        *sales_at_unit_prices(9000, label=special_char_label),
    ]
    report_df = query("label_named_report", lines)
    january_df = report_df.filter(
        "annee_mois = '2020-01' AND code_geo IN ('01', 'all')"
    )
    assert_same_rows(
        january_df.drop("annee_mois", "echelle_geo"),
        [
            (geo_code, f"{metric}_{slug}", value)
            for geo_code, slug, values in [
                ("01", "maison", (4, 2250, 2500)),
                ("01", special_char_label, (1, 9000, 9000)),
                ("all", special_char_label, (5, 3600, 3000)),
            ]
            for metric, value in zip(
                ("nb_ventes", "moy_prix_m2", "med_prix_m2"), values
            )
        ],
    )
    other_months_df = report_df.filter("annee_mois != '2020-01'").select(
        "column_name", "cell_value"
    )
    assert_same_rows(other_months_df, [(f"nb_ventes_{special_char_label}", 0)] * 11)


def test_repairs_dates_natures_and_geo_codes(query):
    lines = [
        line_overrides(
            day="29/02/2020", nature=" VENTE EN L’ÉTAT FUTUR D'ACHÈVEMENT "
        ),
        line_overrides(deed="A", day="30/02/2020", commune=" 1001 ", departement="1"),
        line_overrides(deed="A", day="2020-03-03", nature="Echange", departement=None),
        line_overrides(
            deed="B", day=None, nature="vente", commune="1009", departement="1"
        ),
        line_overrides(deed="B", day="2020-04-04"),
        line_overrides(deed="B", day="2020-05-05"),
        line_overrides(deed=None, day="?", nature="Echange"),
    ]
    communes = make_records("code_commune code_departement", ("01001", "01"))
    repaired_df = query("repair_and_store_lines", lines, communes=communes)
    assert_same_rows(
        repaired_df.drop("source_year", "id_mutation"),
        [
            (1, "2020-02-29", OFF_PLAN_SALE, "01", "01001", 2, False),
            (2, "2020-03-03", "Vente", "01", "01001", 3, False),
            (3, "2020-03-03", "Echange", "01", "01001", 1, False),
            (4, None, "Vente", "1", "1009", 1, True),
            (5, "2020-04-04", "Vente", "01", "01001", 0, False),
            (6, "2020-05-05", "Vente", "01", "01001", 0, False),
            (7, "?", "Echange", "01", "01001", 0, False),
        ],
    )
