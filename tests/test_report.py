"""Test the pricing and monthly report rules against a hand-computed example."""

from dataclasses import replace

import pytest

from arpent import Rules, priced_transactions
from arpent.errors import InputError, InvalidMonthError
from arpent.jobs.reporting import build_report_from_lines
from arpent.jobs.screening import line_quarantine_path
from arpent.plans.accounting import (
    count_reconciliation,
    first_line_bias,
    pricing_funnel,
    stage_counts,
)
from arpent.plans.labels import type_dictionary
from tests.examples import example_lines, example_report, make_lines_df
from tests.support import assert_same_rows

YEAR_2020 = Rules(years=(2020,))


def example_with_overrides(transaction_id: str, **overrides) -> list[dict]:
    """Return the example lines with overrides applied to the given transaction's first line."""
    lines = example_lines()
    next(line for line in lines if line["id_mutation"] == transaction_id).update(
        overrides
    )
    return lines


def get_unit_prices(spark, lines, rules=YEAR_2020):
    priced = priced_transactions(make_lines_df(spark, lines), rules)
    return dict(priced.select("id_mutation", "prix_m2").collect())


def test_unit_prices_match_example(spark):
    expected = dict(A=2000, B=3001, D=5000, H=2501.5, I=0, J=1000, K=5000, L=1500)
    assert get_unit_prices(spark, example_lines()) == expected


def test_min_one_line_per_type_prices_only_single_type_sales(spark):
    prices = get_unit_prices(
        spark, example_lines(), replace(YEAR_2020, min_lines_per_type=1)
    )
    assert set(prices) == set("AHIJL")


def test_sale_is_mixed_when_two_types_have_multiple_lines(spark):
    codes_by_transaction = {
        "house and flat": [1, 2],
        "five houses and a flat": [1, 1, 1, 1, 1, 2],
        "houses and land": [1, 1, None, None],
        "houses and two unknown types": [1, 1, 8, 9],
        "mixed houses and flats": [1, 1, 2, 2],
        "mixed flats and outbuildings": [2, 2, 3, 3],
        "mixed houses and an unknown type": [1, 1, 9, 9],
        "mixed unknown types": [0, 0, 9, 9],
    }
    lines = [
        {"id_mutation": name, "code_type_local": code}
        for name, codes in codes_by_transaction.items()
        for code in codes
    ]
    assert set(get_unit_prices(spark, lines)) == {
        name for name in codes_by_transaction if "mixed" not in name
    }


@pytest.mark.parametrize(
    "choices",
    [
        {"years": ()},
        {"years": (2020, 2020)},
        {"levels": ("canton",)},
        {"min_lines_per_type": 0},
    ],
)
def test_invalid_rules_raise_input_error(choices):
    with pytest.raises(InputError):
        Rules(**choices)


def test_sale_with_invalid_date_is_quarantined(spark, tmp_path):
    lines = make_lines_df(
        spark, example_with_overrides("A", date_mutation="05/01/2020")
    )
    build_report_from_lines(lines, str(tmp_path), YEAR_2020)
    quarantined = spark.read.parquet(line_quarantine_path(str(tmp_path)))
    assert_same_rows(
        quarantined.select("id_mutation", "date_mutation"), [("A", "05/01/2020")]
    )


def test_strict_mode_raises_on_missing_date_only_for_sales(spark, tmp_path):
    sale, exchange = (
        make_lines_df(spark, example_with_overrides(txn_id, date_mutation=None))
        for txn_id in "AF"
    )
    with pytest.raises(InvalidMonthError, match="transaction A of 2020"):
        build_report_from_lines(sale, str(tmp_path), YEAR_2020, strict=True)
    assert not any(tmp_path.iterdir())
    report = build_report_from_lines(exchange, str(tmp_path), YEAR_2020, strict=True)
    assert_same_rows(report, example_report())


def test_stage_counts_match_example(spark):
    counts = stage_counts(
        make_lines_df(spark, example_lines()), Rules(years=(2020, 2021))
    )
    expected = {"all_sales": 20, "without_mixed": 16, "first_lines": 13}
    empty_year = [(2021, stage, 0) for stage in expected]
    assert_same_rows(
        counts, [(2020, *count) for count in expected.items()] + empty_year
    )


def test_pricing_funnel_accounts_for_every_line(spark):
    assert_same_rows(
        pricing_funnel(make_lines_df(spark, example_lines())).drop("source_year"),
        [
            ("other_nature", 1, None),
            ("no_id", 1, None),
            ("mixed", 4, 1),
            ("no_price", 1, 1),
            ("no_surface", 2, 2),
            ("other_type", 2, 1),
            ("reported", 10, 7),
        ],
    )


def test_reconciliation_accounts_for_excluded_commercial_sales(spark):
    counts = count_reconciliation(make_lines_df(spark, example_lines()), YEAR_2020)
    january = counts.filter("annee_mois = '2020-01' AND code_type_local = 4")
    assert_same_rows(january, [("2020-01", 4, 2, 0, 0, 1, 1, 0)])


def test_first_line_bias_counts_flat_listed_after_outbuilding(spark):
    bias = first_line_bias(make_lines_df(spark, example_lines())).filter(
        "n_overlooked > 0"
    )
    assert_same_rows(bias, [(2020, "01", 2, 0, 1, None, 5000.0, 5000.0)])


def test_type_dictionary_returns_least_frequent_label(spark):
    dictionary = type_dictionary(
        make_lines_df(spark, example_with_overrides("F", type_local="Villa à étage"))
    )
    houses = dictionary.filter("code_type_local = 1")
    assert_same_rows(houses, [(2020, 1, "Villa à étage", "villa", 1, 2)])
