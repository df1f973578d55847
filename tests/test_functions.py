"""Tests for column expressions. The malformed dates, numbers and records are synthetic."""

import csv
import math
import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from arpent.functions.csv import (
    is_well_quoted,
    parse_number,
    quote,
    split_fields,
    unquote,
)
from arpent.functions.dates import (
    month_label,
    quarter_label,
    sale_date,
    sale_month,
    utc_date,
)
from arpent.functions.geo import section_code, tile_x, tile_y
from arpent.functions.numbers import round_price, unit_price
from arpent.functions.text import street_name, type_slug
from arpent.sources.tables import create_local_table


def evaluate(spark, function, values, data_type="string"):
    df = create_local_table(spark, {"value": data_type}, [(value,) for value in values])
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


CASES = {
    "sale_month": (
        sale_month,
        {
            "2020-01-05": 1,
            "2020-1-5": 1,
            "2020-13-01": 13,
            "-7": 7,
            "x-999999999-": 999_999_999,
            "2020-0000000001-05": None,
            "2020- 1-05": None,
            "2020-+1-05": None,
            "2020-01\n": None,
            "2020-٠١-05": None,
            "05/01/2020": None,
            None: None,
        },
    ),
    "sale_date": (
        sale_date,
        {
            "2020-02-29": date(2020, 2, 29),
            "2021-02-29": None,
            "2020-1-5": None,
            "2020-01-05 10:00": None,
            "2020-01-05\n": None,
        },
    ),
    "section_code": (
        section_code,
        {"01001000AB0003": "01001000AB", "0100": "0100", None: None},
    ),
    "type_slug": (
        type_slug,
        {
            "DÉPENDANCE bâtie": "dependance",
            "De\N{COMBINING ACUTE ACCENT}pendance": "dependance",
            "Œil-de-bœuf": "oeil-de-boeuf",
            " Maison": "",
        },
    ),
    "street_name": (
        street_name,
        {
            "\true  de\N{NO-BREAK SPACE}l'Été , bât. B": "RUE DE L'ETE",
            "Che\N{COMBINING CIRCUMFLEX ACCENT}ne": "CHENE",
            " , x": "",
        },
    ),
    "parse_number": (
        parse_number,
        {
            " 1.0 ": 1.0,
            "-.5e1": -5.0,
            "+7.": 7.0,
            **dict.fromkeys(
                ["12,5", "85 m2", "1e999", "Infinity", "1d", "0x10", " ", ".", "٣"]
            ),
        },
    ),
    "is_well_quoted": (
        is_well_quoted,
        {
            'a,"b,""c""",': True,
            '"' + 'x""' * 50_000 + '"': True,
            **dict.fromkeys(['a,"b', 'a"b', '"a"b', 'a, "b"', '"""'], False),
        },
    ),
    "quote": (
        quote,
        {" 01": " 01", "": '""', "a,b": '"a,b"', 'a"': '"a"""', None: None},
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_text_functions(spark, name):
    function, expected = CASES[name]
    assert dict(zip(expected, evaluate(spark, function, expected))) == expected


def test_field_parsing_matches_stdlib_csv_reader(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices('a, "é\\', k=rng.randint(1, 9))) for _ in range(3000)]
    records = [
        text for text, ok in zip(texts, evaluate(spark, is_well_quoted, texts)) if ok
    ]
    fields = evaluate(
        spark, lambda record: F.transform(split_fields(record), unquote), records
    )
    assert any('"' in record for record in records)
    assert fields == list(csv.reader(records, strict=True))


def test_round_price_rounds_half_to_even(spark):
    values = [2500.5, 2501.5, -0.5, 2500.51, None]
    assert evaluate(spark, round_price, values, "double") == [2500, 2502, 0, 2501, None]


def test_unit_price_is_finite_or_null(spark):
    areas = [4.0, -4.0, math.inf, 0.0, math.nan, 5e-324, None]
    prices = evaluate(
        spark, lambda area: unit_price(F.lit(10.0), area), areas, "double"
    )
    assert prices == [2.5, -2.5, 0.0, None, None, None, None]


def test_period_labels(spark):
    periods = [12 * 2020, 12 * 2020 + 3, 12 * 2020 + 11]
    assert evaluate(spark, month_label, periods, "bigint") == [
        "2020-01",
        "2020-04",
        "2020-12",
    ]
    assert evaluate(spark, quarter_label, periods, "bigint") == [
        "2020-Q1",
        "2020-Q2",
        "2020-Q4",
    ]


def test_utc_date_rolls_over_at_utc_midnight(spark):
    days = evaluate(
        spark, lambda s: utc_date(F.timestamp_seconds(s)), [-1, 0, 86_399], "bigint"
    )
    assert days == [date(1969, 12, 31), date(1970, 1, 1), date(1970, 1, 1)]


def test_tile_coordinates_for_central_paris(spark):
    zoom = F.lit(14)
    tile = (
        spark.range(1)
        .select(tile_x(F.lit(2.3499), zoom), tile_y(F.lit(48.853), zoom))
        .first()
    )
    assert tuple(tile) == (8298, 5636)
