"""Handwritten test data. All transactions, locations and prices are fictional."""

import csv
import io
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from arpent.plans.transactions import PRICED_COLUMNS
from arpent.sources.tables import TABLE_SCHEMAS, create_local_table

# A: simple sale. B: house and flat, priced as a house. C: mixed. D: first line is an outbuilding.
# E: no price. F: not a sale. G: no area. H: 2501.5 per square metre. I: price 0, dated the previous
# year. J: no parcel. K: duplicate line. L: commercial. Next row: no id. M: bare land.
YEARLY_FILE = """\
id_mutation,date_mutation,code_departement,code_commune,id_parcelle,nature_mutation,\
code_type_local,type_local,valeur_fonciere,surface_reelle_bati
A,2020-01-05,01,01001,01001000AA0001,Vente,1,Maison,200000,100
B,2020-01-06,01,01001,01001000AA0002,Vente,1,Maison,300100,60
B,2020-01-06,01,01001,01001000AB0003,Vente,2,Appartement,300100,40
C,2020-01-07,01,01001,01001000AA0004,Vente,2,Appartement,500000,50
C,2020-01-07,01,01001,01001000AA0004,Vente,2,Appartement,500000,50
C,2020-01-07,01,01001,01001000AA0004,Vente,3,Dépendance,500000,
C,2020-01-07,01,01001,01001000AA0004,Vente,3,Dépendance,500000,
D,2020-01-08,01,01001,01001000AA0005,Vente,3,Dépendance,150000,
D,2020-01-08,01,01001,01001000AA0005,Vente,2,Appartement,150000,30
E,2020-01-09,01,01001,01001000AA0006,Vente,4,Local commercial,,80
F,2020-01-10,01,01001,01001000AA0007,Echange,1,Maison,90000,90
G,2020-01-11,2A,2A004,2A004000BC0001,Adjudication,4,Local commercial,70000,
H,2020-02-01,2A,2A004,2A004000BC0002,Vente en l'état futur d'achèvement,2,Appartement,100060,40
I,2019-02-02,971,97101,97101000CD0001,Vente,1,Maison,0,50
J,2020-02-03,971,97101,,Vente,1,Maison,100000,100
K,2020-02-04,971,97101,97101000CD0002,Vente,1,Maison,1000000,50
K,2020-02-04,971,97101,97101000CD0002,Vente,1,Maison,1000000,50
K,2020-02-04,971,97101,97101000CD0002,Vente,4,Local commercial,1000000,100
L,2020-03-01,01,01001,01001000AA0008,Vente,4,Local commercial,120000,80
,2020-03-02,01,01001,01001000AA0009,Vente,1,Maison,80000,40
M,2020-03-03,01,01001,01001000AA0010,Vente,,,30000,
"""

# Expected 2020 report for YEARLY_FILE, calculated by hand.
REPORT_FILE = """\
code_geo,nb_ventes_appartement,nb_ventes_local,nb_ventes_maison,\
moy_prix_m2_appartement,moy_prix_m2_local,moy_prix_m2_maison,\
med_prix_m2_appartement,med_prix_m2_local,med_prix_m2_maison,echelle_geo,annee_mois
01,4,0,2,,,2500,,,2500,departement,2020-01
01001,4,0,2,,,2500,,,2500,commune,2020-01
01001000AA,3,0,2,,,2500,,,2500,section,2020-01
all,4,2,2,,,2500,,,2500,nation,2020-01
2A,1,,,2502,,,2502,,,departement,2020-02
971,,1,4,,,2000,,,1000,departement,2020-02
2A004,1,,,2502,,,2502,,,commune,2020-02
97101,,1,4,,,2000,,,1000,commune,2020-02
2A004000BC,1,,,2502,,,2502,,,section,2020-02
97101000CD,,1,3,,,2500,,,2500,section,2020-02
all,1,1,4,2502,,2000,2502,,1000,nation,2020-02
01,,1,1,,1500,,,1500,,departement,2020-03
01001,,1,1,,1500,,,1500,,commune,2020-03
01001000AA,,1,1,,1500,,,1500,,section,2020-03
all,0,1,1,,1500,,,1500,,nation,2020-03
""" + "".join(f"all,0,0,0,,,,,,,nation,2020-{month:02d}\n" for month in range(4, 13))

HOUSE_SALE = {
    "source_year": 2020,
    "date_mutation": "2020-01-15",
    "code_departement": "01",
    "code_commune": "01001",
    "id_parcelle": "01001000AA0001",
    "nature_mutation": "Vente",
    "code_type_local": 1,
    "type_local": "Maison",
    "valeur_fonciere": 200_000.0,
    "surface_reelle_bati": 100.0,
}


def example_lines() -> list[dict]:
    converters = {
        "code_type_local": int,
        "valeur_fonciere": float,
        "surface_reelle_bati": float,
    }
    return [
        {
            name: converters.get(name, str)(text) if text else None
            for name, text in record.items()
        }
        for record in csv.DictReader(io.StringIO(YEARLY_FILE))
    ]


def example_report() -> list[tuple]:
    _, *records = csv.reader(io.StringIO(REPORT_FILE))
    return [(r[0], *[int(n) if n else None for n in r[1:10]], *r[10:]) for r in records]


def table(spark: SparkSession, columns: dict[str, str], rows: list[dict]) -> DataFrame:
    return create_local_table(
        spark, columns, [tuple(row.get(name) for name in columns) for row in rows]
    )


def make_line_records(lines: list[dict]) -> list[dict]:
    """Build line records with sequential IDs, using `HOUSE_SALE` defaults for missing fields."""
    return [
        {**HOUSE_SALE, "line_id": line_id, "id_mutation": f"D{line_id}", **line}
        for line_id, line in enumerate(lines, start=1)
    ]


def make_lines_df(spark: SparkSession, lines: list[dict]) -> DataFrame:
    return table(spark, TABLE_SCHEMAS["mutation_lines"], make_line_records(lines))


def make_sales_df(spark: SparkSession, sales: list[dict]) -> DataFrame:
    """Build a DataFrame of reportable sales, dated January 2020 by default."""
    return table(
        spark,
        PRICED_COLUMNS,
        make_line_records([{"sale_month": 1, **sale} for sale in sales]),
    )


def make_correction(
    correction_id: int, day: int, line_id: int, kind: str = "upsert", **overrides
) -> dict:
    return {
        **HOUSE_SALE,
        "correction_id": correction_id,
        "issued_at": datetime(2023, 1, day, tzinfo=UTC),
        "change_kind": kind,
        "line_id": line_id,
        "id_mutation": f"D{line_id}",
        **overrides,
    }


def make_corrections_df(spark: SparkSession, *corrections: dict) -> DataFrame:
    return table(spark, TABLE_SCHEMAS["line_corrections"], list(corrections))


_COLUMN_ALIASES = {
    "deed": "id_mutation",
    "year": "source_year",
    "day": "date_mutation",
    "departement": "code_departement",
    "commune": "code_commune",
    "parcel": "id_parcelle",
    "nature": "nature_mutation",
    "type": "code_type_local",
    "label": "type_local",
    "price": "valeur_fonciere",
    "area": "surface_reelle_bati",
}


def line_overrides(**values) -> dict:
    """Build overrides for `HOUSE_SALE`, resolving short aliases to core column names."""
    return {_COLUMN_ALIASES.get(name, name): value for name, value in values.items()}


def sales_at_unit_prices(
    *unit_prices: float, month: str = "2020-01", **values
) -> list[dict]:
    """Build one sale of 100 square metres for each given price per square metre."""
    period = {"year": int(month[:4]), "day": f"{month}-15"}
    return [
        line_overrides(price=100.0 * price, **period | values) for price in unit_prices
    ]


def make_records(columns: str, *rows: tuple) -> list[dict]:
    """Convert row tuples to dicts keyed by the space-separated names in `columns`."""
    return [dict(zip(columns.split(), row)) for row in rows]
