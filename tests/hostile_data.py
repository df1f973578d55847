"""Generate a small dataset of rare edge cases that the table schemas allow.

All data is synthetic, including the corrupted codes, dates and CSV records.
"""

import csv
import io
import math
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from arpent.rules import AUCTION, BUILDING_LAND_SALE, OFF_PLAN_SALE, ORDINARY_SALE
from arpent.schema import CORE_COLUMNS
from arpent.sources.tables import TABLE_SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

YEARS = range(2017, 2023)
COMMUNES = [
    f"{departement}00{number}" for departement in ("01", "2A") for number in range(1, 7)
]
PARCELS = [
    f"{c}000A{section}{n:04d}" for c in COMMUNES for section in "AB" for n in range(25)
]
LABELS = {
    1: "Maison",
    2: "Appartement",
    3: "Dépendance",
    4: "Local industriel",
    9: "Œuvre d'art",
}
EDGE_CASE_NUMBERS = [None, 0.0, 1.0, -35.0, math.nan, math.inf, -math.inf]
EDGE_CASE_CODES = [
    None,
    "",
    " 01",
    "1",
    "2a",
    "all",
    "NA",
    "a,b",
    'a"b',
    "a\nb",
    "a\r\nb",
    "é",
    "😀",
]
EDGE_CASE_DATES = [
    "05/01/2020",
    "2020-13-01",
    "2020-1-5",
    "2020-02-30",
    "x-7",
    "2020-03-04 10:00",
    "",
]
EDGE_CASE_DATES += [
    None,
    "2020-??-??",
    "2020-٠٣-01",
    "2020-03\n",
    "2020-0000000003-01",
    "2020-00-00",
]
EDGE_CASE_DATES += ["0202-03-04", "1582-10-10", "9999-12-31"]
STREETS = [
    "RUE DE L'ÉTÉ",
    "rue de l'e\u0301te\u0301",
    " Rue\u00a0de  l'ete , Bât. 2",
    "QUAI EST",
]
# Town centre coordinates, including one on the antimeridian at a high northern latitude.
CENTRES = [(2.35, 48.85), (179.999, 84.9), (-0.001, 0.002)]
MALFORMED_FIELDS = [
    '"open',
    'a"b',
    '"a"b',
    "12,5",
    "85 m²",
    "1.5",
    "1e999",
    " 4 ",
    "1e0",
    "NaN",
    " ",
]
MALFORMED_FIELDS += [
    '"NA"',
    '""',
    '"a""b,c"',
    "3000000000",
    "٣",
    "a\nb",
    "Infinity",
    "1d",
    "+.5e1",
]


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Write all tables as Parquet; omitted tables are empty and missing columns are null."""
    for name, columns in TABLE_SCHEMAS.items():
        schema = pa.schema(
            {column: ARROW_TYPES[dtype] for column, dtype in columns.items()}
        )
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


class AdversarialDataGenerator(random.Random):
    def write(self, output_dir: Path) -> str:
        lines = self.lines(1500, YEARS)
        files, records = self.delivery()
        return write_tables(
            output_dir,
            mutation_lines=lines,
            line_feed=self.feed(),
            line_corrections=self.corrections(lines),
            csv_files=files,
            csv_records=records,
            **self.registers(),
        )

    def mostly(self, default, edge_cases, rate=0.04):
        return self.choice(edge_cases) if self.random() < rate else default

    def lines(self, n_transactions: int, years) -> list[dict]:
        sizes = [
            n_transactions,
            *self.choices([1, 2, 3, 6], [10, 5, 2, 1], k=n_transactions),
        ]
        lines = [
            line for n, size in enumerate(sizes) for line in self.deed(n, size, years)
        ]
        lines_to_repeat = [
            line for line in lines if str(line["id_mutation"]).endswith("17")
        ]
        lines += [
            {**line, "source_year": line["source_year"] + 1} for line in lines_to_repeat
        ]
        ids = self.sample(range(10 * len(lines)), len(lines))
        return [{**line, "line_id": line_id} for line, line_id in zip(lines, ids)]

    def deed(self, transaction_number: int, n_lines: int, years) -> list[dict]:
        year = self.choice(years)
        parcel = self.mostly(self.choice(PARCELS[:400]), PARCELS[:1], 0.3)
        transaction_date = date(year, self.choice([1, 2, 7, 12]), self.randint(1, 5))
        source_year = self.mostly(year, [year + 1, 2016], 0.02)
        natures = [OFF_PLAN_SALE, AUCTION, BUILDING_LAND_SALE, "Echange"]
        nature = self.mostly(ORDINARY_SALE, natures, 0.3)
        price = self.mostly(
            round(self.lognormvariate(12, 0.4), 2), [1e5, 1e5, 1e9, 0.0], 0.15
        )
        centre_lon, centre_lat = self.choice(CENTRES)
        jitter = self.choice([0, 0.0001, 0.01])
        coordinates = {
            "longitude": (centre_lon + self.uniform(-jitter, jitter) + 180) % 360 - 180,
            "latitude": centre_lat + self.uniform(-jitter, jitter),
        }
        shared_fields = {
            "id_mutation": (f"D{transaction_number}", [None, ""]),
            "date_mutation": (transaction_date.isoformat(), EDGE_CASE_DATES),
            "code_departement": (parcel[:2], EDGE_CASE_CODES),
            "code_commune": (parcel[:5], EDGE_CASE_CODES + COMMUNES),
            "id_parcelle": (parcel, [*EDGE_CASE_CODES, *self.sample(PARCELS, 30)]),
            "nature_mutation": (nature, [None, "vente", "Vente "]),
            "valeur_fonciere": (price, EDGE_CASE_NUMBERS),
            **{
                axis: (value, [*EDGE_CASE_NUMBERS, 180.0])
                for axis, value in coordinates.items()
            },
        }
        type_codes = self.mostly(
            [1, 1, 2, 2, 2, 3, 4, None], [[1, 9], [9, -1], [None]], 0.15
        )
        return [
            {
                "source_year": source_year,
                **{
                    column: self.mostly(default, edge_cases)
                    for column, (default, edge_cases) in shared_fields.items()
                },
                **self.premises(self.choice(type_codes)),
            }
            for _ in range(n_lines)
        ]

    def premises(self, type_code: int | None) -> dict:
        area = self.choice([31.0, 47.5, 83.0]) if type_code not in (3, None) else None
        return {
            "code_type_local": type_code,
            "type_local": self.mostly(
                LABELS.get(type_code), [None, "", " Villa", "Échoppe x"]
            ),
            "surface_reelle_bati": self.mostly(area, EDGE_CASE_NUMBERS),
            "nombre_pieces_principales": self.choice(
                [None, -1, 0, 1, 2, 2, 2, 4, 5, 99]
            ),
            "lot1_numero": self.choice([None, "1", "1", "2"]),
            "lot1_surface_carrez": self.mostly(None, [*EDGE_CASE_NUMBERS, 45.0], 0.3),
            "adresse_nom_voie": self.mostly(self.choice(STREETS), [None, " ", ", x"]),
            "ancien_code_commune": self.mostly(None, COMMUNES, 0.3),
            "code_nature_culture": self.choice([None, "S", "S", "T"]),
            "surface_terrain": self.mostly(
                self.choice([400.0, 950.0]), EDGE_CASE_NUMBERS, 0.2
            ),
        }

    def redelivered(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 5)
        return self.sample(rows, len(rows))

    def instant(self) -> datetime:
        return datetime(2023, 1, 1, tzinfo=UTC) + timedelta(
            hours=36 * self.randrange(240)
        )

    def feed(self) -> list[dict]:
        lines = self.lines(400, [2023])
        return self.redelivered([{**line, "sent_at": self.instant()} for line in lines])

    def corrections(self, lines: list[dict]) -> list[dict]:
        target_ids = [line["line_id"] for line in self.sample(lines, 100)] + list(
            range(-20, 0)
        )
        timestamps = [self.instant() for _ in range(4)]
        return self.redelivered(
            [
                {
                    **self.choice(lines),
                    "correction_id": correction_id,
                    "issued_at": self.choice(timestamps),
                    "change_kind": self.choice(
                        ["upsert", "upsert", "upsert", "delete", "DELETE"]
                    ),
                    "line_id": self.choice(target_ids),
                }
                for correction_id in range(300)
            ]
        )

    def delivery(self) -> tuple[list[dict], list[dict]]:
        files, records = [], []
        for year in [*YEARS, 2023]:
            name, columns = f"full_{year}.csv", self.sample(
                [*CORE_COLUMNS, "adresse_nom_voie"], 11
            )
            header = ",".join(columns)
            files.append({"file_name": name, "header_text": header})
            for line in self.lines(60, [year]):
                fields = [format_csv_field(line[column], year) for column in columns]
                text = ",".join(
                    self.mostly(field, MALFORMED_FIELDS, 0.02) for field in fields
                )
                text = self.mostly(
                    text, ["", "  ", "\t", header, text[:25], f"{text},"]
                )
                records.append({"file_name": name, "raw_text": text})
        ids = self.sample(range(10 * len(records)), len(records))
        return files, [{**record, "record_id": n} for record, n in zip(records, ids)]

    def registers(self) -> dict[str, list[dict]]:
        def to_records(table_name: str, rows) -> list[dict]:
            return [dict(zip(TABLE_SCHEMAS[table_name], row)) for row in rows]

        c, merger_date = COMMUNES, date(2019, 1, 1)
        chain_links = list(zip(PARCELS[:40], PARCELS[1:41]))
        random_links = [self.choices(PARCELS[30:120], k=2) for _ in range(80)]
        links = [
            *chain_links,
            *random_links,
            *chain_links[:3],
            (None, PARCELS[0]),
            (PARCELS[9], PARCELS[5]),
        ]
        mergers = [
            (0, 3),
            (3, 2),
            (2, 4),
            (4, 3),
            (5, 5),
            (6, 8),
            (6, 7),
            (6, 7),
            (7, 9),
            (10, 9),
        ]
        borders = [
            *zip(c[:10], c[1:11]),
            (c[1], c[0]),
            (c[3], c[3]),
            (c[6], c[8]),
            ("1", c[11]),
        ]
        parcels = [
            (p, p[:5], self.choice([None, 0, 700])) for p in self.sample(PARCELS, 500)
        ]
        communes = [
            (code, "Bourg", code[:2], self.choice([None, "E1", "E2"]), 0) for code in c
        ]
        return {
            "parcels": to_records(
                "parcels", [*parcels, ("1", "zz", 5), (f"{PARCELS[0]}x", "00000", 5)]
            ),
            "parcel_links": to_records(
                "parcel_links", [(n, *link) for n, link in enumerate(links)]
            ),
            "communes": to_records("communes", communes),
            "departements": to_records(
                "departements", [(d, d, "84", "Sud") for d in ("01", "2A", "57")]
            ),
            "commune_mergers": to_records(
                "commune_mergers",
                [
                    *[(c[a], c[b], merger_date) for a, b in mergers],
                    (c[10], c[11], date(2021, 1, 1)),
                ],
            ),
            "commune_borders": to_records("commune_borders", [*borders, (c[0], "1")]),
        }


def format_csv_field(value, year: int) -> str:
    """Format a value as a CSV field, quoting all non-numeric values in even years."""
    if value is None:
        return ""
    buffer = io.StringIO()
    quoting = csv.QUOTE_MINIMAL if year % 2 else csv.QUOTE_NONNUMERIC
    csv.writer(buffer, quoting=quoting).writerow([value])
    return buffer.getvalue().removesuffix("\r\n")
