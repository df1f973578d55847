"""Read the Parquet tables in a data directory with explicit schemas."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from arpent.schema import CORE_COLUMNS, LINE_COLUMNS, to_ddl

_COORDINATE_COLUMNS = {"longitude": "double", "latitude": "double"}

TABLE_SCHEMAS = {
    "mutation_lines": {
        **LINE_COLUMNS,
        "numero_disposition": "int",
        "adresse_numero": "int",
        "adresse_nom_voie": "string",
        "code_postal": "string",
        "nom_commune": "string",
        "ancien_code_commune": "string",
        "ancien_nom_commune": "string",
        "lot1_numero": "string",
        "lot1_surface_carrez": "double",
        "nombre_pieces_principales": "int",
        "code_nature_culture": "string",
        "nature_culture": "string",
        "code_nature_culture_speciale": "string",
        "nature_culture_speciale": "string",
        "surface_terrain": "double",
        **_COORDINATE_COLUMNS,
    },
    "csv_files": {"file_name": "string", "header_text": "string"},
    "csv_records": {"record_id": "bigint", "file_name": "string", "raw_text": "string"},
    "line_feed": {
        "line_id": "bigint",
        "sent_at": "timestamp",
        "source_year": "int",
        **CORE_COLUMNS,
    },
    "line_corrections": {
        "correction_id": "bigint",
        "issued_at": "timestamp",
        "change_kind": "string",
        **LINE_COLUMNS,
    },
    "parcels": {
        "id_parcelle": "string",
        "code_commune": "string",
        "contenance": "int",
        **_COORDINATE_COLUMNS,
    },
    "parcel_links": {
        "link_id": "bigint",
        "ancien_id_parcelle": "string",
        "id_parcelle": "string",
        "date_effet": "date",
    },
    "communes": {
        "code_commune": "string",
        "nom_commune": "string",
        "code_departement": "string",
        "code_epci": "string",
        "population": "int",
        **_COORDINATE_COLUMNS,
    },
    "departements": {
        "code_departement": "string",
        "nom_departement": "string",
        "code_region": "string",
        "nom_region": "string",
    },
    "commune_mergers": {
        "ancien_code_commune": "string",
        "nouveau_code_commune": "string",
        "date_effet": "date",
    },
    "commune_borders": {"code_commune": "string", "code_voisine": "string"},
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a single file or a directory."""
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines ingested from all yearly files."""
    return read_table(spark, data_dir, "mutation_lines")


def create_local_table(
    spark: SparkSession, columns: Mapping[str, str], rows: Sequence[tuple]
) -> DataFrame:
    """Create a small DataFrame as a local relation, so using it starts no Python worker."""
    schema = DataType.fromDDL(to_ddl(columns))
    records = [dict(zip(columns, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_empty_table(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    """Create an empty DataFrame with the given columns."""
    return create_local_table(spark, columns, [])
