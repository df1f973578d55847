"""Read corpus tables from a data directory with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from arpent.schema import to_ddl

TABLE_SCHEMAS = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    "benchmark": {"item_id": "bigint", "text": "string"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "embeddings": {"vec_id": "bigint", "embedding": "array<double>"},
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `<data_dir>/<table_name>.parquet`, which may be a single file or a directory."""
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[table_name])).parquet(
        f"{data_dir}/{table_name}.parquet"
    )
