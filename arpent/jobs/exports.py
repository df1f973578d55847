"""Export tables and documents derived from deed lines for downstream systems."""

from pyspark.sql import DataFrame

from arpent.operators.scratch import scratch_scope
from arpent.plans.deeds import transaction_summary
from arpent.plans.parcels import parcel_histories
from arpent.rules import DEFAULT_RULES, Rules

PARCEL_HISTORY_SCHEMA = """
    id_parcelle string,
    n_transactions bigint,
    history array<struct<
        source_year: int, id_mutation: string, sale_date: date, valeur_fonciere: double,
        n_lines: bigint
    >>
"""


def export_transactions(
    lines: DataFrame, output_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Write `transaction_summary` as a table partitioned by source year, and return the table."""
    path = f"{output_dir}/transactions"
    summary = transaction_summary(lines, rules)
    summary.write.parquet(path, mode="overwrite", partitionBy="source_year")
    return (
        lines.sparkSession.read.schema(summary.schema)
        .parquet(path)
        .select(*summary.columns)
    )


@scratch_scope()
def export_parcel_histories(
    lines: DataFrame, output_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Write one document per parcel as JSON Lines, then read back and return the documents."""
    path = f"{output_dir}/parcel_histories"
    parcel_histories(lines, rules).write.json(
        path, mode="overwrite", ignoreNullFields=False
    )
    return lines.sparkSession.read.json(
        path, schema=PARCEL_HISTORY_SCHEMA, mode="FAILFAST"
    )
