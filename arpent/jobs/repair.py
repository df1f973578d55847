"""Repair lines and store a table that passes strict validation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arpent.operators.scratch import materialize, scratch_scope
from arpent.plans.lines import is_undatable_sale, require_readable_months
from arpent.plans.repairs import REPAIRED_COLUMNS, repair_lines
from arpent.rules import DEFAULT_RULES, Rules
from arpent.schema import to_ddl


@scratch_scope()
def repair_and_store_lines(
    lines: DataFrame,
    communes: DataFrame,
    output_dir: str,
    rules: Rules = DEFAULT_RULES,
    strict: bool = False,
) -> DataFrame:
    """Repair and write the lines, quarantining sales whose month is still unparseable.

    Valid lines go to `repaired_lines`, partitioned by year. Both outputs are overwritten on each
    run. Returns their union with a `quarantined` flag.

    Raises:
        InvalidMonthError: If `strict` is set and such a sale remains. No output is written.
    """
    repaired = repair_lines(lines, communes, rules)
    invalid_lines = materialize(repaired.filter(is_undatable_sale(rules)))
    if strict:
        require_readable_months(invalid_lines, rules)
    table_path = f"{output_dir}/repaired_lines"
    quarantine_path = f"{output_dir}/quarantine/unrepaired_lines"
    valid_lines = repaired.filter(~is_undatable_sale(rules).eqNullSafe(True))
    valid_lines.write.parquet(table_path, mode="overwrite", partitionBy="source_year")
    invalid_lines.write.parquet(quarantine_path, mode="overwrite")

    def read_output(path: str) -> DataFrame:
        df = lines.sparkSession.read.schema(to_ddl(REPAIRED_COLUMNS)).parquet(path)
        return df.select(
            *REPAIRED_COLUMNS, F.lit(path == quarantine_path).alias("quarantined")
        )

    return read_output(table_path).union(read_output(quarantine_path))
