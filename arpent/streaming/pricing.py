"""Streaming jobs that price transactions whose lines arrive across batches and out of order.

Transaction state never expires. It holds the same fixed-size aggregate that the batch jobs compute,
so a late line can add area, replace the first line or make the transaction mixed at any time, and
the cost of a micro-batch depends only on the transactions that it updates.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arpent.functions.conditions import first_match
from arpent.functions.dates import month_label, period_index
from arpent.jobs.corrections import ReportStore
from arpent.operators.order_statistics import median, summarise
from arpent.operators.scratch import materialize
from arpent.operators.skew import lookup_join
from arpent.plans.calendar import explode_combinations
from arpent.plans.lines import (
    has_reported_type,
    in_reported_period,
    is_reportable,
    sale_lines,
)
from arpent.plans.report import assemble_report
from arpent.plans.transactions import (
    PRICED_COLUMNS,
    flag_mixed,
    has_unlisted_type,
    aggregate_lines,
    with_unit_price,
)
from arpent.rules import DEFAULT_RULES, Rules
from arpent.schema import PERIOD_KEY, TRANSACTION_KEY
from arpent.sources.keyed_table import KeyedTable
from arpent.streaming.job import UpdatingJob, deduplicate_lines

_TRANSACTION_TYPE_KEY = [*TRANSACTION_KEY, "code_type_local"]


def _priced_columns(*names: str) -> dict[str, str]:
    return {name: PRICED_COLUMNS[name] for name in names}


class LineAggregationJob(UpdatingJob):
    """A job that maintains running aggregates of the feed's sale lines.

    A streaming query supports only one aggregation in update mode. To compute several groupings
    (scopes), each line is expanded to one row per scope, with that scope's grouping key.
    """

    def scopes(self) -> dict[str, Column]:
        """Return each scope's grouping key, which is null for lines excluded from the scope."""
        has_id = F.col("id_mutation").isNotNull()
        return {
            "transaction": F.when(has_id, F.struct(*TRANSACTION_KEY)),
            "unlisted_type": F.when(
                has_id & has_unlisted_type(), F.struct(*_TRANSACTION_TYPE_KEY)
            ),
        }

    def aggregate(self, stream: DataFrame) -> DataFrame:
        """Aggregate the deduplicated sale lines by `scope` and `key`."""
        sales = deduplicate_lines(sale_lines(stream, self.rules))
        scopes = self.scopes()
        stack_args = [
            arg for name, key in scopes.items() for arg in (F.lit(name), F.to_json(key))
        ]
        keyed = sales.select(
            "*", F.stack(F.lit(len(scopes)), *stack_args).alias("scope", "key")
        )
        return aggregate_lines(
            keyed.filter(F.col("key").isNotNull()),
            ["scope", "key"],
            [column for column in PRICED_COLUMNS if column in sales.columns],
            **self.further_aggregates(),
        )

    def further_aggregates(self) -> dict[str, Column]:
        """Return extra aggregate expressions to compute alongside those of `aggregate_lines`."""
        return {}

    def changed_transactions(self, aggregates: DataFrame, batch_id: int) -> DataFrame:
        """Return transactions in a batch's materialized aggregates; prix_m2 is null if unpriced."""
        columns = {**_priced_columns(*_TRANSACTION_TYPE_KEY), "n_lines": "bigint"}
        path = f"{self.folder}/unlisted_types"
        unlisted_types = KeyedTable(self.spark, path, columns, _TRANSACTION_TYPE_KEY)
        unlisted_types.upsert(
            aggregates.filter(F.col("scope") == "unlisted_type"), batch_id
        )
        transactions = aggregates.filter(F.col("scope") == "transaction")
        return with_unit_price(
            flag_mixed(transactions, unlisted_types.read(), self.rules)
        )


class PricedTransactions(LineAggregationJob):
    """Maintains a table of the feed's priced transactions."""

    @cached_property
    def priced(self) -> KeyedTable:
        """The table of priced transactions."""
        return KeyedTable(
            self.spark, f"{self.folder}/priced", PRICED_COLUMNS, TRANSACTION_KEY
        )

    def apply(self, updates: DataFrame, batch_id: int) -> None:
        """Upsert the changed transactions, and delete those that are no longer priced."""
        transactions = self.changed_transactions(updates, batch_id)
        self.priced.upsert(transactions, batch_id, keep=F.col("prix_m2").isNotNull())

    def read(self) -> DataFrame:
        """Return the currently priced transactions."""
        return self.priced.read()


class RunningReport(LineAggregationJob):
    """Incrementally maintains the market report for `rules.years`.

    Exact medians cannot be updated in place, so the months affected by a batch are recomputed from
    the stored transactions and line counts per location and type; no line is read twice. Both
    tables are partitioned by month, so a batch neither reads nor rewrites the other months.
    """

    _PLACE = [
        *PERIOD_KEY,
        "code_departement",
        "code_commune",
        "code_section",
        "code_type_local",
        "type_local",
    ]

    def __init__(self, spark: SparkSession, folder: str, rules: Rules):
        super().__init__(spark, folder, rules)
        count_columns = {"n_lines": "bigint", "n_with_price": "bigint"}
        columns = {"key": "string", **_priced_columns(*self._PLACE), **count_columns}
        self.counts = self._by_month("line_counts", columns, ["key"])
        columns = _priced_columns(*self._PLACE, "id_mutation", "prix_m2")
        self.sales = self._by_month("sales", columns, TRANSACTION_KEY)
        self.report = ReportStore(spark, folder, rules)

    def scopes(self) -> dict[str, Column]:
        """Return the pricing scopes plus a scope for line counts per location."""
        location_key = F.when(is_reportable(self.rules), F.struct(*self._PLACE))
        return {**super().scopes(), "place": location_key}

    def further_aggregates(self) -> dict[str, Column]:
        """Return the count of priced lines and a bitmask of all the lines' sale months."""
        month_bit = F.when(
            in_reported_period(self.rules), F.expr("shiftleft(1, sale_month)")
        )
        return {
            "n_with_price": F.count("valeur_fonciere"),
            "months": F.bit_or(month_bit),
        }

    def aggregate(self, stream: DataFrame) -> DataFrame:
        """Aggregate lines from the reported years only."""
        return super().aggregate(
            stream.filter(F.col("source_year").isin(*self.rules.years))
        )

    def apply(self, updates: DataFrame, batch_id: int) -> None:
        """Upsert the updated aggregates, then rebuild each month they are or may have been in."""
        transactions = self.changed_transactions(updates, batch_id)
        is_reportable_sale = is_reportable(self.rules) & F.col("prix_m2").isNotNull()
        # Upsert a sale into its first line's month, and delete it from its lines' other months.
        transactions = transactions.withColumn(
            "own_month", F.when(is_reportable_sale, F.col("sale_month"))
        )
        in_own_month = F.col("sale_month") == F.col("own_month")
        self.sales.upsert(
            _explode_sale_months(transactions), batch_id, keep=in_own_month
        )
        self.counts.upsert(updates.filter(F.col("scope") == "place"), batch_id)
        if batch_id == 0:
            self.report.replace_periods(self._assemble(), self.rules.periods)
            return
        affected_periods = _explode_sale_months(updates).select(
            period_index(), month_label(period_index())
        )
        if months := dict(affected_periods.distinct().collect()):
            self.report.replace_periods(self._assemble(months), list(months.values()))

    def read(self) -> DataFrame:
        """Return the stored report, or empty national rows per month before the first batch."""
        return self.report.read() if self.counts.exists() else self._assemble()

    def _by_month(
        self, table_name: str, columns: dict[str, str], keys: list[str]
    ) -> KeyedTable:
        path = f"{self.folder}/{table_name}"
        return KeyedTable(self.spark, path, columns, keys, partition=period_index())

    def _assemble(self, months: dict[int, str] | None = None) -> DataFrame:
        """Build the report for `months` (period index to label), or for all months by default."""
        sales = materialize(self.sales.read(partitions=months).drop("id_mutation"))
        periods = list(months.values()) if months else None
        return assemble_report(
            self.counts.read(partitions=months), sales, self.rules, periods
        )


def _explode_sale_months(aggregates: DataFrame) -> DataFrame:
    """Explode each aggregate into one row per `sale_month` set in its `months` bitmask."""
    exploded = explode_combinations(aggregates, sale_month=range(1, 13))
    return exploded.filter(F.getbit("months", "sale_month") == 1)


class PriceAlerts(LineAggregationJob):
    """Maintains a table of the transactions priced over twice or under half their benchmark."""

    FACTOR = 2
    MIN_SALES = 5
    _PEERS = ["code_departement", "code_type_local"]

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        past_sales: DataFrame,
        rules: Rules = DEFAULT_RULES,
    ):
        """Compute benchmark medians from `past_sales`, an output of `reportable_sales`."""
        super().__init__(spark, folder, rules)
        medians = summarise(
            past_sales,
            self._PEERS,
            n_priced=F.count("*"),
            benchmark_prix_m2=median("prix_m2"),
        )
        is_usable = (F.col("n_priced") >= self.MIN_SALES) & (
            F.col("benchmark_prix_m2") > 0
        )
        self.benchmarks = materialize(medians.filter(is_usable).drop("n_priced"))
        columns = {
            **_priced_columns(*TRANSACTION_KEY, *self._PEERS, "prix_m2"),
            "benchmark_prix_m2": "double",
            "side": "string",
        }
        self.alerts = KeyedTable(spark, f"{folder}/alerts", columns, TRANSACTION_KEY)

    def apply(self, updates: DataFrame, batch_id: int) -> None:
        """Upsert alerts for the changed transactions, and delete resolved alerts."""
        price = F.when(has_reported_type(self.rules), F.col("prix_m2"))
        benchmark = F.col("benchmark_prix_m2")
        side = first_match(
            high=price > benchmark * self.FACTOR, low=price < benchmark / self.FACTOR
        )
        is_open = F.col("side").isNotNull()
        transactions = self.changed_transactions(updates, batch_id)
        previous_alerts = self.alerts.read(before=batch_id).select(*TRANSACTION_KEY)
        alert_updates = (
            lookup_join(transactions, self.benchmarks, self._PEERS, "left")
            .withColumn("side", side)
            .join(
                previous_alerts.withColumn("was_open", F.lit(True)),
                TRANSACTION_KEY,
                "left",
            )
            .filter(is_open | F.col("was_open"))
        )
        self.alerts.upsert(alert_updates, batch_id, keep=is_open)

    def read(self) -> DataFrame:
        """Return the open alerts."""
        return self.alerts.read()
