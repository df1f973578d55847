"""Property market statistics on Spark, computed from recorded deed lines."""

from arpent.plans.transactions import priced_transactions, reportable_sales
from arpent.rules import Rules
from arpent.session import build_session

__all__ = ["Rules", "build_session", "reportable_sales"]
