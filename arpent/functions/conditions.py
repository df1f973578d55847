"""Label and count the conditions a row matches. Null conditions are treated as false."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_match(**conditions: Column) -> Column:
    """Return the name of the first true condition, or null if none match."""
    return F.coalesce(
        *[F.when(condition, name) for name, condition in conditions.items()]
    )


def all_matches(**conditions: Column) -> Column:
    """Return an array of the names of all true conditions, in argument order."""
    names = [F.when(condition, name) for name, condition in conditions.items()]
    return F.array_compact(F.array(*names))


def count_true(*conditions: Column) -> Column:
    """Count the true conditions for each row."""
    return sum(
        (F.when(condition, 1).otherwise(0) for condition in conditions), F.lit(0)
    )
