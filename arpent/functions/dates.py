"""Parse deed dates and format period labels."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_MONTH_FIELD_PATTERN = r"\A[^-]*+-([0-9]{1,9})(?:-|\z)"
_MONTH_MAP_SQL = "map({})".format(", ".join(f"'-{n:02d}-', {n}" for n in range(1, 13)))
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_SECONDS_PER_DAY = 86_400


def sale_month(text: Column) -> Column:
    """Parse the second dash-separated field as an integer; null unless it is one to nine digits.

    The rest of the date is not validated, and the result may be outside 1-12.
    """
    # A map lookup of the twelve zero-padded months avoids the regex for nearly all rows.
    mapped_month = F.try_element_at(
        F.expr(_MONTH_MAP_SQL), F.substring(text, F.instr(text, "-"), 4)
    )
    return F.coalesce(
        mapped_month, F.regexp_extract(text, _MONTH_FIELD_PATTERN, 1).try_cast("int")
    )


def sale_date(text: Column) -> Column:
    """Parse a strict YYYY-MM-DD date, returning null if it is invalid."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def period_index() -> Column:
    """Convert source_year and sale_month to a month index for arithmetic across years."""
    return F.col("source_year").cast("bigint") * 12 + F.col("sale_month") - 1


def period_indexes(years: Sequence[int]) -> Column:
    """Return an array with the period index of every month in `years`."""
    months = [F.sequence(F.lit(12 * year), F.lit(12 * year + 11)) for year in years]
    return F.concat(*months).cast("array<bigint>")


def month_label(index: Column) -> Column:
    """Format a period index as YYYY-MM."""
    month = (F.pmod(index, 12) + 1).cast("string")
    return F.concat_ws("-", F.floor(index / 12), F.lpad(month, 2, "0"))


def quarter_label(index: Column) -> Column:
    """Format a period index as a quarter label, such as 2020-Q1."""
    return F.concat_ws("-Q", F.floor(index / 12), F.floor(F.pmod(index, 12) / 3) + 1)


def quarter_of(date: Column) -> Column:
    """Format a date as a calendar quarter label, such as 2020-Q1."""
    return F.concat_ws("-Q", F.year(date), F.quarter(date))


def period_label() -> Column:
    """Format source_year and sale_month (1-12) as the YYYY-MM column annee_mois."""
    return month_label(period_index()).alias("annee_mois")
