"""Strict RFC 4180 field parsing and formatting.

Spark's CSV reader silently repairs malformed quoting, and its writer applies its own trimming and
quoting rules. These expressions bypass both to support validation and byte-exact output.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from arpent.functions.numbers import finite_or_null

# Missing-value markers written by spreadsheets and statistics packages.
MISSING_VALUE_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_RECORD_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"
_NUMBER_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def is_well_quoted(record: Column) -> Column:
    """Check that every double quote opens a field, closes it or is escaped by doubling."""
    return ~record.contains('"') | record.rlike(_RECORD_PATTERN)


def split_fields(record: Column) -> Column:
    """Split a correctly quoted record into fields, preserving their quotes."""
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD_PATTERN})"), 1
    )
    return F.when(record.contains('"'), fields).otherwise(F.split(record, ","))


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def quote(text: Column) -> Column:
    """Quote and escape text only if it is empty or contains a comma, quote or line break."""
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when((text == "") | text.rlike(r'[,"\r\n]'), quoted).otherwise(text)


def missing_to_null(text: Column) -> Column:
    """Replace exact matches of `MISSING_VALUE_TOKENS` with null, leaving other text unchanged."""
    return F.when(~text.isin(*MISSING_VALUE_TOKENS), text)


def parse_number(text: Column) -> Column:
    """Parse ASCII decimal or scientific notation as a double; null if invalid or non-finite."""
    return F.when(text.rlike(_NUMBER_PATTERN), finite_or_null(text.try_cast("double")))
