"""Column expressions for parsing URLs. A null URL, or one without `://`, has empty components."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

_URL_PATTERN = "://([^/?#]*)([^?#]*)([^#]*)"


def url_host(url: Column) -> Column:
    """Extract the host between the first `://` and the next `/`, `?` or `#`, lowercasing A-Z."""
    return ascii_lower(_extract_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path, which follows the host up to `?` or `#`."""
    return _extract_url_part(url, 2)


def url_query(url: Column) -> Column:
    """Extract the query string, including the leading `?` and excluding the fragment."""
    return _extract_url_part(url, 3)


def reversed_labels(host: Column) -> Column:
    """Split a host into labels, top-level domain first, so that subdomains sort together."""
    return F.reverse(F.split(host, r"\."))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, group)
