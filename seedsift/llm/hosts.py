"""Parse URLs and join pages with per-host metadata."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seedsift.operators.skew import join_skewed_groups
from seedsift.runtime import fits_broadcast

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_ENTRY_BYTES = 64


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def extract_host(url: Column) -> Column:
    """Return the lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``.

    Returns an empty string if the URL is null or does not match.
    """
    return lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 1))


def extract_path(url: Column) -> Column:
    """Return the URL path, from the end of the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 2)


def join_hosts(pages_df: DataFrame, hosts_df: DataFrame, salt_col: str) -> DataFrame:
    """Left-join pages to a materialized table with one row per ``host`` and a ``pages`` count.

    The host table is broadcast if it is small enough. Otherwise a skew join splits large hosts
    across tasks.
    """
    entry_bytes = F.octet_length(F.to_json(F.struct("*"))) + _ENTRY_BYTES
    if fits_broadcast(
        hosts_df.sparkSession, hosts_df.agg(F.sum(entry_bytes)).first()[0] or 0
    ):
        return pages_df.join(F.broadcast(hosts_df), "host", "left")
    return join_skewed_groups(pages_df, hosts_df, "host", "pages", salt_col, "left")
