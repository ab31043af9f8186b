"""Text helpers for error messages and request URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A maximal run of at least 8 hex characters holding a digit: an identifier.
HEX_ID = r"(?<![0-9a-fA-F])(?=[0-9a-fA-F]*[0-9])[0-9a-fA-F]{8,}(?![0-9a-fA-F])"
# A maximal run of decimal digits.
DIGITS = r"[0-9]+"


def message_template(message: Column) -> Column:
    """Mask identifiers as ``<id>`` and then the remaining numbers as ``<n>``."""
    return F.regexp_replace(F.regexp_replace(message, HEX_ID, "<id>"), DIGITS, "<n>")


def url_path(url: Column) -> Column:
    """URL text up to, not including, its first ``?``."""
    return F.substring_index(url, "?", 1)
