"""The store's truthiness rule: NULL, the empty string and the string '0' all mean absent.

Nothing is trimmed, so ' ' and '00' are present.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ABSENT_TEXT = ("", "0")


def is_present(c: Column | str) -> Column:
    """True when the value is not NULL, not '' and not '0' (never NULL itself)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.isNotNull() & ~c.isin(*ABSENT_TEXT), F.lit(False))


def blank_to_null(c: Column | str) -> Column:
    """The value when present, else NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(is_present(c), c)


def extract_remote_id(entry_id: Column | str) -> Column:
    """The directory's id for an entry: the text after the last '/' of its id; NULL without a '/'."""
    c = F.col(entry_id) if isinstance(entry_id, str) else entry_id
    return F.when(c.contains("/"), F.substring_index(c, "/", -1))
