"""Feed time text to UTC timestamps.

Rules, in order: all digits is epoch seconds (so '20120102' is seconds, not a date); then
``YYYY-MM-DD``, a 'T', 't' or one space, ``hh:mm:ss``, an optional fraction and an optional
zone ('Z', 'z' or ±hh:mm; none means UTC); then ``YYYY-MM-DD`` alone, meaning midnight UTC.
Impossible dates and times, and anything else, give NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_TIME = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[Tt ]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.([0-9]+))?([Zz]|[+-][0-9]{2}:[0-9]{2})?$"
DATE_ONLY = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})$"
CANONICAL = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
MAX_EPOCH_SECONDS = 253402300799  # 9999-12-31 23:59:59 UTC, the last representable second


def parse_feed_time(text: Column) -> Column:
    """The timestamp the text denotes, or NULL.  The text is taken as given (trim it first)."""
    date = F.regexp_extract(text, DATE_TIME, 1)
    clock = F.regexp_extract(text, DATE_TIME, 2)
    frac = F.rpad(F.substring(F.regexp_extract(text, DATE_TIME, 4), 1, 6), 6, "0")
    zone = F.upper(F.regexp_extract(text, DATE_TIME, 5))
    zone = F.when((zone == "") | (zone == "Z"), F.lit("+00:00")).otherwise(zone)
    canonical = F.concat(date, F.lit("T"), clock, F.lit("."), frac, zone)
    seconds = F.when(F.length(F.regexp_replace(text, "^0+", "")) <= 18, F.regexp_replace(text, "^0+(?=.)", "").try_cast("bigint"))
    epoch = F.when(seconds <= MAX_EPOCH_SECONDS, F.timestamp_seconds(seconds))
    return (
        F.when(text.rlike(r"^[0-9]+$"), epoch)
        .when(text.rlike(DATE_TIME), F.try_to_timestamp(canonical, F.lit(CANONICAL)))
        .when(
            text.rlike(DATE_ONLY),
            F.try_to_timestamp(F.concat(text, F.lit("T00:00:00.000000+00:00")), F.lit(CANONICAL)),
        )
    )
