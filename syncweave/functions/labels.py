"""Directory labels for emails and phones, and the phone text with its extension.

Location codes of the contact store: 1 home, 2 work, 3 main, 4 other, 5 billing.
Phone type codes: 1 phone, 2 mobile, 3 fax, 4 pager, 5 voicemail.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from syncweave.functions.presence import is_present

# Email label by location code: 1 home, 2 work, anything else other.
EMAIL_LABELS = {1: "home", 2: "work"}
# Phone location codes that count as work.
PHONE_WORK_LOCATIONS = (2, 3, 5)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def email_label(location: Column | str) -> Column:
    loc = _col(location)
    return F.when(loc == 1, "home").when(loc == 2, "work").otherwise("other")


def phone_location_label(location: Column | str) -> Column:
    loc = _col(location)
    return F.when(loc == 1, "home").when(loc.isin(*PHONE_WORK_LOCATIONS), "work").otherwise("other")


def phone_label(phone_type: Column | str, location: Column | str) -> Column:
    """Type 1 keeps the location label; 2 mobile; 3 home_fax, work_fax or fax; 4 pager; else other."""
    t = _col(phone_type)
    where = phone_location_label(location)
    fax = F.when(where == "home", "home_fax").when(where == "work", "work_fax").otherwise("fax")
    return (
        F.when(t == 1, where)
        .when(t == 2, "mobile")
        .when(t == 3, fax)
        .when(t == 4, "pager")
        .otherwise("other")
    )


def phone_text(phone: Column | str, ext: Column | str) -> Column:
    """The number, then ' x' and the extension when present; NULL without a present number."""
    p, e = _col(phone), _col(ext)
    return F.when(is_present(p), F.when(is_present(e), F.concat(p, F.lit(" x"), e)).otherwise(p))
