"""URL parts and the verdict of the HTTP URI and host-name rules, as column expressions.

Rules, first match wins: the scheme must be http or https; a given port must lie in 1 to
65535; a host of four decimals 0-255 or a bracketed IPv6 literal is an address; a host with
non-ASCII characters or an 'xn--' label is left unchecked; a DNS name has 4 to 254
characters, two or more labels of 1 to 63 letters, digits or dashes (no dash first, last, or
in places 3 and 4) and a known top-level domain; a local name is dot-separated labels of
letters, digits and inner dashes.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Generic and infrastructure top-level domains.
GENERIC_TLDS = (
    "aero", "arpa", "asia", "biz", "cat", "com", "coop", "edu", "gov", "info", "int", "jobs",
    "mil", "mobi", "museum", "name", "net", "org", "pro", "tel", "travel",
)

URI = r"^(([^:/?#]+):)?(//([^/?#]*))?([^?#]*)(\?([^#]*))?(#(.*))?$"
IPV4 = r"^((25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.){3}(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])$"
IPV6_LITERAL = (
    r"^\[(?:(?:[0-9a-f]{1,4}:){7}[0-9a-f]{1,4}|(?=(?:[0-9a-f]{0,4}:){2,7}[0-9a-f]{0,4}\])"
    r"(?:[0-9a-f]{1,4}(?::[0-9a-f]{1,4})*)?::(?:[0-9a-f]{1,4}(?::[0-9a-f]{1,4})*)?"
    r"|(?:[0-9a-f]{1,4}:){6}DOTTED|(?:[0-9a-f]{1,4}(?::[0-9a-f]{1,4}){0,4})?::(?:[0-9a-f]{1,4}:){0,4}DOTTED)\]$"
).replace("DOTTED", IPV4[1:-1])
DNS_LABEL = r"^[a-z0-9]([a-z0-9-]{0,61}[a-z0-9])?$"
LOCAL_NAME = r"^[a-z0-9]([a-z0-9-]{0,61}[a-z0-9])?(\.[a-z0-9]([a-z0-9-]{0,61}[a-z0-9])?)*$"


def country_domains(spark: SparkSession) -> list[str]:
    """Country-code top-level domains: the ISO 3166 codes the JVM knows, and four outside that list."""
    return sorted({c.lower() for c in spark._jvm.java.util.Locale.getISOCountries()} | {"ac", "eu", "su", "uk"})


def _nonempty(c: Column) -> Column:
    return F.when(c != "", c)


def url_parts(href: Column) -> dict[str, Column]:
    """scheme, host (lower-cased), port text, path and query; NULL when absent."""
    scheme = _nonempty(F.regexp_extract(href, URI, 2))
    has_authority = F.regexp_extract(href, URI, 3) != ""
    authority = F.regexp_extract(href, URI, 4)
    host_raw = F.regexp_extract(authority, r"^(?:.*@)?(\[[^\]]*\]|[^:]*)", 1)
    host = F.when(has_authority, F.lower(host_raw))
    port = _nonempty(F.regexp_extract(authority, r"^(?:.*@)?(?:\[[^\]]*\]|[^:]*):([0-9]+)$", 1))
    path = _nonempty(F.regexp_extract(href, URI, 5))
    query = F.when(F.regexp_extract(href, URI, 6) != "", F.regexp_extract(href, URI, 7))
    return {"scheme": scheme, "host": host, "port": port, "path": path, "query": query}


def url_verdict(parts: dict[str, Column], tlds: Iterable[str] = GENERIC_TLDS) -> Column:
    scheme, host, port = parts["scheme"], parts["host"], parts["port"]
    tld_list = F.array(*[F.lit(t.lower()) for t in tlds]).cast("array<string>")
    h = F.coalesce(host, F.lit(""))
    labels = F.split(h, r"\.", -1)
    last = F.element_at(labels, -1)
    known_tld = F.array_contains(tld_list, last) 
    dns_ok = (
        F.length(h).between(4, 254)
        & (F.size(labels) >= 2)
        & F.forall(labels, lambda lb: lb.rlike(DNS_LABEL) & (F.substring(lb, 3, 2) != "--"))
        & known_tld
    )
    digits = F.regexp_replace(port, "^0+", "")
    port_bad = port.isNotNull() & ~((F.length(digits) <= 5) & F.coalesce(digits.try_cast("int").between(1, 65535), F.lit(False)))
    return (
        F.when(~F.coalesce(F.lower(scheme).isin("http", "https"), F.lit(False)), "bad_scheme")
        .when(port_bad, "bad_port")
        .when(h.rlike(IPV4) | h.rlike(IPV6_LITERAL), "ip")
        .when(h.rlike(r"[^\x00-\x7F]") | F.exists(labels, lambda lb: lb.startswith("xn--")), "unchecked")
        .when(dns_ok, "dns")
        .when(h.rlike(LOCAL_NAME), "local")
        .otherwise("bad_host")
    )
