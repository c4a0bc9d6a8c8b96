"""Map queue rows to directory entries: fields, labels, profile link, request method and URL,
and the Atom entry document that a create or update sends.

Everything is a column expression; rendering uses Spark's ``to_xml``, which escapes text
once (so '&' round-trips) and drops NULL fields, which is exactly "an element only when
present".
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncweave.functions.labels import email_label, phone_label, phone_text
from syncweave.functions.presence import blank_to_null, is_present

DEFAULT_FEED_BASE = "https://www.directory.example.com/m8/feeds/contacts"
DEFAULT_SCOPE = "example.org"
DEFAULT_PROFILE = "https://crm.example.org/contact/view?reset=1&cid={cid}"
DEFAULT_DATA_NS = "http://schemas.directory.example/g/2005"
ATOM_NS = "http://www.w3.org/2005/Atom"
CONTACT_NS = "http://schemas.directory.example/contact/2008"

DIRECTORY_FIELDS = (
    "given_name",
    "family_name",
    "organization_name",
    "job_title",
    "email",
    "email_label",
    "phone_text",
    "phone_label",
)


#: The query parameter by which the directory service takes the requester.
REQUESTER_PARAMETER = "xoauth_requestor_id"


def effective_scope(scope: str) -> str:
    """A scope that is an address (contains '@') addresses the default directory."""
    return "default" if "@" in scope else scope


def profile_link(contact_id: Column, template: str = DEFAULT_PROFILE) -> Column:
    head, _, tail = template.partition("{cid}")
    return F.concat(F.lit(head), contact_id.cast("string"), F.lit(tail))


def directory_fields(rows: DataFrame) -> list[Column]:
    """The entry fields of a queue row, as named columns."""
    has_email = is_present("email")
    has_phone = is_present("phone")
    return [
        blank_to_null("first_name").alias("given_name"),
        blank_to_null("last_name").alias("family_name"),
        blank_to_null("organization").alias("organization_name"),
        blank_to_null("job_title").alias("job_title"),
        blank_to_null("email").alias("email"),
        F.when(has_email, email_label("email_location_id")).alias("email_label"),
        phone_text("phone", "phone_ext").alias("phone_text"),
        F.when(has_phone, phone_label("phone_type_id", "phone_location_id")).alias("phone_label"),
    ]


def route(
    action: Column, remote_id: Column, base: str, scope: str, requester: str | None = None
) -> tuple[Column, Column]:
    """Method and URL: POST <base>/<scope>/full, PUT .../full/<id>, DELETE .../base/<id>, noop none.

    With ``requester``, the account on whose behalf the directory is changed, each URL names it.
    """
    root = f"{base.rstrip('/')}/{effective_scope(scope)}"
    method = (
        F.when(action == "create", "POST").when(action == "update", "PUT").when(action == "delete", "DELETE")
    )
    has_id = is_present(remote_id)
    url = (
        F.when(action == "create", F.lit(f"{root}/full"))
        .when((action == "update") & has_id, F.concat(F.lit(f"{root}/full/"), remote_id))
        .when((action == "delete") & has_id, F.concat(F.lit(f"{root}/base/"), remote_id))
    )
    if requester:
        url = F.concat(url, F.lit(f"?{REQUESTER_PARAMETER}={quote(requester, safe='')}"))
    return method, url


def build_entries(
    actions: DataFrame,
    base: str = DEFAULT_FEED_BASE,
    scope: str = DEFAULT_SCOPE,
    profile_template: str = DEFAULT_PROFILE,
    requester: str | None = None,
) -> DataFrame:
    """Directory fields, profile link, method and URL for queue rows that carry an ``action``."""
    method, url = route(F.col("action"), F.col("remote_id"), base, scope, requester)
    return actions.select(
        "queue_id",
        "contact_id",
        "action",
        *directory_fields(actions),
        profile_link(F.col("contact_id"), profile_template).alias("profile_url"),
        method.alias("method"),
        url.alias("url"),
    )


def _rel(ns: str, label: Column) -> Column:
    return F.concat(F.lit(ns + "#"), label)


def entry_struct(rows: DataFrame, data_ns: str = DEFAULT_DATA_NS) -> Column:
    """The entry as a struct that ``to_xml`` renders: attributes are ``_``-prefixed, text is ``_VALUE``.

    Element order: category, profile link, name, organization, email, phone.
    """
    given, family = F.col("given_name"), F.col("family_name")
    org, title = F.col("organization_name"), F.col("job_title")
    name = F.when(
        given.isNotNull() | family.isNotNull(),
        F.struct(given.alias("gd:givenName"), family.alias("gd:familyName")),
    )
    organization = F.when(
        org.isNotNull() | title.isNotNull(),
        F.struct(
            F.lit(f"{data_ns}#work").alias("_rel"),
            org.alias("gd:orgName"),
            title.alias("gd:orgTitle"),
        ),
    )
    email = F.when(
        F.col("email").isNotNull(),
        F.struct(
            _rel(data_ns, F.col("email_label")).alias("_rel"),
            F.col("email").alias("_address"),
            F.when(F.col("email_is_primary"), F.lit("true")).alias("_primary"),
        ),
    )
    phone = F.when(
        F.col("phone_text").isNotNull(),
        F.struct(
            _rel(data_ns, F.col("phone_label")).alias("_rel"),
            F.when(F.col("phone_is_primary"), F.lit("true")).alias("_primary"),
            F.col("phone_text").alias("_VALUE"),
        ),
    )
    return F.struct(
        F.lit(ATOM_NS).alias("_xmlns"),
        F.lit(data_ns).alias("_xmlns:gd"),
        F.lit(CONTACT_NS).alias("_xmlns:gContact"),
        F.when(F.col("action") == "update", F.lit("*")).alias("_gd:etag"),
        F.struct(
            F.lit(f"{data_ns}#kind").alias("_scheme"),
            F.lit(f"{CONTACT_NS}#contact").alias("_term"),
        ).alias("category"),
        F.struct(F.lit("profile").alias("_rel"), F.col("profile_url").alias("_href")).alias("gContact:website"),
        name.alias("gd:name"),
        organization.alias("gd:organization"),
        email.alias("gd:email"),
        phone.alias("gd:phoneNumber"),
    )


def render_entries(
    actions: DataFrame,
    base: str = DEFAULT_FEED_BASE,
    scope: str = DEFAULT_SCOPE,
    profile_template: str = DEFAULT_PROFILE,
    data_ns: str = DEFAULT_DATA_NS,
) -> DataFrame:
    """The Atom entry document for each create or update row."""
    upserts = actions.filter(F.col("action").isin("create", "update"))
    fields = upserts.select(
        "queue_id",
        "contact_id",
        "action",
        *directory_fields(upserts),
        profile_link(F.col("contact_id"), profile_template).alias("profile_url"),
        "email_is_primary",
        "phone_is_primary",
    )
    xml = F.to_xml(entry_struct(fields, data_ns), {"rowTag": "entry", "validateName": "false", "indent": ""})
    return fields.select("queue_id", "contact_id", "action", xml.alias("entry_xml"))
