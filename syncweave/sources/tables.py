"""Fixed schemas and readers for the source, store and landed tables.

Every table is read under its declared schema, so nothing is inferred: a column that a file
lacks comes back NULL, and a column of the wrong type fails the read instead of changing the
meaning of a query.  Times of the contact store are zone-less (``TIMESTAMP_NTZ``); feed
times carry a zone (``TIMESTAMP``, read in UTC).
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SCHEMAS: dict[str, str] = {
    "contacts": "contact_id BIGINT, contact_type STRING, first_name STRING, last_name STRING, "
    "organization_name STRING, job_title STRING, is_deleted BOOLEAN",
    "change_log": "log_id BIGINT, entity_table STRING, entity_id BIGINT, modified_id BIGINT, "
    "modified_date TIMESTAMP_NTZ, data STRING",
    "emails": "email_id BIGINT, contact_id BIGINT, email STRING, location_type_id INT, is_primary BOOLEAN",
    "phones": "phone_id BIGINT, contact_id BIGINT, phone STRING, phone_ext STRING, phone_type_id INT, "
    "location_type_id INT, is_primary BOOLEAN",
    "group_members": "group_id BIGINT, contact_id BIGINT",
    "sync_state": "contact_id BIGINT, remote_id STRING, last_synced TIMESTAMP_NTZ",
    "sync_queue": "queue_id BIGINT, contact_id BIGINT, remote_id STRING, first_name STRING, last_name STRING, "
    "organization STRING, job_title STRING, email STRING, email_location_id INT, email_is_primary BOOLEAN, "
    "phone STRING, phone_ext STRING, phone_type_id INT, phone_location_id INT, phone_is_primary BOOLEAN, "
    "is_deleted BOOLEAN",
    "sync_receipts": "run_id BIGINT, queue_id BIGINT, contact_id BIGINT, action STRING, ok BOOLEAN, "
    "remote_id STRING, error_xml STRING, done_at TIMESTAMP_NTZ",
    "queue_captures": "first_queue_id BIGINT, captured_at TIMESTAMP_NTZ",
    "feed_pages": "page_url STRING, fetched_at TIMESTAMP, xml STRING",
    "media_entries": "entry_id STRING, kind STRING, parent_id STRING, etag STRING, title STRING, content STRING, "
    "published TIMESTAMP, updated TIMESTAMP, authors ARRAY<STRUCT<name: STRING, email: STRING, uri: STRING>>, "
    "categories ARRAY<STRUCT<term: STRING, scheme: STRING, label: STRING>>, "
    "links ARRAY<STRUCT<rel: STRING, href: STRING, type: STRING, hreflang: STRING, title: STRING, length: BIGINT>>, "
    "keywords STRING, geo STRING, view_count BIGINT, rating_count BIGINT, rating_average DOUBLE, "
    "duration_seconds INT, privacy STRING, content_rating STRING, is_draft BOOLEAN, source_file STRING, "
    "ext ARRAY<STRUCT<name: STRING, value: STRING>>",
    "calendar_events": "event_id STRING, calendar_id STRING, title STRING, location STRING, start_at TIMESTAMP, "
    "end_at TIMESTAMP, all_day BOOLEAN, status STRING, visibility STRING, transparency STRING, "
    "recurrence STRING, rule_freq STRING, rule_interval INT, rule_count INT, rule_until TIMESTAMP, "
    "original_event_id STRING, original_start_at TIMESTAMP, reminder_minutes INT, "
    "who ARRAY<STRUCT<email: STRING, rel: STRING, status: STRING>>, updated TIMESTAMP",
    "sheet_cells": "edit_id BIGINT, sheet_id STRING, row_no INT, col_no INT, input_value STRING, "
    "numeric_value DOUBLE, display_value STRING, edited TIMESTAMP",
    "row_edits": "edit_id BIGINT, sheet_url STRING, row_id STRING, op STRING, fields ARRAY<STRUCT<name: STRING, value: STRING>>",
    "entry_changes": "change_id BIGINT, entry_id STRING, op STRING, if_match STRING, title STRING, content STRING",
    "account_changes": "change_id BIGINT, domain STRING, entity STRING, op STRING, name STRING, username STRING, "
    "given_name STRING, family_name STRING",
}

# Key columns per source table, used to find duplicate keys and orphans.
KEYS: dict[str, str] = {
    "contacts": "contact_id",
    "change_log": "log_id",
    "emails": "email_id",
    "phones": "phone_id",
    "sync_state": "contact_id",
}

SOURCE_TABLES = ("contacts", "change_log", "emails", "phones", "group_members", "sync_state")
CHILD_TABLES = ("emails", "phones", "group_members", "sync_state")


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def table_path(location: str, name: str) -> str:
    return os.path.join(location, f"{name}.parquet")


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one table under its declared schema; column order follows the schema."""
    schema = schema_of(name)
    df = spark.read.schema(schema).parquet(table_path(location, name))
    return df.select(*[F.col(f.name) for f in schema.fields])


@dataclass(frozen=True)
class Sources:
    """The six tables that change capture reads."""

    contacts: DataFrame
    change_log: DataFrame
    emails: DataFrame
    phones: DataFrame
    group_members: DataFrame
    sync_state: DataFrame


def read_sources(spark: SparkSession, location: str) -> Sources:
    """Scan the six source tables of one store location under their fixed schemas."""
    return Sources(*(read_table(spark, location, name) for name in SOURCE_TABLES))
