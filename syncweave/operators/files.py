"""Upload manifests and URL audits over the paths and links found in landed tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncweave.functions.urls import GENERIC_TLDS, url_parts, url_verdict

# MIME type by upper-cased file extension, as the document upload accepts them.
MIME_TYPES = {
    "TXT": "text/plain",
    "CSV": "text/csv",
    "TSV": "text/tab-separated-values",
    "TAB": "text/tab-separated-values",
    "HTML": "text/html",
    "HTM": "text/html",
    "DOC": "application/msword",
    "ODS": "application/vnd.oasis.opendocument.spreadsheet",
    "ODT": "application/vnd.oasis.opendocument.text",
    "RTF": "application/rtf",
    "SXW": "application/vnd.sun.xml.writer",
    "XLS": "application/vnd.ms-excel",
    "XLSX": "application/vnd.ms-excel",
    "PPT": "application/vnd.ms-powerpoint",
    "PPS": "application/vnd.ms-powerpoint",
}


def catalog_paths(paths: DataFrame, column: str = "path") -> DataFrame:
    """Title (the path), upper-cased last extension (the whole path without a '.') and MIME type."""
    p = F.col(column)
    ext = F.upper(F.substring_index(p, ".", -1))
    mime = F.create_map(*[x for k, v in MIME_TYPES.items() for x in (F.lit(k), F.lit(v))])
    return paths.select(
        p.alias("path"), p.alias("title"), ext.alias("extension"), F.try_element_at(mime, ext).alias("mime")
    )


def catalog_files(entries: DataFrame) -> DataFrame:
    """Upload manifest for the distinct source files named by landed entries."""
    paths = entries.select(F.col("source_file").alias("path")).filter(F.col("path").isNotNull()).distinct()
    return catalog_paths(paths)


def catalog_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Upload manifest for the files under a folder (names only; contents are not read)."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select(
        F.col("path")
    )
    return catalog_paths(files)


def audit_urls(entries: DataFrame, tlds: Iterable[str] = GENERIC_TLDS) -> DataFrame:
    """Parts and verdict of every distinct link URL in landed entries."""
    hrefs = (
        entries.select(F.explode("links").alias("l"))
        .select(F.col("l.href").alias("href"))
        .filter(F.col("href").isNotNull())
        .distinct()
    )
    parts = url_parts(F.col("href"))
    staged = hrefs.select("href", *[c.alias(n) for n, c in parts.items()])
    cols = {n: F.col(n) for n in parts}
    return staged.withColumn("verdict", url_verdict(cols, tlds))
