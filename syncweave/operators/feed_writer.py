"""Write landed entries out as Atom feed documents, one document per page, linked by ``next``.

Entries are numbered in id order without a single-partition window (``global_rank``); each
document gathers at most ``page_size`` rendered entries, so no task ever holds more than a
page.  Documents land one per folder (``doc_seq=N``) and read back through the same feed
reader as landed pages.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from syncweave.functions.times import parse_feed_time
from syncweave.operators.feed_tables import entry_rows
from syncweave.operators.media import global_rank
from syncweave.sources.feeds import ATOM, OPENSEARCH, child_text, good_pages, trimmed

TIME_TEXT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"
DEFAULT_BASE = "https://export.example.org"


def page_url(base: str, kind: str, doc_seq: Column, page_size: int) -> Column:
    start = (doc_seq - 1) * page_size + 1
    return F.concat(
        F.lit(f"{base}/feeds/{kind}/full?start-index="), start.cast("string"), F.lit(f"&max-results={page_size}")
    )


def _escape(c: Column) -> Column:
    return F.replace(F.replace(F.replace(c, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;")), F.lit('"'), F.lit("&quot;"))


def render_documents(
    entries: DataFrame, kind: str, page_size: int = 25, base: str = DEFAULT_BASE, entry_kind: str | None = None
) -> DataFrame:
    """(doc_seq, page_url, xml) for the entries of one kind, ordered by id, ``page_size`` per document."""
    rows = entries.filter(F.col("kind") == (entry_kind or kind)).select("entry_id", "title", "published", "updated")
    ranked = global_rank(rows, [F.col("entry_id").asc()], "rank")
    placed = ranked.select(
        ((F.col("rank") - 1) / page_size).cast("bigint").alias("doc_seq"),
        ((F.col("rank") - 1) % page_size + 1).cast("int").alias("position"),
        F.to_xml(
            F.struct(
                F.col("entry_id").alias("id"),
                F.col("title").alias("title"),
                F.date_format("published", TIME_TEXT).alias("published"),
                F.date_format("updated", TIME_TEXT).alias("updated"),
            ),
            {"rowTag": "entry", "indent": ""},
        ).alias("entry_xml"),
    ).withColumn("doc_seq", F.col("doc_seq") + 1)
    n_docs = placed.agg(F.max("doc_seq")).first()[0] or 0
    docs = placed.groupBy("doc_seq").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("position", "entry_xml"))), lambda x: x["entry_xml"]), "").alias("body"),
        F.count(F.lit(1)).alias("n"),
    )
    url = page_url(base, kind, F.col("doc_seq"), page_size)
    next_url = page_url(base, kind, F.col("doc_seq") + 1, page_size)
    link_next = F.when(
        F.col("doc_seq") < n_docs,
        F.concat(F.lit('<link rel="next" type="application/atom+xml" href="'), _escape(next_url), F.lit('"/>')),
    ).otherwise(F.lit(""))
    total = rows.count()
    header = F.concat(
        F.lit('<?xml version="1.0" encoding="UTF-8"?>'),
        F.lit(f'<feed xmlns="{ATOM}" xmlns:openSearch="{OPENSEARCH}">'),
        F.lit("<id>"),
        _escape(F.lit(f"{base}/feeds/{kind}/full")),
        F.lit("</id>"),
        F.concat(F.lit('<link rel="self" type="application/atom+xml" href="'), _escape(url), F.lit('"/>')),
        link_next,
        F.lit(f"<openSearch:totalResults>{total}</openSearch:totalResults>"),
        F.lit("<openSearch:startIndex>"),
        ((F.col("doc_seq") - 1) * page_size + 1).cast("string"),
        F.lit(f"</openSearch:startIndex><openSearch:itemsPerPage>{page_size}</openSearch:itemsPerPage>"),
    )
    return docs.select("doc_seq", url.alias("page_url"), F.concat(header, F.col("body"), F.lit("</feed>")).alias("xml"))


def write_feed(entries: DataFrame, folder: str, kind: str, page_size: int = 25, base: str = DEFAULT_BASE) -> None:
    """Write one feed document per page under ``folder/doc_seq=N``."""
    render_documents(entries, kind, page_size, base).select("doc_seq", "xml").write.partitionBy("doc_seq").text(folder)


def read_written(spark: SparkSession, folder: str, kind: str, page_size: int = 25, base: str = DEFAULT_BASE) -> DataFrame:
    """The written documents as landed pages: (page_url, fetched_at, xml)."""
    docs = spark.read.text(folder, wholetext=True)
    return docs.select(
        page_url(base, kind, F.col("doc_seq").cast("bigint"), page_size).alias("page_url"),
        F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp").alias("fetched_at"),
        F.col("value").alias("xml"),
        F.col("doc_seq").cast("int").alias("doc_seq"),
    )


def written_entries(pages: DataFrame) -> DataFrame:
    """Entries of written documents, with published and updated read back."""
    rows = entry_rows(good_pages(pages))
    published = parse_feed_time(trimmed(child_text(F.col("elements"), ATOM, "published")))
    return rows.select(
        "doc_seq",
        F.col("position").cast("int").alias("position"),
        "entry_id",
        "title",
        published.alias("published"),
        "updated",
    )
