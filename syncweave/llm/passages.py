"""Remove passages that repeat across documents, found by content-defined chunking.

A gear hash rolls over the words: it shifts left by one bit and adds the next word's number.
A chunk ends where the hash's low bits are zero, which depends on the last few words alone,
so an insertion moves no boundary but those beside it.  Neighbouring chunks that together have
enough words for a passage are compared by one digest, so only a whole sequence counts as repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncweave.llm.columns import free_name
from syncweave.llm.shingles import mix, words_of
from syncweave.session import land

#: Low bits of the gear hash that are zero at a chunk's end: four words a chunk on average.
BITS = 2
#: Words in a row, in whole chunks, from which a passage counts; the rest of a passage may lie in the chunks at its edges.
LEAST_WORDS = 20
_BASE = 0x9E3779B97F4A7C15


def chunks(words: np.ndarray, bits: int = BITS) -> tuple[np.ndarray, np.ndarray]:
    """First word and digest of each chunk of a text, given its words' hashes."""
    if not len(words):
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    gear = np.zeros(len(words), dtype=np.uint64)
    for shift in range(bits):
        gear[shift:] += words[: len(words) - shift] << np.uint64(shift)
    ends = np.flatnonzero((gear & np.uint64((1 << bits) - 1)) == 0) + 1
    starts = np.concatenate([[0], ends[ends < len(words)]]).astype(np.int64)
    sizes = np.diff(starts, append=len(words))
    place = (np.arange(len(words)) - np.repeat(starts, sizes)).astype(np.uint64)
    digest = np.add.reduceat(mix(words + place * np.uint64(_BASE)), starts)
    return starts, mix(digest + sizes.astype(np.uint64)).view(np.int64)


def sequences(starts: np.ndarray, digests: np.ndarray, n_words: int, least: int = LEAST_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First chunk, end chunk and digest of the shortest runs of chunks with ``least`` words from each chunk on, and up to each.

    Together they cover every longer run, to its first and last chunk.
    """
    bounds, n = np.append(starts, n_words), len(starts)
    ends = np.searchsorted(bounds, starts + least)
    begins = np.searchsorted(bounds, bounds[1:] - least, side="right") - 1
    first = np.concatenate([np.flatnonzero(ends <= n), begins[begins >= 0]])
    end = np.concatenate([ends[ends <= n], np.flatnonzero(begins >= 0) + 1])
    first, end = np.divmod(np.unique(first * (n + 1) + end), n + 1)
    power = np.cumprod(np.append(np.uint64(1), np.full(n, _BASE, dtype=np.uint64)))
    back = np.cumprod(np.append(np.uint64(1), np.full(n, pow(_BASE, -1, 1 << 64), dtype=np.uint64)))
    total = np.append(np.uint64(0), np.cumsum(digests.view(np.uint64) * power[:n]))
    return first, end, mix((total[end] - total[first]) * back[first] + (end - first).astype(np.uint64)).view(np.int64)


def repeated_spans(starts: np.ndarray, n_words: int, repeated: np.ndarray, least: int = LEAST_WORDS) -> list[tuple[int, int]]:
    """Word ranges of unbroken runs of repeated chunks with at least ``least`` words."""
    marks = np.zeros(len(starts) + 2, dtype=np.int8)
    marks[1 + repeated] = 1
    edges = np.flatnonzero(np.diff(marks))
    bounds = np.append(starts, n_words)
    return [(int(bounds[a]), int(bounds[b])) for a, b in zip(edges[::2], edges[1::2]) if bounds[b] - bounds[a] >= least]


def repeats(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """(doc_id, digest): sequences of chunks of each document that a document with a smaller doc_id holds too."""

    def digests_of(text: str | None) -> np.ndarray:
        words = words_of(text)[0]
        return np.unique(sequences(*chunks(words), len(words), least)[2])

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.iloc[first : first + 500]
                found = [digests_of(t) for t in part["text"]]
                ids = np.repeat(part["doc_id"].to_numpy(), [len(d) for d in found])
                yield pd.DataFrame({"doc_id": ids, "digest": np.concatenate(found)})

    named = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    held = land(named.mapInPandas(cut, "doc_id BIGINT, digest BIGINT"), "chunks")
    firsts = held.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first != last")
    # Stored before the join, so that the chunks are not on disk as shuffled for both.
    shared = land(firsts.select("digest", "first"), "shared-chunks")
    return held.join(shared, "digest").where("doc_id != first").select("doc_id", "digest")


def remove_repeated_passages(docs: DataFrame, least: int = LEAST_WORDS, removed: str = "removed") -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and their character ranges in the old text.

    The document with the smallest doc_id keeps a passage.  A passage is a run of at least
    ``least`` words in whole chunks that an earlier document holds in the same order.  Rows with NULL or empty text, a
    NULL doc_id, or nothing repeated come back unchanged with an empty list in the column
    ``removed`` names; that name must be free in ``docs``.
    """
    marks = land(repeats(docs, least).groupBy("doc_id").agg(F.collect_set("digest").alias("seen")), "repeats")
    own_id, own_seen, out = [free_name(docs, name, removed) for name in ("own_id", "seen", "cut")]
    own = marks.select(F.col("doc_id").alias(own_id), F.col("seen").alias(own_seen))
    joined = docs.join(own, docs["doc_id"] == own[own_id], "left")

    @F.pandas_udf("text STRING, removed ARRAY<STRUCT<start: BIGINT, end: BIGINT>>")
    def cut(texts: pd.Series, marked: pd.Series) -> pd.DataFrame:
        both = [
            (text, []) if seen is None or not isinstance(text, str) else cut_text(text, np.asarray(seen), least)
            for text, seen in zip(texts, marked)
        ]
        return pd.DataFrame(both, columns=["text", "removed"])

    done = joined.withColumn(out, cut("text", own_seen))
    return done.withColumns({"text": F.col(out)["text"], removed: F.col(out)["removed"]}).drop(own_id, own_seen, out)


def cut_text(text: str, seen: np.ndarray, least: int) -> tuple[str, list[dict[str, int]]]:
    """The text without the sequences of chunks in ``seen``, and the ranges that went."""
    words, begins, _ = words_of(text)
    starts, digests = chunks(words)
    first, end, digest = sequences(starts, digests, len(words), least)
    held = np.isin(digest, seen)
    depth = np.bincount(first[held], minlength=len(starts) + 1) - np.bincount(end[held], minlength=len(starts) + 1)
    spans = repeated_spans(starts, len(words), np.flatnonzero(np.cumsum(depth)), least)
    if not spans:
        return text, []
    raw = text.encode("utf-8", "surrogatepass")
    plain = lambda part: part.decode("utf-8", "surrogatepass")
    kept, ranges, last, chars = [], [], 0, 0
    for a, b in spans:
        left, stop = int(begins[a]), int(begins[b]) if b < len(words) else len(raw)
        kept.append(plain(raw[last:left]))
        chars += len(kept[-1])
        size = len(plain(raw[left:stop]))
        ranges.append({"start": chars, "end": chars + size})
        chars, last = chars + size, stop
    return "".join([*kept, plain(raw[last:])]), ranges
