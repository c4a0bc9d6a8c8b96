"""Choose clean documents by importance resampling over hashed n-grams.

Two generative models give each hashed n-gram a probability: one of the target (labelled good
text) and one of the raw corpus (all documents).  A document's log weight comes from the
ratio of the two over its n-grams.  Documents are then drawn without replacement by adding
Gumbel noise to the log weights and taking the k largest sums.

Words tell toxic text, and pairs of word shapes (capitals, symbols, repetition) tell junk, so
each kind has its own pair of models and a document counts as good as its worse kind.  Toxic
words are rare in the corpus, so only words that labelled toxic documents favour are weighed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncweave.llm.columns import map_rows
from syncweave.llm.shingles import mix, words_of
from syncweave.session import land

BUCKETS = 1 << 18
BLOCK = 1 << 12
KINDS = 2
#: Labelled documents that the target model and the cut are fitted on, at most.
SAMPLE = 30_000
#: n-grams that the two models see about alike say nothing and are left out.
TELLING = 0.7
#: A word is weighed if at least so many labelled toxic documents hold it, so many times the share of good ones.
TOXIC_DOCS, TOXIC_TIMES = 2, 8
#: Log weight of a document without telling n-grams; larger means less chance in the draw.
SHARPNESS = 20.0
#: Evidence grows with the length up to so many n-grams; beyond, a text is judged by its make-up alone.
FULL_LENGTH = 10_000

_WORD_BREAKS = np.ones(256, dtype=bool)
_WORD_BREAKS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


def ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a text's words, and of its pairs of neighbouring word shapes."""
    words = words_of(text, _WORD_BREAKS)[0]
    marked, starts, ends = words_of(text)
    if not len(marked):
        return words.astype(np.int64), np.empty(0, dtype=np.int64)
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
    capitals = np.concatenate([[0], np.cumsum((raw >= 65) & (raw <= 90))])
    symbols = np.concatenate([[0], np.cumsum(_WORD_BREAKS[raw])])
    last = np.where(_WORD_BREAKS[raw[ends - 1]], raw[ends - 1], 0).astype(np.uint64)
    shape = last
    for part in (np.minimum(capitals[ends] - capitals[starts], 2), np.minimum(symbols[ends] - symbols[starts], 3)):
        shape = shape * np.uint64(4) + part.astype(np.uint64)
    pairs = (shape[:-1] * np.uint64(4096) + shape[1:]) * np.uint64(2) + (marked[1:] == marked[:-1])
    size = np.uint64(BUCKETS)
    return (words % size).astype(np.int64), (mix(pairs + np.uint64(1)) % size).astype(np.int64)


def bucket_counts(docs: DataFrame, once: bool = False) -> np.ndarray:
    """n-grams per kind and bucket over all rows of ``docs`` (text); with ``once``, documents that hold them.

    Each task sends its counts in blocks, which are added up block by block; the result has
    the same size for any corpus.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((KINDS, BUCKETS), dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                for kind, found in enumerate(ngrams(text)):
                    np.add.at(total[kind], np.unique(found) if once else found, 1)
        blocks = total.reshape(-1, BLOCK)
        used = np.flatnonzero(blocks.any(axis=1))
        if len(used):
            yield pd.DataFrame({"block": used, "counts": list(blocks[used])})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"block": rows["block"].iloc[:1], "counts": [np.sum(list(rows["counts"]), axis=0)]})

    schema = "block INT, counts ARRAY<BIGINT>"
    parts = docs.select("text").mapInPandas(count, schema)
    total = np.zeros((KINDS * BUCKETS // BLOCK, BLOCK), dtype=np.int64)
    for row in parts.groupBy("block").applyInPandas(add, schema).collect():
        total[row.block] = row.counts
    return total.reshape(KINDS, BUCKETS)


def log_ratios(target: np.ndarray, raw: np.ndarray, toxic_words: np.ndarray) -> np.ndarray:
    """Log of target over raw probability per kind and bucket; rare buckets are drawn to zero.

    Of the words only those in ``toxic_words`` count, which need less drawing.
    """
    scale = np.maximum(target.sum(axis=1, keepdims=True), 1) / np.maximum(raw.sum(axis=1, keepdims=True), 1)
    prior = np.array([[0.5], [3.0]])
    ratio = np.log((target + prior) / (raw * scale + prior)).astype(np.float32)
    return np.where([toxic_words, np.abs(ratio[1]) > TELLING], ratio, 0)


def favoured_by_toxic(toxic: np.ndarray, good: np.ndarray, n_toxic: int, n_good: int) -> np.ndarray:
    """Which buckets labelled toxic documents hold far more often than good ones, from documents per bucket."""
    return (toxic >= TOXIC_DOCS) & (toxic * max(n_good, 1) > TOXIC_TIMES * (good + 0.5) * max(n_toxic, 1))


def usual_evidence(good: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """Per kind, what an n-gram of good documents says against them on average, given their counts."""
    return (good * np.minimum(ratios, 0)).sum(axis=1) / np.maximum(good.sum(axis=1), 1)


def evidence(text: str | None, ratios: np.ndarray, usual: np.ndarray) -> list[float]:
    """Per kind, what the telling n-grams say against a text beyond the ``usual``, on a scale that holds for any length."""
    return [
        float((np.minimum(r[found], 0).mean(dtype=np.float64) - u) * min(len(found), FULL_LENGTH) ** 0.5) if len(found) else 0.0
        for r, u, found in zip(ratios, usual, ngrams(text))
    ]


def scored(docs: DataFrame, ratios: np.ndarray, usual: np.ndarray) -> DataFrame:
    """(row, doc_id, words, shapes): the evidence of each document."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [evidence(t, ratios, usual) for t in batch["text"]]
            yield batch.drop(columns="text").assign(words=[w for w, _ in found], shapes=[s for _, s in found])

    rows = docs.select(F.xxhash64("doc_id", "text").alias("row"), "doc_id", "text")
    return map_rows(rows, run, "row BIGINT, doc_id BIGINT, words DOUBLE, shapes DOUBLE")


def best_cut(good: np.ndarray, bad: np.ndarray) -> float:
    """The evidence at which the shares of good documents kept and bad ones caught add up to most."""
    if not len(bad) or not len(good):
        return -1.0
    at = np.unique(np.concatenate([good, bad]))
    kept = 1 - np.searchsorted(np.sort(good), at) / len(good)
    caught = np.searchsorted(np.sort(bad), at) / len(bad)
    best = int(np.argmax(2 * kept + caught))
    return float(min((at[best] + at[max(best - 1, 0)]) / 2, -1e-3))


def kth_largest(values: DataFrame, column: str, k: int, bins: int = 4096) -> float:
    """The k-th largest value, by counting in ever narrower bins; only ``bins`` numbers come back each time."""
    low, high = values.agg(F.min(column), F.max(column)).first()
    while True:
        width = (high - low) / bins
        if low + width in (low, high) or width == 0:
            return low
        at = F.least(F.floor((F.col(column) - low) / width), F.lit(bins - 1)).cast("int")
        inside = values.where((F.col(column) >= low) & (F.col(column) <= high))
        found = {r.at: r for r in inside.groupBy(at.alias("at")).agg(F.count(F.lit(1)).alias("n"), F.min(column).alias("low"), F.max(column).alias("high")).collect()}
        for b in sorted(found, reverse=True):
            if k <= found[b].n:
                if k == found[b].n or found[b].low == found[b].high:
                    return found[b].low
                low, high = found[b].low, found[b].high
                break
            k -= found[b].n


def select_documents(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, seed: int = 11) -> DataFrame:
    """(row, doc_id, log_weight, score) of the documents drawn.

    ``labels`` (doc_id, quality, toxic) covers some of ``docs``; quality 1 and toxic 0 is the
    target.  At most ``sample`` labelled documents, picked by a hash of their id, are used to
    fit; the raw model counts every document.  As many documents are drawn as have more weight
    in the target than in the corpus.  ``row`` is ``xxhash64(doc_id, text)``.  NULL, empty and
    wordless texts carry no evidence and count as clean.  Without any label all are drawn.
    """
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL AND toxic IS NOT NULL")
    known = known.groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic"))
    picked = known.orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(sample).select(
        F.col("doc_id"), ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"), "toxic",
        (F.pmod(F.xxhash64("doc_id", F.lit(seed + 1)), F.lit(10)) < 7).alias("fit"),
    )
    fitted = land(docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id"), "labelled")
    good_fit, toxic_fit = fitted.where("good AND fit"), fitted.where("toxic = 1 AND fit")
    toxic_words = favoured_by_toxic(
        bucket_counts(toxic_fit, once=True)[0], bucket_counts(good_fit, once=True)[0], toxic_fit.count(), good_fit.count()
    )
    ratios = log_ratios(bucket_counts(good_fit), bucket_counts(docs), toxic_words)

    # Documents that the ratios were not fitted on, since new text always holds some unseen n-grams.
    usual = usual_evidence(bucket_counts(fitted.where("good AND NOT fit")), ratios)
    held = scored(fitted.where("NOT fit"), ratios, usual).join(F.broadcast(picked), "doc_id").toPandas()
    good = held[held["good"]]
    word_cut = best_cut(good["words"].to_numpy(), held.loc[held["toxic"] == 1, "words"].to_numpy())
    shape_cut = best_cut(good["shapes"].to_numpy(), held.loc[~held["good"] & (held["toxic"] == 0), "shapes"].to_numpy())

    worst = F.greatest(F.col("words") / word_cut, F.col("shapes") / shape_cut)
    weighed = scored(docs, ratios, usual).withColumn("log_weight", SHARPNESS * (1 - worst))
    chance = (F.pmod(F.xxhash64("row", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    drawn = land(weighed.withColumn("score", F.col("log_weight") - F.log(-F.log(chance))), "weights")
    k = drawn.where("log_weight >= 0").count()
    if not k:
        return drawn.limit(0).select("row", "doc_id", "log_weight", "score")
    return drawn.where(F.col("score") >= kth_largest(drawn, "score", k)).select("row", "doc_id", "log_weight", "score")
