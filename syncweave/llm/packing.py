"""Pack tokenised documents into fixed-length training sequences with little padding.

Pieces of one length are interchangeable, so packing is planned on the counts per length
(at most ``capacity`` numbers), whatever the corpus size.  The plan is a list of patterns: the
lengths that fill one sequence and how many sequences repeat it.  Tasks then hand pieces
their places by looking up the piece's number within its length.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from syncweave.llm.columns import map_rows
from syncweave.llm.memory import Memory
from syncweave.session import land

PIECES_DDL = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids_crc32 BIGINT"
#: Groups in which the pieces of one length are numbered, so that a frequent length is spread.
SPREAD = 256
#: A run of text between single spaces is tokenised alike wherever it stands; so many are remembered in each of two generations.
REMEMBERED = 400_000

#: Texts whose new runs are encoded together.
TOGETHER = 100
#: How byte-level vocabularies write a space.
SPACE = "\u0120"

_word = re.compile(r" [^\s<]+")
_safe_cut = re.compile(r"(?<=\S)(?= \S)")
_double = re.compile(r"\s\s")


@lru_cache(maxsize=2)
def _tokenizer(path: str):
    """The tokenizer, which ids start with a space, and the runs encoded so far."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    vocabulary = tokenizer.get_vocab()
    spaced = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
    spaced[[i for token, i in vocabulary.items() if token.startswith(SPACE)]] = True
    return tokenizer, spaced, Memory(REMEMBERED)


def encode_runs(runs: list[str], tokenizer, spaced: np.ndarray) -> Iterator[tuple[str, bytes]]:
    """The ids of each run.  Words after one space are encoded as one text, whose ids fall apart at the spaces."""
    plain = [r for r in runs if _word.fullmatch(r)]
    if plain:
        ids = np.array(tokenizer.encode_batch_fast(["".join(plain)], add_special_tokens=False)[0].ids, dtype="<u4")
        starts = [*(4 * np.flatnonzero(spaced[ids])).tolist(), 4 * len(ids)]
        if len(starts) == len(plain) + 1:
            data = ids.tobytes()
            yield from zip(plain, (data[a:b] for a, b in zip(starts, starts[1:])))
            runs = [r for r in runs if not _word.fullmatch(r)]
    for run, e in zip(runs, tokenizer.encode_batch_fast(runs, add_special_tokens=False)):
        yield run, np.array(e.ids, dtype="<u4").tobytes()


def token_bytes(texts: list[str], path: str) -> Iterator[bytes]:
    """The ids of each text under a byte-level BPE tokenizer file, as little-endian unsigned 32-bit numbers.

    The tokenizer never joins text across a single space between two visible characters, so
    texts are cut there and runs that came before are taken from memory.
    """
    tokenizer, spaced, memory = _tokenizer(path)
    for at in range(0, len(texts), TOGETHER):
        split = []
        for text in texts[at : at + TOGETHER]:
            if _double.search(text):
                split.append(_safe_cut.split(text))
            else:
                first, *rest = text.split(" ")
                split.append([first, *[" " + r for r in rest]])
        new = memory.missing(chain.from_iterable(split))
        for start in range(0, len(new), 10_000):
            memory.known.update(encode_runs(new[start : start + 10_000], tokenizer, spaced))
        for runs in split:
            yield b"".join(map(memory.known.__getitem__, runs))


def pieces(docs: DataFrame, tokenizer_path: str, end_id: int = 0, capacity: int = 2048) -> DataFrame:
    """Tokenise (doc_id, text), end each document with ``end_id`` and cut the longer ones.

    Every piece but a document's first has ``capacity`` tokens.  NULL text counts as empty and
    gives one piece holding the end token.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            texts = [t if isinstance(t, str) else "" for t in batch["text"]]
            for doc_id, ids in zip(batch["doc_id"], token_bytes(texts, tokenizer_path)):
                ids += end
                n = len(ids) // 4
                bounds = [0, *range(n - (n - 1) // capacity * capacity, n + 1, capacity)]
                for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
                    rows.append((doc_id, i, a, b - a, zlib.crc32(ids[4 * a : 4 * b])))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return map_rows(docs.select("doc_id", "text"), cut, PIECES_DDL)


class LengthSums:
    """Counts per length, with indexes of the sums that one, two or three available lengths make.

    An index is one integer whose bit n says that sum n can be made; its mirror image finds
    complements with a single shift.
    """

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity, self.full = capacity, (1 << (capacity + 1)) - 1
        self.left = dict(counts)
        self.single = sum(1 << length for length, n in counts.items() if n)
        self._index()

    def _index(self) -> None:
        pairs = 0
        for length, n in self.left.items():
            if n:
                pairs |= self.single << length
        mirror = lambda bits: int(f"{bits & self.full:0{self.capacity + 1}b}"[::-1], 2)
        self.single_mirror, self.pair_mirror = mirror(self.single), mirror(pairs)

    def take(self, length: int, n: int = 1) -> None:
        self.left[length] -= n
        if not self.left[length]:
            self.single &= ~(1 << length)
            self._index()

    def longest(self, most: int) -> int:
        """The longest available length up to ``most``, or 0."""
        return max((self.single & ((2 << most) - 1)).bit_length() - 1, 0)

    def _pair(self, total: int, most: int, held: int = 0) -> list[int] | None:
        """Two lengths that make ``total``, none above ``most``; one piece of length ``held`` is in use."""
        found = self.single & (self.single_mirror >> (self.capacity - total)) & ((2 << most) - 1)
        while found:
            a = found.bit_length() - 1
            b = total - a
            if a < b:
                return None
            need = {a: 1, b: 1} if a != b else {a: 2}
            if all(self.left[x] >= n + (x == held) for x, n in need.items()):
                return [a, b]
            found &= ~(1 << a)
        return None

    def complement(self, gap: int) -> list[int] | None:
        """One, two or three available lengths that fill ``gap`` exactly, the longest possible first."""
        if self.single >> gap & 1:
            return [gap]
        if pair := self._pair(gap, gap):
            return pair
        found = self.single & (self.pair_mirror >> (self.capacity - gap)) & ((1 << gap) - 1)
        while found:
            a = found.bit_length() - 1
            if 3 * a < gap:
                return None
            if pair := self._pair(gap - a, a, held=a):
                return [a, *pair]
            found &= ~(1 << a)
        return None


def plan(counts: dict[int, int], capacity: int = 2048) -> list[tuple[list[int], int]]:
    """Patterns (lengths in one sequence, number of sequences) that place every piece once.

    The longest length left opens a sequence.  If one, two or three available lengths fill its
    gap exactly, they are used; else the longest that fits goes in and the smaller gap is
    tried again.  A pattern repeats until one of its lengths runs out.
    """
    sums, out = LengthSums(counts, capacity), []
    while top := sums.longest(capacity):
        used, gap = [top], capacity - top
        sums.take(top)
        while gap:
            fit = sums.complement(gap) or [sums.longest(gap)]
            if not fit[0]:
                break
            for length in fit:
                sums.take(length)
            used += fit
            gap -= sum(fit)
        times = Counter(used)
        more = min(sums.left[length] // n for length, n in times.items())
        for length, n in times.items() if more else ():
            sums.take(length, more * n)
        out.append((used, more + 1))
    return out


def pack(cut: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``: a place for every piece, without gaps."""
    groups = F.pmod(F.xxhash64("doc_id", "piece", "start", "ids_crc32"), F.lit(SPREAD)).cast("int")
    dealt = cut.withColumn("part", groups)
    sizes = land(dealt.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n")), "length-counts")
    counts = {r.length: r.n for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shift"))
    inside = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "start", "ids_crc32")
    numbered = dealt.withColumn("nth", F.row_number().over(inside) - 1).join(shifts, ["length", "part"]).select(
        *cut.columns, (F.col("nth") + F.col("shift")).alias("nth")
    )

    places: dict[int, list[tuple[int, int, int]]] = {}
    given: dict[int, int] = dict.fromkeys(counts, 0)
    sequence = 0
    for used, times in plan(counts, capacity):
        offset = 0
        for length in used:
            places.setdefault(length, []).append((given[length], sequence, offset))
            given[length] += times
            offset += length
        sequence += times
    tables = {length: np.array(rows, dtype=np.int64).T for length, rows in places.items()}

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lengths, nth = batch["length"].to_numpy(), batch["nth"].to_numpy()
            out = np.empty((2, len(batch)), dtype=np.int64)
            for length in np.unique(lengths):
                firsts, sequences, offsets = tables[int(length)]
                own = lengths == length
                at = np.searchsorted(firsts, nth[own], side="right") - 1
                out[0, own] = sequences[at] + nth[own] - firsts[at]
                out[1, own] = offsets[at]
            yield batch.drop(columns="nth").assign(sequence_id=out[0], offset=out[1])

    return map_rows(numbered, look_up, f"{PIECES_DDL}, sequence_id BIGINT, offset BIGINT")


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 0, capacity: int = 2048) -> DataFrame:
    """Tokenise, cut and pack (doc_id, text); one row per piece with its place."""
    return pack(land(pieces(docs, tokenizer_path, end_id, capacity), "pieces"), capacity)
