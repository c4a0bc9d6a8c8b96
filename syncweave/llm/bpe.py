"""Byte-pair encoding by guess and check, for vocabularies with end-of-word tokens.

For each new word the longest vocabulary entries are proposed from left to right.  A
proposal is the exact encoding if and only if no merge would ever have crossed one of its
boundaries, and that can be told from each adjacent pair alone.  All pairs of a batch are
checked together in numpy; only words with a failing pair are merged step by step.
"""

from __future__ import annotations

import hashlib
import json
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame

from syncweave.llm.columns import map_rows
from syncweave.llm.memory import Memory

#: Runs between white space that a task remembers in each of two generations.
REMEMBERED = 400_000
_SPACES = "\t\n\v\f\r \x85\xa0  -     　"
_spaces = re.compile(f"[{_SPACES}]+")
#: str.split() also cuts at these four, which the vocabulary's white-space class does not hold.
_separators = re.compile("[\x1c-\x1f]")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    out, extra = [""] * 256, 256
    for b in range(256):
        if b in shown:
            out[b] = chr(b)
        else:
            out[b], extra = chr(extra), extra + 1
    return out


class WordPieceTable:
    """Vocabulary and merges of one tokenizer file, and the runs of text encoded so far."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.end = model["end_of_word_suffix"]
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = {i: t for t, i in self.ids.items()} | {i: t for t, i in self.specials.items()}
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"])
        self.special = re.compile("(" + "|".join(map(re.escape, self.specials)) + ")")
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.rank = {pair: i for i, pair in enumerate(merges)}
        self.symbols = dict(enumerate(byte_symbols()))
        self._number_tokens(merges)
        self.memory = Memory(REMEMBERED)
        self.merged_words = 0

    def _number_tokens(self, merges: list[tuple[str, str]]) -> None:
        """Number the tokens that encode to themselves, with the merge that makes each and its two parts."""
        size = max(self.ids.values()) + 1
        self.made = np.full(size, -1, dtype=np.int64)
        self.left = np.arange(size, dtype=np.int64)
        self.right = np.arange(size, dtype=np.int64)
        good = {t for t in self.ids if len(t) == 1 or t[1:] == self.end}
        for i, (a, b) in enumerate(merges):
            token = a + b
            if token not in good and a in good and b in good and self.merge(self._units(token)) == [token]:
                good.add(token)
                n = self.ids[token]
                self.made[n], self.left[n], self.right[n] = i, self.ids[a], self.ids[b]
        self.good = {t: self.ids[t] for t in good}
        self.starts = {t[:i] for t in good if not t.endswith(self.end) for i in range(1, len(t) + 1)}
        pairs = sorted((self.ids[a] * size + self.ids[b], i) for (a, b), i in self.rank.items())
        self.pair_keys, self.pair_ranks = (np.array(c, dtype=np.int64) for c in zip(*pairs))
        self.size = size

    def _units(self, token: str) -> list[str]:
        if token.endswith(self.end):
            body = token[: -len(self.end)]
            return [*body[:-1], body[-1] + self.end]
        return list(token)

    def merge(self, parts: list[str]) -> list[str]:
        """Exact encoding: apply the earliest merge, leftmost first, until none applies."""
        never, rank = len(self.rank), self.rank.get
        ranks = [rank(p, never) for p in zip(parts, parts[1:])]
        while ranks and (best := min(ranks)) < never:
            at = ranks.index(best)
            parts[at] += parts.pop(at + 1)
            del ranks[at]
            if at:
                ranks[at - 1] = rank((parts[at - 1], parts[at]), never)
            if at < len(ranks):
                ranks[at] = rank((parts[at], parts[at + 1]), never)
        return parts

    def _guess(self, word: str) -> list[int]:
        """Longest vocabulary entries from left to right; the last one carries the word end."""
        good, starts, end = self.good, self.starts, self.end
        out, at, n = [], 0, len(word)
        while (token := good.get(word[at:] + end)) is None:
            stop, best = at + 1, 0
            while stop < n and (part := word[at:stop]) in starts:
                if part in good:
                    best = stop
                stop += 1
            if not best:
                return []
            out.append(good[word[at:best]])
            at = best
        out.append(token)
        return out

    def _merge_rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        key = a * self.size + b
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == key, self.pair_ranks[at], len(self.pair_keys))

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For each adjacent pair: does no merge ever cross the boundary between them?

        The merges that built both tokens are undone from the latest to the earliest.  At each
        moment the two symbols at the boundary must have no merge that would have come before
        the next one that did happen.  Of equal merges the left one happens first.
        """
        a, b = a.copy(), b.copy()
        until_a = np.full(len(a), len(self.pair_keys), dtype=np.int64)
        until_b = until_a.copy()
        ok = np.ones(len(a), dtype=bool)
        live = np.arange(len(a))
        while len(live):
            x, y = a[live], b[live]
            crossing = self._merge_rank(x, y)
            # The symbols x and y stand side by side until one of them is merged further.
            bad = (crossing < until_a[live]) & (crossing <= until_b[live]) & (crossing < len(self.pair_keys))
            ok[live[bad]] = False
            made_x, made_y = self.made[x], self.made[y]
            undo_x = made_x > made_y
            undo_y = ~undo_x & (made_y >= 0)
            until_a[live[undo_x]] = made_x[undo_x]
            a[live[undo_x]] = self.right[x[undo_x]]
            until_b[live[undo_y]] = made_y[undo_y]
            b[live[undo_y]] = self.left[y[undo_y]]
            live = live[~bad & (undo_x | undo_y)]
        return ok

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Exact ids of byte-level words."""
        guesses = [self._guess(w) for w in words]
        sizes = np.array([len(g) for g in guesses])
        flat = np.array([t for g in guesses for t in g], dtype=np.int64)
        owner = np.repeat(np.arange(len(words)), sizes)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        fails = inside[~self.compatible(flat[inside], flat[inside + 1])] if len(inside) else inside
        for w in {*owner[fails].tolist(), *np.flatnonzero(sizes == 0).tolist()}:
            self.merged_words += 1
            parts = self.merge([*words[w][:-1], words[w][-1] + self.end])
            guesses[w] = [self.ids[p] for p in parts if p in self.ids]
        return guesses

    def _shown(self, word: str) -> str:
        """A word with one symbol per byte; plain visible text stands for itself."""
        if word.isascii() and word.isprintable():
            return word
        return word.encode("utf-8", "surrogatepass").decode("latin-1").translate(self.symbols)

    def _learn(self, runs: list[str]) -> None:
        """Encode runs of text without white space; a run may hold several words and special tokens."""
        cut = []
        for run in runs:
            for i, part in enumerate(self.special.split(run) if "<" in run else (run,)):
                if i % 2:
                    cut.append((run, None, self.specials[part]))
                else:
                    part = part if part.isascii() else unicodedata.normalize("NFC", part).replace("Σ", "σ")
                    cut += [(run, self._shown(w), None) for w in self.words.findall(part.lower())]
        words = list({w for _, w, _ in cut if w})
        coded = dict(zip(words, self.encode_words(words))) if words else {}
        found: dict[str, list[int]] = {run: [] for run in runs}
        for run, word, special in cut:
            found[run] += [special] if word is None else coded[word]
        for run, ids in found.items():
            self.memory.known[run] = (" ".join(map(str, ids)), " ".join([self.names[i] for i in ids]))

    def encode(self, texts: list[str]) -> list[tuple[str, str]]:
        """For each text its decimal ids and its decoded text, both joined by one space."""
        split = [_spaces.split(t) if _separators.search(t) else t.split() for t in texts]
        new = self.memory.missing(run for runs in split for run in runs)
        if new:
            self._learn(new)
        out, known = [], self.memory.known
        for runs in split:
            both = [code for run in runs if (code := known[run])[0]]
            out.append((" ".join([ids for ids, _ in both]), " ".join([names for _, names in both])))
        return out


@lru_cache(maxsize=2)
def _table(path: str) -> WordPieceTable:
    return WordPieceTable(path)


def encode_documents(docs: DataFrame, tokenizer_path: str, texts: bool = False) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) per row; NULL text counts as empty.

    With ``texts`` the ids (``ARRAY<INT>``) and the decoded text come along.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = _table(tokenizer_path)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.iloc[at : at + 256]
                coded = table.encode([t if isinstance(t, str) else "" for t in part["text"]])
                out = {
                    "doc_id": part["doc_id"].to_numpy(),
                    "n_tokens": [ids.count(" ") + 1 if ids else 0 for ids, _ in coded],
                    "ids_sha256": [hashlib.sha256(ids.encode()).hexdigest() for ids, _ in coded],
                    "decoded_sha256": [hashlib.sha256(names.encode()).hexdigest() for _, names in coded],
                }
                if texts:
                    out["ids"] = [np.array(ids.split(), dtype=np.int32) for ids, _ in coded]
                    out["decoded"] = [names for _, names in coded]
                yield pd.DataFrame(out)

    schema = "doc_id BIGINT, n_tokens BIGINT, ids_sha256 STRING, decoded_sha256 STRING"
    return map_rows(docs.select("doc_id", "text"), run, schema + (", ids ARRAY<INT>, decoded STRING" if texts else ""))
