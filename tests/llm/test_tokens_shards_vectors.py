"""Encoding against the tokenizer library, packing, sharding, and vector search against brute force."""

import collections
import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from syncweave.llm import bpe, packing, shards, vectors
from syncweave.llm.memory import Memory

ODD_TEXTS = [
    "", " ", "a", "I'LL we've it's", "x<|endoftext|>y <|ENDOFTEXT|>", "a  b   c\n\n d \n e\t\tf", "É é İ Σ ΑΣ", "\x1c\x1f \x85\xa0  z",
    "123 4567", "!!! ...,,, ---", "zzzzqqqq" * 40, "\U0001f600‍\U0001f600 日本語 テスト", "<|startoftext|> end <|endoftext|>",
]


def random_texts(n):
    """Made-up texts over letters, marks, spaces and symbols."""
    rng = random.Random(2)
    signs = [*map(chr, range(1, 0x180)), "́", "Σ", " ", "的", "﻿"]
    letters = "etaoinshrdlu" * 3 + "bcfgjkmpqvwxyz" + "    \n"
    return ["".join(rng.choice(signs if i % 2 else letters) for _ in range(rng.randint(0, 300))) for i in range(n)]


def test_encoding_equals_the_library(documents, tokenizers):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = ODD_TEXTS + random_texts(300)
    found = bpe.encode_documents(documents(list(enumerate(texts))), path, texts=True).collect()
    assert len(found) == len(texts)
    for r in found:
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert r.ids == ids and r.n_tokens == len(ids)
        assert r.decoded == library.decode(ids, skip_special_tokens=False)
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(r.decoded.encode()).hexdigest()


def test_memory_keeps_used_words_and_forgets_others():
    memory = Memory(3)
    for words in ("ab", "acd", "aef", "agh", "b"):
        new = memory.missing(words)
        memory.known.update({w: w.upper() for w in new})
        assert all(memory.known[w] == w.upper() for w in words)
        assert "a" not in new or words == "ab"
        assert len(memory.known) + len(memory.older) <= 10
    assert new == ["b"]


def test_most_guesses_need_no_merging(tokenizers):
    table = bpe.WordPieceTable(os.path.join(tokenizers, "word_bpe_49k.json"))
    table.encode(["the people of this country have seen many things and remember them"])
    assert table.merged_words == 0


def test_packing_places_every_piece_once(documents, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    texts = ODD_TEXTS + random_texts(120) + ["one two " * 100, None, None]
    found = packing.pack_documents(documents(list(enumerate(texts))), path, capacity=64).collect()
    want = set()
    for i, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        first = len(ids) % 64 or 64
        bounds = [0, *range(first, len(ids) + 1, 64)]
        for p, (a, b) in enumerate(zip(bounds, bounds[1:])):
            want.add((i, p, a, b - a, zlib.crc32(np.array(ids[a:b], dtype="<u4").tobytes())))
    assert {(r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found} == want and len(found) == len(want)
    sequences = collections.defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    assert len(sequences) <= 1.05 * sum(r.length for r in found) / 64 + 1
    assert packing.pack_documents(documents([]), path).count() == 0


@pytest.mark.parametrize("counts", [{}, {5: 1}, {10: 7}, {3: 100, 4: 50, 7: 20, 9: 1}, {1: 3, 5: 4, 6: 2}])
def test_plan_uses_each_length_as_often_as_it_occurs(counts):
    used = collections.Counter()
    for lengths, times in packing.plan(counts, 10):
        assert sum(lengths) <= 10
        for n in lengths:
            used[n] += times
    assert used == collections.Counter(counts)


def test_exact_complements_of_up_to_three_lengths():
    sums = packing.LengthSums({2: 1, 3: 1, 9: 2}, 30)
    assert sums.complement(9) == [9]
    assert sums.complement(5) == [3, 2]
    assert sums.complement(14) == [9, 3, 2]
    assert sums.complement(4) is None and sums.complement(27) is None


def test_slots_keep_their_shard_when_the_map_is_edited(spark, tmp_path):
    rng = random.Random(1)
    sizes = {s: rng.randint(1, 1000) for s in range(0, 256, 2)}
    old = shards.plan_map(sizes, 4, 256)
    new = shards.rebalance(old, sizes, 5)
    total = lambda m, n: [sum(sizes.get(s, 0) for s in range(256) if m[s] == shard) for shard in range(n)]
    assert max(total(old, 4)) - min(total(old, 4)) <= 1000
    assert max(total(new, 5)) <= 1.02 * sum(sizes.values()) / 5
    moved = [s for s in range(256) if old[s] != new[s]]
    assert sum(sizes.get(s, 0) for s in moved) <= 0.25 * sum(sizes.values())
    for version, shard_map in enumerate((old, new)):
        shards.store_map(spark, str(tmp_path / "map"), version, shard_map)
    assert [r.shard for r in shards.load_map(spark, str(tmp_path / "map"), 0).orderBy("virtual_slot").collect()] == old


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(900, 24)) + rng.integers(0, 4, (900, 1)))]
    rows += [(2000 + i, rows[10][1]) for i in range(15)]
    odd = [(3000, None), (3001, [0.0] * 24), (3002, [float("nan")] * 24), (3003, [None, *[1.0] * 23]), (3004, [1.0]), (3005, [float("inf")] * 24), (None, [1.0] * 24), (3100, [])]
    from pyspark.sql import functions as F

    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = collections.defaultdict(list)
    for r in vectors.nearest(df, F.col("vec_id") % 10 == 0, 7).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    ids, stored = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    assert set(found) == {int(i) for i in ids if i % 10 == 0}
    hits = 0
    for i, got in found.items():
        far = np.sqrt(((stored - stored[ids == i][0]) ** 2).sum(axis=1))
        order = [j for j in np.lexsort((ids, far)) if ids[j] != i][:7]
        hits += len({int(ids[j]) for j in order} & {v for v, _ in got})
        assert got == sorted(got, key=lambda x: (x[1], x[0])) and len(got) == 7
    assert hits >= 0.99 * 7 * len(found)
    assert vectors.nearest(df.limit(0), F.col("vec_id") % 10 == 0).count() == 0
