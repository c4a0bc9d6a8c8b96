"""Exact copies, near-copies, passages and lines against brute force on small made-up texts."""

import collections
import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from syncweave.llm import exact_copies, near_copies, passages
from syncweave.session import CLEANUP_CONF, land
from syncweave.operators.components import connected_components
from syncweave.llm.shingles import shingle_set

VOCABULARY = [a + b for a in ("ka", "lo", "mi", "tes", "ru", "vo", "pe", "sun") for b in ("n", "ra", "dis", "to", "mel", "que", "x", "ba")]


def prose(rng, n):
    return " ".join(rng.choice(VOCABULARY) for _ in range(n))


def edited(rng, text, share):
    words = text.split(" ")
    for _ in range(int(len(words) * share)):
        words[rng.randrange(len(words))] = rng.choice(VOCABULARY)
    return " ".join(words)


@pytest.fixture(scope="module")
def corpus():
    """Made-up documents: copies, chains of edits, shared passages, and odd rows."""
    rng = random.Random(5)
    base = [prose(rng, rng.randint(30, 200)) for _ in range(25)]
    texts = list(base)
    for t in base[:12]:
        for share in (0.01, 0.02, 0.04, 0.08):
            texts.append(edited(rng, t, share))
    texts += [base[0]] * 30 + [edited(rng, base[1], 0.03) for _ in range(40)]
    texts += [None, "", " \n\t ", "one", "One", "two words", "a b c d", "x" * 5000, "é è " * 30]
    ids = list(range(len(texts)))
    rng.shuffle(ids)
    return list(zip(ids, texts))


def components_of(links, ids):
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {i: root(i) for i in ids}


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


@pytest.mark.parametrize("block", [near_copies.BLOCK, 400])
def test_near_copy_groups_equal_all_pairs(documents, corpus, block):
    """A small block splits clusters over tasks and must not change a group."""
    sets = {i: shingles(t, 4) for i, t in corpus}
    links = [
        (a, b) for a in sets for b in sets
        if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    want = components_of(links, sets)
    found = near_copies.near_copy_groups(documents(corpus), width=4, block=block).collect()
    assert {r.doc_id: r.component_id for r in found} == want
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(s) for i, s in sets.items()}


def test_near_copies_of_nothing(documents):
    assert near_copies.near_copy_groups(documents([])).count() == 0
    rows = near_copies.near_copy_groups(documents([(None, "a b c d e f"), (2, None), (3, "a b c d e f")])).collect()
    assert {(r.doc_id, r.component_id) for r in rows} == {(None, None), (2, 2), (3, 3)}


def test_shingles_ignore_ascii_case_and_white_space_only():
    assert np.array_equal(shingle_set("A b\tC  d e", 4), shingle_set("a B c\nd\x0be", 4))
    assert not np.array_equal(shingle_set("É b c d", 4), shingle_set("é b c d", 4))
    assert len(shingle_set("a b", 1)) == 1


def test_components_of_a_long_path(spark):
    n = 300
    edges = spark.range(n).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(spark.createDataFrame([(900, 901), (5, 5)], "a long, b long"))
    found = {r.id: r.component for r in connected_components(edges, "a", "b").collect()}
    assert found == {i: 0 for i in range(n + 1)} | {900: 900, 901: 900}


def test_exact_copies_equal_grouping_by_text(documents, corpus):
    rows = [*corpus, (1000, "two   words"), (1001, "two\twords"), (1001, "two\twords"), (None, "one"), (1002, "two words")]
    groups = collections.defaultdict(list)
    for i, t in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", t or "")].append(i)
    want = collections.Counter()
    for t, ids in groups.items():
        low = min(i for i in ids if i is not None)
        want.update((i, low, len(ids), i == low, hashlib.sha256(t.encode()).hexdigest()) for i in ids)
    for capacity in (50_000, 3):
        found = exact_copies.exact_copies(documents(rows), capacity).collect()
        assert collections.Counter(map(tuple, found)) == want
    assert exact_copies.exact_copies(documents([])).count() == 0


def test_directory_splits_only_overfull_buckets():
    cells = {0: 5, 1: 5, 12: 1}
    table = exact_copies.directory(cells, capacity=6, max_depth=4)
    assert table == [0, 1, *[2] * 2, *[3] * 4, *[4] * 8]
    assert exact_copies.directory({}, 1, 3) == [0] * 8
    assert len(set(exact_copies.directory({3: 100}, 1, 2))) == 3


def test_keys_that_collide_are_told_apart_by_bytes(documents):
    """Both texts get the same key here; their bytes differ, so they stay two groups."""
    texts = exact_copies.normalised(documents([(1, "a"), (2, "b"), (3, "a")])).withColumn("key", F.lit(7).cast("long"))
    index = exact_copies.build_index(texts, texts).collect()
    assert {(r.keep_id, r.group_size) for r in index} == {(1, 2), (2, 1)}
    assert {r.link for r in index} == {0, 1}


def test_repeated_passage_goes_from_later_documents(documents):
    rng = random.Random(3)
    wide = [f"{rng.choice(VOCABULARY)}{rng.randrange(500)}" for _ in range(4000)]
    take = lambda n: " ".join(rng.choice(wide) for _ in range(n))
    passage, clean = take(60), take(150)
    rows = [(1, f"{take(40)} {passage} {take(40)}"), (2, f"{take(33)} é {passage}\n{take(40)}"), (3, clean), (4, passage), (5, None), (6, ""), (None, passage)]
    found = {r.doc_id: r for r in passages.remove_repeated_passages(documents(rows)).collect()}
    for i, text in rows:
        left = text
        for span in reversed(found[i].removed):
            left = left[: span.start] + left[span.end :]
        assert left == found[i].text
    assert [i for i, _ in rows if found[i].removed] == [2, 4]
    middle = " ".join(passage.split()[20:40])
    assert middle in found[1].text and middle not in found[2].text and middle not in found[4].text


def test_new_text_of_known_phrases_stays(documents):
    """Made-up documents of eight words: every short phrase recurs, but no twenty words in a row."""
    rng = random.Random(6)
    rows = [(i, " ".join(rng.choice(VOCABULARY[8:16]) for _ in range(100))) for i in range(400)]
    assert {r.doc_id: r.text for r in passages.remove_repeated_passages(documents(rows)).collect()} == dict(rows)


def test_chunks_are_grouped_and_cleared_away_before_they_are_joined(documents):
    text = prose(random.Random(5), 80)
    found = passages.repeats(documents([(1, text), (2, text), (3, "other words")]))
    assert "Aggregate" not in found._jdf.queryExecution().executedPlan().toString()
    assert {r.doc_id for r in found.collect()} == {2}


def test_sequences_cover_a_run_to_its_ends():
    words = np.random.default_rng(2).integers(1, 2**63, 300, dtype=np.uint64)
    starts, digests = passages.chunks(words)
    for a, b in ((3, 12), (10, 30), (0, len(starts))):
        first, end, whole = passages.sequences(starts, digests, len(words))
        part = passages.sequences(starts[a:b] - starts[a], digests[a:b], int(np.append(starts, len(words))[b] - starts[a]))
        held = np.isin(whole, part[2])
        assert {c for i, e in zip(first[held], end[held]) for c in range(i, e)} == set(range(a, b))


def test_an_insertion_moves_only_nearby_chunks():
    words = np.random.default_rng(1).integers(1, 2**63, 2000, dtype=np.uint64)
    longer = np.insert(words, 1000, np.uint64(12345))
    one, two = (set(passages.chunks(w)[1]) for w in (words, longer))
    assert len(one - two) <= 4


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_stored_rows_leave_no_shuffle_files(spark):
    """Storing a table deletes what its query shuffled, and the session keeps its own setting."""
    setting = spark.conf.get(CLEANUP_CONF)
    tracker = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    before = tracker.shuffleStatuses().size()
    assert land(spark.range(100).repartition(3, "id"), "numbers").count() == 100
    assert tracker.shuffleStatuses().size() <= before + 1  # the count's own shuffle
    assert spark.conf.get(CLEANUP_CONF) == setting
