"""Ids beside NULL ids, and columns whose names an operator uses itself, pass every operator unharmed."""

import os

import pytest
from syncweave.llm import bpe, exact_copies, html_text, near_copies, packing, passages, quality

#: Floats cannot tell these two apart.
BIG = 2**53
TEXT = " ".join(f"word{i}" for i in range(60))
ROWS = [(BIG, TEXT), (BIG + 1, TEXT), (BIG + 3, "another text of its own with a few words"), (None, TEXT), (None, None)]
IDS = {BIG, BIG + 1, BIG + 3, None}


@pytest.fixture(scope="module")
def rows(documents):
    return documents(ROWS).coalesce(1)


def test_large_ids_beside_missing_ones(spark, rows, tokenizers):
    near = {r.doc_id: r.component_id for r in near_copies.near_copy_groups(rows).collect()}
    assert near == {BIG: BIG, BIG + 1: BIG, BIG + 3: BIG + 3, None: None}
    exact = {(r.doc_id, r.keep_id, r.group_size) for r in exact_copies.exact_copies(rows).collect()}
    assert exact == {(BIG, BIG, 3), (BIG + 1, BIG, 3), (None, BIG, 3), (BIG + 3, BIG + 3, 1), (None, None, 1)}
    assert {r.doc_id for r in passages.remove_repeated_passages(rows).collect()} == IDS
    assert {r.doc_id for r in bpe.encode_documents(rows, os.path.join(tokenizers, "word_bpe_49k.json")).collect()} == IDS
    assert {r.doc_id for r in packing.pack_documents(rows, os.path.join(tokenizers, "byte_bpe_50k.json")).collect()} == IDS
    labels = spark.createDataFrame([], "doc_id BIGINT, quality INT, toxic INT")
    assert {r.doc_id for r in quality.select_documents(rows, labels).collect()} == IDS
    pages = rows.selectExpr("doc_id AS page_id", "'https://example.org/' AS url", "text AS html")
    assert {r.page_id for r in html_text.main_text(pages).collect()} == IDS
