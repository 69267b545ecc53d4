"""The queries over whole tables, and the pipeline from documents to token files."""

import os
import re
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from admart.llm import queries


@pytest.fixture(scope="module")
def documents(sf_small):
    return pq.read_table(os.path.join(sf_small, "documents.parquet")).to_pylist()


def token_ids(texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER))
    coded = tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)
    return [np.array([*c.ids, queries.END_ID], "<u4").tobytes() for c in coded]


def test_token_files_hold_all_documents_in_order_of_their_ids(spark, sf_small, documents):
    got = sorted(queries.token_files(spark, sf_small).collect(), key=lambda r: r.start)
    ordered = sorted(documents, key=lambda d: d["doc_id"])
    start = 0
    for r, d, ids in zip(got, ordered, token_ids([d["text"] for d in ordered]), strict=True):
        assert tuple(r) == (d["doc_id"], start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4


def test_near_duplicate_groups_are_named_by_their_smallest_id(spark, sf_small, documents):
    rows = queries.simhash_groups(spark, sf_small).select("doc_id", "fingerprint", "component_id").collect()
    assert sorted(r.doc_id for r in rows) == sorted(d["doc_id"] for d in documents)
    assert all(re.fullmatch("[0-9a-f]{16}", r.fingerprint) and r.component_id <= r.doc_id for r in rows)
    groups = {r.doc_id: r.component_id for r in rows}
    assert all(groups[c] == c for c in groups.values())


def test_quality_verdicts_start_with_the_counts(spark, sf_small, documents):
    got = queries.quality_verdicts(spark, sf_small)
    assert got.columns[:8] == ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    assert got.count() == len(documents) and got.where("base_failed and kept").count() == 0


def test_shards_are_even(spark, sf_small, documents):
    rows = queries.hilbert_shards(spark, sf_small).collect()
    sizes = np.bincount([r.shard for r in rows], minlength=16)
    assert len(rows) == len(documents) and len(sizes) == 16 and np.ptp(sizes) <= 1
    assert all(r["size"] == len((d or "").encode()) + 1 for r in rows for d in [{x["doc_id"]: x["text"] for x in documents}[r.doc_id]])


def test_the_pipeline_keeps_clean_documents_once_and_encodes_them(spark, sf_small, documents):
    kept = corpus_pipeline.run(spark, sf_small).collect()
    texts = {d["doc_id"]: d["text"] for d in documents}
    assert len({r.doc_id for r in kept}) == len(kept) > len(documents) / 2
    assert sorted(r.start for r in kept)[0] == 0 and sum(r.n_tokens for r in kept) == max(r.start + r.n_tokens for r in kept)
    assert [zlib.crc32(i) for i in token_ids([texts[r.doc_id] for r in kept])] == [r.ids_crc32 for r in kept]
    bodies = [texts[r.doc_id] for r in kept]
    assert len(set(bodies)) == len(bodies)
