"""Encoding, token files and packing against the tokenizer's own ids for whole texts."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from feedlens.llm.packing import OpenSequences, cut, pack_documents
from feedlens.llm.perfect_hash import PerfectHash
from feedlens.llm.token_store import look_up, write_token_store
from feedlens.llm.tokens import TextEncoder, tokenizer_path
from tests.llm.rows import ODD_TEXTS, documents, prose

SPECIAL = ["<|endoftext|>", "a<|endoftext|> b", "x <|EndOfText|>y", "<|startoftext|>one two<|endoftext|>", "<|endoftext|"]
TEXTS = [*ODD_TEXTS, *SPECIAL, *ODD_TEXTS[:5], *(prose(i, 40 * i) for i in range(60))]


def whole_text_ids(name, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_equals_the_tokenizer_on_whole_texts(name):
    encoder = TextEncoder(tokenizer_path(name), max_words=50)
    got = [np.frombuffer(x, "<u4").tolist() for x in encoder.encode([(t or "").encode() for t in TEXTS])]
    assert got == whole_text_ids(name, TEXTS)


def test_encoder_stays_small_over_words_that_come_once(monkeypatch):
    encoder = TextEncoder(tokenizer_path("word_bpe_49k.json"))
    monkeypatch.setattr(encoder, "_ids", lambda texts: [b"made-up ids" for _ in texts])
    for start in range(0, 1_600_000, 100_000):
        encoder.encode([b"often " + b" ".join(b"once%d" % i for i in range(start, start + 100_000))])
    assert b"often" in encoder._known
    assert sum(type(x) is bytes and x.startswith(b"once") for x in [*encoder._known, *getattr(encoder._known, "new", ())]) <= 500_000


def test_words_are_right_after_others_were_dropped():
    name, texts = "byte_bpe_50k.json", [prose(i, 60, 300) for i in range(40)]
    encoder = TextEncoder(tokenizer_path(name), max_words=40)
    got = [np.frombuffer(encoder.encode([text.encode()])[0], "<u4").tolist() for text in texts]
    assert got == whole_text_ids(name, texts)


def test_perfect_hash_is_minimal_and_perfect():
    keys = np.random.default_rng(1).integers(0, 1 << 62, 5000).astype(np.uint64)
    keys = np.unique(keys)
    assert sorted(PerfectHash.build(keys).numbers(keys)) == list(range(len(keys)))


def test_store_returns_every_document_by_key(spark):
    docs = documents(spark, TEXTS, extra=True).repartition(5)
    got = sorted(look_up(write_token_store(docs), docs).collect())
    start, want = 0, []
    for doc_id, ids in enumerate(whole_text_ids("word_bpe_49k.json", TEXTS)):
        ids = [*ids, 1]
        want.append((doc_id, start, len(ids), crc(ids)))
        start += len(ids)
    assert [tuple(r) for r in got] == want


def test_store_with_shared_missing_and_null_keys(spark):
    docs = spark.createDataFrame([(3, "a"), (3, "b b"), (None, "c"), (7, None)], "doc_id long, text string")
    store = write_token_store(docs)
    keys = spark.createDataFrame([(3,), (3,), (5,), (None,), (100,)], "doc_id long")
    got = {(r["doc_id"], r["start"], r["n_tokens"]) for r in look_up(store, keys).collect()}
    assert got == {(None, 0, 2), (3, 2, 2), (3, 4, 3)}


def test_empty_tables(spark):
    docs = documents(spark, [])
    assert look_up(write_token_store(docs), docs).count() == 0
    assert pack_documents(docs).count() == 0


def test_packing_places_every_token_once(spark):
    docs = documents(spark, [*TEXTS, prose(9, 9000)], extra=True).repartition(3)
    rows = pack_documents(docs, capacity=256, pieces_per_task=60).collect()
    ids = dict(enumerate([*x, 2] for x in whole_text_ids("byte_bpe_50k.json", [*TEXTS, prose(9, 9000)])))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append((r["piece"], r["start"], r["length"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        assert r["ids_crc32"] == crc(ids[r["doc_id"]][r["start"]:r["start"] + r["length"]])
    for doc_id, x in ids.items():
        assert sorted(pieces[doc_id]) == [(k, *p) for k, p in enumerate(cut(len(x), 256))]
        assert len(pieces[doc_id]) == -(-len(x) // 256)
    for placed in sequences.values():
        ends = np.cumsum([length for _, length in sorted(placed)])
        assert [offset for offset, _ in sorted(placed)] == [0, *ends[:-1]] and ends[-1] <= 256


def test_fullest_sequence_closes_first():
    bins = OpenSequences(capacity=10, max_open=2)
    assert bins.place(6) == (0, 0)
    assert bins.place(7) == (1, 0)
    assert bins.place(8) == (2, 0)  # closes sequence 1, which is fuller than 0
    assert bins.place(3) == (0, 6)
    assert bins.place(2) == (2, 8)


def test_packing_comes_close_to_the_lower_bound():
    lengths = np.random.default_rng(3).integers(1, 1025, 50_000).tolist()
    bins = OpenSequences(1024, 4096)
    for length in lengths:
        bins.place(length)
    assert bins.started < 1.01 * sum(lengths) / 1024
