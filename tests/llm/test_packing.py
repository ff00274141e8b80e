import os
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starmart.llm.packing import VOCABULARY, Encoder, hilbert_key, pack
from starmart.llm.scratch import tokenizer_file

TOKENIZER = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
with open(tokenizer_file(VOCABULARY), "rb") as f:
    ENCODER = Encoder(f.read())


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("ab Z19'sé\n\t 　.,<|>漢"), max_size=40) | st.text(max_size=30))
def test_encoder_gives_the_tokenizer_s_ids(text):
    want = TOKENIZER.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(ENCODER.encode(text), np.uint16).tolist() == want
    assert np.frombuffer(ENCODER.encode(text + " <|endoftext|> x"), np.uint16).tolist() == TOKENIZER.encode(
        text + " <|endoftext|> x", add_special_tokens=False).ids


def test_hilbert_curve_visits_neighbours():
    side = 1 << 3
    grid = np.array([(a, b, c) for a in range(side) for b in range(side) for c in range(side)])
    keys = hilbert_key(grid, 3)
    assert sorted(keys) == list(range(side ** 3))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_every_token_is_packed_once(spark, odd_docs, no_docs):
    pieces, full = defaultdict(list), defaultdict(list)
    for r in pack(odd_docs.unionByName(odd_docs.where("doc_id = 3")), tokenizer_file(VOCABULARY), 64).collect():
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"] > 0
        pieces[r["doc_id"]].append((r["start"], ids, r["doc_tokens"]))
        full[r["sequence_id"]].append((r["offset"], r["length"]))
    for r in odd_docs.collect():
        want = TOKENIZER.encode(r["text"] or "", add_special_tokens=False).ids + [1]
        got = [t for _, ids, n in sorted(pieces[r["doc_id"]]) for t in ids]
        assert got == want * (1 + (r["doc_id"] == 3)) or r["doc_id"] == 3 and sorted(got) == sorted(want * 2)
        assert {n for _, _, n in pieces[r["doc_id"]]} == {len(want)}
    for parts in full.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert pack(no_docs, tokenizer_file(VOCABULARY)).collect() == []


def test_uses_of_a_document_lie_apart(spark):
    # made-up texts, each used three times in a row
    rows = [(i, " ".join(f"w{i * 7 % 50 + j % 9}" for j in range(20 + i % 11))) for i in range(300) for _ in range(3)]
    pieces = pack(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), tokenizer_file(VOCABULARY), 256)
    starts = pieces.where("start = 0").groupBy("sequence_id", "doc_id").count()
    assert starts.where("count > 1").isEmpty()
    assert starts.count() == 900
