"""Token operators against the tokenizer libraries themselves, and exact round trips."""

from __future__ import annotations

import math
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from deskpulse.llm import packing, token_counts, token_shards
from deskpulse.llm.pieces import PieceMemo, split_words
from deskpulse.llm.tokenizers_io import json_coder, json_tokenizer, tokenizer_path
from deskpulse.llm.wavelet import Shard, build_shard
from deskpulse.session import new_run_dir
from tests.llm.rows import documents, odd_texts


def content(name):
    with open(tokenizer_path(name), "rb") as file:
        return file.read()


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_token_counts_equal_the_library(spark):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))
    rows = token_counts.with_token_counts(documents(spark, odd_texts())).collect()
    texts = [*odd_texts(), "no key", "again"]
    want = [(len((t or "").encode()), len(model.encode(t or ""))) for t in texts]
    assert [(r.n_bytes, r.n_tokens) for r in rows] == want


def test_wavelet_queries_equal_a_plain_array():
    rng = np.random.default_rng(3)
    for top, n in ((50_000, 70_000), (3, 200), (1, 5), (70_000, 40_000)):
        ids = np.minimum(rng.zipf(1.3, n), top).astype(np.uint32)
        shard = Shard(build_shard(ids, np.array([7, 9]), np.array([n - 1, 1])))
        assert (shard.ids() == ids).all()
        for position in rng.integers(0, n, 40).tolist():
            token = int(ids[position])
            assert shard.access(position) == token
            assert shard.count(token, position) == int((ids[:position] == token).sum())
            assert shard.find(token, shard.count(token, position)) == position
        assert shard.count(top + 1) == 0
        with pytest.raises(IndexError):
            shard.find(top + 1, 0)
    assert len(Shard(build_shard(np.empty(0, np.uint32), np.empty(0, np.int64), np.empty(0, np.int64))).ids()) == 0


def test_shards_hold_every_document_in_key_order(spark):
    tokenizer = json_tokenizer(content("byte_bpe_50k.json"))
    docs = documents(spark, odd_texts())
    written = token_shards.write_shards(docs, new_run_dir(spark, "shards"), shard_ids=500)
    got = sorted(map(tuple, token_shards.read_shards(written).collect()), key=lambda r: r[1])
    rows = sorted(((r.doc_id, r.text) for r in docs.collect()),
                  key=lambda r: (r[0] is not None, r[0], r[1] is not None, r[1]))
    start, want = 0, []
    for key, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((key, start, len(ids), crc(ids)))
        start += len(ids)
    assert got == want


def test_packed_pieces_cover_every_id_once(spark):
    tokenizer = json_tokenizer(content("word_bpe_49k.json"))
    docs = documents(spark, odd_texts()).filter("doc_id > 0")
    stream = packing.write_token_stream(docs, new_run_dir(spark, "stream"))
    pieces = packing.cut_sequences(stream, length=64).collect()
    ids = {r.doc_id: [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1] for r in docs.collect()}
    place, seen = {}, dict.fromkeys(ids, 0)
    for p in pieces:
        part = ids[p.doc_id][p.start:p.start + p.length]
        assert crc(part) == p.ids_crc32 and p.doc_tokens == len(ids[p.doc_id]) and p.offset + p.length <= 64
        seen[p.doc_id] += len(part)
        place[p.sequence_id * 64 + p.offset] = p.length
    assert seen == {k: len(v) for k, v in ids.items()}
    at = 0
    while at in place:
        at += place[at]
    assert at == sum(map(len, ids.values()))


def test_words_are_the_same_piece_before_any_mark():
    texts = ["Fin, fin; fin: 12.5", "", "fin? Año, año! да. <fin>", " fin\nfin"]
    counts, pieces, index = split_words(pa.array(["x", *texts], pa.large_string())[1:])
    found = iter([pieces[i] for i in index])
    parts = [[next(found) for _ in range(n)] for n in counts]
    assert ["".join(p) for p in parts] == texts and len(set(pieces)) == len(pieces)
    assert parts[0] == ["Fin", ",", " fin", ";", " fin", ":", " 12", ".5"]
    assert parts[2] == ["fin", "?", " Año", ",", " año", "!", " да", ".", " <fin", ">"]


def test_a_known_piece_is_looked_up_once():
    class Piece(str):
        lookups = 0

        def __hash__(self):
            Piece.lookups += 1
            return super().__hash__()

    added = []
    memo = PieceMemo(added.extend, added.clear)
    assert memo.rows(["a", "b", "a", "c"]).tolist() == [0, 1, 0, 2]
    assert memo.rows([Piece(p) for p in "cabba"]).tolist() == [2, 0, 1, 1, 0]
    assert Piece.lookups == 5
    assert memo.rows(["d", "a", "d"]).tolist() == [3, 0, 3] and added == ["a", "b", "c", "d"]


@pytest.mark.parametrize(("file", "spaced"), [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_words_with_marks_are_coded_as_in_whole_texts(file, spaced):
    tokenizer = json_tokenizer(content(file))
    rnd = random.Random(6)
    # Made-up words from marks, letters and digits at which a cut could change the tokens.
    marks = [chr(i) for i in range(33, 127)] + ["\n", "\n\n", "\t", "²", "½", "é", "e\u0301", "\u0338", "İ", "Σ", "ß", "日",
                                              "'s", "'ll", "word", "The", "<|endoftext|>", "_"]
    texts = [" ".join("".join(rnd.choices(marks, k=rnd.randrange(1, 7))) for _ in range(8)) for _ in range(3000)]
    ids, sizes = json_coder(content(file), spaced).encode(pa.array(texts, pa.large_string()))
    want = [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    assert sizes.tolist() == [len(w) for w in want]
    assert ids.tolist() == [i for w in want for i in w]


@pytest.mark.parametrize(("file", "spaced"), [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_special_strings_inside_texts_are_coded_as_by_the_library(file, spaced):
    # Made-up texts with the strings that stand for special tokens.
    texts = ["a<|endoftext|>b, c", "<|startoftext|>", "word<|endoftext |> x|>", "<|endoftext|>. <|endoftext|>"]
    ids, sizes = json_coder(content(file), spaced).encode(pa.array(texts, pa.large_string()))
    whole = [e.ids for e in json_tokenizer(content(file)).encode_batch(texts, add_special_tokens=False)]
    assert sizes.tolist() == list(map(len, whole)) and ids.tolist() == sum(whole, [])
