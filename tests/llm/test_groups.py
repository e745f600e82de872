"""Similarity, repeats, fingerprints and classifiers against brute-force versions on small made-up rows."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from deskpulse.llm import fingerprints, language, near_vectors, ngram_join, repeats, toxicity
from deskpulse.llm.samples import held_out
from tests.llm.rows import ODD_TEXTS, documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def corpus() -> list[str | None]:
    """Made-up texts with exact copies, near copies, shared passages and runs of one word."""
    rnd = random.Random(4)

    def text(n):
        return " ".join(f"w{rnd.randrange(5000)}" for _ in range(n))

    shared = text(45)
    texts: list[str | None] = [text(rnd.randrange(1, 150)) for _ in range(60)]
    texts += [f"{text(30)}\n{shared} {text(20)}" for _ in range(12)] + ["so " * 70, "so " * 33]
    base = text(400).split()
    for i in range(8):
        edited = list(base)
        for _ in range(3 * i):
            edited[rnd.randrange(len(edited))] = "edit"
        texts += [" ".join(edited)] * 2
    return texts + ODD_TEXTS


def smallest_reachable(links: dict[int, set[int]]) -> dict[int, int]:
    found: dict[int, int] = {}
    for start in sorted(links):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in found:
                found[node] = start
                stack += links[node]
    return found


def edited_chain() -> list[str]:
    """Made-up texts that each differ from the one before in a word or in a longer stretch."""
    rnd = random.Random(9)
    words = [f"c{rnd.randrange(9000)}" for _ in range(300)]
    texts = []
    for i in range(60):
        for at in rnd.sample(range(300), 12 if i % 7 == 0 else rnd.randrange(1, 8)):
            words[at] = f"e{i}x{at}"
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("block_sets", [ngram_join.BLOCK_SETS, 6])
def test_ngram_groups_equal_all_pairs(spark, monkeypatch, block_sets):
    monkeypatch.setattr(ngram_join, "BLOCK_SETS", block_sets)
    texts = corpus() + edited_chain()
    sets = []
    for t in texts:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    links = {i: {j for j, b in enumerate(sets) if i != j and a and 100 * len(a & b) >= 85 * len(a | b)}
             for i, a in enumerate(sets)}
    want = smallest_reachable(links)
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").withColumn("n", F.lit("x"))
    rows = ngram_join.similar_documents(df, count_links=True).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in rows} == {
        i: (len(s), want[i], len(links[i])) for i, s in enumerate(sets)}
    assert len(rows) == len(texts)


def test_removed_words_equal_a_scan_of_all_windows(spark):
    texts = corpus()
    seen, want = set(), {}
    for key, text in enumerate(texts):
        words = WORD.findall(text or "")
        cut = [False] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            if window in seen:
                cut[i:i + 20] = [True] * 20
            seen.add(window)
        want[key] = (text, " ".join(w for w, c in zip(words, cut, strict=True) if not c), len(words), sum(cut))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").withColumn("kept", F.lit(1))
    rows = repeats.without_repeats(df.repartition(3)).collect()
    assert {r.doc.doc_id: (r.doc.text, r.kept, r.n_words, r.n_removed) for r in rows} == want


def test_vector_groups_equal_all_pairs(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((60, 16))
    near = [base[i % 5] + 0.1 * rng.standard_normal(16) for i in range(40)]
    vectors = [*base, *near, base[7], 3 * base[7]]
    unit = np.array([v / np.linalg.norm(v) for v in vectors])
    close = unit @ unit.T >= 0.9
    np.fill_diagonal(close, False)
    want = smallest_reachable({i: set(np.flatnonzero(row).tolist()) for i, row in enumerate(close)})
    odd = [None, [0.0] * 16, [float("nan")] * 16, [float("inf")] * 16, [None] * 16]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)] + [(1000 + i, v) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    assert near_vectors.near_vectors(table.filter("false")).count() == 0
    got = near_vectors.near_vectors(table).collect()
    expected = {i: (int(close[i].sum()), want[i], want[i] == i) for i in range(len(vectors))}
    expected |= {1000 + i: (0, 1000 + i, True) for i in range(len(odd))}
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == expected


def test_all_links_within_a_crowded_topic(spark, monkeypatch):
    """Half of the vectors have a mutual cosine of about 0.7, which hides the few pairs above 0.9 among them."""
    monkeypatch.setattr(near_vectors, "BLOCK_VECTORS", 500)
    rng = np.random.default_rng(5)

    def unit(x):
        return x / np.linalg.norm(x, axis=-1, keepdims=True)

    spread = unit(rng.standard_normal((30_000, 64)))
    spread[:15_000] = unit(0.7 ** 0.5 * unit(rng.standard_normal(64)) + 0.3 ** 0.5 * spread[:15_000])
    aside = rng.standard_normal((1000, 64))
    aside = unit(aside - (aside * spread[:1000]).sum(axis=1, keepdims=True) * spread[:1000])
    vectors = np.concatenate([spread, 0.905 * spread[:1000] + (1 - 0.905 ** 2) ** 0.5 * aside])
    links: dict[int, set[int]] = {i: set() for i in range(len(vectors))}
    for start in range(0, len(vectors), 1000):
        for a, b in np.argwhere(vectors[start:start + 1000] @ vectors.T >= 0.9).tolist():
            if start + a != b:
                links[start + a].add(b)
    want = smallest_reachable(links)
    table = pa.table({"vec_id": np.arange(len(vectors)), "embedding": list(vectors)})
    got = near_vectors.near_vectors(spark.createDataFrame(table).repartition(8)).collect()
    assert sum(map(len, links.values())) >= 2000
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {i: (len(o), want[i]) for i, o in links.items()}


def test_vectors_of_several_lengths_copies_and_repeated_keys(spark):
    rows = [(5, [1.0, 0.0], "a"), (3, [2.0, 0.0], "b"), (7, [1.0, 0.0], "c"), (1, [1.0, 0.0, 0.0], "d"),
            (2, [1.0, 0.1, 0.0], "e"), (9, [0.0, 1.0], "f"), (9, [0.0, -1.0], "g"), (None, [1.0, 0.0], "h"), (11, [], "i")]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, component_id string")
    got = sorted((r.vec_id or 0, r.n_links, r.component_id, r.kept) for r in near_vectors.near_vectors(table).collect())
    assert got == [(0, 0, None, True), (1, 1, 1, True), (2, 1, 1, False), (3, 2, 3, True), (5, 2, 3, False),
                   (7, 2, 3, False), (9, 0, 9, True), (9, 0, 9, True), (11, 0, 11, True)]


def test_each_document_stands_beside_the_next(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "RANGE_ROWS", 7)
    texts = corpus()
    df = spark.createDataFrame([(3 * i, t) for i, t in enumerate(texts)], "doc_id bigint, text string")
    rows = {r.doc_id // 3: r for r in fingerprints.beside_next(df).collect()}
    assert len(rows) == len(texts)
    for i in range(len(texts)):
        assert rows[i].next_text == (texts[i - 1] or "") and rows[i].next_fingerprint == rows[(i or len(texts)) - 1].fingerprint
    by_text = {}
    for i, text in enumerate(texts):
        assert by_text.setdefault(text or "", rows[i].fingerprint) == rows[i].fingerprint


def test_likeness_of_edited_texts_without_spaces(spark):
    """Made-up texts of 300 to 50,000 characters, each beside itself with one letter changed and beside another."""
    rnd = random.Random(3)
    rows = []
    for n in (300, 2000, 50_000):
        for gap in ("", "\n"):
            one, other = (gap.join("".join(chr(rnd.randrange(0x4E00, 0x9000)) for _ in range(n // 10)) for _ in range(10))
                          for _ in range(2))
            rows.append((one, one[:n // 2] + "x" + one[n // 2 + 1:], other))
    found = spark.createDataFrame(rows, "one string, edited string, other string")
    for name in found.columns:
        found = fingerprints.with_fingerprint(found, name, f"{name}_print")
    for row in found.select(fingerprints.likeness(F.col("one_print"), F.col("edited_print")).alias("edited"),
                            fingerprints.likeness(F.col("one_print"), F.col("other_print")).alias("other")).collect():
        assert row.edited > 0.9 and row.other < 0.1


def test_anchors_show_where_a_shared_passage_stands(spark):
    rnd = random.Random(6)
    one, other, passage = ([f"w{rnd.randrange(10**6)}" for _ in range(n)] for n in (20_000, 30_000, 60))
    one[7000:7000], other[21_000:21_000] = passage, passage
    rows = spark.createDataFrame([(" ".join(one),), (" ".join(other),)], "text string")
    places = [{anchor: at for at, anchor in enumerate(r.print_words) if anchor is not None}
              for r in fingerprints.with_fingerprint(rows, "text", "print").collect()]
    first, second = sorted(places, key=len)
    shared = [(first[a], second[a]) for a in first.keys() & second.keys()]
    inside = [(a, b) for a, b in shared if b - a == 14_000]
    assert len(inside) >= 15 and all(7000 <= a < 7060 for a, _ in inside)


def test_maximal_segments():
    # Scores 3 -1 -1 2 -1 -1 -1 -1 1: the 2 doesn't make up for the way from the 3.
    assert toxicity.maximal_segments([(0, 3.0), (3, 2.0), (8, 1.0)], 1.0) == [(0, 1, 3.0), (3, 4, 2.0), (8, 9, 1.0)]
    # Scores 3 -1 4: together they are worth more than either.
    assert toxicity.maximal_segments([(0, 3.0), (2, 4.0)], 1.0) == [(0, 3, 6.0)]
    assert toxicity.maximal_segments([], 1.0) == []


def test_classifiers_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    found = language.document_languages(spark, folder).join(docs, "doc_id").filter("held_out")
    assert found.filter("lang = lang_pred").count() >= 0.98 * found.count()
    rated = toxicity.document_toxicity(spark, folder).join(docs, "doc_id").join(labels, "doc_id")
    english = rated.filter("held_out and lang = 'en'")
    assert english.filter("toxic = predicted").count() >= 0.95 * english.count()


@pytest.mark.parametrize("job", [ngram_join.similar_documents, repeats.without_repeats, fingerprints.beside_next,
                                 lambda d: language.identify(d, language.train(d.withColumn("lang", F.lit("en")))),
                                 lambda d: toxicity.score_texts(d, toxicity.ToxicityModel())])
def test_odd_and_empty_tables(spark, job):
    docs = documents(spark, ODD_TEXTS)
    assert job(docs).count() == docs.count()
    assert job(docs.filter("false")).count() == 0


def test_held_out_rule(spark):
    import zlib

    rows = spark.range(100).select("id", held_out("id").alias("held")).collect()
    assert all(r.held == (zlib.crc32(str(r.id).encode()) % 4 == 2) for r in rows)
