"""Ranked word search, source divergence and the address filter against plain restatements."""

from __future__ import annotations

import os
import re
from collections import Counter
from importlib.resources import files

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from deskpulse.llm import lexical_search, source_divergence, url_filter
from tests.llm.rows import documents, odd_texts


def expected(name, **tables):
    con = duckdb.connect()
    for table, rows in tables.items():
        con.register(table, rows.toArrow()) if hasattr(rows, "toArrow") else con.execute(
            f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{rows}')")
    return Counter(con.execute((files("deskpulse.llm") / f"{name}.sql").read_text()).fetchall())


def test_search_matches_sql_on_stored_tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    tables = {t: f"{folder}/{t}.parquet" for t in ("documents", "benchmark")}
    assert Counter(map(tuple, lexical_search.benchmark_matches(spark, folder).collect())) == expected(
        "lexical_search", **tables)


def test_search_over_odd_texts(spark, monkeypatch):
    texts = odd_texts(200) + ["b a the", "a b", "a b"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").withColumn("score", F.lit("x"))
    items = spark.createDataFrame([(1, "A b, the"), (2, None), (3, "nowhere"), (4, "日本語 a\u00e9")],
                                  "item_id bigint, text string")
    want = expected("lexical_search", documents=docs.select("doc_id", "text"), benchmark=items)
    assert want and Counter(map(tuple, lexical_search.rank_documents(docs, items).collect())) == want
    # Many passes over the documents give the same answers.
    monkeypatch.setattr(lexical_search, "TERMS_PER_PASS", 2)
    assert Counter(map(tuple, lexical_search.rank_documents(docs, items).collect())) == want


def test_search_without_keys_or_rows(spark):
    docs = documents(spark, ["red fox", "red fox", "blue"])
    items = spark.createDataFrame([(7, "red"), (7, "fox"), (None, "blue")], "item_id int, text string")
    found = lexical_search.rank_documents(docs, items).collect()
    assert [(r.item_id, r["rank"], r.doc_id) for r in found] == [(7, 1, 0), (7, 2, 1)]
    assert lexical_search.rank_documents(docs.limit(0), items).count() == 0
    assert lexical_search.rank_documents(docs, items.limit(0)).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_ball_tree_loses_none_of_the_best(monkeypatch, seed):
    monkeypatch.setattr(lexical_search, "LEAF", 4)
    rng = np.random.default_rng(seed)
    values = rng.integers(0, 1_000_000, (30, 300)) * (rng.random((30, 300)) < 0.2)
    weights = rng.integers(0, 20_000, 30)
    tree = lexical_search.BallTree(values.astype(np.float32), weights)
    for _ in range(50):
        terms = rng.choice(30, rng.integers(1, 8), replace=False)
        scores = weights[terms] @ values[terms]
        documents, found = tree.search(terms, weights[terms], 1, 10)
        assert (scores[documents] == found).all() and len(set(documents)) == len(documents)
        best = np.sort(scores[scores > 0])[::-1][:10]
        assert (np.sort(found)[::-1][:10] == best).all()
        if len(best):
            assert set(np.flatnonzero(scores >= best[-1])) <= set(documents)


def test_divergence_matches_sql_on_stored_tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    found = source_divergence.document_source_divergence(spark, folder).collect()
    assert Counter(map(tuple, found)) == expected("source_divergence", documents=f"{folder}/documents.parquet")


def test_divergence_of_small_groups(spark):
    # Made-up words: 70 common terms fill two bitmaps; one source has none of them, one language no common term.
    terms = [f"w{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(70)]
    rows = [("xx", "one", " ".join(terms))] * 31 + [("xx", "two", "waa WAA, waa-wab")] * 3 + [
        ("xx", None, None), ("xx", "odd", "12 ..."), (None, "one", "alone"), (None, "two", "")]
    docs = spark.createDataFrame([(i, *r, "x") for i, r in enumerate(rows)],
                                 "doc_id bigint, lang string, source string, text string, value string")
    found = Counter(map(tuple, source_divergence.source_divergence(docs).collect()))
    assert found == expected("source_divergence", documents=docs)
    assert ("", "one", "pair", "two", 0, 1) in found
    assert source_divergence.source_divergence(docs.limit(0)).count() == 0


def plain_parts(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    return ("".join(c.lower() if "A" <= c <= "Z" else c for c in found[1]), found[2]) if found else ("", "")


def plain_rule(host, path):
    fits = [r for r, _ in url_filter.RULES
            if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0])) and path.startswith(r[r.index("/"):])]
    return max(fits, key=len, default=None)


def test_rules_and_parts_of_odd_addresses(spark):
    urls = [None, "", "no address", "http://", "http://COM/", "https://example.com", "https://example.com/en/1",
            "http://WWW.Example.com/en/", "http://m.www.example.com/en/?a#b", "http://notexample.com/en/x",
            "ftp://a.net/es/", "http://a.net/es", "http://net/fr/1", "x://y://z/en/", "http://a.org?x=/en/",
            "http://É.com/É\n/x", "http://a.com:80/en/", "http://a.net/" + "y" * 100_000, "http://b.org/1", "http://b.org/1"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)] + [(None, "http://c.org", "x")],
                                  "page_id bigint, url string, host string")
    weights = [0.0] * (url_filter.WEIGHTS + 1)
    found = url_filter.judge_urls(pages, weights).collect()
    assert len(found) == len(urls) + 1
    for row in found:
        if row.page_id is not None:
            host, path = plain_parts(urls[row.page_id])
            rule = plain_rule(host, path)
            assert (row.host, row.path, row.rule) == (host, path, rule), urls[row.page_id]
            assert row.verdict == dict(url_filter.RULES).get(rule, "allow")


def test_learned_verdicts_hold_for_unseen_addresses(spark):
    weights = url_filter.train(url_filter.labelled_examples(spark))
    # Made up for the test; no host stands in the labelled table.
    bad = ["http://casino-night.example.org/en/1", "https://m.royal-casino.example.net/de/5",
           "http://cheap-pills-now.example.org/", "https://adult-movies.example.net/en/3"]
    good = ["http://www.history-forum.example.org/en/1", "https://m.garden-club.example.net/de/5",
            "http://river-museum.example.org/", "https://weather-maps.example.net/en/3"]
    pages = spark.createDataFrame(list(enumerate(bad + good)), "page_id bigint, url string")
    found = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, weights).collect()}
    assert [found[i] for i in range(8)] == ["block"] * 4 + ["allow"] * 4


def test_training_without_rows_allows_everything(spark):
    assert set(url_filter.train(url_filter.labelled_examples(spark).limit(0))) == {0.0}
