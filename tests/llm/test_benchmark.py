"""Benchmark passages in documents against a plain search.  All texts are made up."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from tipoff.llm import decontamination
from tipoff.llm.jobs import benchmark_leaks

WORD = re.compile(r"[0-9a-z\x80-\U0010ffff]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def expected(docs, items, window):
    """Per document: words, words inside windows, items, longest match starting at each word."""
    runs = {}
    for item, text in items:
        w = words(text)
        for p in range(max(1, len(w) - window + 1) if w else 0):
            runs.setdefault(tuple(w[p : p + window]), set()).add(item or "")
    for text in docs:
        w, hit, found = words(text), set(), set()
        for run, of in runs.items():
            for p in range(len(w) - len(run) + 1):
                if tuple(w[p : p + len(run)]) == run:
                    hit.update(range(p, p + len(run)))
                    found |= of
        yield len(w), len(hit), sorted(found)


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(5)
    # Four words only, so that runs recur everywhere; then odd texts and repeated rows.
    text = lambda n: " ".join(rng.choice(["a", "B", "é", "7"]) + rng.choice(["", ",", "\n"]) for _ in range(n))
    docs = [text(rng.randrange(60)) for _ in range(60)] + [None, "", " ,\n", "lone", "x" * 100_000, "a b " * 30_000]
    items = [(f"i{n}", text(rng.randrange(14))) for n in range(25)] + [("i3", "lone!"), (None, "LONE"), ("n", None), ("e", ".")]
    items += items[:2]
    docs += docs[:2]
    return docs, items


@pytest.mark.parametrize("block_bytes", [1, 1 << 20])
def test_windows_match_a_plain_search(spark, tables, block_bytes):
    docs, items = tables
    table = spark.createDataFrame([(i, t, {"k": "v"}, "x") for i, t in enumerate(docs)],
                                  "doc_id long, text string, items map<string, string>, `a.b` string").repartition(3)
    bench = spark.createDataFrame(items if block_bytes > 1 else items[:4] + items[-6:], "item_id string, text string").coalesce(1)
    found = decontamination.find_passages(table, bench, window=6, block_bytes=block_bytes)
    assert found.columns == ["doc_id", "text", "a.b", "n_words", "n_hit", "matches", "items"]
    rows = sorted(found.collect(), key=lambda r: r["doc_id"])
    want = list(expected(docs, [tuple(r) for r in bench.collect()], 6))
    assert [(r["n_words"], r["n_hit"], r["items"]) for r in rows] == want
    for r in rows:
        covered = {p for m in r["matches"] for p in range(m["start"], m["start"] + m["length"])}
        assert len(covered) == r["n_hit"] and all(0 <= p < r["n_words"] for p in covered)
    clean = decontamination.remove_contaminated(table, bench, window=6)
    assert clean.columns == table.columns and clean.count() == sum(not n_hit for _, n_hit, _ in expected(docs, [tuple(r) for r in bench.collect()], 6))


def test_matches_are_the_longest(spark):
    item = "one two three four five six seven eight nine ten eleven twelve"
    docs = spark.createDataFrame([(1, f"zero {item.upper()} thirteen {item[4:]}"), (2, item[8:] + " " + item[:8])], "doc_id long, text string")
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = {r["doc_id"]: [tuple(m) for m in r["matches"]] for r in decontamination.find_passages(docs, bench).collect()}
    assert found == {1: [(1, 12), (14, 11)], 2: [(0, 10)]}


def test_suffixes_are_sorted():
    rng = np.random.default_rng(3)
    for _ in range(20):
        n = int(rng.integers(2, 80))
        words = np.arange(n) + 2 * n
        starts = np.flatnonzero(rng.random(n - 1) < 0.9)
        words[starts] = rng.integers(0, 2, len(starts))
        order = decontamination.suffix_array(words, starts, n)
        assert order.tolist() == sorted(starts.tolist(), key=lambda i: words[i:].tolist())


def test_nothing_to_find(spark, sf_small):
    docs = spark.createDataFrame([(1, "some words"), (None, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [(r["n_words"], r["n_hit"], r["items"]) for r in decontamination.find_passages(docs, none).orderBy("n_words").collect()] == [
        (0, 0, []), (2, 0, [])]
    assert decontamination.find_passages(docs.limit(0), docs.withColumnRenamed("doc_id", "item_id")).count() == 0
    report = benchmark_leaks(spark, sf_small)
    assert report.count() == spark.read.parquet(f"{sf_small}/documents.parquet").count()
    assert report.where("contaminated <> (n_items > 0)").count() == 0
