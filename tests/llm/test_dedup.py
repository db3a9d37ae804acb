"""Deduplication operators against brute-force versions on small made-up texts."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash

from tipoff.llm import exact_dedup, simhash, substring_dedup
from tipoff.llm.components import smallest_reachable

WORD = re.compile("[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, n_words string"


def _texts() -> list[tuple]:
    """Made-up documents: shared passages, copies, null, empty, repetitive and accented ones."""
    rng = random.Random(5)
    words = [f"w{i}é" if i % 7 == 0 else f"W{i}" for i in range(400)]
    draw = lambda n: [rng.choice(words) for _ in range(n)]
    passage, rows = draw(70), []
    for i in range(40):
        body = draw(rng.randint(0, 120))
        if i % 3 == 0:
            at = rng.randint(0, len(body))
            body[at:at] = passage[rng.randint(0, 15):]
        rows.append(" ".join(body) if i % 2 else " \n" + "\t ".join(body) + " ")
    rows += [None, None, "", "  ", rows[3], rows[3], rows[6], "again " * 130, "again " * 90, "one", "one two"]
    near = draw(300)
    rows += [" ".join(near), " ".join(near[:150] + ["other"] + near[151:])]
    rng.shuffle(rows)
    return [(i, t, "en", "x") for i, t in enumerate(rows)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_texts(), SCHEMA).repartition(5).cache()


def test_copies_point_to_the_largest_id(docs):
    texts = {i: t or "" for i, t, *_ in _texts()}
    got = {r["doc_id"]: r for r in exact_dedup.copy_groups(docs, salts=3).collect()}
    for i, text in texts.items():
        group = [j for j, t in texts.items() if t == text]
        assert (got[i]["keep_id"], got[i]["group_size"], got[i]["kept"]) == (max(group), len(group), i == max(group))
        assert got[i]["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    kept = exact_dedup.distinct_documents(docs.union(docs), salts=3)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({r["keep_id"] for r in got.values()})


def test_repeated_windows_are_removed(docs):
    seen, want = set(), {}
    for i, text, *_ in _texts():
        words, gone, own = WORD.findall(text or ""), set(), set()
        for k in range(len(words) - 49):
            window = tuple(words[k : k + 50])
            gone |= set(range(k, k + 50)) if window in seen else set()
            own.add(window)
        seen |= own
        want[i] = (len(words), len(gone), [w for k, w in enumerate(words) if k not in gone])
    out = substring_dedup.remove_repeats(docs)
    assert out.columns == ["doc_id", "text", "lang", "n_words", "n_removed"]
    texts = {i: t for i, t, *_ in _texts()}
    for r in out.collect():
        assert (r["n_words"], r["n_removed"], WORD.findall(r["text"] or "")) == want[r["doc_id"]]
        assert r["n_removed"] or r["text"] == texts[r["doc_id"]]
    assert sum(n for _, n, _ in want.values()) > 500


def test_cover_holds_every_difference():
    differences = {(a - b) % substring_dedup.PERIOD for a in substring_dedup.COVER for b in substring_dedup.COVER}
    assert differences == set(range(substring_dedup.PERIOD))


def _print(text: str) -> int:
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text))
    runs = [" ".join(words[k : k + 3]) for k in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(docs):
    prints = {i: _print(t or "") for i, t, *_ in _texts()}
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (f"{prints[i]:016x}", group[i]) for i in prints}


def test_groups_stay_apart_whatever_ids_they_share(spark):
    # Made-up texts: three pairs of near copies, unlike each other; two first texts have no id, the third has a taken one.
    rng = random.Random(6)
    rows = []
    for first, second in ((None, 10), (None, 20), (20, 5)):
        words = [f"w{rng.randrange(5000)}" for _ in range(400)]
        near = (" ".join(words[:k] + ["other"] + words[k + 1 :]) for k in range(400))
        near = next(t for t in near if 1 <= (_print(t) ^ _print(" ".join(words))).bit_count() <= 3)
        rows += [(first, " ".join(words)), (second, near)]
    got = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    groups = {r["fingerprint"]: r["component_id"] for r in got}
    assert [groups[f"{_print(t):016x}"] for _, t in rows] == [10, 10, 20, 20, 5, 5]
    none = simhash.near_duplicates(spark.createDataFrame([(None, t) for _, t in rows[:2]], "doc_id long, text string"))
    assert [r["component_id"] for r in none.collect()] == [None, None]


def test_tree_search_finds_every_close_pair(spark):
    # Made-up fingerprints: random ones, and chains of neighbours two bits apart.
    rng = np.random.default_rng(4)
    values = list(rng.integers(0, 1 << 64, 3000, dtype=np.uint64))
    for _ in range(600):
        values.append(values[rng.integers(len(values))] ^ np.uint64(1 << int(rng.integers(64)) | 1 << int(rng.integers(64))))
    values = np.unique(np.array(values, np.uint64))
    rows = [(int(v), i) for i, v in enumerate(values.view(np.int64))]
    table = spark.createDataFrame(rows, "_print long, _first long")
    groups = {r["node"]: r["smallest"] for r in smallest_reachable(simhash.close_links(table, shard_rows=100)).collect()}
    want = np.arange(len(values))
    close = np.bitwise_count(values[:, None] ^ values) <= 3
    while (low := np.array([want[c].min() for c in close])).tolist() != want.tolist():
        want = low
    assert [groups.get(i, i) for i in range(len(values))] == want.tolist()
    small = simhash._link_close(values, np.arange(len(values)), np.arange(0), 3)
    assert small.of(np.arange(len(values))).tolist() == want.tolist()


def test_no_task_gets_more_visitors_than_a_slice(spark):
    # Made-up fingerprints in a deep tree, where shards have far more visitors than rows at home.
    values = np.unique(np.random.default_rng(3).integers(0, 1 << 64, 20_000, dtype=np.uint64))
    table = spark.createDataFrame([(int(v), i) for i, v in enumerate(values.view(np.int64))], "_print long, _first long")
    dealt = simhash._dealt(table, simhash._tree(values[:5000], 7), 3, 400).toPandas()
    visitors = dealt[~dealt["home"]].groupby(["shard", "slice"]).size()
    assert visitors.max() < 1.3 * 400 and len(visitors) > 3 * dealt["shard"].nunique()
    copies = dealt[dealt["home"]].groupby(["shard", "_print"])["slice"].nunique().reset_index()
    assert copies["slice"].tolist() == dealt.groupby("shard")["slice"].nunique()[copies["shard"]].tolist()


def test_copies_with_columns_that_have_no_order(spark):
    rows = [(1, "a", {"k": 1}), (2, "a", {"k": 2}), (None, None, None), (None, "", {"k": 3})]
    table = spark.createDataFrame(rows, "doc_id long, text string, tags map<string, int>")
    kept = exact_dedup.distinct_documents(table).collect()
    assert len(kept) == 2 and (2, "a", {"k": 2}) in [tuple(r) for r in kept]


def test_empty_table(docs):
    none = docs.limit(0)
    for run in (exact_dedup.copy_groups, exact_dedup.distinct_documents, substring_dedup.remove_repeats, simhash.near_duplicates):
        assert run(none).count() == 0
