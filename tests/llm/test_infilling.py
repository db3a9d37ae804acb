"""Rearranged texts: cuts against plain line splitting, and the round trip.  All texts are made up."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest

from tipoff.llm import infilling
from tipoff.llm.jobs import infilled_documents


@pytest.mark.parametrize("places,kind", [
    (np.arange(0, 60_000, 97), infilling._List),
    (np.flatnonzero(np.random.default_rng(1).random(60_000) < 0.4), infilling._Bitmap),
    (np.concatenate([np.arange(5, 9_000), np.arange(30_000, 65_536)]), infilling._Runs),
])
def test_places_are_found_by_rank(places, kind):
    # The same places once more two chunks on, with an empty chunk between.
    both = np.append(places, places + (2 << 16))
    found = infilling.PlaceSet(both)
    assert {type(c) for c in found.containers} == {kind}
    ranks = np.random.default_rng(2).permutation(len(both))
    assert (found.select(ranks) == both[ranks]).all()


def rearranged(text, doc_id, seed=7):
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text):
        return text, "plain", len(units), None, None
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    p, m, s = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    form = "spm" if h[3] % 100 < 50 else "psm"
    return (f"<S>{s}<P>{p}<M>{m}" if form == "spm" else f"<P>{p}<S>{s}<M>{m}"), form, len(units), len(p), len(m)


def test_texts_are_cut_at_lines_and_restored(spark, tmp_path):
    texts = [None, "", "\n", "\n\n\n", "one line", "a\nb\nc", "Ça\n漢字\n😀 x\n", "has <M> mark\nx", "<", "P>\nS>\n<", "\r\n" * 50_000, "x" * 200_000]
    rows = [(i if i % 7 else None, t, "x", "x", {"k": 1}) for i, t in enumerate(texts * 4)]
    table = spark.createDataFrame(rows, "doc_id long, text string, form string, `a.b` string, _row map<string, int>").repartition(3)
    made = infilling.fill_in_middle(table)
    assert made.columns == ["doc_id", "text", "a.b", "_row", "form", "n_lines", "prefix_chars", "middle_chars"]
    got = [(r["doc_id"], r["text"], r["form"], r["n_lines"], r["prefix_chars"], r["middle_chars"]) for r in made.collect()]
    want = []
    for i, t, *_ in rows:
        out, *rest = rearranged(t or "", i)
        want.append((i, None if t is None else out, *rest))
    assert sorted(got, key=repr) == sorted(want, key=repr)
    restored = made.select(infilling.original_text("text", "form").alias("t")).collect()
    assert sorted((r["t"] for r in restored), key=repr) == sorted((r[1] for r in rows), key=repr)
    assert infilling.fill_in_middle(table.limit(0)).count() == 0
    assert infilling.fill_in_middle(table, rate=0).where("form <> 'plain'").count() == 0
    table.write.parquet(f"{tmp_path}/documents.parquet")
    digests = sorted(hashlib.sha256((t or "").encode()).hexdigest() for _, t, *_ in rows)
    assert sorted(r["restored_sha256"] for r in infilled_documents(spark, str(tmp_path)).collect()) == digests
