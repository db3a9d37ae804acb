"""Filter interactions against counting every order document by document.  All texts are made up."""

from __future__ import annotations

import itertools
import re

from tipoff.llm import filter_audit
from tipoff.llm.jobs import filter_interactions

FILTERS = "ABCDE"


def failed(text, copy):
    words = re.findall(r"[^ \t-\r]+", text)
    tests = (len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
             bool(re.search("[#$%&*|]", text)), copy)
    return {f for f, test in zip(FILTERS, tests) if test}


def expected(rows, good, toxic):
    first = {}
    for i, text, _ in rows:
        first[text or ""] = min(first.get(text or "", (True, 0)), (i is None, i or 0))
    parts = {}
    for i, text, lang in rows:
        parts.setdefault(lang or "", []).append((failed(text or "", (i is None, i or 0) > first[text or ""]), i in good, i in toxic))
    for part, docs in parts.items():
        out, removed = [], dict.fromkeys(FILTERS, 0)
        for order in itertools.permutations(FILTERS):
            left = docs
            for step, f in enumerate(order, 1):
                gone, left = [d for d in left if f in d[0]], [d for d in left if f not in d[0]]
                removed[f] += len(gone)
                out.append((f, (part, "".join(order), step, len(left), len(gone), sum(f in d[0] for d in docs) - len(gone),
                                sum(d[0] == {f} for d in docs), sum(d[1] for d in gone), sum(d[2] for d in gone))))
        yield from (row + (removed[f],) for f, row in out)


def test_every_order_matches_a_plain_count(spark, tmp_path):
    many = " ".join(f"word{i}" for i in range(120))
    texts = [None, "", "short", many, many, many + " $5", many.upper(), "same " * 150, "same " * 150, "Ça va? " * 40, "x" * 100_000, many, many]
    rows = [(i, t, (None, "", "en", "de")[i % 4]) for i, t in enumerate(texts)] + [(None, many, "en"), (None, "alone", "en"), (3, many, "de")]
    rows.append(rows[7])
    spark.createDataFrame([(*r, "x", "x") for r in rows], "doc_id long, text string, lang string, words string, part string").write.parquet(
        f"{tmp_path}/documents.parquet")
    labels = [(3, 1, 0), (3, 0, 1), (7, None, 1), (4, 1, None), (99, 1, 1), (None, 1, 1)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    table = filter_interactions(spark, str(tmp_path))
    assert table.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert sorted(map(tuple, table.collect())) == sorted(expected(rows, {3, 4}, {3, 7}))


def test_other_rules_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "a", "x"), (2, "b", "x"), (3, "a", "y")], "doc_id long, text string, source string")
    marks = spark.createDataFrame([], "doc_id long, seen int")
    counts = filter_audit.mask_counts(docs, marks, {"b": "text = 'b'"}, part="source")
    assert {tuple(r) for r in counts.collect()} == {("x", 0, 1, 0), ("x", 1, 1, 0), ("y", 2, 1, 0)}
    assert filter_audit.audit_filters(counts, ["b", "copy"]).where("part = 'x' and step = 1").count() == 2
    assert filter_audit.audit_filters(filter_audit.mask_counts(docs.limit(0), marks, part="source"), FILTERS).count() == 0
