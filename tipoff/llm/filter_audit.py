"""What each quality filter removes, alone and behind the others.

Which filters a document fails is a bit mask, so a part of the corpus comes
down to one count per mask.  The survivors of every set of filters follow from
those counts by walking the sets in Gray code order: one filter is switched on
or off at a time, each mask keeps the number of active filters it fails, and
masks whose number leaves or returns to zero leave or join the survivors.
Any order of filters is then a path through the stored sets, and a step's
figures are the difference between two of them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tipoff.llm.tables import text_of
from tipoff.session import ship_package

#: Conditions under which a text fails, over ``text`` (null as empty) and its ``words``.
TEXT_RULES = {
    "A": "size(words) < 100",
    "B": "100 * size(array_distinct(words)) < 80 * size(words)",
    "C": "100 * char_length(regexp_replace(text, '[^A-Z]+', '')) > 10 * char_length(text)",
    "D": "text rlike '[#$%&*|]'",
}
#: The filter that a text fails if a document with a smaller id has the same one.
COPY_RULE = "E"


def mask_counts(docs: DataFrame, marks: DataFrame, rules: Mapping[str, str] = TEXT_RULES, part: str = "lang",
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How many documents of each part fail which filters.

    Returns ``part`` (null as empty), ``mask`` (bit i for the i-th of
    ``rules``, then one for copies), ``documents`` and, for every column of
    ``marks`` but ``id_col``, how many of these have a 1 there in any row of
    their id.  Null text counts as empty.  A null id comes after all others,
    and rows that share the smallest id are no copies of each other.
    """
    names = [c for c in marks.columns if c != id_col]
    texts = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                        text_of(text_col).alias("text"))
    texts = texts.withColumn("words", F.array_remove(F.split("text", r"[ \t-\r]+"), ""))
    mask = " + ".join(f"if({rule}, {1 << i}, 0)" for i, rule in enumerate(rules.values()))
    rows = texts.select("_id", "part", F.expr(mask).alias("mask"), F.unhex(F.sha2("text", 256)).alias("_digest"))
    marked = marks.groupBy(F.col(id_col).alias("_id")).agg(*[F.max((F.col(c) == 1).cast("int")).alias(f"_m{i}")
                                                             for i, c in enumerate(names)])
    flags = [f"_m{i}" for i in range(len(names))]
    # Joined and counted by id in one place; from here on a very common text is a few rows per task.
    same = [*flags, "part", "mask", "_digest"]
    counted = rows.join(marked, "_id", "left").groupBy("_id", *same).count()
    place = F.struct(F.col("_id").isNull().alias("last"), F.col("_id").alias("id"))
    groups = counted.groupBy(*same).agg(F.min(F.struct(place.alias("place"), "count")).alias("first"), F.sum("count").alias("n"))
    smallest = F.min("first.place").over(Window.partitionBy("_digest"))
    fresh = F.when(F.col("first.place") == smallest, F.col("first.count")).otherwise(0)
    split = groups.withColumn("fresh", fresh).select(*flags, "part", F.explode(F.array(
        F.struct("mask", F.col("fresh").alias("n")),
        F.struct((F.col("mask") + (1 << len(rules))).alias("mask"), (F.col("n") - F.col("fresh")).alias("n")))).alias("_c"))
    return split.where("_c.n > 0").groupBy("part", "_c.mask").agg(
        F.sum("_c.n").alias("documents"),
        *[F.sum(F.when(F.col(f) == 1, F.col("_c.n")).otherwise(0)).alias(c) for f, c in zip(flags, names)])


def survivors(masks: np.ndarray, counts: np.ndarray, n_filters: int) -> np.ndarray:
    """For every set of filters, as a bit mask, the sums of ``counts`` over the masks that pass it."""
    failures, left = np.zeros(len(masks), np.int64), counts.sum(0)
    states, active = np.zeros((1 << n_filters, counts.shape[1]), np.int64), 0
    states[0] = left
    for step in range(1, 1 << n_filters):
        switched = (step & -step).bit_length() - 1
        active ^= 1 << switched
        failing = (masks >> switched & 1).astype(bool)
        if active >> switched & 1:
            left = left - counts[failing & (failures == 0)].sum(0)
            failures += failing
        else:
            failures -= failing
            left = left + counts[failing & (failures == 0)].sum(0)
        states[active] = left
    return states


def audit_filters(counts: DataFrame, filters: Sequence[str]) -> DataFrame:
    """Every order of ``filters``, step by step, for each part of ``mask_counts``.

    Returns ``part``, ``filter_order``, ``step`` (from 1), ``kept`` after the
    step, ``removed`` in it, ``redundant`` (fails the filter, but was gone
    before), ``unique_fails`` (fails no other filter), ``<mark>_lost`` for
    each counted mark, and ``shapley``, what the filter removes summed over
    all orders.  The orders grow as the factorial of the filters; there is a
    row per order, step and part, whatever the size of the corpus.
    """
    ship_package(counts.sparkSession)
    marks = [c for c in counts.columns if c not in ("part", "mask", "documents")]
    lost = [f"{c}_lost" for c in marks]
    names = ["kept", "removed", "redundant", "unique_fails", *lost, "shapley"]
    orders = list(permutations(range(len(filters))))

    def steps(cells: pd.DataFrame) -> pd.DataFrame:
        masks = cells["mask"].to_numpy()
        documents = cells["documents"].to_numpy()
        states = survivors(masks, cells[["documents", *marks]].to_numpy(), len(filters))
        rows = []
        for order in orders:
            active = 0
            for step, f in enumerate(order, 1):
                gone = states[active] - states[active | 1 << f]
                active |= 1 << f
                failing = documents[masks >> f & 1 == 1].sum()
                rows.append((cells["part"].iloc[0], "".join(filters[i] for i in order), step, f, states[active][0], gone[0],
                             failing - gone[0], documents[masks == 1 << f].sum(), *gone[1:]))
        table = pd.DataFrame(rows, columns=["part", "filter_order", "step", "_f", *names[:-1]])
        table["shapley"] = table.groupby("_f")["removed"].transform("sum")
        return table.drop(columns="_f")

    schema = "part string, filter_order string, step int, " + ", ".join(f"`{c}` long" for c in names)
    return counts.groupBy("part").applyInPandas(steps, schema)
