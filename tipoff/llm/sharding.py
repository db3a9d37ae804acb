"""Splitting documents into shards of nearly equal size, equal texts together.

Texts that take a good part of a shard are few; they are placed first, the
largest where most room is left.  The others lie on one line in the order of
their hash.  A size-weighted sample of keys gives the quantile boundaries of
its ranges, overfull ranges are subdivided, and running sizes inside each,
offset by the exact totals of those before it, show at which keys the line
has to be cut so that every shard is filled up to the same level.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tipoff.llm.tables import stored, text_of, uniform

RANGES_PER_SHARD = 16
SAMPLE_ROWS = 40_000
ROWS_PER_BLOCK = 1 << 20
RECORD_OVERHEAD = 8
#: Texts above this part of a shard are placed one by one: at most its inverse for each shard.
LARGE = 1 / 400


def _longs(values: Sequence[int]) -> str:
    """A SQL array of whole numbers."""
    return f"array({', '.join(f"bigint('{v}')" for v in values)})" if values else "cast(array() as array<bigint>)"


def _position(bounds: Sequence[int]) -> Column:
    """How many of the ``bounds`` lie below the row's key."""
    return F.expr(f"size(filter({_longs(bounds)}, b -> b < _key))")


def _ranges(texts: DataFrame, total: int, ranges: int, sample_rows: int, rows_per_block: int) -> DataFrame:
    """Adds ``_range``, the place of the key among sampled, size-weighted quantiles, and ``_part`` of an overfull range."""
    chance = F.col("_bytes") * (sample_rows / max(total, 1))
    sample = texts.where(uniform(F.col("_key"), F.lit("sample")) < chance)
    splitters = sample.agg(F.percentile_approx("_key", [i / ranges for i in range(1, ranges)], 10_000).alias("s")).first()["s"]
    ranged = texts.withColumn("_range", _position(splitters or []))
    ends = ranged.groupBy("_range").agg(F.min("_key").cast("double").alias("_lo"), F.max("_key").cast("double").alias("_hi"),
                                        F.ceil(F.count(F.lit(1)) / rows_per_block).alias("_parts"))
    part = F.floor((F.col("_key") - F.col("_lo")) / F.greatest(F.col("_hi") - F.col("_lo"), F.lit(1.0)) * F.col("_parts"))
    return ranged.join(F.broadcast(ends), "_range").select("_key", "_bytes", "_range", F.least(part, F.col("_parts") - 1).alias("_part"))


def _largest_first(sizes: Sequence[int], shards: int) -> tuple[list[int], list[int]]:
    """The shard of each of the falling ``sizes``, always the emptiest, and what every shard then holds."""
    room, places = [(0, i) for i in range(shards)], []
    for size in sizes:
        held, shard = room[0]
        heapq.heapreplace(room, (held + size, shard))
        places.append(shard)
    return places, [held for held, _ in sorted(room, key=lambda r: r[1])]


def _free(held: Sequence[int], rest: int) -> list[float]:
    """What each shard takes of ``rest`` so that those that take any end level."""
    level, lower = 0.0, sorted(held)
    for n in range(1, len(held) + 1):
        level = (rest + sum(lower[:n])) / n
        if n == len(held) or level <= lower[n]:
            break
    return [max(0.0, level - h) for h in held]


def _cuts(texts: DataFrame, free: Sequence[float], total: int, ranges: int, sample_rows: int, rows_per_block: int) -> list[tuple[int, int]]:
    """The last key of each stretch of the line, and the shard that takes the stretch."""
    ranged = stored(_ranges(texts, total, ranges, sample_rows, rows_per_block), "shard-ranges")
    # Blocks number one per range and one per ``rows_per_block`` texts, so their running totals fit one task.
    before = Window.orderBy("_range", "_part").rowsBetween(Window.unboundedPreceding, -1)
    blocks = ranged.groupBy("_range", "_part").agg(F.sum("_bytes").alias("_b")).select(
        "_range", "_part", F.coalesce(F.sum("_b").over(before), F.lit(0)).alias("_before"))
    line = Window.partitionBy("_range", "_part").orderBy("_key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middle = F.col("_before") + F.col("_end") - F.col("_bytes") / 2
    takers = [i for i, room in enumerate(free) if room > 0]
    ends = list(accumulate(free[i] for i in takers))[:-1]
    stretch = F.expr(f"size(filter(cast(array({', '.join(f'{e!r}D' for e in ends)}) as array<double>), e -> e < _middle))")
    last = (ranged.withColumn("_end", F.sum("_bytes").over(line)).join(F.broadcast(blocks), ["_range", "_part"])
            .withColumn("_middle", middle).groupBy(stretch.alias("i")).agg(F.max("_key").alias("last")).orderBy("i").collect())
    return [(r["last"], takers[r["i"]]) for r in last]


def balanced_shards(docs: DataFrame, shards: int = 24, id_col: str = "doc_id", text_col: str = "text",
                    ranges_per_shard: int = RANGES_PER_SHARD, sample_rows: int = SAMPLE_ROWS,
                    rows_per_block: int = ROWS_PER_BLOCK, large: float = LARGE) -> DataFrame:
    """Every row of ``docs`` with its shard and its slot in it.

    Returns ``id_col``, ``size`` (bytes of the text plus a fixed overhead),
    ``text_crc32``, ``shard`` and ``slot`` (gapless from 0 per shard).  Equal
    texts share a shard unless together they are larger than an even share of
    all bytes; the copies of such a text are placed one by one.  Shard sizes
    differ by about ``large`` of a shard, or by what single documents force.
    Null text counts as empty; repeated rows are placed like any others; with
    fewer texts than shards some shards stay empty.
    """
    spark, text = docs.sparkSession, text_of(text_col)
    rows = stored(docs.select(
        F.col(id_col).alias("_id"), (F.octet_length(text) + RECORD_OVERHEAD).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("_key"), F.monotonically_increasing_id().alias("_row")), "shard-sizes")
    total = rows.agg(F.sum("size").alias("t")).first()["t"] or 0
    share = total / shards

    # Fewer texts than shards can be larger than a share; each of their copies gets a key of its own.
    sizes = rows.groupBy("_key").agg(F.sum("size").alias("_bytes"))
    split = [r["_key"] for r in sizes.where(F.col("_bytes") > share).select("_key").collect()]
    alone = F.expr(f"array_contains({_longs(split)}, _key)")
    rows = rows.withColumn("_key", F.when(alone, F.xxhash64("_key", "_row")).otherwise(F.col("_key")))
    texts = stored(rows.groupBy("_key").agg(F.sum("size").alias("_bytes")), "shard-texts")

    big = texts.where(F.col("_bytes") > share * large).orderBy(F.desc("_bytes"), "_key").collect()
    places, held = _largest_first([r["_bytes"] for r in big], shards)
    rest = total - sum(held)
    cuts = _cuts(texts.where(F.col("_bytes") <= share * large), _free(held, rest), rest, shards * ranges_per_shard,
                 sample_rows, rows_per_block) if rest else []

    by_line = F.get(F.expr(_longs([shard for _, shard in cuts])), _position([last for last, _ in cuts]))
    if big:
        pairs = ", ".join(f"(bigint('{r['_key']}'), {shard})" for r, shard in zip(big, places))
        placed = rows.join(F.broadcast(spark.sql(f"SELECT * FROM VALUES {pairs} AS placed(_key, _own)")), "_key", "left")
    else:
        placed = rows.withColumn("_own", F.lit(None))
    placed = stored(placed.select("_id", "size", "text_crc32", F.coalesce("_own", by_line).cast("int").alias("shard"), "_row"), "shard-places")

    # Slots are counted in blocks of rows, offset by the rows of the blocks before.
    counts = placed.groupBy("shard").agg(F.ceil(F.count(F.lit(1)) / rows_per_block).alias("_parts"))
    dealt = placed.join(F.broadcast(counts), "shard").withColumn("_part", F.pmod(F.xxhash64("_row"), F.col("_parts")))
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    blocks = dealt.groupBy("shard", "_part").agg(F.count(F.lit(1)).alias("_n")).select(
        "shard", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    slot = F.row_number().over(Window.partitionBy("shard", "_part").orderBy("_row")) - 1
    return dealt.withColumn("_slot", slot).join(F.broadcast(blocks), ["shard", "_part"]).select(
        F.col("_id").alias(id_col), "size", "text_crc32", "shard", (F.col("_before") + F.col("_slot")).alias("slot"))
