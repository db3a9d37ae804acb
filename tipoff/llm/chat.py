"""Chat logs to training text: drop snapshots of longer conversations, then render.

Chat services often log a conversation again after every exchange, so the log
holds many conversations that are the beginning of another.  Each turn gets a
rolling hash of everything up to it; a conversation whose last hash is also
met in the middle of another is such a snapshot and is removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tipoff.llm.tables import stored

TURNS_PER_PART = 512
HASHES = ("_h1", "_h2")


def _prefixes(turns: DataFrame) -> DataFrame:
    """Adds the rolling hashes and the count of turns up to each turn.

    The hash of a prefix is the exclusive-or of its turns' hashes, which
    include the turn number.  It can be taken part by part, so one very long
    conversation is spread over many tasks.
    """
    within = Window.partitionBy("conv_id", "_part").orderBy("turn", "role", "text")
    before = Window.partitionBy("conv_id").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    content = [F.coalesce("turn", F.lit(-1)), F.col("role").isNull(), F.col("role"), F.col("text").isNull(), F.col("text")]
    hashed = turns.withColumns({h: F.xxhash64(F.lit(h), *content) for h in HASHES})
    parts = hashed.groupBy("conv_id", "_part").agg(
        F.count(F.lit(1)).alias("_n"), *[F.bit_xor(h).alias(h) for h in HASHES])
    parts = parts.select(
        F.col("conv_id").alias("_c"), F.col("_part").alias("_p"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n_before"),
        *[F.coalesce(F.bit_xor(h).over(before), F.lit(0)).alias(f"{h}_before") for h in HASHES])
    rolled = hashed.select(
        "conv_id", "_part", F.row_number().over(within).alias("_row"),
        *[F.bit_xor(h).over(within.rowsBetween(Window.unboundedPreceding, 0)).alias(h) for h in HASHES])
    return (rolled.join(parts, F.col("conv_id").eqNullSafe(F.col("_c")) & (F.col("_part") == F.col("_p")))
            .select("conv_id", (F.col("_row") + F.col("_n_before")).alias("_n"),
                    *[F.col(h).bitwiseXOR(F.col(f"{h}_before")).alias(h) for h in HASHES]))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """The conversations that are not the beginning of a longer one.

    ``turns`` has ``conv_id``, ``turn`` and the hashes' columns ``role`` and
    ``text``.  Returns ``conv_id``, ``n_turns`` and ``copies``: how many
    conversations were logged with exactly these turns, of which the smallest
    ``conv_id`` stands for all.
    """
    prefixes = stored(_prefixes(turns), "chat-prefixes")
    key = ["_n", *HASHES]
    lengths = prefixes.groupBy("conv_id").agg(F.max(F.struct(*key)).alias("_last"))
    wholes = (lengths.select("conv_id", "_last.*").groupBy(*key)
              .agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("copies")))
    # A prefix seen more often than it ends a conversation also goes on in another one.
    seen = prefixes.groupBy(*key).agg(F.count(F.lit(1)).alias("_seen"))
    longer = seen.join(wholes, key).where("_seen > copies").select(*key)
    return wholes.join(longer, key, "left_anti").select("conv_id", F.col("_n").alias("n_turns"), "copies")


def render_conversations(conversations: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Maximal conversations as text in the ``<|im_start|>role ... <|im_end|>`` layout.

    Returns ``conv_id``, ``part``, ``n_turns``, ``copies`` and ``text``.  A
    conversation is one row unless its turn numbers pass ``turns_per_part``;
    longer ones continue in further parts, to be joined in order.  Repeated
    rows count once; turns without a number come last; rows without a
    ``conv_id`` form one conversation; a null role is written ``unknown``, a
    null text as empty.  Layout marks inside a text are broken by a space.
    """
    last_part = F.lit((1 << 62) // turns_per_part)
    turns = (conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text")
             .withColumn("_part", F.coalesce(F.floor(F.col("turn") / turns_per_part), last_part))
             .repartition("conv_id", "_part").dropDuplicates())
    kept = maximal_conversations(turns).withColumnRenamed("conv_id", "_kept")
    body = F.regexp_replace(F.coalesce("text", F.lit("")), r"<\|(im_start|im_end)\|>", "< |$1|>")
    turn = F.concat(F.lit("<|im_start|>"), F.coalesce("role", F.lit("unknown")), F.lit("\n"), body, F.lit("<|im_end|>\n"))
    ordered = F.array_sort(F.collect_list(F.struct(
        F.col("turn").isNull().alias("late"), "turn", "role", "text", turn.alias("line"))))
    parts = turns.groupBy("conv_id", "_part").agg(F.concat_ws("", F.transform(ordered, lambda t: t["line"])).alias("text"))
    return (parts.join(kept, F.col("conv_id").eqNullSafe(F.col("_kept")))
            .select("conv_id", F.col("_part").alias("part"), "n_turns", "copies", "text"))
