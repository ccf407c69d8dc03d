"""Training texts from logged conversations.

A chat log often holds a conversation several times: a snapshot after each turn. Every
turn gets a rolling hash of the conversation up to it. A conversation whose last hash is
an earlier turn's hash elsewhere is a prefix of a longer one and is dropped, as are all
but one of equal conversations. The rest are rendered in a chat template.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwell.llm.tables import saved
from tickwell.sources.raw import table_path

TURN_TEMPLATE = "<|im_start|>{role}\n{text}<|im_end|>\n"


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """(conv_id, at, role, text, first, second, last) per turn: two 64-bit hashes of all turns so far.

    Turns are ordered by number, ties by role and text; repeated rows of a turn count once.
    """
    rows = turns.select("conv_id", "turn", "role", "text").distinct()
    ordered = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = rows.withColumn("at", F.row_number().over(ordered))
    so_far = Window.partitionBy("conv_id").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)

    def rolling(seed: int) -> Column:
        # The place is part of each turn's hash, so the order of turns matters though XOR ignores it.
        turn = F.xxhash64(F.lit(seed), "at", F.col("role").isNull(), "role", F.col("text").isNull(), "text")
        return F.bit_xor(turn).over(so_far)

    last = F.lead("at").over(Window.partitionBy("conv_id").orderBy("at")).isNull()
    return placed.select("conv_id", "at", "role", "text", rolling(1).alias("first"), rolling(2).alias("second"), last.alias("last"))


def maximal_conversations(hashed: DataFrame) -> DataFrame:
    """The conv_id of every conversation that is not a prefix of another; of equal ones the smallest."""
    key = ["at", "first", "second"]
    ends = hashed.filter("last").groupBy(*key).agg(F.min("conv_id").alias("conv_id"))
    longer = hashed.filter("not last").select(*key).distinct()
    return ends.join(longer, key, "left_anti").select("conv_id")


def render(turns: DataFrame, template: str = TURN_TEMPLATE) -> DataFrame:
    """(conv_id, n_turns, text): each conversation's turns in the template; a NULL role is ``user``, a NULL text empty."""
    before, between, after = template.replace("{role}", "\0").replace("{text}", "\0").split("\0")
    line = F.concat(
        F.lit(before), F.coalesce("role", F.lit("user")), F.lit(between), F.coalesce("text", F.lit("")), F.lit(after)
    )
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("at", line.alias("line")))).alias("lines"))
    return grouped.select("conv_id", F.size("lines").cast("long").alias("n_turns"), F.array_join("lines.line", "").alias("text"))


def collapse_snapshots(turns: DataFrame) -> DataFrame:
    """Rendered maximal conversations; rows without a conv_id belong to no conversation and are left out."""
    hashed = saved(prefix_hashes(turns.filter("conv_id is not null")), "turns")
    return render(hashed.join(maximal_conversations(hashed), "conv_id", "left_semi"))


def run_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every maximal conversation as one training text."""
    return collapse_snapshots(spark.read.parquet(table_path(tables_dir, "conversations")))
