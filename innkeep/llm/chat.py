"""Multi-party conversations as training texts, once from each speaker's point of view."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innkeep.llm.spans import running_sums

# A conversation is rendered in parts of so many turns, and a part of so many messages at most.
TURNS, MESSAGES = 256, 256
NARRATOR = "system"


def _plain(text: Column) -> Column:
    """A text in which nothing reads as the beginning of a mark: ``<|`` gets a backslash inside, and any it has one more."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def _plain_name(name: Column) -> Column:
    """A name that can't end its mark either: ``|>`` gets a backslash inside in the same way."""
    return F.regexp_replace(_plain(name), r"\|(\\*)>", r"|\\$1>")


def perspectives(conversations: DataFrame, turns: int = TURNS, messages: int = MESSAGES) -> DataFrame:
    """Every conversation rendered once for each of its speakers, who is the assistant in it.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` (the speaker's name) and
    ``text``.  Returns ``conv_id``, ``speaker``, ``part`` and ``piece`` (their
    order), ``text``, ``learn`` and ``n_messages``.  In ``text`` each message is
    ``<|assistant|>``, ``<|user:NAME|>`` or ``<|system|>``, a line feed, the
    message and ``<|end|>`` on one line, in order of turn, name and text.
    ``learn`` holds ``(start, end)``, in code points, of what the assistant
    says with its end mark: the loss mask.

    What people write can't pass for a mark: ``<|`` in messages and names becomes
    ``<\\|``, as ``|>`` in names becomes ``|\\>``, with one more backslash where there
    are some already.  Taking one away from each gives the original back.

    The role ``system`` belongs to nobody and stays as it is in every rendering.
    A message without a speaker is a user's without a name; null texts are
    empty; messages that repeat each other wholly are one; those without a turn
    come last.  A conversation nobody speaks in has no rendering, nor have
    rows without a ``conv_id``.  Long conversations come in several parts, so
    that no row grows without bound; together they hold every message.
    """
    said = (
        conversations.where("conv_id is not null")
        .select("conv_id", F.col("turn").cast("long").alias("turn"), "role", F.coalesce("text", F.lit("")).alias("text"))
        .distinct()
        .withColumn("part", F.coalesce(F.floor(F.col("turn") / turns), F.lit(2**62)).cast("long"))
    )
    speakers = said.where(F.col("role").isNotNull() & (F.col("role") != NARRATOR)).select("conv_id", F.col("role").alias("speaker")).distinct()
    order = Window.partitionBy("conv_id", "part").orderBy("turn", "role", "text")
    pieces = (
        said.withColumn("nth", F.row_number().over(order))
        .groupBy("conv_id", "part", F.floor((F.col("nth") - 1) / messages).alias("piece"))
        .agg(F.array_sort(F.collect_list(F.struct("nth", "role", "text"))).alias("said"))
    )
    mine = lambda m: F.coalesce(m["role"] == F.col("speaker"), F.lit(False))
    head = lambda m: (
        F.when(mine(m), "<|assistant|>\n")
        .when(m["role"].isNull(), "<|user|>\n")
        .when(m["role"] == NARRATOR, f"<|{NARRATOR}|>\n")
        .otherwise(F.concat(F.lit("<|user:"), _plain_name(m["role"]), F.lit("|>\n")))
    )
    body = lambda m: F.concat(_plain(m["text"]), F.lit("<|end|>\n"))
    rendered = pieces.join(speakers, "conv_id").withColumn(
        "lines", F.transform("said", lambda m: F.struct(mine(m).alias("mine"), head(m).alias("head"), body(m).alias("body")))
    )
    rendered = rendered.withColumn("sizes", F.transform("lines", lambda x: (F.length(x["head"]) + F.length(x["body"])).cast("long")))
    rendered = rendered.withColumn("ends", running_sums(F.col("sizes")))
    span = lambda x, end: F.when(x["mine"], F.struct((end - F.length(x["body"])).alias("start"), (end - 1).alias("end")))
    return rendered.select(
        "conv_id",
        "speaker",
        "part",
        "piece",
        F.array_join(F.transform("lines", lambda x: F.concat(x["head"], x["body"])), "").alias("text"),
        F.filter(F.zip_with("lines", "ends", span), lambda s: s.isNotNull()).alias("learn"),
        F.size("said").cast("long").alias("n_messages"),
    )


def conversation_perspectives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All speakers' views of the whole ``conversations`` table."""
    return perspectives(spark.read.parquet(f"{sf_dir}/conversations.parquet"))
