"""Personal data in texts: fixed patterns, and identifiers that share their contexts.

Addresses, numbers and cards that fixed patterns find are the seeds.  The word
before a seed is a lexical pattern ("phone:", "mail").  Patterns and the
identifier-like words that follow them form a graph: a pattern is as good as the
share of its uses that lead to known identifiers, and a word is as good as the
patterns it follows.  A few rounds spread the seeds' scores over the graph; words
behind good patterns then count as identifiers of their own.  All of it is Spark's
built-in functions, joins and aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.llm.graph import join_ids
from innkeep.llm.spans import Kind, joined, last_word, row_key, with_spans
from innkeep.session import cut_lineage


def _digits(v: Column) -> Column:
    return F.regexp_replace(v, "[^0-9]", "")


def _card(v: Column) -> Column:
    """16 to 19 digits whose Luhn sum is right."""
    return F.length(_digits(v)).between(16, 19) & F.call_function("luhn_check", _digits(v))


def _ip_parts(v: Column) -> Column:
    """Four numbers of at most 255, whatever zeros they begin with."""
    small = lambda p: F.length(F.ltrim(p, F.lit("0"))).between(0, 3) & (F.coalesce(F.right(p, F.lit(3)).cast("int"), F.lit(0)) <= 255)
    return F.forall(F.split(v, r"\."), small)


# Possessive quantifiers and the look-behind find the same matches as plain ones, in time that grows with the text only.
KINDS = [
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", None, "@"),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _ip_parts, r"[0-9]\.[0-9]"),
    Kind("card", r"[0-9](?:\x20[0-9]|-[0-9]|[0-9])++", _card, r"[0-9][\x20-]?[0-9]"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: F.length(_digits(v)).between(8, 15), r"\+[0-9]"),
    # Words that may be identifiers: those with a digit or an at sign.
    Kind("id", r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+", None, "[0-9@]"),
]
NAMES = [k.name for k in KINDS]
BASE = NAMES[:-1]
_MARKS = ".,;:!?)\"'"




def found_spans(docs: DataFrame) -> DataFrame:
    """One row for each text: ``doc_id``, its key, the base spans by kind and start, and the identifier-like words."""
    found = with_spans(docs.select("doc_id", "text").withColumn("row", row_key()), KINDS, before=last_word)
    base = F.concat(*[F.transform(k, lambda s: F.struct(F.lit(i).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))) for i, k in enumerate(BASE)])
    bare = lambda s: F.rtrim(s["value"], F.lit(_MARKS))
    words = F.transform(
        "id",
        lambda s: F.struct(
            s["start"].alias("start"), (s["start"] + F.length(bare(s))).alias("end"), F.lower(bare(s)).alias("word"), F.lower(s["before"]).alias("pattern")
        ),
    )
    return found.select("doc_id", "row", base.alias("base"), words.alias("words"))


def good_patterns(docs: DataFrame, found: DataFrame, rounds: int, least_words: int, confidence: float) -> DataFrame:
    """The words before identifiers that lead to one in ``confidence`` of their uses, and to ``least_words`` different ones."""
    meets = lambda w: F.exists("base", lambda b: (b["start"] < w["end"]) & (b["end"] > w["start"]))
    each = found.where(F.size("words") > 0).select(F.explode(F.transform("words", lambda w: F.struct(w["pattern"].alias("pattern"), w["word"].alias("word"), meets(w).alias("seed"))))
        .alias("w")).select("w.*").where("pattern != ''")
    edges = each.groupBy("pattern", "word").agg(F.count(F.lit(1)).alias("n"), F.max(F.col("seed").cast("double")).alias("seed"))
    edges = cut_lineage(edges)
    wide = cut_lineage(edges.groupBy("pattern").agg(F.count(F.lit(1)).alias("words")).where(F.col("words") >= least_words).select("pattern"))
    # How often each pattern's word is used at all, in any text: "the" comes before identifiers too, but seldom.
    texts = docs.select(F.explode(F.split(F.lower("text"), r"\s+")).alias("pattern"))
    uses = join_ids(texts, wide, "pattern").groupBy("pattern").agg(F.count(F.lit(1)).alias("uses"))
    edges = cut_lineage(edges.join(uses, "pattern"))
    known = edges.select("word", F.col("seed").alias("score")).groupBy("word").agg(F.max("score").alias("score"))
    for _ in range(rounds):
        patterns = edges.join(known, "word").groupBy("pattern").agg((F.sum(F.col("n") * F.col("score")) / F.max("uses")).alias("trust"))
        patterns = patterns.withColumn("trust", F.least("trust", F.lit(1.0)))
        doubt = F.exp(F.sum(F.log(1 - F.least("trust", F.lit(0.999999)))))
        known = cut_lineage(edges.join(patterns, "pattern").groupBy("word").agg(F.greatest(F.max("seed"), 1 - doubt).alias("score")))
    return patterns.where(F.col("trust") >= confidence).select("pattern")


def personal_data(docs: DataFrame, rounds: int = 3, least_words: int = 5, confidence: float = 0.5) -> DataFrame:
    """Personal data of every text.

    Returns one row for each row of ``docs``: ``doc_id``; ``n_email``, ``n_ip``,
    ``n_card`` and ``n_phone``; ``base_sha256`` (digest of those spans as
    ``kind:start:end``, by kind, then start, comma-joined, in code points);
    ``spans`` (the same text with the added ``id`` spans: identifier-like words
    that follow a pattern good by ``good_patterns`` and touch no other span).
    A null text is empty.  Rows that repeat each other are each returned.
    """
    found = cut_lineage(found_spans(docs))
    patterns = good_patterns(docs, found, rounds, least_words, confidence)
    free = lambda w: ~F.exists("base", lambda b: (b["start"] < w["end"]) & (b["end"] > w["start"]))
    added = found.where(F.size("words") > 0).select("row", F.explode(F.filter("words", free)).alias("w")).select("row", "w.*").join(patterns, "pattern")
    span = F.struct(F.lit(len(BASE)).alias("kind"), "start", "end")
    per_text = added.groupBy("row").agg(F.array_sort(F.collect_set(span)).alias("added"))
    count = lambda i: F.size(F.filter("base", lambda s: s["kind"] == i)).cast("long")
    return found.join(per_text, "row", "left").select(
        "doc_id",
        *[count(i).alias(f"n_{k}") for i, k in enumerate(BASE)],
        F.sha2(joined(F.col("base"), NAMES), 256).alias("base_sha256"),
        joined(F.concat("base", F.coalesce("added", F.expr("filter(base, s -> false)"))), NAMES).alias("spans"),
    )


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data of the whole ``documents`` table."""
    return personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet"))
