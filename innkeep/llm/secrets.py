"""Credentials in texts, told apart from copied examples by who owns the texts that hold them.

Patterns propose candidates in every text.  The hash of each candidate's value
is then counted over the whole corpus: a value that many owners' repositories
hold is an example that people copy; one that only its owner has looks live.
Long random-looking strings that no pattern names are proposed too, and count
only if their value belongs to few owners.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.llm.graph import join_ids
from innkeep.llm.spans import Kind, joined, row_key, with_spans
from innkeep.session import cut_lineage

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
KINDS = [
    Kind("assign", ASSIGN, lambda v: F.length(F.regexp_extract(v, ASSIGN, 1)) >= 8),
    Kind("access", r"AKIA[A-Z0-9]+", lambda v: F.length(v) >= 16),
    Kind("hex", r"[0-9a-f]{32,}+"),
    # Random-looking: digits, capitals and small letters in one long word.
    Kind("key", r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{24,}+", lambda v: v.rlike("[0-9].*[0-9].*[0-9]") & v.rlike("[A-Z]") & v.rlike("[a-z]"), r"[A-Za-z0-9+/_-]{24}"),
]
NAMES = [k.name for k in KINDS]
MASK = "[secret]"


def candidates(docs: DataFrame, repository: str, owner: str) -> DataFrame:
    """One row for each text: its key, repository, owner and candidate spans by start, then kind."""
    narrow = docs.select("doc_id", "text", F.col(repository).alias("repository"), F.col(owner).alias("owner"))
    found = with_spans(narrow.withColumn("row", row_key()), KINDS)
    secret = lambda v: F.coalesce(F.nullif(F.regexp_extract(v, ASSIGN, 1), F.lit("")), v)
    spans = F.concat(
        *[
            F.transform(k, lambda s: F.struct(s["start"].alias("start"), F.lit(i).alias("kind"), s["end"].alias("end"), F.sha2(secret(s["value"]), 256).alias("hash")))
            for i, k in enumerate(NAMES)
        ]
    )
    return found.select("doc_id", "row", "repository", "owner", F.array_sort(spans).alias("spans"))


def judged_secrets(found: DataFrame, example_owners: int) -> DataFrame:
    """The candidates of ``found``, one row each, with the owners and repositories that hold the value and ``live``."""
    each = found.where(F.size("spans") > 0).select("row", "repository", "owner", F.explode("spans").alias("s")).select("row", "repository", "owner", "s.*")
    # Distinct pairs first: a value in very many texts of one owner then is one row.
    pairs = each.select("hash", "repository", "owner").distinct()
    held = pairs.groupBy("hash").agg(F.countDistinct("owner").alias("owners"), F.countDistinct("repository").alias("repositories"))
    return each.join(held, "hash").withColumn("live", F.greatest("owners", "repositories") < example_owners)


def secret_spans(docs: DataFrame, repository: str = "source", owner: str = "source", example_owners: int = 3) -> DataFrame:
    """Credentials of every text, and how many of them look live.

    Returns one row for each row of ``docs``: ``doc_id``; ``n_assign``,
    ``n_access`` and ``n_hex`` (matches of the patterns ``KINDS``);
    ``base_sha256`` (digest of those matches as ``kind:start:end``, by start, then
    kind, comma-joined, in code points); ``spans`` (the same text with the
    added ``key`` spans); ``n_live`` and ``n_example`` (spans whose value belongs
    to fewer than ``example_owners`` owners and repositories, or to more).

    Values with a null owner and repository belong to nobody and look live.  A
    null text is empty.  Rows that repeat each other are each returned.
    """
    found = cut_lineage(candidates(docs, repository, owner))
    judged = judged_secrets(found, example_owners).where(f"kind != {NAMES.index('key')} or live")
    span = F.struct("start", "kind", "end", "live")
    per_text = judged.groupBy("row").agg(F.array_sort(F.collect_set(span)).alias("all"))
    out = found.select("doc_id", "row", "spans").join(per_text, "row", "left")
    base = F.filter("spans", lambda s: s["kind"] < NAMES.index("key"))
    out = out.withColumn("base", base).withColumn("all", F.coalesce("all", F.array().cast("array<struct<start:bigint,kind:int,end:bigint,live:boolean>>")))
    count = lambda i: F.size(F.filter("base", lambda s: s["kind"] == i)).cast("long")
    return out.select(
        "doc_id",
        *[count(i).alias(f"n_{NAMES[i]}") for i in range(3)],
        F.sha2(joined(F.col("base"), NAMES), 256).alias("base_sha256"),
        joined(F.col("all"), NAMES).alias("spans"),
        F.size(F.filter("all", lambda s: s["live"])).cast("long").alias("n_live"),
        F.size(F.filter("all", lambda s: ~s["live"])).cast("long").alias("n_example"),
    )


def mask_secrets(docs: DataFrame, repository: str = "source", owner: str = "source", example_owners: int = 3) -> DataFrame:
    """``docs`` with every live-looking credential replaced by ``[secret]``; ``n_chars``, if there, follows the text."""
    live = judged_secrets(cut_lineage(candidates(docs, repository, owner)), example_owners).where("live")
    spans = cut_lineage(live.groupBy("row").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("live_spans")))
    start = F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("at"))

    def hide(a, s):
        between = F.substr("text", (a["at"] + 1).cast("int"), (s["start"] - a["at"]).cast("int"))
        fresh = F.struct(F.concat(a["out"], between, F.lit(MASK)).alias("out"), s["end"].alias("at"))
        inside = F.struct(a["out"].alias("out"), F.greatest(a["at"], s["end"]).alias("at"))
        return F.when(s["start"] >= a["at"], fresh).otherwise(inside)

    masked = F.aggregate("live_spans", start, hide, lambda a: F.concat(a["out"], F.substr("text", (a["at"] + 1).cast("int"))))
    own = F.col("kept")  # the row travels as one value, so that its own column names can't clash with those used here
    columns = [F.length("masked_text").cast(t).alias(c) if c == "n_chars" else F.col("masked_text").alias(c) if c == "text" else own[c].alias(c) for c, t in docs.dtypes]
    packed = docs.select(F.struct(*docs.columns).alias("kept"), "text", row_key().alias("row"))
    found = join_ids(packed, spans, "row", "left")
    return found.withColumn("masked_text", F.when(F.col("live_spans").isNull(), F.col("text")).otherwise(masked)).select(columns)


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials of the whole ``documents`` table; a document's source is its repository and owner."""
    return secret_spans(spark.read.parquet(f"{sf_dir}/documents.parquet"))
