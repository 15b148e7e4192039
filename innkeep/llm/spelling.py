"""Spelling variants: words that differ by one inserted, deleted or replaced character.

The words of a vocabulary form a trie, and their reversals a second one.  Every node
of either has a number that follows from its path, so each task numbers the nodes of
its own words and all agree.  A word that skips one position leaves a pair of nodes,
the prefix before it and the suffix behind it; a word parted at a position without a
skip leaves one too.  Words that share a pair are near each other:

* two that skip a position there differ in that character;
* one that skips and the one that doesn't differ by the skipped character.

At most one word for each letter and one more share a pair, so all members of a pair
are looked at together.  Words are known by their rank in order of frequency: the
best neighbour is the smallest rank, and no word travels with its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innkeep.llm.words import mixed
from innkeep.session import cut_lineage

# Shortest word, least number of occurrences, and how many times as frequent a word's form is.
LEAST_LETTERS = 7
LEAST_COUNT = 2
FORM_TIMES = 10
# Every this many-th occurrence, by hash, is read with a letter missing.
SLIP = 31
# Pairs sent on together.
BATCH_PAIRS = 1 << 17

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_FORWARD, _BACKWARD = np.uint64(0x51ED2701F3A5C9B7), np.uint64(0xC2B2AE3D27D4EB4F)
REPLACED, FIRST_OF_RUN, WHOLE = 0, 1, 2


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, for words of enough letters and occurrences.

    A word is a longest run of Latin letters (A-Z and U+00C0 to U+00FF), with A-Z
    in lower case.  An occurrence whose hash with its ``doc_id`` is a multiple of
    ``SLIP`` lacks one letter, which gives the table misspellings at a known rate.
    """
    runs = F.regexp_extract_all("text", F.lit(r"[A-Za-zÀ-ÿ]{%d,}" % LEAST_LETTERS), F.lit(0))
    runs = docs.where(F.col("text").isNotNull()).select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id"), F.explode(runs).alias("run"))
    runs = runs.select("id", F.translate("run", _UPPER, _LOWER).alias("run"))
    runs = runs.withColumn("hash", F.crc32(F.concat("id", F.lit(":"), "run").cast("binary")))
    at = (F.col("hash") % F.length("run")).cast("int")
    slipped = F.concat(F.substring("run", F.lit(1), at), F.substring("run", at + 2, F.length("run")))
    words = runs.select(F.when(F.col("hash") % SLIP == 0, slipped).otherwise(F.col("run")).alias("word"))
    return words.where(F.length("word") >= LEAST_LETTERS).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= LEAST_COUNT)


def ranked(counts: DataFrame) -> DataFrame:
    """``counts`` with ``rank``: 1, 2, ... from the most frequent word on, ties in the order of their characters."""
    # Stored, so that the rows and the counts see the same partition bounds, which come from a sample.
    spread = counts.repartitionByRange(F.desc("n"), F.asc("word")).withColumn("part", F.spark_partition_id())
    spread = cut_lineage(spread)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = spread.groupBy("part").agg(F.count(F.lit(1)).alias("held")).select("part", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("part").orderBy(F.desc("n"), "word"))
    return spread.withColumn("place", place).join(F.broadcast(before), "part").select("word", "n", (F.col("before") + F.col("place")).alias("rank"))


def _path_numbers(letters: np.ndarray, salt: np.uint64) -> np.ndarray:
    """The numbers of the trie nodes along a path of characters, from the root to its end."""
    place = np.arange(1, len(letters) + 1, dtype=np.uint64)
    steps = mixed(mixed(place * salt) ^ (letters.astype(np.uint64) + salt))
    return mixed(np.append(np.uint64(0), np.cumsum(steps, dtype=np.uint64)) + salt)


def node_pairs(word: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Prefix node, suffix node and role of every pair that a word leaves.

    Skipping any letter of a run of equal ones gives the same rest, so only the
    first is marked ``FIRST_OF_RUN`` and counts with the ``WHOLE`` word without it.
    """
    letters = np.frombuffer(word.encode("utf-32-le"), np.uint32)
    ahead, behind = _path_numbers(letters, _FORWARD), _path_numbers(letters[::-1], _BACKWARD)[::-1]
    later = np.append(True, letters[1:] != letters[:-1])[: len(letters)]
    return (
        np.append(ahead[:-1], ahead).view(np.int64),
        np.append(behind[1:], behind).view(np.int64),
        np.append(np.where(later, FIRST_OF_RUN, REPLACED), np.full(len(letters) + 1, WHOLE)).astype(np.int8),
    )


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def batch() -> pa.RecordBatch:
        columns = [np.concatenate(c) for c in zip(*held)]
        return pa.record_batch([pa.array(c) for c in columns], names=["prefix", "suffix", "role", "rank"])

    held, size = [], 0
    for words in batches:
        for word, rank in zip(words.column("word").to_pylist(), words.column("rank").to_pylist()):
            pairs = node_pairs(word)
            held.append((*pairs, np.full(len(pairs[0]), rank, np.int64)))
            size += len(pairs[0])
            if size >= BATCH_PAIRS:
                yield batch()
                held, size = [], 0
    if held:
        yield batch()


def near_words(vocabulary: DataFrame) -> DataFrame:
    """For each ``rank`` with near words, ``n_near`` and the smallest rank among them, ``nearest``."""
    pairs = vocabulary.select("word", "rank").mapInArrow(_pairs, "prefix long, suffix long, role byte, rank long")
    together = Window.partitionBy("prefix", "suffix").orderBy("rank")
    group = together.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    count = lambda *roles: F.sum(F.col("role").isin(*roles).cast("int")).over(group)
    met = pairs.select(
        "rank",
        "role",
        count(REPLACED, FIRST_OF_RUN).alias("skipping"),
        count(FIRST_OF_RUN).alias("first"),
        count(WHOLE).alias("whole"),
        F.min("rank").over(group).alias("least"),
        F.lead("rank").over(together).alias("next"),
    ).where(F.col("skipping") + F.col("whole") > 1)
    near = (
        F.when(F.col("role") == WHOLE, F.col("first"))
        .when(F.col("role") == FIRST_OF_RUN, F.col("skipping") - 1 + F.col("whole"))
        .otherwise(F.col("skipping") - 1)
    )
    other = F.when(F.col("least") < F.col("rank"), F.col("least")).otherwise(F.col("next"))
    return met.groupBy("rank").agg(F.sum(near).alias("n_near"), F.min(other).alias("nearest"))


def last_forms(forms: DataFrame) -> DataFrame:
    """Where the steps from ``rank`` to ``form`` end: ``rank`` and ``root``.

    Every round doubles the steps taken.  A form is at least ``FORM_TIMES`` as
    frequent as its word, so a few rounds suffice.
    """
    roots = cut_lineage(forms.select("rank", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("rank").alias("root"), F.col("root").alias("further"))
        stepped = cut_lineage(roots.join(onward, "root", "left").select("rank", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        roots = stepped.drop("moved")
        if stepped.where("moved").isEmpty():
            return roots


def spelling_variants(counts: DataFrame) -> DataFrame:
    """Every word of ``counts`` (``word``, ``n``) with its near words, its form and the root it leads to.

    ``form`` is the most frequent near word (of equal ones the first in the order of
    characters) if it is at least ``FORM_TIMES`` as frequent as the word, ``form_n``
    its ``n``, and ``root`` where following forms ends: the word itself if it has none.
    """
    vocabulary = cut_lineage(ranked(counts))
    near = cut_lineage(near_words(vocabulary))
    numbers = vocabulary.select("rank", "n")
    best = near.join(numbers, "rank").join(numbers.select(F.col("rank").alias("nearest"), F.col("n").alias("form_n")), "nearest")
    forms = cut_lineage(best.where(F.col("form_n") >= FORM_TIMES * F.col("n")).select("rank", F.col("nearest").alias("form"), "form_n"))
    named = forms.join(last_forms(forms), "rank")
    for role in ("form", "root"):
        named = named.join(vocabulary.select(F.col("rank").alias(role), F.col("word").alias(f"{role}_word")), role)
    return (
        vocabulary.join(near.select("rank", "n_near"), "rank", "left")
        .join(named.select("rank", "form_word", "root_word", "form_n"), "rank", "left")
        .select(
            "word",
            F.col("form_word").alias("form"),
            F.coalesce("root_word", "word").alias("root"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            "form_n",
        )
    )


def document_spelling_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The spelling variants among the words of the whole ``documents`` table."""
    return spelling_variants(word_counts(spark.read.parquet(f"{sf_dir}/documents.parquet")))
