"""Languages of texts through a linear-chain conditional random field over their words.

Each word is described by its first and last letters, its letter trigrams and
its entry in a lexicon learned with the rest.  Words of over ``LONGEST`` bytes, as whole
sentences are in scripts without spaces, are read in pieces, so that every letter of a
text counts.  Learned transitions say how likely
the language stays or changes from word to word.  Forward-backward gives every
word's probability of each language, also where a text changes its language, and
a text gets the language that most of it is in.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innkeep.llm.graph import join_ids
from innkeep.llm.words import SLICE_BYTES, mixed, text_bytes, word_hashes
from innkeep.session import cut_lineage

UNKNOWN = "und"
# Training reads this many texts, or ``PARTS`` for each language if that is more, evenly from all languages, and so many characters of each,
# from as many places.
TEXTS, CHARACTERS, PLACES = 2000, 600, 4
# Parts of a language that propose training texts each on their own.
PARTS = 16
# Bytes of a word from which on the rest is read as another word.
LONGEST = 12
# Words that one chain covers; longer texts are labelled in several.
CHAIN = 128

_GAPS = np.ones(256, bool)
_GAPS[65:91] = _GAPS[97:123] = _GAPS[128:] = False
_SMALL = np.arange(256, dtype=np.uint64)
_SMALL[65:91] += np.uint64(32)
_TRIGRAMS, _AFFIX = LONGEST, 4  # a piece ends with a whole character, up to two bytes later
_TABLE = 1 << 15


class Model(NamedTuple):
    languages: list[str]
    weights: np.ndarray  # of each feature for each language; the first row belongs to missing features
    change: np.ndarray  # from each language to each


def features(data: np.ndarray, start: np.ndarray, size: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Rows of the weight table for each word: affixes, trigrams and the lexicon; 0 where a word is too short."""
    columns = []

    def add(kind: int, value: np.ndarray, there: np.ndarray) -> None:
        slot = mixed(value * np.uint64(64) + np.uint64(kind)) >> np.uint64(64 - 15)
        columns.append(np.where(there, slot.astype(np.int64) + 1, 0))

    last = len(data) - 1
    letter = lambda at: _SMALL[data[np.clip(at, 0, last)]]
    head = tail = np.zeros(len(start), np.uint64)
    for k in range(_AFFIX):
        head = head * np.uint64(256) + letter(start + k)
        tail = tail * np.uint64(256) + letter(start + size - 1 - k)
        add(k, head, size > k)
        add(8 + k, tail, size > k)
    for k in range(_TRIGRAMS):
        three = (letter(start + k) * np.uint64(256) + letter(start + k + 1)) * np.uint64(256) + letter(start + k + 2)
        add(16, three, size > k + 2)
    columns.append((word >> np.uint64(64 - 15)).astype(np.int64) + 1 + _TABLE)
    return np.stack(columns, 1)


def scored(weights: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Summed weights of each word's features."""
    out = weights[table[:, 0]]
    for k in range(1, table.shape[1]):
        out += weights[table[:, k]]
    return out


def words_of(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of the distinct words of some rows, which of them each word is, and the first word of each row."""
    hashes, at, first = word_hashes(data, ends, _GAPS, LONGEST)
    if not len(at):
        return np.zeros((0, 2 * _AFFIX + _TRIGRAMS + 1), np.int64), at, first
    size = np.add.reduceat((~_GAPS[data[at[0] : int(ends[-1])]]).astype(np.int64), at - at[0])
    word, one, which = np.unique(hashes, return_index=True, return_inverse=True)
    return features(data, at[one], size[one], word), which, first


def forward_backward(local: np.ndarray, size: np.ndarray, change: np.ndarray, count: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each language at each word, and with ``count`` the expected changes between neighbours.

    ``local`` (word, chain, language) says how well each language explains a
    word alone.  Chains are in order of ``size``, the longest first, so that each
    step takes a shorter front part.
    """
    length, chains, languages = local.shape
    step, running = np.exp(change), np.searchsorted(-size, -np.arange(length), "left")
    forward, changes = np.empty_like(local), np.zeros_like(step)
    state = np.full((chains, languages), 1.0 / languages, local.dtype)
    for t in range(length):
        n = running[t]
        state = (state[:n] @ step if t else state[:n]) * local[t, :n]
        state /= state @ np.ones((languages, 1), local.dtype)
        forward[t, :n] = state
    state = np.ones((chains, languages), local.dtype)
    for t in range(length - 1, 0, -1):
        n = running[t]
        ahead = local[t, :n] * state[:n]
        if count:
            pair = forward[t - 1, :n, :, None] * step * ahead[:, None]
            changes += (pair / pair.sum((1, 2), keepdims=True)).sum(0)
        ahead = ahead @ step.T
        state[:n] = ahead / (ahead @ np.ones((languages, 1), local.dtype))
        forward[t - 1, :n] *= state[:n]
    return forward, changes


def chains_of(first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word, the chain it is in and its place there; and the sizes of the chains, the longest first."""
    count = np.diff(first)
    parts = -(-count // length)
    place = np.arange(first[-1]) - np.repeat(first[:-1], count)
    chain = np.repeat(np.cumsum(parts) - parts, count) + place // length
    size = np.bincount(chain, minlength=int(parts.sum()))
    order = np.argsort(-size, kind="stable")
    return np.argsort(order, kind="stable")[chain], place % length, size[order]


def chances(score: np.ndarray, which: np.ndarray, chains: tuple[np.ndarray, np.ndarray, np.ndarray], change: np.ndarray, count: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Each word's probability of each language, from the scores of the distinct words."""
    chain, place, size = chains
    local = np.empty((int(size[0]), len(size), score.shape[1]), np.float32)
    local[place, chain] = np.exp(score - score.max(1, keepdims=True))[which]
    chance, changes = forward_backward(local, size, change, count)
    chance = chance[place, chain]
    return chance / chance.sum(1, keepdims=True), changes


def train(texts: list[tuple[str, str]], rounds: int = 25, pieces: int = 3) -> Model:
    """A model of ``(language, text)`` pairs; neighbouring texts share chains, so that changes of language are seen."""
    languages = sorted({x for x, _ in texts})
    data, ends = text_bytes(pa.array([t for _, t in texts], pa.large_string()))
    table, which, first = words_of(data, ends)
    truth = np.repeat([languages.index(x) for x, _ in texts], np.diff(first))
    joint = np.append(first[:-1:pieces], first[-1])
    chains = chains_of(joint, CHAIN)
    seen = np.zeros((len(languages), len(languages)))
    follows = chains[1][1:] > 0
    np.add.at(seen, (truth[:-1][follows], truth[1:][follows]), 1)
    weights, change = np.zeros((2 * _TABLE + 1, len(languages)), np.float32), np.zeros((len(languages),) * 2, np.float32)
    pace, pace_change = np.full_like(weights, 1e-6), np.full_like(change, 1e-6)
    for _ in range(rounds):
        chance, changes = chances(scored(weights, table), which, chains, change, count=True)
        error = -chance.astype(np.float64)
        error[np.arange(len(truth)), truth] += 1
        slope, slope_change = np.empty(weights.shape), (seen - changes) / len(truth)
        for k in range(len(languages)):
            per_word = np.bincount(which, error[:, k], len(table))
            slope[:, k] = np.bincount(table.ravel(), np.repeat(per_word, table.shape[1]), len(weights)) / len(truth)
        slope -= 1e-6 * weights
        slope[0] = 0
        pace += slope**2
        pace_change += slope_change**2
        weights += (0.2 * slope / np.sqrt(pace)).astype(np.float32)
        change += (0.2 * slope_change / np.sqrt(pace_change)).astype(np.float32)
    return Model(languages, weights, change)


def languages_of(column: pa.Array, model: Model) -> tuple[list[str], np.ndarray]:
    """Language and score of each row of a text column."""
    data, ends = text_bytes(column)
    shares = np.zeros((len(ends) - 1, len(model.languages)))
    row = 0
    while row < len(ends) - 1:
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + SLICE_BYTES, "right")) - 1)
        table, which, first = words_of(data, ends[row : stop + 1])
        if len(which):
            chance, _ = chances(scored(model.weights, table), which, chains_of(first, CHAIN), model.change)
            owner = np.repeat(np.arange(stop - row), np.diff(first))
            for k in range(len(model.languages)):
                shares[row:stop, k] = np.bincount(owner, chance[:, k], stop - row) / np.maximum(1, np.diff(first))
        row = stop
    letters = pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False).to_numpy(zero_copy_only=False)
    best = shares.argmax(1)
    return [model.languages[k] if has else UNKNOWN for k, has in zip(best, letters, strict=True)], np.where(letters, np.minimum(shares.max(1), 1.0), 0.0)


def held_out() -> Column:
    """Whether a document is kept from training: a quarter of all, by the checksum of its number."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def _excerpt(characters: int) -> Column:
    """A text of up to so many characters, or as many from ``PLACES`` places that hashing picks along the text."""
    size = characters // PLACES
    stretch = (F.length("text") - size) / PLACES
    at = lambda k: F.floor(stretch * (k + F.pmod(F.xxhash64("doc_id", F.lit(k)), F.lit(1024)) / 1024)).cast("int") + 1
    places = F.concat_ws(" ", *[F.substring("text", at(k), F.lit(size)) for k in range(PLACES)])
    return F.when(F.length("text") <= characters, F.col("text")).otherwise(places)


def training_texts(docs: DataFrame, texts: int = TEXTS, characters: int = CHARACTERS) -> list[tuple[str, str]]:
    """Labelled texts of every language, as many of one as of another where there are enough, in an order that hashing gives.

    There are ``texts`` at most, or ``PARTS`` for each language if that is more.
    """
    labelled = docs.where(~held_out() & F.col("lang").isNotNull() & F.col("text").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", "lang")
    mark = F.xxhash64("doc_id")
    # Each language is dealt into parts, so that most rows in one language aren't ranked in one task.
    part = F.pmod(F.xxhash64(mark), F.lit(PARTS))
    nth = F.row_number().over(Window.partitionBy("lang", "part").orderBy(mark, "doc_id"))
    some = labelled.withColumn("part", part).withColumn("nth", nth).where(F.col("nth") <= -(-texts // PARTS) * 2)
    # Room for the first text of each part, so that no language is left out.
    texts = max(texts, PARTS * labelled.select("lang").distinct().count())
    some = some.orderBy("nth", "part", "lang").limit(texts)
    some = cut_lineage(some.select("doc_id").distinct())
    rows = join_ids(docs.where("lang is not null").select("doc_id", "lang", _excerpt(characters).alias("text")), some, "doc_id")
    return [(r["lang"], r["text"] or "") for r in rows.orderBy(mark, "doc_id", "lang", "text").limit(texts).collect()]  # bounded by texts and characters


def _label(batches: Iterator[pa.RecordBatch], model: Model | None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        column = batch.column("text")
        names, scores = languages_of(column, model) if model else ([UNKNOWN] * len(column), np.zeros(len(column)))
        yield pa.record_batch([batch.column("doc_id"), batch.column("held_out"), pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=["doc_id", "held_out", "lang_pred", "score"])


def text_languages(docs: DataFrame, texts: int = TEXTS) -> DataFrame:
    """The language of every text, learned from ``lang`` of some of them.

    Returns one row for each row of ``docs``: ``doc_id``, ``held_out`` (never
    trained on), ``lang_pred`` and ``score`` (mean probability of that language
    over the text's words).  A null text, or one without a letter, is ``und``
    with score 0, and so is every text if none is labelled.  Training reads
    ``texts`` texts, or more if there are very many languages; only ``text`` takes part in a prediction.
    """
    labelled = training_texts(docs, texts)
    model = train(labelled) if labelled else None
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out().alias("held_out"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(lambda b: _label(b, model), "doc_id long, held_out boolean, lang_pred string, score double")


def in_known_language(docs: DataFrame, least_score: float = 0.3) -> DataFrame:
    """``docs`` without the texts that are in no known language or in no language for the most part."""
    other = text_languages(docs).where((F.col("lang_pred") == UNKNOWN) | (F.col("score") < least_score))
    return join_ids(docs, cut_lineage(other.select("doc_id").distinct()), "doc_id", "left_anti").select(docs.columns)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of the whole ``documents`` table."""
    return text_languages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
