"""Language labels on texts of invented words, with held-out accuracy."""

import random
import zlib

import pytest

from innkeep.llm.language import in_known_language, text_languages, training_texts

SYLLABLES = {"aa": ["ka", "lo", "mi", "tuu", "ne"], "bb": ["sch", "ung", "der", "ich", "ö"], "cc": ["ción", "ña", "os", "rre", "el"]}


def invented_text(rng, language, n):
    return " ".join("".join(rng.choice(SYLLABLES[language]) for _ in range(rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def table(spark):
    rng, rows = random.Random(10), []
    for i in range(600):
        language = rng.choice(list(SYLLABLES))
        text = invented_text(rng, language, rng.choice([3, 30, 400]))
        if i % 10 == 0:  # code-switched: a smaller part in another language
            text = invented_text(rng, language, 60) + " " + invented_text(rng, rng.choice(list(SYLLABLES)), 30)
        rows.append((i, text, language, "x", 0.5))
    rows += [(900, None, "aa", "x", 0.5), (901, "12 34 … 😀", "bb", None, None), (902, "", None, "x", None), (903, "ka lo mi", None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score double")


def test_held_out_accuracy(table):
    truth = {r.doc_id: r.lang for r in table.collect()}
    rows = text_languages(table).collect()
    assert len(rows) == len(truth)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1 for r in rows)
    unseen = [r for r in rows if r.held_out and r.doc_id < 900]
    assert sum(r.lang_pred == truth[r.doc_id] for r in unseen) >= 0.97 * len(unseen)
    assert {r.doc_id: r.lang_pred for r in rows if r.doc_id >= 900} == {900: "und", 901: "und", 902: "und", 903: "aa"}


def test_texts_in_no_language_go(table):
    kept = in_known_language(table)
    assert kept.columns == table.columns
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in table.collect()} - {900, 901, 902}


def test_every_language_is_learned(spark):
    rows = [(i, f"text {i}", f"l{i % 40:02}") for i in range(4000)] + [(5000, "rare", "zz"), (5001, "rare", "zz"), (5003, "rare", "zz")]
    drawn = [language for language, _ in training_texts(spark.createDataFrame(rows, "doc_id long, text string, lang string"), 100)]
    assert set(drawn) == {r[2] for r in rows}
    assert max(drawn.count(f"l{k:02}") for k in range(40)) <= min(drawn.count(f"l{k:02}") for k in range(40)) + 4


def test_no_labels_and_no_rows(table):
    assert {r.lang_pred for r in text_languages(table.where("lang is null")).collect()} == {"und"}
    assert text_languages(table.limit(0)).count() == 0


@pytest.mark.parametrize("opening", ["", "同じ始"])
def test_scripts_without_spaces_are_read_to_the_end(spark, opening):
    # Two invented languages of one script, which differ in how often they use its signs.
    rng, signs = random.Random(6), [chr(0x4E00 + k) for k in range(300)]
    use = {"xx": signs[:200], "yy": signs[100:]}
    rows = [(i, opening + "".join(rng.choice(use[k]) for _ in range(rng.choice([20, 80, 700]))), k) for i in range(800) for k in [rng.choice(["xx", "yy"])]]
    found = text_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")).where("held_out").collect()
    assert sum(r.lang_pred == rows[r.doc_id][2] for r in found) >= 0.95 * len(found)
