"""The stages of the corpus pipeline in order, on texts made up for the test."""

import random

import corpus_pipeline


def test_stages_keep_clean_documents_and_foreign_columns(spark, tmp_path):
    rng = random.Random(8)
    words = {"aa": [f"ka{c}lo" for c in "abcdefghijklmnop"], "bb": [f"der{c}ung" for c in "abcdefghijklmnop"]}
    text = lambda lang, n=90: " ".join(rng.choice(words[lang]) for _ in range(n))
    rows = [(i, text(lang), lang, f"s{i % 7}") for i in range(300) for lang in [rng.choice("ab") * 2]]
    item, key = text("aa", 60), "AKIA" + "Z7Q4" * 4  # a made-up credential
    rows += [
        (1000, rows[5][1], "aa", None),
        (1001, f"{text('aa', 30)} {item} {text('aa', 30)}", "aa", "s1"),
        (1002, f"{text('bb')} {key} {text('bb')}", "bb", "s2"),
        (1003, None, "aa", "s1"),
        (1004, "", None, "s1"),
    ]
    clash = ["row", "live_spans", "kept", "mix_row", "mix_key", "component_id"]
    docs = spark.createDataFrame([(*r, *range(len(clash))) for r in rows], "doc_id long, text string, lang string, source string, " + ", ".join(f"{c} int" for c in clash))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.columns == [*docs.columns, "mix_slot", "mix_position"]
    found = {r.doc_id: r for r in out.collect()}
    assert found.keys() == set(range(300)) | {1002}
    assert all(tuple(r[c] for c in clash) == tuple(range(len(clash))) for r in found.values())
    assert all(found[r[0]].text == r[1] for r in rows[:300]) and found[1002].text == rows[302][1].replace(key, "[secret]")
