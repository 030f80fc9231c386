"""The corpus pipeline end to end, on documents made up for the test."""

from __future__ import annotations

import random

import pytest


corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_stages_drop_what_they_should(spark, tmp_path):
    rnd = random.Random(3)
    prose = lambda n: " ".join(f"{rnd.choice(['river', 'stone', 'light', 'meadow'])}{rnd.randrange(900)}" for _ in range(n)) + "."
    passage = prose(90)
    good = [prose(120) for _ in range(80)]
    rows = good + [good[0], good[1] + " end", prose(70) + " " + passage + " " + prose(70), prose(80) + " " + passage]
    junk = [" ".join(w + "$$$" for w in prose(90).split()) for _ in range(40)]
    docs = [(i, t, "en", "s", len(t or "")) for i, t in enumerate(rows + junk + [None, ""])]
    folder = str(tmp_path)
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < len(rows)), 0) for i in range(len(rows) + len(junk))]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    table, seen = spark.read.parquet(f"{folder}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, table, folder)
        assert out.columns == table.columns
        out.write.parquet(f"{folder}/{name}")
        table = spark.read.parquet(f"{folder}/{name}")
        seen.append(table.count())
    assert seen == [84, 84, 82, 82]
    assert not any(passage[50:-50] in r["text"] for r in table.collect())
    packed = corpus_pipeline.run(spark, folder)
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} == {r["doc_id"] for r in table.collect()}


def test_repeated_passages_of_just_over_50_words_go(spark):
    rnd = random.Random(6)
    words = lambda n, letters: " ".join("".join(rnd.choice("abcdefghij") for _ in range(letters)) for _ in range(n))
    passages = [words(51, 3), words(51, 5)]
    rows = [(2 * i + k, f"{words(60, 6)} {p} {words(60, 6)}") for i, p in enumerate(passages) for k in range(2)]
    left = corpus_pipeline.repeated_text(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert len(left) == 4 and not any(p in r["text"] for r in left for p in passages)
