"""Line rules against a plain-Python count of the same measures, on rows made up for the test."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from timberline.llm.line_rules import judge_lines, keep_clean_documents, line_passes, repeated_words

PROSE = " ".join(f"word{k} and{k}" for k in range(40)) + "."


def brute(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    triples = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i, t in enumerate(zip(words, words[1:], words[2:])) if triples[t] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "one two",
    "a b c a b c a",
    PROSE,
    PROSE + "\n" + PROSE,
    "\n".join([PROSE, "same line here", "same line here", " wide blank \U0001f600 emoji\x0bx"]),
    " | ".join(f"Home{k}" for k in range(60)),
    " ".join(f"loud{k}!!" for k in range(60)),
    " ".join(f"w{k % 97} v{k % 89}" for k in range(30_000)),
]


def test_counts_match_brute_force(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    got = {r["doc_id"]: r["quality"] for r in judge_lines(docs).collect()}
    for i, text in enumerate(TEXTS):
        assert tuple(got[i][k] for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")) == brute(text)
    assert [got[i]["kept"] for i in (6, 9, 10)] == [True, False, False]


def test_stage_keeps_columns_and_drops_failing_lines(spark):
    rows = [(1, PROSE + "\n" + "Home | News | About", "x", 7), (2, None, None, None), (1, PROSE, "y", 1), (None, PROSE, "z", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality string, n_chars long")
    kept = keep_clean_documents(docs)
    assert kept.columns == docs.columns
    assert sorted((r["quality"], r["text"], r["n_chars"]) for r in kept.collect()) == [(q, PROSE, len(PROSE)) for q in "xyz"]
    assert keep_clean_documents(docs.limit(0)).count() == 0


def test_phrases_fail_short_lines_only(spark):
    article = PROSE + " We design in wood, and our privacy policy is short."
    furniture = ["Sign in", "Click here for more", "Read our privacy policy and terms of use"]
    prose = [article, "They design in wood.", "We assign interns."]
    docs = spark.createDataFrame([(1, "\n".join(furniture + prose)), (2, article)], "doc_id long, text string")
    kept = {r["doc_id"]: r["text"] for r in keep_clean_documents(docs).collect()}
    assert kept == {1: "\n".join(prose), 2: article}


def test_triples_are_told_apart_by_all_bits_of_their_hash(spark):
    rows = [([(5 - 2**63, 0), (5, 9)],), ([(5, 0), (5, 9)],), ([(5 - 2**63, 4), (5, 0), (5, 2)],)]
    found = spark.createDataFrame(rows, "triples array<struct<hash: long, at: int>>").select(repeated_words(F.col("triples")).alias("n"))
    assert [r["n"] for r in found.collect()] == [0, 6, 5]


# Lines made up for the test, as web pages in four languages have them.
FURNITURE = """Home » News » Sport
Cookie settings
Share on Facebook
Home | About | Contact
Read more
Log in / Register
Home News Sport Weather Travel
Startseite > Politik > Ausland
Mehr erfahren
Datenschutz und Impressum
Lire la suite
Accueil › Culture › Cinéma
Mentions légales
Inicio · Deportes · Fútbol
Iniciar sesión
Suscríbete al boletín
Click here to sign in""".split("\n")
SENTENCES = """The committee shares its findings with members.
She said the cookies were still warm.
Where did the river turn north?
A short history of the northern railway
Er fragte nach dem Weg zur Startseite des Buches.
Die Suche dauerte drei Tage, bis der Nebel sich hob.
Über den Wäldern stand der Mond
Ils partagent le repas avec leurs voisins.
La recherche a duré trois jours.
Le soir tombait sur la vallée
Al inicio nadie quiso contestar la carta.
El tren salió a las nueve de la noche
"We leave at dawn," he told them.
The menu had changed since the summer, and so had the cook, who now came from the coast""".split("\n")


def test_furniture_goes_and_sentences_stay(spark):
    lines = spark.createDataFrame([(x, x in FURNITURE) for x in FURNITURE + SENTENCES], "line string, furniture boolean")
    wrong = lines.filter(line_passes(F.col("line")) == F.col("furniture"))
    assert [r["line"] for r in wrong.collect()] == []


def test_long_lines_of_names(spark):
    names = " ".join(f"Name{k}" for k in range(30_000))
    lines = [names, names + " end", "A" * 100_000, "A" * 40 + "b c", "New York City", "New York City Hall", "(New) \"York\" City Hall of"]
    got = spark.createDataFrame(list(enumerate(lines)), "n int, line string").select("n", line_passes(F.col("line")).alias("ok"))
    assert [r["ok"] for r in got.orderBy("n").collect()] == [False, True, False, True, True, False, True]


def test_document_of_one_long_line(spark):
    register = " ".join(f"Name{k} {k}" for k in range(30_000))  # made up: a list of names without a line break
    people = " ".join(f"Name{k}" for k in range(30_000))
    docs = spark.createDataFrame([(1, register), (2, people), (3, people + " came.")], "doc_id long, text string")
    got = {r["doc_id"]: r["quality"] for r in judge_lines(docs).collect()}
    assert [(got[k]["n_words"], got[k]["kept"]) for k in (1, 2, 3)] == [(60_000, True), (30_000, False), (30_001, True)]
