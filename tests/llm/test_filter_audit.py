"""The filter audit against applying the filters one after another, on texts made up for the test."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

from timberline.llm.filter_audit import AUDIT, audit


def applied(rows, labels):
    """The audit by running every order of filters over the documents."""
    rows = [(i, t or "", s or "") for i, t, s in rows]
    words = {t: re.findall(r"[^\x20\x09-\x0D]+", t) for _, t, _ in rows}
    least: dict = {}
    for i, t, _ in sorted(rows):
        least.setdefault(t, i)
    fails = {
        "A": lambda i, t: len(words[t]) < 200,
        "B": lambda i, t: 100 * len(set(words[t])) < 50 * len(words[t]),
        "C": lambda i, t: 100 * len(re.findall("[A-Z]", t)) > 2 * len(t),
        "D": lambda i, t: re.search(r"[#$%&*|]", t) is not None,
        "E": lambda i, t: i > least[t],
    }
    out = {}
    for part in {s for *_, s in rows}:
        own = [(i, {f for f in fails if fails[f](i, t)}) for i, t, s in rows if s == part]
        shapley = Counter()
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order):
                removed = [i for i, failed in left if f in failed]
                shapley[f] += len(removed)
                left = [x for x in left if f not in x[1]]
                out[part, "".join(order), step + 1] = [
                    len(left), len(removed), sum(f in x for _, x in own) - len(removed), sum(x == {f} for _, x in own),
                    sum(labels.get(i, (0, 0))[0] == 1 for i in removed), sum(labels.get(i, (0, 0))[1] == 1 for i in removed), f,
                ]
        for (p, *_), values in out.items():
            if p == part:
                values[-1] = shapley[values[-1]]
    return {k: tuple(v) for k, v in out.items()}


def test_equal_to_applying_the_filters(spark):
    plain = " ".join(f"word{k}" for k in range(250))
    texts = [
        plain, plain, plain + " #", "short", "", None, " \t\n", "word " * 300, "WORD " * 300, "A" + plain, "x" * 100_000,
        "é " * 199 + "É", "Ab " * 300 + "$", " " + plain, plain.replace(" ", " "), plain.replace(" ", " \v"), "short",
    ]
    rows = [(i, t, [None, "a", "b"][i % 3]) for i, t in enumerate(texts * 3)]
    labels = {i: (i % 2 or None, int(i % 5 == 0)) for i in range(0, 40)}
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, docs int").repartition(4)
    known = [(i, *x, 0) for i, x in labels.items()] + [(None, 1, 1, 0), (999, None, 1, 0)]
    got = audit(docs, spark.createDataFrame(known, "doc_id long, quality int, toxic int, good int").drop("good")).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == applied(rows, labels)
    assert len(got) == 3 * 600


def test_no_documents_and_null_ids(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame([(None, "a", "s"), (None, "a", "s"), (1, "a", "s")], "doc_id long, text string, source string")
    assert audit(docs.limit(0), labels).schema == spark.createDataFrame([], AUDIT).schema
    assert audit(docs.limit(0), labels).count() == 0
    first = audit(docs, labels).filter("filter_order = 'EABCD' and step = 1").first()
    assert (first["kept"], first["removed"]) == (1, 2)
