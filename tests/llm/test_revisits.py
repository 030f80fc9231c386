"""Resolution of 304 captures against a scan over all responses, on captures made up for the test."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from timberline.llm.revisits import canonical_url, resolve_not_modified

SHAPE = "record_id string, url string, captured timestamp, status int, headers array<struct<name string, value string>>, body string, at int"


def test_matches_a_scan(spark):
    rnd, start, rows = random.Random(1), datetime(2024, 1, 1), []
    for i in range(400):
        page, at = rnd.choice(["a", "a", "a", "b", "c"]), start + timedelta(minutes=rnd.randrange(0, 6000, 10))
        full = rnd.random() < 0.4
        headers = [("ETag", f'"{rnd.randrange(2)}"'), ("Date", str(i))] + [("Server", "s")] * full
        rows.append((f"{i:04}", f"http{'s' * (i % 2)}://{'www.' * (i % 3 == 0)}Site.org/{page}#x", at, 200 if full else 304, headers, f"body {i}" if full else None, 0))
    got = {r["record_id"]: r for r in resolve_not_modified(spark.createDataFrame(rows, SHAPE), 7200).collect()}
    assert len(got) == sum(r[3] == 304 for r in rows)
    for i, url, at, status, headers, *_ in rows:
        if status == 304:
            page = url.split("/")[-1]
            source = max(((r[2], r[0], r) for r in rows if r[3] == 200 and r[1].split("/")[-1] == page and r[2] < at), default=None)
            outcome = "missing" if not source else "resolved" if source[2][4][0] == headers[0] else "changed"
            assert got[i]["outcome"] == outcome
            if outcome == "resolved":
                assert (got[i]["response_id"], got[i]["body"], got[i]["status"]) == (source[1], source[2][5], 200)
                assert sorted(map(tuple, got[i]["headers"])) == sorted([*headers, ("Server", "s")])


def test_odd_rows(spark):
    now = datetime(2024, 1, 1)
    rows = [
        ("1", "http://x.org", now, 200, None, "one", 0),
        ("2", "http://x.org/", now + timedelta(days=9), 304, None, None, 0),
        ("2", "http://x.org/", now + timedelta(days=9), 304, None, None, 0),
        ("3", None, now, 304, [("Date", "d")], None, 0),
        ("4", "http://x.org/", None, 304, [], None, 0),
        ("5", "http://x.org/", now, 304, [], None, 0),
        (None, "http://x.org/", now, 304, [], None, 0),
        ("6", "http://x.org/", now, 500, [], None, 0),
    ]
    got = resolve_not_modified(spark.createDataFrame(rows, SHAPE)).collect()
    assert sorted((r["record_id"] or "", r["outcome"], r["body"]) for r in got) == [
        ("", "missing", None), ("2", "resolved", "one"), ("2", "resolved", "one"), ("3", "missing", None), ("4", "missing", None), ("5", "missing", None),
    ]
    assert resolve_not_modified(spark.createDataFrame([], SHAPE)).count() == 0


def test_canonical_urls(spark):
    cases = {
        "HTTP://WWW.Example.org:80": "example.org/",
        "https://user@example.org:443/A?b=C#d": "example.org/A?b=C",
        "http://example.org:8080/a/": "example.org:8080/a/",
        "http://example.org?q": "example.org/?q",
        "mailto:x": "mailto:x",
    }
    df = spark.createDataFrame([(u,) for u in cases], "url string").select(canonical_url(F.col("url")).alias("c"))
    assert [r["c"] for r in df.collect()] == list(cases.values())
