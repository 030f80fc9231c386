"""Web captures answered `304 Not Modified`, completed from the last full response before them.

The latest earlier full response of the same canonical URL is found by an as-of join over capture times.
Captures of a URL are dealt into time slices: inside a slice a running maximum finds the response, and a
slice without an earlier one takes the last response of the slices before it, of which there is one row
for each. A URL with most of the captures so spreads over many tasks, and only times and validators are
moved until the responses are known.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that a 304 response may update, as lower-case names.
UPDATED = ["cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary"]
SLICE_SECONDS = 6 * 3600


def canonical_url(url: Column) -> Column:
    """One form for addresses of the same page: no scheme, `www.`, default port or fragment, host in lower case.

    A missing path is `/`. Addresses without a host stay as they are.
    """
    plain = F.regexp_replace(F.trim(url), "#.*$", "")
    pattern = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?(?i:www\.)?([^/?#:]+)(?::(?:80|443)(?=[/?]|$))?(:\d+)?([^?]*)(.*)$"
    part = lambda k: F.regexp_extract(plain, pattern, k)
    path = F.when(part(3) == "", "/").otherwise(part(3))
    return F.when(plain.rlike(pattern), F.concat(F.lower(part(1)), part(2), path, part(4))).otherwise(plain)


def _header(headers: Column, name: str) -> Column:
    return F.get(F.filter(headers, lambda h: F.lower(h["name"]) == name), F.lit(0))["value"]


def _same(a: Column, b: Column) -> Column:
    """Whether two validators agree; a missing one does not object."""
    strong = lambda x: F.regexp_replace(F.trim(x), "^W/", "")
    return F.coalesce(strong(a) == strong(b), F.lit(True))


def resolve_not_modified(captures: DataFrame, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Every not-modified capture as the full response it stands for.

    captures: record_id string, url string, captured timestamp, status int,
    headers array<struct<name string, value string>>, body string. Returns record_id, url, captured,
    outcome, response_id, status, headers, body. The outcome is `resolved`; `changed` if the response's
    ETag or Last-Modified differs from the capture's; or `missing` without a full (200) response at an
    earlier time, and for a null url or time. Only resolved captures have a response and body; their
    headers are the response's with those a 304 may update. Of responses at one time the greatest
    record_id counts. Repeated rows are resolved alike; of responses with one record_id one is taken.
    """
    slot = F.floor(F.unix_micros("captured") / (slice_seconds * 1_000_000))
    events = captures.filter(F.col("status").isin(200, 304)).select(
        "record_id",
        canonical_url(F.col("url")).alias("page"),
        slot.alias("slot"),
        F.unix_micros("captured").alias("at"),
        (F.col("status") == 200).alias("full"),
        _header(F.col("headers"), "etag").alias("etag"),
        _header(F.col("headers"), "last-modified").alias("modified"),
    )
    events = events.filter("page is not null and at is not null and record_id is not null")
    response = F.when(F.col("full"), F.struct("at", "record_id", "etag", "modified"))
    before = Window.partitionBy("page", "slot").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    earlier_slots = Window.partitionBy("page").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        events.groupBy("page", "slot")
        .agg(F.max(response).alias("last"))
        .select("page", "slot", F.max("last").over(earlier_slots).alias("carried"))
        .filter("carried is not null")
    )
    found = (
        events.withColumn("near", F.max(response).over(before))
        .filter("not full")
        .join(carried, ["page", "slot"], "left")
        .withColumn("source", F.coalesce("near", "carried"))
    )
    agrees = _same(F.col("etag"), F.col("source.etag")) & _same(F.col("modified"), F.col("source.modified"))
    links = found.select(
        F.col("record_id").alias("revisit_id"),
        F.when(agrees, F.col("source.record_id")).alias("response_id"),
        F.when(F.col("source").isNull(), "missing").when(agrees, "resolved").otherwise("changed").alias("outcome"),
    ).dropDuplicates(["revisit_id"])
    full = (
        captures.filter("status = 200")
        .select(F.col("record_id").alias("response_id"), F.col("headers").alias("old"), "body")
        .join(links.filter("outcome = 'resolved'").select("response_id").distinct(), "response_id", "left_semi")
        .dropDuplicates(["response_id"])
    )
    own = F.coalesce("headers", F.array().cast(captures.schema["headers"].dataType))
    new = F.filter(own, lambda h: F.lower(h["name"]).isin(UPDATED))
    names = F.transform(new, lambda h: F.lower(h["name"]))
    merged = F.concat(F.filter("old", lambda h: ~F.array_contains(names, F.lower(h["name"]))), new)
    # Captures without a response look for a key that no response has, one each, so they do not meet in one task.
    wanted = F.coalesce("response_id", F.concat(F.lit("\n"), F.coalesce("record_id", F.lit(""))))
    return (
        captures.filter("status = 304")
        .select("record_id", "url", "captured", "headers")
        .join(links, F.col("record_id") == F.col("revisit_id"), "left")
        .join(full.withColumnRenamed("response_id", "found"), wanted == F.col("found"), "left")
        .select(
            "record_id",
            "url",
            "captured",
            F.coalesce("outcome", F.lit("missing")).alias("outcome"),
            "response_id",
            F.when(F.col("response_id").isNotNull(), 200).otherwise(304).alias("status"),
            F.when(F.col("response_id").isNotNull(), F.coalesce(merged, new)).otherwise(F.col("headers")).alias("headers"),
            "body",
        )
    )
