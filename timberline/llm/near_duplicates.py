"""Near-duplicate documents by Order MinHash, checked by banded alignment.

Candidates share a key. The five-word shingles of a text are labelled with their occurrence number, so
repeats count. Each of several hash functions picks the two least labelled shingles and keeps them in text
order; the pair's hash is a key. Two candidates are alike when at least `threshold` of their words match in an
alignment that keeps both in order, so one changed word costs one match, not the five shingles it stands in.

Copies of one text are one node throughout. Similar texts often share several keys; groups with the same
members are compared once. Inside a group the texts are searched breadth first:
a text is compared with those not reached yet, and what it reaches is not compared again. That finds
the group's components whole while a family of copies costs about one comparison per member.

A group too large for one task is dealt into blocks by digest. Every block starts with the group's leader,
the text whose keys are the most common, which in a family of edited copies is the one they resemble. What
is then not linked to the group's largest component is compared with all of the group, block by block: of
two texts in different components one at least is outside the largest, so no link is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from timberline.llm.common import free_names, mix, read_table, word_hashes
from timberline.operators.components import connected_components
from timberline.session import work_root

SHINGLE = 5
THRESHOLD = 0.8
#: Hash functions, each giving one key. Two texts that share a part s of their labelled shingles have no key in
#: common with a probability of about (1 - s * s) ** KEYS: 0.5 % for one word in twenty changed.
KEYS = 10
#: Texts and characters of a key's group that one task compares at once.
BLOCK_TEXTS = 4096
BLOCK_CHARS = 1 << 25


def shingles(text: str | None, width: int = SHINGLE) -> np.ndarray:
    """Hashes of the word shingles in text order; a text of fewer words is one shingle."""
    words = word_hashes(text)
    width = min(width, len(words))
    if not width:
        return words
    out = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        out = out * np.uint64(0x9E3779B97F4A7C15) + words[k : len(words) - width + 1 + k]
    return mix(out)


def label_occurrences(items: np.ndarray) -> np.ndarray:
    """Hashes that differ between the first, second, ... occurrence of an item."""
    order = np.argsort(items, kind="stable")
    ranked = items[order]
    first = np.concatenate([[True], ranked[1:] != ranked[:-1]]) if len(items) else np.zeros(0, bool)
    if first.all():
        return items
    place = np.arange(len(items))
    number = np.empty(len(items), np.uint64)
    number[order] = place - np.maximum.accumulate(np.where(first, place, 0))
    return np.where(number > 0, mix(items + number * np.uint64(0xD6E8FEB86659FD93)), items)


def order_minhash(labelled: np.ndarray, keys: int = KEYS) -> np.ndarray:
    """For each hash function, a hash of the two least labelled shingles in text order."""
    picked = np.empty((keys, 2), np.int64)
    for j in range(keys):
        value = (labelled ^ np.uint64((j + 1) * 0x5851F42D4C957F2D & (1 << 64) - 1)) * np.uint64(0xC2B2AE3D27D4EB4F)
        value ^= value >> np.uint64(29)
        value *= np.uint64(0xFF51AFD7ED558CCD)
        least = int(value.argmin())
        value[least] = np.iinfo(np.uint64).max
        picked[j] = sorted((least, int(value.argmin())))
    pairs = labelled[picked]
    return mix(pairs[:, 0] * np.uint64(3) + pairs[:, 1] + np.arange(keys, dtype=np.uint64))


def aligned_similarity(a: np.ndarray, b: np.ndarray, threshold: float = THRESHOLD) -> float:
    """Matches of an in-order alignment over all items of both; at least the threshold if the best one is.

    The shared start and end are matched first, which may suffice. The rest is aligned inside the band that an alignment
    reaching the threshold can't leave, a row of the table at a time as the bits of one number.
    """
    total = len(a) + len(b)
    if not total:
        return 1.0
    spare = total - int(np.ceil(2 * threshold / (1 + threshold) * total - 1e-9))
    if abs(len(a) - len(b)) > spare:
        return 0.0
    short = min(len(a), len(b))
    differ = np.flatnonzero(a[:short] != b[:short])
    start = int(differ[0]) if len(differ) else short
    rest = short - start
    differ = np.flatnonzero(a[::-1][:rest] != b[::-1][:rest])
    end = int(differ[0]) if len(differ) else rest
    matched = start + end
    if total - 2 * matched > spare:
        left, right = a[start : len(a) - end].tolist(), b[start : len(b) - end].tolist()
        where: dict[int, int] = {}
        for i, item in enumerate(left):
            where[item] = where.get(item, 0) | 1 << i
        full, band = (1 << len(left)) - 1, (1 << 2 * spare + 1) - 1
        row = full
        for i, item in enumerate(right):
            near = band << i - spare if i >= spare else band >> spare - i
            found = row & where.get(item, 0) & near
            row = ((row + found) | (row - found)) & full
        matched += len(left) - row.bit_count()
    return matched / (total - matched)


def linked(texts: list[str], threshold: float = THRESHOLD) -> Iterator[tuple[int, int]]:
    """Links that join the same texts as all pairs at or over the threshold would."""
    runs = [word_hashes(t) for t in texts]
    labels = [label_occurrences(r) for r in runs]
    sizes = np.array([len(x) for x in labels])
    known, ids = np.unique(np.concatenate(labels), return_inverse=True)
    ends = np.cumsum(sizes)
    own = [ids[e - n : e] for e, n in zip(ends, sizes)]
    here, left = np.zeros(len(known), bool), np.arange(len(texts))
    while len(left):
        queue, left = [int(left[0])], left[1:]
        while queue and len(left):
            at = queue.pop()
            close = left[(sizes[left] >= threshold * sizes[at]) & (threshold * sizes[left] <= sizes[at])]
            filled = close[sizes[close] > 0]
            shared = np.zeros(len(close))
            if len(filled):
                here[own[at]] = True
                starts = np.concatenate([[0], np.cumsum(sizes[filled])[:-1]])
                shared[sizes[close] > 0] = np.add.reduceat(here[np.concatenate([own[i] for i in filled])], starts, dtype=np.int64)
                here[own[at]] = False
            likely = close[shared >= threshold * (sizes[close] + sizes[at] - shared) - 1e-9]
            reached = [int(i) for i in likely if aligned_similarity(runs[at], runs[i], threshold) >= threshold - 1e-9]
            yield from ((at, i) for i in reached)
            queue += reached
            left = np.setdiff1d(left, reached, assume_unique=True)


def _sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        labelled = [label_occurrences(shingles(t)) for t in batch["text"]]
        keys = [order_minhash(x).view(np.int64) if len(x) else np.zeros(0, np.int64) for x in labelled]
        yield pd.DataFrame({"node": batch["node"], "doc_id": batch["doc_id"], "chars": batch["text"].str.len(), "keys": keys})


def _link_groups(threshold: float):
    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, nodes, texts, found = None, [], [], []
        for batch in batches:
            # The leader comes first and once more if the block is its own; a link to itself says nothing.
            for key, block, node, text in zip(batch["key"], batch["block"], batch["node"], batch["text"]):
                if (key, block) != group:
                    if len(nodes) > 1:
                        found += [(nodes[i], nodes[j]) for i, j in linked(texts, threshold)]
                    group, nodes, texts = (key, block), [], []
                if not nodes or nodes[-1] != node:
                    nodes.append(node)
                    texts.append(text)
            yield pd.DataFrame(found, columns=["a", "b"])
            found = []
        if len(nodes) > 1:
            yield pd.DataFrame([(nodes[i], nodes[j]) for i, j in linked(texts, threshold)], columns=["a", "b"])

    return link


def with_nodes(docs: DataFrame, node: str = "node") -> DataFrame:
    """Adds the digest that all copies of a text share; a null text counts as empty."""
    return docs.withColumn(node, F.md5(F.coalesce(F.col("text").cast("string"), F.lit(""))))


def sketch(docs: DataFrame) -> DataFrame:
    """(node, first, chars, keys) for each distinct text, `first` being its least doc_id; written once."""
    work_root(docs.sparkSession)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = with_nodes(docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")))
    sketches = rows.mapInPandas(_sketch, f"node string, doc_id {id_type}, chars int, keys array<long>")
    return (
        sketches.groupBy("node")
        .agg(F.min("doc_id").alias("first"), F.first("chars").alias("chars"), F.first("keys").alias("keys"))
        .checkpoint()
    )


def _compare(docs: DataFrame, places: DataFrame, threshold: float) -> DataFrame:
    """Links (a, b) inside each (key, block) of places (node, first, key, block, turn), searched by turn."""
    at = places.groupBy("node", "first").agg(F.collect_set(F.struct("key", "block", "turn")).alias("places"))
    texts = with_nodes(docs.select("doc_id", "text")).withColumnRenamed("node", "of")
    return (
        texts.join(at, (F.col("of") == F.col("node")) & F.col("doc_id").eqNullSafe(F.col("first")))
        .select("node", "text", F.explode("places").alias("at"))
        .select("at.key", "at.block", "at.turn", "node", "text")
        .repartition("key", "block")
        .sortWithinPartitions("key", "block", "turn", "node")
        .mapInPandas(_link_groups(threshold), "a string, b string")
    )


def _blocks(texts: str, chars: str) -> Column:
    return F.ceil(F.greatest(F.col(texts) / BLOCK_TEXTS, F.col(chars) / BLOCK_CHARS)).cast("int")


def _dealt(blocks: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(blocks)).cast("int")


def _every(blocks: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))


def _leaders(members: DataFrame) -> DataFrame:
    """(key, blocks, node, first) of the text in each group whose keys are shared by the most texts."""
    reach = members.groupBy("node").agg(F.sum("texts").alias("reach")).withColumnRenamed("node", "of")
    best = F.max(F.struct("reach", "node", "first")).alias("best")
    found = members.join(reach, F.col("node") == F.col("of")).groupBy("key", "blocks").agg(best)
    return found.select("key", "blocks", "best.node", "best.first")


def first_places(members: DataFrame, leaders: DataFrame) -> DataFrame:
    """Each member of a large group in one block, and the group's leader at the head of every block."""
    own = members.select("node", "first", "key", _dealt("blocks").alias("block"), F.lit(1).alias("turn"))
    return own.union(leaders.select("node", "first", "key", _every("blocks").alias("block"), F.lit(0).alias("turn")))


def second_places(members: DataFrame, leaders: DataFrame, roots: DataFrame) -> DataFrame:
    """Blocks in which the members outside their group's largest component meet all members of the group."""
    rooted = members.join(roots.withColumnRenamed("node", "of"), F.col("node") == F.col("of"), "left")
    rooted = rooted.withColumn("root", F.coalesce("root", "node"))
    sizes = rooted.groupBy("key", "root").agg(F.count("*").alias("n"), F.sum("chars").alias("sum"))
    largest = sizes.groupBy("key").agg(
        F.max(F.struct("n", "root")).alias("largest"), F.max_by("sum", F.struct("n", "root")).alias("held"), F.sum("n").alias("n"), F.sum("sum").alias("sum")
    )
    outside = largest.select(
        "key", F.col("largest.root").alias("main"), (F.col("n") - F.col("largest.n")).alias("n"), (F.col("sum") - F.col("held")).alias("sum")
    )
    outside = F.broadcast(outside.filter("n > 0").select("key", "main", _blocks("n", "sum").alias("parts")).checkpoint())
    # A block is one part of those outside with one block of the whole group.
    block = (F.col("part") * F.col("blocks") + F.col("of_all")).alias("block")
    place = lambda rows, turn: rows.select("node", "first", "key", block, F.lit(turn).alias("turn"))
    apart = rooted.join(outside, "key").filter("root != main").withColumn("part", _dealt("parts"))
    everyone = members.join(outside, "key").withColumn("of_all", _dealt("blocks"))
    heads = leaders.join(outside, "key").withColumn("of_all", _every("blocks"))
    return (
        place(apart.withColumn("of_all", _every("blocks")), 1)
        .union(place(everyone.withColumn("part", _every("parts")), 1))
        .union(place(heads.withColumn("part", _every("parts")), 0))
    )


def near_components(docs: DataFrame, sketches: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """(node, root) for the nodes that are linked, directly or not, to a lesser one at or over the threshold."""
    keyed = sketches.select("node", "first", "chars", F.explode("keys").alias("key"))
    # Two hashes over its members tell a group from others of its size.
    members = [F.bit_xor(F.xxhash64("node", F.lit(k))).alias(f"members{k}") for k in range(2)]
    groups = keyed.groupBy("key").agg(F.count("*").alias("texts"), F.sum("chars").alias("sum"), *members).filter("texts > 1")
    groups = groups.groupBy("texts", "sum", "members0", "members1").agg(F.min("key").alias("key"))
    groups = groups.select("key", "texts", _blocks("texts", "sum").alias("blocks")).checkpoint()
    small = keyed.join(groups.filter("blocks <= 1"), "key").select("node", "first", "key", F.lit(0).alias("block"), F.lit(1).alias("turn"))
    large = groups.filter("blocks > 1")
    if large.isEmpty():
        return connected_components(_compare(docs, small, threshold))
    members = keyed.join(F.broadcast(large), "key").checkpoint()
    leaders = _leaders(members).checkpoint()
    links = _compare(docs, small.union(first_places(members, leaders)), threshold)
    roots = connected_components(links)
    more = _compare(docs, second_places(members, leaders, roots), threshold)
    return connected_components(more.union(roots.toDF("a", "b")))


def text_classes(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """(node, first, class_id) for each distinct text; class_id is the least doc_id of its component."""
    sketches = sketch(docs)
    roots = near_components(docs, sketches, threshold)
    rooted = sketches.select("node", "first").join(roots, "node", "left")
    rooted = rooted.select("node", "first", F.coalesce("root", "node").alias("root"))
    least = rooted.groupBy("root").agg(F.min("first").alias("class_id"), F.min(F.struct("first", "node")).alias("kept"))
    return rooted.join(least, "root").select("node", "first", "class_id", F.col("kept.node").alias("kept_node"))


def classify(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """(doc_id, class_id) for every row: the least doc_id among the documents it is linked to.

    Links are transitive. A null text counts as empty, and texts without a word are alike only if equal.
    A class whose ids are all null has a null class_id.
    """
    found = text_classes(docs, threshold).select("node", "class_id")
    return with_nodes(docs.select("doc_id", "text")).select("doc_id", "node").join(found, "node").select("doc_id", "class_id")


def keep_one_of_each(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One document of each class, the first by doc_id (nulls first), in the input's columns."""
    node, kept, first = free_names(docs, "_node", "_kept", "_first")
    chosen = text_classes(docs, threshold).filter("node = kept_node").select(F.col("node").alias(kept), F.col("first").alias(first))
    same = (F.col(node) == F.col(kept)) & F.col("doc_id").eqNullSafe(F.col(first))
    return with_nodes(docs, node).join(chosen, same).dropDuplicates([kept]).select(*docs.columns)


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return classify(read_table(spark, folder, "documents"))
