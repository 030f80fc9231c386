"""Document fingerprints by Order MinHash, as column expressions.

The five-word shingles of a text are numbered by occurrence, so that a repeated shingle counts as often
as it stands there, and hashed. The 64 least are kept and put back into text order; the hash of each
two that follow each other is an element of the fingerprint. Moving or changing text breaks such pairs
up, so fingerprints differ with the edits between two texts and not only with their vocabulary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from timberline.llm.common import free_names, neighbours, read_table, words_of

SHINGLE = 5
KEPT = 64
#: Low bits of a hash that carry the shingle's place in the text.
PLACE_BITS = 24
_PLACE = (1 << PLACE_BITS) - 1


def _kept_repeats(repeats: Column) -> Column:
    """The least hashes among second and later occurrences, which come sorted by shingle and place."""
    zero = F.struct(F.lit(0).cast("long").alias("of"), F.lit(0).alias("number"), F.array().cast("array<long>").alias("least"))

    def step(state: Column, x: Column) -> Column:
        of = F.shiftright(x, PLACE_BITS)
        number = F.when(state["of"] == of, state["number"] + 1).otherwise(F.lit(1))
        hashed = F.xxhash64(of, number).bitwiseAND(F.lit(~_PLACE)).bitwiseOR(x.bitwiseAND(F.lit(_PLACE)))
        room = (F.size(state["least"]) < KEPT) | (hashed < F.element_at(state["least"], -1))
        least = F.when(room, F.slice(F.sort_array(F.array_append(state["least"], hashed)), 1, KEPT)).otherwise(state["least"])
        return F.struct(of.alias("of"), number.alias("number"), least.alias("least"))

    return F.aggregate(repeats, zero, step)["least"]


def with_fingerprint(df: DataFrame, text: str, into: str) -> DataFrame:
    """Adds the fingerprint of a text column as an array of integers; empty without words."""
    words, hashes, repeats, kept = free_names(df, "_words", "_hashes", "_repeats", "_kept")
    hashed = F.transform(
        neighbours(F.col(words), SHINGLE),
        lambda w, i: F.xxhash64(w).bitwiseAND(F.lit(~_PLACE)).bitwiseOR(F.least(i, F.lit(_PLACE)).cast("long")),
    )
    same = lambda p: F.shiftright(p["w0"], PLACE_BITS) == F.shiftright(p["w1"], PLACE_BITS)
    once = F.slice(F.array_except(F.col(hashes), F.col(repeats)), 1, KEPT)
    least = F.when(F.size(repeats) == 0, F.slice(F.col(hashes), 1, KEPT)).otherwise(
        F.slice(F.sort_array(F.concat(once, _kept_repeats(F.col(repeats)))), 1, KEPT)
    )
    place_first = F.transform(
        F.col(kept),
        lambda x: F.shiftleft(x.bitwiseAND(F.lit(_PLACE)), 63 - PLACE_BITS).bitwiseOR(
            F.shiftrightunsigned(x, PLACE_BITS + 1)
        ),
    )
    shingle = lambda x: x.bitwiseAND(F.lit((1 << 63 - PLACE_BITS) - 1))
    pairs = F.transform(neighbours(F.col(kept), 2), lambda p: F.hash(shingle(p["w0"]), shingle(p["w1"])))
    return (
        df.withColumn(words, words_of(F.coalesce(F.col(text), F.lit(""))))
        .withColumn(hashes, F.sort_array(hashed))
        .withColumn(repeats, F.transform(F.filter(neighbours(F.col(hashes), 2), same), lambda p: p["w1"]))
        .withColumn(kept, least)
        .withColumn(kept, F.sort_array(place_first))
        .withColumn(into, F.array_distinct(pairs))
        .drop(words, hashes, repeats, kept)
    )


def likeness(a: Column, b: Column) -> Column:
    """Share of two fingerprints' elements that both hold, from 0 to 1; 1 for equal ones, empty ones too."""
    shared = F.size(F.array_intersect(a, b))
    return F.when(a == b, F.lit(1.0)).otherwise(2.0 * shared / (F.size(a) + F.size(b)))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as eight hexadecimal digits for each element."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), "")


def in_blocks(docs: DataFrame, blocks: int) -> DataFrame:
    """Adds `block`, ranges of ascending doc_id, and `ahead`, true for a copy of the row after a block's last.

    Block limits are ids of the table, so the first row of each is known without looking at it. Null ids
    come first, and the row after the last is the first.
    """
    shares = [k / blocks for k in range(blocks)]
    found = docs.agg(F.min("doc_id"), F.percentile_approx("doc_id", shares), F.count_if(F.col("doc_id").isNull())).first()
    limits = sorted({found[0], *(found[1] or [])} - {None})
    known = F.lit(limits).cast("array<long>") if limits else F.array().cast("array<long>")
    block = F.size(F.filter(known, lambda x: x <= F.col("doc_id")))
    first = F.col("doc_id").isNull() if found[2] else F.col("doc_id") == F.lit(limits[0] if limits else None)
    copies = F.array_compact(
        F.array(
            F.struct(block.alias("block"), F.lit(False).alias("ahead")),
            F.when(F.array_contains(known, F.col("doc_id")), F.struct((block - 1).alias("block"), F.lit(True).alias("ahead"))),
            F.when(first, F.struct(F.lit(len(limits)).alias("block"), F.lit(True).alias("ahead"))),
        )
    )
    return docs.withColumn("at", F.explode(copies)).select("at.block", "at.ahead", *docs.columns)


def compare_with_edits(docs: DataFrame, blocks: int | None = None) -> DataFrame:
    """Fingerprints of each text and of an edited one, and how like the text's they and the next text's are.

    The edited text ends in the start of the next document's text, by ascending doc_id, in place of its
    own second half. A null text counts as empty; among equal ids the text decides the order.
    """
    blocks = blocks or 8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = in_blocks(docs.select(F.col("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")), blocks)
    order = Window.partitionBy("block").orderBy("ahead", F.col("doc_id").asc_nulls_first(), "text")
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.left(F.col("text"), F.col("n_chars").cast("int") - half), F.left(F.coalesce("next", F.lit("")), half))
    paired = (
        rows.withColumns({"next": F.lead("text").over(order), "n_chars": F.length("text").cast("long")})
        .withColumn("edited", edited)
        .drop("next")
    )
    printed = with_fingerprint(with_fingerprint(paired, "text", "print"), "edited", "edited_print")
    return printed.withColumn("next_print", F.lead("print").over(order)).filter(~F.col("ahead")).select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("print")).alias("fingerprint"),
        as_text(F.col("edited_print")).alias("edited_fingerprint"),
        likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        likeness(F.col("print"), F.col("next_print")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edited text and the next document."""
    return compare_with_edits(read_table(spark, folder, "documents"))
