"""Line-first quality rules: clean a text line by line, then judge what is left.

Every line is tested on its own for symbol noise, shouting, navigation and web boilerplate, and repeats of an
earlier line go too. A line that ends like a sentence is hardly ever a menu or a button, so the rules for those
only look at lines without closing punctuation. A document is rejected when its basic counts fail (too few words,
too many repeated word triples) or when the lines removed held too much of its text. All of it is
column expressions over one row per document: nothing is shuffled, whatever the sources' sizes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from timberline.llm.common import BLANK_RUN, BLANKS, free_names, neighbours, read_table, words_of

SYMBOLS = "[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

#: A line fails when more than this share of its words carries a symbol or ends in `!!`.
MAX_NOISY_WORDS = 0.3
#: A document is rejected when its failing lines hold more than this share of its characters.
MAX_REMOVED_SHARE = 0.5
#: A line fails when phrases of site furniture make up more than this share of its words.
MAX_FURNITURE = 0.3
#: Phrases of site furniture, as lower-case text.
BOILERPLATE = [
    "accept cookies",
    "all cookies",
    "back to top",
    "click here",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "sign in",
    "skip to content",
    "subscribe to our newsletter",
    "terms of use",
]
#: Words and phrases of menus, buttons and notices, which mark a short line without closing punctuation: English,
#: German, French and Spanish.
LABELS = [
    "about us", "add to cart", "contact", "cookies?", "copyright", "facebook", "homepage", "log ?in", "log ?out", "menu",
    "more info", "newsletter", "next page", "privacy", "read more", "register", "search", "see also", "share", "sign up",
    "sitemap", "subscribe", "twitter",
    "abonnieren", "anmelden", "datenschutz", "impressum", "in den warenkorb", "kontakt", "mehr erfahren", "startseite",
    "suche", "teilen", "weiterlesen",
    "accueil", "connexion", "en savoir plus", "lire la suite", "mentions légales", "partager", "plan du site",
    "recherche", "s'abonner", "s'inscrire",
    "aviso legal", "buscar", "compartir", "iniciar sesión", "inicio", "leer más", "regístrate", "suscríbete",
]
#: A line of capitalised words only, with four capitals at least. Every quantifier over runs of words is possessive:
#: one that can backtrack recurses for each word, and a long line then overflows the stack.
NAMES = r"^\s*+(?=(?:\P{Lu}*+\p{Lu}){4})(?:[^\p{L}\s]*+\p{Lu}\S*+\s*+)++$"
#: Most words of a line that such a label marks, and of an item between the separators of a menu.
LABEL_WORDS, ITEM_WORDS = 6, 4


def has_word(line: Column) -> Column:
    """Whether a line holds anything but blanks."""
    return F.trim(line, F.lit(BLANKS)) != ""


def is_navigation(line: Column, words: Column) -> Column:
    """Whether a line is a menu, a path of links, or the label of a button or notice.

    That is a line without closing punctuation that has short items between separators, or consists of
    capitalised words only, with four capitals at least, or is short and holds a known label.
    """
    separators = F.regexp_count(line, F.lit(r"[»›·•|]|(?<=\s)[>/](?=\s)"))
    menu = (separators > 0) & (words <= (ITEM_WORDS + 1) * (separators + 1))
    names = line.rlike(NAMES)
    label = (words <= LABEL_WORDS) & line.rlike(rf"(?iu)(?<![\p{{L}}\p{{N}}])(?:{'|'.join(LABELS)})(?![\p{{L}}\p{{N}}])")
    finished = line.rlike(r"[.!?…:;,][\p{Pe}\p{Pf}\"'*]*\s*$")
    return F.when(finished, F.lit(False)).otherwise(menu | names | label)


def line_passes(line: Column) -> Column:
    """Whether one line reads like prose: few noisy words, no navigation, not mostly site furniture."""
    words = F.regexp_count(line, F.lit(r"[^\x20\x09-\x0D]+"))
    noisy = F.regexp_count(line, F.lit(r"(?:[#*$%&|<>]|!!)[^\x20\x09-\x0D]*"))
    prose = ~line.rlike(r"[#*$%&|<>]|!!") | (noisy <= words * MAX_NOISY_WORDS)
    lower = F.lower(line)
    phrases = F.regexp_extract_all(lower, F.lit(rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(BOILERPLATE)})(?![\p{{L}}\p{{N}}])"), F.lit(0))
    furniture = F.regexp_count(F.array_join(phrases, " "), F.lit("[^ ]+"))
    named = reduce(Column.__or__, [F.contains(lower, F.lit(phrase)) for phrase in BOILERPLATE])
    return prose & (~named | (furniture <= words * MAX_FURNITURE)) & ~is_navigation(line, words)


def repeated_words(triples: Column) -> Column:
    """Words inside triples that occur twice, from sorted structs of a triple's hash and its position."""
    equal = F.filter(neighbours(triples, 2), lambda p: p["w0"]["hash"] == p["w1"]["hash"])
    covered = F.transform(equal, lambda p: F.array(*[p[w]["at"] + k for w in ("w0", "w1") for k in range(3)]))
    return F.size(F.array_distinct(F.flatten(covered)))


def judge_lines(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds the struct `quality` and the string `clean_text` (each with a trailing _ if the name is taken).

    `quality` holds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, removed_share,
    base_failed and kept. A null text counts as an empty one: no words, so base_failed. Lines without
    a word are dropped from `clean_text`; of equal lines the first stays. Repeated rows are judged
    alike. Word triples are compared by their 64-bit hash.
    """
    quality, clean = free_names(docs, "quality", "clean_text")
    t, words, lines, passing, triples, n, repeated, share = free_names(
        docs, "_text", "_words", "_lines", "_passing", "_triples", "_n", "_repeated", "_share"
    )
    col = F.col
    hashed = F.transform(
        neighbours(col(words), 3),
        lambda w, i: F.struct(F.xxhash64(w).alias("hash"), i.alias("at")),
    )
    chars = F.length(F.array_join(col(words), ""))
    left = F.length(F.regexp_replace(F.array_join(col(passing), ""), BLANK_RUN, ""))
    base_failed = (col(n) < MIN_WORDS) | (100 * col(repeated) > MAX_REPEATED_PERCENT * col(n))
    measures = F.struct(
        col(n).alias("n_words"),
        chars.cast("long").alias("word_chars"),
        F.regexp_count(col(t), F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(col(lines)))).cast("long").alias("n_dup_lines"),
        col(repeated).alias("n_repeat_words"),
        col(share).alias("removed_share"),
        base_failed.alias("base_failed"),
        (~base_failed & (col(share) <= MAX_REMOVED_SHARE)).alias("kept"),
    )
    return (
        docs.withColumn(t, F.coalesce(col(text).cast("string"), F.lit("")))
        .withColumns({words: words_of(col(t)), lines: F.filter(F.split(col(t), "\n"), has_word)})
        .withColumns(
            {
                n: F.size(words).cast("long"),
                passing: F.array_distinct(F.filter(col(lines), line_passes)),
            }
        )
        .withColumn(triples, F.sort_array(hashed))
        .withColumns(
            {
                repeated: repeated_words(col(triples)).cast("long"),
                share: F.when(F.size(passing) == F.size(lines), F.lit(0.0)).otherwise(1 - left / chars),
            }
        )
        .withColumn(clean, F.array_join(col(passing), "\n"))
        # A generator, because a filter on its column is not pushed below it. Pushed down, the filter would
        # repeat the expressions above for every word.
        .select("*", F.explode(F.array(measures)).alias(quality))
        .drop(t, words, lines, passing, triples, n, repeated, share)
    )


def keep_clean_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their failing and repeated lines removed, in the input's columns."""
    quality, clean = free_names(docs, "quality", "clean_text")
    passed = judge_lines(docs).filter(F.col(quality)["kept"]).withColumn("text", F.col(clean))
    if "n_chars" in docs.columns:
        passed = passed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return passed.select(*docs.columns)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the line rules for every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "removed_share", "base_failed", "kept"]
    return judge_lines(docs).select("doc_id", *[F.col("quality")[n].alias(n) for n in names])
