"""Line-first quality rules: clean each line, then judge the document by what is left.

A document fails when the rules remove more than ``MAX_LOST`` of its text, or
when it is very short or repeats itself.  Everything is an expression over one
row, so no row is shuffled and a document of any length stays where it is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.llm.texts import WORD, word_hashes

MIN_WORDS = 10
WINDOW = 5
#: Largest share, in percent, of words inside repeated windows.
MAX_REPEATED_PCT = 20
#: Largest share of the text's characters that the line rules may remove.
MAX_LOST = 0.5

#: Separators of menus and breadcrumb trails.
MENU_MARKS = "|»›•"
#: Characters that pile up in markup debris and spam.
DEBRIS_MARKS = "#*$%&<>{}~^"
#: Phrases of page furniture, in lower case.
BOILERPLATE = (
    r"all rights reserved|copyright \(c\)|©|licensed under|terms of (use|service)|privacy policy|cookie|"
    r"enable javascript|click here|sign (in|up) |log in to|subscribe to|share this|read more$"
)
#: Most words of a line for each such phrase in it that still make it page furniture; longer lines only mention one.
PHRASE_WORDS = 20


def line_passes(line: Column) -> Column:
    """Whether one line reads as prose.

    It fails on any of these: as many menu marks as every fourth word or more
    (three at least); debris marks on a tenth of its characters; doubled
    exclamation marks on every fourth word; a phrase of page furniture for
    every PHRASE_WORDS words or fewer.
    Lines without words pass, since they remove nothing.
    """
    n_words = F.regexp_count(line, F.lit(WORD + "+"))
    size = F.length(line)
    menu = size - F.length(F.translate(line, MENU_MARKS, ""))
    debris = size - F.length(F.translate(line, DEBRIS_MARKS, ""))
    shouts = F.regexp_count(line, F.lit(r"!!+"))
    phrases = F.regexp_count(F.lower(line), F.lit(BOILERPLATE))
    return ~(
        ((menu >= 3) & (menu * 4 >= n_words))
        | ((debris >= 3) & (debris * 10 >= size))
        | ((shouts >= 2) & (shouts * 4 >= n_words))
        | ((phrases >= 1) & (phrases * PHRASE_WORDS >= n_words))
    )


def clean_lines(text: Column) -> Column:
    """The text without the lines that fail; NULL stays NULL."""
    return F.array_join(F.filter(F.split(text, "\n", -1), line_passes), "\n")


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measures and verdict of every document, one row for each input row.

    Returns the id, ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier
    line), ``n_repeat_words`` (words covered by five-word windows that occur
    twice or more), ``base_failed``, ``kept``, ``lost_share`` (of the text's
    characters, by the line rules) and ``clean_text``.  A NULL or empty text has
    no words and fails; its ``clean_text`` is as the input.  Other columns of
    ``docs`` are ignored.
    """
    row = docs.select(F.col(id_col).alias(id_col), F.col(text_col).alias("_text"))
    size = F.length("_text")
    lines = F.filter(F.split("_text", "\n", -1), lambda x: x.rlike(WORD))
    step = row.select(
        id_col,
        word_hashes(F.col("_text")).alias("_h"),
        (size - F.length(F.translate("_text", " \t\n\x0b\x0c\r", ""))).alias("_blanks"),
        size.alias("_size"),
        (size - F.length(F.translate("_text", "#*$%&|<>", ""))).alias("_symbols"),
        lines.alias("_lines"),
        clean_lines(F.col("_text")).alias("clean_text"),
    )
    found = F.struct(
        F.size("_h").cast("long").alias("n_words"),
        F.coalesce(F.col("_size") - F.col("_blanks"), F.lit(0)).cast("long").alias("word_chars"),
        F.coalesce("_symbols", F.lit(0)).cast("long").alias("n_symbols"),
        F.coalesce(F.size("_lines") - F.size(F.array_distinct("_lines")), F.lit(0)).cast("long").alias("n_dup_lines"),
        F.col("_repeated").cast("long").alias("n_repeat_words"),
        F.coalesce(F.lit(1.0) - F.length("clean_text") / F.nullif("_size", F.lit(0)), F.lit(0.0)).alias("lost_share"),
        "clean_text",
    )
    # A filter on the results would otherwise move below the steps and evaluate
    # them anew for each word; it stops at explode, here of a single element.
    measured = step.transform(_with_repeats).select(id_col, F.explode(F.array(found)).alias("_found")).select(id_col, "_found.*")
    repeats = F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEATED_PCT
    return measured.withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | repeats).withColumn(
        "kept", ~F.col("base_failed") & (F.col("lost_share") <= MAX_LOST)
    )


def _with_repeats(step: DataFrame) -> DataFrame:
    """Adds ``_repeated``: words of ``_h`` inside windows of WINDOW words found twice or more.

    Windows are hashed to 64 bits and sorted together with their positions, so
    equal windows become neighbours: n log n in the words of one document.  Most
    documents repeat no window and skip the sort.
    """
    parts = ", ".join(f"_h[i + {k}]" for k in range(WINDOW))
    windows = f"if(size(_h) >= {WINDOW}, transform(sequence(0, size(_h) - {WINDOW}), i -> xxhash64({parts})), array())"
    paired = (
        "if(size(array_distinct(_w)) < size(_w), sort_array(transform(_w, (x, i) -> struct(x, i))), "
        "cast(array() as array<struct<x: bigint, i: int>>))"
    )
    twice = (
        "sort_array(transform(filter(transform(_s, (e, j) -> struct(e.i as i, "
        "(j > 0 and get(_s, j - 1).x = e.x) or (j + 1 < size(_s) and get(_s, j + 1).x = e.x) as again)), e -> e.again), e -> e.i))"
    )
    covered = (
        f"aggregate(transform(_p, (x, j) -> if(j + 1 < size(_p), least({WINDOW}, get(_p, j + 1) - x), {WINDOW})), 0, (a, b) -> a + b)"
    )
    return (
        step.withColumn("_w", F.expr(windows))
        .withColumn("_s", F.expr(paired))
        .withColumn("_p", F.expr(twice))
        .withColumn("_repeated", F.expr(covered))
    )


def filter_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that pass, with their failing lines removed; the columns stay as they are.

    A column ``n_chars`` is brought in line with the cleaned text.
    """
    packed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs[text_col].alias("text"))
    judged = packed.transform(lambda d: measure(d, "row", "text")).filter("kept")
    changed = {text_col: F.col("clean_text"), "n_chars": F.length("clean_text").cast(dict(docs.dtypes).get("n_chars", "long"))}
    return judged.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])
