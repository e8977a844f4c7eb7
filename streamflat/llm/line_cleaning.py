"""Line-first cleaning: drop the lines that aren't prose, then the documents
that lose too much by it.  All of it is built from Spark's own functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamflat.llm.tables import read_corpus

WHITE_SPACE = "[ \\t-\\r]+"
SYMBOLS = "#*$%&|<>"
SEPARATORS = "|»›·•→"
SENTENCE_END = "[.!?…:;。！？][\"'”’»)\\]]*\\s*$"
BOILERPLATE = ("(?i)all rights reserved|cookie (policy|settings)|accept cookies|privacy policy|terms of (use|service)|enable javascript"
               "|click here|subscribe (now|to our)|(sign|log) in|share (on|this)|read more|back to top|skip to content")

SHORT_LINE = 5  # words; a shorter line must end like a sentence
LONG_LINE = 30  # words; a longer line isn't boilerplate for naming some
MOST_SYMBOLS = 0.25  # per word
MOST_SEPARATORS = 0.2  # per word
MOST_LOST = 0.5  # share of a document's characters in dropped lines
FEWEST_WORDS = 50
MOST_REPEATED = 0.5  # share of words in repeated windows


def _count(text: Column, characters: str) -> Column:
    """How often any of the characters occurs."""
    return F.char_length(text) - F.char_length(F.translate(text, characters, ""))


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, WHITE_SPACE), "")


def is_prose(line: Column, words: Column) -> Column:
    """Whether a line of so many words passes the punctuation, navigation and boilerplate rules."""
    punctuated = (words >= SHORT_LINE) | line.rlike(SENTENCE_END)
    return ((words > 0) & punctuated & (_count(line, SYMBOLS) <= MOST_SYMBOLS * words)
            & (_count(line, SEPARATORS) <= MOST_SEPARATORS * words) & ~((words <= LONG_LINE) & line.rlike(BOILERPLATE)))


def repeated_window_words(words: str) -> Column:
    """Number of words that lie in a 3-word window found twice or more.

    Windows are compared by their hash.  Only texts with a repeat, seen by
    counting distinct windows, have theirs sorted to find where the repeats are.
    """
    windows = f"transform(slice({words}, 1, greatest(size({words}) - 2, 0)), (w, i) -> xxhash64(w, {words}[i + 1], {words}[i + 2]))"
    return F.expr(f"""
        aggregate(array({windows}), 0L, (_, found) -> CASE WHEN size(array_distinct(found)) = size(found) THEN 0L ELSE
          aggregate(array(array_sort(transform(found, (h, i) -> struct(h, i)))), 0L, (_, s) ->
            CAST(size(array_distinct(flatten(transform(
              filter(s, (x, k) -> (k > 0 AND s[greatest(k - 1, 0)].h = x.h) OR (k + 1 < size(s) AND s[least(k + 1, size(s) - 1)].h = x.h)),
              x -> array(x.i, x.i + 1, x.i + 2))))) AS BIGINT)) END)""")


def clean_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measure every text and clean it line by line.

    Returns the id column, counts over the whole text (`n_words`, `word_chars`,
    `n_symbols`, `n_dup_lines`, `n_repeat_words`), `base_failed` for texts that are
    too short or mostly repeats, `clean_text` with only the lines of prose, and
    `kept`: whether the text passed and kept enough.  A null or empty text has no
    words and fails.  Other columns of `docs` are not read.
    """
    text = F.col("text")
    split = (docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
             .withColumns({"words": _words(text), "lines": F.filter(F.split(text, "\n"), lambda line: line.rlike("[^ \\t-\\r]"))}))
    # Counted once here: within a rule, every mention would split the line again.
    counted = F.transform("lines", lambda line: F.struct(line.alias("line"), F.size(_words(line)).alias("words")))
    measured = split.select(
        id_col, F.size("words").cast("long").alias("n_words"),
        F.char_length(F.translate(text, " \t\n\x0b\f\r", "")).cast("long").alias("word_chars"),
        _count(text, SYMBOLS).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_window_words("words").alias("n_repeat_words"),
        F.array_join(F.filter(counted, lambda x: is_prose(x["line"], x["words"]))["line"], "\n").alias("clean_text"))
    failed = (F.col("n_words") < FEWEST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    left = F.char_length(F.translate("clean_text", " \t\n\x0b\f\r", ""))
    return measured.withColumns({"base_failed": failed, "kept": ~failed & (left >= (1 - MOST_LOST) * F.col("word_chars"))})


def line_quality(spark: SparkSession, base: str) -> DataFrame:
    """Counts of every document and whether line-first cleaning keeps it."""
    return clean_lines(read_corpus(spark, base)).drop("clean_text")
