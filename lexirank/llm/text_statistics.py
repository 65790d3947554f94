"""Per-text measures that quality rules and quality models are learned from.

All measures are built-in Spark expressions over one text, so a row needs no
shuffle and no Python. A word is a run of characters other than blanks, tabs
and line breaks (U+0020, U+0009 to U+000D). NULL counts as an empty text.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = r"[^#*$%&|<>]+"
WINDOW = 3
_POSITION = (1 << 24) - 1

#: Ratios derived from the counts; every learned rule or model reads these.
FEATURES = (
    "n_words",
    "mean_word_chars",
    "symbol_share",
    "upper_share",
    "mark_share",
    "distinct_share",
    "repeat_share",
    "duplicate_line_share",
    "words_per_line",
)


def _repeated_words(windows: Column) -> Column:
    """Words covered by the marked window starts: overlapping windows share words."""
    gap = lambda start, i: F.least(F.lit(WINDOW), F.coalesce(F.get("_starts", i + 1) - start, F.lit(WINDOW)))
    return F.aggregate(F.transform(windows, gap), F.lit(0), lambda total, x: total + x)


def text_statistics(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns, then word, symbol, line and repetition counts of each text.

    n_repeat_words counts the words inside three-word windows that occur at
    least twice in the text, first occurrence included: windows are sorted by
    hash within the row, so equal ones are neighbours and the work grows with
    n log n. Texts of any length are measured whole.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    source = docs.select(*keep, body.alias("_text"))
    worded = source.withColumn("_words", F.regexp_extract_all("_text", F.lit(WORD), F.lit(0))).withColumn(
        "_lines", F.filter(F.split("_text", "\n", -1), lambda line: line.rlike(WORD))
    )
    # One long per window, the upper bits of its hash over its position: sorting puts equal windows side by side.
    # The last two windows run past the end and so equal none.
    packed = lambda w, i: (
        F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2)).bitwiseAND(F.lit(~_POSITION)).bitwiseOR(i)
    )
    ranked = worded.withColumn("_sorted", F.sort_array(F.transform("_words", packed)))
    at = lambda x: x.bitwiseAND(F.lit(_POSITION)).cast("int")
    same_words = lambda x, y: reduce(
        and_, [F.get("_words", at(x) + k) == F.get("_words", at(y) + k) for k in range(WINDOW)]
    )
    beside = lambda step: F.filter(
        "_sorted",
        lambda x, i: (F.shiftright(x.bitwiseXOR(F.get("_sorted", i + step)), _POSITION.bit_length()) == 0)
        & same_words(x, F.get("_sorted", i + step)),
    )
    first = ranked.withColumn("_first", beside(1))
    twice = F.when(F.size("_first") > 0, F.array_union("_first", beside(-1))).otherwise(F.col("_first"))
    starts = first.withColumn("_starts", F.sort_array(F.transform(twice, at)))
    without = lambda pattern: F.length(F.regexp_replace("_text", pattern, ""))
    as_long = lambda c: c.cast("long")
    return starts.select(
        *keep,
        as_long(F.size("_words")).alias("n_words"),
        as_long(F.length(F.array_join("_words", ""))).alias("word_chars"),
        as_long(without(SYMBOLS)).alias("n_symbols"),
        as_long(F.size("_lines") - F.size(F.array_distinct("_lines"))).alias("n_dup_lines"),
        as_long(_repeated_words(F.col("_starts"))).alias("n_repeat_words"),
        as_long(F.size("_lines")).alias("n_lines"),
        as_long(F.size(F.array_distinct("_words"))).alias("n_distinct_words"),
        as_long(without(r"\P{Lu}+")).alias("n_upper"),
        as_long(without(r"[^\p{P}]+")).alias("n_marks"),
    )


def with_features(statistics: DataFrame) -> DataFrame:
    """Adds the FEATURES columns (doubles) to a table of text statistics; empty texts give zeros."""
    share = lambda part, whole: F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(F.lit(0.0))
    return statistics.withColumns(
        {
            "mean_word_chars": share("word_chars", "n_words"),
            "symbol_share": share("n_symbols", "word_chars"),
            "upper_share": share("n_upper", "word_chars"),
            "mark_share": share("n_marks", "word_chars"),
            "distinct_share": share("n_distinct_words", "n_words"),
            "repeat_share": share("n_repeat_words", "n_words"),
            "duplicate_line_share": share("n_dup_lines", "n_lines"),
            "words_per_line": share("n_words", "n_lines"),
        }
    )
