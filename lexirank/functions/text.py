"""Column expressions for splitting and normalizing text.

All of them are built-in Spark expressions (regular expressions, ``lower``,
higher-order array functions), so they run inside whole-stage code generation
and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.split() sees it: tab to carriage return, the
# information separators U+001C-U+001F, NEL U+0085 and every Unicode space
# separator (Zs, Zl, Zp).
SPACE_CLASS = r"\t-\r\x1c-\x1f\x85\p{Z}"

# A raw word: a maximal run of characters other than white space.
WORD_RUN_PATTERN = r"[^\t-\r\x1c-\x1f\x85\p{Z}]+"

# A token: a word of letters, marks, digits and underscores that may keep
# inner hyphens, dots, apostrophes and decimal commas or colons (at most 32
# joins, which keeps the JVM regex engine off deep recursion on long hyphen
# chains); an ellipsis; or any other single non-space character.
WORD_PATTERN = (
    r"[\p{L}\p{M}\p{N}_]+(?:[-./'][\p{L}\p{M}\p{N}_]+|[,:]\p{N}+){0,32}"
    r"|\.\.\."
    r"|[^\t-\r\x1c-\x1f\x85\p{Z}]"
)

# A capital sigma that ends a word becomes the final form when lower-cased:
# it follows a cased letter (possibly through case-ignorable characters) and
# no cased letter follows it (again possibly through case-ignorable ones).
_CASE_IGNORABLE = r"[\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}'.:·‘’․﹒＇．]"
_FINAL_SIGMA = (
    r"(?<=[\p{Lu}\p{Ll}\p{Lt}]" + _CASE_IGNORABLE + r"{0,8})Σ"
    r"(?!" + _CASE_IGNORABLE + r"*[\p{Lu}\p{Ll}\p{Lt}])"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lower_full(c: Column | str) -> Column:
    """Locale-independent full Unicode lower-casing.

    Spark's ``lower`` maps code points one by one (``İ`` already becomes
    ``i`` plus U+0307); the context-dependent final sigma is applied first,
    and only to strings that hold a capital sigma.
    """
    c = _col(c)
    with_final = F.when(
        F.instr(c, "Σ") > 0, F.regexp_replace(c, F.lit(_FINAL_SIGMA), F.lit("ς"))
    ).otherwise(c)
    return F.lower(with_final)


def raw_words(c: Column | str) -> Column:
    """Maximal runs of non-white-space characters, in order; NULL gives []."""
    return F.regexp_extract_all(F.coalesce(_col(c), F.lit("")), F.lit(WORD_RUN_PATTERN), 0)


def tokens(c: Column | str) -> Column:
    """Lower-cased token sequence with punctuation split off; NULL gives []."""
    return F.regexp_extract_all(
        lower_full(F.coalesce(_col(c), F.lit(""))), F.lit(WORD_PATTERN), 0
    )


def is_blank(c: Column | str) -> Column:
    """True when the text holds no character other than white space (NULL too)."""
    return ~F.coalesce(_col(c), F.lit("")).rlike("[^" + SPACE_CLASS + "]")


def strip_one_cr(c: Column | str) -> Column:
    """Remove one trailing carriage return, as left by CRLF line files."""
    return F.regexp_replace(_col(c), F.lit(r"\r\z"), F.lit(""))


def strip_spaces(c: Column | str) -> Column:
    """Remove leading and trailing white space of every kind."""
    return F.regexp_replace(
        _col(c), F.lit("^[" + SPACE_CLASS + "]+|[" + SPACE_CLASS + "]+\\z"), F.lit("")
    )


def has_letter(c: Column | str) -> Column:
    """True when the string holds at least one Unicode letter."""
    return _col(c).rlike(r"\p{L}")
