from lexirank.functions.text import (
    SPACE_CLASS,
    WORD_PATTERN,
    WORD_RUN_PATTERN,
    has_letter,
    is_blank,
    lower_full,
    raw_words,
    strip_one_cr,
    strip_spaces,
    tokens,
)
from lexirank.functions.time import hour_utc, unix_date_utc, utc_date

__all__ = [
    "SPACE_CLASS",
    "WORD_PATTERN",
    "WORD_RUN_PATTERN",
    "has_letter",
    "hour_utc",
    "is_blank",
    "lower_full",
    "raw_words",
    "strip_one_cr",
    "strip_spaces",
    "tokens",
    "unix_date_utc",
    "utc_date",
]
