"""Text expressions. Lengths and comparisons are based on Unicode code points."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    btrim,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    substring_index,
    translate,
    when,
)

# Unicode whitespace plus the four information separators; the highest code point is U+3000.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
WHITE_SPACE_CLASS = "[" + "".join(f"\\u{ord(char):04x}" for char in WHITE_SPACE) + "]"

# Regex character classes for scripts written without spaces, and for all other letters and numbers.
_UNSPACED_SCRIPT_CLASS = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}ー]"
_SPACED_SCRIPT_CLASS = rf"[\p{{L}}\p{{N}}&&[^{_UNSPACED_SCRIPT_CLASS[1:-1]}]]"

# English stop words, which carry no information about a request's topic.
STOP_WORDS = """
    about after afterwards again all also and any are because been before behind between both but
    can could did does done each else every first for from had has have help her here him his how
    inside instead into its just let more most must need needs next not now off once one only other
    our out over please quickly same she should since some still than thank thanks that the their
    them then there these they thing this those through too try under until very want was were what
    when where which while who why will with without would yes yet you your
""".split()

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def normalize_newlines(text: Column | str) -> Column:
    """Convert CRLF and lone CR to LF."""
    return regexp_replace(text, "\r\n?", "\n")


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each run of whitespace with a single space."""
    return regexp_replace(text, f"{WHITE_SPACE_CLASS}+", " ")


def non_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return when(text != "", text)


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase alphanumeric words, preserving order and duplicates."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0)


def word_set(text: Column | str) -> Column:
    """Return the distinct words in sorted order."""
    return sort_array(array_distinct(words(text)))


def signature(text: Column | str) -> Column:
    """Build a normalized key that ignores case, punctuation, word order and duplicate words."""
    return array_join(word_set(text), " ")


def squeezed(text: Column | str) -> Column:
    """Lowercase the text and remove all whitespace."""
    return regexp_replace(lower(text), WHITE_SPACE_CLASS, "")


def trigrams(text: Column | str) -> Column:
    """Return the distinct character trigrams, which also work for scripts without spaces."""
    return array_distinct(regexp_extract_all(text, lit("(?s)(?=(...))."), 1))


def project_name(path: Column | str) -> Column:
    """Return the basename of a working directory (the text after the last slash)."""
    return substring_index(path, "/", -1)


def ascii_lower(text: Column | str) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def matches_folder_suffix(lowercase_path: Column, folder_name: str) -> Column:
    """Return whether a path normalized with `ascii_lower` matches LIKE `%/<folder_name>`.

    `%` and `_` in `folder_name` act as wildcards and cannot be escaped.
    """
    return lowercase_path.like(
        "%/" + folder_name.translate(_ASCII_LOWER).replace("\\", "\\\\")
    )


def terms(text: Column | str) -> Column:
    """Extract distinct ML features: words, plus character bigrams for scripts without spaces."""
    term_pattern = rf"(?=({_UNSPACED_SCRIPT_CLASS}{{2}}|{_SPACED_SCRIPT_CLASS}+))(?:{_SPACED_SCRIPT_CLASS}+|.)"
    return array_distinct(regexp_extract_all(lower(text), lit(term_pattern), 1))
