"""Text expressions: cleaning, tokenising, hashtag extraction and repost flags.

All of them are native Spark expressions (regular expressions, higher-order array
functions), so they stay inside the JVM and whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters deleted by cleaning: ASCII punctuation !"#$%&'()*+,-./:;<=>?@[\]^_`{|}~,
# ASCII control characters U+0000-U+001F and U+007F, and the digits 0-9.
STRIP_PATTERN = r"[!-/:-@\[-`{-~\x00-\x1F\x7F0-9]"

# Token separators: runs of space, tab, newline, vertical tab, form feed, carriage return.
SPACE_PATTERN = r"[ \t\n\x0B\f\r]+"

# Leading or trailing white space (space, tab, newline, vertical tab, form feed, CR).
TRIM_PATTERN = r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$"

# A hashtag as written: '#' at the start of the text or after white space, then one or
# more non-white-space characters (trailing punctuation and glued tags included).
HASHTAG_PATTERN = r"(?<=^|[ \t\n\x0B\f\r])#[^ \t\n\x0B\f\r]+"

# A tag core: '#' followed by a maximal run of Unicode letters, digits and underscores.
TAG_CORE_PATTERN = r"#[\p{L}\p{N}_]+"

# What may follow a whole-tag match: a character that is not a letter, digit or '_'.
TAG_END_PATTERN = r"(?:[^\p{L}\p{N}_]|$)"


def clean_text(text: Column) -> Column:
    """Delete ASCII punctuation, control characters and digits, then lower-case.

    Deleting (not replacing) glues words around a newline or hyphen together, which
    is the scoring rule this package keeps; non-ASCII punctuation and emoji stay.
    """
    return F.lower(F.regexp_replace(text, STRIP_PATTERN, ""))


def split_tokens(clean: Column) -> Column:
    """Split cleaned text on runs of white space, dropping empty pieces."""
    return F.filter(F.split(clean, SPACE_PATTERN), lambda t: t != "")


def tokens_of(text: Column) -> Column:
    """Tokens of raw text: :func:`clean_text` then :func:`split_tokens`."""
    return split_tokens(clean_text(text))


def trim_space(text: Column) -> Column:
    """Remove leading and trailing white space, tabs and line breaks included."""
    return F.regexp_replace(text, TRIM_PATTERN, "")


def extract_hashtags(text: Column) -> Column:
    """Hashtags as written, in text order, repeats kept; an empty array when none."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(HASHTAG_PATTERN), 0),
                      F.array().cast("array<string>"))


def quote_regex(literal: str) -> str:
    """Quote a literal for a Java regular expression."""
    return r"\Q" + literal.replace(r"\E", r"\E\\E\Q") + r"\E"


def whole_tag_pattern(tag: str) -> str:
    """Pattern that finds ``tag`` inside a hashtag, followed by a non-word char or the end."""
    return quote_regex(tag) + TAG_END_PATTERN


def has_whole_tag(tags: Column, tag: str) -> Column:
    """True when some extracted hashtag holds ``tag`` as a whole, case-sensitively."""
    pattern = whole_tag_pattern(tag)
    return F.exists(tags, lambda t: t.rlike(pattern))


def has_tag_substring(tags: Column, tag: str) -> Column:
    """True when some extracted hashtag contains ``tag`` anywhere (longer tags too)."""
    return F.exists(tags, lambda t: t.contains(tag))


def carried_tags(tags: Column) -> Column:
    """Distinct tag cores carried by a post: '#B#A,' carries '#B' and '#A'."""
    cores = F.transform(tags, lambda t: F.regexp_extract_all(t, F.lit(TAG_CORE_PATTERN), 0))
    return F.array_distinct(F.flatten(cores))


def repost_flag(text: Column, mode: str = "contains") -> Column:
    """1 for a repost, else 0.

    ``contains``: the text holds 'RT' anywhere, case-sensitively (so 'PARTY' counts).
    ``prefix``: the text, without leading white space, starts with 'RT @'.
    """
    if mode == "contains":
        return text.contains("RT").cast("int")
    if mode == "prefix":
        return F.regexp_replace(text, r"^[ \t\n\x0B\f\r]+", "").startswith("RT @").cast("int")
    raise ValueError(f"unknown repost mode {mode!r}")


def directed_flag(text: Column) -> Column:
    """1 when the trimmed text starts with '@' (a post addressed to an account)."""
    return trim_space(text).startswith("@").cast("int")
