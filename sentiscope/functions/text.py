"""Text expressions: resolving, normalising and tokenising post text.

Everything here is a built-in Spark expression, so it runs inside the JVM and
in whole-stage code generation where Spark supports it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace as Python's str.split() sees it: space, TAB, LF, VT, FF, CR and
# the separators 0x1C-0x1F. Spelled out because \s differs between regex engines.
WHITESPACE_CLASS = "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F ]"
WHITESPACE_RUN = WHITESPACE_CLASS + "+"
NON_ASCII = "[^\\x00-\\x7F]"

# '@' or '#' followed by one or more ASCII letters, digits or underscores.
MENTION = "@([A-Za-z0-9_]+)"
HASHTAG = "#[A-Za-z0-9_]+"


def col_or_name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def resolve_text(status: Column | str | None = None) -> Column:
    """The text a status stands for.

    A repost takes its original's full text, else the original's short text;
    any other status takes its own full text, else its short text.
    """
    prefix = "" if status is None else f"{status}."
    rt = F.col(f"{prefix}retweeted_status")
    return (F.when(rt.isNotNull(),
                   F.coalesce(F.col(f"{prefix}retweeted_status.extended_tweet.full_text"),
                              F.col(f"{prefix}retweeted_status.text")))
            .otherwise(F.coalesce(F.col(f"{prefix}extended_tweet.full_text"),
                                  F.col(f"{prefix}text"))))


def normalize(text: Column | str) -> Column:
    """Each LF becomes a space and every non-ASCII character is deleted."""
    return F.regexp_replace(F.translate(col_or_name(text), "\n", " "), NON_ASCII, "")


def envelope_safe(text: Column | str) -> Column:
    """LF, CR and TAB become spaces, non-ASCII characters are deleted.

    The result can sit between two TABs of an envelope line without breaking it.
    """
    return F.regexp_replace(F.translate(col_or_name(text), "\n\r\t", "   "), NON_ASCII, "")


def tokens(text: Column | str) -> Column:
    """Whitespace tokens of a text; case and punctuation kept, no empty tokens.

    A null text has no tokens.
    """
    parts = F.split(F.coalesce(col_or_name(text), F.lit("")), WHITESPACE_RUN)
    return F.filter(parts, lambda t: t != F.lit(""))


def clean_topic(topic: Column | str) -> Column:
    """Topic as posts are matched against it: spaces trimmed, non-ASCII deleted.

    Callers drop empty results; an empty topic would match every post.
    """
    return F.regexp_replace(F.trim(col_or_name(topic)), NON_ASCII, "")


def mentioned_handles(text: Column | str) -> Column:
    """Lower-cased handles after every maximal '@' run of word characters."""
    return F.transform(F.regexp_extract_all(F.coalesce(col_or_name(text), F.lit("")),
                                            F.lit(MENTION), 1), lambda h: F.lower(h))


def hashtags(text: Column | str) -> Column:
    """Lower-cased hashtags, '#' included."""
    return F.transform(F.regexp_extract_all(F.coalesce(col_or_name(text), F.lit("")),
                                            F.lit(HASHTAG), 0), lambda h: F.lower(h))


def fold_case(text: Column | str) -> Column:
    """ASCII letters in lower case, the only ones that Java's (?i) takes as equal."""
    return F.translate(col_or_name(text), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def char_grams(text: Column | str, n: int) -> Column:
    """Distinct substrings of n characters; none for a shorter text.

    One pass of a regular expression that looks n characters ahead and moves on by one, so that the work grows with the
    length of the text.
    """
    return F.array_distinct(F.regexp_extract_all(col_or_name(text), F.lit(f"(?s)(?=({'.' * n}))."), 1))
