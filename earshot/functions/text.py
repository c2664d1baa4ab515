"""Whitespace cleaning and tokenization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from earshot.functions.columns import ColumnOrName

# Unicode whitespace, plus the separators U+001C to U+001F and U+180E, in code-point order.
WHITESPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u180e"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
# The same set as a regex character class. Excluding visible ASCII first makes it several times faster.
SPACE = r"[[^!-~]&&[\p{Z}\x09-\x0D\x1C-\x1F\x85\x{180E}]]"
_WORD_CHARACTER = r"[\p{L}\p{N}]"


def strip_text(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def collapse_whitespace(text: ColumnOrName) -> Column:
    """Trim the text and replace consecutive whitespace with a single space."""
    return F.trim(F.regexp_replace(text, f"{SPACE}++", " "))


def tokens(text: ColumnOrName) -> Column:
    """Split text into lower-case alphanumeric tokens, preserving their order."""
    return F.regexp_extract_all(F.lower(text), F.lit(f"{_WORD_CHARACTER}++"), 0)


def distinct_tokens(text: ColumnOrName) -> Column:
    return F.array_distinct(tokens(text))


def has_token(text: ColumnOrName, word: str) -> Column:
    """Return whether ``word`` occurs as a whole token, ignoring case, without tokenizing the text."""
    word = word.lower()
    if not word.isalnum():
        return F.lit(False)
    # Java lookbehind counts UTF-16 code units, and one letter may take two (a surrogate pair).
    whole_token_pattern = (
        f"{word}(?<!{_WORD_CHARACTER}{{1,2}}{word})(?!{_WORD_CHARACTER})"
    )
    return F.lower(text).contains(word) & F.lower(text).rlike(whole_token_pattern)
