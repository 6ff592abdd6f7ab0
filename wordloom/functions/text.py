"""Text functions: word splitting, request tokenisation, lower-casing and detokenising.

All of them are built-in regular-expression and array expressions evaluated in the JVM.
Java's ``\\s`` only knows ASCII white space, so the classes below are spelled out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .tags import EOS

# Characters that separate words in corpus lines: the white space that Python's
# str.split() breaks on (U+0009-000D, U+001C-001F, U+0020, U+0085, U+00A0, U+1680,
# U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000).
SPLIT_WHITESPACE = (
    "\\x{0009}-\\x{000D}\\x{001C}-\\x{001F}\\x{0020}\\x{0085}\\x{00A0}\\x{1680}"
    "\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}"
)

# Unicode White_Space characters (U+0009-000D, U+0020, U+0085, U+00A0, U+1680,
# U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000), used by request tokenising.
UNICODE_WHITESPACE = (
    "\\x{0009}-\\x{000D}\\x{0020}\\x{0085}\\x{00A0}\\x{1680}"
    "\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}"
)

NON_SPACE_RUN = f"[^{SPLIT_WHITESPACE}]+"

# A request token is a run of letters and digits, or one character that is neither
# a letter, a digit nor white space (punctuation, symbols, combining marks).
REQUEST_TOKEN = f"[\\p{{L}}\\p{{N}}]+|[^\\p{{L}}\\p{{N}}{UNICODE_WHITESPACE}]"
HAS_NON_SPACE = f"[^{UNICODE_WHITESPACE}]"


def split_words(line: Column, eos: str | None = EOS) -> Column:
    """Maximal runs of non-white-space characters, in order, then ``eos`` (when not None)."""
    words = F.regexp_extract_all(line, F.lit(NON_SPACE_RUN), 0)
    return F.array_append(words, F.lit(eos)) if eos is not None else words


def has_text(text: Column) -> Column:
    """True when ``text`` holds at least one non-white-space character (null text gives false)."""
    return F.coalesce(text.rlike(HAS_NON_SPACE), F.lit(False))


def tokenize_text(text: Column) -> Column:
    """Word and punctuation tokens of a raw sentence; case and accents kept as written."""
    return F.regexp_extract_all(text, F.lit(REQUEST_TOKEN), 0)


def lowercase_tokens(tokens: Column) -> Column:
    """Lower-case every token (full Unicode mapping, locale-free)."""
    return F.transform(tokens, lambda t: F.lower(t))


def detokenize_piece(word: Column, eos: str = EOS) -> Column:
    """One word's share of the rebuilt text: a newline for ``eos``, else the word and one space."""
    return F.when(word == F.lit(eos), F.lit("\n")).otherwise(F.concat(word, F.lit(" ")))


def detokenize(words: Column, eos: str = EOS) -> Column:
    """Rebuild text from an ordered word array (see ``detokenize_piece``)."""
    return F.array_join(F.transform(words, lambda w: detokenize_piece(w, eos)), "")
