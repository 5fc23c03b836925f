"""String column builders. All run as native expressions inside codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words: maximal runs of Unicode letters, decimal digits and underscore.
WORD_PATTERN = r"[\p{L}\p{Nd}_]+"
# E-mail address: local part, '@', domain, '.', and a letters-only suffix of two or more.
EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
# Lower-case ASCII vowels.
VOWEL_PATTERN = "[aeiou]"
# Any single code point, line breaks included.
CHAR_PATTERN = r"(?s)."
# Runs of Unicode white space.
BLANKS_PATTERN = r"(?U)\s+"


def strip_blanks(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` only drops spaces)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def extract_all(c: Column, pattern: str) -> Column:
    """All non-overlapping matches of ``pattern``, left to right."""
    return F.regexp_extract_all(c, F.lit(pattern), 0)


def words(c: Column) -> Column:
    return extract_all(c, WORD_PATTERN)


def folded_words(c: Column) -> Column:
    """The text's words in lower case; each is folded alone, so folding never changes where words end."""
    return F.transform(words(c), lambda word: F.lower(word))


def emails(c: Column) -> Column:
    return extract_all(c, EMAIL_PATTERN)


def vowels(c: Column) -> Column:
    """Lower-case vowels of the text, in order, repeats kept."""
    return extract_all(c, VOWEL_PATTERN)


def characters(c: Column) -> Column:
    """The text as an array of code points (an emoji is one element)."""
    return extract_all(c, CHAR_PATTERN)


def words_with_prefix(c: Column, prefixes: str = "aA", min_length: int = 2) -> Column:
    """Words starting with one of ``prefixes`` and at least ``min_length`` long."""
    allowed = list(prefixes)
    return F.filter(words(c), lambda w: F.substring(w, 1, 1).isin(allowed)
                    & (F.length(w) >= min_length))


def long_words(c: Column, min_length: int = 5) -> Column:
    """Blank-separated pieces of at least ``min_length`` code points, joined by one space."""
    pieces = F.split(c, BLANKS_PATTERN)
    kept = F.filter(pieces, lambda p: (F.length(p) > 0) & (F.length(p) >= min_length))
    return F.array_join(kept, " ")


def normalized_palindrome(c: Column) -> Column:
    """True when the text, without white space and lower-cased, reads the same reversed."""
    squeezed = F.lower(F.regexp_replace(c, BLANKS_PATTERN, ""))
    return squeezed == F.reverse(squeezed)


def label(*parts: Column | str, sep: str = "") -> Column:
    """Concatenate parts into a label (null when any part is null)."""
    cols = [F.lit(p) if isinstance(p, str) else p for p in parts]
    return F.concat_ws(sep, *cols) if sep else F.concat(*cols)
