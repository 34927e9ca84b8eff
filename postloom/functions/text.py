"""Text normalization and tokenization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only non-ASCII characters whose lowercase form contains an ASCII letter: dotted capital I and the Kelvin sign.
_CHARS_LOWERCASING_TO_ASCII = ("\u0130", "\u212a")


def lower_for_matching(text: Column) -> Column:
    """Lowercase the text without shifting code point offsets or introducing new ASCII letters."""
    for letter in _CHARS_LOWERCASING_TO_ASCII:
        text = F.replace(text, F.lit(letter), F.lit(" "))
    return F.lower(text)


def words(text: Column, digits: bool = False) -> Column:
    """Extract lowercase tokens of ASCII letters, and optionally digits, in their original order."""
    return F.regexp_extract_all(
        lower_for_matching(text), F.lit("[a-z0-9]+" if digits else "[a-z]+"), 0
    )


def tokenize_words(text: Column, min_length: int = 3) -> Column:
    """Extract lowercase words of at least ``min_length`` letters in any script, skipping URLs and @mentions."""
    pattern = rf"https?://\S+|@\w+|([\p{{L}}\p{{M}}]{{{min_length},}})"
    return F.array_remove(F.regexp_extract_all(F.lower(text), F.lit(pattern), 1), "")
