"""Column expressions for word splitting and shingling. Words are delimited by ASCII whitespace."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    greatest,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

# In Java regular expressions, whitespace is exactly U+0009 to U+000D and U+0020.
WORD_PATTERN = r"\S+"


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Referencing it in a lambda would re-evaluate it per element."""
    return transform(array(value), lambda element: func(element))[0]


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def split_words(text: Column) -> Column:
    """Split text into an array of words, preserving order."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def hash_shingles(text: Column, shingle_size: int) -> Column:
    """Return a 64-bit hash of each shingle of `shingle_size` consecutive words, in order and including duplicates.

    A text with fewer words produces a single shingle, and a text with no words produces none.
    """

    def compute_hashes(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - shingle_size + 1, lit(1)))
        shingle_hashes = transform(
            starts, lambda start: xxhash64(F.slice(words, start, shingle_size))
        )
        return when(size(words) > 0, shingle_hashes).otherwise(
            array().cast("array<bigint>")
        )

    return evaluate_once(split_words(text), compute_hashes)
