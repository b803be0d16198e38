"""Line-level cleaning: drop lines that fail a rule, then reject documents that had too much text removed.

All logic uses built-in row-level expressions, so there is no shuffle and no Python runs on the executors.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    col,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from blocklag.llm.frames import with_struct_fields
from blocklag.llm.words import WORD_PATTERN, evaluate_once, sanitize_text, split_words

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5

# Phrases found in legal, cookie and browser notices and in placeholder text.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "copyright ©",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under the",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)
# Link and button labels that appear on a line of their own.
NAVIGATION_LABELS = (
    "back to top",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)
# Characters that separate menu or breadcrumb items.
MENU_SEPARATORS = "|>»›·•"

_START_BITS = 31
_SENTENCE_END_PATTERN = r"""[.!?…。！？؟।]["'”’»)\]」]*+"""

BASE_SIGNALS_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(coalesce(text, ''), chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word, 1) OVER w || ' ' || lead(word, 2) OVER w || ' '
           || lead(word, 3) OVER w || ' ' || lead(word, 4) OVER w AS five
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE five IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 5)) AS place FROM repeated) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""


@dataclass(frozen=True)
class CleaningRules:
    """Thresholds for the line-level and document-level filters."""

    max_words_after_sentence: int = 4
    max_symbol_percent: int = 10
    max_menu_item_words: int = 3
    max_notice_chars: int = 200
    max_lost_percent: int = 50
    min_words: int = 10
    max_repeat_percent: int = 20


def clean_lines(docs: DataFrame, rules: CleaningRules = CleaningRules()) -> DataFrame:
    """Add the cleaned text, quality signals for the original text, and pass/fail flags.

    - `clean_text` is `text` without the `n_removed_lines` lines that have a `line_rejection_reason`.
    - `n_words` counts words, `word_chars` their code points, and `lost_chars` how many of those were in removed lines.
    - `n_symbols` counts characters in `SYMBOLS`, `n_dup_lines` the non-blank lines that duplicate an earlier line, and
      `n_repeat_words` the words covered by 5-grams that occur more than once.
    - `base_failed` is true if there are too few words or too many repeated words.
    - `kept` is false if `base_failed` is true or too much text was removed.

    Null text is treated as empty and fails with all signals zero. Texts are never truncated, and a ratio exactly at a
    threshold passes. Rows are processed independently, so duplicates are preserved and empty input gives empty output.
    Existing columns with the same names are replaced.
    """
    text = sanitize_text("text")
    lines = split(text, "\n")

    def compute_signals(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(f"[{SYMBOLS}]")),
            "n_dup_lines": evaluate_once(
                F.filter(lines, lambda line: line.rlike(WORD_PATTERN)),
                _count_duplicates,
            ),
            "n_repeat_words": _count_repeated_ngram_words(words),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    def drop_rejected_lines(annotated_lines: Column) -> Column:
        removed = F.filter(annotated_lines, lambda line: line["fault"].isNotNull())[
            "text"
        ]
        return struct(
            array_join(
                F.filter(annotated_lines, lambda line: line["fault"].isNull())["text"],
                "\n",
            ).alias("clean_text"),
            size(removed).cast("long").alias("n_removed_lines"),
            length(regexp_replace(array_join(removed, ""), r"\s+", ""))
            .cast("long")
            .alias("lost_chars"),
        )

    annotated_lines = transform(
        lines,
        lambda line: struct(
            line.alias("text"), line_rejection_reason(line, rules).alias("fault")
        ),
    )
    with_signals = with_struct_fields(
        with_struct_fields(docs, evaluate_once(split_words(text), compute_signals)),
        evaluate_once(annotated_lines, drop_rejected_lines),
    )
    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    exceeds_removal_limit = 100 * col("lost_chars") > rules.max_lost_percent * col(
        "word_chars"
    )
    return with_signals.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & ~exceeds_removal_limit}
    )


def line_rejection_reason(
    line: Column, rules: CleaningRules = CleaningRules()
) -> Column:
    """Return the first rule that a line fails, or null. Blank lines always pass, which preserves paragraph breaks.

    - `navigation`: a link label, or at least three short items delimited by menu separators.
    - `boilerplate`: a short line containing one of `BOILERPLATE_PHRASES`.
    - `punctuation`: no terminal punctuation in the last few words, or a high ratio of symbols, ! and ?.
    """
    n_separators = regexp_count(line, lit(f" [{MENU_SEPARATORS}] "))
    n_words = regexp_count(line, lit(WORD_PATTERN))
    is_menu = evaluate_once(
        n_separators,
        lambda n: (n >= 2) & (n_words - n <= rules.max_menu_item_words * (n + 1)),
    )
    is_nav_label = line.rlike(rf"(?i)^\W*+(?:{'|'.join(NAVIGATION_LABELS)})\W*+$")
    is_boilerplate = (length(line) <= rules.max_notice_chars) & line.rlike(
        f"(?i){'|'.join(BOILERPLATE_PHRASES)}"
    )
    ends_sentence = line.rlike(
        rf"{_SENTENCE_END_PATTERN}(?:\s++\S++){{0,{rules.max_words_after_sentence}}}+\s*+\z"
    )
    n_symbols = regexp_count(line, lit(f"[{SYMBOLS}!?]"))
    is_noisy = evaluate_once(
        n_symbols,
        lambda n: (n >= 2)
        & (n.cast("long") * 100 / length(line) > rules.max_symbol_percent),
    )
    return (
        when(~line.rlike(WORD_PATTERN), None)
        .when(is_menu | is_nav_label, "navigation")
        .when(is_boilerplate, "boilerplate")
        .when(is_noisy | ~ends_sentence, "punctuation")
    )


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting the n-grams so that duplicates are adjacent.

    Sorting strings is slow, so n-grams are first sorted as packed integers, with a hash in the high bits and the start
    position in the low bits. Only those with a duplicate hash are then compared as strings.
    """

    def get_ngram(start: Column) -> Column:
        return F.slice(words, start, REPEAT_WINDOW)

    def pack_ngram(start: Column) -> Column:
        return shiftleft(xxhash64(get_ngram(start)), _START_BITS) + start

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**_START_BITS - 1).cast("int")
        return struct(
            array_join(get_ngram(start), " ").alias("window"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(new_word_counts, lit(0), lambda acc, x: acc + x)

    n_ngrams = size(words) - (REPEAT_WINDOW - 1)
    packed_ngrams = transform(sequence(lit(1), n_ngrams), pack_ngram)
    candidates = _filter_to_duplicates(
        packed_ngrams, lambda packed: shiftright(packed, _START_BITS)
    )
    repeated = _filter_to_duplicates(
        transform(candidates, unpack_ngram), lambda candidate: candidate["window"]
    )
    return when(n_ngrams < 2, 0).otherwise(
        evaluate_once(sort_array(repeated["start"]), count_covered_words)
    )


def _filter_to_duplicates(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the array elements whose `key` occurs more than once. `key` must be the elements' leading sort key."""

    def keep_adjacent_duplicates(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda value, i: (key(value) == key(get(sorted_values, i - 1)))
            | (key(value) == key(get(sorted_values, i + 1))),
        )

    return evaluate_once(sort_array(values), keep_adjacent_duplicates)
