"""Per-document text metrics as SQL expressions. Words are delimited by ASCII whitespace."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    concat,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tideline.functions.columns import let

WHITESPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WORD_CHARACTER = r"[^\x20\x09-\x0D]"
LETTERLESS_WORD = r" [^ \p{L}]++(?![^ ])"
NGRAM_SIZE = 3


def _normalize_whitespace(text: Column) -> Column:
    """Replace each whitespace character in ``text`` with a space."""
    for character in WHITESPACE[1:]:
        text = replace(text, lit(character), lit(" "))
    return text


def _words(text: Column) -> Column:
    return array_remove(split(_normalize_whitespace(text), " "), "")


def _non_blank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD_CHARACTER))


def _size(values: Column) -> Column:
    return size(values).cast("long")


def _count_occurrences(text: Column, ascii_characters: str) -> Column:
    stripped = text
    for character in ascii_characters:
        stripped = replace(stripped, lit(character))
    return (octet_length(text) - octet_length(stripped)).cast("long")


def _count_uppercase(text: Column) -> Column:
    runs = regexp_extract_all(text, lit(r"\p{Lu}+"), 0)
    return length(array_join(runs, "")).cast("long")


def _count_letterless_words(text: Column) -> Column:
    return regexp_count(
        concat(lit(" "), _normalize_whitespace(text)), lit(LETTERLESS_WORD)
    ).cast("long")


def _count_duplicates(values: Column) -> Column:
    return _size(values) - _size(array_distinct(values))


def _word_ngrams(words: Column) -> Column:
    start_words = F.slice(words, 1, greatest(size(words) - (NGRAM_SIZE - 1), lit(0)))
    return transform(
        start_words,
        lambda word, pos: concat_ws(
            " ", word, *[words[pos + i] for i in range(1, NGRAM_SIZE)]
        ),
    )


def _count_words_in_duplicate_ngrams(ngrams: Column) -> Column:
    """Count the words covered by duplicate n-grams.

    Sorting makes duplicates adjacent, so the cost is O(n log n) rather than O(n^2).
    """

    def find_duplicates(sorted_ngrams: Column) -> Column:
        return F.filter(
            sorted_ngrams,
            lambda entry, i: (entry["phrase"] == get(sorted_ngrams, i - 1)["phrase"])
            | (entry["phrase"] == get(sorted_ngrams, i + 1)["phrase"]),
        )

    indexed = transform(
        ngrams, lambda words, i: struct(words.alias("phrase"), i.alias("at"))
    )
    duplicate_starts = let(sort_array(indexed), find_duplicates)["at"]
    covered = flatten(
        transform(duplicate_starts, lambda i: sequence(i, i + (NGRAM_SIZE - 1)))
    )
    return when(
        _count_duplicates(ngrams) > 0, _size(array_distinct(covered))
    ).otherwise(0)


MEASURES: dict[str, Callable[[Column], Column]] = {
    "n_words": lambda text: _size(_words(text)),
    "word_chars": lambda text: length(text) - _count_occurrences(text, WHITESPACE),
    "n_symbols": lambda text: _count_occurrences(text, SYMBOLS),
    "n_capitals": _count_uppercase,
    "n_letterless_words": _count_letterless_words,
    "n_lines": lambda text: _size(_non_blank_lines(text)),
    "n_dup_lines": lambda text: let(_non_blank_lines(text), _count_duplicates),
    "n_repeat_words": lambda text: let(
        let(_words(text), _word_ngrams), _count_words_in_duplicate_ngrams
    ),
}
