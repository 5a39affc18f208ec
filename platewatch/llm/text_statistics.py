"""Statistics that measure how closely a text resembles prose, using only built-in SQL functions."""

from string import ascii_lowercase, whitespace

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    concat_ws,
    get,
    greatest,
    length,
    lit,
    log,
    log1p,
    regexp_replace,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from platewatch.llm.expressions import WORD, covered_length, find_all, let, positions

_REPEAT_WINDOW = 8
# The JVM matches listed characters with one table lookup, faster than ranges or Unicode categories.
_PLAIN_RUN = f"[{ascii_lowercase}{whitespace}]+"


def text_counts(text: Column) -> Column:
    """Return a struct of counts over the entire `text`, which must not be null.

    - `n_words`, `n_distinct_words` and `word_chars` (code points in words);
    - `n_symbols` (characters in `#*$%&|<>`), `n_capitals` and `n_non_letters`;
    - `n_lines` (lines containing a word) and `n_dup_lines` (duplicates of an earlier line);
    - `n_repeat_words` (words covered by any 8-gram that occurs more than once).
    """

    def build_counts(words: Column, lines: Column, residual_chars: Column) -> Column:
        def count_excluding(char_class: str) -> Column:
            return length(regexp_replace(residual_chars, f"{char_class}+", ""))

        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": count_excluding("[^#*$%&|<>]"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_distinct_words": size(array_distinct(words)),
            "n_capitals": count_excluding(r"\P{Lu}"),
            "n_non_letters": count_excluding(r"[\p{L}\p{M}]"),
            "n_lines": size(lines),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    parts = struct(
        find_all(text, WORD).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"),
        # Prose is mostly lowercase letters and whitespace, so stripping them leaves little to scan.
        regexp_replace(regexp_replace(text, _PLAIN_RUN, ""), r"\p{Ll}+", "").alias(
            "unusual"
        ),
    )
    return let(
        parts, lambda part: build_counts(part["words"], part["lines"], part["unusual"])
    )


def text_ratios(counts: Column) -> dict[str, Column]:
    """Return non-null ratios of `text_counts`, transformed to be roughly normal for prose."""

    def ratio(numerator: str, denominator: str) -> Column:
        return counts[numerator] / greatest(counts[denominator], lit(1))

    return {
        "word_length": log1p(ratio("word_chars", "n_words")),
        "symbols": sqrt(ratio("n_symbols", "word_chars")),
        "capitals": sqrt(ratio("n_capitals", "word_chars")),
        "non_letters": sqrt(ratio("n_non_letters", "word_chars")),
        "vocabulary": log(counts["n_distinct_words"] + 2) / log(counts["n_words"] + 2),
        "dup_lines": sqrt(ratio("n_dup_lines", "n_lines")),
    }


def window_hashes(words: Column, width: int) -> Column:
    """Hash every window of `width` words (at least two) in log2(width) passes over the array."""

    def extend_windows(windows: Column, step: int) -> Column:
        def hash_pairs(values: Column) -> Column:
            count = greatest(size(values) - step, lit(0))
            heads = F.slice(values, 1, count)
            tails = F.slice(values, step + 1, count)
            return zip_with(heads, tails, lambda head, tail: xxhash64(head, tail))

        return let(windows, hash_pairs)

    current_width = 1
    while step := min(current_width, width - current_width):
        words = extend_windows(words, step)
        current_width = current_width + step
    return words


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorts the windows and compares adjacent ones, skipping the sort if all their hashes are unique.
    """
    starts = positions(size(words) - _REPEAT_WINDOW + 1)

    def get_window(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_REPEAT_WINDOW)]

    def find_repeated_spans(sorted_windows: Column) -> Column:
        def is_repeated(window: Column, i: Column) -> Column:
            return window["words"].isin(
                [get(sorted_windows, i + step)["words"] for step in (-1, 1)]
            )

        return transform(
            sort_array(F.filter(sorted_windows, is_repeated)["start"]),
            lambda start: struct(
                start.alias("start"), (start + _REPEAT_WINDOW).alias("end")
            ),
        )

    hashes = window_hashes(words, _REPEAT_WINDOW)
    windows = transform(
        starts,
        lambda start: struct(
            concat_ws(" ", *get_window(start)).alias("words"), start.alias("start")
        ),
    )
    all_distinct = size(array_distinct(hashes)) > size(words) - _REPEAT_WINDOW
    return when(all_distinct, 0).otherwise(
        covered_length(let(sort_array(windows), find_repeated_spans))
    )
