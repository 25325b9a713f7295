"""Language-agnostic document statistics for text quality filtering, built as Spark expressions."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from cadreflow.llm.tasks import sanitize_text

# Maps each statistic to its (numerator, denominator) counts. A None denominator means a raw count.
STATISTICS = {
    "words": ("words", None),
    "word_length": ("visible", "words"),
    "letter_share": ("letters", "visible"),
    "capital_share": ("capitals", "letters"),
    "digit_share": ("digits", "visible"),
    "symbols_per_word": ("symbols", "words"),
    "exclamations_per_word": ("exclamations", "words"),
    "stops_per_word": ("stops", "words"),
    "distinct_word_share": ("distinct_words", "words"),
    "vocabulary_growth": ("log_distinct_words", "log_words"),
    "words_per_line": ("words", "lines"),
    "distinct_line_share": ("distinct_lines", "lines"),
}


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row however often it is referenced.

    A column alias is not enough, because Spark inlines its expression at each reference in a filter.
    """
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def text_statistics(text: Column | str, names: Iterable[str] = STATISTICS) -> Column:
    """Return a struct of the requested `STATISTICS`. All values are 0 for null or empty text."""

    def compute_ratios(counts: Column) -> Column:
        def safe_ratio(numerator: str, denominator: str | None) -> Column:
            quotient = F.try_divide(
                counts[numerator], counts[denominator] if denominator else F.lit(1)
            )
            return F.coalesce(quotient, F.lit(0.0))

        return F.struct(*(safe_ratio(*STATISTICS[name]).alias(name) for name in names))

    def compute_required_counts(parts: Column) -> Column:
        counts = _build_count_columns(sanitized_text, parts)
        required = {count for name in names for count in STATISTICS[name] if count}
        return F.struct(*(counts[count].alias(count) for count in sorted(required)))

    sanitized_text, names = sanitize_text(text), list(names)
    parts = F.struct(
        F.array_remove(F.split(sanitized_text, r"\s+"), "").alias("words"),
        F.array_remove(F.split(sanitized_text, "\n"), "").alias("lines"),
        F.regexp_replace(sanitized_text, r"[\p{L}\p{M}\s]+", "").alias("signs"),
    )
    return bind_once(bind_once(parts, compute_required_counts), compute_ratios)


def _build_count_columns(text: Column, parts: Column) -> dict[str, Column]:
    def count_chars_excluding(
        char_class: str, source: Column = parts["signs"]
    ) -> Column:
        return F.length(F.regexp_replace(source, f"[{char_class}]+", ""))

    word_count = F.size(parts["words"])
    distinct_word_count = F.size(F.array_distinct(parts["words"]))
    non_whitespace_count = F.length(F.array_join(parts["words"], ""))
    return {
        "words": word_count,
        "distinct_words": distinct_word_count,
        "log_words": F.log1p(word_count),
        "log_distinct_words": F.log1p(distinct_word_count),
        "lines": F.size(parts["lines"]),
        "distinct_lines": F.size(F.array_distinct(parts["lines"])),
        "visible": non_whitespace_count,
        "letters": non_whitespace_count - F.length(parts["signs"]),
        "capitals": count_chars_excluding(r"^\p{Lu}", text),
        "digits": count_chars_excluding(r"^\p{N}"),
        "symbols": count_chars_excluding(r"\p{N}\p{Pd}\p{Pi}\p{Pf}.,;:!?'\"()"),
        "exclamations": count_chars_excluding("^!?"),
        "stops": count_chars_excluding("^."),
    }
