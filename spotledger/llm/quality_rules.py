"""Text quality filters: threshold rules compiled into a single projection of built-in functions."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    concat_ws,
    get,
    least,
    left,
    length,
    lit,
    ltrim,
    regexp_count,
    right,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from spotledger.llm.frames import (
    WORD,
    let,
    sanitize_text,
    with_struct_fields,
    split_on_whitespace,
)

REPEAT_WINDOW_WORDS = 8

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be by for from have in is it not of on that the this to was with "
    "als auf das dem den der des die ein eine für im ist mit nicht sich und von zu "
    "au dans de du en est et la le les par pas pour que qui sur un une "
    "al con del el es las los no para por se una y".split()
)

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_stop_words",
    "n_stutters",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)


class QualityRule(NamedTuple):
    """Thresholds for a metric in ``COUNTS``, as a percentage of ``per`` if set, otherwise absolute.

    Bounds are inclusive. Texts with fewer than ``from_words`` words always pass.
    """

    name: str
    count: str
    per: str | None = None
    at_least: int | None = None
    at_most: int | None = None
    from_words: int = 0


BASE_RULES = (
    QualityRule("too_short", "n_words", at_least=20),
    QualityRule("repeated_passages", "n_repeat_words", "n_words", at_most=30),
)
RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", "n_words", at_least=300, at_most=1200),
    QualityRule("symbols", "n_symbols", "n_words", at_most=10),
    QualityRule("capitals", "n_capitals", "word_chars", at_most=50),
    QualityRule("few_stop_words", "n_stop_words", "n_words", at_least=3, from_words=50),
    QualityRule("stutter", "n_stutters", "n_words", at_most=30),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", at_most=50),
    QualityRule("bullet_lines", "n_bullet_lines", "n_lines", at_most=90),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", "n_lines", at_most=50),
)


def judge_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add the ``COUNTS`` metrics for each full ``text``, its ``failed_rules`` and a ``kept`` flag.

    Words are split on ASCII whitespace, and blank lines are ignored. Symbols are ``#*$%&|<>``,
    ``n_stutters`` counts words equal to the previous word, and ``n_repeat_words`` counts words
    covered by a duplicate 8-gram. All metrics are 0 for null or empty text, so it is too short.
    Rows are evaluated independently. For other languages, pass their ``stop_words``.
    """

    def with_failed_rules(counts: Column) -> Column:
        return counts.withField("failed_rules", _get_failed_rules(counts, rules))

    evaluated_df = with_struct_fields(
        documents,
        let(_counts(stop_words), with_failed_rules),
        [*COUNTS, "failed_rules"],
    )
    return evaluated_df.withColumn("kept", size("failed_rules") == 0)


def drop_low_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that ``judge_quality`` would flag as ``kept``, without adding columns."""
    failed_rules = let(
        _counts(stop_words), lambda counts: _get_failed_rules(counts, rules)
    )
    return documents.filter(size(failed_rules) == 0)


def _get_failed_rules(counts: Column, rules: Sequence[QualityRule]) -> Column:
    rule_names = [when(_violates_rule(counts, rule), lit(rule.name)) for rule in rules]
    return array_compact(array(*rule_names).cast("array<string>"))


def _violates_rule(counts: Column, rule: QualityRule) -> Column:
    """Check for a rule violation, cross-multiplying ratios so boundary comparisons are exact."""
    numerator = counts[rule.count] * (100 if rule.per else 1)
    denominator = counts[rule.per] if rule.per else lit(1)
    out_of_bounds = (numerator < denominator * lit(rule.at_least)) | (
        numerator > denominator * lit(rule.at_most)
    )
    return (counts["n_words"] >= rule.from_words) & out_of_bounds


def _counts(stop_words: Collection[str]) -> Column:
    def compute_counts(parts: Column) -> Column:
        text = parts["text"]
        words = parts["words"]
        lines = parts["lines"]
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_stop_words": size(
                F.filter(words, lambda word: word.isin(_case_variants(stop_words)))
            ),
            "n_stutters": size(
                F.filter(words, lambda word, i: word == get(words, i - 1))
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": size(F.filter(lines, _is_bullet_line)),
            "n_ellipsis_lines": size(F.filter(lines, _is_ellipsis_line)),
        }
        return struct(*(counts[name].cast("long").alias(name) for name in COUNTS))

    def split_text(text: Column) -> Column:
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
        return struct(
            text.alias("text"),
            split_on_whitespace(text).alias("words"),
            lines.alias("lines"),
        )

    return let(let(sanitize_text(), split_text), compute_counts)


def _case_variants(words: Collection[str]) -> list[str]:
    return sorted(
        {variant for word in words for variant in (word, word.title(), word.upper())}
    )


def _is_bullet_line(line: Column) -> Column:
    return left(ltrim(line), lit(2)).isin("- ", "* ", "• ")


def _is_ellipsis_line(line: Column) -> Column:
    return right(rtrim(line, lit(" \t\r")), lit(3)).rlike(r"(\.\.\.|…)$")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams in O(n log n) time.

    Most texts have only distinct n-gram hashes and skip the sort. The rest sort the actual n-grams.
    """
    n_ngrams = size(words) - REPEAT_WINDOW_WORDS + 1
    starts = sequence(lit(1), n_ngrams)

    def get_ngram(start: Column) -> Column:
        return F.slice(words, start, REPEAT_WINDOW_WORDS)

    def build_entry(start: Column) -> Column:
        return struct(
            concat_ws(" ", get_ngram(start)).alias("words"), start.alias("start")
        )

    def find_duplicate_starts(entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["words"].isin(
                [get(entries, i + offset)["words"] for offset in (-1, 1)]
            )

        return sort_array(F.filter(entries, is_duplicate)["start"])

    def count_covered_words(duplicate_starts: Column) -> Column:
        def count_non_overlapping_words(start: Column, i: Column) -> Column:
            return least(get(duplicate_starts, i + 1) - start, lit(REPEAT_WINDOW_WORDS))

        return aggregate(
            transform(duplicate_starts, count_non_overlapping_words),
            lit(0),
            lambda acc, n: acc + n,
        )

    hashes = transform(starts, lambda start: xxhash64(get_ngram(start)))
    return (
        when(n_ngrams < 2, 0)
        .when(size(array_distinct(hashes)) == n_ngrams, 0)
        .otherwise(
            let(
                let(sort_array(transform(starts, build_entry)), find_duplicate_starts),
                count_covered_words,
            )
        )
    )
