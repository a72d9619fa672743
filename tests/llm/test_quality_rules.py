"""Tests for the quality rules on synthetic texts and against reviewed labels."""

from __future__ import annotations

import random
from collections import Counter

from spotledger.llm.quality_rules import QualityRule, drop_low_quality, judge_quality
from spotledger.llm.queries import read_table
from tests.builders import get_physical_plan, collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    create_documents_df,
    generate_random_words,
    split_words,
)


def generate_prose_words(count: int, seed: int = 0) -> list[str]:
    words = generate_random_words(random.Random(seed), count)
    return ["the" if i % 4 == 1 else word for i, word in enumerate(words)]


def compute_reference_counts(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeat_starts = [
        start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1
    ]
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len({start + offset for start in repeat_starts for offset in range(8)}),
    )


def test_quality_counts_match_reference(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(["a ", "b ", "#\n"], [5, 5, 1], k=size))
        for size in range(120)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        " ".join(generate_prose_words(100_000) + generate_prose_words(50)),
    ]
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    actual = collect_sorted_tuples(
        judge_quality(create_documents_df(spark, enumerate(texts))), *columns
    )
    assert actual == [
        (doc_id, *compute_reference_counts(text)) for doc_id, text in enumerate(texts)
    ]


def test_each_rule_flags_only_its_own_violation(spark):
    lines = [" ".join(generate_prose_words(12, seed)) for seed in range(8)]
    failing_texts = {
        "too_short": " ".join(generate_prose_words(19)),
        "repeated_passages": " ".join(
            generate_prose_words(8)
            + generate_prose_words(37, 1)
            + generate_prose_words(8)
        ),
        "word_length": " ".join(word * 5 for word in generate_prose_words(30)),
        "symbols": " ".join(f"{word}$" for word in generate_prose_words(30)),
        "capitals": " ".join(generate_prose_words(60)).upper(),
        "few_stop_words": " ".join(generate_random_words(random.Random(2), 60)),
        "stutter": " ".join(f"{word} {word}" for word in generate_prose_words(30)),
        "repeated_lines": "\nmenu\nmenu\n".join(lines),
        "bullet_lines": "\n".join(f"  • {line}" for line in lines),
        "ellipsis_lines": "\n".join(f"{line}... \r" for line in lines),
    }
    boundary_texts = [
        " ".join(generate_prose_words(20)),
        " ".join(
            generate_prose_words(9)
            + generate_prose_words(42, 1)
            + generate_prose_words(9)
        ),
    ]
    docs_df = create_documents_df(
        spark, enumerate([*failing_texts.values(), *boundary_texts])
    )
    actual = collect_by_key(judge_quality(docs_df))
    assert [actual[doc_id]["failed_rules"] for doc_id in range(10)] == [
        [name] for name in failing_texts
    ]
    assert collect_sorted_tuples(drop_low_quality(docs_df), "doc_id") == [(10,), (11,)]
    assert (
        drop_low_quality(docs_df, [QualityRule("long", "n_words", at_most=19)]).count()
        == 1
    )
    assert drop_low_quality(docs_df, []).count() == 12


def test_quality_rules_match_labels_without_shuffle_or_python_udfs(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    quality_df = judge_quality(read_table(spark, data_dir, "documents"))
    assert "Exchange" not in get_physical_plan(
        quality_df
    ) and "Python" not in get_physical_plan(quality_df)
    labeled_df = quality_df.join(read_table(spark, data_dir, "labels"), "doc_id")
    pass_rates = dict(
        collect_sorted_tuples(
            labeled_df.selectExpr("quality", "int(kept)").groupBy("quality").avg("kept")
        )
    )
    assert pass_rates[0] < 0.02 and pass_rates[1] > 0.93
