"""Tests for substring deduplication against a brute-force n-gram lookup."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spotledger.llm import substrings
from spotledger.llm.substrings import mark_repeats, remove_repeats
from spotledger.llm.suffix_automaton import SuffixAutomaton
from tests.builders import collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    create_documents_df,
    generate_random_words,
    split_words,
)


def deduplicate_substrings_brute_force(
    rows: list[tuple], min_words: int
) -> dict[int, list[str]]:
    seen_ngrams, deduplicated = set(), {}
    for doc_id, text in sorted(rows):
        words = split_words(text)
        ngrams = [
            tuple(words[start : start + min_words])
            for start in range(len(words) - min_words + 1)
        ]
        repeat_starts = [
            start for start, ngram in enumerate(ngrams) if ngram in seen_ngrams
        ]
        removed_indices = {
            start + offset for start in repeat_starts for offset in range(min_words)
        }
        deduplicated[doc_id] = [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
        seen_ngrams.update(ngrams)
    return deduplicated


def make_overlapping_corpus() -> list[tuple]:
    """Build documents that share passages of varying length, plus some with a two-word vocabulary."""
    rng = random.Random(3)
    texts = [generate_random_words(rng, 3000)]
    boilerplate = generate_random_words(rng, 55)
    for _ in range(120):
        text = boilerplate * (rng.random() < 0.4)
        for _ in range(rng.randint(0, 5)):
            source = rng.choice(texts)
            start = rng.randint(0, len(source))
            size = rng.choice([12, 13, 14, 49, 50, 600])
            text += source[start : start + size] + generate_random_words(
                rng, rng.choice([0, 1, 200])
            )
        texts.append(text)
    texts += [rng.choices(["a", "b"], k=300) for _ in range(20)]
    documents = [*map(" ".join, texts), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    return list(zip(rng.sample(range(-(2**40), 2**40), len(documents)), documents))


def assert_matches_brute_force(spark, min_words: int) -> None:
    rows = make_overlapping_corpus()
    expected = deduplicate_substrings_brute_force(rows, min_words)
    actual = collect_by_key(
        mark_repeats(create_documents_df(spark, rows, partitions=5), min_words)
    )
    assert {
        doc_id: split_words(row["kept_text"]) for doc_id, row in actual.items()
    } == expected
    for doc_id, text in rows:
        assert actual[doc_id]["n_words"] == len(split_words(text))
        assert actual[doc_id]["n_removed"] == len(split_words(text)) - len(
            expected[doc_id]
        )


@pytest.mark.parametrize("min_words", [1, 13, 50])
def test_removes_only_ngrams_seen_in_earlier_documents(spark, min_words):
    assert_matches_brute_force(spark, min_words)


def test_small_replicated_shards_match_brute_force(as_if_large, monkeypatch):
    monkeypatch.setattr(substrings, "SHARD_PASSAGES", 3)
    monkeypatch.setattr(substrings, "VISITS_PER_COPY", 4)
    monkeypatch.setattr("spotledger.llm.passage_routes.MAX_FAN_OUT", 2)
    monkeypatch.setattr("spotledger.llm.frames.BROADCAST_ENTRIES", 0)
    assert_matches_brute_force(as_if_large, 13)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("abc", max_size=12), max_size=5),
    st.text("abc", max_size=15),
    st.integers(0, 5),
)
def test_matching_statistics_use_only_earlier_documents(passages, text, doc_id):
    def get_longest_match_length(end: int) -> int:
        lengths = range(1, end + 1)
        match_lengths = (
            n
            for n in lengths
            if any(text[end - n : end] in passage for passage in passages[:doc_id])
        )
        return max(match_lengths, default=0)

    statistics = SuffixAutomaton(enumerate(passages)).matching_statistics(text, doc_id)
    assert statistics == [
        get_longest_match_length(end) for end in range(1, len(text) + 1)
    ]


def test_handles_whitespace_null_or_duplicate_ids_and_fully_duplicated_documents(spark):
    rows = [
        (None, "x y z a b c"),
        (1, "a b c\na b c"),
        (2, " keep\n\na b\tc  and\nthis a b c\n"),
        (3, "a b c"),
        (4, "x y z"),
        (4, "x y z"),
        (5, "x y z too"),
        (5, "another text, same id"),
        (6, None),
        (7, "A b c"),
    ]
    assert collect_sorted_tuples(
        remove_repeats(create_documents_df(spark, rows), min_words=3)
    ) == [
        (None, "x y z a b c"),
        (1, "a b c\na b c"),
        (2, " keep\n\nand\nthis "),
        (4, "x y z"),
        (4, "x y z"),
        (5, "another text, same id"),
        (5, "too"),
        (6, None),
        (7, "A b c"),
    ]
