"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from spotledger.llm import minhash, near_duplicates
from spotledger.llm.minhash import MinHashConfig
from spotledger.llm.near_duplicates import find_duplicate_groups
from tests.builders import collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    generate_random_words,
    split_words,
)

TRIGRAM_SIMILARITY_CONFIG = MinHashConfig(shingle_words=3, percent=85)


def cluster_brute_force(rows: list[tuple], config: MinHashConfig) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words, size = (
            split_words((text or "").encode().lower().decode()),
            config.shingle_words,
        )
        starts = range(max(len(words) - size + 1, bool(words)))
        shingles[doc_id] = {tuple(words[start : start + size]) for start in starts}
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        intersection = len(shingles[left] & shingles[right])
        union = len(shingles[left] | shingles[right])
        if 100 * intersection >= config.percent * union > 0:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    roots = {doc_id: min(groups[doc_id]) for doc_id in sorted(shingles)}
    return [
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    ]


def make_near_duplicate_corpus() -> list[tuple]:
    """Build a corpus with clusters around the similarity threshold, chained edits and a shared passage."""
    rng = random.Random(5)
    texts = []
    for size, edits in [
        (90, (0, 1, 2)),
        (70, (1, 2, 3, 4)),
        (30, (3, 4)),
        (2, (2,)),
        (3, (2,)),
    ]:
        base = generate_random_words(rng, 150)
        texts += [
            replace_random_words(rng, base, rng.choice(edits)) for _ in range(size)
        ]
    texts.append(generate_random_words(rng, 150))
    for _ in range(40):
        texts.append(replace_random_words(rng, texts[-1], 3))
    passage = generate_random_words(rng, 60)
    texts += [
        passage + generate_random_words(rng, rng.randint(1, 30)) for _ in range(60)
    ]
    documents = [*map(" ".join, texts), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    return list(zip(rng.sample(range(-1000, 10**6), len(documents)), documents))


@pytest.mark.parametrize("likeness", [TRIGRAM_SIMILARITY_CONFIG, MinHashConfig()])
def test_duplicate_groups_match_brute_force(spark, likeness):
    rows = make_near_duplicate_corpus()
    actual = find_duplicate_groups(create_documents_df(spark, rows), likeness).collect()
    assert sorted(map(tuple, actual)) == cluster_brute_force(rows, likeness)


def test_groups_split_across_tasks_match_brute_force(as_if_large, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 5)
    monkeypatch.setattr(near_duplicates, "CELL_DOCUMENTS", 7)
    monkeypatch.setattr("spotledger.llm.frames.BROADCAST_ENTRIES", 0)
    rows = make_near_duplicate_corpus()
    actual = find_duplicate_groups(
        create_documents_df(as_if_large, rows), TRIGRAM_SIMILARITY_CONFIG
    ).collect()
    assert sorted(map(tuple, actual)) == cluster_brute_force(
        rows, TRIGRAM_SIMILARITY_CONFIG
    )


def test_handles_exact_threshold_short_texts_and_null_or_duplicate_ids(spark):
    words = generate_random_words(random.Random(1), 22)
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:19])),
        (3, " ".join(words[4:])),
        (4, "Two Words"),
        (5, "two\n\twords "),
        (5, "two\n\twords "),
        (6, "É"),
        (7, "é"),
        (None, "two words"),
    ]
    assert collect_sorted_tuples(
        find_duplicate_groups(
            create_documents_df(spark, rows), TRIGRAM_SIMILARITY_CONFIG
        )
    ) == [
        (None, 1, None, True),
        (1, 20, 1, True),
        (2, 17, 1, False),
        (3, 16, 3, True),
        (4, 1, 4, True),
        (5, 1, 4, False),
        (5, 1, 4, False),
        (6, 1, 6, True),
        (7, 1, 7, True),
    ]


def test_minhash_collision_statistics_match_independent_permutations():
    rng, match_counts = random.Random(2), []
    for _ in range(300):
        words = [f"{word}{i}" for i, word in enumerate(generate_random_words(rng, 100))]
        shingles = minhash.build_shingle_sets(
            pa.array([" ".join(words[:90]), " ".join(words[10:])]), 1
        )
        left, right = minhash.compute_signatures(shingles, 160)
        match_counts.append((left == right).sum())
    assert np.mean(match_counts) == pytest.approx(160 * 0.8, abs=1)
    assert np.var(match_counts) == pytest.approx(160 * 0.8 * 0.2, rel=0.25)
