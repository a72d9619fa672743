"""Tests for SimHash against a Python reference implementation and a brute-force pairwise comparison."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from spotledger.llm import simhash
from tests.builders import get_physical_plan, collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    generate_random_words,
)

SPARK_HASH_SEED = 42


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def compute_reference_simhash(text: str | None) -> int:
    bit_weights = [0] * 64
    for term in set(re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").lower())):
        term_hash = xxhash.xxh64_intdigest(term, SPARK_HASH_SEED)
        for bit in range(64):
            bit_weights[bit] += min(len(term), 12) * (1 if term_hash >> bit & 1 else -1)
    return to_signed_int64(sum(1 << bit for bit in range(64) if bit_weights[bit] > 0))


def test_fingerprints_match_reference_without_python_udfs(spark):
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, " ".join(generate_random_words(random.Random(1), 3000))]
        )
    )
    fingerprints_df = simhash.compute_fingerprints(
        create_documents_df(spark, [(None, "no id"), *rows, *rows])
    )
    expected = [
        (doc_id, compute_reference_simhash(text))
        for doc_id, text in [(None, "no id"), *rows]
    ]
    assert collect_sorted_tuples(fingerprints_df) == expected
    assert "Python" not in get_physical_plan(fingerprints_df)


def test_hamming_distance_increases_with_edit_count(spark):
    rng = random.Random(2)
    words = generate_random_words(rng, 1000)
    rows = [
        (edits, " ".join(replace_random_words(rng, words, edits)))
        for edits in (0, 2, 300, 1000)
    ]
    (_, original), *edited_rows = collect_sorted_tuples(
        simhash.compute_fingerprints(create_documents_df(spark, rows))
    )
    minor_edit_distance, major_edit_distance, unrelated_distance = (
        hamming_distance(original, edited) for _, edited in edited_rows
    )
    assert minor_edit_distance <= 3 < major_edit_distance < unrelated_distance


@pytest.mark.parametrize(("radius", "blocks", "cell"), [(3, 6, 512), (5, 7, 4)])
def test_hamming_radius_search_matches_brute_force(
    as_if_large, monkeypatch, radius, blocks, cell
):
    monkeypatch.setattr(simhash, "CELL_FINGERPRINTS", cell)
    rng = random.Random(3)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(3))]
    flipped_bits = (rng.sample(range(64), rng.randint(0, 5)) for _ in range(400))
    masks = (sum(1 << bit for bit in bits) for bits in flipped_bits)
    rows = [
        (doc_id, to_signed_int64(rng.choice(centres) ^ mask))
        for doc_id, mask in enumerate(masks)
    ]
    expected = []
    for doc_id, fingerprint in rows:
        neighbour_ids = [
            other_id
            for other_id, other in rows
            if hamming_distance(fingerprint, other) <= radius
        ]
        exact_match_id = min(
            other_id for other_id, other in rows if other == fingerprint
        )
        expected.append(
            (
                doc_id,
                fingerprint,
                exact_match_id,
                min(neighbour_ids),
                len(neighbour_ids) - 1,
            )
        )
    fingerprints_df = as_if_large.createDataFrame(
        [*rows, (400, None)], "doc_id long, fingerprint long"
    )
    actual = collect_sorted_tuples(
        simhash.find_near_duplicate_documents(fingerprints_df, radius, blocks)
    )
    assert actual == [*expected, (400, None, 400, 400, 0)]


def test_cell_assignment_avoids_sort_merge_join(as_if_large, written_plans):
    rows = [(1, 0), (2, 7), (3, -1)]
    fingerprints_df = as_if_large.createDataFrame(rows, "doc_id long, fingerprint long")
    assert collect_sorted_tuples(
        simhash.find_near_duplicate_documents(fingerprints_df), "doc_id", "n_near"
    ) == [(1, 1), (2, 1), (3, 0)]
    explode_plans = [plan for plan in written_plans if "posexplode" in plan]
    assert explode_plans
    assert not [plan for plan in explode_plans if "SortMergeJoin" in plan]
