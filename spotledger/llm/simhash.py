"""SimHash fingerprinting and near-duplicate search using only Spark SQL functions.

Fingerprints follow Charikar (2002). The permuted block tables follow Manku, Jain and
Das Sarma, "Detecting near-duplicates for web crawling" (2007).
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_count,
    col,
    collect_list,
    exists,
    explode,
    expr,
    lit,
    lower,
    lpad,
    posexplode,
    size,
    split,
    struct,
)

from spotledger.functions.expressions import exprs
from spotledger.llm.frames import sanitize_text
from spotledger.operators.skew import sparse_salted_join, salted_join
from spotledger.storage.scratch import staged

BITS = 64
# Longer words tend to be rarer, so terms are weighted by length up to this cap. Unlike corpus
# frequency weights, this gives a text the same fingerprint in every corpus.
MAX_TERM_WEIGHT = 12
# Target number of fingerprints per cell (a sub-partition of a block table bucket).
CELL_FINGERPRINTS = 512
_TERM_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def compute_fingerprints(documents: DataFrame) -> DataFrame:
    """Compute a 64-bit SimHash ``fingerprint`` of the full ``text`` for each ``doc_id``.

    Terms are the distinct lowercase words, without ASCII punctuation. Each term adds its weight
    for bits set in its hash and subtracts it for the rest. A zero sum gives a 0 bit, so null or
    empty text has fingerprint 0. Rows with the same id (including null) are aggregated together;
    duplicate rows do not change the result. Weights are summed map-side, so no text is shuffled.
    """
    terms = array_distinct(split(lower(sanitize_text()), _TERM_SEPARATOR_PATTERN))
    weighted_hashes = documents.select(
        "doc_id", explode(terms).alias("term")
    ).selectExpr(
        "doc_id",
        "xxhash64(term) AS hash",
        f"least(length(term), {MAX_TERM_WEIGHT}) AS weight",
    )
    bit_exprs = [
        f"IF(sum(weight * (2 * (shiftright(hash, {bit}) & 1) - 1)) > 0, shiftleft(1L, {bit}), 0)"
        for bit in range(BITS)
    ]
    return weighted_hashes.groupBy("doc_id").agg(
        expr(" | ".join(bit_exprs)).alias("fingerprint")
    )


def likeness(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits in two fingerprints (about 0.5 for unrelated texts)."""
    return 1 - bit_count(left.bitwiseXOR(right)) / BITS


def as_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as 16 hexadecimal digits."""
    return lpad(lower(F.hex(fingerprint)), BITS // 4, "0")


def find_near_duplicate_documents(
    fingerprints: DataFrame, radius: int = 3, n_blocks: int = 6
) -> DataFrame:
    """Summarise the documents within a Hamming radius of each ``compute_fingerprints`` row.

    ``class_id`` is the smallest id with the same fingerprint, ``first_near_id`` is the smallest id
    within the radius (including the row's own), and ``n_near`` counts the other documents within
    it. Null fingerprints never match. Use ``find_near_fingerprints`` for the individual matches.
    """
    fingerprints = fingerprints.select("doc_id", "fingerprint")
    distinct_fingerprints = staged(
        fingerprints.groupBy("fingerprint").agg(
            *exprs("min(doc_id) AS class_id", "count(*) AS n")
        )
    )
    neighbour_stats = (
        find_near_fingerprints(distinct_fingerprints, radius, n_blocks)
        .groupBy("fingerprint")
        .agg(
            expr("sum(aggregate(neighbours.n, 0L, (total, n) -> total + n)) AS others"),
            expr("min(array_min(neighbours.class_id)) AS first_other"),
        )
    )
    summary = distinct_fingerprints.join(neighbour_stats, "fingerprint", "left")
    return salted_join(
        fingerprints, summary, ["fingerprint"], "left", spread_by="doc_id"
    ).selectExpr(
        "doc_id",
        "fingerprint",
        "coalesce(class_id, doc_id) AS class_id",
        "least(doc_id, class_id, first_other) AS first_near_id",
        "coalesce(n - 1, 0) + coalesce(others, 0) AS n_near",
    )


def find_near_fingerprints(
    distinct_fingerprints: DataFrame, radius: int = 3, n_blocks: int = 6
) -> DataFrame:
    """Find all matches within a Hamming radius among distinct fingerprints, as ``neighbours``.

    A ``fingerprint`` may have several rows, whose arrays together list each neighbour exactly once.
    Two fingerprints within the radius match on at least ``n_blocks - radius`` blocks, so one table
    is built per combination. More blocks give more tables with longer keys, for larger corpora.

    Table entries are partitioned by cell and compared locally. Only entries in multi-cell buckets
    are shuffled again, for comparison with the bucket's other cells.
    """
    masks = lit(_table_masks(radius, n_blocks)).cast("array<long>")
    entries = (
        distinct_fingerprints.filter("fingerprint IS NOT NULL")
        .select(struct("*").alias("own"), posexplode(masks).alias("place", "mask"))
        .selectExpr("own", "place", "own.fingerprint & mask AS prefix")
    )
    bucket_keys = ["place", "prefix"]
    cell_keys = ["place", "prefix", "cell"]
    skewed_buckets = (
        entries.groupBy(*bucket_keys).count().filter(f"count > {CELL_FINGERPRINTS}")
    )
    cell_counts = skewed_buckets.selectExpr(
        *bucket_keys, f"ceil(count / {CELL_FINGERPRINTS}) AS cells"
    )
    # Most buckets hold a single entry, so map-side aggregation would only increase shuffle size.
    cells = staged(
        sparse_salted_join(
            entries, cell_counts, bucket_keys, "left", spread_by="own.fingerprint"
        )
        .selectExpr("*", "coalesce(pmod(xxhash64(own.fingerprint), cells), 0) AS cell")
        .repartition(*cell_keys)
        .groupBy(*cell_keys, "cells")
        .agg(collect_list("own").alias("mates"))
        .filter("cells IS NOT NULL OR size(mates) > 1")
    )
    cell_members = cells.withColumn("fingerprint", explode("mates.fingerprint"))
    probes = cell_members.filter("cells IS NOT NULL").selectExpr(
        "fingerprint",
        *bucket_keys,
        "explode(array_remove(sequence(0L, cells - 1), cell)) AS cell",
    )
    target_cells = cells.filter("cells IS NOT NULL")

    def is_new_neighbour(candidate: Column) -> Column:
        diff_bits = candidate["fingerprint"].bitwiseXOR(col("fingerprint"))
        earlier_masks = F.slice(masks, 1, col("place"))
        already_compared = exists(
            earlier_masks, lambda mask: diff_bits.bitwiseAND(mask) == 0
        )
        return bit_count(diff_bits).between(1, radius) & ~already_compared

    candidates = cell_members.unionByName(
        salted_join(probes, target_cells, cell_keys, "inner", spread_by="fingerprint")
    )
    matches = candidates.select(
        "fingerprint", F.filter("mates", is_new_neighbour).alias("neighbours")
    )
    return matches.filter(size("neighbours") > 0)


def _table_masks(radius: int, n_blocks: int) -> list[int]:
    """Return a signed bitmask per table, selecting the prefix bits of its permutation."""
    if not 0 <= radius < n_blocks <= BITS:
        raise ValueError(
            "There must be more blocks than the radius, and no more than bits"
        )
    bit_offsets = [BITS * block // n_blocks for block in range(n_blocks + 1)]
    block_masks = [
        2 ** bit_offsets[block + 1] - 2 ** bit_offsets[block]
        for block in range(n_blocks)
    ]
    masks = map(sum, combinations(block_masks, n_blocks - radius))
    return [mask - 2**BITS if mask >= 2 ** (BITS - 1) else mask for mask in masks]
