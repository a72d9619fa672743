"""Near-duplicate detection using MinHash LSH, two-stage verification and connected components.

Documents that share a band are candidates. Candidates are filtered by signature similarity and then
verified on their full shingle sets. The result is the same as verifying every candidate pair, but a
bucket's pairs are never materialised:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each representative is compared within a block that contains its *anchor*: the lowest of its
   buckets' minimum ids with a similar signature. This is linear and merges most of a large group.
3. Buckets that still contain multiple components are searched exhaustively for edges between them,
   in tiles of bounded size. Pairs within a bucket's largest component are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from spotledger.functions.expressions import exprs
from spotledger.llm import minhash
from spotledger.llm.batches import map_groups, with_computed_columns
from spotledger.llm.frames import broadcast_if_small, sanitize_text
from spotledger.llm.minhash import MinHashConfig
from spotledger.operators.components import connected_components
from spotledger.operators.skew import salted_join
from spotledger.storage.scratch import staged, stage_result

# A task compares the shingle sets of two blocks, or the signatures of two cells, at a time.
BLOCK_DOCUMENTS = 256
BLOCK_SHINGLES = 400_000
CELL_DOCUMENTS = 1024
# One in every N documents is replicated to a second block of its anchor to connect the blocks.
BRIDGE_EVERY = 8


def find_duplicate_groups(
    documents: DataFrame, likeness: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    ``component_id`` is the smallest id in the connected component, and that document is kept. Texts
    that are null or have no words match nothing. Rows with a null id also match nothing; they get a
    null component and are kept. Rows with the same id count as one document and are kept or dropped
    together.
    """
    sketches = staged(
        with_computed_columns(
            documents.select(col("doc_id").cast("long"), "text"),
            sanitize_text(),
            "n_shingles long, set_high long, set_low long, signature binary",
            partial(_compute_sketches, likeness),
        ).drop("text")
    )
    components = stage_result(
        documents.sparkSession, partial(_find_components, documents, sketches, likeness)
    )
    return _with_component(sketches, components).selectExpr(
        "doc_id",
        "n_shingles",
        "component AS component_id",
        "doc_id <=> component AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame, likeness: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the rows that ``find_duplicate_groups`` marks as kept, with all their columns."""
    duplicate_ids = staged(
        find_duplicate_groups(documents, likeness).filter("NOT kept").select("doc_id")
    )
    deduplicated = documents.join(
        broadcast_if_small(duplicate_ids, duplicate_ids.count()), "doc_id", "left_anti"
    )
    return deduplicated.select(documents["*"])


def _find_components(
    documents: DataFrame, sketches: DataFrame, likeness: MinHashConfig
) -> DataFrame:
    """Return the ``root`` of every ``node`` except the smallest in each component."""
    digest_cols = ["set_high", "set_low"]
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    representatives = staged(
        valid_sketches.groupBy(*digest_cols, "n_shingles", "signature").agg(
            F.min("doc_id").alias("doc_id"), count("*").alias("copies")
        )
    )
    duplicate_roots = representatives.filter("copies > 1").selectExpr(
        *digest_cols, "doc_id AS root"
    )
    exact_duplicates = salted_join(
        valid_sketches, duplicate_roots, digest_cols, "inner", spread_by="doc_id"
    )

    members = staged(_assign_lsh_buckets(representatives, likeness))
    candidates = staged(_assign_anchors(members, representatives, likeness))
    candidate_ids = broadcast_if_small(candidates.select("doc_id"), candidates.count())
    all_texts = documents.select(
        col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    texts = staged(all_texts.join(candidate_ids, "doc_id", "left_semi"))

    anchor_edges = _verify_tiles(_build_anchor_tiles(candidates), texts, likeness)
    initial_components = connected_components(anchor_edges, "node", "root")
    remaining_tiles = _build_remaining_tiles(
        members, _with_component(candidates, initial_components), likeness
    )
    edges = initial_components.union(_verify_tiles(remaining_tiles, texts, likeness))
    return connected_components(
        edges.union(exact_duplicates.select("doc_id", "root")), "node", "root"
    )


def _assign_lsh_buckets(
    representatives: DataFrame, likeness: MinHashConfig
) -> DataFrame:
    """Return each ``doc_id`` in a non-singleton ``bucket``, with the bucket's minimum id as ``pivot``.

    A bucket id is a hash of one band's MinHash values, encoded so that ``bucket % bands`` is the
    band index.
    """
    n_bands = likeness.bands
    band_bytes = likeness.band_rows * minhash.MINHASH_DTYPE.itemsize
    band_expr = f"substring(signature, band * {band_bytes} + 1, {band_bytes})"
    bucket_expr = f"xxhash64({band_expr}) DIV {2 * n_bands} * {n_bands} + band"
    bands = representatives.selectExpr(
        "doc_id",
        f"explode(transform(sequence(0, {n_bands - 1}), band -> {bucket_expr})) AS bucket",
    )
    buckets = bands.groupBy("bucket").agg(
        *exprs("min(doc_id) AS pivot", "count(*) AS size")
    )
    shared_buckets = staged(buckets.filter("size > 1").drop("size"))
    return salted_join(bands, shared_buckets, ["bucket"], "inner", spread_by="doc_id")


def _assign_anchors(
    members: DataFrame, representatives: DataFrame, likeness: MinHashConfig
) -> DataFrame:
    """Return each candidate's sketch and its ``anchor``, the lowest pivot with a similar signature."""
    sketches = representatives.select("doc_id", "n_shingles", "signature")
    pairs = members.select("doc_id", "pivot").distinct()
    pivots = sketches.selectExpr("doc_id AS pivot", "signature AS other")
    signature_pairs = salted_join(
        pairs.join(sketches, "doc_id"),
        pivots,
        ["pivot"],
        "inner",
        spread_by="doc_id",
        skewed_like=members,
    )
    scored_pairs = with_computed_columns(
        signature_pairs,
        struct("signature", "other"),
        "equal long",
        _count_matching_minhashes,
    )
    anchor = when(col("equal") >= likeness.least_agreement, col("pivot"))
    return scored_pairs.groupBy(*sketches.columns).agg(
        least(F.min(anchor), "doc_id").alias("anchor")
    )


def _build_anchor_tiles(candidates: DataFrame) -> DataFrame:
    """Hash-partition each anchor's documents into tiles and replicate the anchor to each tile."""
    anchored_docs = _with_block_count(
        candidates.filter("anchor < doc_id").selectExpr("*", "anchor AS home")
    )
    is_bridge = xxhash64("doc_id", lit("bridge")) % BRIDGE_EVERY == 0
    tile_ids = array(_block_id(seed=0), when(is_bridge, _block_id(seed=1)))
    assignments = anchored_docs.select(
        explode(array_compact(tile_ids)).alias("tile"), "doc_id", "anchor"
    )
    tile_members = assignments.select(
        "tile", explode(array("doc_id", "anchor")).alias("doc_id")
    )
    return tile_members.distinct().withColumn("component", col("doc_id"))


def _build_remaining_tiles(
    members: DataFrame, candidates: DataFrame, likeness: MinHashConfig
) -> DataFrame:
    """Build tiles covering all same-bucket, cross-component pairs with similar signatures.

    Each tile is a pair of blocks, so a text is shuffled once per block containing a match rather
    than once per match or bucket. Singleton documents get separate blocks; if they were mixed in, a
    few of them would cause a large group's texts to be replicated to all of its blocks.
    """
    min_pivots = members.groupBy("doc_id").agg(F.min("pivot").alias("pivot"))
    blocking_key_expr = "xxhash64(pivot, component = doc_id) AS home"
    keyed_candidates = _with_block_count(
        staged(candidates.join(min_pivots, "doc_id").selectExpr("*", blocking_key_expr))
    )
    blocks = keyed_candidates.select(
        "doc_id", "component", "signature", _block_id(seed=0).alias("block")
    )
    cell_pairs = _build_cell_pairs(
        members.join(candidates.select("doc_id", "component"), "doc_id")
    )
    return map_groups(
        cell_pairs.join(blocks, "doc_id"),
        ["bucket", "low", "high"],
        "tile string, doc_id long, component long",
        partial(_assign_candidate_tiles, likeness),
    ).distinct()


def _build_cell_pairs(members: DataFrame) -> DataFrame:
    """Split multi-component buckets into cells and emit each member once per pair its cell is in.

    A bucket's largest component occupies the last cells, which are not paired with each other.
    """
    members = staged(members.select("bucket", "doc_id", "component"))
    component_sizes = members.groupBy("bucket", "component").count()
    buckets = component_sizes.groupBy("bucket").agg(
        F.sum("count").alias("size"),
        F.max(struct("count", "component")).alias("largest"),
    )
    mixed_buckets = buckets.filter("size > largest.count").selectExpr(
        "bucket",
        "largest.component AS major",
        f"ceil((size - largest.count) / {CELL_DOCUMENTS}) AS minor_cells",
        f"ceil(largest.count / {CELL_DOCUMENTS}) AS major_cells",
    )
    assignments = salted_join(
        members, mixed_buckets, ["bucket"], "inner", spread_by="doc_id"
    ).selectExpr(
        "bucket",
        "doc_id",
        "IF(component = major, minor_cells + pmod(xxhash64(doc_id), major_cells), "
        "pmod(xxhash64(doc_id), minor_cells)) AS cell",
        "explode(sequence(0, minor_cells - 1 + IF(component = major, 0, major_cells))) AS other",
    )
    return assignments.selectExpr(
        "bucket",
        "least(cell, other) AS low",
        "greatest(cell, other) AS high",
        "cell",
        "doc_id",
    )


def _verify_tiles(
    tiles: DataFrame, texts: DataFrame, likeness: MinHashConfig
) -> DataFrame:
    """Return edges from ``node`` to ``root`` that connect matching components within each tile."""
    find_edges = partial(_find_spanning_edges, likeness)
    return map_groups(
        tiles.join(texts, "doc_id"), ["tile"], "node long, root long", find_edges
    )


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component", coalesce("root", "doc_id")).drop("root")


def _with_block_count(rows: DataFrame) -> DataFrame:
    """Add ``pieces``, the number of blocks needed for each blocking key (``home``)."""
    blocks_needed = greatest(
        count("*") / BLOCK_DOCUMENTS, F.sum("n_shingles") / BLOCK_SHINGLES
    )
    block_counts = rows.groupBy("home").agg(ceil(blocks_needed).alias("pieces"))
    return salted_join(rows, block_counts, ["home"], "inner", spread_by="doc_id")


def _block_id(seed: int) -> Column:
    return xxhash64("home", pmod(xxhash64("doc_id", lit(seed)), "pieces"))


def _compute_sketches(likeness: MinHashConfig, texts: pa.Array) -> list:
    shingle_sets = minhash.build_shingle_sets(texts, likeness.shingle_words)
    digests = np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, shingle_sets)), np.int64
    )
    signatures = [
        signature.tobytes()
        for signature in minhash.compute_signatures(shingle_sets, likeness.hashes)
    ]
    return [list(map(len, shingle_sets)), digests[0::2], digests[1::2], signatures]


def _count_matching_minhashes(pairs: pa.StructArray) -> list[np.ndarray]:
    left, right = (
        minhash.unpack_signatures(side.to_pylist()) for side in pairs.flatten()
    )
    return [(left == right).sum(axis=1)]


def _assign_candidate_tiles(
    likeness: MinHashConfig, members: Iterator[dict]
) -> Iterator[tuple]:
    """Compare signatures across two cells and assign each member to a tile per block it matches."""
    members = list(members)
    sides = [
        [row for row in members if row["cell"] == row[side]] for side in ("low", "high")
    ]
    if not all(sides):
        return
    signatures = [
        minhash.unpack_signatures([row["signature"] for row in side]) for side in sides
    ]
    components = [np.array([row["component"] for row in side]) for side in sides]
    blocks = [np.array([row["block"] for row in side]) for side in sides]
    is_cross_component = components[0][:, None] != components[1]
    band = members[0]["bucket"] % likeness.bands
    verified = minhash.verify_band_pairs(
        *signatures, is_cross_component, band, likeness
    )
    for side, matches, other_blocks in zip(
        sides, (verified, verified.T), reversed(blocks)
    ):
        for i in np.flatnonzero(matches.any(axis=1)):
            member = side[i]
            for block in set(other_blocks[matches[i]].tolist()):
                low, high = sorted((member["block"], block))
                yield f"{low}/{high}", member["doc_id"], member["component"]


def _find_spanning_edges(
    likeness: MinHashConfig, tile: Iterator[dict]
) -> Iterator[tuple]:
    """Compare a tile's full shingle sets and yield one edge per component merged into a lower id."""
    components, texts = zip(*sorted({(row["component"], row["text"]) for row in tile}))
    components = np.array(components)
    shingle_sets = minhash.build_shingle_sets(
        pa.array(texts, pa.large_string()), likeness.shingle_words
    )
    adjacency = minhash.compute_jaccard_matches(shingle_sets, likeness.percent) | (
        components[:, None] == components
    )
    edges = zip(
        components.tolist(),
        components[minhash.find_component_roots(adjacency)].tolist(),
    )
    yield from {(node, root) for node, root in edges if node != root}
