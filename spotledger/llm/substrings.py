"""Exact substring deduplication across documents, using sharded suffix automata.

Reference passages are those repeated in later documents. They are split into shards of bounded
size, with one suffix automaton per shard. Query passages are streamed through the automata to
compute matching statistics, and maximal matches that meet the minimum word count are removed.

Matching every passage against every shard would be quadratic, so ``passage_routes`` selects the
candidate shards for each passage. The most queried shards are broadcast to avoid shuffling their
queries. The remaining shards grow with the corpus, so they are shuffled with their queries and
replicated as needed to keep each task small.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    collect_set,
    concat,
    count_if,
    desc,
    floor,
    inline,
    left,
    lit,
    pmod,
    size,
    struct,
    transform,
    xxhash64,
)

from spotledger.llm.arrays import flatten_bytes, split_words
from spotledger.llm.batches import broadcast, map_groups, with_computed_columns
from spotledger.llm.frames import (
    broadcast_if_small,
    let,
    sanitize_text,
    split_on_whitespace,
)
from spotledger.llm.passage_routes import PASSAGE_WINDOWS, passage_routes
from spotledger.llm.suffix_automaton import SuffixAutomaton
from spotledger.operators.skew import salted_join
from spotledger.storage.scratch import staged, stage_result

SHARD_PASSAGES = 128
BROADCAST_SHARDS = 2
# Passages that exceed this size because of long words are never broadcast.
BROADCAST_PASSAGE_BYTES = 16 << 10
VISITS_PER_COPY = 1024
# Co-locate adjacent passages of a document in one shard, since a query tends to need them all.
_NEIGHBOUR_COUNT = 8
_SPANS_SCHEMA = "spans array<struct<start: long, end: long>>"
_SOURCE_KEYS = ["source_id", "source_passage"]
_QUERY_KEYS = ["doc_id", "passage"]


def mark_repeats(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """Mark word spans that also occur under a smaller ``doc_id`` and add the deduplicated text.

    Matches need at least ``min_words`` words and are found in the original input. Adds ``spans``
    (half-open ranges of removed word positions), ``n_words``, ``n_removed`` and ``kept_text``,
    which keeps whitespace before a removed span and drops whitespace after it. Null text is treated
    as empty. Repeats within a document, or across rows with the same id, are retained. Rows with a
    null id are neither deduplicated nor used as references.
    """
    spans = stage_result(
        documents.sparkSession, partial(_find_repeated_spans, documents, min_words)
    )
    grouped_spans = spans.groupBy("doc_id", "version").agg(
        collect_set(struct("start", "end"))
    )
    span_lookup = broadcast_if_small(
        grouped_spans.toDF("owner", "version", "found"), spans.count()
    )
    base_df = documents.withColumn("kept_text", sanitize_text())
    join_condition = (base_df["doc_id"] == span_lookup["owner"]) & (
        _version(base_df["kept_text"]) == span_lookup["version"]
    )
    joined_df = base_df.drop("spans").join(span_lookup, join_condition, "left")
    return with_computed_columns(
        joined_df.select(
            base_df.drop("spans")["*"], span_lookup["found"].alias("spans")
        ),
        struct("kept_text", "spans"),
        f"{_SPANS_SCHEMA}, n_words long, n_removed long, kept_text string",
        _remove_spans,
    )


def remove_repeats(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """Replace ``text`` with the ``kept_text`` from ``mark_repeats``, preserving the input columns.

    Documents with every word removed are dropped. Documents with no words removed are unchanged.
    """
    # Truncate the original text so that only its null status is carried through.
    row_without_text = struct("*").withField("text", left(col("text"), lit(0)))
    rows = documents.select("doc_id", "text", row_without_text.alias("own"))
    marked_df = mark_repeats(rows, min_words).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    text = concat("own.text", "kept_text")
    return marked_df.select(col("own").withField("text", text).alias("own")).select(
        "own.*"
    )


def _find_repeated_spans(documents: DataFrame, min_words: int) -> DataFrame:
    """Find duplicate ``[start, end)`` spans per ``doc_id`` and ``version``. Spans may overlap."""
    valid_df = documents.filter(col("doc_id").isNotNull())
    texts = valid_df.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    routes = staged(passage_routes(texts, min_words))
    passages = staged(_get_candidate_passages(texts, routes, min_words))
    route_counts = staged(routes.groupBy(*_SOURCE_KEYS).count())
    hot_references = _select_broadcast_references(route_counts, passages)
    shards = list(batched(hot_references.to_pylist(), SHARD_PASSAGES))
    shard_lookup = hot_references.select(_QUERY_KEYS).rename_columns(_SOURCE_KEYS)
    shard_lookup = shard_lookup.append_column(
        "shard", [np.arange(len(hot_references)) // SHARD_PASSAGES]
    )
    broadcast_sources = F.broadcast(
        documents.sparkSession.createDataFrame(shard_lookup)
    )
    assigned_routes = routes.join(broadcast_sources, _SOURCE_KEYS, "left")

    broadcast_matches = _match_by_broadcast(
        assigned_routes.filter("shard IS NOT NULL"), passages, shards, min_words
    )
    n_shuffle_shards = math.ceil(route_counts.count() / SHARD_PASSAGES) or 1
    shuffle_matches = _match_by_shuffle(
        assigned_routes.filter("shard IS NULL"), passages, n_shuffle_shards, min_words
    )
    return broadcast_matches.unionByName(shuffle_matches).select(
        "doc_id", "version", inline("spans")
    )


def _select_broadcast_references(
    route_counts: DataFrame, passages: DataFrame
) -> pa.Table:
    """Return the most referenced passages that fit in the broadcast shards, sorted by key."""
    top_sources = route_counts.orderBy(desc("count"), *_SOURCE_KEYS).limit(
        BROADCAST_SHARDS * SHARD_PASSAGES
    )
    candidates = passages.join(
        F.broadcast(top_sources.drop("count").toDF(*_QUERY_KEYS)), _QUERY_KEYS
    )
    # Duplicate ids can give one passage key several different texts. Those use the shuffle path.
    grouped_df = candidates.groupBy(*_QUERY_KEYS).agg(
        F.min("text").alias("text"), F.max("text").alias("last")
    )
    eligible_df = grouped_df.filter(
        f"text = last AND octet_length(text) <= {BROADCAST_PASSAGE_BYTES}"
    )
    return (
        eligible_df.drop("last")
        .toArrow()
        .sort_by([(name, "ascending") for name in _QUERY_KEYS])
    )


def _get_candidate_passages(
    texts: DataFrame, routes: DataFrame, min_words: int
) -> DataFrame:
    """Extract the ``text`` of each query and reference ``passage`` in ``routes``."""
    passage_keys = routes.select(*_QUERY_KEYS).union(routes.select(*_SOURCE_KEYS))
    passage_lookup = staged(
        passage_keys.groupBy("doc_id").agg(collect_set("passage").alias("numbers"))
    )
    n_passages = passage_lookup.select(F.sum(size("numbers"))).first()[0] or 0

    def extract_passage(words: Column, passage_index: Column) -> Column:
        start = (passage_index * PASSAGE_WINDOWS + 1).cast("int")
        text = array_join(F.slice(words, start, PASSAGE_WINDOWS + min_words - 1), " ")
        return struct(passage_index.alias("passage"), text.alias("text"))

    all_words = split_on_whitespace(col("text"))
    passage_array = let(
        all_words, lambda words: transform("numbers", partial(extract_passage, words))
    )
    candidate_texts = texts.join(
        broadcast_if_small(passage_lookup, n_passages), "doc_id"
    )
    versioned_df = candidate_texts.select(
        "doc_id", _version(col("text")).alias("version"), passage_array.alias("cut")
    )
    return versioned_df.select("doc_id", "version", inline("cut"))


def _match_by_broadcast(
    routes: DataFrame, passages: DataFrame, shards: Sequence[Sequence], min_words: int
) -> DataFrame:
    """Match query passages against broadcast automata built from ``shards``."""
    automata = broadcast(
        passages.sparkSession,
        [
            SuffixAutomaton((row["doc_id"], _split_words(row)) for row in shard)
            for shard in shards
        ],
    )

    def match_batch(batch: pa.StructArray) -> list[list]:
        rows = batch.to_pylist()
        return [
            [
                _find_matching_spans(automata.value[row["shard"]], row, min_words)
                for row in rows
            ]
        ]

    queries = staged(routes.select("shard", *_QUERY_KEYS).distinct())
    query_passages = passages.join(
        broadcast_if_small(queries, queries.count()), _QUERY_KEYS
    )
    matches = with_computed_columns(
        query_passages,
        struct("shard", *_QUERY_KEYS, "text"),
        _SPANS_SCHEMA,
        match_batch,
    )
    return matches.select("doc_id", "version", "spans")


def _match_by_shuffle(
    routes: DataFrame, passages: DataFrame, shards: int, min_words: int
) -> DataFrame:
    """Partition passages by shard replica and match them, sorting references before queries."""
    locality_hash = xxhash64(
        "source_id", floor(col("source_passage") / _NEIGHBOUR_COUNT)
    )
    routes = routes.withColumn("shard", pmod(locality_hash, lit(shards)))
    queries = routes.select("shard", *_QUERY_KEYS, lit(True).alias("visits"))
    shard_entries = staged(
        queries.union(routes.select("shard", *_SOURCE_KEYS, lit(False))).distinct()
    )
    replica_counts = shard_entries.groupBy("shard").agg(
        ceil(count_if("visits") / VISITS_PER_COPY).alias("n")
    )
    assignments = salted_join(
        shard_entries, replica_counts, ["shard"], "inner", spread_by="doc_id"
    ).selectExpr(
        "* EXCEPT (n)",
        "explode(IF(visits, array(pmod(hash(doc_id, passage), n)), sequence(0, n - 1))) AS copy",
    )
    assignments = staged(assignments)
    return map_groups(
        passages.join(
            broadcast_if_small(assignments, assignments.count()), _QUERY_KEYS
        ),
        ["shard", "copy"],
        f"doc_id long, version long, {_SPANS_SCHEMA}",
        partial(_match_shard, min_words),
        order=["visits", "doc_id"],
    )


def _match_shard(min_words: int, shard_rows: Iterator[dict]) -> Iterator[tuple]:
    automaton = SuffixAutomaton([])
    for is_query, rows in groupby(shard_rows, itemgetter("visits")):
        if not is_query:
            unique_references = {
                (row["doc_id"], row["text"]): row for row in rows
            }.values()
            automaton = SuffixAutomaton(
                (row["doc_id"], _split_words(row)) for row in unique_references
            )
            continue
        for row in rows:
            yield row["doc_id"], row["version"], _find_matching_spans(
                automaton, row, min_words
            )


def _find_matching_spans(
    automaton: SuffixAutomaton, query: dict, min_words: int
) -> list[tuple[int, int]]:
    word_offset = query["passage"] * PASSAGE_WINDOWS
    spans = automaton.maximal_spans(_split_words(query), query["doc_id"], min_words)
    return [(word_offset + start, word_offset + end) for start, end in spans]


def _split_words(passage: dict) -> list[bytes]:
    return passage["text"].encode().split()


def _version(text: Column) -> Column:
    """Return a content hash that distinguishes different texts with the same id."""
    return xxhash64(text)


def _remove_spans(rows: pa.StructArray) -> Iterator[tuple]:
    texts, spans = rows.flatten()
    words = split_words(texts)
    _, text_offsets = flatten_bytes(texts)
    content, results = words.data.tobytes(), []
    for i, row_spans in enumerate(spans.to_pylist()):
        word_starts = words.starts[words.bounds[i] : words.bounds[i + 1]]
        merged = _merge_spans(row_spans or [])
        span_bounds = (pos for span in merged for pos in span)
        cut_offsets = [
            word_starts[pos] if pos < len(word_starts) else text_offsets[i + 1]
            for pos in span_bounds
        ]
        retained_ranges = batched(
            [text_offsets[i], *cut_offsets, text_offsets[i + 1]], 2
        )
        retained_chunks = (content[start:end] for start, end in retained_ranges)
        n_removed = sum(end - start for start, end in merged)
        results.append((merged, len(word_starts), n_removed, b"".join(retained_chunks)))
    return zip(*results)


def _merge_spans(spans: list[dict]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(map(itemgetter("start", "end"), spans)):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged
