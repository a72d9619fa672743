"""Queries that run each corpus operator on a full input table with production settings.

The input directory holds ``documents``, ``pages`` and ``labels`` as Parquet. For operators that
return text or token ids, the query reports sizes and digests so that runs can be compared.
"""

from __future__ import annotations

import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    concat,
    concat_ws,
    lit,
    octet_length,
    sha2,
    size,
    xxhash64,
)

from spotledger.llm import bpe
from spotledger.llm.arrays import flatten_lists
from spotledger.llm.batches import with_computed_columns
from spotledger.llm.domains import DOMAIN_FIELDS, make_domain_predictor, fit_domains
from spotledger.llm.frames import broadcast_if_small, sanitize_text, split_on_whitespace
from spotledger.llm.licences import scan_licences
from spotledger.llm.main_text import extract_main_text, fit_weights
from spotledger.llm.minhash import MinHashConfig
from spotledger.llm.mixing import Mixture, fit_rates
from spotledger.llm.near_duplicates import find_duplicate_groups
from spotledger.llm.pretokens import get_tokenizer_path
from spotledger.llm.quality_rules import BASE_RULES, judge_quality
from spotledger.llm.substrings import mark_repeats
from spotledger.llm.token_counts import COUNT_FIELDS, count_tokens, build_token_counter
from spotledger.llm.token_files import read_token_files, write_token_files
from spotledger.llm.vocabulary import load_vocabulary
from spotledger.storage.scratch import scratch_path

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
TRAINING_VOCABULARY = "byte_bpe_50k.json"
COUNTING_MODEL = "piece_bpe_32k.model"
END_OF_DOCUMENT = 2
CONTEXT_TOKENS = 4096
# Downsample the corpus to these language proportions. No document is sampled more than once.
LANGUAGE_MIXTURE = Mixture(
    {"en": 0.5, "de": 0.19, "fr": 0.19, "es": 0.12}, max_rate=1.0
)


def read_table(spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the input directory."""
    return spark.read.parquet(f"{input_dir}/{table_name}.parquet")


def bpe_round_trip(spark: SparkSession, input_dir: str) -> DataFrame:
    """Encode and decode each document, and report digests of the token ids and decoded bytes."""
    vocabulary = load_vocabulary(get_tokenizer_path(MULTILINGUAL_RANKS))
    encoded_df = bpe.encode(read_table(spark, input_dir, "documents"), vocabulary)
    return bpe.decode(encoded_df, vocabulary).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded_bytes", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group documents that share 85% of their three-word shingles, keeping one per group."""
    minhash_config = MinHashConfig(shingle_words=3, percent=85)
    return find_duplicate_groups(
        read_table(spark, input_dir, "documents"), minhash_config
    )


def repeated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove spans of 13 or more words found in an earlier document and summarise the result."""
    return mark_repeats(read_table(spark, input_dir, "documents"), min_words=13).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(concat_ws(" ", split_on_whitespace(col("kept_text"))), 256).alias(
            "kept_sha256"
        ),
    )


def extract_page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the main text of each page, using weights fitted on pages with article markup."""
    pages = read_table(spark, input_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, fit_weights(pages)).drop("html")


def compute_token_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context window."""
    documents = read_table(spark, input_dir, "documents")
    return count_tokens(documents, get_tokenizer_path(COUNTING_MODEL)).select(
        "doc_id",
        octet_length(sanitize_text()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def compute_mixture_rates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each document's sampling rate and copy count for the target language mixture."""
    return fit_language_rates(
        read_table(spark, input_dir, "documents"), load_reviewed_texts(spark, input_dir)
    )


def load_reviewed_texts(
    spark: SparkSession, input_dir: str, max_labelled: int = 10_000
) -> DataFrame:
    """Load up to ``max_labelled`` documents labelled high quality, using language as the domain."""
    high_quality_ids = (
        read_table(spark, input_dir, "labels").filter("quality = 1").select("doc_id")
    )
    sampled_ids = broadcast_if_small(
        high_quality_ids.orderBy(xxhash64("doc_id")).limit(max_labelled), max_labelled
    )
    documents = read_table(spark, input_dir, "documents")
    return documents.join(sampled_ids, "doc_id", "left_semi").selectExpr(
        "text", "lang AS domain"
    )


def fit_language_rates(
    documents: DataFrame, labelled_df: DataFrame, mixture: Mixture = LANGUAGE_MIXTURE
) -> DataFrame:
    """Count tokens, classify documents with a model trained on ``labelled_df``, and fit rates."""
    predictor = make_domain_predictor(
        documents.sparkSession, fit_domains(labelled_df, list(mixture.weights))
    )
    token_counter = build_token_counter(documents, get_tokenizer_path(COUNTING_MODEL))
    fields = f"{COUNT_FIELDS}, {DOMAIN_FIELDS}"
    classified_df = with_computed_columns(
        documents,
        sanitize_text(),
        fields,
        lambda batch: token_counter(batch) + predictor(batch),
    )
    return fit_rates(
        classified_df.select("doc_id", "n_tokens", "domain", "posterior"), mixture
    )


def quality_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Evaluate the quality rules for each document."""
    base_rule_names = lit([rule.name for rule in BASE_RULES])
    return judge_quality(read_table(spark, input_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed_rules", base_rule_names).alias("base_failed"),
        "kept",
        "failed_rules",
    )


def token_file_round_trip(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write token ids to scratch files, read them back, and report counts and checksums."""
    vocabulary = load_vocabulary(get_tokenizer_path(TRAINING_VOCABULARY))
    encoded_df = bpe.encode(read_table(spark, input_dir, "documents"), vocabulary)
    output_dir = str(scratch_path(spark, "tokens"))
    write_token_files(
        encoded_df.withColumn("ids", concat("ids", lit([END_OF_DOCUMENT]))), output_dir
    )
    reloaded_df = read_token_files(spark, output_dir)
    fields = "n_tokens long, ids_crc32 long"
    return with_computed_columns(
        reloaded_df, col("ids"), fields, _compute_checksums
    ).drop("ids")


def licence_notices(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the licence terms declared in each document."""
    documents = read_table(spark, input_dir, "documents")
    return scan_licences(documents.select("doc_id", "text")).drop("text")


def _compute_checksums(rows: pa.Array) -> list[list[int]]:
    token_ids, offsets = flatten_lists(rows)
    unsigned_ids = token_ids.astype("<u4")
    ids_per_document = [unsigned_ids[start:end] for start, end in pairwise(offsets)]
    return [list(map(len, ids_per_document)), list(map(zlib.crc32, ids_per_document))]
