"""Turn raw documents into a filtered, deduplicated, language-balanced and tokenized corpus.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py INPUTS OUTPUT

Each stage takes the Spark session, the previous stage's output and the input directory.
Every stage except the last preserves its input columns. Empty input produces empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from spotledger.llm import bpe, queries
from spotledger.llm.batches import configure_arrow_batch_size
from spotledger.llm.mixing import resample_documents
from spotledger.llm.near_duplicates import drop_near_duplicates
from spotledger.llm.pretokens import get_tokenizer_path
from spotledger.llm.quality_rules import drop_low_quality
from spotledger.llm.substrings import remove_repeats
from spotledger.llm.vocabulary import load_vocabulary
from spotledger.session import build_session
from spotledger.storage.scratch import stage_result


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return drop_low_quality(docs)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the smallest id.

    Rows with a null id or no words are kept. Rows with the same id are kept or dropped together.
    """
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words found in an earlier document and recompute ``n_chars``.

    Documents left empty are dropped. Rows with null text or a null id are kept.
    """
    configure_arrow_batch_size(spark)
    return remove_repeats(docs).withColumn("n_chars", length("text").cast("long"))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample documents so that each language has its target share of tokens.

    The language is predicted from the text, so ``lang`` may be null. Rows with the same id,
    including a null id, are kept or dropped together.
    """
    configure_arrow_batch_size(spark)
    return resample_documents(
        docs,
        queries.fit_language_rates(docs, queries.load_reviewed_texts(spark, sf_dir)),
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with token ``ids`` and ``n_tokens``. Null text produces no tokens."""
    configure_arrow_batch_size(spark)
    vocabulary = load_vocabulary(get_tokenizer_path(queries.MULTILINGUAL_RANKS))
    encoded = bpe.encode(docs, vocabulary).drop("text")
    return encoded.withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("quality_rules", filter_quality),
    ("minhash_near_dedup", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("mixing", mix_languages),
    ("bpe_encoding", tokenize),
]


def run(
    spark: SparkSession, sf_dir: str, stages: Sequence[tuple] = tuple(STAGES)
) -> DataFrame:
    """Apply the stages in order to the documents in ``sf_dir``.

    Each stage's output is materialized as Parquet and released once the next one is written.
    """
    if not stages:
        return queries.read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, last_stage) = stages
    return stage_result(
        spark, lambda: last_stage(spark, run(spark, sf_dir, upstream_stages), sf_dir)
    )


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a tokenized corpus."
    )
    parser.add_argument(
        "inputs", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the token ids, as Parquet")
    args = parser.parse_args()
    run(build_session(), args.inputs).write.parquet(args.output)


if __name__ == "__main__":
    main()
