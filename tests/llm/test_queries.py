"""Tests for the built-in corpus queries on sample tables and for all transforms on edge-case inputs."""

from __future__ import annotations

import hashlib
import html
import re
import zlib
from array import array
from concurrent.futures import ThreadPoolExecutor

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from spotledger.llm import bpe, queries, simhash
from spotledger.llm.licences import scan_licences
from spotledger.llm.main_text import extract_main_text, fit_weights
from spotledger.llm.mixing import resample_documents
from spotledger.llm.near_duplicates import drop_near_duplicates
from spotledger.llm.pretokens import get_tokenizer_path
from spotledger.llm.quality_rules import drop_low_quality, judge_quality
from spotledger.llm.substrings import mark_repeats, remove_repeats
from spotledger.llm.token_counts import count_tokens
from spotledger.llm.vocabulary import load_vocabulary
from spotledger.statements import statement
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_key, create_documents_df
from tests.llm.test_bpe import build_tiktoken_encoding
from tests.llm.test_token_counts import make_reference_token_counter

CLASHING_NAMES = (
    "_record ids IDS2 n_words n_tokens spans kept kept_text own owner version found copies rate "
    "signature component root term hash fingerprint labels domain posterior html with.dot"
).split()


def round_trip(rows):
    vocabulary = load_vocabulary(get_tokenizer_path(queries.TRAINING_VOCABULARY))
    return bpe.decode(bpe.encode(rows, vocabulary), vocabulary)


def mixed(rows):
    return resample_documents(
        rows, queries.fit_language_rates(rows, rows.withColumn("domain", lit("en")))
    )


COLUMN_PRESERVING_TRANSFORMS = [
    drop_low_quality,
    drop_near_duplicates,
    remove_repeats,
    mixed,
]
COLUMN_ADDING_TRANSFORMS = [
    round_trip,
    mark_repeats,
    judge_quality,
    scan_licences,
    lambda rows: count_tokens(rows, get_tokenizer_path(queries.COUNTING_MODEL)),
    lambda rows: extract_main_text(rows, fit_weights(rows)),
]


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def texts(spark, folder):
    rows = collect_by_key(queries.read_table(spark, folder, "documents"))
    return {doc_id: rows[doc_id]["text"] or "" for doc_id in sorted(rows)}


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    ("query", "name"),
    [
        (queries.near_duplicate_groups, "near_duplicate_groups"),
        (queries.repeated_passages, "repeated_passages"),
        (queries.quality_verdicts, "quality_counts"),
        (queries.licence_notices, "base_licence_notices"),
    ],
)
def test_query_matches_reference_sql(spark, folder, query, name):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{folder}/documents.parquet").create_view("documents")
        expected = conn.sql(statement(name)).to_arrow_table()
    assert_same_rows(
        query(spark, folder).select(expected.column_names).toArrow(), expected
    )


def test_bpe_digests_match_tiktoken(spark, folder, texts):
    actual = collect_by_key(queries.bpe_round_trip(spark, folder))
    encoding = build_tiktoken_encoding()
    for doc_id, text in texts.items():
        ids = encoding.encode_ordinary(text)
        digests = sha256(",".join(map(str, ids))), sha256(text)
        assert tuple(actual[doc_id].values()) == (doc_id, len(ids), *digests)


def test_token_counts_match_reference_tokenizer(spark, folder, texts):
    actual = collect_by_key(queries.compute_token_counts(spark, folder))
    reference_counter = make_reference_token_counter(queries.COUNTING_MODEL)
    for doc_id, text in texts.items():
        n_tokens = reference_counter(text)
        assert tuple(actual[doc_id].values()) == (
            doc_id,
            len(text.encode()),
            n_tokens,
            n_tokens > 4096,
        )


def test_token_file_ids_match_reference_tokenizer(spark, folder, texts):
    actual = collect_by_key(queries.token_file_round_trip(spark, folder))
    offset = 0
    tokenizer = Tokenizer.from_file(
        str(get_tokenizer_path(queries.TRAINING_VOCABULARY))
    )
    for doc_id, text in texts.items():
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        checksum = zlib.crc32(array("I", ids))
        assert tuple(actual[doc_id].values()) == (doc_id, offset, len(ids), checksum)
        offset += len(ids)


def test_extracted_page_text_matches_article_content(spark, folder):
    actual = collect_by_key(queries.extract_page_texts(spark, folder), "page_id")
    for page in queries.read_table(spark, folder, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        words = html.unescape(re.sub("<[^>]*>", " ", article)).split()
        assert actual[page.page_id]["text"] == " ".join(words)


def test_mixture_matches_target_language_weights(spark, folder):
    rows = queries.compute_mixture_rates(spark, folder).collect()
    totals = sum(row.rate * row.n_tokens * np.array(row.posterior) for row in rows)
    weights = list(queries.LANGUAGE_MIXTURE.weights.values())
    assert totals / totals.sum() == pytest.approx(weights, abs=0.002)


@pytest.mark.parametrize(
    "rows", [[], [(None, None), (None, "a"), *list(enumerate(EDGE_CASE_TEXTS)) * 2]]
)
def test_all_transforms_handle_empty_and_edge_case_inputs(spark, rows):
    input_df = create_documents_df(spark, rows).withColumns(
        dict.fromkeys(CLASHING_NAMES, lit("extra"))
    )

    def run_transform(transform):
        return transform(input_df).toArrow()

    with ThreadPoolExecutor(4) as pool:
        same_column_tables = pool.map(run_transform, COLUMN_PRESERVING_TRANSFORMS)
        extended_tables = pool.map(run_transform, COLUMN_ADDING_TRANSFORMS)
        simhash_table = run_transform(
            lambda df: simhash.find_near_duplicate_documents(
                simhash.compute_fingerprints(df)
            )
        )
    assert simhash_table.num_rows == len({doc_id for doc_id, _ in rows})
    for table in same_column_tables:
        assert table.column_names == input_df.columns
        assert all(set(table[name].to_pylist()) <= {"extra"} for name in CLASHING_NAMES)
    for extended_table in extended_tables:
        assert extended_table.num_rows == len(rows)
        assert set(extended_table.column_names) >= set(input_df.columns)
        assert len(set(extended_table.column_names)) == extended_table.num_columns
