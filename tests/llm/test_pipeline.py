"""Tests for each stage of the corpus pipeline on synthetic documents."""

from __future__ import annotations

import random

import corpus_pipeline
from spotledger.llm.queries import read_table
from spotledger.storage.scratch import staged
from tests.llm.corpus import collect_by_key, replace_random_words, generate_random_words
from tests.llm.test_bpe import build_tiktoken_encoding

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LETTERS = {"en": "abcdef", "de": "ghijkl"}
STOP_WORD = {"en": "the", "de": "und"}


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    rng, data_dir = random.Random(1), str(tmp_path)

    def generate_prose(lang: str, count: int = 200) -> list[str]:
        words = generate_random_words(rng, count, LETTERS[lang])
        return [STOP_WORD[lang] if i % 4 == 1 else word for i, word in enumerate(words)]

    clean = [(lang, generate_prose(lang)) for lang in ["en", "de"] * 100]
    original = clean[0][1]
    unique_words = generate_prose("en")
    low_quality = [
        [],
        ["few", "words"],
        [f"{word}###" for word in generate_prose("en")],
    ]
    injected = [
        *low_quality,
        original,
        replace_random_words(rng, original, 2),
        unique_words + original[50:110],
    ]
    texts = [
        (lang, " ".join(words))
        for lang, words in [*clean, *(("en", doc) for doc in injected)]
    ]
    rows = [
        (doc_id, text or None, lang, None, len(text))
        for doc_id, (lang, text) in enumerate(texts)
    ]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    labels_df = spark.range(60).selectExpr("id AS doc_id", "1 AS quality")
    labels_df.write.parquet(f"{data_dir}/labels.parquet")

    docs_df = read_table(spark, data_dir, "documents")
    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == read_table(spark, data_dir, "documents").dtypes
        docs_df = staged(stage(spark, docs_df, data_dir))
        results.append(collect_by_key(docs_df))
    filtered, deduplicated, trimmed, resampled, tokenized = results

    assert filtered.keys() == {*range(200), 203, 204, 205}
    assert deduplicated.keys() == {*range(200), 205}
    assert trimmed.pop(205) == deduplicated.pop(205) | {
        "text": " ".join(unique_words) + " ",
        "n_chars": len(" ".join(unique_words)) + 1,
    }
    assert trimmed == deduplicated
    languages = [row["lang"] for row in resampled.values()]
    assert languages.count("en") == 101 and 20 < languages.count("de") < 50
    encoding = build_tiktoken_encoding()
    assert {doc_id: row["ids"] for doc_id, row in tokenized.items()} == {
        doc_id: encoding.encode_ordinary(row["text"])
        for doc_id, row in resampled.items()
    }


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    labels_df = spark.createDataFrame([], "doc_id long, quality int")
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
