"""Detect licence notices and SPDX tags with a single Aho-Corasick automaton, without a shuffle."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence
from itertools import islice
from typing import NamedTuple

import ahocorasick
from pyspark.sql import DataFrame

from spotledger.llm.batches import with_computed_columns
from spotledger.llm.frames import sanitize_text
from spotledger.llm.licence_expressions import evaluate, to_postfix


class Licence(NamedTuple):
    """A licence family, its restriction score from 0 to 1, and the phrases that identify it.

    SPDX identifiers are assigned to a family by longest prefix match on its label.
    """

    label: str
    restriction: float
    phrases: tuple[str, ...] = ()


UNKNOWN = Licence("unknown", 0.6)
LICENCES = (
    Licence("cc0", 0.05, ("cc0", "creative commons zero")),
    Licence(
        "public-domain",
        0.05,
        ("dedicated to the public domain", "into the public domain"),
    ),
    Licence("unlicense", 0.05, ("free and unencumbered software",)),
    Licence(
        "mit",
        0.1,
        ("mit license", "mit licence", "permission is hereby granted free of"),
    ),
    Licence("isc", 0.1, ("isc license",)),
    Licence("zlib", 0.1, ("zlib license",)),
    Licence(
        "bsd", 0.1, ("bsd license", "redistribution and use in source and binary forms")
    ),
    Licence(
        "apache", 0.15, ("apache license", "apache licence", "apache software license")
    ),
    Licence("cc-by", 0.2, ("cc by", "creative commons attribution")),
    Licence("mpl", 0.4, ("mozilla public license",)),
    Licence("epl", 0.4, ("eclipse public license",)),
    Licence("cc-by-sa", 0.5, ("cc by sa", "creative commons attribution sharealike")),
    Licence("gfdl", 0.5, ("free documentation license",)),
    Licence(
        "lgpl", 0.5, ("lesser general public license", "library general public license")
    ),
    Licence(
        "gpl", 0.7, ("general public license", "general public licence", "gnu gpl")
    ),
    Licence("agpl", 0.8, ("affero general public license",)),
    Licence(
        "cc-by-nd", 0.85, ("cc by nd", "creative commons attribution noderivatives")
    ),
    Licence(
        "cc-by-nc", 0.9, ("cc by nc", "creative commons attribution noncommercial")
    ),
    Licence("reserved", 1.0, ("all rights reserved",)),
)
# Phrases whose match counts and positions are reported separately.
BASE_PHRASES = ("cc by", "general public license", "all rights reserved")
TAG_PHRASE = "spdx license identifier"

_FIELDS = (
    "n_words long, n_base long, first_word long, last_word long, "
    "base_labels string, labels string, score double"
)
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)
_WORD_AND_COLON = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+(?:[ \t]*+:)?")


class _Notice(NamedTuple):
    first_word: int
    end_word: int
    phrase: str
    licence: Licence | None


def scan_licences(
    documents: DataFrame, licences: Sequence[Licence] = LICENCES
) -> DataFrame:
    """Scan each full ``text`` for licence notices and SPDX tags, and add the results as columns.

    Words are runs of ASCII letters, digits and non-ASCII characters; matching ignores ASCII case.
    ``n_words`` is the word count. ``n_base`` counts ``BASE_PHRASES`` matches, ``first_word`` and
    ``last_word`` are the word offsets of the first and last of those matches (null if none), and
    ``base_labels`` lists their licence families. ``labels`` lists all detected families, sorted and
    comma-separated. ``score`` is the highest restriction score of any notice or tag, or 0 if there
    is none, as with null or empty text. A tag that cannot be parsed or matches no known family is
    labelled ``unknown``. Rows are scanned independently.
    """
    scanner = LicenceScanner(licences)
    return with_computed_columns(
        documents,
        sanitize_text(),
        _FIELDS,
        lambda texts: zip(*map(scanner.scan, texts.to_pylist())),
    )


class LicenceScanner:
    """Scans individual texts for the given licences' phrases and for SPDX tags."""

    def __init__(self, licences: Sequence[Licence] = LICENCES) -> None:
        self._longest_first = sorted(licences, key=lambda licence: -len(licence.label))
        self._automaton = ahocorasick.Automaton()
        licence_by_phrase = {
            phrase: licence for licence in licences for phrase in licence.phrases
        }
        for phrase, licence in {**licence_by_phrase, TAG_PHRASE: None}.items():
            self._automaton.add_word(f" {phrase} ", (phrase, licence))
        self._automaton.make_automaton()

    def scan(self, text: str) -> tuple:
        """Return the ``scan_licences`` output column values for a single text."""
        words = _split_normalized_words(text)
        notices = list(self._notices(words))
        base_notices = [notice for notice in notices if notice.phrase in BASE_PHRASES]
        base_labels = {notice.licence.label for notice in base_notices}
        labels = set(base_labels)
        scores = []
        expression_offsets = set()
        tag_ends = [notice.end_word for notice in notices if not notice.licence]
        for end_word, postfix in zip(tag_ends, _parse_spdx_expressions(text, tag_ends)):
            score, spdx_ids = evaluate(
                postfix, lambda spdx_id: self._family(spdx_id).restriction
            )
            scores.append(score)
            labels.update(self._family(spdx_id).label for spdx_id in spdx_ids)
            expression_offsets.update(
                range(
                    end_word, end_word + len(_split_normalized_words(" ".join(postfix)))
                )
            )
        for notice in _drop_nested_notices(notices):
            if notice.licence and notice.first_word not in expression_offsets:
                scores.append(notice.licence.restriction)
                labels.add(notice.licence.label)
        base_offsets = [notice.first_word for notice in base_notices]
        return (
            len(words),
            len(base_notices),
            min(base_offsets, default=None),
            max(base_offsets, default=None),
            ",".join(sorted(base_labels)),
            ",".join(sorted(labels)),
            max(scores, default=0.0),
        )

    def _notices(self, words: list[bytes]) -> Iterator[_Notice]:
        padded_text = b" ".join([b"", *words, b""]).decode()
        prev_end, end_word = 0, 0
        for end, (phrase, licence) in self._automaton.iter(padded_text):
            end_word += padded_text.count(" ", prev_end, end)
            prev_end = end
            yield _Notice(end_word - len(phrase.split()), end_word, phrase, licence)

    def _family(self, spdx_id: str) -> Licence:
        for licence in self._longest_first:
            if f"{spdx_id}-".startswith(f"{licence.label}-"):
                return licence
        return UNKNOWN


def _split_normalized_words(text: str) -> list[bytes]:
    return text.encode().translate(_NORMALIZATION_TABLE).split()


def _drop_nested_notices(notices: list[_Notice]) -> Iterator[_Notice]:
    """Drop matches contained in a longer match, which identifies the licence more precisely."""
    max_end = 0
    for notice in sorted(notices, key=lambda n: (n.first_word, -n.end_word)):
        if notice.end_word > max_end:
            max_end = notice.end_word
            yield notice


def _parse_spdx_expressions(text: str, tag_ends: list[int]) -> Iterator[list[str]]:
    """Parse each SPDX tag's expression from the raw text, which retains parentheses and hyphens."""
    lowercase_text = text.encode().lower().decode()
    word_matches = _WORD_AND_COLON.finditer(lowercase_text)
    words_consumed = 0
    for end_word in tag_ends:
        last_word = next(islice(word_matches, end_word - words_consumed - 1, None))
        words_consumed = end_word
        yield to_postfix(lowercase_text, last_word.end()) or [UNKNOWN.label]
