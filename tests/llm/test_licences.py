"""Tests for licence detection and SPDX expression parsing. All notices are synthetic."""

from __future__ import annotations

import pytest

from spotledger.llm.licence_expressions import to_postfix
from spotledger.llm.licences import LicenceScanner, scan_licences
from tests.builders import get_physical_plan, collect_sorted_tuples
from tests.llm.corpus import create_documents_df


@pytest.mark.parametrize(
    ("expression", "postfix"),
    [
        ("a or b and c with d", "a b c d with and or"),
        ("(a or b) and c", "a b or c and"),
        ("a and b and c or d", "a b and c and d or"),
        ("((gpl-2.0+))) */ or b", "gpl-2.0+"),
        ("a. or not", "a"),
        ("a\nor b", "a"),
        ("(" * 50_000 + "a" + ")" * 50_000, "a"),
    ],
    ids=range(7),
)
def test_to_postfix_handles_precedence_parentheses_and_terminators(expression, postfix):
    assert to_postfix(expression) == postfix.split()


@pytest.mark.parametrize(
    "expression", ["", "a or", "or a", "(a or b", "()", "a with (b or c)"]
)
def test_to_postfix_returns_none_for_malformed_expressions(expression):
    assert to_postfix(expression) is None


@pytest.mark.parametrize(
    ("text", "labels", "score"),
    [
        ("Das geht mit Lizenz, or by submitting a license.", "", 0),
        ("Released under the MIT\nLicense.", "mit", 0.1),
        ("Licensed under CC BY-NC 4.0.", "cc-by,cc-by-nc", 0.9),
        ("the GNU Lesser General Public License", "gpl,lgpl", 0.5),
        ("İé // SPDX-License-Identifier: MIT OR GPL-3.0-only", "gpl,mit", 0.1),
        (
            "SPDX-License-Identifier: MIT AND (AGPL-3.0 OR CC-BY-NC-4.0)",
            "agpl,cc-by,cc-by-nc,mit",
            0.8,
        ),
        ("SPDX-License-Identifier: GPL-2.0 WITH Classpath-exception-2.0", "gpl", 0.525),
        (
            "SPDX-License-Identifier: ISC\nSPDX-License-Identifier: (MIT",
            "isc,unknown",
            0.6,
        ),
    ],
)
def test_labels_and_scores(text, labels, score):
    assert LicenceScanner().scan(text)[-2:] == (labels, pytest.approx(score))


def test_filter_does_not_duplicate_udf_evaluation(spark):
    filtered_df = scan_licences(create_documents_df(spark, [(1, "text")])).filter(
        "score < 0.5"
    )
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1


def test_base_phrases_match_only_whole_words(spark):
    texts = [
        None,
        "cc by cc_BY",
        "é ALL rights—reserved; all\0rights, Reserved!",
        "acc by cc byé",
    ]
    assert collect_sorted_tuples(
        scan_licences(create_documents_df(spark, enumerate(texts))).drop(
            "text", "labels"
        )
    ) == [
        (0, 0, 0, None, None, "", 0),
        (1, 4, 2, 0, 2, "cc-by", 0.2),
        (2, 6, 1, 3, 3, "reserved", 1),
        (3, 4, 0, None, None, "", 0),
    ]
