"""Tests for license mention detection and template matching. The license notices are synthetic."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from catchment.errors import SettingError
from catchment.llm import jobs
from catchment.llm.licenses import Automaton, _scan_licenses, scan_licenses
from tests.llm.corpus import EDGE_CASE_ROWS, documents, make_texts
from tests.support import assert_same_rows, rows_of

LICENSE_PHRASES = {
    ("mit", "license"): "mit",
    ("apache", "license"): "apache",
    ("general", "public", "license"): "gpl",
}

BSD_LICENSE_TEXT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
    that the following conditions are met: * Redistributions of source code must retain the above copyright notice,
    this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above
    copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY {} "AS IS" AND"""


def expected_license_mentions(doc_id, text, *_):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    mentions = {
        start: label
        for phrase, label in LICENSE_PHRASES.items()
        for start in range(len(words))
        if tuple(words[start : start + len(phrase)]) == phrase
    }
    position_bounds = min(mentions, default=None), max(mentions, default=None)
    return (
        doc_id,
        len(words),
        len(mentions),
        *position_bounds,
        sorted(set(mentions.values())),
    )


def test_samples_match_brute_force(spark, samples):
    actual = rows_of(jobs.license_scan(spark, samples.path))
    expected = [
        expected_license_mentions(doc.doc_id, doc.text)
        for doc in samples.rows("documents")
    ]
    assert_same_rows(
        [row[:6] for row in actual], [(*row[:5], ",".join(row[5])) for row in expected]
    )
    assert all(
        set(base_labels.split(",")) <= {"", *labels.split(",")}
        for *_, base_labels, labels, _ in actual
    )
    assert {(row[6], row[7]) for row in actual} >= {
        ("", 0),
        ("mit", 1),
        ("apache", 1),
        ("gpl", 1),
        ("cc-by-nc", 1),
    }


@pytest.mark.parametrize(
    "rows",
    [
        [
            *EDGE_CASE_ROWS,
            (20, "x_MIT-License; General\nPUBLIC license mit"),
            (21, "license émit license"),
        ],
        [],
    ],
    ids=len,
)
def test_edge_cases_match_brute_force(spark, rows):
    actual = rows_of(scan_licenses(documents(spark, rows).coalesce(1)))
    assert_same_rows(
        [row[:6] for row in actual], [expected_license_mentions(*row) for row in rows]
    )


def test_templates_allow_variation_only_in_optional_and_replaceable_text(spark):
    cases = [
        ("// Distributed under the terms of the\n// MIT licence", ["mit"], 1.0),
        ("Nobody here has read the MIT license.", ["mit"], 0.5),
        ("licensed under the GNU Lesser General Public License", ["gpl", "lgpl"], 1.0),
        ("Photo: CC BY-NC-SA 4.0", ["cc-by-nc-sa"], 1.0),
        (
            BSD_LICENSE_TEXT.format("Example Widgets Ltd and contributors"),
            ["bsd-2-clause"],
            1.0,
        ),
        (BSD_LICENSE_TEXT.format(""), [], 0.0),
        (BSD_LICENSE_TEXT.format("many " * 9), [], 0.0),
        (
            BSD_LICENSE_TEXT.format("us").replace("are permitted", "are not permitted"),
            [],
            0.0,
        ),
    ]
    scanned_df = scan_licenses(
        documents(spark, [(n, case[0]) for n, case in enumerate(cases)])
    )
    assert_same_rows(
        scanned_df.select("doc_id", "labels", "score"),
        [(n, *case[1:]) for n, case in enumerate(cases)],
    )


@given(st.lists(st.text("abcx", max_size=9), min_size=1, max_size=5))
@settings(deadline=None, database=None, max_examples=300)
def test_automaton_matches_equivalent_regex(texts):
    nested_markup = '<<beginOptional>>b <<beginOptional>>c<<endOptional>><<endOptional>> <<var;name="n";match="a|c c|">>'
    automaton = Automaton(
        f'<<beginOptional>>c<<endOptional>> a {nested_markup} <<var;match=".{{0,2}}">> b'
    )
    match_counts = _scan_licenses(
        make_texts(*map(" ".join, texts)), [("label", automaton)], []
    ).field("n_base")
    assert match_counts.to_pylist() == [
        len(re.findall("(?=c?a(?:bc?)?(?:a|cc|).{0,2}b)", text)) for text in texts
    ]


@pytest.mark.parametrize(
    "markup",
    [
        "",
        "a <<endOptional>>",
        "<<beginOptional>> a",
        "a <<b>>",
        '<<var;match=".{1,2}">>',
    ],
)
def test_invalid_markup_is_rejected(markup):
    with pytest.raises(SettingError):
        Automaton(markup)
