"""Tests for license detection. The notices are synthetic test data and do not grant any license."""

import re

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from linebook.llm import queries
from linebook.llm.license_templates import TEMPLATES, Template
from linebook.llm.licenses import TokenAutomaton, scan_licenses
from tests.llm.corpus import (
    DOCS_SCHEMA,
    assert_preserves_columns,
    documents,
    lower_ascii,
    edge_case_rows,
    with_clashing_columns,
)
from tests.support.frames import (
    assert_rows_equal,
    read_dataset_rows,
    write_parquet_file,
    get_physical_plan,
)

BSD = """Redistribution and use in source and binary forms, with or without modification,
 * are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
 * following disclaimer. * Redistributions in binary form must reproduce the above copyright notice, this list of
 * conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
"""
NO_ENDORSEMENT = """3. Neither the name of Example Widgets Ltd. nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""
DISCLAIMER = (
    ' THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"'
)
GNU = "and/or modify it under the terms of the GNU {} License as published by the Free Software Foundation; {}."
TITLE = "GNU LESSER GENERAL PUBLIC LICENSE Version {} Copyright (C) 1991, 1999 Free Software Foundation, Inc."

AUTOMATON = TokenAutomaton(TEMPLATES)

# Templates with shared prefixes, each mapped to an equivalent regex over single-letter tokens.
EQUIVALENT_REGEXES = {
    "a [b [c]] a": "a(bc?)?a",
    "a <gap:2> b": "a.{1,2}b",
    "[a] (b | c a) [<gap:1> c]": "a?(b|ca)(.c)?",
    "a b | c c c": "ab|ccc",
    "a [b] c": "ab?c",
}
SMALL_AUTOMATON = TokenAutomaton(
    [Template(markup, markup) for markup in EQUIVALENT_REGEXES]
)


@given(st.lists(st.text("abc", max_size=12), min_size=1, max_size=3))
def test_automaton_matches_equivalent_regexes(texts):
    for text, result in zip(
        texts, SMALL_AUTOMATON.scan(pa.array(map(" ".join, texts))).to_pylist()
    ):
        longest_matches = {
            (start, template_index): end
            for start in range(len(text))
            for template_index, pattern in enumerate(EQUIVALENT_REGEXES.values())
            for end in range(len(text) + 1)
            if re.fullmatch(pattern, text[start:end])
        }
        assert [
            ((match["start"], match["template"]), match["end"])
            for match in result["matches"]
        ] == [*longest_matches.items()]


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        (BSD + DISCLAIMER, {"bsd-2-clause"}),
        (BSD + NO_ENDORSEMENT + DISCLAIMER, {"bsd-3-clause"}),
        (BSD.replace("are permitted", "are not permitted") + NO_ENDORSEMENT, set()),
        (BSD + NO_ENDORSEMENT.replace("Example", "very " * 12), set()),
        ("Licensed under the Apache License, Version 2.0.", {"apache", "apache-2.0"}),
        ("Licensed under the Apache License, Version 1.1.", {"apache"}),
        ("released under GNU General Public License v3", {"gpl", "gpl-3.0"}),
        (
            "Licensed under the GNU Lesser General Public License, version 2.1",
            {"gpl", "lgpl-2.1"},
        ),
        ("Licensed under CC BY-NC 4.0.", {"cc-by-nc-4.0"}),
        (
            BSD
            + "The name of the author may not"
            + NO_ENDORSEMENT.partition(" may")[2],
            {"bsd-3-clause"},
        ),
        (
            BSD + "The name of the author may" + NO_ENDORSEMENT.partition(" may")[2],
            set(),
        ),
        (
            GNU.format("General Public", "either version 3, or any later version"),
            {"gpl", "gpl-3.0"},
        ),
        (
            GNU.format(
                "Lesser General Public", "either version 2.1, or any later version"
            ),
            {"gpl", "lgpl-2.1"},
        ),
        (
            GNU.format("Library General Public", "version 2 of the License"),
            {"gpl", "lgpl-2.0"},
        ),
        (TITLE.format("2.1, February 1999"), {"gpl", "lgpl-2.1"}),
        (TITLE.format("3, 29 June 2007"), {"gpl", "lgpl-3.0"}),
        (GNU.format("Free Documentation", "version 1.3"), {"gfdl-1.3"}),
        (
            "// SPDX-License-Identifier: GPL-2.0-only\n# SPDX-License-Identifier: Zlib",
            {"gpl-2.0", "zlib"},
        ),
        ("Please submit license fees. Émit license", set()),
    ],
)
def test_requires_exact_match_only_for_mandatory_wording(text, labels):
    (result,) = AUTOMATON.scan(pa.array([text])).to_pylist()
    assert {match["label"] for match in result["matches"]} == labels


@pytest.mark.parametrize(
    "markup", ["a [b", "a )", "a <gap> b", "[a] <gap:2>", "(a | )", ""]
)
def test_rejects_invalid_templates(markup):
    with pytest.raises(ValueError, match="template"):
        TokenAutomaton([Template("faulty", markup)])


def test_handles_edge_case_rows_and_empty_input_in_one_pass_without_shuffle(spark):
    result = scan_licenses(with_clashing_columns(documents(spark, edge_case_rows())))
    assert_preserves_columns(result, "n_words", "matches", "score")
    assert_rows_equal(result.select("licenses", "score").distinct(), [([], 0.0)])
    plan = get_physical_plan(result)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython (") == 1
    assert_rows_equal(scan_licenses(documents(spark, [])), [])


def test_query_counts_all_license_mentions(spark, samples, tmp_path):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_dataset_rows(str(samples / "sf0.01"), "documents")
    ]
    rows += [
        (-1, None),
        (-2, "ends with MIT"),
        (-3, "License: MIT_license, mit license!"),
    ]
    rows += [(-4, "a " * 200_000 + "MIT License")]
    write_parquet_file(tmp_path / "documents.parquet", rows, DOCS_SCHEMA)
    phrases = {
        "mit": ["mit", "license"],
        "apache": ["apache", "license"],
        "gpl": ["general", "public", "license"],
    }
    findings_by_doc = {
        row.doc_id: row
        for row in queries.license_findings(spark, str(tmp_path)).collect()
    }
    for doc_id, text in rows:
        words, row = (
            re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)),
            findings_by_doc[doc_id],
        )
        ends = [end for end, word in enumerate(words, 1) if word == "license"]
        candidate_spans = [
            (end - len(phrase), end, label)
            for end in ends
            for label, phrase in phrases.items()
        ]
        hits = {
            start: label
            for start, end, label in candidate_spans
            if words[start:end] == phrases[label]
        }
        labels = sorted(set(hits.values()))
        assert row[1:6] == (
            len(words),
            len(hits),
            min(hits, default=None),
            max(hits, default=None),
            ",".join(labels),
        )
        assert set(labels) <= set(row.labels.split(",")) and (row.score > 0) == bool(
            row.labels
        )
