"""Tests for license scanning, using synthetic or deliberately altered notices."""

from __future__ import annotations

import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from barloom.llm import queries
from barloom.llm.license_scan import patience_align, scan_licenses
from barloom.llm.license_templates import TEMPLATES, Template
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    index_by_key,
    documents,
    replace_random_words,
    generate_words,
)


def longest_common_subsequence(left: list, right: list) -> int:
    row = [0] * (len(right) + 1)
    for item in left:
        prev_row = row[:]
        for i, candidate in enumerate(right):
            row[i + 1] = (
                prev_row[i] + 1 if item == candidate else max(row[i], prev_row[i + 1])
            )
    return row[-1]


@given(
    st.lists(st.integers(0, 30), unique=True), st.lists(st.integers(0, 30), unique=True)
)
def test_alignment_of_unique_words_is_longest_common_subsequence(left, right):
    assert len(patience_align(left, right)) == longest_common_subsequence(left, right)


@given(st.lists(st.integers(0, 4)), st.lists(st.integers(0, 4)))
def test_alignment_pairs_equal_words_in_order(left, right):
    pairs = patience_align(left, right)
    assert all(left[a] == right[b] for a, b in pairs)
    assert all(a < c and b < d for (a, b), (c, d) in zip(pairs, pairs[1:]))
    assert len(patience_align(left, left)) == len(left)


def test_repeated_words_align_between_anchors():
    aligned = patience_align("x the a y the b z".split(), "w the a the b".split())
    assert aligned == [(1, 1), (2, 2), (4, 3), (5, 4)]


def test_every_template_is_uniquely_identified_inside_a_comment(spark):
    filler = " ".join(generate_words(0, 3000))
    texts = [
        filler + "\n * " + template.text.upper().replace("\n", "\n *") + "\n" + filler
        for template in TEMPLATES
    ]
    results = index_by_key(scan_licenses(documents(spark, texts)))
    for doc, template in enumerate(TEMPLATES):
        assert (
            results[doc]["license"],
            results[doc]["coverage"],
            len(results[doc]["matches"]),
        ) == (template.license, 1, 1)


def test_handles_edits_repeats_near_misses_and_edge_cases(spark):
    grant = next(
        template.text for template in TEMPLATES if "sublicense" in template.text
    )
    texts = [
        grant.replace("any person", "every single visitor").replace("publish, ", ""),
        "é\U0001f600 All rights reserved. " * 3 + "Licensed under the MIT license",
        "Released under the BSD License. Wir gehen mit dem Hund. The Apache helicopter had reserved all seats.",
        *EDGE_CASE_TEXTS,
    ]
    results = index_by_key(scan_licenses(documents(spark, texts)))
    assert results[0]["license"] == "MIT" and 0.9 < results[0]["coverage"] < 1
    spans = [texts[1][match["start"] : match["end"]] for match in results[1]["matches"]]
    assert spans == ["All rights reserved"] * 3 + ["under the MIT license"]
    assert all(
        results[doc]["license"] is None and results[doc]["matches"] == []
        for doc in range(2, len(texts))
    )


def test_long_grant_still_matches_after_editing_any_word(spark):
    grants = {
        template.license: template.text
        for template in TEMPLATES
        if len(template.text.split()) > 30
    }
    spellings = ("sub license", "sub-license", "sublicence")
    cases = [
        (grants["MIT"].replace("sublicense", spelling), ["MIT"])
        for spelling in spellings
    ]
    for name in ("MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause"):
        words = grants[name].split()
        cases += [
            (" ".join([*words[:i], "altered", *words[i + 1 :]]), [name])
            for i in range(len(words))
        ]
        longest_indices = sorted(range(len(words)), key=lambda i: -len(words[i]))[
            : len(words) // 5
        ]
        cases.append(
            (
                " ".join(
                    "altered" if i in longest_indices else word
                    for i, word in enumerate(words)
                ),
                [name],
            )
        )
        cases += [
            (grants[name] * 3, [name] * 3),
            (" ".join(sorted(words)), []),
            (" ".join(words[:20]), []),
        ]
    results = index_by_key(scan_licenses(documents(spark, [text for text, _ in cases])))
    for doc, (text, expected) in enumerate(cases):
        assert [match["license"] for match in results[doc]["matches"]] == expected, text
    assert all(0.98 < results[doc]["coverage"] < 1 for doc in range(len(spellings)))


def test_recognises_spelling_variants_and_spdx_tags(spark):
    cc_prefix = "This work is licensed under a Creative Commons"
    notices = {
        f"{cc_prefix} Attribution-NoDerivs 3.0 Unported License": (
            "CC-BY-ND-3.0",
            "restricted",
        ),
        f"{cc_prefix} Attribution-Non-Commercial 4.0 License": (
            "CC-BY-NC-4.0",
            "noncommercial",
        ),
        f"{cc_prefix} Attribution-Share Alike 2.5 License": (
            "CC-BY-SA-2.5",
            "copyleft",
        ),
        f"{cc_prefix} Attribution-Noncommercial-No Derivative Works 3.0": (
            "CC-BY-NC-ND-3.0",
            "noncommercial",
        ),
        "Licensed under the GNU General Public License v3.0": ("GPL-3.0", "copyleft"),
        "Licensed under the GNU Lesser General Public License V2.1.": (
            "LGPL-2.1",
            "copyleft",
        ),
        "Licensed under the Apache License v2": ("Apache-2.0", "permissive"),
        "// SPDX-License-Identifier: BSD-3-Clause": ("BSD-3-Clause", "permissive"),
        "# SPDX-License-Identifier: AGPL-3.0-or-later": ("AGPL-3.0", "copyleft"),
        "Licensed under the Apache License, Version 20": (None, None),
        "SPDX-License-Identifier: LicenseRef-Own": (None, None),
    }
    results = index_by_key(scan_licenses(documents(spark, notices)))
    assert {
        text: (results[doc]["license"], results[doc]["category"])
        for doc, text in enumerate(notices)
    } == notices


def test_template_must_contain_its_keywords(spark):
    with pytest.raises(ValueError, match="key words"):
        scan_licenses(
            documents(spark, []),
            [Template("Own", "restricted", "absent", "for our use alone")],
        )


def test_detects_sample_notices_without_false_positives(spark, medium_dir, sample_docs):
    phrases = {
        "GNU General": "GPL-3.0",
        "rights reserved": "All-Rights-Reserved",
        "CC BY-NC": "CC-BY-NC-4.0",
        "MIT License": "MIT",
        "Apache License": "Apache-2.0",
    }
    results = index_by_key(queries.license_findings(spark, medium_dir))
    assert {row["license"] for row in results.values()} == {None, *phrases.values()}
    for doc, row in index_by_key(sample_docs).items():
        expected = {name for phrase, name in phrases.items() if phrase in row["text"]}
        assert {match["license"] for match in results[doc]["matches"]} == expected


def test_notices_are_not_misclassified_as_more_permissive(spark):
    cc_prefix = "Licensed under a Creative Commons Attribution"
    spdx_tag = "SPDX-License-Identifier:"
    notices = {
        f"{cc_prefix}-NC 4.0 license": ("noncommercial", ["CC-BY-NC-4.0"]),
        f"{cc_prefix}-KeineBearbeitung 4.0 license": ("uncertain", ["NOASSERTION"]),
        "License: CC BY-NC 4.0": ("noncommercial", ["CC-BY-NC-4.0"]),
        "Licensed under the GNU GPL v3": ("copyleft", ["GPL-3.0"]),
        "Released under the LGPLv2.1": ("copyleft", ["LGPL-2.1"]),
        f"{spdx_tag} Apache-2.0 AND GPL-3.0-only": (
            "copyleft",
            ["Apache-2.0", "GPL-3.0"],
        ),
        f"{spdx_tag} (MIT OR ISC) and LicenseRef-Own": (
            "uncertain",
            ["MIT", "ISC", "NOASSERTION"],
        ),
        f"{spdx_tag} Apache-2.0 WITH LLVM-exception": ("permissive", ["Apache-2.0"]),
        "GNU LESSER GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007\n\n Copyright (C)": (
            "copyleft",
            ["LGPL-3.0"],
        ),
        "Creative Commons Legal Code\n\nCC0 1.0 Universal": (
            "public-domain",
            ["CC0-1.0"],
        ),
        "All rights reserved. Released under the MIT License": (
            "permissive",
            ["All-Rights-Reserved", "MIT"],
        ),
        "Released under the MIT License; images CC BY-ND 3.0": (
            "restricted",
            ["MIT", "CC-BY-ND-3.0"],
        ),
    }
    results = index_by_key(scan_licenses(documents(spark, notices)))
    for doc, (text, expected) in enumerate(notices.items()):
        assert (
            results[doc]["category"],
            [match["license"] for match in results[doc]["matches"]],
        ) == expected, text


def test_full_text_coverage_matches_brute_force_alignment(spark):
    def tokenize(text: str) -> list[str]:
        return re.findall(r"[a-z0-9]+", text)

    license_words = {f"Own-{seed}": generate_words(seed, 1500) for seed in range(3)}
    templates = [
        Template.of_full_text(name, "restricted", " ".join(words))
        for name, words in license_words.items()
    ]
    variants = ((0, 1500), (30, 1500), (0, 700))
    texts = [
        " ".join(replace_random_words(words, "x", edits)[:length])
        for words in license_words.values()
        for edits, length in variants
    ]
    results = index_by_key(scan_licenses(documents(spark, texts), templates))
    for doc, text in enumerate(texts):
        coverages = {
            template.license: len(
                patience_align(tokenize(text), tokenize(template.text))
            )
            / 1500
            for template in templates
        }
        expected = {
            name: coverage for name, coverage in coverages.items() if coverage >= 0.75
        }
        assert {
            match["license"]: match["coverage"] for match in results[doc]["matches"]
        } == expected
    assert sum(bool(row["matches"]) for row in results.values()) == 6
