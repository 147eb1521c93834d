"""Test secret scanning against a Python regex reference. All credentials here are fake."""

from __future__ import annotations

import hashlib
import math
import random
import re
import string

import pytest
from pyspark.sql import functions as F

from barloom.llm import queries
from barloom.llm.randomness import ALPHABET, fit_randomness_model
from barloom.llm.secret_scan import SECRET_KINDS, redact_secrets, scan_secrets
from tests.llm.made_up import EDGE_CASE_TEXTS, index_by_key, documents

HEX = "0a1b" * 8
ACCESS = "AKIA" + "TESTONLY1234"
RANDOM = "q7Zk2Xv9Lw4Jx8Qp3Vz6Kd1Y"
SECRET_EDGE_CASES = [
    f'\U0001f600é token = "{HEX}" and {ACCESS}, but not {ACCESS[:-1]} or {HEX[:-1]}',
    f"PassWd: short API_KEY='long.enough=' secret:{ACCESS}Z apikey  =  {RANDOM}",
    "token=secret= abcdefghij token=a.token:12345678 ſecret=12345678 toKen=12345678 secret\t=12345678",
    f"{HEX}\n" * 700 + RANDOM,
]


def find_regex_spans(text: str | None) -> list[tuple]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: (span[1], SECRET_KINDS.index(span[0])))


@pytest.fixture(scope="module")
def scanner(sample_docs):
    return queries.build_secret_scanner(sample_docs)


def test_sample_findings_include_regex_spans_and_clean_documents_have_none(
    spark, medium_dir, sample_docs
):
    findings = queries.secret_findings(spark, medium_dir)
    assert not re.search(
        "Python|Arrow|Pandas|Exchange",
        findings._jdf.queryExecution().executedPlan().toString(),
    )
    findings = index_by_key(findings)
    for doc_id, row in index_by_key(sample_docs).items():
        spans = find_regex_spans(row["text"])
        serialized_spans = ["{}:{}:{}".format(*span) for span in spans]
        assert (
            findings[doc_id]["base_sha256"]
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(findings[doc_id]["spans"].split(","))
        assert all(
            findings[doc_id][f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in SECRET_KINDS[:3]
        )
        assert bool(findings[doc_id]["spans"]) == ("token = " in row["text"].lower())


def test_finds_expected_spans_in_edge_case_texts(spark, scanner):
    texts = SECRET_EDGE_CASES + EDGE_CASE_TEXTS
    findings = index_by_key(scan_secrets(documents(spark, texts), scanner))
    for doc_id, text in enumerate(texts):
        spans = [
            (span["kind"], span["start"], span["end"])
            for span in findings[doc_id]["spans"]
        ]
        assert [span for span in spans if span[0] != "random"] == find_regex_spans(text)
        random_tokens = [
            text[start:end] for kind, start, end in spans if kind == "random"
        ]
        assert random_tokens == {0: [HEX[:-1]], 3: [RANDOM]}.get(doc_id, [])


def test_model_separates_unseen_keys_from_unseen_identifiers(spark, scanner):
    rng = random.Random(0)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + "234567",
        "0123456789ABCDEF",
    ]
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(24, 40)))
        for alphabet in alphabets
        for _ in range(100)
    ]
    names = sorted(
        {
            name
            for module in (F, pytest, spark, spark.sparkContext, spark.range(1))
            for name in dir(module)
        }
    )
    names = [name for name in names if len(name) >= scanner.min_length]
    findings = index_by_key(scan_secrets(documents(spark, keys + names), scanner))
    flagged = [bool(findings[doc_id]["spans"]) for doc_id in sorted(findings)]
    assert len(names) > 100
    assert sum(flagged[: len(keys)]) >= 0.97 * len(keys) and sum(
        flagged[len(keys) :]
    ) <= 0.02 * len(names)


def test_paths_and_dated_filenames_are_not_flagged(spark, scanner):
    texts = [
        "/usr/lib/x86_64-linux-gnu/libstdc++.so.6",
        "backup_2024-03-15T101530Z_final.tar.gz",
        "numpy-manylinux2014_x86_64.whl",
        "/var/log/report_20231104_093015/output.txt",
    ]
    assert [
        row.spans for row in scan_secrets(documents(spark, texts), scanner).collect()
    ] == [[]] * len(texts)


def test_log_likelihood_ratio_matches_manual_calculation(spark):
    samples = [("ab", True), ("aa", False), (None, True), ("b", None)]
    model = fit_randomness_model(
        spark.createDataFrame(samples, "token string, is_random boolean")
    )
    assert len(model.log_ratios) == (len(ALPHABET) + 1) ** 2
    scores = (
        spark.range(1)
        .select(*(model.bits(F.lit(token)) for token in ("ab", "aaa", "")))
        .first()
    )
    assert list(scores) == pytest.approx([math.log2(3), -2 * math.log2(3), 0], abs=1e-3)


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark, scanner):
    texts = [
        f'\U0001f600 token = "{HEX}" é',
        f"{RANDOM} and {ACCESS}",
        f"{HEX} " * 600,
        "clean",
        "clean",
        "",
        None,
    ]
    docs = documents(spark, texts, ids=[0, 1, 2, 3, 3, 4, None])
    redacted = redact_secrets(docs, scanner, "#")
    assert redacted.dtypes == docs.dtypes
    texts = [row.text for row in redacted.orderBy(F.asc_nulls_last("doc_id")).collect()]
    assert texts == [
        '\U0001f600 token = "#" é',
        "# and #",
        "# " * 600,
        "clean",
        "clean",
        "",
        None,
    ]
