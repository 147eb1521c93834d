"""Tests for manifests against full Merkle trees built in pure Python."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from barloom.llm.manifest import FIELDS, Manifest, verify_proof
from tests.llm.made_up import EDGE_CASE_TEXTS
from tests.llm.plain_merkle import compute_root_from_proof, hash_leaf, build_proofs

# Group sizes near subtree boundaries. The last two keys sort differently by UTF-8 bytes and UTF-16 code units.
LANG_COUNTS = {
    "en": 700,
    None: 65,
    "": 64,
    "de": 9,
    "fr": 8,
    "-": 3,
    "￮": 2,
    "\U0001f600": 1,
}
LANGS = [lang for lang, size in LANG_COUNTS.items() for _ in range(size)]
ROWS = [
    dict(zip(FIELDS, values))
    for values in [
        *(
            (i * 7919 % 1000 - 500, "web", lang, i, f"text é{i}")
            for i, lang in enumerate(LANGS)
        ),
        *(
            (2**63 - 1 - i, None, "odd", None, text)
            for i, text in enumerate(EDGE_CASE_TEXTS)
        ),
        *[(600, "", "twins", 0, "same")] * 2,
        (600, "", "twins", 0, "other"),
        (None, None, "twins", None, None),
    ]
]


def table(spark, rows: list[dict]):
    docs = spark.createDataFrame(
        rows, "doc_id long, source string, lang string, n_chars long, text string"
    )
    return docs.withColumns(
        dict.fromkeys(
            ["tree", "digest", "place", "width", "leaf", "a.b"], F.lit("mine")
        )
    )


def collect_row_counts(df) -> Counter:
    return Counter(
        (*row[:4], tuple(map(tuple, row.proof)), *row[5:]) for row in df.collect()
    )


@pytest.fixture(scope="module")
def manifest(spark, tmp_path_factory):
    return Manifest(spark, str(tmp_path_factory.mktemp("manifest"))).write(
        table(spark, ROWS), stride=3
    )


def test_proofs_match_full_trees_with_only_some_levels_stored(manifest, scattered):
    expected = build_proofs(ROWS)
    proofs = manifest.proofs()
    assert (
        collect_row_counts(proofs) == Counter(expected)
        and manifest.root() == expected[0][3]
    )
    assert (
        proofs.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < LANG_COUNTS["en"] / 3
    )
    node_counts = {
        height: manifest.documents.level(height).filter("tree = '=en'").count()
        for height in manifest.documents.heights
    }
    assert node_counts == {0: 700, 3: 88, 6: 11, 9: 2, 12: 1}


def test_returns_proofs_for_selected_ids(spark, manifest):
    ids = [ROWS[0]["doc_id"], ROWS[699]["doc_id"], ROWS[851]["doc_id"], 600, 600, 12345]
    proofs = manifest.proofs(spark.createDataFrame(zip(ids), "doc_id long"))
    assert collect_row_counts(proofs) == Counter(
        row for row in build_proofs(ROWS) if row[0] in ids
    )


def test_audit_finds_changed_moved_missing_and_added_rows(spark, manifest):
    changed = [
        {**ROWS[0], "n_chars": 1},
        {**ROWS[1], "lang": "de"},
        {**ROWS[-1], "text": ""},
    ]
    added = {**ROWS[3], "doc_id": 777}
    deleted = ROWS[2]
    docs = table(spark, [*changed, added, *ROWS[3:-1]])
    changed_leaves = {row["doc_id"]: hash_leaf(row) for row in changed}
    expected = Counter()
    for doc_id, leaf, subroot, root, proof in build_proofs(ROWS):
        computed_root = (
            None
            if doc_id == deleted["doc_id"]
            else compute_root_from_proof(changed_leaves.get(doc_id, leaf), proof)
        )
        expected[
            doc_id, leaf, subroot, root, proof, computed_root, computed_root == root
        ] += 1
    assert (
        collect_row_counts(manifest.audit(docs)) == expected
        and sum(not row[-1] for row in expected) == 4
    )
    assert {row.doc_id for row in manifest.unlisted(docs).collect()} == {
        *changed_leaves,
        777,
    }


def test_rows_with_proofs_are_verified_using_only_the_root(spark):
    proofs = {leaf: (root, proof) for _, leaf, _, root, proof in build_proofs(ROWS)}
    rows = [
        {**row, "a.b": list(proofs[hash_leaf(row)][1]), "sound": True} for row in ROWS
    ]
    corruptions = (
        {"text": None},
        {"a.b": rows[1]["a.b"]},
        {"a.b": rows[0]["a.b"][:-1]},
        {"a.b": None},
    )
    rows += [{**rows[0], **corruption, "sound": False} for corruption in corruptions]
    schema = f"{table(spark, []).select(*FIELDS).schema.toDDL()}, `a.b` array<struct<before: string, after: string>>"
    df, (root, _) = (
        spark.createDataFrame(rows, f"{schema}, sound boolean"),
        proofs[hash_leaf(ROWS[0])],
    )
    results = df.select(
        "sound", verify_proof(root, "a.b"), verify_proof("0" * 64, "a.b")
    ).collect()
    assert Counter(map(tuple, results)) == {
        (True, True, False): len(ROWS),
        (False, False, False): len(corruptions),
    }


def test_manifest_corruption_is_traced_to_affected_subtrees(spark, tmp_path):
    def corrupt_level(level: str, transform) -> None:
        nodes = transform(spark.read.parquet(str(tmp_path / level))).toArrow()
        spark.createDataFrame(nodes).write.mode("overwrite").parquet(
            str(tmp_path / level)
        )

    manifest = Manifest(spark, str(tmp_path)).write(
        table(spark, [*ROWS[:40], *ROWS[-4:]]), stride=3
    )
    assert manifest.damage().collect() == []
    # Simulate corruption: delete one leaf, modify another, and modify a subroot.
    bad_leaf, bad_subroot = (
        F.expr(f"if({condition}, 'x', digest)")
        for condition in ("place = 9", "member = '=twins'")
    )
    corrupt_level(
        "documents/level-0",
        lambda nodes: nodes.filter("place != 35").withColumn("digest", bad_leaf),
    )
    corrupt_level(
        "groups/level-0", lambda nodes: nodes.withColumn("digest", bad_subroot)
    )
    assert set(map(tuple, manifest.damage().collect())) == {
        ("=en", 3, 1, "documents"),
        ("=en", 3, 4, "documents"),
        ("=twins", 0, None, "groups"),
        ("", 3, 0, "groups"),
    }


def test_single_leaf_is_the_root_and_overwrite_is_rejected(spark, tmp_path):
    manifest = Manifest(spark, str(tmp_path)).write(table(spark, ROWS[:1]))
    leaf = hash_leaf(ROWS[0])
    assert collect_row_counts(manifest.proofs()) == {
        (ROWS[0]["doc_id"], leaf, leaf, leaf, ()): 1
    }
    with pytest.raises(AnalysisException, match="already exists"):
        manifest.write(table(spark, ROWS[1:2]))


def test_empty_table(spark, tmp_path):
    manifest = Manifest(spark, str(tmp_path)).write(table(spark, []))
    assert manifest.root() is None and manifest.audit(table(spark, [])).collect() == []
