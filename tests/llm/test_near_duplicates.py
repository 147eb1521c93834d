"""Tests for near-duplicate detection against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barloom.llm import near_duplicates as operator
from barloom.llm import queries
from barloom.llm.batches import lengths_to_offsets
from barloom.llm.components import connected_components
from barloom.llm.lsh_forest import LshForestConfig, find_candidate_pairs
from barloom.llm.near_duplicates import (
    SimilarityConfig,
    deduplicate,
    find_near_duplicates,
)
from barloom.llm.prefix_filter import find_prefix_candidates
from barloom.llm.shingles import ShingleSets
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    index_by_key,
    documents,
    replace_random_words,
    make_pairs_with_shared_passage,
    generate_words,
    words,
)


def shingles(text: str | None) -> set:
    tokens = words(text, lower=True)
    return {
        hash(tuple(tokens[i : i + 5]))
        for i in range(max(len(tokens) - 4, bool(tokens)))
    }


def find_connected_components(nodes, edges) -> dict:
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def brute_force_near_duplicates(texts: dict, percent: int) -> dict:
    sets = {doc: shingles(text) for doc, text in texts.items()}

    def is_similar(left: set, right: set) -> bool:
        if 100 * min(len(left), len(right)) < percent * max(len(left), len(right), 1):
            return False
        overlap = len(left & right)
        return 100 * overlap >= percent * (len(left) + len(right) - overlap)

    components = find_connected_components(
        sets, [(a, b) for a, b in combinations(sets, 2) if is_similar(sets[a], sets[b])]
    )
    return {
        doc: {
            "doc_id": doc,
            "n_shingles": len(sets[doc]),
            "component_id": min_id,
            "kept": doc == min_id,
        }
        for doc, min_id in components.items()
    }


def test_sample_matches_brute_force(spark, medium_dir, sample_docs):
    expected = brute_force_near_duplicates(
        {doc: row["text"] for doc, row in index_by_key(sample_docs).items()}, 85
    )
    assert sum(not row["kept"] for row in expected.values()) > 50
    assert index_by_key(queries.near_duplicate_groups(spark, medium_dir)) == expected


def test_stars_chains_boilerplate_and_edge_cases_match_brute_force_across_blocks(
    spark, scattered
):
    original = generate_words("star", 150)
    boilerplate = generate_words("boilerplate", 100)
    chain = [generate_words("chain", 120)]
    for step in range(40):
        chain.append(replace_random_words(chain[-1], f"chain{step}", 1))
    exactly_at_threshold = [generate_words("tie", 24), generate_words("tie", 24)[:21]]
    texts = [
        original,
        *(
            replace_random_words(original, seed, 2 + seed % 5 // 4)
            for seed in range(150)
        ),
        *(boilerplate + generate_words(seed, 15 + seed) for seed in range(80)),
        *chain,
        *exactly_at_threshold,
        *[generate_words("copied", 60)] * 100,
    ]
    texts = [" ".join(text) for text in texts] + 2 * EDGE_CASE_TEXTS
    ids = random.Random(1).sample(range(-(2**62), 2**62 - 1), len(texts))
    result_df = find_near_duplicates(
        documents(spark, texts, ids), SimilarityConfig(85), block_docs=32
    )
    assert index_by_key(result_df) == brute_force_near_duplicates(
        dict(zip(ids, texts)), 85
    )


def test_templated_pages_are_pruned_before_comparison_unless_duplicated(
    spark, scattered, monkeypatch
):
    def linkable_spy(*args):
        members = original_linkable(*args)
        compared_ids.update(
            row.doc_id for row in members.filter("stray AND target").collect()
        )
        return members

    compared_ids = set()
    original_linkable = operator._linkable
    monkeypatch.setattr(operator, "_linkable", linkable_spy)
    pages = [
        generate_words("template", 200) + [f"own{page}-{i}" for i in range(24)]
        for page in range(300)
    ]
    texts = [" ".join(page) for page in [*pages, *(page[:-2] for page in pages[:10])]]
    results = index_by_key(
        find_near_duplicates(
            documents(spark, texts), SimilarityConfig(85), block_docs=32
        )
    )
    assert results == brute_force_near_duplicates(dict(enumerate(texts)), 85)
    assert sum(not row["kept"] for row in results.values()) == 10
    assert compared_ids and compared_ids <= {*range(10), *range(300, 310)}


def test_templated_pages_are_compared_only_with_their_near_duplicate(
    spark, monkeypatch
):
    def in_groups_spy(df, keys, *args):
        if "circle" in keys:
            group_sizes.extend(
                row["count"] for row in df.groupBy(*keys).count().collect()
            )
        return original_in_groups(df, keys, *args)

    group_sizes = []
    original_in_groups = operator._in_groups
    monkeypatch.setattr(operator, "_in_groups", in_groups_spy)
    pages = [
        generate_words("template", 200) + [f"own{page}-{i}" for i in range(24)]
        for page in range(1500)
    ]
    texts = [" ".join(text) for page in pages for text in (page, page[:-2])]
    results = index_by_key(
        find_near_duplicates(
            documents(spark, texts), SimilarityConfig(85), block_docs=64
        )
    )
    assert all(row["component_id"] == doc - doc % 2 for doc, row in results.items())
    assert len(group_sizes) > 1400 and max(group_sizes) == 4


def test_finds_pairs_near_threshold_among_many_docs_with_shared_passage(spark):
    # Each pair has Jaccard similarity 0.862. With these seeds, other documents sort between the two in every LSH tree.
    docs, pairs = make_pairs_with_shared_passage(
        spark, [1, 39, 115, 119, 134, 158, 196, 200], own=8, others_own=range(40, 61)
    )
    duplicates_df = find_near_duplicates(docs, SimilarityConfig(85)).filter("NOT kept")
    assert {(row.component_id, row.doc_id) for row in duplicates_df.collect()} == pairs


@pytest.mark.parametrize("percent", [50, 85])
def test_prefix_filter_has_full_recall_and_excludes_docs_sharing_only_a_passage(
    spark, scattered, percent
):
    passage = generate_words("passage", 104)
    rng = random.Random(percent)
    texts = [
        *(passage + [f"own{doc}-{i}" for i in range(110)] for doc in range(40)),
        *(passage + [f"few{doc}-{i}" for i in range(doc % 20)] for doc in range(60)),
        *(
            replace_random_words(generate_words(doc % 20, 60), doc, rng.randrange(3))[
                : rng.randint(40, 60)
            ]
            for doc in range(120)
        ),
        *(generate_words("tie", 24)[:length] for length in (24, 21, 14)),
    ]
    sets = [shingles(" ".join(text)) for text in texts]
    candidate_dfs = find_prefix_candidates(
        documents(spark, map(" ".join, texts)), percent, 5
    )
    pairs, star_edges = (set(map(tuple, df.collect())) for df in candidate_dfs)
    components = find_connected_components(range(len(texts)), star_edges)
    for a, b in combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            assert (a, b) in pairs or components[a] == components[b]
    assert pairs and star_edges and min(pairs | star_edges)[0] >= 40


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.sets(st.integers(0, 29), max_size=8), min_size=1, max_size=12),
    st.sampled_from([50, 80, 85, 100]),
)
def test_pivot_differences_give_same_components_as_full_sets(changes, percent):
    sets = [set(range(20)) ^ changed for changed in changes]
    ids = np.arange(len(changes))
    hashes = np.array(
        [shingle for shingle_set in sets for shingle in sorted(shingle_set)], np.uint64
    )
    differences = ShingleSets(hashes, lengths_to_offsets(list(map(len, sets)))).against(
        0
    )
    pairs = combinations(ids, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    assert dict(
        zip(ids, differences.connect(ids, ids, percent))
    ) == find_connected_components(ids, edges)


def test_deduplicate_preserves_schema_repeated_ids_and_null_ids(spark):
    text = " ".join(generate_words("kept", 50))
    docs = documents(
        spark, [text, text, text.upper(), text, None, None], ids=[1, 1, 2, None, 3, 4]
    )
    deduplicated_df = deduplicate(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == {
        1: 2,
        None: 1,
        3: 1,
        4: 1,
    }


def test_lsh_forest_emits_all_pairs_per_region_and_chains_oversized_leaves(
    spark, scattered
):
    config = LshForestConfig(trees=2, min_depth=3, max_depth=6, region_size=4)
    rng = random.Random(2)
    signatures = [bytes(rng.choices(range(3), k=6)) for _ in range(200)] + [
        b"\xff" * 6
    ] * 300
    candidates_df = find_candidate_pairs(
        spark.createDataFrame(
            list(enumerate(signatures)), "doc_id long, signature binary"
        ),
        config,
    )
    pairs = {(row.left, row.right): row.same_leaf for row in candidates_df.collect()}

    prefixes = defaultdict(list)
    for doc, signature in enumerate(signatures):
        for start in (0, 3):
            for depth in range(3, 7):
                prefixes[start, (2 * signature)[start : start + depth]].append(doc)
    assert {
        pair
        for docs in prefixes.values()
        if len(docs) <= 4
        for pair in combinations(docs, 2)
    } <= set(pairs)
    assert all(pairs[doc, doc + 1] for doc in range(200, 499))
    assert sum(left >= 200 for left, _ in pairs) < 500


def test_signatures_estimate_jaccard_similarity():
    texts = [
        " ".join(replace_random_words(generate_words(0, 400), 0, edits))
        for edits in (0, 5, 25, 400)
    ]
    sets = ShingleSets.of(pa.array(texts), 5)
    signatures = [
        np.frombuffer(row, np.uint8) for row in sets.signatures(2000).to_pylist()
    ]
    for text, signature in zip(texts, signatures):
        left, right = shingles(texts[0]), shingles(text)
        assert (
            abs(
                (signature == signatures[0]).mean()
                - len(left & right) / len(left | right)
            )
            < 0.04
        )


def test_connected_components_on_long_path_and_large_star(spark, scattered):
    path = random.Random(3).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((1500, leaf) for leaf in range(1000, 2000)),
        (5000, 5001),
        (5001, 5000),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "left long, right long")
    )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(map(tuple, components_df.collect())) == sorted(
        item for item in expected.items() if item[0] != item[1]
    )
