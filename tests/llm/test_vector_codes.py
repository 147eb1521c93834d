"""Test dual-tree search and product quantization against brute-force nearest-centroid search."""

from __future__ import annotations

import hashlib
import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barloom.llm import dual_tree, queries, vector_codes
from barloom.llm.vector_codes import (
    decode_vector,
    encode_vectors,
    fit_codebooks,
    load_codebooks,
    save_codebooks,
)

SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)
RNG = np.random.default_rng(0)


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def brute_force_encode(rows: list[dict]) -> Counter:
    rows = [
        row
        for row in rows
        if row["embedding"] and np.isfinite(np.array(row["embedding"], float)).all()
    ]
    rows.sort(key=lambda row: (row["vec_id"] is None, row["vec_id"], row["embedding"]))
    quantized = np.array(
        [[math.floor(256 * x) for x in row["embedding"]] for row in rows]
    )
    codes, errors, codebooks = [], 0, []
    for points in np.split(quantized, 16, axis=1):
        codebook = points[:64].copy()
        for _ in range(2):
            nearest = squared_distances(points, codebook).argmin(axis=1)
            for cluster in set(nearest):
                codebook[cluster] = (
                    points[nearest == cluster].sum(axis=0) // (nearest == cluster).sum()
                )
        codes.append(squared_distances(points, codebook).argmin(axis=1).tolist())
        errors += squared_distances(points, codebook).min(axis=1)
        codebooks += codebook.ravel().tolist()
    digest = hashlib.sha256(",".join(map(str, codebooks)).encode()).hexdigest()
    error_by_label = Counter()
    for row, error in zip(rows, errors):
        error_by_label[row["label"]] += error
    encoded = zip(rows, map(bytes, zip(*codes)), errors)
    return Counter(
        (row["vec_id"], code.hex(), error, error_by_label[row["label"]], digest)
        for row, code, error in encoded
    )


def make_embeddings_table(vectors: list, ids: list | None = None) -> pa.Table:
    labels = [(None, 0, 0, 0, 1)[index % 5] for index in range(len(vectors))]
    table = pa.table([ids or list(range(len(vectors))), vectors, labels], SCHEMA)
    for name in ("code", "error", "count", "length", "label_error", "a.b"):
        table = table.append_column(name, pa.repeat("mine", len(table)))
    return table


@settings(max_examples=150, deadline=None)
@given(
    st.integers(1, 700),
    st.integers(1, 70),
    st.integers(1, 5),
    st.sampled_from([1, 3, 200, 10**8]),
    st.integers(0),
)
def test_search_matches_brute_force_including_ties(
    n_points, n_centroids, n_dims, spread, seed
):
    rng = np.random.default_rng(seed)
    points, centroids = (
        rng.integers(-spread, spread, (n_rows, n_dims))
        for n_rows in (n_points, n_centroids)
    )
    assignment = dual_tree.assign(points, centroids)
    expected = squared_distances(points, centroids).argmin(axis=1)
    assert assignment.nearest().tolist() == expected.tolist()
    counts = np.zeros(n_centroids, np.int64)
    sums = np.zeros_like(centroids)
    assignment.add_to(counts, sums)
    assert counts.tolist() == np.bincount(expected, minlength=n_centroids).tolist()
    assert sums.tolist() == [
        points[expected == cluster].sum(axis=0).tolist()
        for cluster in range(n_centroids)
    ]


def test_clustered_points_are_mostly_assigned_as_whole_nodes():
    centroids = RNG.integers(-5000, 5000, (64, 4))
    assignment = dual_tree.assign(
        centroids[RNG.integers(0, 64, 30_000)] + RNG.integers(-50, 50, (30_000, 4)),
        centroids,
    )
    assert len(assignment.loose_points) < 3000 and len(assignment.whole_nodes) < 1500


def test_sample_embedding_codes_match_brute_force(spark, medium_dir):
    expected = brute_force_encode(
        pq.read_table(f"{medium_dir}/embeddings.parquet").to_pylist()
    )
    assert (
        Counter(map(tuple, queries.compressed_vectors(spark, medium_dir).collect()))
        == expected
    )


@pytest.mark.parametrize("count", [400, 20], ids=["many", "fewer than entries"])
def test_handles_ties_duplicates_and_invalid_vectors_across_blocks(
    spark, tmp_path, scattered, monkeypatch, count
):
    vectors = (RNG.integers(-2, 2, (count, 32)) / 300).tolist()
    vectors += [
        vectors[0],
        vectors[0],
        None,
        *([invalid, *[0.0] * 31] for invalid in (None, math.nan, math.inf, -math.inf)),
    ]
    table = make_embeddings_table(
        vectors, [5, None, 5, *range(count, 3, -1), 5, 2**63 - 1, *range(-5, 0)]
    )
    pq.write_table(table, tmp_path / "embeddings.parquet")
    monkeypatch.setattr(vector_codes, "_BLOCK_COMPONENTS", 70 * 32)
    actual = queries.compressed_vectors(spark, str(tmp_path)).collect()
    assert Counter(map(tuple, actual)) == brute_force_encode(table.to_pylist())


def test_empty_table(spark, tmp_path):
    pq.write_table(make_embeddings_table([]), tmp_path / "embeddings.parquet")
    assert queries.compressed_vectors(spark, str(tmp_path)).collect() == []


def test_error_matches_reconstruction_for_uneven_split_and_wrong_lengths_yield_null(
    spark,
):
    vectors = [
        *RNG.normal(size=(200, 10)).astype(np.float32).tolist(),
        [],
        [1.0] * 9999,
    ]
    df = spark.createDataFrame(make_embeddings_table(vectors))
    codebooks = fit_codebooks(df, parts=4, entries=200 // 8, rounds=3)
    encoded = (
        encode_vectors(df, codebooks)
        .withColumn("back", decode_vector(F.col("code"), codebooks))
        .orderBy("vec_id")
        .collect()
    )
    assert [tuple(row)[1:] for row in encoded[200:]] == [(None, None, None)] * 2
    for vector, row in zip(vectors, encoded[:200]):
        assert (
            (np.floor(256 * np.array(vector)) - np.floor(256 * np.array(row.back))) ** 2
        ).sum() == row.error


def test_extreme_components_are_clipped(spark):
    df = spark.createDataFrame(make_embeddings_table([[3e38] * 64, [-3e38] * 64]))
    encoded = (
        encode_vectors(df, fit_codebooks(df, entries=1, rounds=0))
        .orderBy("vec_id")
        .collect()
    )
    assert [row.error for row in encoded] == [0, 64 * (2 * 256 * 741_455) ** 2]


@pytest.mark.parametrize("count", [0, 40])
def test_saved_codebooks_encode_new_vectors_identically_and_are_not_overwritten(
    spark, tmp_path, count
):
    df = spark.createDataFrame(make_embeddings_table(RNG.normal(size=(60, 7)).tolist()))
    path = str(tmp_path / "books.json")
    codebooks = fit_codebooks(df.filter(f"vec_id < {count}"), parts=3, entries=8)
    save_codebooks(spark, codebooks, path)
    loaded = load_codebooks(spark, path)
    assert loaded.grid == codebooks.grid and np.array_equal(
        loaded.entries, codebooks.entries
    )
    assert (
        encode_vectors(df, loaded).collect() == encode_vectors(df, codebooks).collect()
    )
    with pytest.raises(FileExistsError):
        save_codebooks(spark, codebooks, path)
