"""Product quantisation: encode each subvector as one byte, the index of its nearest codebook centroid.

Codebooks are trained on all vectors with Lloyd's algorithm. Each iteration is one pass: tasks assign vectors in bounded
blocks using ``dual_tree``, and only per-centroid counts and sums are shuffled. Integer arithmetic makes the results
independent of row order and partitioning.

Input rows have ``vec_id`` and ``embedding``. Embeddings that are null or contain a null, NaN or infinity are dropped.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barloom.llm.batches import Batches
from barloom.llm.dual_tree import assign, squared_norms
from barloom.sources.files import SharedPath

_IS_FINITE = "forall(embedding, x -> abs(x) < double('inf'))"
_BLOCK_COMPONENTS = 2**21
_MAX_CODEBOOK_ENTRIES = 256


@dataclass(frozen=True)
class QuantizationGrid:
    """Splits a vector of ``dimension`` components into ``parts`` equal-length integer subvectors, zero-padding the end.

    A component x is quantised to ``floor(scale * x)``. Values are clipped so that squared distances fit in 64 bits:
    the limit is 741,455 for 64 components and a scale of 256.
    """

    dimension: int
    parts: int
    scale: int

    @property
    def width(self) -> int:
        """The number of components per subvector."""
        return max(math.ceil(self.dimension / self.parts), 1)

    def split(self, vectors: pa.Array) -> np.ndarray:
        """Quantise vectors of length ``dimension`` into an integer array of shape (parts, vectors, width)."""
        padded_dim = self.parts * self.width
        values = vectors.flatten().to_numpy().astype(np.float64)
        limit = math.isqrt((2**63 - 1) // padded_dim) // (2 * self.scale)
        quantized = np.zeros((len(vectors), padded_dim), np.int64)
        quantized[:, : self.dimension].flat = np.floor(
            self.scale * values.clip(-limit, limit)
        )
        return np.ascontiguousarray(
            quantized.reshape(len(vectors), self.parts, self.width).swapaxes(0, 1)
        )


@dataclass(frozen=True)
class Codebooks:
    """Integer centroids on a ``grid``. ``entries`` has shape (parts, centroids, width)."""

    grid: QuantizationGrid
    entries: np.ndarray


def fit_codebooks(
    rows: DataFrame,
    parts: int = 16,
    entries: int = 64,
    rounds: int = 2,
    scale: int = 256,
) -> Codebooks:
    """Train one codebook per subspace, seeding the centroids from the vectors with the smallest ids.

    Each iteration sets a centroid to the floored mean of its assigned subvectors. Ties go to the lower index, and
    centroids of empty clusters are unchanged. With fewer vectors than ``entries``, there is one centroid per vector,
    and none for empty input. Null ids sort last, equal ids are ordered by vector, and duplicate rows all count. The
    dimension is the most common vector length (the shorter on a tie); vectors of other lengths are ignored.
    """
    if not 0 < entries <= _MAX_CODEBOOK_ENTRIES:
        raise ValueError(
            f"a byte can name 1 to {_MAX_CODEBOOK_ENTRIES} entries, not {entries}"
        )
    valid_df = rows.select("vec_id", "embedding").filter(_IS_FINITE)
    length_counts_df = valid_df.groupBy(F.size("embedding").alias("length")).count()
    most_common = length_counts_df.orderBy(F.desc("count"), "length").first()
    grid = QuantizationGrid(most_common.length if most_common else 0, parts, scale)
    vectors_df = valid_df.filter(F.size("embedding") == grid.dimension)
    seeds = vectors_df.orderBy(F.asc_nulls_last("vec_id"), "embedding").take(entries)
    books = Codebooks(
        grid,
        grid.split(
            pa.array([seed.embedding for seed in seeds], pa.list_(pa.float64()))
        ),
    )
    for _ in range(rounds if seeds else 0):
        books = _update_centroids(books, vectors_df.select("embedding"))
    return books


def save_codebooks(spark: SparkSession, books: Codebooks, path: str) -> None:
    """Save codebooks as JSON. Never overwrite an existing file, since codes need their original codebooks to decode."""
    file = SharedPath(spark, path)
    if file.exists():
        raise FileExistsError(path)
    file.write_text(
        json.dumps({"grid": asdict(books.grid), "entries": books.entries.tolist()})
    )


def load_codebooks(spark: SparkSession, path: str) -> Codebooks:
    """Load codebooks written by ``save_codebooks`` to decode existing codes or encode new vectors compatibly."""
    data = json.loads(SharedPath(spark, path).read_text())
    grid = QuantizationGrid(**data["grid"])
    return Codebooks(
        grid, np.array(data["entries"], np.int64).reshape(grid.parts, -1, grid.width)
    )


def encode_vectors(rows: DataFrame, books: Codebooks, *kept: str) -> DataFrame:
    """Encode each valid vector and return ``vec_id``, the ``kept`` columns, binary ``code`` and squared ``error``.

    ``code`` and ``error`` are null on a dimension mismatch. Duplicate rows are preserved; other columns are dropped.
    """

    def encode_batches(batches: Batches) -> Batches:
        for block in _blocks(batches, books.grid):
            is_valid = block["embedding"].is_valid().to_numpy(zero_copy_only=False)
            subvectors = books.grid.split(block["embedding"].drop_null())
            codes = np.zeros((len(block), len(subvectors)), np.uint8)
            errors = np.zeros(len(block), np.int64)
            for subspace, (points, centroids) in enumerate(
                zip(subvectors, books.entries) if is_valid.any() else ()
            ):
                codes[is_valid, subspace] = nearest = assign(
                    points, centroids
                ).nearest()
                errors[is_valid] += squared_norms(points - centroids[nearest])
            code = pa.array(
                codes.view(f"S{len(subvectors)}").ravel(),
                pa.binary(len(subvectors)),
                mask=~is_valid,
            ).cast(pa.binary())
            encoded = block.drop_columns("embedding").append_column("code", code)
            yield encoded.append_column("error", pa.array(errors, mask=~is_valid))

    valid_embedding = F.when(
        (F.size("embedding") == books.grid.dimension) & (books.entries.size > 0),
        F.col("embedding"),
    )
    vectors_df = rows.filter(_IS_FINITE).select(
        "vec_id", *kept, valid_embedding.alias("embedding")
    )
    schema = StructType(
        [*vectors_df.schema[:-1], *StructType.fromDDL("code binary, error long")]
    )
    return vectors_df.mapInArrow(encode_batches, schema)


def decode_vector(code: Column, books: Codebooks) -> Column:
    """Reconstruct a vector from its code, using the midpoint of each quantisation step. A null code returns null."""
    lookup_table = F.from_json(
        F.lit(str(books.entries.tolist())), "array<array<array<bigint>>>"
    )

    def get_centroid(codebook: Column, subspace: Column) -> Column:
        return codebook[
            F.conv(F.hex(F.substring(code, subspace + 1, 1)), 16, 10).cast("int")
        ]

    quantized = F.slice(
        F.flatten(F.transform(lookup_table, get_centroid)), 1, books.grid.dimension
    )
    return F.transform(quantized, lambda value: (value + 0.5) / books.grid.scale)


def _update_centroids(books: Codebooks, vectors_df: DataFrame) -> Codebooks:
    """Run one Lloyd iteration. For each subspace and centroid, ``totals`` holds the component sums, then the count."""
    shape = (*books.entries.shape[:2], books.grid.width + 1)

    def compute_partial_totals(batches: Batches) -> Batches:
        totals = np.zeros(shape, np.int64)
        for block in _blocks(batches, books.grid):
            for points, centroids, subspace_totals in zip(
                books.grid.split(block["embedding"]), books.entries, totals
            ):
                assign(points, centroids).add_to(
                    counts=subspace_totals[:, -1], sums=subspace_totals[:, :-1]
                )
        cells = np.flatnonzero(totals)
        yield pa.record_batch({"cell": cells, "total": totals.flat[cells]})

    aggregated = (
        vectors_df.mapInArrow(compute_partial_totals, "cell long, total long")
        .groupBy("cell")
        .sum("total")
        .toArrow()
    )
    totals = np.zeros(shape, np.int64)
    totals.flat[aggregated[0].to_numpy()] = aggregated[1].to_numpy()
    sums, counts = totals[..., :-1], totals[..., -1:]
    return replace(
        books,
        entries=np.where(counts > 0, sums // np.maximum(counts, 1), books.entries),
    )


def _blocks(batches: Batches, grid: QuantizationGrid) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into blocks of about two million components. Larger trees let more points be assigned in bulk."""
    block_rows = max(_BLOCK_COMPONENTS // (grid.parts * grid.width), 1)
    buffer = []
    for batch in batches:
        while len(batch):
            remaining = block_rows - sum(map(len, buffer))
            buffer = [*buffer, batch.slice(0, remaining)]
            batch = batch.slice(remaining)
            if len(buffer[-1]) == remaining:
                yield pa.concat_batches(buffer)
                buffer = []
    if buffer:
        yield pa.concat_batches(buffer)
