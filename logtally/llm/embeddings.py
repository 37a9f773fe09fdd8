"""Near-duplicate embeddings by PCA-ordered tiled comparison.

Unit vectors are rotated to their principal axes, so the leading coordinates carry most
of every product. Two vectors are compared in stages: the products of the leading
coordinates are summed first, and what the rest can still add is at most the product of
the two suffix norms. Once no pair of a block can reach the threshold, the block is done.

Linked vectors are also close in each coordinate. A grid over the two leading axes, as
wide as the greatest distance of linked vectors, leaves only neighbouring cells to
compare. A cell is dealt out by id to tiles of bounded size, so one dense cell is many
tiles. Each pair of neighbouring tiles is one group of bounded size that returns a count
per vector and one link to the smallest vector it is connected to there, never a row per
pair. The rotation decides only the order of work; every pair at or above the threshold
is found.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.deploy import ship_package
from logtally.llm.components import components
from logtally.llm.storage import stored
from logtally.session import new_run_dir
from logtally.sources.tables import read_table

MIN_COSINE = 0.95
TILE_VECTORS = 4096
#: Vectors from which the principal axes are taken.
AXES_SAMPLE = 10_000
#: Pairs this close to the threshold are computed again from the given vectors.
CLOSE = 1e-9


def comparable(vector: Column) -> Column:
    """Whether all components are finite numbers and one is not zero."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~odd & F.exists(vector, lambda x: x != 0), F.lit(False))


def as_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of doubles; shorter ones end in zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    ends = vectors.offsets.to_numpy().astype(np.int64)
    sizes = np.diff(ends)
    out = np.zeros((len(vectors), width))
    rows = np.repeat(np.arange(len(sizes)), sizes)
    out[rows, np.arange(len(rows)) - np.repeat(ends[:-1] - ends[0], sizes)] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def units(matrix: np.ndarray) -> np.ndarray:
    # Scaled first, so that squares neither overflow nor vanish.
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True, initial=0).clip(1e-300)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True)).clip(1e-300)


def linked(a: np.ndarray, b: np.ndarray, axes: np.ndarray, threshold: float) -> np.ndarray:
    """For unit vectors a and b: whether each pair's cosine reaches the threshold."""
    ra, rb = a @ axes, b @ axes
    out = np.zeros((len(a), len(b)), bool)
    width = axes.shape[1]
    stops = [s for s in (8, 16, 32, 64, 128, 256, 512, 1024) if s < width] + [width]
    rest = {s: [np.sqrt((m[:, s:] ** 2).sum(axis=1)) for m in (ra, rb)] for s in stops}
    for at in range(0, len(a), 512):
        rows = slice(at, at + 512)
        sums, done = np.zeros((len(ra[rows]), len(b))), 0
        for stop in stops:
            sums += ra[rows, done:stop] @ rb[:, done:stop].T
            done = stop
            open_ = sums + np.outer(rest[stop][0][rows], rest[stop][1]) >= threshold - CLOSE
            if not open_.any():
                break
            if open_.mean() < 0.02:  # few pairs are left: finish them one by one
                i, j = np.nonzero(open_)
                sums[i, j] += np.einsum("ij,ij->i", ra[rows, done:][i], rb[:, done:][j])
                break
        else:
            open_ = sums >= threshold - CLOSE
        i, j = np.nonzero(open_ & (sums >= threshold - CLOSE))
        near = sums[i, j] < threshold + CLOSE
        exact = np.einsum("ij,ij->i", a[rows][i[near]], b[j[near]])
        sums[i[near], j[near]] = exact
        out[at + i, j] = sums[i, j] >= threshold
    return out


def roots(links: np.ndarray, a_ids: np.ndarray, b_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the vectors on both sides, the smallest id each is connected to by the links."""
    back = np.ascontiguousarray(links.T)
    of_a, of_b = a_ids.copy(), b_ids.copy()
    open_ = links.any(axis=1)
    for first in np.flatnonzero(open_):
        if not open_[first]:
            continue
        new_a, own_b = np.array([first]), np.zeros(len(b_ids), bool)
        own_a = np.zeros(len(a_ids), bool)
        while len(new_a):
            own_a[new_a] = True
            new_b = np.flatnonzero(links[new_a].any(axis=0) & ~own_b)
            own_b[new_b] = True
            new_a = np.flatnonzero(back[new_b].any(axis=0) & ~own_a)
        least = min(a_ids[own_a].min(), b_ids[own_b].min())
        of_a[own_a], of_b[own_b] = least, least
        open_[own_a] = False
    return of_a, of_b


def linked_vectors(vectors: DataFrame, folder: str, threshold: float = MIN_COSINE, tile: int = TILE_VECTORS) -> DataFrame:
    """Links and component of every vector.

    vec_id, n_links (other vectors with a cosine of at least ``threshold``),
    component_id (the smallest vec_id reachable by links) and kept (whether it is its
    component's smallest). Vectors that are missing, zero or not finite link with
    nothing, and so do vectors of different lengths. Rows that share a
    vec_id each carry the links of all of them.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    given = vectors.select("vec_id", "embedding")
    usable = given.filter(F.col("vec_id").isNotNull() & comparable(F.col("embedding")))
    width = usable.agg(F.max(F.size("embedding"))).first()[0] or 1
    sample = usable.orderBy(F.xxhash64("vec_id")).limit(AXES_SAMPLE).select("embedding").toArrow()["embedding"]
    points = units(as_matrix(sample, width)) if len(sample) else np.zeros((1, width))
    axes = np.ascontiguousarray(np.linalg.eigh(points.T @ points)[1][:, ::-1])

    # Linked unit vectors are at most this far apart.
    reach = float(np.sqrt(2 - 2 * threshold)) + 1e-6
    side = int(2 / reach) + 2

    def place(batches):
        for batch in batches:
            y = units(as_matrix(batch.column(1), width)) @ axes[:, :2]
            cell = np.floor((y + 1) / reach).astype(np.int64).clip(0, side - 1)
            number = cell[:, 0] * side + (cell[:, 1] if width > 1 else 0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(number)], names=["vec_id", "embedding", "cell"])

    placed = stored(usable.mapInArrow(place, "vec_id bigint, embedding array<float>, cell bigint"), f"{folder}/placed")
    # At most side * side cells.
    sizes = {r["cell"]: r["count"] for r in placed.groupBy("cell").count().collect()}
    first, n_tiles = {}, 0
    for cell, count in sorted(sizes.items()):
        first[cell] = n_tiles
        n_tiles += -(-count // tile)
    own_tiles = {c: (first[c], first[c] + -(-n // tile) - 1) for c, n in sizes.items()}
    around = [
        (c, *own_tiles[c], [own_tiles[n] for x in (-1, 0, 1) for y in (-1, 0, 1)
                            if 0 <= c % side + y < side and (n := c + x * side + y) in own_tiles])
        for c in own_tiles
    ]
    cells = spark.createDataFrame(around, "cell bigint, first int, last int, near array<struct<a:int,b:int>>")
    own = F.col("first") + F.pmod(F.xxhash64("vec_id"), F.col("last") - F.col("first") + 1).cast("int")
    partners = F.flatten(F.transform("near", lambda r: F.sequence(r["a"], r["b"])))
    dealt = (
        placed.join(F.broadcast(cells), "cell")
        .select("vec_id", "embedding", own.alias("own"), F.explode(partners).alias("other"))
        .select("vec_id", "embedding", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                (F.col("own") <= F.col("other")).alias("is_low"))
    )

    def compare(group: pa.Table) -> pa.Table:
        is_low = group["is_low"].to_numpy()
        ids = group["vec_id"].to_numpy()
        sizes = np.diff(group["embedding"].combine_chunks().offsets.to_numpy())
        all_units = units(as_matrix(group["embedding"], width))
        same = group["low"][0].as_py() == group["high"][0].as_py()
        a = np.flatnonzero(is_low)
        b = a if same else np.flatnonzero(~is_low)
        found = linked(all_units[a], all_units[b], axes, threshold) & (sizes[a][:, None] == sizes[b])
        if same:
            found |= found.T
            np.fill_diagonal(found, False)
        of_a, of_b = roots(found, ids[a], ids[b])
        parts = [(ids[a], found.sum(axis=1), of_a)] + ([] if same else [(ids[b], found.sum(axis=0), of_b)])
        vec_id, links, root = (np.concatenate(c) for c in zip(*parts))
        has = links > 0
        return pa.table({"vec_id": vec_id[has], "n": links[has].astype(np.int64), "root": root[has]})

    partial = stored(dealt.groupBy("low", "high").applyInArrow(compare, "vec_id bigint, n bigint, root bigint"), f"{folder}/partial")
    component = components(partial.select(F.col("vec_id").alias("a"), F.col("root").alias("b")), f"{folder}/components")
    counts = partial.groupBy("vec_id").agg(F.sum("n").alias("n_links"))
    return (
        given.select("vec_id").join(counts, "vec_id", "left").join(component.withColumnRenamed("id", "vec_id"), "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("component_id").eqNullSafe(F.col("vec_id")))
    )


def run_linked_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate links among all embeddings of a folder."""
    return linked_vectors(read_table(spark, tables, "embeddings"), new_run_dir(spark, "embeddings"))
