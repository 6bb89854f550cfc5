"""Near-duplicate embeddings by a forest of random-projection trees.

Each tree splits the space again and again along random directions, as evenly
as it can without cutting through a dense group.  Vectors near a split go to
both sides, so close vectors rarely part, and every further tree gives them
another chance.  Vectors that share a leaf are compared exactly.  A group that
no split can part stays one leaf; a large leaf is cut into blocks, and each
pair of blocks is compared in a task of its own.  The trees are fitted on a
bounded sample; every vector is then sorted into their leaves and compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.llm.components import connected_components
from tickforge.llm.simhash import merge_labels

#: Vectors of a leaf that are compared with as many others at a time.
COMPARE_ROWS = 256
#: Random directions tried for a split, and the shares of the vectors below its point.
DIRECTIONS = 8
SHARES = np.array([0.5, 0.4, 0.6, 0.3, 0.7, 0.2, 0.8, 0.1, 0.9])
#: A split that leaves more than this share of the comparisons is not made.
WORTHWHILE = 0.9


class Tree(NamedTuple):
    """Per node: its split, its left child (the right one follows; 0 at a leaf) and its rows."""

    directions: np.ndarray
    points: np.ndarray
    below: np.ndarray
    rows: np.ndarray


def best_split(vectors: np.ndarray, spill: float,
               rng: np.random.Generator) -> tuple[np.ndarray, np.float32] | None:
    """The direction and point that leave the fewest comparisons; None if none is worthwhile."""
    directions = rng.standard_normal((DIRECTIONS, vectors.shape[1])).astype(np.float32)
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    n, found, least = len(vectors), None, WORTHWHILE
    for direction, along in zip(directions, np.sort(directions @ vectors.T, axis=1)):
        points = along[(SHARES * n).astype(int)]
        left = np.searchsorted(along, points + spill, "right") / n
        right = 1 - np.searchsorted(along, points - spill, "right") / n
        cost = left ** 2 + right ** 2
        if cost.min() < least:
            found, least = (direction, points[cost.argmin()]), cost.min()
    return found


def fit_tree(sample: np.ndarray, rows: int, leaf_rows: int, spill: float,
             rng: np.random.Generator) -> Tree:
    """A tree whose leaves have about ``leaf_rows`` rows, but for groups too dense to split.

    ``rows`` is how many vectors the sample stands for.  ``spill`` widens a
    split to both sides; it counts in the length of unit vectors.
    """
    depth = 0
    while rows / (1 << depth) > leaf_rows and len(sample) / (1 << depth) > 32:
        depth += 1
    splits, below, sizes = [], [], []
    waiting, made = [(np.arange(len(sample)), 0)], 1
    for own, level in waiting:  # grows as nodes are split
        sizes.append(len(own) * rows / len(sample))
        split = (best_split(sample[own], spill, rng)
                 if level < depth and sizes[-1] > leaf_rows else None)
        splits.append(split or (np.zeros(sample.shape[1], np.float32), np.float32(0)))
        below.append(made if split else 0)
        if split:
            along = sample[own] @ split[0] - split[1]
            waiting += [(own[along <= spill], level + 1), (own[along > -spill], level + 1)]
            made += 2
    directions, points = zip(*splits)
    return Tree(np.stack(directions), np.array(points), np.array(below), np.array(sizes))


def leaves(tree: Tree, unit: np.ndarray, spill: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and leaf numbers: each row has one leaf or more."""
    row, node, found = np.arange(len(unit)), np.zeros(len(unit), np.int64), []
    while True:
        inner = tree.below[node] > 0
        found.append((row[~inner], node[~inner]))
        row, node = row[inner], node[inner]
        if not len(row):
            break
        along = np.einsum("ij,ij->i", unit[row], tree.directions[node]) - tree.points[node]
        left, right = along <= spill, along > -spill
        row, node = (np.concatenate((row[left], row[right])),
                     np.concatenate((tree.below[node[left]], tree.below[node[right]] + 1)))
    rows, nodes = zip(*found)
    return np.concatenate(rows), np.concatenate(nodes)


def compare_leaf(vectors: np.ndarray, copies: np.ndarray, paths: list[np.ndarray], leaf: int,
                 least_cosine: float, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's number of links found here first, and the smallest row linked to it here.

    ``paths`` holds all leaves of each row, in order.  Two rows that share
    several leaves are linked in the one with the smallest number.  If some
    rows are marked in ``second``, only pairs of a marked and an unmarked row
    are compared.
    """
    n = len(vectors)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links, labels = np.zeros(n, np.int64), np.arange(n)
    earlier = np.full((n, max(map(len, paths))), -1, np.int64)
    for k, path in enumerate(paths):
        path = path[path < leaf]
        earlier[k, :len(path)] = path
    # Rows with the same first leaf stand together, so that most known pairs are passed over at once.
    order = np.lexsort((earlier[:, 0], second))
    marked = int(second.sum())
    tiles = [order[k:min(k + COMPARE_ROWS, end)] for begin, end in ((0, n - marked), (n - marked, n))
             for k in range(begin, end, COMPARE_ROWS)]
    for i, own in enumerate(tiles):
        for other in tiles[i:]:
            if marked and second[own[0]] == second[other[0]]:
                continue
            firsts = earlier[[own[0], own[-1], other[0], other[-1]], 0]
            if firsts[0] >= 0 and (firsts == firsts[0]).all():
                continue
            close = unit[own] @ unit[other].T >= least_cosine
            a, b = np.nonzero(np.triu(close, 1) if own is other else close)
            if not len(a):
                continue
            a, b = own[a], other[b]
            if (earlier[own, 0] >= 0).any() and (earlier[other, 0] >= 0).any():
                new = np.ones(len(a), bool)
                for column in earlier.T:
                    at = column[a]
                    if (at >= 0).any():
                        new &= ~((at[:, None] == earlier[b]).any(axis=1) & (at >= 0))
                a, b = a[new], b[new]
            labels = merge_labels(labels, a, b)
            links += np.bincount(a, copies[b], n).astype(np.int64)
            links += np.bincount(b, copies[a], n).astype(np.int64)
    return links, labels


def embedding_links(embeddings: DataFrame, least_cosine: float = 0.95, trees: int = 6,
                    leaf_rows: int = 1000, spill: float = 0.02, sample_rows: int = 50_000,
                    seed: int = 11, block_rows: int = 16_384) -> DataFrame:
    """Links and near-duplicate groups of every vector.

    Returns ``vec_id``, ``n_links`` (other vectors found with a cosine of at
    least ``least_cosine``), ``component_id`` (the smallest id reachable by
    links, its own included) and ``kept`` (whether that is its own).  Vectors
    that are NULL, empty, zero or hold a NULL or non-finite component link with
    nothing; so do vectors of different lengths.  Equal vectors are compared
    once and count as linked.  Repeated rows each get a row and link with each
    other.  At most ``sample_rows`` vectors fit the trees.  Leaves of more than
    about ``block_rows`` vectors are compared in blocks of that size.
    """
    spark = embeddings.sparkSession
    vector = F.transform(F.col("embedding").cast("array<double>"), lambda x: x + 0.0)  # no -0.0
    norm = F.aggregate(vector, F.lit(0.0), lambda a, x: a + x * x)
    sound = F.coalesce((norm > 0) & (norm < float("inf")) & ~F.isnan(norm), F.lit(False))
    rows = embeddings.select("vec_id", F.when(sound, vector).alias("v"))
    distinct = (rows.where("v is not null").groupBy("v")
                .agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
                .withColumn("node", F.xxhash64("v")).checkpoint())
    sample = [np.array(r["v"]) for r in distinct.select("v", F.xxhash64(F.lit(seed), "v").alias("h"))
              .orderBy("h").limit(sample_rows).collect()]
    forests, total = {}, distinct.count()
    for size in {len(v) for v in sample}:
        own = np.stack([v / np.linalg.norm(v) for v in sample if len(v) == size]).astype(np.float32)
        rng = np.random.default_rng(seed)
        forests[size] = [fit_tree(own, total * len(own) // len(sample), leaf_rows, spill, rng)
                         for _ in range(trees)]
    forest = spark.sparkContext.broadcast(forests)

    def sort_in(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array(batch.column(0).value_lengths())
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                part = batch.take(pa.array(at))
                values = np.array(part.column(0).flatten()).reshape(-1, size)
                unit = (values / np.linalg.norm(values, axis=1, keepdims=True)).astype(np.float32)
                found_row, found_leaf, found_blocks, first = [], [], [], int(size) << 40
                for tree in forest.value.get(int(size), []):
                    row, leaf = leaves(tree, unit, spill)
                    found_row.append(row)
                    found_leaf.append(leaf + first)
                    found_blocks.append(1 + (tree.rows[leaf] / block_rows).astype(np.int64))
                    first += len(tree.below)
                if not found_row:  # no vector of this length was sampled: one leaf for all
                    found_row, found_leaf = [np.arange(len(at))], [np.full(len(at), first)]
                    found_blocks = [np.ones(len(at), np.int64)]
                row, leaf, blocks = map(np.concatenate, (found_row, found_leaf, found_blocks))
                order = np.lexsort((leaf, row))
                row, leaf, blocks = row[order], leaf[order], blocks[order]
                paths = np.split(leaf, np.flatnonzero(np.diff(row)) + 1)
                own = part.column(1).to_numpy()[row] % blocks
                for other in range(blocks.max()):  # each row meets every block of its leaf
                    now = np.flatnonzero(other < blocks)
                    sent = part.take(pa.array(row[now]))
                    yield pa.record_batch(
                        [pa.array(leaf[now]), pa.array(np.minimum(own[now], other)),
                         pa.array(np.maximum(own[now], other)), pa.array(own[now] > other),
                         sent.column(1), sent.column(2), sent.column(0),
                         pa.array([paths[k] for k in row[now]], pa.list_(pa.int64()))],
                        names=["leaf", "low", "high", "second", "node", "copies", "v", "path"])

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        node, copies = rows["node"].to_numpy(), rows["copies"].to_numpy()
        vectors = np.array(rows["v"].combine_chunks().flatten()).reshape(len(node), -1)
        paths = [np.array(x) for x in rows["path"].to_pylist()]
        low, high = rows["low"][0].as_py(), rows["high"][0].as_py()
        second = rows["second"].to_numpy()
        if low != high and second.all() | ~second.any():  # one of the blocks is empty
            return pa.table({"node": node[:0], "links": copies[:0], "root": node[:0]})
        links, labels = compare_leaf(vectors, copies, paths, rows["leaf"][0].as_py(), least_cosine,
                                     second)
        linked = np.flatnonzero((links > 0) | (labels != np.arange(len(node))))
        return pa.table({"node": node[linked], "links": links[linked], "root": node[labels[linked]]})

    sorted_in = distinct.select("v", "node", "copies").mapInArrow(
        sort_in, "leaf long, low long, high long, second boolean, node long, copies long, "
                 "v array<double>, path array<long>")
    links = sorted_in.groupBy("leaf", "low", "high").applyInArrow(
        compare, "node long, links long, root long").checkpoint()
    nodes = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy(F.col("node").alias("_node")).agg(F.sum("links").alias("links"))
    named = (distinct.select("node", "first_id", "copies")
             .join(nodes.withColumnRenamed("node", "_member"), F.col("node") == F.col("_member"), "left")
             .join(counts, F.col("node") == F.col("_node"), "left")
             .select("node", "first_id", F.coalesce("component", "node").alias("component"),
                     (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("smallest"))
    members = named.join(smallest, "component").select("node", "n_links", "smallest")
    return (rows.select("vec_id", F.when(F.col("v").isNotNull(), F.xxhash64("v")).alias("_v"))
            .join(members, F.col("_v") == F.col("node"), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("smallest", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
