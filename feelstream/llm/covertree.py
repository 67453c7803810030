"""Near-duplicate embeddings: all pairs above a cosine, found with cover trees.

On unit vectors a cosine is a distance. A cover tree holds nested levels of centres with halving
radii: each level's centres are further apart than its radius, and every vector lies within the
radius of one. Two trees are walked together from the top; a pair of nodes is dropped as soon as
their centres are too far apart for any two of their vectors to be close.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feelstream.llm.components import connected_components
from feelstream.llm.tables import written

BLOCK_VECTORS = 2000
_CENTRES_AT_ONCE = 64
_PAIRS_AT_ONCE = 100_000
# Pairs of nodes with more pairs of children than this are compared by one matrix product.
_DENSE = 2_000


@dataclass(frozen=True)
class Level:
    """Nodes of one level: their centres, covering radii, and children as slices of ``below``."""

    centres: np.ndarray
    radii: np.ndarray
    first: np.ndarray
    below: np.ndarray


def cover_tree(points: np.ndarray) -> list[Level]:
    """Levels from the root down to single vectors, for unit vectors."""
    # Each level keeps the centres above it and adds vectors that lie outside all radii.
    n = len(points)
    order, sizes = [0], [1]
    near = points @ points[0]  # product with the nearest centre
    for radius in 2.0 ** np.arange(0, -6, -1):
        limit = 1 - radius**2 / 2
        while len(far := np.flatnonzero(near < limit)[:_CENTRES_AT_ONCE]):
            products, new = points[far] @ points[far].T, []
            for i in range(len(far)):
                if not new or products[i, new].max() < limit:
                    new.append(i)
            order += far[new].tolist()
            np.maximum(near, (points @ points[far[new]].T).max(1), out=near)
        sizes.append(len(order))
    sizes = sorted(set(sizes))
    levels, nodes = [], np.arange(n)  # from the bottom: the nodes that need a parent
    owner = np.arange(n)  # of each vector, among them
    for size in reversed(sizes):
        centres = np.array(order[:size])
        # Nearest centre by the largest product, in slices.
        parent = np.concatenate([(points[nodes[k : k + 1000]] @ points[centres].T).argmax(1) for k in range(0, len(nodes), 1000)])
        owner = parent[owner]
        radii = np.zeros(size)
        np.maximum.at(radii, owner, np.linalg.norm(points - points[centres[owner]], axis=1))
        below = np.argsort(parent, kind="stable")
        first = np.searchsorted(parent[below], np.arange(size + 1))
        levels.append(Level(centres, radii, first, below))
        nodes = centres
    return levels[::-1]


def _expanded(a: np.ndarray, b: np.ndarray, one: Level, two: Level, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of children of each pair of nodes; those within a node of one tree only once."""
    wide = two.first[b + 1] - two.first[b]
    count = (one.first[a + 1] - one.first[a]) * wide
    pair = np.repeat(np.arange(len(a)), count)
    k = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    left, right = k // wide[pair], k % wide[pair]
    once = (left <= right) | (a != b)[pair] if same else slice(None)
    pair, left, right = pair[once], left[once], right[once]
    return one.below[one.first[a][pair] + left], two.below[two.first[b][pair] + right]


def _open_children(
    x: np.ndarray, y: np.ndarray, parents: tuple[Level, Level], nodes: tuple[Level, Level], a: np.ndarray, b: np.ndarray, same: bool, reach: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of children of each pair of nodes that may hold vectors within ``reach`` of each other."""
    (above, beside), (one, two) = parents, nodes
    size = (above.first[a + 1] - above.first[a]) * (beside.first[b + 1] - beside.first[b])
    # Nodes with many children: all products at once, some rows at a time.
    for p, q in zip(a[size > _DENSE], b[size > _DENSE], strict=True):
        left, right = above.below[above.first[p] : above.first[p + 1]], beside.below[beside.first[q] : beside.first[q + 1]]
        columns, rows = y[two.centres[right]].T, max(1, _PAIRS_AT_ONCE * 10 // len(right))
        for k in range(0, len(left), rows):
            some = left[k : k + rows]
            limit = one.radii[some][:, None] + two.radii[right] + reach
            i, j = np.nonzero(x[one.centres[some]] @ columns >= 1 - limit**2 / 2 - 1e-12)
            once = i + k <= j if same and p == q else slice(None)
            yield some[i[once]], right[j[once]]
    # Others a few at a time, so that their children's pairs fit into memory.
    a, b, size = a[size <= _DENSE], b[size <= _DENSE], size[size <= _DENSE]
    cuts = np.flatnonzero(np.diff(np.cumsum(size) // _PAIRS_AT_ONCE)) + 1
    for p, q in zip(np.split(a, cuts), np.split(b, cuts), strict=True):
        p, q = _expanded(p, q, above, beside, same)
        near = np.linalg.norm(x[one.centres[p]] - y[two.centres[q]], axis=1) <= one.radii[p] + two.radii[q] + reach
        yield p[near], q[near]


def close_pairs(x: np.ndarray, y: np.ndarray | None, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of all pairs of unit vectors with at least ``cosine``: within x, or from x to y."""
    same = y is None
    y = x if same else y
    reach = np.sqrt(2 - 2 * cosine) + 1e-9
    trees = [cover_tree(x)]
    trees.append(trees[0] if same else cover_tree(y))
    depth = max(map(len, trees))
    # The shorter tree waits at its root, which is put above itself. Below the last level lie the vectors.
    trees = [
        [Level(t[0].centres, t[0].radii, np.array([0, len(t[0].centres)]), np.arange(len(t[0].centres)))] * (depth - len(t))
        + [*t, Level(np.arange(len(v)), np.zeros(len(v)), np.zeros(0, int), np.zeros(0, int))]
        for t, v in zip(trees, (x, y), strict=True)
    ]
    found: list[tuple[np.ndarray, np.ndarray]] = []
    work = [(0, np.zeros(1, dtype=np.int64), np.zeros(1, dtype=np.int64))]
    while work:
        level, a, b = work.pop()
        if level == depth:
            close = np.einsum("ij,ij->i", x[a], y[b]) >= cosine
            if same:
                close &= a != b
            found.append((a[close], b[close]))
            continue
        parents, nodes = ((trees[0][k], trees[1][k]) for k in (level, level + 1))
        for p, q in _open_children(x, y, parents, nodes, a, b, same, reach):
            work += [(level + 1, p[k : k + _PAIRS_AT_ONCE], q[k : k + _PAIRS_AT_ONCE]) for k in range(0, len(p), _PAIRS_AT_ONCE)]
    return tuple(np.concatenate(side) for side in zip(*found, strict=True)) if found else (np.zeros(0, int),) * 2


def _links(rows: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """Per vector with links here: how many, and the smallest vector it is connected with."""
    rows = rows.sort_values("vec_id", ignore_index=True)
    points = np.stack(rows["embedding"].to_numpy()).astype(np.float64)
    points /= np.abs(points).max(1, keepdims=True)  # squares of tiny or huge components stay finite
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    left = (rows["block"] == rows["block"].min()).to_numpy()
    if left.all():
        a, b = close_pairs(points, None, cosine)
    else:
        a, b = close_pairs(points[left], points[~left], cosine)
        a, b = np.flatnonzero(left)[a], np.flatnonzero(~left)[b]
    copies, n = rows["copies"].to_numpy(), len(rows)
    links = np.bincount(a, copies[b], n) + np.bincount(b, copies[a], n)
    low = np.arange(n)
    while len(a):
        before = low.copy()
        np.minimum.at(low, a, before[b])
        np.minimum.at(low, b, before[a])
        low = low[low]
        if (low == before).all():
            break
    ids, some = rows["vec_id"].to_numpy(), links > 0
    return pd.DataFrame({"a": ids[some], "b": ids[low[some]], "links": links[some].astype(np.int64)})


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """(vec_id, n_links, component_id, kept) per row of ``vectors`` (``vec_id``, ``embedding``, ``label``).

    Two vectors link if their labels are equal and their cosine, in double precision, is at least
    ``cosine``. Rows with a null label, and vectors that are null, empty, zero or hold null or
    non-finite components, link with nothing. ``component_id`` is the smallest ``vec_id``
    reachable by links, ``kept`` marks it. Equal vectors are compared once and count each; repeated
    rows give a row each. Other columns are ignored.

    Each label's vectors are dealt into blocks of about 2,000, and every pair of blocks is one
    group of bounded size, so a label with a third of all vectors spreads over many tasks.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding", "label")
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = F.col("label").isNotNull() & finite & F.exists("embedding", lambda v: v != 0)
    linked = rows.where(usable)
    key = ["label", "embedding"]
    unique = written(linked.where("vec_id is not null").groupBy(*key).agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "vectors")
    kind = ["label", "dimensions"]
    sized = unique.withColumn("dimensions", F.size("embedding"))
    blocks = sized.groupBy(*kind).agg(F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("blocks"))
    own, other = F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = (
        sized.join(blocks, kind)
        .select(*kind, "vec_id", "embedding", "copies", own.alias("block"), other.alias("other"))
        .withColumn("first", F.least("block", "other"))
        .withColumn("second", F.greatest("block", "other"))
    )
    links = written(
        dealt.groupBy(*kind, "first", "second").applyInPandas(lambda group: _links(group, cosine), "a long, b long, links long"),
        "vector_links",
    )
    counts = links.groupBy(F.col("a").alias("vec_id")).agg(F.sum("links").alias("links"))
    groups = connected_components(links.select("a", "b")).withColumnRenamed("node", "vec_id")
    found = (
        unique.join(counts, "vec_id", "left")
        .join(groups, "vec_id", "left")
        .select(
            *key,
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"),
        )
    )
    alone = rows.where(~F.coalesce(usable, F.lit(False)) | F.col("vec_id").isNull())
    every = linked.where("vec_id is not null").join(found, key).select("vec_id", "n_links", "component_id").union(
        alone.select("vec_id", F.lit(0).cast("long"), F.col("vec_id"))
    )
    return every.withColumn("kept", F.col("vec_id") == F.col("component_id"))
