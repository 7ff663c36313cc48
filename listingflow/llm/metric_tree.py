"""Exact search for the vectors with the highest inner products, in M-trees.

Inner products become distances: every vector gets one more component that
brings its length to that of the longest (R), and a query is stretched to the
same length.  The distance between the two is then sqrt(2 R^2 - 2 q.x), so the
nearest vectors are those with the highest inner products.

An M-tree is a hierarchy of pages.  Each page entry holds a point, the radius
that covers all below it, and its distance to the page's own centre.  A search
opens pages in the order of the least distance they can offer and stops when
that exceeds the k-th best found.  By the triangle inequality, the stored
distance to the centre rules out most entries without computing their own.

Spark deals the vectors to trees by the nearest of a few centres, sends each
query to those trees whose radius reaches it, and merges the trees' answers.
A tree holds a limited number of vectors, whatever the size of a cluster or
the number of equal vectors: larger groups make several trees.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from listingflow.session import materialize

#: Below this product of two lengths, sums of whole numbers are exact in floating point.
EXACT = 2.0 ** 53


@dataclass
class Node:
    """A page: its entries' points, radii and distances to the centre, and what lies below them."""

    points: np.ndarray
    radii: np.ndarray
    to_centre: np.ndarray
    below: np.ndarray  # pages, or for a leaf the positions of its vectors


class MetricTree:
    """An M-tree over vectors ``points``, scored by inner products of their first components."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, length: float, page: int = 128, seed: int = 0):
        order = np.lexsort((ids, *vectors.T))  # equal vectors stand together, smallest id first
        vectors, ids = vectors[order], ids[order]
        first = np.ones(len(ids), bool)
        first[1:] = (vectors[1:] != vectors[:-1]).any(1)
        self.vectors, self.ids, self.length = vectors[first], ids, length
        self.starts = np.append(np.flatnonzero(first), len(ids))
        points = lifted(self.vectors, length)
        rng = np.random.default_rng(seed)
        entries = [np.arange(len(points)), points, np.zeros(len(points))]
        while True:
            nodes, centres, radii = self._pages(*entries, page, rng)
            if len(nodes) == 1:
                self.root, self.centre = nodes[0], centres[0]
                return
            entries = [np.array(nodes, object), centres, radii]

    @staticmethod
    def _pages(below, points: np.ndarray, radii: np.ndarray, page: int, rng) -> tuple[list, np.ndarray, np.ndarray]:
        """Groups entries around randomly chosen ones into pages of at most ``page``."""
        n_centres = 1 if len(points) <= page else 2 * -(-len(points) // page)
        centres = points[rng.choice(len(points), n_centres, replace=False)]
        nearest, distance = closest(points, centres)
        order = np.lexsort((distance, nearest))
        cuts = np.flatnonzero(np.diff(nearest[order], prepend=-1))
        nodes, chosen, covered = [], [], []
        for start, stop in zip(cuts, np.append(cuts[1:], len(order))):
            for a in range(start, stop, page):  # a crowded centre gets several pages
                own = order[a:min(a + page, stop)]
                to_centre = np.linalg.norm(points[own] - centres[nearest[own[0]]], axis=1)
                nodes.append(Node(points[own], radii[own], to_centre, below[own]))
                chosen.append(centres[nearest[own[0]]])
                covered.append((to_centre + radii[own]).max())
        return nodes, np.array(chosen), np.array(covered)

    def search(self, query: np.ndarray, own_id: int, k: int, least: float = -np.inf) -> list[tuple[int, int]]:
        """The ``k`` best (score, id), ties to smaller ids, without ``own_id`` and scores under ``least``."""
        target = stretched(query, self.length)
        slack = 1e-6 * self.length + 1e-9  # rounding of distances must never hide an answer
        scale = self.length / (np.linalg.norm(query) or 1.0)

        def reach(score: float) -> float:
            return np.inf if score == -np.inf else np.sqrt(max(2 * self.length ** 2 - 2 * scale * score, 0.0) + slack * self.length) + slack

        found: list[tuple[int, int]] = []
        bound = reach(least)
        queue = [(0.0, 0, self.root, float(np.linalg.norm(target - self.centre)))]
        n = 1
        while queue:
            nearest, _, node, to_centre = heapq.heappop(queue)
            if nearest > bound:
                break
            open_ = np.flatnonzero(np.abs(to_centre - node.to_centre) - node.radii <= bound)
            if not len(open_):
                continue
            if isinstance(node.below[0], Node):
                distance = np.linalg.norm(node.points[open_] - target, axis=1)
                for i, d in zip(open_, distance):
                    if (at_least := max(d - node.radii[i], 0.0)) <= bound:
                        heapq.heappush(queue, (at_least, n, node.below[i], d))
                        n += 1
                continue
            at = node.below[open_]
            scores = products(self.vectors[at], query, self.length)
            for i, score in zip(at, scores):
                if score >= least:
                    ids = self.ids[self.starts[i]:self.starts[i + 1]][:k + 1]
                    found += [(int(score), int(x)) for x in ids if x != own_id]
            if len(found) >= k:
                found = sorted(found, key=lambda f: (-f[0], f[1]))[:k]
                least = max(least, found[-1][0])
                bound = reach(least)
        return sorted(found, key=lambda f: (-f[0], f[1]))[:k]


def lifted(vectors: np.ndarray, length: float) -> np.ndarray:
    """Vectors with one more component, which brings them to ``length``."""
    rest = np.sqrt(np.maximum(length ** 2 - (vectors ** 2).sum(1), 0.0))
    return np.column_stack([vectors, rest])


def stretched(query: np.ndarray, length: float) -> np.ndarray:
    return np.append(query * (length / (np.linalg.norm(query) or 1.0)), 0.0)


def closest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each point the nearest centre and its distance, a few thousand points at a time."""
    nearest, distance = np.zeros(len(points), np.int64), np.zeros(len(points))
    size = (centres ** 2).sum(1) / 2
    for a in range(0, len(points), 4096):
        b = slice(a, a + 4096)
        nearest[b] = (size - points[b] @ centres.T).argmin(1)
        distance[b] = np.linalg.norm(points[b] - centres[nearest[b]], axis=1)
    return nearest, distance


def products(vectors: np.ndarray, query: np.ndarray, length: float) -> np.ndarray:
    """Exact inner products of whole numbers."""
    if length ** 2 < EXACT:
        return vectors @ query
    whole = [int(q) for q in query]
    return np.array([sum(int(v) * q for v, q in zip(row, whole)) for row in vectors], object)


def whole_numbers(vectors: Column, scale: int = 1024) -> Column:
    """floor(scale x component) for each component, as doubles."""
    return F.transform(vectors, lambda x: F.floor(x.cast("double") * scale).cast("double"))


def _matrix(packed: pd.Series, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(packed), np.float64).reshape(-1, size)


def top_k(spark: SparkSession, vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding",
          tree_size: int = 50_000, centres: int = 64, sample: int = 4096) -> DataFrame:
    """The ``k`` highest inner products of each query with all other rows.

    ``vectors`` has an integer id and an array of whole numbers.  Rows where
    ``is_query`` holds ask; all rows answer, except those with the query's own
    id.  Returns query_id, rank (from 1), id_col and score, ties to the smaller
    id.  Null ids and vectors, and vectors that hold a null or a number that is
    not finite, take no part.  Shorter vectors count as continued by zeros.
    Rows that repeat an id answer once each; of several queries with one id,
    the vector that comes first asks.

    ``centres`` trees at least are grown around vectors from a ``sample``, chosen by
    hash.  The sample only sets how the work is divided and a first bound for each
    query; all vectors are in the trees, ``tree_size`` at most in each.
    """
    usable = F.col(vector_col).isNotNull() & ~F.exists(vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("asks")).where(F.col("id").isNotNull() & F.coalesce(usable, F.lit(False)))
    size, length = rows.agg(F.max(F.size("vector")), F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))).first()
    answer = f"query_id bigint, rank int, {id_col} bigint, score bigint"
    if not size:
        return spark.createDataFrame([], answer)
    length = float(np.sqrt(length)) * (1 + 1e-12) or 1.0
    rows = rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), size - F.size("vector"))))
    sampled = rows.orderBy(F.xxhash64("id"), "id").limit(sample).select("id", "vector").toPandas()
    points = np.array(sampled["vector"].tolist())
    middles = lifted(np.unique(points, axis=0), length)
    middles = middles[np.random.default_rng(0).permutation(len(middles))[:centres]]
    known = spark.sparkContext.broadcast((points, sampled["id"].to_numpy(), middles))

    def assign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            if len(f):
                found = np.array(f["vector"].tolist())
                nearest, distance = closest(lifted(found, length), known.value[2])
                yield pd.DataFrame({"id": f["id"], "asks": f["asks"], "vector": [v.tobytes() for v in found], "tree": nearest, "distance": distance})

    placed = materialize(spark, rows.mapInPandas(assign, "id bigint, asks boolean, vector binary, tree bigint, distance double"), "vectors")
    groups = placed.groupBy("tree").agg(F.count("*").alias("n"), F.max("distance").alias("radius")).toPandas()  # a row for each centre
    parts = {int(t): -(-int(n) // tree_size) for t, n in zip(groups["tree"], groups["n"])}
    radius = dict(zip(groups["tree"], groups["radius"]))

    def route(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Sends a query to the trees that can hold an answer better than the k-th best of the sample."""
        points, ids, middles = known.value
        trees = np.array(sorted(parts))
        reaches = np.array([radius[t] for t in trees])
        for f in frames:
            if not len(f):
                continue
            queries = _matrix(f["vector"], size)
            for own, query, packed in zip(f["id"], queries, f["vector"]):
                scores = products(points[ids != own], query, length)
                least = float(np.partition(scores, -k)[-k]) if len(scores) >= k else -np.inf
                to_middle = np.linalg.norm(middles[trees] - stretched(query, length), axis=1)
                cosine = least / (np.linalg.norm(query) or 1.0)
                far = np.inf if least == -np.inf else np.sqrt(max(2 * length ** 2 - 2 * length * cosine, 0.0) + 1e-6 * length ** 2)
                near = trees[to_middle - reaches <= far + 1e-6 * length]
                rows = [(int(t), p) for t in near for p in range(parts[int(t)])]
                yield pd.DataFrame({"tree": [t for t, _ in rows], "part": [p for _, p in rows], "id": own, "vector": packed, "least": least})

    asking = placed.where("asks").groupBy("id").agg(F.min("vector").alias("vector"))
    routed = asking.mapInPandas(route, "tree bigint, part bigint, id bigint, vector binary, least double")
    # many queries to one tree are answered in several tasks, each with the tree
    blocks = -(-placed.where("asks").count() // tree_size) or 1
    n_parts = F.element_at(F.create_map(*[F.lit(x) for pair in parts.items() for x in pair]), F.col("tree"))
    stored = placed.select("tree", F.pmod(F.xxhash64("id"), n_parts).alias("part"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "id", "vector")
    routed = routed.withColumn("block", F.pmod(F.hash("id"), F.lit(blocks)))

    def search(key: tuple, asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asked) and len(held):
            tree = MetricTree(_matrix(held["vector"], size), held["id"].to_numpy(), length)
            for own, query, least in zip(asked["id"], _matrix(asked["vector"], size), asked["least"]):
                out += [(own, x, score) for score, x in tree.search(query, own, k, least)]
        return pd.DataFrame(out, columns=["query_id", id_col, "score"])

    keys = ["tree", "part", "block"]
    found = routed.groupBy(*keys).cogroup(stored.groupBy(*keys)).applyInPandas(search, f"query_id bigint, {id_col} bigint, score bigint")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), id_col))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", id_col, "score")
