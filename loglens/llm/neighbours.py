"""Nearest neighbours through low-dimensional stable projections and kd-trees.

Vectors are projected to a few dimensions with Gaussian weights, under which
a projected squared distance over the true one follows a chi-square
distribution. The projected space is cut into regions, and the vectors of a
region are held in a kd-tree. A query first searches its own region, which
bounds how far its neighbours can be. It then visits other regions, leaves and
vectors in the order of their projected distance, until the chi-square test
says that a nearer vector is unlikely to be left.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.tables import stored

# Even, so that the distribution function has a closed form.
PROJECTED = 8
LEAF = 64
# The regions are fitted on about this many projected vectors.
SAMPLE = 20_000
MOST_REGIONS = 4096
# Queries that one task holds at a time.
QUERIES = 100_000


def chi_square(x: float) -> float:
    """P(X <= x) for a chi-square distribution with ``PROJECTED`` degrees of freedom."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(PROJECTED // 2))


def farthest_ratio(certainty: float) -> float:
    """The ratio of projected to true squared distance that is not exceeded with chance ``certainty``."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square(middle) < certainty else (low, middle)
    return high


def weights(dims: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).normal(size=(dims, PROJECTED))


def outside(low: np.ndarray, high: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Squared distances from ``point`` to boxes."""
    return (np.maximum(np.maximum(low - point, point - high), 0) ** 2).sum(axis=1)


class Regions:
    """The projected space halved ``depth`` times at the medians of a sample."""

    def __init__(self, sample: np.ndarray, depth: int):
        self._depth, inner = depth, 2 ** depth
        self._axis, self._cut = np.zeros(inner, int), np.zeros(inner)
        low, high = np.full((2 * inner, PROJECTED), -np.inf), np.full((2 * inner, PROJECTED), np.inf)
        held = {1: sample}
        for node in range(1, inner):
            points = held.pop(node)
            axis = int(np.argmax(np.ptp(points, axis=0))) if len(points) else 0
            cut = float(np.median(points[:, axis])) if len(points) else 0.0
            self._axis[node], self._cut[node] = axis, cut
            for child in (2 * node, 2 * node + 1):
                low[child], high[child] = low[node], high[node]
            high[2 * node, axis] = low[2 * node + 1, axis] = cut
            right = points[:, axis] >= cut
            held[2 * node], held[2 * node + 1] = points[~right], points[right]
        self.low, self.high = low[inner:], high[inner:]

    def locate(self, points: np.ndarray) -> np.ndarray:
        node = np.ones(len(points), int)
        for _ in range(self._depth):
            node = 2 * node + (points[np.arange(len(points)), self._axis[node]] >= self._cut[node])
        return node - 2 ** self._depth


class ProjectionTree:
    """A kd-tree over the projections of one block, searched leaf by leaf.

    ``compared`` counts the vectors whose true distance was computed.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, seed: int):
        self._weights, self._ids, self._vectors, self.compared = weights(vectors.shape[1], seed), ids, vectors, 0
        self._projected = projected = vectors @ self._weights
        leaves, open_ = [], [np.arange(len(ids))]
        while open_:
            rows = open_.pop()
            if len(rows) <= LEAF:
                leaves.append(rows)
                continue
            points = projected[rows]
            axis = int(np.argmax(points.max(axis=0) - points.min(axis=0)))
            order = np.argpartition(points[:, axis], len(rows) // 2)
            open_ += [rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]]
        self._leaves = leaves
        self._low = np.array([projected[rows].min(axis=0) for rows in leaves])
        self._high = np.array([projected[rows].max(axis=0) for rows in leaves])

    def search(self, own_id: int, vector: np.ndarray, k: int, ratio: float, within: float = math.inf) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the ``k`` nearest vectors found, without ``own_id``.

        ``within`` is a distance that ``k`` vectors of other blocks are known to keep.
        """
        point = vector @ self._weights
        reach = outside(self._low, self._high, point)
        order = np.argsort(reach, kind="stable")
        ids, far = np.empty(0, np.int64), np.empty(0)
        at, step = 0, 4
        while at < len(order):
            # Whatever is nearer than the vectors found is unlikely to be projected farther than this.
            limit = ratio * min(within, far[-1] if len(far) == k else math.inf) ** 2
            if reach[order[at]] > limit:
                break
            rows = np.concatenate([self._leaves[i] for i in order[at:at + step]])
            rows = rows[(self._ids[rows] != own_id) & (((self._projected[rows] - point) ** 2).sum(axis=1) <= limit)]
            self.compared += len(rows)
            ids = np.concatenate([ids, self._ids[rows]])
            far = np.concatenate([far, np.sqrt(((self._vectors[rows] - vector) ** 2).sum(axis=1))])
            best = np.lexsort((ids, far))[:k]
            ids, far = ids[best], far[best]
            at, step = at + step, step * 2
        return ids, far


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, certainty: float = 0.96,
                       block_rows: int = 20_000, seed: int = 11, id_column: str = "vec_id",
                       vector_column: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` to every row of ``queries`` by Euclidean distance.

    Both tables have an id and an array of numbers. Every vector is indexed;
    ``certainty`` is the chance with which the stopping test keeps each true
    neighbour. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``
    (the distance in double precision), ties going to the smaller id; a query
    never finds rows of its own id. Rows with a null id, and vectors that are
    null, empty, zero or hold a null or non-finite component, take no part.
    Vectors of different lengths are never compared. With fewer than ``k``
    candidates all are returned; an empty table gives no rows. Of rows that
    repeat an id, each is a candidate, and the least vector is the query.

    Regions with more than ``block_rows`` vectors are divided into several
    blocks by hash. How many regions a query visits depends on the data: few
    where vectors form clusters, most where all lie about equally far apart.
    """
    def usable(df: DataFrame) -> DataFrame:
        numbers = F.col(vector_column).cast("array<double>")
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return (df.select(F.col(id_column).cast("long").alias("id"), numbers.alias("vector"))
                .where(F.col("id").isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists("vector", lambda x: x != 0)))

    def project(found: pd.Series) -> np.ndarray:
        points = np.empty((len(found), PROJECTED))
        lengths = found.map(len).to_numpy()
        for dims in np.unique(lengths):
            points[lengths == dims] = np.stack(found[lengths == dims]) @ weights(dims, seed)
        return points

    def projections(batches):
        for batch in batches:
            yield pd.DataFrame({"point": list(project(batch["vector"]))})

    rows = usable(vectors)
    total = rows.count()
    depth = math.ceil(math.log2(min(MOST_REGIONS, max(1, total / block_rows))))
    sample = rows.sample(min(1.0, SAMPLE / max(total, 1)), seed).select("vector").mapInPandas(projections, "point array<double>") if depth else None
    regions = Regions(np.array([row["point"] for row in sample.collect()]).reshape(-1, PROJECTED) if depth else np.empty((0, PROJECTED)), depth)

    def located(batches):
        for batch in batches:
            yield batch.assign(region=regions.locate(project(batch["vector"])))

    in_region = lambda df: df.mapInPandas(located, "id long, vector array<double>, region int")
    indexed = stored(in_region(rows), "regions")
    # At most one number per region.
    shards = {row["region"]: math.ceil(row["count"] / block_rows) for row in indexed.groupBy("region").count().collect()}
    divided = [F.lit(n) for region, count in shards.items() if count > 1 for n in (region, count)]
    shard_count = F.coalesce(F.try_element_at(F.create_map(*divided), F.col("region")), F.lit(1)) if divided else F.lit(1)
    size = F.size("vector").alias("dims")
    indexed = indexed.select("id", "vector", size, "region", F.pmod(F.xxhash64("id", "vector"), shard_count).cast("int").alias("shard"))
    asked = stored(in_region(usable(queries).groupBy("id").agg(F.min("vector").alias("vector"))), "queries")
    chunks = math.ceil(max(asked.count(), 1) / QUERIES)
    asked = asked.select("id", "vector", size, "region", F.pmod(F.xxhash64("id"), F.lit(chunks)).cast("int").alias("chunk"))
    indexed = indexed.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))))
    ratio = farthest_ratio(certainty)

    def search(held: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(held) and len(wanted):
            tree = ProjectionTree(held["id"].to_numpy(), np.stack(held["vector"]).astype(float), seed)
            for query, vector, within in zip(wanted["id"], wanted["vector"], wanted["within"]):
                ids, far = tree.search(query, np.asarray(vector, float), k, ratio, within)
                found += zip([query] * len(ids), ids.tolist(), far.tolist())
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    def visits(batches):
        """The blocks that may hold neighbours, but for the one searched first."""
        for batch in batches:
            found = []
            for at, (point, home, within) in enumerate(zip(project(batch["vector"]), batch["region"], batch["within"])):
                for region in np.flatnonzero(outside(regions.low, regions.high, point) <= ratio * within ** 2).tolist():
                    found += [(at, region, shard) for shard in range(shards.get(region, 0)) if (region, shard) != (home, 0)]
            places = pd.DataFrame(found, columns=["at", "region", "shard"], dtype="int64")
            yield batch.iloc[places["at"]].assign(region=places["region"].to_numpy(), shard=places["shard"].to_numpy())

    block = ["region", "shard", "dims", "chunk"]
    look = lambda wanted: (indexed.groupBy(*block).cogroup(wanted.groupBy(*block))
                           .applyInPandas(search, "query_id long, vec_id long, score double"))
    first = stored(look(asked.withColumns({"shard": F.lit(0), "within": F.lit(math.inf)})), "home")
    bound = first.groupBy("query_id").agg(F.when(F.count(F.lit(1)) >= k, F.max("score")).otherwise(math.inf).alias("within"))
    bounded = asked.join(bound, asked["id"] == bound["query_id"], "left").select(
        "id", "vector", "dims", "region", "chunk", F.coalesce("within", F.lit(math.inf)).alias("within"))
    others = look(bounded.mapInPandas(visits, "id long, vector array<double>, dims int, region int, chunk int, within double, shard int"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return first.unionByName(others).withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
