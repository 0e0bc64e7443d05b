"""Approximate nearest neighbours by inner product, over balanced posting lists.

Centroids cut the vectors into lists of similar length. A vector near the border
between lists is posted to each of them. The centroids are few enough for every
task to hold, linked in a graph in which a search walks from neighbour to
neighbour towards a point. A query reads the lists whose centroids are nearly as
close as the closest, so queries in the middle of a list read few and those
between lists read more.

Inner products don't obey the rules of distance, so each vector gets one more
component that brings all to the same length. The closest vectors are then those
of the largest inner product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclean.llm.text import read
from civiclean.session import materialize

SAMPLE_ROWS = 65_536
LIST_ROWS = 128
# A sample can't tell lists apart by fewer rows than this, which bounds the number of centroids.
LIST_SAMPLE = 8
LINKS = 16
MAX_COPIES = 8
COPY_RATIO = 1.15
READ_RATIO = 2.0
BEAM = 128
BLOCK_ROWS = 4096


@dataclass(frozen=True)
class CentroidGraph:
    """The centroids, a row each, and the numbers of those each is linked to."""

    centroids: np.ndarray
    links: np.ndarray

    def nearest(self, points: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and distances of the ``width`` closest centroids found for each point, closest first."""
        count = len(self.centroids)
        width = min(width, count)
        # Centroids spread over the whole range, so that a walk can start near any point.
        found = np.tile(np.unique(np.linspace(0, count - 1, max(width, LINKS)).astype(int)), (len(points), 1))
        distances = self._distances(points, found)
        visited = np.zeros(found.shape, bool)
        while True:
            order = np.argsort(distances, axis=1, kind="stable")[:, :width]
            found, distances, visited = (np.take_along_axis(a, order, 1) for a in (found, distances, visited))
            open_rows = np.flatnonzero((~visited & np.isfinite(distances)).any(1))
            if not len(open_rows):
                return found, distances
            step = np.argmax(~visited[open_rows], axis=1)
            visited[open_rows, step] = True
            near = self.links[found[open_rows, step]]
            new = np.zeros((len(points), near.shape[1]), found.dtype)
            new[open_rows] = near
            gap = np.full(new.shape, np.inf)
            gap[open_rows] = self._distances(points[open_rows], near)
            gap[(new[:, :, None] == found[:, None, :]).any(2)] = np.inf
            found, distances = np.hstack([found, new]), np.hstack([distances, gap])
            visited = np.hstack([visited, ~np.isfinite(gap)])

    def _distances(self, points: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(0, (points**2).sum(1)[:, None] + (self.centroids**2).sum(1)[numbers]
                                  - 2 * np.einsum("nd,nkd->nk", points, self.centroids[numbers])))


def _split(points: np.ndarray, parts: int, rng: np.random.Generator, rounds: int = 12) -> np.ndarray:
    """The part of each point after k-means."""
    centres = points[rng.choice(len(points), parts, replace=False)]
    for _ in range(rounds):
        part = np.argmin((centres**2).sum(1) - 2 * points @ centres.T, axis=1)
        for i in np.unique(part):
            centres[i] = points[part == i].mean(0)
    return part


def fit_graph(sample: np.ndarray, list_sample: int) -> CentroidGraph:
    """Centroids of parts of ``sample`` with at most about ``list_sample`` points each, linked to their nearest.

    Parts that are too large are split again, which keeps the lists balanced. Equal points can't be split.
    """
    rng, centroids, waiting = np.random.default_rng(11), [], [sample]
    while waiting:
        points = waiting.pop()
        part = _split(points, min(16, -(-len(points) // list_sample)), rng) if len(points) > list_sample else np.zeros(len(points), int)
        if (part == part[0]).all():
            centroids.append(points.mean(0))
        else:
            waiting += [points[part == i] for i in np.unique(part)]
    table = np.array(centroids)
    near = []
    for rows in np.array_split(table, -(-len(table) // 1024)):
        gaps = (table**2).sum(1) - 2 * rows @ table.T
        near.append(np.argsort(gaps, axis=1)[:, 1:LINKS + 1])
    # A few random links keep far parts of the graph within reach.
    return CentroidGraph(table, np.hstack([np.concatenate(near), rng.integers(0, len(table), (len(table), LINKS // 4))]))


def _usable(vectors: DataFrame) -> DataFrame:
    """``id, key, vector`` of the rows that can be compared; repeated rows count once."""
    vector = F.col("embedding").cast("array<double>")
    rows = vectors.where("vec_id is not null").select(F.col("vec_id").cast("long").alias("id"), vector.alias("vector")).where(
        F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0))
    return rows.withColumn("key", F.xxhash64("id", "vector")).dropDuplicates(["key"])


def _placed(vectors: pd.Series, longest: float) -> np.ndarray:
    """The vectors on the unit sphere, with the component that makes up for their length."""
    table = np.stack(vectors.to_list()) / longest
    return np.column_stack([table, np.sqrt(np.maximum(0, 1 - (table**2).sum(1)))])


def _best(entries: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """For each query its ``k`` best entries of one block; equal vectors get equal scores, and smaller ids go first."""
    if not len(entries) or not len(queries):
        return pd.DataFrame(columns=["query_id", "query_key", "id", "key", "score"])
    table, ids, keys = np.stack(entries.vector.to_list()), entries.id.to_numpy(), entries.key.to_numpy()
    asked = np.stack(queries.vector.to_list())
    rough, found = asked @ table.T, []
    slack = 1e-9 * np.abs(asked).sum(1) * np.abs(table).max()
    for row, (query_id, query_key) in enumerate(zip(queries.id, queries.key, strict=True)):
        scores = np.where(keys == query_key, -np.inf, rough[row])
        near = np.flatnonzero(scores >= np.partition(scores, -k)[-k] - slack[row]) if len(scores) > k else np.arange(len(scores))
        near = near[keys[near] != query_key]
        exact = (table[near] * asked[row]).sum(1)
        near_best = np.lexsort((ids[near], -exact))[:k]
        found.append(pd.DataFrame({"query_id": query_id, "query_key": query_key, "id": ids[near][near_best], "key": keys[near][near_best],
                                   "score": exact[near_best]}))
    return pd.concat(found)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: up to ``k`` rows of ``vectors`` for each row of ``queries``, best first.

    Both have ``vec_id`` and ``embedding``. The score is the inner product in double precision; ties go to the smaller
    id. Rows without id or vector, zero vectors, those with null or non-finite components, and those of another length
    than most take no part, on either side. A row is no neighbour of itself. Repeated rows count once.

    Centroids are fitted on a sample of about ``SAMPLE_ROWS`` rows, drawn by hash; every row is indexed.
    """
    spark = vectors.sparkSession
    rows = _usable(vectors)
    widths = rows.groupBy(F.size("vector").alias("width")).agg(F.count(F.lit(1)).alias("n"), F.max(
        F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)).alias("square")).orderBy(F.desc("n"), "width").first()
    if widths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    width, n_rows, longest = widths.width, widths.n, float(np.sqrt(widths.square))
    rows = rows.where(F.size("vector") == width)
    share = min(1.0, SAMPLE_ROWS / n_rows)
    sample = rows.where(F.pmod(F.xxhash64("key"), F.lit(1 << 30)) < share * (1 << 30)).orderBy("key").select("vector").toPandas()
    graph = fit_graph(_placed(sample.vector, longest), max(LIST_SAMPLE, round(LIST_ROWS * share)))

    def post(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                lists, gaps = graph.nearest(_placed(batch.vector, longest), MAX_COPIES)
                chosen = gaps <= COPY_RATIO * gaps[:, :1]
                row, column = np.nonzero(chosen)
                yield batch.iloc[row].assign(list=lists[row, column])

    fields = "id long, vector array<double>, key long, list long"
    posted = materialize(rows.select("id", "vector", "key").mapInPandas(post, fields), "posting-lists")
    counts = posted.groupBy("list").agg(F.count(F.lit(1)).alias("n_entries")).toPandas()
    sizes = np.zeros(len(graph.centroids))
    sizes[counts.list] = counts.n_entries

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                points = np.stack(batch.vector.to_list())
                points = np.column_stack([points / np.linalg.norm(points, axis=1, keepdims=True), np.zeros(len(points))])
                lists, gaps = graph.nearest(points, BEAM)
                before = np.cumsum(sizes[lists], axis=1) - sizes[lists]
                # Lists beyond the ratio are read only while the closer ones may hold too few different rows.
                row, column = np.nonzero((gaps <= READ_RATIO * gaps[:, :1]) | (before < 2 * MAX_COPIES * (k + 1)))
                yield batch.iloc[row].assign(list=lists[row, column])

    asked = materialize(_usable(queries).where(F.size("vector") == width).select("id", "vector", "key").mapInPandas(ask, fields), "list-queries")
    both = posted.withColumn("asks", F.lit(False)).union(asked.withColumn("asks", F.lit(True)))
    part_count = lambda asks: F.ceil(F.count_if(F.col("asks") == asks) / BLOCK_ROWS)
    # One row for each centroid, whose number the sample bounds.
    parts = both.groupBy("list").agg(part_count(False).alias("entry_parts"), part_count(True).alias("query_parts")).where(
        "entry_parts > 0 and query_parts > 0")
    # Every part of a list's entries meets every part of its queries.
    own = lambda count: F.array(F.pmod(F.xxhash64("key"), F.col(count)))
    every = lambda count: F.sequence(F.lit(0).cast("long"), F.col(count) - 1)
    dealt = (both.join(F.broadcast(parts), "list")
             .withColumn("entry_part", F.explode(F.when(F.col("asks"), every("entry_parts")).otherwise(own("entry_parts"))))
             .withColumn("query_part", F.explode(F.when(F.col("asks"), own("query_parts")).otherwise(every("query_parts")))))
    found = dealt.select("list", "entry_part", "query_part", "id", "key", "vector", "asks").groupBy("list", "entry_part", "query_part").applyInPandas(
        lambda block: _best(block[~block.asks], block[block.asks], k), "query_id long, query_key long, id long, key long, score double")
    order = F.array_sort(F.collect_set(F.struct((-F.col("score")).alias("less"), "id", "key")))
    ranked = found.groupBy("query_id", "query_key").agg(F.slice(order, 1, k).alias("best")).select("query_id", F.posexplode("best").alias("place", "hit"))
    return ranked.select("query_id", (F.col("place") + 1).alias("rank"), F.col("hit.id").alias("vec_id"), (-F.col("hit.less")).alias("score"))


def vector_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = read(spark, root, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), 20)
