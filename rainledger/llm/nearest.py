"""Exact search for the highest inner products with a paged M-tree.

Among vectors of integers, a further coordinate gives every stored vector the same length, so the
highest inner products are the smallest Euclidean distances and the triangle inequality holds. Each
page of the tree has a routing vector and a covering radius, and stores how far each of its vectors
is from the routing vector (Ciaccia, Patella and Zezula).

A query visits pages in the order of the least distance that any of their vectors can have, a few at
first and more in each later round. After every round, the distance of its k-th result so far tells
which pages can still hold a better one, and within a page the stored distances leave only a stretch
of vectors to compute. The pages form a single level: their routing vectors are few enough for each
task to compare with directly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rainledger.llm.tables import written

SCALE = 64
PAGE_ROWS = 2000
# Routing vectors at most; a larger part of the data is cut into several pages of equal centre.
MOST_CENTRES = 1024
# Queries that meet a page in one task at most, about.
QUERY_BLOCK = 5000
_SLACK = 1e-6
_FOUND = "query_id long, vec_id long, score long"


def integer_vectors(rows: DataFrame, column: str = "embedding") -> DataFrame:
    """vec_id and vector: floor(64 * x) of each component; rows with null or non-finite ones go."""
    vector = F.transform(F.col(column), lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    finite = F.forall(F.col(column), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    return rows.where(F.col("vec_id").isNotNull() & F.col(column).isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"))


def _matrix(column) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _distances(vectors: np.ndarray, centres: np.ndarray, longest: float, stored: bool) -> np.ndarray:
    """Distance of each vector to each centre, with the further coordinate; a query's is zero."""
    norms, own = (vectors**2).sum(axis=1), (centres**2).sum(axis=1)
    extra = np.sqrt(np.maximum(longest - own, 0))
    other = np.sqrt(np.maximum(longest - norms, 0)) if stored else np.zeros(len(vectors))
    square = norms[:, None] + own - 2 * vectors @ centres.T + (other[:, None] - extra) ** 2
    return np.sqrt(np.maximum(square, 0))


def _assign(centres: np.ndarray, longest: float):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                away = _distances(_matrix(batch.column("vector")), centres, longest, stored=True)
                centre = away.argmin(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(centre), pa.array(away[np.arange(len(batch)), centre])],
                    names=["vec_id", "vector", "centre", "away"])
    return run


def _visits(centres: np.ndarray, longest: float, radii: np.ndarray, start: int, stop: int):
    """The pages from place ``start`` to before ``stop`` in each query's order that can improve its result."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            vectors, kth = _matrix(batch.column("vector")), batch.column("kth").to_numpy(zero_copy_only=False)
            away = _distances(vectors, centres, longest, stored=False)
            least = np.where(radii < 0, np.inf, np.maximum(away - radii, 0))
            bound = np.sqrt(np.maximum((vectors**2).sum(axis=1) + longest - 2 * kth, 0)) + _SLACK
            order = np.lexsort((away, least), axis=1)[:, start:stop]
            near = np.take_along_axis(np.isfinite(least) & (least <= bound[:, None]), order, axis=1)
            rows, places = np.nonzero(near)
            chosen = order[rows, places]
            some = batch.take(pa.array(rows))
            yield pa.RecordBatch.from_arrays(
                [*(some.column(c) for c in ("vec_id", "vector", "kth")), pa.array(bound[rows]), pa.array(chosen), pa.array(away[rows, chosen])],
                names=["vec_id", "vector", "kth", "bound", "centre", "away"])
    return run


def _search(count: int):
    def run(queries: pa.Table, page: pa.Table) -> pa.Table:
        found = []
        if len(page) and len(queries):
            page = page.sort_by("away")
            stored, ids, away = _matrix(page.column("vector")), page.column("vec_id").to_numpy(), page.column("away").to_numpy()
            wanted = zip(*(queries.column(c).to_pylist() for c in ("vec_id", "kth", "bound", "away")), _matrix(queries.column("vector")))
            for query, kth, bound, centre, vector in wanted:
                a, b = np.searchsorted(away, [centre - bound - _SLACK, centre + bound + _SLACK])
                scores, near = stored[a:b] @ vector, ids[a:b]
                some = (near != query) & (scores >= kth)
                scores, near = scores[some], near[some]
                if len(scores) > count:  # ties at the last place stay until ids decide
                    high = scores >= np.partition(scores, -count)[-count]
                    scores, near = scores[high], near[high]
                best = np.lexsort((near, -scores))[:count]
                found.append(np.stack([np.full(len(best), query), near[best], scores[best].astype(np.int64)]))
        rows = np.concatenate(found, axis=1) if found else np.zeros((3, 0), dtype=np.int64)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), rows)))
    return run


def highest_products(vectors: DataFrame, is_query, count: int = 20) -> DataFrame:
    """The ``count`` highest inner products of each query: query_id, rank, vec_id, score.

    ``vectors`` comes from ``integer_vectors``; all have the same number of components. Queries are
    the rows where ``is_query`` holds, and are matched against all rows but those of their own id.
    Ties go to the smaller vec_id. Each row is a result of its own, so a repeated one can appear
    repeatedly; as a query, a repeated vec_id counts once, with its least vector. An empty table gives
    an empty result.
    """
    spark = vectors.sparkSession
    vectors = written(vectors.withColumn("norm", F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)), "vectors")
    rows, longest = vectors.agg(F.count("*"), F.max("norm")).first()
    if not rows:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    vectors = vectors.drop("norm")
    wanted = min(MOST_CENTRES, rows // PAGE_ROWS + 1)
    centres = np.array([r.vector for r in vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(wanted).collect()])
    pages = written(vectors.mapInArrow(_assign(centres, longest), "vec_id long, vector array<double>, centre long, away double"), "pages")
    sizes = pages.groupBy("centre").agg(F.count("*").alias("n"), F.max("away").alias("radius")).collect()
    radii = np.full(len(centres), -1.0)
    parts = np.ones(len(centres), dtype=np.int64)
    for row in sizes:
        radii[row.centre], parts[row.centre] = row.radius, row.n // PAGE_ROWS + 1
    queries = written(vectors.where(is_query).groupBy("vec_id").agg(F.min("vector").alias("vector")), "queries")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best = spark.createDataFrame([], f"{_FOUND}, rank int")
    start, stop = 0, 1
    while start < len(centres):
        kth = best.where(F.col("rank") == count).select(F.col("query_id").alias("vec_id"), F.col("score").cast("double").alias("kth"))
        known = queries.join(kth, "vec_id", "left").withColumn("kth", F.coalesce("kth", F.lit(float("-inf"))))
        visits = known.mapInArrow(_visits(centres, longest, radii, start, stop),
                                  "vec_id long, vector array<double>, kth double, bound double, centre long, away double")
        asked = np.zeros(len(centres), dtype=np.int64)
        for row in visits.groupBy("centre").agg(F.count("*").alias("n")).collect():
            asked[row.centre] = row.n // QUERY_BLOCK + 1
        if not asked.any():  # later pages are further away still
            break
        found = _visited(visits, pages, parts, asked, count)
        best = written(best.drop("rank").unionByName(found).withColumn("rank", F.row_number().over(order))
                       .where(F.col("rank") <= count), f"best_{stop}")
        start, stop = stop, 4 * stop
    return best.select("query_id", "rank", "vec_id", "score")


def _visited(visits: DataFrame, pages: DataFrame, parts: np.ndarray, asked: np.ndarray, count: int) -> DataFrame:
    """What the visits find. A page is cut into ``parts``, and sent to ``asked`` blocks of its visitors."""
    def of_centre(numbers: np.ndarray):
        return F.element_at(F.array(*map(F.lit, numbers.tolist())), F.col("centre").cast("int") + 1)

    def each(numbers: np.ndarray):
        return F.explode(F.sequence(F.lit(0).cast("long"), of_centre(numbers) - 1))

    def dealt(numbers: np.ndarray):
        return F.pmod(F.xxhash64("vec_id"), of_centre(numbers))

    keys = ["centre", "part", "block"]
    visits = visits.withColumn("part", each(parts)).withColumn("block", dealt(asked))
    stored = pages.where(of_centre(asked) > 0).withColumn("part", dealt(parts)).withColumn("block", each(asked))
    return visits.groupBy(*keys).cogroup(stored.groupBy(*keys)).applyInArrow(_search(count), _FOUND)
