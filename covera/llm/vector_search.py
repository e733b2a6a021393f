"""Exact top-k inner-product search as a Voronoi join.

Vectors belong to the cell of their nearest pivot.  A cell's pivot, radius and
size bound every score between two cells, so a group of queries is sent only
to cells that can still hold one of its k best matches.  Cells are cut into
blocks, and each pair of blocks is solved by one matrix product.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from covera.llm.tables import batch, written
from covera.sources.tables import read_table

PIVOTS = 64
DATA_BLOCK, QUERY_BLOCK = 4096, 512
_PLACED = pa.schema([("vec_id", pa.int64()), ("cell", pa.int32()), ("away", pa.float64()), ("vector", pa.binary())])
_BLOCK = pa.schema([("cell", pa.int32()), ("part", pa.int32()), ("ids", pa.binary()), ("vectors", pa.binary())])
_FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])
_LARGEST = 2.0 ** 31


def quantised(vector, scale: int) -> np.ndarray | None:
    """floor(scale * x) of each component, or None if the vector takes no part."""
    if vector is None or not len(vector):
        return None
    x = np.floor(np.array(vector, np.float64) * scale)  # a null component becomes NaN
    return x if np.isfinite(x).all() and np.abs(x).max() < _LARGEST else None


def _padded(x: np.ndarray, size: int) -> np.ndarray:
    return np.concatenate((x, np.zeros(size - len(x)))) if len(x) < size else x


def place(vectors: DataFrame, pivots: np.ndarray, scale: int) -> DataFrame:
    """Cell, distance to its pivot and integer components of every usable vector."""
    def run(batches):
        square = (pivots ** 2).sum(1)
        for b in batches:
            for part in (b.slice(i, 2048) for i in range(0, b.num_rows, 2048)):
                rows = [(i, x) for i, v in zip(part.column("vec_id").to_pylist(), part.column("embedding").to_pylist())
                        if (x := quantised(v, scale)) is not None]
                if not rows:
                    continue
                x = np.stack([_padded(v, pivots.shape[1]) for _, v in rows])
                away = square - 2 * x @ pivots.T
                cell = away.argmin(1)
                yield batch({"vec_id": [i for i, _ in rows], "cell": pa.array(cell.astype(np.int32)),
                             "away": pa.array(np.linalg.norm(x - pivots[cell], axis=1)),
                             "vector": [v.astype("<i4").tobytes() for v in x]}, _PLACED)

    return vectors.mapInArrow(run, "vec_id long, cell int, away double, vector binary")


def blocks(placed: DataFrame, parts: DataFrame, most: int) -> DataFrame:
    """Join the vectors of a cell into matrices of at most ``most`` rows."""
    def run(batches):
        key, ids, vectors = None, [], []

        def done():
            return batch({"cell": [key[0]], "part": [key[1]], "ids": [np.array(ids, "<i8").tobytes()],
                          "vectors": [b"".join(vectors)]}, _BLOCK)

        for b in batches:
            for cell, part, i, vector in zip(*(b.column(c).to_pylist() for c in ("cell", "part", "vec_id", "vector"))):
                if ids and (key != (cell, part) or len(ids) == most):
                    yield done()
                    ids, vectors = [], []
                key = (cell, part)
                ids.append(i)
                vectors.append(vector)
        if ids:
            yield done()

    part = F.pmod(F.xxhash64("vec_id", F.lit("part")), "parts").cast("int").alias("part")
    return (placed.join(F.broadcast(parts), "cell").select("cell", part, "vec_id", "vector")
            .repartition("cell", "part").sortWithinPartitions("cell", "part")
            .mapInArrow(run, "cell int, part int, ids binary, vectors binary"))


def needed_cells(pivots: np.ndarray, radius: np.ndarray, size: np.ndarray, query_radius: np.ndarray,
                 k: int) -> list[tuple[int, int]]:
    """(query cell, data cell) pairs that can hold one of a query's k best matches.

    For a query q around pivot p and a vector x around pivot c, q.x differs
    from p.c by at most |p| r_x + r_q (|c| + r_x).  A query is sure of k
    matches above the lowest score of enough cells.
    """
    norm = np.linalg.norm(pivots, axis=1)
    needed = []
    for p in np.flatnonzero(query_radius >= 0):
        middle = pivots @ pivots[p]
        slack = norm[p] * radius + query_radius[p] * (norm + radius) + 1e-6 * (1 + np.abs(middle))
        order = np.argsort(-(middle - slack), kind="stable")
        order = order[size[order] > 0]
        enough = np.flatnonzero(np.cumsum(size[order]) >= k + 1)  # one may be the query itself
        sure = (middle - slack)[order[enough[0]]] if len(enough) else -np.inf
        needed += [(int(p), int(c)) for c in order if (middle + slack)[c] >= sure]
    return needed


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Columns of the k best scores; ties go to the smaller id."""
    if len(scores) > 4 * k:
        at = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    else:
        at = np.arange(len(scores))
    return at[np.lexsort((ids[at], -scores[at]))[:k]]


def solve(pairs: DataFrame, k: int) -> DataFrame:
    """The k best matches of each query within each pair of blocks."""
    def run(batches):
        for b in batches:
            for qi, qv, di, dv in zip(*(b.column(c).to_pylist() for c in ("query_ids", "queries", "ids", "vectors"))):
                qi, di = np.frombuffer(qi, "<i8"), np.frombuffer(di, "<i8")
                q, d = (np.frombuffer(v, "<i4").reshape(len(i), -1) for v, i in ((qv, qi), (dv, di)))
                kind = np.float64  # exact below 2**53, and much faster than integers
                if float(np.abs(q).max(initial=0)) * float(np.abs(d).max(initial=0)) * q.shape[1] >= 2.0 ** 53:
                    kind = np.int64
                scores = (q.astype(kind) @ d.astype(kind).T).astype(np.int64)
                out: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
                for i, row in zip(qi.tolist(), scores):
                    other = np.flatnonzero(di != i) if (di == i).any() else slice(None)
                    ids, found = di[other], row[other]
                    best = _best(found, ids, k)
                    out["query_id"] += [i] * len(best)
                    out["vec_id"] += ids[best].tolist()
                    out["score"] += found[best].tolist()
                yield batch(out, _FOUND)

    return pairs.mapInArrow(run, "query_id long, vec_id long, score long")


def top_matches(vectors: DataFrame, every: int, k: int = 5, scale: int = 256, pivots: int = PIVOTS) -> DataFrame:
    """The k vectors of highest integer inner product for each query.

    ``vectors`` has vec_id and embedding; rows whose vec_id is divisible by
    ``every`` are the queries, and every other usable row is a candidate.
    Vectors that are null or empty, hold null or non-finite components, or
    exceed 32 bits when scaled take no part, nor do rows without id.  Shorter
    vectors count as padded with zeros.  Rows that repeat a vec_id count once.
    Returns query_id, rank (from 1, ties to the smaller vec_id), vec_id, score.
    """
    spark = vectors.sparkSession
    rows = (vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
            .where("vec_id is not null and size(embedding) > 0"))
    width = rows.agg(F.max(F.size("embedding"))).first()[0] or 1
    # The pivots are the usable vectors of lowest hash, a sample of fixed size.
    sample = rows.orderBy(F.xxhash64("vec_id", F.lit("pivot")), "vec_id").limit(2 * pivots).collect()
    usable = [x for r in sample if (x := quantised(r["embedding"], scale)) is not None]
    centers = np.stack([_padded(x, width) for x in usable[:pivots]] or [np.zeros(width)])
    placed = written(place(rows, centers, scale).dropDuplicates(["vec_id"]), "placed-vectors")
    is_query = F.col("vec_id") % every == 0
    radius, size, reach = np.zeros(len(centers)), np.zeros(len(centers)), np.full(len(centers), -1.0)
    for r in placed.groupBy("cell").agg(F.count("*").alias("n"), F.max("away").alias("r"),
                                        F.max(F.when(is_query, F.col("away"))).alias("q")).collect():
        size[r["cell"]], radius[r["cell"]] = r["n"], r["r"]
        reach[r["cell"]] = -1.0 if r["q"] is None else r["q"]
    parts = [(c, int(-(-n // DATA_BLOCK))) for c, n in enumerate(size) if n]
    parts = spark.createDataFrame(parts, "cell int, parts int")
    needed = spark.createDataFrame(needed_cells(centers, radius, size, reach, k), "query_cell int, cell int")
    data = blocks(placed, parts, DATA_BLOCK)
    queries = (blocks(placed.where(is_query), parts, QUERY_BLOCK)
               .select(F.col("cell").alias("query_cell"), F.col("ids").alias("query_ids"),
                       F.col("vectors").alias("queries")))
    sent = (queries.join(F.broadcast(needed), "query_cell").join(F.broadcast(parts), "cell")
            .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    found = solve(sent.join(data, ["cell", "part"]).select("query_ids", "queries", "ids", "vectors"), k)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five best matches for every fiftieth embedding."""
    return top_matches(read_table(spark, base_dir, "embeddings"), every=50)
