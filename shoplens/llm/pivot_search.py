"""Exact nearest vectors by inner product, from an index of distances to pivots.

Every vector is keyed by its nearest pivot and its distance from it.  In that order the vectors are cut
into annuli: up to ``ANNULUS`` neighbours in distance around one pivot.  For a query ``q`` at distance ``d``
from the pivot, the triangle inequality keeps all vectors of an annulus ``[low, high]`` at least
``max(d - high, low - d)`` away, and ``2 q.x = |q|^2 + |x|^2 - |q - x|^2`` turns that into the highest
inner product the annulus can hold.  A query visits annuli from the most promising on, and leaves
out those that cannot reach its list.

Queries and annuli meet in a grid of tasks, each with a bounded share of both, so neither is ever
broadcast or collected.  The pivots are a bounded sample; the index holds every vector.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.common import stored

PIVOTS, ANNULUS = 64, 2048
# Annuli, of data and of queries, that one task of the grid compares.
SHARE = 32
SCALE, LIMIT = 256, 2 ** 31 - 1

KEYED = "row bigint, vec_id bigint, is_query boolean, pivot int, distance double, components binary"
ANNULI = "pivot int, low double, high double, longest double, rows binary, ids binary, components binary"
FOUND = "query_row bigint, query_id bigint, vec_id bigint, row bigint, score bigint"


def whole_numbers(vectors: pa.Array, dims: int) -> np.ndarray:
    """``floor(SCALE * x)`` of every component, one row for each vector, shorter ones filled with zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    out = np.zeros((len(vectors), dims))
    out[np.arange(dims) < sizes[:, None]] = np.clip(np.floor(flat * SCALE), -LIMIT, LIMIT)
    return out


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole-numbered rows, exact; beyond 64 bits the limit of a long."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    for limit, kind in ((2 ** 24, np.float32), (2 ** 53, np.float64), (2 ** 63, np.int64)):
        if most < limit:
            return (a.astype(kind) @ b.astype(kind).T).astype(np.int64)
    exact = a.astype(np.int64).astype(object) @ b.astype(np.int64).astype(object).T
    return np.clip(exact, 1 - 2 ** 63, 2 ** 63 - 1).astype(np.int64)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances between the rows of two matrices."""
    squares = (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T)
    return np.sqrt(np.maximum(squares, 0))


def key_by_pivot(pivots: np.ndarray):
    """Task: name each vector's nearest pivot and its distance from it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = whole_numbers(batch["embedding"], pivots.shape[1])
            apart = distances(values, pivots)
            nearest = apart.argmin(1) if len(values) else np.zeros(0, int)
            yield pa.RecordBatch.from_pydict({
                "row": batch["row"], "vec_id": batch["vec_id"], "is_query": batch["is_query"],
                "pivot": pa.array(nearest, pa.int32()), "distance": apart[np.arange(len(values)), nearest],
                "components": pa.array([v.tobytes() for v in values.astype(np.int32)], pa.binary())})
    return run


def cut_annuli(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task: pack a sorted partition into annuli of one pivot and at most ``ANNULUS`` vectors."""
    def packed(pivot: int, part: pa.RecordBatch) -> dict:
        ids, rows = part["vec_id"].to_numpy(), part["row"].to_numpy()
        order = np.lexsort((rows, ids))         # by id, so that ties are found in order
        parts = part["components"].to_pylist()
        values = np.frombuffer(b"".join(parts), np.int32).reshape(len(ids), -1)[order]
        apart = part["distance"].to_numpy()
        return {"pivot": pivot, "low": float(apart.min()), "high": float(apart.max()),
                "longest": float((values.astype(float) ** 2).sum(1).max()), "rows": rows[order].tobytes(),
                "ids": ids[order].tobytes(), "components": values.tobytes()}

    schema = pa.schema([("pivot", pa.int32()), *((n, pa.float64()) for n in ("low", "high", "longest")),
                        *((n, pa.binary()) for n in ("rows", "ids", "components"))])
    for batch in batches:
        pivots = batch["pivot"].to_numpy()
        starts = np.flatnonzero(np.diff(pivots, prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(pivots)]):
            yield pa.RecordBatch.from_pylist([packed(int(pivots[start]), batch.slice(at, min(ANNULUS, end - at)))
                                              for at in range(start, end, ANNULUS)], schema)


def annuli(keyed: DataFrame) -> DataFrame:
    """The keyed vectors as numbered annuli."""
    order = ["pivot", "distance", "row"]
    cut = keyed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(cut_annuli, ANNULI)
    return cut.withColumn("number", F.xxhash64("rows"))


def unpacked(packs: list[dict], name: str, kind: type) -> np.ndarray:
    return np.concatenate([np.frombuffer(p[name], kind) for p in packs])


def search_cell(pivots: np.ndarray, n: int):
    """Task: the best ``n`` vectors of some annuli for each of some queries."""
    dims = pivots.shape[1]

    def run(cell: pa.Table) -> pa.Table:
        packs = cell.to_pylist()
        asked, rings = [p for p in packs if p["asks"]], [p for p in packs if not p["asks"]]
        if not asked or not rings:
            return pa.table({name: pa.array([], pa.int64()) for name in ("query_row", "query_id", "vec_id", "row", "score")})
        rows, ids = unpacked(asked, "rows", np.int64), unpacked(asked, "ids", np.int64)
        queries = unpacked(asked, "components", np.int32).reshape(len(rows), dims).astype(float)
        apart = distances(queries, pivots)[:, [r["pivot"] for r in rings]]
        low, high, longest = (np.array([r[k] for r in rings]) for k in ("low", "high", "longest"))
        away = np.maximum(np.maximum(apart - high, low - apart), 0)
        size = (queries ** 2).sum(1)[:, None] + longest
        reach = (size - away ** 2) / 2 + 1 + 1e-9 * size        # room for rounding
        # One more than asked for: a query's own row may be among them.
        lowest = np.iinfo(np.int64).min
        best = np.full((3, len(rows), n + 1), lowest)
        for k in np.argsort(-reach.mean(0)):
            open_ = np.flatnonzero(reach[:, k] >= best[0, :, -1])
            ring = {c: np.frombuffer(rings[k][c], t) for c, t in (("rows", np.int64), ("ids", np.int64), ("components", np.int32))}
            vectors = ring["components"].reshape(-1, dims).astype(float)
            for some in np.array_split(open_, len(open_) // ANNULUS + 1):
                scores = products(queries[some], vectors)
                better = scores.max(1, initial=lowest) >= best[0, some, -1]
                some, scores = some[better], scores[better]
                top = np.argsort(-scores, axis=1, kind="stable")[:, :n + 1]
                both = np.concatenate([best[:, some], [np.take_along_axis(scores, top, 1), ring["ids"][top], ring["rows"][top]]], 2)
                order = np.lexsort((both[2], both[1], ~both[0]), axis=1)[:, :n + 1]
                best[:, some] = np.take_along_axis(both, order[None], 2)
        real = (best[0] > lowest) & (best[2] != rows[:, None])
        of = np.nonzero(real)[0]
        return pa.table({"query_row": rows[of], "query_id": ids[of], "vec_id": best[1][real], "row": best[2][real],
                         "score": best[0][real]})
    return run


def highest_products(vectors: DataFrame, asks: Column, n: int = 5) -> DataFrame:
    """For each row of ``vectors (vec_id, embedding)`` that ``asks``, the ``n`` others of highest inner product.

    Components count as ``floor(256 * x)``, within 32 bits.  Returns ``query_id, rank, vec_id, score``; ties
    go to the smaller id, and with fewer other rows all are listed.  Rows without id or vector, and vectors
    with a null or non-finite component, take no part.  Shorter vectors are filled with zeros.  Of rows
    repeated whole, each is a candidate for the others and has its own list.  An empty table gives an
    empty result; other columns are ignored.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.select("vec_id", "embedding", F.coalesce(asks, F.lit(False)).alias("is_query")).filter(
        F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~bad)
    rows = stored(usable.withColumn("row", F.monotonically_increasing_id()), "vectors")
    dims = rows.agg(F.max(F.size("embedding"))).first()[0]
    sample = rows.orderBy(F.xxhash64("vec_id"), "row").limit(PIVOTS).select("embedding").toArrow()["embedding"]
    pivots = whole_numbers(sample.combine_chunks(), dims or 0)
    if not len(pivots):
        return rows.selectExpr("vec_id as query_id", "0 as rank", "vec_id", "0L as score")
    keyed = stored(rows.mapInArrow(key_by_pivot(pivots), KEYED), "keyed-vectors")
    index, queries = stored(annuli(keyed), "annuli"), stored(annuli(keyed.filter("is_query")), "query-annuli")
    across, down = (-(-x.count() // SHARE) for x in (index, queries))
    # Every share of the queries meets every share of the index.
    cells = index.select("*", F.lit(False).alias("asks"), F.pmod("number", F.lit(max(across, 1))).alias("share"),
                         F.explode(F.sequence(F.lit(0), F.lit(max(down, 1) - 1))).alias("group")).unionByName(
        queries.select("*", F.lit(True).alias("asks"), F.pmod("number", F.lit(max(down, 1))).alias("group"),
                       F.explode(F.sequence(F.lit(0), F.lit(max(across, 1) - 1))).alias("share")))
    found = cells.groupBy("group", "share").applyInArrow(search_cell(pivots, n), FOUND)
    order = Window.partitionBy("query_row").orderBy(F.col("score").desc(), "vec_id", "row")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n).select(
        "query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors of highest inner product for every fiftieth id of ``embeddings``."""
    vectors = spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet")
    return highest_products(vectors, F.col("vec_id") % 50 == 0)
