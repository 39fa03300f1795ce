"""Exact top-k search by inner product, as a join of Voronoi cells.

Pivots split the data into cells. A cell's summary (its radius around the pivot)
bounds the score that any of its vectors can reach with a query, so after a first
look into its own cell a query goes only to cells that could still hold better
vectors. Large cells are cut into blocks and each meets its queries in blocks,
so that no task holds a whole cell.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalwave.llm.storage import map_batches, stored
from vitalwave.session import ship_package

PIVOTS = 64
#: Vectors, and queries, that meet in one task at a time.
BLOCK_ROWS = 8192


def _assign(pivots: np.ndarray):
    """Add the nearest pivot of each vector and the distance to it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column("vector"), pivots.shape[1])
            squares = np.maximum((vectors**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * vectors @ pivots.T, 0)
            cell = squares.argmin(axis=1)
            away = np.sqrt(squares[np.arange(len(cell)), cell])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell.astype(np.int32)), pa.array(away)], names=[*batch.schema.names, "cell", "away"])

    return run


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return np.asarray(column.flatten(), dtype=float).reshape(-1, width)


def _solve(k: int):
    """The k best vectors of one block for each query of one block."""

    def run(data: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if not len(data) or not len(queries):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
        ids, own = data.vec_id.to_numpy(), queries.query_id.to_numpy()
        order = np.argsort(ids, kind="stable")
        ids, vectors = ids[order], np.stack(data.vector.to_numpy())[order].astype(float)
        out = []
        for first in range(0, len(queries), 256):
            mine = own[first : first + 256]
            # Whole numbers below 2**53 stay exact in floating point.
            scores = np.stack(queries.vector.to_numpy()[first : first + 256]).astype(float) @ vectors.T
            scores[mine[:, None] == ids] = -np.inf
            # Sorting is stable, so of equal scores the smaller id comes first.
            best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
            found = np.take_along_axis(scores, best, 1)
            query = np.repeat(mine, best.shape[1])[np.isfinite(found).ravel()]
            out.append(pd.DataFrame({"query_id": query, "vec_id": ids[best][np.isfinite(found)], "score": found[np.isfinite(found)].astype("int64")}))
        return pd.concat(out)

    return run


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def _join(data: DataFrame, visits: DataFrame, blocks: DataFrame, k: int, query_blocks: int) -> DataFrame:
    """Solve each (cell, block of data, block of queries) by itself.

    visits: query_id, vector, cell. blocks: cell and the number of its data blocks.
    """
    part = F.pmod(F.xxhash64("query_id"), F.lit(query_blocks).cast("long")).cast("int").alias("part")
    asked = visits.join(F.broadcast(blocks), "cell").select("query_id", "vector", "cell", part, F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    needed = F.broadcast(blocks).join(asked.select("cell", "part").distinct(), "cell")
    sent = data.join(needed, "cell").select("vec_id", "vector", "cell", "part", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int").alias("block"))
    # Both sides stem from the same tables; new names for one side's columns tell them apart.
    sent = sent.select([F.col(c).alias(c) for c in sent.columns])
    keys = ["cell", "block", "part"]
    return sent.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(_solve(k), "query_id long, vec_id long, score long")


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, vec_id: str = "vec_id", vector: str = "vector", pivots: int = PIVOTS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The k vectors with the highest inner product for each query, itself excluded.

    vectors: an id and an array of whole numbers. is_query: a condition on the
    column vec_id. Returns query_id, rank (from 1), vec_id and score; ties go to
    the smaller vec_id, and a query gets fewer rows where there are fewer
    vectors. Rows whose id or vector is null, or whose vector holds a null, take
    no part, nor do vectors of another length than the most common one. Rows
    that repeat an id are one vector. Other columns are ignored.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    clean = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<long>").alias("vector"))
    clean = clean.filter(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull()) & (F.size("vector") > 0))
    clean = stored(clean.dropDuplicates(["vec_id"]), "vectors")
    width = clean.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if width is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    clean = clean.filter(F.size("vector") == width["width"])
    # The pivots only shape the cells; any choice of them gives the same result.
    centres = np.array([r["vector"] for r in clean.orderBy(F.xxhash64("vec_id")).limit(pivots).collect()], float)
    data = stored(map_batches(clean, _assign(centres), "vec_id long, vector array<long>, cell int, away double"), "cells")
    # One row a pivot.
    cells = data.groupBy("cell").agg(F.count("*").alias("n"), F.max("away").alias("radius"), F.sum(is_query.cast("long")).alias("queries")).toPandas()
    blocks = spark.createDataFrame([(int(c), max(1, math.ceil(n / block_rows))) for c, n in zip(cells.cell, cells.n, strict=True)], "cell int, blocks int")
    query_blocks = max(1, math.ceil(int(cells.queries.sum()) / block_rows))
    queries = data.filter(is_query).select(F.col("vec_id").alias("query_id"), "vector", F.col("cell").alias("home"))
    first = stored(_best(_join(data, queries.withColumnRenamed("home", "cell"), blocks, k, query_blocks), k), "first_look")
    bar = first.filter(F.col("rank") == k).select("query_id", F.col("score").alias("bar"))
    onward = map_batches(queries.join(bar, "query_id", "left"), _visits(centres, cells.cell.to_numpy(), cells.radius.to_numpy()), "query_id long, vector array<long>, cell int")
    second = _join(data, stored(onward, "visits"), blocks, k, query_blocks)
    both = first.select("query_id", "vec_id", "score").union(second)
    return _best(both, k).select("query_id", "rank", "vec_id", "score")


def _visits(centres: np.ndarray, cells: np.ndarray, radius: np.ndarray):
    """The other cells that could hold a vector at least as good as the query's bar."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column("vector"), centres.shape[1])
            bar = np.array([-np.inf if x is None else x for x in batch.column("bar").to_pylist()])
            reach = vectors @ centres[cells].T + np.sqrt((vectors**2).sum(1))[:, None] * radius * (1 + 1e-9) + 1e-6
            row, column = np.nonzero((reach >= bar[:, None]) & (cells != np.asarray(batch.column("home"))[:, None]))
            taken = pa.array(row)
            yield pa.RecordBatch.from_arrays([batch.column("query_id").take(taken), batch.column("vector").take(taken), pa.array(cells[column].astype(np.int32))], names=["query_id", "vector", "cell"])

    return run
