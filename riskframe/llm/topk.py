"""Exact top-k inner products over integer vectors, with candidates bucketed by length.

Candidates are ordered by length and cut into blocks. A first pass over the block of
longest vectors gives every query a score that its k-th best cannot fall below. Against
each other block that score becomes a cosine: above 1 the block is skipped, when high a
single coordinate rules candidates out, else their length does. What remains is
multiplied out, so nothing depends on the pruning but the time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.llm.common import stored, table

#: Vectors in a block of candidates and of queries.
ITEM_ROWS, QUERY_ROWS = 4_096, 512
#: Local cosine from which a coordinate prunes better than the length.
COORDINATE_FROM = 0.3
#: Relative slack that keeps rounding on the safe side.
SLACK = 1e-9

BLOCK = "block long, longest double, ids binary, vectors binary, width long"


def _blocks(rows_in_block: int):
    """Packs a partition's rows, longest first, into blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, rows_in_block):
                part = batch.slice(at, rows_in_block)
                ids, lists = part.column(0).to_numpy(), part.column(1).to_pylist()
                width = max(map(len, lists))
                vectors = np.zeros((len(lists), width), np.int64)
                for row, values in zip(vectors, lists):
                    row[: len(values)] = values
                yield pa.RecordBatch.from_pydict({
                    "block": [int(ids[0])], "longest": [float(part.column(2)[0].as_py())],
                    "ids": [ids.tobytes()], "vectors": [vectors.tobytes()], "width": [width],
                })

    return run


def _unpack(ids: bytes, vectors: bytes, width: int) -> tuple[np.ndarray, np.ndarray]:
    own = np.frombuffer(ids, np.int64)
    return own, np.frombuffer(vectors, np.int64).reshape(len(own), width)


def _products(items: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact integer products; doubles are exact and faster while sums stay below 2^53."""
    items, query = items[:, : len(query)], query[: items.shape[1]]
    if np.abs(items).max(initial=0) * float(np.abs(query).max(initial=0)) * max(1, len(query)) < 2**53:
        return (items.astype(np.float64) @ query.astype(np.float64)).astype(np.int64)
    return items @ query


def _best(k: int, with_bounds: bool):
    """Each query's k best of a block, at or above its bound."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                queries, vectors = _unpack(row["q_ids"], row["q_vectors"], row["q_width"])
                ids, items = _unpack(row["ids"], row["vectors"], row["width"])
                bounds = np.frombuffer(row["bounds"], np.float64) if with_bounds else np.full(len(queries), -np.inf)
                lengths = np.sqrt((items.astype(np.float64) ** 2).sum(axis=1))
                unit = items / np.maximum(lengths, 1e-300)[:, None]
                out: list[tuple[np.ndarray, ...]] = []
                for query, vector, bound in zip(queries, vectors, bounds):
                    near = _survivors(vector.astype(np.float64), bound, lengths, unit)
                    near = near[ids[near] != query]
                    scores = _products(items[near], vector)
                    best = np.lexsort((ids[near], -scores))[:k]
                    best = best[scores[best] >= bound]
                    out.append((np.full(len(best), query), ids[near][best], scores[best]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["query_id", "vec_id", "score"])

    return run


def _survivors(query: np.ndarray, bound: float, lengths: np.ndarray, unit: np.ndarray) -> np.ndarray:
    """Rows of a block whose product with the query may reach the bound."""
    own = np.sqrt((query**2).sum())
    longest = lengths.max(initial=0)
    if bound <= 0 or own == 0 or longest == 0:
        return np.arange(len(lengths)) if bound <= 0 else np.arange(0)
    cosine = bound * (1 - SLACK) / (own * longest)
    if cosine > 1:
        return np.arange(0)
    if cosine < COORDINATE_FROM:
        return np.flatnonzero(lengths * own >= bound * (1 - SLACK))
    focus = int(np.abs(query[: unit.shape[1]]).argmax())
    part = query[focus] / own
    spread = np.sqrt(max(0.0, (1 - part**2) * (1 - cosine**2))) + SLACK
    values = unit[:, focus]
    # Beyond these limits the other coordinates cannot lift the cosine to the threshold.
    low = part * cosine - spread if -part < cosine else -1.0
    high = part * cosine + spread if part < cosine else 1.0
    return np.flatnonzero((values >= low - SLACK) & (values <= high + SLACK))


def top_products(vectors: DataFrame, is_query, k: int, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 256) -> DataFrame:
    """The k highest inner products of each query with all other rows.

    Components become ``floor(scale * x)``. ``is_query`` is a condition on ``id_col``.
    Returns ``query_id, rank, vec_id, score``; ties go to the smaller id, and a query with
    fewer candidates gets all. Rows whose id or vector is null, or whose vector holds a
    null or non-finite component, take no part. Vectors of unequal width count as padded
    with zeros. A repeated id's rows are candidates of each other's queries never, of
    other queries each.
    """
    value = F.col(vector_col).cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = (
        vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull()).where(finite)
        .select(F.col(id_col).cast("long").alias("id"), F.transform(value, lambda x: F.floor(x * scale)).alias("vector"))
        .withColumn("length", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)))
    )
    items = stored(
        rows.repartitionByRange(F.desc("length"), "id").sortWithinPartitions(F.desc("length"), "id").mapInArrow(_blocks(ITEM_ROWS), BLOCK),
        "vector-blocks",
    )
    # Stored, because the ranges are drawn from a sample and would cut other blocks each time.
    queries = stored(
        rows.where(is_query).repartitionByRange(F.desc("length"), "id").mapInArrow(_blocks(QUERY_ROWS), BLOCK)
        .select(F.col("block").alias("q_block"), F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors"), F.col("width").alias("q_width")),
        "query-blocks",
    )
    found = "query_id long, vec_id long, score long"
    # One block of at most ITEM_ROWS vectors is sent to all queries.
    longest = F.broadcast(items.orderBy(F.desc("longest"), "block").limit(1).withColumn("slot", F.lit(0)))
    first = queries.withColumn("slot", F.lit(0)).join(longest, "slot").mapInArrow(_best(k, False), found)
    bounds = first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).cast("double").alias("bound"))

    slots = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounded = _with_bounds(queries, bounds).withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(slots - 1))))
    pairs = items.withColumn("slot", F.pmod(F.xxhash64("block"), F.lit(slots)).cast("int")).join(bounded, "slot")
    best = pairs.mapInArrow(_best(k, True), found)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _with_bounds(queries: DataFrame, bounds: DataFrame) -> DataFrame:
    """Query blocks with their queries' bounds, in the order of ``q_ids``; no bound is minus infinity."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own = np.frombuffer(ids, np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(own), block)), pa.array(np.arange(len(own))), pa.array(own)], ["q_block", "at", "query_id"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [np.array(b, np.float64).tobytes() for b in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], ["q_block", "bounds"])

    each = queries.select("q_block", "q_ids").mapInArrow(spread, "q_block long, at long, query_id long")
    listed = (
        each.join(bounds, "query_id", "left").groupBy("q_block")
        .agg(F.transform(F.sort_array(F.collect_list(F.struct("at", F.coalesce("bound", F.lit(float("-inf"))).alias("bound")))), lambda x: x["bound"]).alias("bounds"))
    )
    return queries.join(listed.mapInArrow(pack, "q_block long, bounds binary"), "q_block")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 highest integer products of every 50th vector with all others."""
    return top_products(table(spark, data_dir, "embeddings"), F.col("id") % 50 == 0, k=5)
