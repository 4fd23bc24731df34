"""Hard negatives for contrastive training: rows of another label that score almost like a positive.

Every vector has an angle to each of a few reference directions. By the triangle inequality, the
angle between two vectors is no less than the difference of their angles to a reference and no
more than the sum. The cosines of these limits, times both lengths, bound the vectors' inner
product. Only rows whose bounds overlap a score window of the anchor are multiplied out.

Vectors are packed into blocks by label, nearest reference and angle to it, and carry their
angles along. Each anchor first looks for its best rows of the same label. Their scores set its
windows for rows of other labels. Blocks know the range of their angles, so that blocks which
cannot hold a result for each other are never sent to the same task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm.common import stored

#: Rows whose directions serve as references, and vectors in a block of rows and of anchors.
REFERENCES, ROW_BLOCK, ANCHOR_BLOCK = 16, 4_096, 512
#: What bounds may be off by, in radians and as a share of both lengths; rounding causes far less.
SLACK = 1e-5
#: Anchors whose limits a task remembers from one block to the next.
REMEMBERED = 500_000

#: Packed columns of a block and their types.
PACKED = {"ids": np.int64, "labels": np.int64, "vectors": np.int64, "angles": np.float32}
BLOCK = ", ".join(f"{c} binary" for c in PACKED) + ", first_label long, last_label long, low array<double>, high array<double>, longest double"
BLOCK_COLUMNS = [*PACKED, "first_label", "last_label", "low", "high", "longest"]


def _directions(rows: DataFrame) -> np.ndarray:
    """Unit vectors of a few rows, chosen by a hash of their ids, as wide as the widest vector."""
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    some = rows.where(F.exists("vector", lambda x: x != 0)).orderBy(F.xxhash64("id"), "id", "vector").limit(REFERENCES).collect()
    found = np.zeros((max(1, len(some)), max(1, width)))
    found[0, 0] = 1
    for row, to in zip(some, found):
        to[: len(row["vector"])] = row["vector"]
    return found / np.linalg.norm(found, axis=1)[:, None]


def _padded(lists: pa.Array, width: int) -> np.ndarray:
    """The lists as rows of a matrix, zeros behind the shorter ones."""
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < np.diff(lists.offsets.to_numpy())[:, None]] = lists.flatten().to_numpy()
    return out


def _angles(vectors: np.ndarray, directions: np.ndarray) -> np.ndarray:
    lengths = np.linalg.norm(vectors.astype(np.float64), axis=1)
    # A vector of zeros scores 0 whatever its angles are.
    return np.arccos(np.clip(vectors @ directions.T / np.maximum(lengths, 1e-300)[:, None], -1, 1))


def _near(directions):
    """Rows with their nearest reference and the angle to it, which order them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            angles = _angles(_padded(batch.column(2), directions.value.shape[1]), directions.value)
            near = angles.argmin(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(near, pa.int32()), pa.array(angles.min(axis=1))], ["id", "label", "vector", "near", "angle"])

    return run


def _blocks(directions, rows_in_block: int):
    """Packs the sorted rows of a partition; a fourth column is passed on as ``scores``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, rows_in_block):
                ids, labels, lists, *scores = batch.slice(at, rows_in_block).columns
                labels, vectors = labels.to_numpy(), _padded(lists, directions.value.shape[1])
                angles = _angles(vectors, directions.value)
                packed = (ids.to_numpy(), labels, vectors, angles.astype(np.float32))
                columns = [pa.array([c.tobytes()], pa.binary()) for c in packed]
                longest = np.linalg.norm(vectors.astype(np.float64), axis=1).max()
                columns += [pa.array([v]) for v in (labels.min(), labels.max(), angles.min(axis=0), angles.max(axis=0), longest)]
                columns += [pa.array([s.to_pylist()], pa.list_(pa.list_(pa.int64()))) for s in scores]
                yield pa.RecordBatch.from_arrays(columns, BLOCK_COLUMNS + ["scores"] * len(scores))

    return run


def _unpacked(row: dict, prefix: str = "") -> list[np.ndarray]:
    ids, labels, vectors, angles = (np.frombuffer(row[prefix + c], t) for c, t in PACKED.items())
    return [ids, labels, vectors.reshape(len(ids), -1), angles.reshape(len(ids), -1).astype(np.float64)]


def _products(rows: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Whole-number products; doubles are exact and faster while sums stay below 2^53."""
    if float(np.abs(rows).max(initial=0)) * float(np.abs(anchor).max(initial=0)) * len(anchor) < 2**53:
        return (rows.astype(np.float64) @ anchor.astype(np.float64)).astype(np.int64)
    return rows @ anchor


def _search(k: int, window, same_label: bool):
    """Each anchor's k best rows of a block in each of its windows, which ``window`` makes of its scores."""

    def overlapping(own: np.ndarray, length: float, angles: np.ndarray, lengths: np.ndarray, windows: np.ndarray) -> np.ndarray:
        reach = length * lengths
        upper = np.cos(np.maximum(np.abs(angles - own).max(axis=1) - SLACK, 0)) * reach + SLACK * reach
        beyond = upper >= windows[:, :1]
        # The sum counts up to half a turn, and back from there.
        lower = -np.cos(np.abs(angles + own - np.pi).max(axis=1)) * reach - SLACK * reach
        return np.flatnonzero((beyond & (lower <= windows[:, 1:])).any(axis=0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        limits: dict[int, np.ndarray] = {}
        for row in (row for batch in batches for row in batch.to_pylist()):
            ids, labels, vectors, angles = _unpacked(row)
            lengths = np.linalg.norm(vectors.astype(np.float64), axis=1)
            out = [np.empty((0, 4), np.int64)]
            for anchor, label, vector, own, scores in zip(*_unpacked(row, "a_"), row["scores"]):
                windows = np.array([window(s) for s in scores], np.float64).reshape(-1, 2)
                # Rows below the k-th best of an earlier block are not among the k best of all.
                windows[:, 0] = np.maximum(windows[:, 0], limits.get(anchor, -np.inf))
                near = overlapping(own, float(np.linalg.norm(vector.astype(np.float64))), angles, lengths, windows)
                near = near[((labels[near] == label) == same_label) & (ids[near] != anchor)]
                found = _products(vectors[near], vector)
                for place, (low, high) in enumerate(windows):
                    fit = np.flatnonzero((found >= low) & (found <= high))
                    best = fit[np.lexsort((ids[near[fit]], -found[fit]))[:k]]
                    out.append(np.stack((np.full(len(best), anchor), np.full(len(best), place), ids[near[best]], found[best]), axis=1))
                    if len(best) == k:
                        windows[place, 0] = found[best[-1]]
                limits[anchor] = windows[:, 0]
            if len(limits) > REMEMBERED:
                limits.clear()
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(out).T.copy()], ["anchor_id", "place", "id", "score"])

    return run


def _meeting(rows: DataFrame, anchors: DataFrame, may_meet: Column) -> DataFrame:
    """Pairs of blocks that may hold results, dealt over a grid so that neither side is copied to all tasks."""
    slots = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    across = max(1, round((slots * anchors.count() / max(1, rows.count())) ** 0.5))
    down = -(-slots // across)

    def dealt(blocks: DataFrame, own: str, count: int, other: str, copies: int) -> DataFrame:
        return blocks.withColumn(own, F.pmod(F.xxhash64(blocks.columns[0]), F.lit(count)).cast("int")).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))

    return dealt(rows, "x", down, "y", across).alias("r").join(
        dealt(anchors, "ay", across, "ax", down).alias("a"), (F.col("x") == F.col("ax")) & (F.col("y") == F.col("ay")) & may_meet
    ).select(*PACKED, *(f"a_{c}" for c in PACKED), "scores")


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: int = 256,
) -> DataFrame:
    """For each anchor and each of its best rows of the same label, the best rows of other labels below it.

    ``is_anchor`` is a condition on the columns of ``vectors``. Components become
    ``floor(scale * x)``, and a score is the inner product with the anchor. Negatives score at
    least ``least_percent`` hundredths of the positive and at most as much as it. Returns
    ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``; ties go to
    the smaller id, and whoever has fewer positives or negatives gets all.

    Rows whose id, label or vector is null, or whose vector holds a null or non-finite
    component, take no part. Shorter vectors count as padded with zeros. Rows with the anchor's
    id are never its partners; of several anchors with one id, that with the smallest label and
    vector counts. Other repeated rows are found each.
    """
    value = F.col(vector_col).cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    known = F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull()
    rows = vectors.where(known).where(finite).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
        F.transform(value, lambda x: F.floor(x * scale)).alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    )
    directions = vectors.sparkSession.sparkContext.broadcast(_directions(rows))

    def blocks(own: DataFrame, count: int, *more: str) -> DataFrame:
        near = own.select("id", "label", "vector").mapInArrow(_near(directions), "id long, label long, vector array<long>, near int, angle double")
        order = ["label", "near", "angle", "id"]
        if more:
            near = near.join(own.select("id", *more), "id")
        # Stored, because the ranges are drawn from a sample and would cut other blocks each time.
        packed = near.repartitionByRange(*order).sortWithinPartitions(*order).select("id", "label", "vector", *more)
        schema = BLOCK + ", scores array<array<long>>" * len(more)
        return stored(packed.mapInArrow(_blocks(directions, count), schema), "vector-blocks")

    def anchor_blocks(own: DataFrame) -> DataFrame:
        return blocks(own, ANCHOR_BLOCK, "scores").select(*(F.col(c).alias(f"a_{c}") for c in BLOCK_COLUMNS), "scores")

    found = "anchor_id long, place long, id long, score long"
    all_rows = blocks(rows, ROW_BLOCK)
    anchors = rows.where("is_anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("own")).select("id", "own.*")
    # One window for all scores.
    asking = anchor_blocks(anchors.withColumn("scores", F.array(F.lit(0).cast("long"))))
    one_label = (F.col("first_label") <= F.col("a_last_label")) & (F.col("a_first_label") <= F.col("last_label"))
    best = _meeting(all_rows, asking, one_label).mapInArrow(_search(positives, lambda _: (-np.inf, np.inf), True), found)
    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    best = stored(best.withColumn("place", F.row_number().over(order) - 1).where(F.col("place") < positives), "positives")

    listed = best.groupBy(F.col("anchor_id").alias("id")).agg(F.transform(F.array_sort(F.collect_list(F.struct("place", "score"))), lambda x: x["score"]).alias("scores"))
    asking = anchor_blocks(anchors.join(listed, "id"))
    apart = F.array_max(F.zip_with(F.zip_with("low", "a_high", lambda x, y: x - y), F.zip_with("a_low", "high", lambda x, y: x - y), lambda x, y: F.greatest(x, y)))
    upper = (F.cos(F.greatest(apart - SLACK, F.lit(0.0))) + SLACK) * F.col("longest") * F.col("a_longest")
    least = F.array_min(F.transform("scores", lambda s: F.array_min(s))) * (least_percent / 100)
    several = (F.col("first_label") != F.col("last_label")) | (F.col("a_first_label") != F.col("a_last_label")) | (F.col("first_label") != F.col("a_first_label"))
    close = _meeting(all_rows, asking, several & ((least <= 0) | (upper >= least)))
    close = close.mapInArrow(_search(negatives, lambda s: (-(-s * least_percent // 100), s), False), found)
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "id")
    ranked = close.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    named = best.select("anchor_id", "place", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return ranked.join(named, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
