"""Groups of documents whose sets of word shingles are similar, by an exact prefix join.

Shingles have one global order from rare to frequent. If two sets share enough shingles, the
first few of each (its prefix) share at least one, and prefixes longer by k share k + 1. Each
document chooses how much longer its prefix is: as long as the estimated cost of comparing the
documents found drops by more than the longer lists cost. A pair is compared only if its
prefixes share as many shingles as the less demanding of the two asks for.

The counts behind the order cover all documents. Shingles are dealt by hash, and only those of
two or more documents come back, so that most documents end there: too much of them is theirs
alone. Shingles of a large share of all documents are few, whatever the corpus; they are found
first, ranked by that count and never gathered in one place.

Sets are told apart by 64-bit hashes; equal sets count as one. Families of near copies are first
held against one member of each list. Only documents still in different groups are then paired.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.common import stored, table, text_bytes
from riskframe.llm.components import connected_components

SHINGLE_WORDS = 5
#: Similar from so many hundredths of the union on.
PERCENT = 80
#: A shingle is frequent if so small a part (one in ...) of a task's documents has it, and at least so many.
FREQUENT_PART, FREQUENT_LEAST = 256, 8
#: Frequent shingles that are sent to every task, at most; any others are counted like rare ones.
MAX_FREQUENT = 200_000
#: Text bytes for each bucket of shingles, bytes packed at a time, and words remembered with their hashes.
BUCKET_BYTES, PACK_BYTES, REMEMBERED = 16_000_000, 16_000_000, 500_000
#: Shingles that a pair may be asked to share, at most, and the cost of comparing two documents
#: against that of reading one entry of a list.
MOST_SHARED, COMPARISON = 8, 20
#: Groups are held against one member of each list until a round adds no more links than this, or than this part (one in ...) of all.
FEW_LINKS, FEW_PART = 100, 100

PACKED = ("nodes", "sizes", "lengths", "shingles", "times")
PARITY = ("p0", "p1", "p2", "p3")
FACTOR = np.uint64(0x9E3779B97F4A7C15)


class _Words(dict):
    """Hash of each word, computed when first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def shingles(text: bytes, size: int, words: _Words) -> np.ndarray:
    """Hashes of the distinct shingles of a UTF-8 text, ascending; one of all words if they are fewer."""
    if len(words) > REMEMBERED:
        words.clear()
    # bytes.lower and bytes.split know A-Z and ASCII white space only.
    own = np.fromiter(map(words.__getitem__, text.lower().split()), np.uint64)
    if not len(own):
        return own
    size = min(size, len(own))
    mixed = np.full(len(own) - size + 1, size, np.uint64)
    for k in range(size):
        mixed = (mixed ^ own[k : len(own) - size + 1 + k]) * FACTOR
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray], np.ndarray]]:
    """Batches with the shingles of each document and a hash of each set, 0 for none."""
    words = _Words()
    for batch in batches:
        sets = [shingles(text.as_py(), size, words) for text in batch.column(batch.num_columns - 1)]
        yield batch, sets, np.fromiter((xxhash.xxh64_intdigest(s.tobytes()) if len(s) else 0 for s in sets), np.uint64).view(np.int64)


def _shapes(size: int):
    """``doc_id, n_shingles, node`` of each document, and shingles that many of a task's have."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sets, nodes in _sets(batches, size):
            _, first = np.unique(nodes, return_index=True)
            found, times = np.unique(np.concatenate([np.empty(0, np.uint64), *(sets[i] for i in first)]), return_counts=True)
            often = times >= max(FREQUENT_LEAST, len(first) // FREQUENT_PART)
            lists = [[]] * batch.num_rows
            if batch.num_rows:
                lists[0] = [{"shingle": s, "times": t} for s, t in zip(found[often].view(np.int64).tolist(), times[often].tolist())]
            kind = pa.list_(pa.struct([("shingle", pa.int64()), ("times", pa.int64())]))
            sizes = np.fromiter(map(len, sets), np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes), pa.array(nodes), pa.array(lists, kind)], ["doc_id", "n_shingles", "node", "often"])

    return run


def _packed(part: np.ndarray, nodes: np.ndarray, sizes: np.ndarray, *columns: np.ndarray) -> list[pa.Array]:
    """One row for each part with its nodes, their sizes and shingle counts, and the columns of their shingles.

    The arrays hold a value for each shingle and come sorted by part, then node.
    """
    cuts = np.flatnonzero(np.append(True, part[1:] != part[:-1])[: len(part)])
    first = np.flatnonzero(np.append(True, (part[1:] != part[:-1]) | (nodes[1:] != nodes[:-1]))[: len(part)])
    each_node = (nodes[first], sizes[first], np.diff(first, append=len(part)).astype(np.int32))
    pieces = [(c, first.searchsorted(cuts)) for c in each_node] + [(c, cuts) for c in columns]
    return [pa.array(part[cuts])] + [pa.array([c[i:j].tobytes() for i, j in zip(at, [*at[1:], len(c)])], pa.binary()) for c, at in pieces]


def _unpacked(group: pa.Table) -> list[np.ndarray]:
    """Nodes, sizes and the columns of all shingles of a group of packed rows."""
    types = (np.int64, np.int32, np.int32, np.uint64, np.int64)
    nodes, sizes, lengths, *columns = (np.frombuffer(b"".join(c.to_pylist()), t) for c, t in zip(group.columns[1:], types))
    return [np.repeat(nodes, lengths), np.repeat(sizes, lengths), *columns]


def _dealt(size: int, buckets: int, frequent):
    """All shingles, packed by buckets.

    Frequent shingles go to buckets below 0 that depend on the document instead.
    """

    def pack(sets: dict[int, np.ndarray]) -> pa.RecordBatch:
        sizes = np.fromiter(map(len, sets.values()), np.int32)
        nodes, own = np.repeat(np.fromiter(sets, np.int64), sizes), np.concatenate([*sets.values()])
        common = np.isin(own, frequent.value[0])
        bucket = np.where(common, -1 - nodes % buckets, (own % np.uint64(buckets)).astype(np.int64))
        order = bucket.argsort(kind="stable")
        return pa.RecordBatch.from_arrays(_packed(*(c[order] for c in (bucket, nodes, np.repeat(sizes, sizes), own))), ["part", *PACKED[:-1]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, np.ndarray] = {}
        held = 0
        for _, sets, nodes in _sets(batches, size):
            for node, own in zip(nodes.tolist(), sets):
                if len(own) and node not in waiting:
                    waiting[node] = own
                    held += own.nbytes
                if held >= PACK_BYTES:
                    yield pack(waiting)
                    waiting, held = {}, 0
        if waiting:
            yield pack(waiting)

    return run


def _repeated(buckets: int, frequent):
    """A bucket's shingles that two or more sets have, with their ``times``, packed by a hash of the document."""

    def run(group: pa.Table) -> pa.Table:
        nodes, sizes, own = _unpacked(group)
        # Equal sets may come from several tasks.
        order = np.lexsort((nodes, own))
        nodes, sizes, own = nodes[order], sizes[order], own[order]
        new = np.append(True, own[1:] != own[:-1])
        keep = new | np.append(True, nodes[1:] != nodes[:-1])
        nodes, sizes, own, new = nodes[keep], sizes[keep], own[keep], new[keep]
        if group.column("part")[0].as_py() < 0:
            times = frequent.value[1][frequent.value[0].searchsorted(own)]
        else:
            first = np.flatnonzero(new)
            counts = np.diff(first, append=len(own))
            times = np.repeat(counts, counts)
        several = np.flatnonzero(times > 1)
        slot = nodes[several] % buckets
        order = several[np.lexsort((nodes[several], slot))]
        return pa.table(_packed(np.sort(slot), *(c[order] for c in (nodes, sizes, own, times))), ["part", *PACKED])

    return run


def _gathered(percent: int):
    """``node, size, shingles, times`` of the sets that share enough of their shingles with others.

    The rest have too many shingles of their own to be similar to anything.
    """

    def run(group: pa.Table) -> pa.Table:
        nodes, sizes, own, times = _unpacked(group)
        order = nodes.argsort(kind="stable")
        _, counts = np.unique(nodes, return_counts=True)
        order = order[np.repeat(counts, counts) * 100 >= sizes[order].astype(np.int64) * percent]
        nodes, sizes, own, times = (c[order] for c in (nodes, sizes, own, times))
        first = np.flatnonzero(np.append(True, nodes[1:] != nodes[:-1])[: len(nodes)])
        ends = pa.array(np.append(first, len(nodes)), pa.int32())
        lists = [pa.ListArray.from_arrays(ends, pa.array(c)) for c in (own.view(np.int64), times)]
        return pa.table([pa.array(nodes[first]), pa.array(sizes[first]), *lists], ["node", "size", "shingles", "times"])

    return run


def _prefixes(percent: int):
    """``node, size, asked, prefix``: the shingles to look for partners by, and how many a pair must share.

    Also ``several``, the shingles that other sets have too, and their parity in 4 x 64 cells,
    which tells how many of them two sets do not share at least.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            asked, prefixes, several, parity = [], [], [], []
            for size, own, times in zip(batch.column(1).to_pylist(), batch.column(2), batch.column(3)):
                own, times = own.values.to_numpy(), times.values.to_numpy()
                order = np.lexsort((own, times))
                # Any similar set shares so many.
                least = -(-size * percent // 100)
                # Shingles that no other set has come first in the order, and are left out here.
                ends = size - least + np.arange(1, min(MOST_SHARED, least) + 1) - (size - len(own))
                partners = np.cumsum(times[order] - 1)[ends - 1].astype(np.float64)
                # Whoever shares k shingles takes up k entries of the lists.
                best = int((partners + COMPARISON * partners / np.arange(1, len(ends) + 1)).argmin())
                asked.append(best + 1)
                prefixes.append(own[order][: ends[best]])
                several.append(len(own))
                parity.append(np.packbits(np.bincount(own & 255, minlength=256) & 1).view(np.int64))
            cells = np.array(parity, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(asked, pa.int32()), pa.array(prefixes, pa.list_(pa.int64())), pa.array(several, pa.int32()), *map(pa.array, cells)],
                ["node", "size", "asked", "prefix", "several", *PARITY],
            )

    return run


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose sets are similar, compared shingle by shingle."""
    # Many pairs may have the same b: they meet its set while they are still short.
    with_b = pairs.join(sets.select(F.col("node").alias("b"), F.col("size").alias("b_size"), F.col("shingles").alias("other")), "b")
    both = with_b.join(sets.select(F.col("node").alias("a"), "size", "shingles"), "a")
    shared = F.size(F.array_intersect("shingles", "other")).cast("long")
    return both.where(100 * shared >= percent * (F.col("size") + F.col("b_size") - shared)).select("a", "b")


def _with_groups(index: DataFrame, links: DataFrame | None, turn: int) -> DataFrame:
    """Entries with the group of their node, of those shingles that are in several groups.

    ``head`` is one member of the shingle's list. Each turn ranks all nodes anew to choose it, so
    a node that is not similar to one head meets another.
    """
    if links is None:
        grouped = index.withColumn("group", F.col("node"))
    else:
        roots = connected_components(links).withColumnRenamed("root", "group")
        grouped = index.join(roots, "node", "left").withColumn("group", F.coalesce("group", "node"))
    head = F.min(F.struct(F.xxhash64("node", F.lit(turn)).alias("rank"), "group", "node")).alias("head")
    open_ = grouped.groupBy("shingle").agg(head, F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    return grouped.join(open_.drop("low", "high"), "shingle")


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """Enough of the similar pairs to connect all documents that any of them connect."""
    prefixes = sets.mapInArrow(_prefixes(percent), "node long, size int, asked int, prefix array<long>, several int, " + ", ".join(f"{p} long" for p in PARITY))
    index = stored(prefixes.select("*", F.explode("prefix").alias("shingle")).drop("prefix"), "shingle-index")
    links, n_links = None, 0
    for turn in count():
        entries = _with_groups(index, links, turn).where(F.col("group") != F.col("head.group"))
        shared = entries.groupBy("node", F.col("head.node").alias("head")).count()
        closest = shared.groupBy(F.col("node").alias("a")).agg(F.max_by("head", F.struct("count", "head")).alias("b"))
        found = stored(_similar(closest, sets, percent), "set-links")
        new = found.count()
        links, n_links = found if links is None else stored(links.unionByName(found), "set-links"), n_links + new
        # Every link joins two groups, so this ends.
        if new <= max(FEW_LINKS, n_links // FEW_PART):
            break
    left = stored(_with_groups(index, links, turn + 1).drop("head"), "open-entries")
    x, y = left.alias("x"), left.alias("y")
    apart = (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.node") < F.col("y.node")) & (F.col("x.group") != F.col("y.group"))
    unshared = sum((F.bit_count(F.col(f"x.{p}").bitwiseXOR(F.col(f"y.{p}"))) for p in PARITY), F.lit(0))
    alike = (F.col("x.several") + F.col("y.several") - unshared) * (100 + percent) >= (F.col("x.size") + F.col("y.size")) * (2 * percent)
    asked = F.least(F.first("x.asked"), F.first("y.asked"))
    pairs = x.join(y, apart & alike).groupBy(F.col("x.node").alias("a"), F.col("y.node").alias("b")).agg(F.count("*").alias("n"), asked.alias("asked"))
    return links.unionByName(_similar(pairs.where("n >= asked").select("a", "b"), sets, percent))


def similar_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT,
) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, the ``n_shingles`` of its set, and its ``component_id``.

    Two documents are linked if the shingles they share are at least ``percent`` hundredths of
    those that either has. The component is all that links reach; its id is the smallest
    ``doc_id`` in it. A document with fewer words than a shingle has one of all its words; null
    texts and texts without words have none, are linked with nothing and keep their own id.
    Repeated rows stay repeated, and a null id names a component only if all its ids are null.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_bytes(text_col).alias("text"))
    schema = "doc_id long, n_shingles long, node long, often array<struct<shingle: long, times: long>>"
    shapes = stored(rows.mapInArrow(_shapes(shingle_words), schema), "set-shapes")
    often = shapes.select(F.explode("often").alias("s")).groupBy("s.shingle").agg(F.sum("s.times").alias("times"))
    floor = shapes.count() // FREQUENT_PART
    top = often.where(F.col("times") > floor).orderBy(F.desc("times"), "shingle").limit(MAX_FREQUENT).collect()
    ranked = sorted((r["shingle"] % 2**64, r["times"]) for r in top)
    frequent = spark.sparkContext.broadcast((np.array([s for s, _ in ranked], np.uint64), np.array([t for _, t in ranked], np.int64)))

    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // BUCKET_BYTES)
    packed = ", ".join(f"{c} binary" for c in PACKED)
    dealt = rows.mapInArrow(_dealt(shingle_words, buckets, frequent), "part long, " + packed.removesuffix(", times binary"))
    repeated = dealt.groupBy("part").applyInArrow(_repeated(buckets, frequent), f"part long, {packed}")
    sets = stored(repeated.groupBy("part").applyInArrow(_gathered(percent), "node long, size int, shingles array<long>, times array<long>"), "shared-sets")

    roots = connected_components(_links(sets, percent))
    nodes = shapes.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("first_id"))
    grouped = nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    names = grouped.join(grouped.groupBy("root").agg(F.min("first_id").alias("component_id")), "root").select("node", "component_id")
    named = shapes.drop("often").join(names, "node", "left")
    own = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return named.select("doc_id", "n_shingles", own.alias("component_id"))


def document_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the size of its set of 5-word shingles and its group of similar documents."""
    return similar_groups(table(spark, data_dir, "documents"))
