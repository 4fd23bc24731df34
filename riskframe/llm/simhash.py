"""Near-duplicate documents by 64-bit SimHash, found with meet-in-the-middle ball hashing.

Two fingerprints that differ in at most three bits are linked. Every distinct
fingerprint emits all variants within one bit of itself, half the radius, once for
each of three blocks of bits that are left out of the variant. Documents meet
where their variants are equal. Inside one meeting place the left-out block decides
which members are linked, by look-ups instead of pairs, so thousands of near copies
cost as many steps as there are copies. Each link found is checked by its bit count.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.common import stored, table, text_bytes
from riskframe.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

#: First bit and width of each block.
BLOCKS = ((0, 21), (21, 21), (42, 22))
#: Fingerprints turned into variants at a time; each has about 130.
CHUNK = 2_000


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the word shingles of a UTF-8 text; 0 for a text without words.

    A-Z are lower-cased and words split at ASCII white space, which is what
    ``bytes.lower`` and ``bytes.split`` do. A bit is set if it is set in over half the
    shingles' hashes; repeated shingles count each time.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[s:e], HASH_SEED) for s, e in zip(starts.tolist(), ends[size - 1 :].tolist())),
        np.uint64, len(words) - size + 1,
    )
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 100_000):
        part = hashes[at : at + 100_000]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprints(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["doc_id", "fp"])

    return run


def _variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(block, variant, fp) for every fingerprint, block and bit outside the block."""
    for batch in batches:
        fps = batch.column(0).to_numpy().view(np.uint64)
        for at in range(0, len(fps), CHUNK):
            part = fps[at : at + CHUNK]
            for block, (first, width) in enumerate(BLOCKS):
                inside = np.uint64(((1 << width) - 1) << first)
                flips = np.array([0] + [1 << b for b in range(64) if not first <= b < first + width], np.uint64)
                keys = ((part & ~inside)[:, None] ^ flips).ravel()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(keys), block, np.int8)), pa.array(keys.view(np.int64)), pa.array(np.repeat(part, len(flips)).view(np.int64))],
                    ["block", "variant", "fp"],
                )


def _links_in(block: np.ndarray, variant: np.ndarray, fp: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links among rows sorted by (block, variant).

    Members of a meeting place differ by at most two bits outside the block. Equal
    blocks therefore link them, and so do blocks one bit apart. Three differing bits
    that all lie in the block only meet where both fingerprints equal the variant.
    """
    new = np.ones(len(fp), bool)
    new[1:] = (variant[1:] != variant[:-1]) | (block[1:] != block[:-1])
    several = ~(new & np.append(new[1:], True))
    place = np.cumsum(new)[several].astype(np.uint64)
    block, variant, fp = block[several], variant[several].view(np.uint64), fp[several].view(np.uint64)
    left, right = [fp[:0]], [fp[:0]]
    for k, (first, width) in enumerate(BLOCKS):
        here = block == k
        own = fp[here]
        value = (own >> np.uint64(first)) & np.uint64((1 << width) - 1)
        code = (place[here] << np.uint64(22)) | value
        codes, at, which = np.unique(code, return_index=True, return_inverse=True)
        left.append(own)
        right.append(own[at][which])
        equal = np.flatnonzero(own == (variant[here] | (value << np.uint64(first))))
        equal = equal[np.argsort(code[equal], kind="stable")]
        together = place[here][equal][1:] == place[here][equal][:-1]
        equal = equal[np.append(together, False) | np.append(False, together)] if len(equal) else equal
        triples = [sum(1 << b for b in bits) for bits in combinations(range(width), 3)]
        for of, members, flips in ((codes, own[at], [1 << b for b in range(width)]), (code[equal], own[equal], triples)):
            for flip in flips if len(of) else ():
                other = of ^ np.uint64(flip)
                to = np.minimum(np.searchsorted(of, other), len(of) - 1)
                hit = (of[to] == other) & (other > of)
                left.append(members[hit])
                right.append(members[to[hit]])
    a, b = np.concatenate(left), np.concatenate(right)
    keep = (a != b) & (np.bitwise_count(a ^ b) <= MAX_DISTANCE)
    return a[keep], b[keep]


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links among the sorted rows of a partition; a meeting place is never cut in two."""
    waiting: list[tuple[np.ndarray, ...]] = []
    held = 0

    def out(rows):
        a, b = _links_in(*rows)
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    for batch in batches:
        waiting.append(tuple(c.to_numpy(zero_copy_only=False) for c in batch.columns))
        held += batch.num_rows
        if held >= 1_000_000:
            rows = [np.concatenate(c) for c in zip(*waiting)]
            same = (rows[0] == rows[0][-1]) & (rows[1] == rows[1][-1])
            cut = int(np.argmax(same))
            if cut:
                yield out([c[:cut] for c in rows])
            waiting, held = [tuple(c[cut:] for c in rows)], len(same) - cut
    if held:
        yield out([np.concatenate(c) for c in zip(*waiting)])


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, its ``fp`` and the ``component_id`` of its group.

    The group is everything reachable over links; its id is the smallest ``doc_id`` in
    it. A null text counts as empty, and empty texts (fingerprint 0) are linked like any
    others. Repeated rows stay repeated. A null id never names a group unless all ids in
    it are null. No rows give no rows. ``max_distance`` may only be 3: the blocks and
    look-ups are laid out for it.
    """
    if max_distance != MAX_DISTANCE:
        raise ValueError(f"max_distance must be {MAX_DISTANCE}")
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_bytes(text_col).alias("text"))
    fps = stored(rows.mapInArrow(_fingerprints(shingle_words), "doc_id long, fp long"), "fingerprints")
    distinct = fps.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    links = (
        distinct.select("fp").mapInArrow(_variants, "block byte, variant long, fp long")
        .repartition("block", "variant").sortWithinPartitions("block", "variant")
        .mapInArrow(_links, "a long, b long")
    )
    roots = connected_components(links)
    grouped = distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    names = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(names, "root").select("fp", "component_id")
    return fps.join(named, "fp").select("doc_id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **how) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest id.

    Rows that repeat that id collapse into one. Rows without an id cannot be told apart
    and stay as they are.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, **how)
    keep = groups.where("doc_id = component_id").select(F.col("doc_id").alias(id_col)).distinct()
    known = docs.where(F.col(id_col).isNotNull()).join(keep, id_col, "left_semi").dropDuplicates([id_col])
    return known.unionByName(docs.where(F.col(id_col).isNull())).select(docs.columns)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash group of every document: ``doc_id, fingerprint`` (16 hex digits), ``component_id``."""
    groups = near_duplicate_groups(table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
