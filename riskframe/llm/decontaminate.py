"""Benchmark passages in documents, found by q-gram counts in diagonal bands.

By the q-gram lemma, a passage within ``e`` edits of a benchmark item of length ``m``
shares at least ``m - q + 1 - e * q`` of its q-grams, all on neighbouring diagonals.
Shared q-grams are therefore counted in overlapping bands of diagonals, and only bands
that reach this bound are aligned. Letter case, punctuation and spacing do not count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.common import table, text_bytes

Q = 10
#: Edits allowed for each character of an item.
EDIT_RATE = 0.08
#: Bytes of documents looked at together, and of benchmark text sent to the executors at a time.
CHUNK_BYTES, BLOCK_BYTES = 2_000_000, 8_000_000
TABLE_BITS = 22

PLAIN = np.arange(256, dtype=np.uint8)
PLAIN[:128] = [b if chr(b).isalnum() else 32 for b in range(128)]
GAP = b"\x01" * 64


def normal(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters and digits with single spaces, as bytes, and each byte's place in the UTF-8 text."""
    low = text.lower()
    if len(low) != len(text) or len(low.encode()) != len(text.encode()):
        low = "".join(c.lower() if len(c.lower().encode()) == len(c.encode()) else c for c in text)
    plain = PLAIN[np.frombuffer(low.encode(), np.uint8)]
    space = plain == 32
    keep = ~space
    keep[1:] |= ~space[:-1]
    at = np.flatnonzero(keep)
    return plain[at], at


def _grams(plain: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of Q bytes."""
    if len(plain) < Q:
        return np.empty(0, np.uint64)
    eight = np.ndarray((len(plain) - 7,), "<u8", plain.tobytes(), strides=(1,))
    size = len(plain) - Q + 1
    mixed = eight[:size] * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    mixed += eight[Q - 8 : Q - 8 + size]
    return mixed * np.uint64(0xBF58476D1CE4E5B9)


class Items:
    """Benchmark items with their q-grams, in a sorted list behind a table of hashes."""

    def __init__(self, items: list[tuple[int | None, str]]):
        self.ids, self.texts, grams, places = [], [], [], []
        for item, text in items:
            plain = normal(text)[0].tobytes().strip()
            if len(plain) < Q:
                continue
            own = _grams(np.frombuffer(plain, np.uint8))
            grams.append(own)
            places.append(np.arange(len(own)) | len(self.ids) << 32)
            self.ids.append(item)
            self.texts.append(np.frombuffer(plain, np.uint8))
        length = np.array([len(t) for t in self.texts], np.int64)
        self.edits = np.maximum(1, np.minimum(length * EDIT_RATE, (length - Q) / Q)).astype(np.int64)
        self.least = np.maximum(1, length - Q + 1 - self.edits * Q)
        every = np.concatenate([*grams, np.empty(0, np.uint64)])
        order = np.argsort(every, kind="stable")
        self.grams, self.places = every[order], np.concatenate([*places, np.empty(0, np.int64)]).astype(np.int64)[order]
        self.table = np.zeros(1 << TABLE_BITS, bool)
        self.table[(self.grams >> np.uint64(64 - TABLE_BITS)).astype(np.int64)] = True

    def regions(self, plain: np.ndarray) -> Iterator[tuple[int, int]]:
        """(item, first diagonal) of the bands that share enough q-grams with an item."""
        grams = _grams(plain)
        at = np.flatnonzero(self.table[(grams >> np.uint64(64 - TABLE_BITS)).astype(np.int64)])
        first = np.searchsorted(self.grams, grams[at])
        count = np.searchsorted(self.grams, grams[at], "right") - first
        total = int(count.sum())
        if not total:
            return
        which = np.repeat(first - np.cumsum(count) + count, count) + np.arange(total)
        item, place = self.places[which] >> 32, self.places[which] & 0xFFFFFFFF
        diagonal = np.repeat(at, count) - place + (1 << 31)
        cells, shared = np.unique(item << 33 | diagonal // self.edits[item], return_counts=True)
        # A band is a cell and the next one, so passages with edits never straddle all bands.
        beside = np.append(cells[1:] == cells[:-1] + 1, False)
        band = shared + np.where(beside, np.append(shared[1:], 0), 0)
        item = cells >> 33
        for k in np.flatnonzero(band >= self.least[item]):
            yield int(item[k]), int((cells[k] & ((1 << 33) - 1)) * self.edits[item[k]] - (1 << 31))


def align(item: np.ndarray, text: np.ndarray, width: int, anchored: bool = False) -> tuple[int, int]:
    """Fewest edits that turn ``item`` into a part of ``text``, and where that part ends.

    Only starts and shifts of up to ``width`` are tried. ``anchored`` parts start at 0.
    """
    shift = np.arange(width + 1)
    row = shift.copy() if anchored else np.zeros(width + 1, np.int64)
    padded = np.concatenate((text, np.zeros(max(0, len(item) + width + 1 - len(text)), np.uint8)))
    for i, char in enumerate(item):
        ahead = row + (padded[i : i + width + 1] != char)
        ahead[:-1] = np.minimum(ahead[:-1], row[1:] + 1)
        row = np.minimum.accumulate(ahead - shift) + shift
    best = int(row.argmin())
    return int(row[best]), min(len(text), len(item) + best)


def find_items(items: Items, plain: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """(item, start, end, edits) of the passages in normalised text; overlapping finds count once."""
    last: dict[int, int] = {}
    for item, diagonal in sorted(items.regions(plain), key=lambda x: (x[0], x[1])):
        own, edits = items.texts[item], int(items.edits[item])
        start = max(0, diagonal - edits)
        if start < last.get(item, 0) - len(own) // 2:
            continue
        region = plain[start : diagonal + len(own) + 3 * edits]
        cost, end = align(own, region, 4 * edits)
        if cost <= edits:
            back = align(own[::-1], region[:end][::-1], 2 * edits, anchored=True)[1]
            yield item, start + end - back, start + end, cost
            last[item] = start + end


def find_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, item_id, start, end, edits`` of every benchmark item found in a document.

    ``start`` and ``end`` count characters of the document's text. Null texts and items
    shorter than ten characters match nothing. Repeated rows, of documents or items, are
    reported each. The benchmark may be of any size: it is searched in blocks, each small
    enough for every executor.
    """
    spark = docs.sparkSession
    questions = benchmark.where("text is not null").select(F.col("item_id").cast("long"), "text")
    size = questions.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_bytes(text_col).alias("text"))

    def search(sent):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items = Items(sent.value)
            for batch in batches:
                found = [
                    (batch.column(0)[row].as_py(), items.ids[item], start, end, cost)
                    for row, item, start, end, cost in _search(items, batch.column(1).to_pylist())
                ]
                yield pa.RecordBatch.from_pylist([dict(zip(SCHEMA.names, x)) for x in found], SCHEMA)

        return run

    result = None
    for k in range(blocks):
        part = questions.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k)
        sent = spark.sparkContext.broadcast([(r["item_id"], r["text"]) for r in part.collect()])
        found = rows.mapInArrow(search(sent), "doc_id long, item_id long, start long, end long, edits long")
        result = found if result is None else result.unionByName(found)
    return result


SCHEMA = pa.schema([(n, pa.int64()) for n in ("doc_id", "item_id", "start", "end", "edits")])


def _search(items: Items, texts: list[bytes]) -> Iterator[tuple[int, int, int, int, int]]:
    """(row, item, start, end, edits) for a batch; texts are searched together, with gaps between them."""
    at = 0
    gap = np.frombuffer(GAP, np.uint8)
    while at < len(texts):
        parts, starts, size = [], [], 0
        first = at
        while at < len(texts) and (size < CHUNK_BYTES or at == first):
            plain = normal(texts[at].decode("utf-8", "replace"))[0]
            starts.append(size)
            parts += [plain, gap]
            size += len(plain) + len(gap)
            at += 1
        for item, start, end, cost in find_items(items, np.concatenate(parts)):
            row = int(np.searchsorted(starts, start, "right")) - 1
            text = texts[first + row].decode("utf-8", "replace")
            places = np.append(normal(text)[1], len(text.encode()))
            a, b = (int(places[min(max(0, x - starts[row]), len(places) - 1)]) for x in (start, end - 1))
            raw = text.encode()
            yield first + row, item, len(raw[:a].decode("utf-8", "ignore")), len(raw[: b + 1].decode("utf-8", "ignore")), cost


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **how) -> DataFrame:
    """``docs`` without those that hold a benchmark item; rows without an id stay."""
    found = find_passages(docs, benchmark, id_col, **how).where("doc_id is not null").select(F.col("doc_id").alias(id_col)).distinct()
    return docs.join(found, id_col, "left_anti").select(docs.columns)


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return find_passages(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
