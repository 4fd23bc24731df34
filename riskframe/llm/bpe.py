"""Byte-level BPE encoding and decoding with numpy matrices.

A text is split by the tokenizer's pattern. Pieces not seen lately are put into
padded matrices of equal-length buckets, one piece to a row. In each round every row
merges its leftmost pair of minimum rank, found by a hashed pair table; rows without a
pair leave the matrix. Ranks are the token ids.

A very long piece would move all its cells in each of its rounds. It is merged alone instead: the
minima of its parts lead to the leftmost pair, and merged cells are only marked.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.common import table, text_bytes

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"
NO_PAIR = np.int32(2**31 - 1)
#: Texts split before their new pieces are encoded, cells of a matrix, and pieces remembered.
CHUNK_ROWS, MATRIX_CELLS, REMEMBERED = 250, 500_000, 200_000
#: Bytes from which a piece is merged alone, and cells of its parts.
LONG_PIECE, PART_CELLS = 1_024, 256


class PairTable:
    """Rank of a pair of token ids, in an open-addressed hash table that is probed for all pairs at once."""

    def __init__(self, pairs: dict[tuple[int, int], int]):
        self.bits = max(4, (4 * len(pairs)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.ranks = np.full(1 << self.bits, NO_PAIR, np.int32)
        keys = np.array([a << 32 | b for a, b in pairs], np.int64)
        ranks = np.fromiter(pairs.values(), np.int32, len(pairs))
        slots = self._slots(keys)
        self.probes = 0
        while len(keys):
            self.probes += 1
            free = self.keys[slots] == -1
            _, first = np.unique(slots, return_index=True)
            placed = np.zeros(len(keys), bool)
            placed[first] = free[first]
            self.keys[slots[placed]], self.ranks[slots[placed]] = keys[placed], ranks[placed]
            keys, ranks, slots = keys[~placed], ranks[~placed], (slots[~placed] + 1) & (len(self.keys) - 1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        slots = self._slots(keys)
        found = np.where(self.keys[slots] == keys, self.ranks[slots], NO_PAIR)
        open_ = np.flatnonzero((found == NO_PAIR) & (self.keys[slots] != -1))
        for _ in range(self.probes - 1):
            if not len(open_):
                break
            slots[open_] = (slots[open_] + 1) & (len(self.keys) - 1)
            there = self.keys[slots[open_]]
            hit = there == keys[open_]
            found[open_[hit]] = self.ranks[slots[open_[hit]]]
            open_ = open_[~hit & (there != -1)]
        return found


class BytePairCodec:
    """Encodes and decodes UTF-8 bytes by the ranks of a ``.tiktoken`` file's lines."""

    def __init__(self, lines: Iterable[bytes], pattern: str = PATTERN):
        self.rank = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(None, lines))}
        self.split = regex.compile(pattern).findall
        self.pairs = PairTable({
            (self.rank[t[:i]], self.rank[t[i:]]): r
            for t, r in self.rank.items() for i in range(1, len(t)) if t[:i] in self.rank and t[i:] in self.rank
        })
        self.bytes_rank = np.array([self.rank[bytes([b])] for b in range(256)], np.int32)
        tokens = [b""] * (max(self.rank.values()) + 1)
        for token, rank in self.rank.items():
            tokens[rank] = token
        self.tokens = tokens
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.flat = np.frombuffer(b"".join(tokens), np.uint8)
        self.known: dict[str, bytes] = {}

    def _merge(self, pieces: list[bytes], width: int) -> list[bytes]:
        """Ids of pieces of at most ``width`` bytes, each as little-endian 32-bit integers."""
        sizes = np.array([len(p) for p in pieces])
        raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(-1, width)
        ids = self.bytes_rank[raw]
        ranks = np.full((len(pieces), width), NO_PAIR, np.int32)
        ranks[:, :-1] = self.pairs(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(pieces), -1)
        ranks[np.arange(width) >= sizes[:, None] - 1] = NO_PAIR
        rows, out, column = np.arange(len(pieces)), [b""] * len(pieces), np.arange(width)
        while len(rows):
            at = ranks.argmin(axis=1)
            every = np.arange(len(rows))
            best = ranks[every, at]
            over = best == NO_PAIR
            if over.any():
                for row, line, size in zip(rows[over], ids[over], sizes[over]):
                    out[row] = line[:size].astype("<u4").tobytes()
                ids, ranks, sizes, rows, at, best = (x[~over] for x in (ids, ranks, sizes, rows, at, best))
                every = np.arange(len(rows))
                if not len(rows):
                    break
            take = np.minimum(column + (column > at[:, None]), width - 1)
            ids, ranks = np.take_along_axis(ids, take, 1), np.take_along_axis(ranks, take, 1)
            ids[every, at] = best
            sizes = sizes - 1
            ranks[every, sizes - 1] = NO_PAIR
            right = at < sizes - 1
            ranks[every[right], at[right]] = self.pairs(ids[every[right], at[right]], ids[every[right], at[right] + 1])
            left = at > 0
            ranks[every[left], at[left] - 1] = self.pairs(ids[every[left], at[left] - 1], ids[every[left], at[left]])
        return out

    def _merge_long(self, piece: bytes) -> bytes:
        """As :meth:`_merge`, for one long piece."""
        size = len(piece)
        ids = self.bytes_rank[np.frombuffer(piece, np.uint8)]
        ranks = np.full(-(-size // PART_CELLS) * PART_CELLS, NO_PAIR, np.int32)
        ranks[: size - 1] = self.pairs(ids[:-1], ids[1:])
        parts = ranks.reshape(-1, PART_CELLS)
        least = parts.min(axis=1)
        ids, before, after = ids.tolist(), list(range(-1, size - 1)), list(range(1, size + 1))
        while (best := least[part := int(least.argmin())]) != NO_PAIR:
            at = part * PART_CELLS + int(parts[part].argmin())
            gone = after[at]
            ids[at], ids[gone], after[at] = int(best), -1, after[gone]
            if after[at] < size:
                before[after[at]] = at
            ranks[gone] = NO_PAIR
            for left in (before[at], at):
                if left >= 0:
                    pair = self.tokens[ids[left]] + self.tokens[ids[after[left]]] if after[left] < size else None
                    ranks[left] = self.rank.get(pair, NO_PAIR)
            for changed in {cell // PART_CELLS for cell in (before[at], at, gone) if cell >= 0}:
                least[changed] = parts[changed].min()
        return np.array([i for i in ids if i >= 0], "<u4").tobytes()

    def _learn(self, pieces: Iterable[str]) -> None:
        buckets: dict[int, list[str]] = {}
        for piece in pieces:
            raw = piece.encode()
            if raw in self.rank:
                self.known[piece] = self.rank[raw].to_bytes(4, "little")
            elif len(raw) >= LONG_PIECE:
                self.known[piece] = self._merge_long(raw)
            else:
                buckets.setdefault(max(4, 1 << (len(raw) - 1).bit_length()), []).append(piece)
        for width, members in buckets.items():
            step = max(1, MATRIX_CELLS // width)
            for at in range(0, len(members), step):
                part = members[at : at + step]
                self.known.update(zip(part, self._merge([p.encode() for p in part], width)))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        split = [self.split(t) for t in texts]
        self._learn({p for pieces in split for p in pieces} - self.known.keys())
        known = self.known.__getitem__
        return [b"".join(map(known, pieces)) for pieces in split]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        at = np.repeat(self.starts[ids] - ends + lengths, lengths)
        return self.flat[at + np.arange(len(at))].tobytes()


@lru_cache(maxsize=2)
def codec(ranks: bytes, pattern: str) -> BytePairCodec:
    """One codec for each Python worker and rank file."""
    return BytePairCodec(ranks.splitlines(), pattern)


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for at in range(0, batch.num_rows, CHUNK_ROWS):
        yield batch.slice(at, CHUNK_ROWS)


def read_ranks(tokenizer_dir: str | None = None, name: str = RANKS_FILE) -> bytes:
    """The rank file's content; the folder defaults to the one that TOKENIZER_DIR names."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode(
    docs: DataFrame, ranks: bytes, text_col: str = "text", out_col: str = "token_ids", pattern: str = PATTERN,
    packed: bool = False, decoded_col: str | None = None,
) -> DataFrame:
    """``docs`` with the ids of ``text_col`` in ``out_col`` (array<int>), replacing a column of that name.

    Whole texts are encoded, special tokens' strings as ordinary text. A null or empty
    text has no ids. Rows keep their order, repeats and other columns. ``packed`` ids are
    binary instead, little-endian unsigned 32-bit integers as training files hold them. With
    ``decoded_col``, the ids are decoded again in the same step, into bytes of that name.
    """
    kept = [c for c in docs.columns if c not in (out_col, decoded_col)]
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"), text_bytes(text_col).alias("text"))
    ranks_sent = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(ranks_sent.value, pattern)
        for part in chain.from_iterable(map(_slices, batches)):
            coded = own.encode([t.decode("utf-8", "replace") for t in part.column(1).to_pylist()])
            offsets = np.cumsum([0] + [len(c) // 4 for c in coded], dtype=np.int32)
            ids = pa.array(coded, pa.binary()) if packed else pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(coded), "<i4")))
            texts = [own.decode(np.frombuffer(c, "<i4")) if decoded_col else None for c in coded]
            yield pa.RecordBatch.from_arrays([part.column(0), ids, pa.array(texts, pa.binary())], ["row", "ids", "decoded"])

    schema = f"row {rows.schema['row'].dataType.simpleString()}, ids {'binary' if packed else 'array<int>'}, decoded binary"
    more = [F.col("decoded").alias(decoded_col)] if decoded_col else []
    return rows.mapInArrow(run, schema).select(*(F.col("row").getField(c).alias(c) for c in kept), F.col("ids").alias(out_col), *more)


def decode(docs: DataFrame, ranks: bytes, ids_col: str = "token_ids", out_col: str = "decoded", pattern: str = PATTERN) -> DataFrame:
    """``docs`` with the bytes of ``ids_col`` in ``out_col`` (binary); null ids give no bytes.

    Bytes, because ids may end within a character. Ids beyond the vocabulary raise.
    """
    kept = [c for c in docs.columns if c != out_col]
    packed = docs.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"), F.coalesce(ids_col, F.array().cast("array<int>")).alias("ids"))
    ranks_sent = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(ranks_sent.value, pattern)
        for part in chain.from_iterable(map(_slices, batches)):
            offsets = part.column(1).offsets.to_numpy()
            ids = part.column(1).values.to_numpy(zero_copy_only=False)
            texts = [own.decode(ids[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.binary())], ["row", "decoded"])

    schema = f"row {packed.schema['row'].dataType.simpleString()}, decoded binary"
    return packed.mapInArrow(run, schema).select(*(F.col("row").getField(c).alias(c) for c in kept), F.col("decoded").alias(out_col))


def token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document: ``doc_id, n_tokens, ids_sha256, decoded_sha256``."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    coded = encode(docs, read_ranks(tokenizer_dir), out_col="ids", packed=True, decoded_col="decoded")
    count = F.floor(F.octet_length("ids") / 4).cast("long")
    return coded.select("doc_id", count.alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
