"""Tokens of two tokenizers aligned by the bytes at which they end, with corpus-wide pair counts.

A pair of ids is linked wherever a token of each ends at the same byte. To weigh the links of
one document, the counts of all documents are needed:

1. Each task sorts its pair-document records by second id, then first, and writes them as
   zstd-compressed runs, partitioned by the second id.
2. The runs' pair counts, summed per run, are shuffled by partition and merged with a heap. All
   pairs of a second id follow each other, so its highest count is known when its last pair is.
3. The totals go back over the stored records and add up to each document's figures.

Of two tokens that end together, one's bytes are the end of the other's. A token has no more
endings than bytes, so the pairs number at most the bytes of both vocabularies, however large the
corpus is. That is why their totals may be sent to every task, and why a pair that occurs in
every document costs no task more than one record for each run.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.bpe import PATTERN, read_ranks
from riskframe.llm.common import stored, table, text_bytes

PIECES_FILE = "piece_bpe_32k.model"
#: Partitions of the second ids, links held before they are written as runs, and runs merged at a time.
RADIX, RUN_LINKS, FAN = 64, 2_000_000, 64
LOW = np.int64(2**32 - 1)
FIGURES = ("n_a", "n_b", "n_groups", "n_links")
PACKED = "ids array<long>, " + "".join(f"{f} array<long>, " for f in FIGURES) + "digests array<string>, summed array<binary>, records array<binary>"


class Aligner:
    """Encodes a text with both tokenizers and finds where their tokens end together."""

    def __init__(self, ranks: bytes, model: bytes):
        rank = {base64.b64decode(token): int(r) for token, r in map(bytes.split, filter(None, ranks.splitlines()))}
        self.first = tiktoken.Encoding("first", pat_str=PATTERN, mergeable_ranks=rank, special_tokens={})
        self.first_bytes = [b""] * (max(rank.values()) + 1)
        for token, r in rank.items():
            self.first_bytes[r] = token
        self.second = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.second_bytes = [self._piece(i) for i in range(self.second.get_piece_size())]
        self.first_sizes, self.second_sizes = (np.array([len(t) for t in b], np.int64) for b in (self.first_bytes, self.second_bytes))
        # An id's text inside a group, at the end of its side, and at the end of the group.
        self.texts = [f"{i}{end}".encode() for own in (self.first_bytes, self.second_bytes) for i in range(len(own)) for end in ",|;"]

    def _piece(self, i: int) -> bytes:
        piece = self.second.id_to_piece(i)
        if self.second.is_byte(i):
            return bytes([int(piece[3:-1], 16)])
        return b"" if self.second.is_control(i) else piece.replace("▁", " ").encode()

    def __call__(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None:
        """Both id lists and the places in them of the tokens that end together; None without an alignment."""
        if not text:
            return None
        raw = f" {text}".encode()
        a, b = self.first.encode_ordinary(f" {text}"), self.second.encode(text)
        if b"".join(map(self.first_bytes.__getitem__, a)) != raw or b"".join(map(self.second_bytes.__getitem__, b)) != raw:
            return None
        a, b = np.array(a, np.int64), np.array(b, np.int64)
        a_ends, b_ends = self.first_sizes[a].cumsum(), self.second_sizes[b].cumsum()
        at = b_ends.searchsorted(a_ends)
        together = b_ends[at] == a_ends
        return a, b, np.flatnonzero(together), at[together]

    def groups(self, a: np.ndarray, b: np.ndarray, a_last: np.ndarray, b_last: np.ndarray) -> bytes:
        """The groups between common ends as ``a1,a2|b1;a3|b2,b3``."""
        a_text, b_text = 3 * a, 3 * (b + len(self.first_bytes))
        a_text[a_last] += 1
        b_text[b_last] += 2
        sides = np.concatenate((2 * a_last.searchsorted(np.arange(len(a))), 2 * b_last.searchsorted(np.arange(len(b))) + 1))
        texts = np.concatenate((a_text, b_text))[sides.argsort(kind="stable")]
        return b"".join(map(self.texts.__getitem__, texts.tolist()))[:-1]


@lru_cache(maxsize=1)
def _aligner(ranks: bytes, model: bytes) -> Aligner:
    return Aligner(ranks, model)


def _pack(*arrays: np.ndarray) -> bytes:
    sizes = np.array([len(arrays[0])], np.int64)
    return zstandard.compress(b"".join(a.tobytes() for a in (sizes, *arrays)), 3)


def _unpack(run: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of a run, in order, and a number for each."""
    both = np.frombuffer(zstandard.decompress(run), np.int64)
    return both[1 : 1 + both[0]], both[1 + both[0] :]


def _runs(pairs: np.ndarray, docs: np.ndarray) -> tuple[list[bytes], list[bytes]]:
    """Pair counts and pair-document records, each as one run for each partition.

    ``pairs`` holds the second id in its high half. Documents come in ascending order.
    """
    order = pairs.argsort(kind="stable")
    pairs, docs = pairs[order], docs[order]
    new_pair = np.append(True, pairs[1:] != pairs[:-1])[: len(pairs)]
    record = np.flatnonzero(new_pair | np.append(True, docs[1:] != docs[:-1])[: len(pairs)])
    times = np.diff(record, append=len(pairs)).astype(np.int32)
    docs, first = docs[record].astype(np.int32), np.flatnonzero(new_pair[record])
    keys, sizes = pairs[record][first], np.diff(first, append=len(record))
    counts = np.diff(record[first], append=len(pairs))
    part, part_of_record = (keys >> 32) % RADIX, np.repeat((keys >> 32) % RADIX, sizes)
    summed, records = [], []
    for p in range(RADIX):
        own, rows = part == p, part_of_record == p
        summed.append(_pack(keys[own], counts[own]))
        records.append(zstandard.compress(np.concatenate((sizes[own].astype(np.int32), docs[rows], times[rows])).tobytes(), 3))
    return summed, records


def _align(ranks, model):
    """Packs documents into rows of aligned figures with their runs."""

    def row(ids: list, figures: list, digests: list, pairs: list, docs: list) -> pa.RecordBatch:
        none = np.empty(0, np.int64)
        summed, records = _runs(np.concatenate([none, *pairs]), np.repeat(np.array(docs, np.int64), [len(p) for p in pairs]) if docs else none)
        columns = [pa.array([c], pa.list_(pa.int64())) for c in (ids, *zip(*figures))]
        columns += [pa.array([digests], pa.list_(pa.string())), *(pa.array([c], pa.list_(pa.binary())) for c in (summed, records))]
        return pa.RecordBatch.from_arrays(columns, ["ids", *FIGURES, "digests", "summed", "records"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _aligner(ranks.value, model.value)
        ids, figures, digests, pairs, docs, held = [], [], [], [], [], 0
        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1)):
                found = own(text.as_py().decode("utf-8", "replace"))
                ids.append(doc.as_py())
                if found is None:
                    figures.append((0, 0, 0, 0))
                    digests.append("")
                else:
                    a, b, a_last, b_last = found
                    figures.append((len(a), len(b), len(a_last), len(a_last)))
                    digests.append(hashlib.sha256(own.groups(a, b, a_last, b_last)).hexdigest())
                    pairs.append(b[b_last] << 32 | a[a_last])
                    docs.append(len(ids) - 1)
                    held += len(a_last)
                if held >= RUN_LINKS or len(ids) >= 100_000:
                    yield row(ids, figures, digests, pairs, docs)
                    ids, figures, digests, pairs, docs, held = [], [], [], [], [], 0
        if ids:
            yield row(ids, figures, digests, pairs, docs)

    return run


def _merge(group: pa.Table) -> pa.Table:
    """One run from several of a partition: a heap brings equal pairs together, their counts are added."""
    runs = (_unpack(run.as_py()) for run in group.column("run"))
    keys, counts = [], []
    for key, count in heapq.merge(*(zip(k.tolist(), c.tolist()) for k, c in runs)):
        if keys and keys[-1] == key:
            counts[-1] += count
        else:
            keys.append(key)
            counts.append(count)
    run = _pack(np.array(keys, np.int64), np.array(counts, np.int64))
    return pa.table({"part": group.column("part")[:1], "run": pa.array([run], pa.binary())})


def _totals(packed: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs in order, their counts, and whether a count is the highest of its second id."""
    runs = packed.select(F.posexplode("summed").alias("part", "run"))
    rows = packed.count()
    while rows > 1:
        # So many runs in a group on average that no task holds more than a few of them.
        rows = -(-rows // FAN)
        runs = runs.groupBy("part", F.pmod(F.xxhash64("run"), F.lit(rows)).alias("slot")).applyInArrow(_merge, "part int, run binary")
    merged = [_unpack(row["run"]) for row in runs.select("run").collect()]
    none = np.empty(0, np.int64)
    keys, counts = (np.concatenate([none, *c]) for c in (zip(*merged) if merged else ((), ())))
    order = keys.argsort()
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] >> 32 != keys[:-1] >> 32)[: len(keys)])
    highest = np.maximum.reduceat(counts, first) if len(first) else counts
    return keys, counts, counts == np.repeat(highest, np.diff(first, append=len(keys)))


def _weigh(totals):
    """Documents with the totals of their links."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, best = totals.value
        for batch in batches:
            for row in batch.to_pylist():
                n_best, count_sum = np.zeros((2, len(row["ids"])), np.int64)
                for summed, records in zip(row["summed"], row["records"]):
                    own = keys.searchsorted(_unpack(summed)[0])
                    numbers = np.frombuffer(zstandard.decompress(records), np.int32)
                    sizes, (docs, times) = numbers[: len(own)], numbers[len(own) :].reshape(2, -1)
                    np.add.at(n_best, docs, np.repeat(best[own], sizes) * times.astype(np.int64))
                    np.add.at(count_sum, docs, np.repeat(counts[own], sizes) * times)
                columns = [row["ids"], *(row[f] for f in FIGURES), n_best, count_sum]
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(c, pa.int64()) for c in columns), pa.array(row["digests"], pa.string())],
                    ["doc_id", *FIGURES, "n_best", "count_sum", "groups_sha256"],
                )

    return run


def aligned_tokens(docs: DataFrame, ranks: bytes, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs`` with the figures of its alignment.

    The first tokenizer (byte-level BPE, ``ranks`` as in a ``.tiktoken`` file) encodes a space
    and the text, the second (``model`` of sentencepiece) the text, to which it adds the space.
    Returns ``doc_id``; the tokens ``n_a`` and ``n_b``; ``n_groups`` that their common ends cut
    them into; ``n_links``, pairs of tokens that end together; ``n_best``, links whose pair is
    the most frequent of its second id in all documents; ``count_sum``, the links' pair counts
    added up; and ``groups_sha256``, a digest of the groups.

    Null and empty texts, and texts that the second tokenizer changes, have zeros and an empty
    digest. Repeated rows count each time and rows without an id are kept. No rows give none.
    """
    context = docs.sparkSession.sparkContext
    rows = docs.select(F.col(id_col).cast("long").alias("id"), text_bytes(text_col).alias("text"))
    packed = stored(rows.mapInArrow(_align(context.broadcast(ranks), context.broadcast(model)), PACKED), "aligned-tokens")
    totals = context.broadcast(_totals(packed))
    schema = "doc_id long, " + "".join(f"{f} long, " for f in FIGURES) + "n_best long, count_sum long, groups_sha256 string"
    return packed.mapInArrow(_weigh(totals), schema)


def document_alignments(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Alignment figures of every document between the two tokenizers of a folder (default TOKENIZER_DIR)."""
    ranks, model = read_ranks(tokenizer_dir), read_ranks(tokenizer_dir, PIECES_FILE)
    return aligned_tokens(table(spark, data_dir, "documents"), ranks, model)
