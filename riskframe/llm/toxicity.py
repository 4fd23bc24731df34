"""Toxicity of whole texts, after disguised words have been restored.

Writers hide words behind look-alike characters, spaced letters and repeats. Such a
token becomes a lattice of what each character may stand for, and the Viterbi path
under a character language model, counted over the whole corpus, restores it. The
restored words are then held against cues learned from labelled documents. Cues are
learned one at a time, each from the toxic documents that no earlier cue explains, so
the other words of a toxic text, or of its copies, earn no blame.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container, Iterator
from math import prod

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.common import each, stored, table, text_bytes

#: Labelled rows that cues are learned from, at most; chosen by a hash of the id.
MAX_LABELLED = 20_000
#: A cue needs so many toxic texts and so high a share of toxic ones among its texts.
MIN_TEXTS, MIN_SHARE = 3, 0.6
PREFIXES = (4, 5, 6)
#: Tokens that a worker remembers.
REMEMBERED = 400_000

#: What a character may stand for, besides itself.
LOOKALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "£": "l",
}
#: Classes of the language model: 0 between words, 1 to 26 letters, 27 anything else.
CLASSES, ORDER = 28, 4
BYTE_CLASS = np.full(256, 27, np.uint8)
BYTE_CLASS[97:123] = BYTE_CLASS[65:91] = np.arange(1, 27)
BYTE_CLASS[[9, 10, 11, 12, 13, 32, 33, 34, 39, 40, 41, 44, 46, 58, 59, 63]] = 0

SPACED = re.compile(r"(?<!\w)(?:\w[ .\-_*]){2,}\w(?!\w)")
DISGUISED = re.compile(r"[^\W\d_][0-9@$!|+€£]|[0-9@$!|+€£][^\W\d_]")
TRIPLE = re.compile(r"([^\W\d_])\1\1")
EDGES = ".,;:!?\"'()[]{}*%#&$|<>=/\\"
OPENING = "".join(c for c in EDGES if c not in LOOKALIKES)
#: Cost of taking a character for a letter, of dropping a repeat, of joining spaced letters.
SWAP, DROP, JOIN = 0.5, 0.1, 0.1


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(CLASSES**ORDER, np.int64)
    between = b" " * (ORDER - 1)
    for batch in batches:
        codes = BYTE_CLASS[np.frombuffer(between + between.join(batch.column(0).to_pylist()) + between, np.uint8)]
        for at in range(0, len(codes) - ORDER + 1, 4_000_000):
            part = codes[at : at + 4_000_000 + ORDER - 1].astype(np.int32)
            size = len(part) - ORDER + 1
            grams = part[:size].copy()
            for k in range(1, ORDER):
                grams *= CLASSES
                grams += part[k : size + k]
            counts += np.bincount(grams, minlength=len(counts))
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["gram", "n"])


def language_model(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Log-probability of each class after three others, from all texts.

    The table has 28^4 cells however large the corpus is; shorter contexts smooth it.
    """
    counted = docs.select(text_bytes(text_col).alias("text")).mapInArrow(_count_grams, "gram long, n long")
    rows = counted.groupBy("gram").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(CLASSES**ORDER)
    counts[rows["gram"].to_numpy(int)] = rows["n"]
    return smoothed(counts)


def smoothed(counts: np.ndarray) -> np.ndarray:
    """Log-probabilities from counts of four classes in a row."""
    counts = counts.reshape((CLASSES,) * ORDER)
    chances = np.full(CLASSES, 1 / CLASSES)
    for order in range(ORDER):
        own = counts.sum(axis=tuple(range(ORDER - 1 - order)))
        kinds = (own > 0).sum(axis=-1, keepdims=True) + 1
        chances = (own + kinds * chances) / (own.sum(axis=-1, keepdims=True) + kinds)
    return np.log(chances).astype(np.float32)


def _class(char: str) -> int:
    return 0 if char == " " else ord(char) - 96 if "a" <= char <= "z" else 27


def _lattice(token: str) -> list[list[tuple[str, float]]]:
    """For each run of one character, the strings it may stand for and their costs."""
    steps = []
    for run in re.finditer(r"(.)\1*", token):
        char, size = run[1], len(run[0])
        if char in " .-_*":
            steps.append([("", JOIN), (" ", JOIN * 5)])
            continue
        options = [(char * min(size, 2), 0.0 if size < 3 else DROP)] + [(char, DROP)] * (size > 1)
        for letter in LOOKALIKES.get(char, ""):
            options += [(letter, SWAP)] + [(letter * 2, SWAP)] * (size > 1)
        steps.append(options)
    return steps


def restore(token: str, model: np.ndarray) -> str:
    """The likeliest plain reading of a lower-case token, by Viterbi over its lattice."""
    paths = {(0, 0, 0): (0.0, "")}
    for options in [*_lattice(token), [(" ", 0.0)]]:
        ahead: dict[tuple[int, ...], tuple[float, str]] = {}
        for state, (cost, text) in paths.items():
            for piece, extra in options:
                now, total = state, cost + extra
                for char in piece:
                    code = _class(char)
                    total -= float(model[now][code])
                    now = (*now[1:], code)
                if now not in ahead or total < ahead[now][0]:
                    ahead[now] = (total, text + piece)
        paths = ahead
    return min(paths.values())[1].strip()


def cues_of(word: str) -> tuple[str, ...]:
    """A word and its beginnings, which are marked by a final star."""
    return (word, *(word[:n] + "*" for n in PREFIXES if len(word) > n)) if word else ()


class Reader:
    """Cues in a text's words and in what its disguised words stand for."""

    def __init__(self, model: np.ndarray, wanted: Container[str] | None = None):
        self.model, self.wanted = model, wanted
        self.known: dict[str, tuple[str, ...]] = {}

    def _token(self, token: str) -> tuple[str, ...]:
        # Signs at the end may be punctuation or stand for letters, so each reading is tried.
        words = {token.strip(EDGES)}
        for core in {token.rstrip(OPENING + signs).lstrip(OPENING) for signs in ("", "!", "!|", "!|$")}:
            if TRIPLE.search(core) or not core.isalpha() and (DISGUISED.search(core) or SPACED.fullmatch(core)):
                words.update(restore(core, self.model).split())
        return tuple(c for w in words for c in cues_of(w) if self.wanted is None or c in self.wanted)

    def cues(self, text: str) -> set[str]:
        text = text.lower()
        tokens = text.split()
        if len(self.known) > REMEMBERED:
            self.known.clear()
        found: set[str] = set()
        for token in set(tokens):
            own = self.known.get(token)
            if own is None:
                own = self.known[token] = self._token(token)
            if own:
                found.update(own)
        if sum(len(t) == 1 or len(t) < 4 and len(t.strip(EDGES)) == 1 for t in tokens) > 2:
            for run in SPACED.finditer(text):
                own = self.known.get(run[0])
                if own is None:
                    words = restore(run[0], self.model).split()
                    own = self.known[run[0]] = tuple(c for w in words for c in cues_of(w) if self.wanted is None or c in self.wanted)
                found.update(own)
        return found


def learn_cues(toxic: list[set[str]], clean: dict[str, int], n_clean: int) -> tuple[dict[str, float], float]:
    """Cues with the chance that a text holding them is toxic, and that chance without any cue.

    ``toxic`` has the cues of each toxic text, ``clean`` the clean texts of each cue.
    """
    rate = (len(toxic) + 1) / (len(toxic) + n_clean + 2)
    open_ = Counter(c for cues in toxic for c in cues)
    found: dict[str, float] = {}

    def share(cue: str) -> float:
        return (open_[cue] + rate) / (open_[cue] + clean.get(cue, 0) + 1)

    while able := [c for c, n in open_.items() if n >= MIN_TEXTS and share(c) >= MIN_SHARE]:
        best = max(able, key=lambda c: (open_[c] * (share(c) - MIN_SHARE / 2), -len(c), c))
        found[best] = share(best)
        for cues in toxic:
            if best in cues:
                open_.subtract(cues)
        toxic = [cues for cues in toxic if best not in cues]
    return found, min(0.49, (len(toxic) + rate) / (len(toxic) + n_clean + 1))


def _fit(sample: DataFrame) -> tuple[dict[str, float], float]:
    """Cues from ``sample(cues, toxic)``; what reaches the driver is bounded by the sample."""
    sample = stored(sample.withColumn("text", F.monotonically_increasing_id()), "toxic-cues")
    each = sample.select("text", "toxic", F.explode("cues").alias("cue"))
    counts = each.groupBy("cue").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    able = stored(counts.where((F.col("toxic") >= MIN_TEXTS) & (F.col("toxic") + 1 >= MIN_SHARE * (F.col("toxic") + F.col("clean") + 1))), "toxic-able")
    lists = each.where("toxic = 1").join(able.select("cue"), "cue").groupBy("text").agg(F.collect_list("cue").alias("cues"))
    toxic = [set(r["cues"]) for r in lists.toLocalIterator()]
    totals = sample.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    toxic += [set()] * (totals[0] - len(toxic))
    return learn_cues(toxic, {r["cue"]: r["clean"] for r in able.select("cue", "clean").toLocalIterator()}, totals[1] - totals[0])


def score_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text", max_labelled: int = MAX_LABELLED) -> DataFrame:
    """``doc_id, score`` (0 to 1) for every row of ``docs``.

    ``labels`` holds ``doc_id`` and ``toxic``; ``learn_from`` is a condition on ``doc_id``
    that picks those to learn from, at most ``max_labelled``. Only the text decides a
    score. A null text counts as empty and, like any text without a cue, gets the share
    of toxic ones among such texts. Repeated rows stay repeated.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_bytes(text_col).alias("text"))
    model = spark.sparkContext.broadcast(language_model(docs, text_col))
    chosen = labels.where("toxic in (0, 1)").where(learn_from).select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_labelled)
    sample = rows.join(F.broadcast(chosen), "doc_id").select("text", "toxic").dropDuplicates(["text"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(model.value)
        for batch in batches:
            cues = pa.array([list(reader.cues(t.decode("utf-8", "replace"))) for t in each(batch.column(0))], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([cues, batch.column(1)], ["cues", "toxic"])

    sent = spark.sparkContext.broadcast(_fit(sample.mapInArrow(read, "cues array<string>, toxic int")))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chances, rest = sent.value
        reader = Reader(model.value, chances)
        for batch in batches:
            scores = [1 - (1 - rest) * prod(1 - chances[c] for c in reader.cues(t.decode("utf-8", "replace"))) for t in each(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return rows.mapInArrow(score, "doc_id long, score double")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document: ``doc_id, held_out, score, predicted``.

    Every fifth document by the CRC-32 of its id is held out of the learning.
    """
    remainder = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    scored = score_toxicity(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"), remainder != 0)
    return scored.select("doc_id", (remainder == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
