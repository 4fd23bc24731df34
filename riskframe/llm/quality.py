"""Document quality from surface features, corrected by the standing of its site.

A logistic classifier turns each document into evidence. Hosts and the paths below
them are then judged by the documents they hold: a host's rate is shrunk towards the
rate of the whole corpus, a path's towards its host's, the more so the fewer documents
there are. How strongly is itself estimated, from how much the groups differ beyond
chance. The document's log-odds are finally moved by those of its path.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.common import each, stored, table, text_bytes

#: Labelled rows that the classifier is fitted on, at most; chosen by a hash of the id.
MAX_LABELLED = 50_000
KEEP_FROM = 0.5

UPPER, LOWER, DIGITS = (bytes(range(*ends)) for ends in ((65, 91), (97, 123), (48, 58)))
SPACE = b" \t\n\r\x0b\x0c"
SENTENCE = b".,;:?'\"()-"
SYMBOLS = bytes(b for b in range(33, 127) if b not in UPPER + LOWER + DIGITS + SENTENCE)
FEATURES = 12


def features(text: bytes) -> list[float]:
    """Shares of letter case, digits, symbols and repetition in a UTF-8 text."""
    size = max(1, len(text))
    words = text.split()
    count = max(1, len(words))
    lines = [x for x in text.split(b"\n") if x]

    def share(chars: bytes) -> float:
        return 1 - len(text.translate(None, chars)) / size if text else 0.0

    again = sum(map(bytes.__eq__, words, words[1:])) / count
    symbols = share(SYMBOLS)
    upper = share(UPPER)
    return [
        1.0, upper, symbols, share(DIGITS), share(SENTENCE), share(SPACE), again,
        len(set(words)) / count, len(set(lines)) / max(1, len(lines)), np.log1p(len(words)),
        float(again > 0.05) + float(symbols > 0.03) + float(upper > 0.3), (len(text) / count) / 20,
    ]


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = pa.array([features(t) for t in each(batch.column(1))], pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([batch.column(0), rows], ["row", "features"])


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 50) -> np.ndarray:
    """Ridge-penalised logistic regression by Newton steps; the first column is the constant."""
    if not len(y):
        return np.zeros(FEATURES)
    scale = np.maximum(x.std(axis=0), 1e-6)
    scale[0] = 1.0
    x = x / scale
    weights = np.zeros(x.shape[1])
    penalty = np.full(x.shape[1], ridge)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - y) + penalty * weights
        bend = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(bend, slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights / scale


def _logit(p: Column) -> Column:
    safe = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), p))
    return F.log(safe / (1 - safe))


def _prior_weight(groups: DataFrame, centre: Column) -> float:
    """Documents that the prior counts for, from the spread of group rates beyond chance."""
    rate = F.col("good") / F.col("n")
    chance = centre * (1 - centre)
    row = groups.agg(
        F.sum(F.col("n") * (rate - centre) ** 2).alias("spread"), F.sum(chance).alias("expected"),
        F.sum(F.col("n") * chance).alias("variance"), F.sum("n").alias("n"),
    ).first()
    if not row["n"]:
        return 1.0
    beyond = max((row["spread"] - row["expected"]) / row["n"], 1e-6)
    return float(min(max(row["variance"] / row["n"] / beyond - 1, 1.0), 1e6))


def score_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    host: Column | None = None, path: Column | None = None, max_labelled: int = MAX_LABELLED, keep_from: float = KEEP_FROM,
) -> DataFrame:
    """``doc_id, evidence, quality, keep`` for every row of ``docs``.

    ``labels`` holds ``doc_id`` and ``quality`` (0 or 1); other values are ignored. Without
    labels every document gets 0.5 and is kept. A null text counts as empty. Null hosts
    and paths form a group of their own. Repeated rows stay repeated. The fit uses at
    most ``max_labelled`` labelled rows; scores and site rates use all documents.
    """
    host = F.col("source") if host is None else host
    path = F.col("lang") if path is None else path
    row = F.struct(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(host.cast("string"), F.lit("")).alias("host"), F.coalesce(path.cast("string"), F.lit("")).alias("path"))
    known = stored(
        docs.select(row.alias("row"), text_bytes(text_col).alias("text"))
        .mapInArrow(_features, "row struct<doc_id: bigint, host: string, path: string>, features array<double>").select("row.*", "features"),
        "quality-features",
    )
    chosen = labels.where("quality in (0, 1)").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_labelled)
    sample = known.join(F.broadcast(chosen), "doc_id").select("features", "quality").limit(2 * max_labelled).toPandas()
    weights = fit_logistic(np.array(sample["features"].tolist()).reshape(-1, FEATURES), sample["quality"].to_numpy(float))

    log_odds = F.aggregate(F.zip_with("features", F.array(*map(F.lit, weights.tolist())), lambda x, w: x * w), F.lit(0.0), lambda s, x: s + x)
    scored = known.withColumn("evidence", 1 / (1 + F.exp(-log_odds))).drop("features")
    paths = stored(scored.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("evidence").alias("good")), "quality-sites")
    total = paths.agg(F.sum("good") / F.sum("n")).first()[0] or 0.5
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    weight = _prior_weight(hosts, F.lit(total))
    hosts = hosts.select("host", ((F.col("good") + weight * total) / (F.col("n") + weight)).alias("host_rate"))
    paths = paths.join(hosts, "host")
    weight = _prior_weight(paths, F.col("host_rate"))
    rates = paths.select("host", "path", ((F.col("good") + weight * F.col("host_rate")) / (F.col("n") + weight)).alias("site_rate"))
    moved = _logit(F.col("evidence")) + _logit(F.col("site_rate")) - _logit(F.lit(total))
    quality = 1 / (1 + F.exp(-moved))
    return scored.join(rates, ["host", "path"]).select("doc_id", "evidence", "site_rate", quality.alias("quality"), (quality >= keep_from).alias("keep"))


def keep_good_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", **how) -> DataFrame:
    """``docs`` without those that the classifier rejects; rows without an id stay."""
    rejected = score_quality(docs, labels, id_col, **how).where("not keep and doc_id is not null").select(F.col("doc_id").alias(id_col)).distinct()
    return docs.join(rejected, id_col, "left_anti").select(docs.columns)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality and decision for every document; ``source`` is its host, ``lang`` its path."""
    return score_quality(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
