import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, id string, scores string"


def simple_negatives(rows):
    own = [(i, lab, [math.floor(256 * x) for x in v]) for i, v, lab, *_ in rows if v is not None and lab is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, label, vector in {r[0]: r for r in sorted(own, reverse=True) if r[0] % 9 == 0}.values():
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), j, lab) for j, lab, v in own if j != i)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            fit = [s for s in scored if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p][:5]
            out += [(i, positive, rank, j, -p, -s) for rank, (s, j, _) in enumerate(fit, 1)]
    return sorted(out)


@pytest.mark.parametrize("row_block, remembered", [(4_096, 500_000), (7, 0)])
@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_negatives_equal_all_pairs(spark, monkeypatch, spread, row_block, remembered):
    monkeypatch.setattr(hn, "ROW_BLOCK", row_block)
    monkeypatch.setattr(hn, "REMEMBERED", remembered)
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(12, 8))
    rows = []
    for i in range(400):
        vector = np.round(centres[i % 12] + spread * rng.normal(size=8), 2) * rng.choice([0.5, 1, 3])
        rows.append((i, vector.astype(np.float32).tolist(), int(rng.integers(0, 4)), "own", "own"))
    rows += [(i, rows[i % 7][1], 1, "own", "own") for i in range(400, 440)]  # equal vectors tie
    nan, none = float("nan"), None
    rows += [(900, none, 1, none, none), (909, [nan] * 8, 1, "x", "x"), (918, [none] * 8, 1, "x", "x"), (927, rows[0][1], none, "x", "x"), (936, [0.0] * 8, 2, "x", "x"), (945, [1.0, 2.0], 2, "x", "x"), (954, [], 3, "x", "x")]
    got = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(5), F.col("vec_id") % 9 == 0)
    assert sorted(map(tuple, got.collect())) == simple_negatives(rows)


def test_repeated_rows_and_no_rows(spark):
    rows = [(0, [1.0], 1, "", ""), (0, [1.0], 1, "", ""), (1, [2.0], 1, "", ""), (2, [1.9], 2, "", ""), (2, [1.9], 2, "", "")]
    got = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0)
    assert sorted(map(tuple, got.collect())) == [(0, 1, 1, 2, 131072, 124416), (0, 1, 2, 2, 131072, 124416)]
    assert hn.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 0).collect() == []
    none = hn.hard_negatives(spark.createDataFrame([(None, [1.0], 1, "", ""), (5, [1.0], 1, "", "")], SCHEMA), F.col("vec_id") == 0)
    assert none.collect() == []
