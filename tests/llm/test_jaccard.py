import random
import re

import pytest

from riskframe.llm import jaccard

DOCS = "doc_id long, text string, node string, shingle string"


def simple_groups(rows, size=5, percent=80):
    sets = []
    for _, text, *_ in rows:
        low = (text or "").translate({c: c + 32 for c in range(65, 91)})
        words = re.findall(r"[^\x20\x09-\x0D]+", low)
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    group = list(range(len(rows)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if x and 100 * len(x & y) >= percent * len(x | y):
                group = [group[j] if g == group[i] else g for g in group]
    out = []
    for (own, *_), x, g in zip(rows, sets, group):
        ids = [i for (i, *_), h in zip(rows, group) if h == g and i is not None]
        out.append((own, len(x), min(ids, default=None)))
    return out


@pytest.fixture
def rows():
    """Families of near copies of several sizes, some only loosely alike, on a passage that most texts share."""
    rng = random.Random(8)

    def words(count):
        return ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6))) for _ in range(count)]

    passage = words(30)
    texts = []
    for family in range(14):
        base = words(rng.choice([3, 12, 40, 90, 200])) + passage * (family % 3 > 0)
        for _ in range(rng.choice([1, 2, 5, 25])):
            own = list(base)
            for _ in range(rng.choice([0, 1, 1, 2, 4, 9])):
                own[rng.randrange(len(own))] = words(1)[0]
            texts.append(" ".join(own))
    texts += ["one two", "One\ttwo ", "two one", "é É", "é é", " \n", " ".join(passage), " ".join(words(20_000))]
    rng.shuffle(texts)
    found = [(3 * i + 1, t, "own", "own") for i, t in enumerate(texts)]
    return [*found, found[0], (9_000, None, None, None), (9_001, "", "", ""), (None, texts[1], "x", "y"), (None, None, "x", "y")]


@pytest.mark.parametrize("setting", [{}, {"FREQUENT_LEAST": 2, "FREQUENT_PART": 8, "PACK_BYTES": 1}, {"FEW_LINKS": 10**9, "COMPARISON": 0}, {"COMPARISON": 1_000_000}], ids=str)
def test_groups_equal_all_pairs(spark, monkeypatch, rows, setting):
    for name, value in setting.items():
        monkeypatch.setattr(jaccard, name, value)
    got = jaccard.similar_groups(spark.createDataFrame(rows, DOCS).repartition(3)).collect()
    assert sorted(map(tuple, got), key=str) == sorted(simple_groups(rows), key=str)


def test_groups_of_no_rows(spark):
    assert jaccard.similar_groups(spark.createDataFrame([], DOCS)).collect() == []
