import base64
import os
import random
import re

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from riskframe.llm import bpe, decontaminate, html_text, lines, pii, quality, simhash, topk, toxicity

DOCS = "doc_id long, text string, row string, key string"


def words(rng, count):
    return ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(count)]


def odd_rows(texts):
    """Rows with a null and an empty text, a repeated row, a null id, and columns named like the operators' own."""
    rows = [(i, t, "own", "own") for i, t in enumerate(texts)]
    return [*rows, rows[0], (1000, None, None, None), (1001, "", "", ""), (None, texts[0], "x", "y")]


def simple_fingerprint(text):
    low = text.translate({c: c + 32 for c in range(65, 91)})
    found = re.findall(r"[^\x20\x09-\x0D]+", low)
    if not found:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(found[i : i + 3]), 42) for i in range(max(1, len(found) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_links_equal_all_pairs(spark):
    rng = random.Random(1)
    base = words(rng, 120)
    texts = []
    for i in range(60):
        own = list(base) if i % 2 else words(rng, 40)
        own[rng.randrange(40)] = f"new{i}"
        texts.append(" ".join(own))
    rows = odd_rows(texts)
    got = {(r.doc_id, r.fp & (2**64 - 1), r.component_id) for r in simhash.near_duplicate_groups(spark.createDataFrame(rows, DOCS)).collect()}
    fps = [(i, simple_fingerprint(t or "")) for i, t, *_ in rows]
    parent = list(range(len(fps)))

    def root(x):
        return x if parent[x] == x else root(parent[x])

    for i in range(len(fps)):
        for j in range(i):
            if (fps[i][1] ^ fps[j][1]).bit_count() <= 3:
                parent[root(i)] = root(j)
    named = {}
    for k, (i, _) in enumerate(fps):
        if i is not None:
            named[root(k)] = min(i, named.get(root(k), i))
    assert got == {(i, fp, named.get(root(k))) for k, (i, fp) in enumerate(fps)}


def test_every_close_pair_of_fingerprints_is_linked():
    rng = np.random.default_rng(3)
    for flips in (1, 2, 3):
        for _ in range(60):
            a = int(rng.integers(0, 2**63))
            b = a ^ sum(1 << int(k) for k in rng.choice(64, flips, replace=False))
            batch = simhash.pa.RecordBatch.from_arrays([simhash.pa.array(np.array([a, b], np.uint64).view(np.int64))], ["fp"])
            columns = [np.concatenate(c) for c in zip(*[[x.to_numpy() for x in v.columns] for v in simhash._variants(iter([batch]))])]
            order = np.lexsort((columns[1], columns[0]))
            assert len(simhash._links_in(*(c[order] for c in columns))[0])


def test_tokens_equal_tiktoken_and_decode_to_the_text(spark):
    rng = random.Random(2)
    texts = ["It's 3 o'clock\n\n  here", "a" * 3000, "".join(words(rng, 20_000)), "=-" * 700, "été 北京 🙂 \x00\t", " ".join(words(rng, 500)), "<|endoftext|>"]
    ranks = bpe.read_ranks()
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    own = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=table, special_tokens={})
    rows = bpe.decode(bpe.encode(spark.createDataFrame(odd_rows(texts), DOCS), ranks), ranks).collect()
    assert len(rows) == len(texts) + 4
    once = bpe.encode(spark.createDataFrame(odd_rows(texts), DOCS), ranks, packed=True, decoded_col="decoded").collect()
    assert [(np.frombuffer(r.token_ids, "<u4").tolist(), r.decoded) for r in sorted(once, key=lambda r: str(r[0]) + str(r[2]))] == [
        (r.token_ids, r.decoded) for r in sorted(rows, key=lambda r: str(r[0]) + str(r[2]))
    ]
    for r in rows:
        assert r.token_ids == own.encode_ordinary(r.text or "")
        assert bytes(r.decoded) == (r.text or "").encode()


@pytest.mark.parametrize("most", [2_000_000, -1], ids=["places sent", "places shuffled"])
def test_repeated_lines_equal_all_pairs(spark, monkeypatch, most):
    monkeypatch.setattr(lines, "MAX_PLACES", most)
    rng = random.Random(4)
    stock = [words(rng, n) for n in (1, 2, 4, 5, 9, 20, 50)]
    texts = []
    for _ in range(40):
        own = []
        for line in rng.sample(stock, 4):
            changed = list(line)
            for _ in range(rng.choice([0, 0, 1, 2, 5])):
                changed[rng.randrange(len(line))] = words(rng, 1)[0]
            own.append(" ".join(changed))
        texts.append("\n".join([*own, ""]))
    rows = odd_rows(texts)
    got = {(r.doc_id, r.line_no) for r in lines.repeated_lines(spark.createDataFrame(rows, DOCS)).collect()}
    seen, want = [], set()
    for i, text, *_ in sorted({r for r in rows if r[0] is not None and r[1]}):
        for n, line in enumerate(text.split("\n")):
            own = set(line.split())
            if own:
                if any(len(own & x) >= 0.8 * len(own | x) for x in seen):
                    want.add((i, n))
                seen.append(own)
    assert got == want
    kept = lines.drop_repeated_lines(spark.createDataFrame(rows, DOCS))
    assert kept.columns == ["doc_id", "text", "row", "key"] and kept.count() == len(rows)


def test_benchmark_items_with_edits_are_found(spark):
    rng = random.Random(5)
    items = [(i, " ".join(words(rng, 30))) for i in range(6)]
    edited = items[1][1].replace("a", "A").replace(" ", ", ", 5)
    typo = items[2][1][:60] + "x" + items[2][1][61:]
    texts = [" ".join(words(rng, 50)) + ". " + t + " " + " ".join(words(rng, 50)) for t in (items[0][1], edited, typo, items[3][1][:80], "")]
    bench = spark.createDataFrame([*items, (9, None), (10, "")], "item_id long, text string")
    docs = spark.createDataFrame(odd_rows(texts), DOCS)
    got = decontaminate.find_passages(docs, bench).where("doc_id is not null").collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(0, 0), (1, 1), (2, 2)}
    row = next(r for r in got if r.doc_id == 0)
    assert texts[0][row.start : row.end] == items[0][1]
    assert {r.doc_id for r in decontaminate.drop_contaminated(docs, bench).collect()} == {3, 4, 1000, 1001, None}


def test_surrogates_keep_format_and_are_consistent(spark):
    # Invented personal data.
    texts = [
        "Write to ann.b4@mail5.example.com or +1 (312) 555-1064.", "ANN.B4@mail5.example.com came from 10.2.3.4",
        "Mrs. Jennifer Smith met Dr Robert SMITH", "nothing here, not even 42", "card 4423336353147852",
    ]
    rows = odd_rows(texts)
    out = pii.replace_personal_data(spark.createDataFrame(rows, DOCS), "secret")
    got = {r.doc_id: r.text for r in out.collect()}
    assert out.count() == len(rows) and got[1000] is None and got[1001] == "" and got[3] == texts[3]
    assert re.fullmatch(r"Write to [a-z]{3}\.[a-z]\d@[a-z]+\d\.[a-z]+\.com or \+1 \(\d{3}\) \d{3}-\d{4}\.", got[0])
    assert got[0].split()[2].lower() == got[1].split()[0].lower() != "ann.b4@mail5.example.com"
    first, last, other = re.fullmatch(r"Mrs\. (\w+) (\w+) met Dr \w+ (\w+)", got[2]).groups()
    assert first in pii.WOMEN and last.upper() == other != "SMITH"


def test_names_are_followed_through_a_text(spark):
    # Invented people and an invented token.
    texts = ["John Smith called. Later Smith's wife met John; SMITH left.", 'TOKEN = "9233A8EC77B01F5D2C9A"', "Smith alone"]
    got = {r.doc_id: r.text for r in pii.replace_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "k").collect()}
    first, last, again, given, loud = re.fullmatch(r"(\S+) (\w+) called\. Later (\w+)'s wife met (\S+); (\w+) left\.", got[0]).groups()
    assert first == given != "John" and last == again != "Smith" and loud == last.upper()
    assert re.fullmatch(r'TOKEN = "[0-9A-F]{20}"', got[1]) and got[1] != texts[1] and got[2] == texts[2]


def test_given_names_keep_their_gender_when_texts_hold_them_all(spark):
    names = spark.createDataFrame([(n,) for n in pii.WOMEN + pii.MEN], "entity string")
    rows = pii.surrogates(names, "k").collect()
    assert len({r.surrogate for r in rows}) == len(rows) == len(pii.WOMEN + pii.MEN)
    for r in rows:
        assert set(r.surrogate.split("-")) <= set(pii.WOMEN if r.entity in pii.WOMEN else pii.MEN)


def test_surrogates_stay_distinct(spark):
    numbers = spark.range(2000).select(F.format_string("%03d-%02d-%04d", F.col("id") % 10, F.col("id") % 7, F.col("id")).alias("entity"))
    rows = pii.surrogates(numbers, "k").collect()
    assert len(rows) == 2000 == len({r.surrogate for r in rows}) and not {r.surrogate for r in rows} & {r.entity for r in rows}


def test_surrogates_end_when_texts_hold_all_short_names(spark):
    names = [a + b for a in "AEIOU" for b in "bcdfghjklmnpqrstvwxyz"]
    rows = pii.surrogates(spark.createDataFrame([(n,) for n in names], "entity string"), "k").collect()
    drawn = {r.surrogate for r in rows}
    assert len(rows) == len(drawn) == len(names) and not drawn & set(names)
    assert all(re.fullmatch("[AEIOU][a-z]+", s) for s in drawn)


def test_lines_with_windows_ends_and_tabs(spark):
    texts = ["one two three\r\n\r\n\r\nfour", "\r\none\ttwo three\n \r\nfour five"]
    got = lines.repeated_lines(spark.createDataFrame([(i, t, "", "") for i, t in enumerate(texts)], DOCS)).collect()
    assert [tuple(r) for r in got] == [(1, 1, 0, 0)]


def test_listings_and_formulas_stay_in_the_article():
    # An invented page.
    html = '<article><pre>x = 1 <span class="hljs-comment"># set x</span></pre><p>If <math><mi>a</mi><mo>=</mo><mn>2</mn></math>, <em class="related">stop</em>.</p></article>'
    assert [t for role, _, t in html_text.blocks(html) if role == html_text.MAIN] == ["x = 1 # set x", "If a=2, stop."]


def test_page_text_without_menus_and_comments(spark):
    # Invented pages of one site; the last has no article element.
    page = '<title>t</title><nav><a>Home</a></nav><div class="ad">Buy</div><article><h1>T {0} &amp; x</h1><p>One<br>two  <b>th</b>ree<p>four<div class="comments">me too</div></article><footer>(c)</footer>'
    loose = "<body><h4>Our site</h4><p>Story {0}</p><script>var a = '<p>';</script></body>"
    rows = [(i, "http://a.example/x", page.format(i)) for i in range(3)] + [(10 + i, "http://b.example/x", loose.format(i)) for i in range(4)] + [(20, None, None), (21, "", "")]
    got = {r.page_id: r.text for r in html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[1] == "T 1 & x\n\nOne two three\n\nfour"
    assert got[12] == "Story 2" and got[20] == got[21] == ""


def test_pages_are_not_shuffled_for_their_template(spark):
    # Invented pages without an article element.
    rows = [(i, "http://b.example/x", f"<body><h4>Our site</h4><p>Story {i}</p></body>") for i in range(4)]
    found = html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r.text for r in found.collect()} == {f"Story {i}" for i in range(4)}
    assert "Exchange hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()


def test_noise_words_around_the_article_do_not_empty_a_page():
    # Invented pages.
    story, other = "<p>" + "story " * 9 + "</p>", '<div class="comments"><article class="comment"><p>me too</p></article></div>'
    for html in (
        f'<article class="post comments-open">{story}{other}</article>',
        f'<div class="with-sidebar"><article>{story}</article>{other}<div class="sidebar">links</div></div>',
        f"<form><nav>Home</nav><main>{story}</main></form>",
        f'<main><h1 class="promo">x</h1><div class="with-sidebar"><article>{story}</article></div>{other}</main>',
        f'<form><div class="no-sidebar">{story}</div></form>',
    ):
        assert [t for role, _, t in html_text.blocks(html) if role != html_text.NOISE] == ["story " * 8 + "story"], html


def test_top_products_equal_all_products(spark):
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(400, 8)) * rng.lognormal(size=(400, 1))
    vectors[5] = vectors[6]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(500, None), (550, [1.0, None]), (600, [float("nan")] * 8), (None, [1.0] * 8)]
    got = topk.top_products(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), F.col("id") % 50 == 0, k=5)
    whole = np.floor(256 * vectors).astype(int)
    want = set()
    for q in range(0, 400, 50):
        scores = whole @ whole[q]
        order = [j for j in np.lexsort((np.arange(400), -scores)) if j != q][:5]
        want |= {(q, k + 1, int(j), int(scores[j])) for k, j in enumerate(order)}
    assert {tuple(r) for r in got.collect()} == want


def test_disguised_words_are_restored():
    # Invented insults, disguised for the test.
    text = b"you are an idiot and a loser they said the idiot is a moron of the worst kind " * 50
    counts = next(toxicity._count_grams(iter([toxicity.pa.RecordBatch.from_arrays([toxicity.pa.array([text])], ["t"])])))
    table = np.zeros(toxicity.CLASSES**toxicity.ORDER)
    table[counts.column(0).to_numpy()] = counts.column(1).to_numpy()
    model = toxicity.smoothed(table)
    for token, plain in {"1d10t": "idiot", "l0$er": "loser", "i d i o t": "idiot", "mooooron": "moron", "i.d.i.o.t": "idiot"}.items():
        assert toxicity.restore(token, model) == plain


def test_short_words_and_signs_at_the_end_are_decoded():
    # Invented insults, disguised for the test.
    text = b"what an ass he is an ass and the ass is a pass for a lass said the class " * 50
    counts = next(toxicity._count_grams(iter([toxicity.pa.RecordBatch.from_arrays([toxicity.pa.array([text])], ["t"])])))
    table = np.zeros(toxicity.CLASSES**toxicity.ORDER)
    table[counts.column(0).to_numpy()] = counts.column(1).to_numpy()
    reader = toxicity.Reader(toxicity.smoothed(table))
    for disguised in ("a$$", "a$$!", "(a$$).", "a s s", "a s s."):
        assert "ass" in reader.cues(f"he is an {disguised}"), disguised


def test_toxicity_and_quality_on_held_out_rows(spark, test_data_root):
    folder = os.path.join(test_data_root, "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = toxicity.document_toxicity(spark, folder).where("held_out").join(labels, "doc_id").toPandas()
    assert (scored.predicted == scored.toxic).mean() > 0.9
    judged = quality.document_quality(spark, folder).join(labels.withColumnRenamed("quality", "label"), "doc_id").toPandas()
    assert (judged.keep == (judged.label == 1)).mean() > 0.95


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_pipeline_runs_and_round_trips(spark, test_data_root, name):
    import corpus_pipeline

    folder = os.path.join(test_data_root, name)
    if not os.path.isdir(folder):
        pytest.skip("no such copy of the tables")
    out = corpus_pipeline.run(spark, folder)
    assert out.count() > 0 and out.where("not round_trip").count() == 0
