import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from riskframe.llm import alignment, bpe

DOCS = "doc_id long, text string, ids string, part string"


def simple_alignments(texts):
    """The figures by the tokenizers' own files, offset by offset."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, alignment.PIECES_FILE))
    # Printable bytes stand for themselves in the vocabulary, the others for characters from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in plain)}
    out, all_links = [], Counter()
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        a_bytes = [bytes(byte[c] for c in first.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(p[3:-1], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [second.id_to_piece(i)]]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
            out.append(([], [], [], []))
            continue
        ends = [{sum(map(len, own[: i + 1])): i for i in range(len(own))} for own in (a_bytes, b_bytes)]
        common = sorted(ends[0].keys() & ends[1].keys())
        links = [(a[ends[0][e]], b[ends[1][e]]) for e in common]
        all_links.update(links)
        groups, before = [], (0, 0)
        for e in common:
            now = ends[0][e] + 1, ends[1][e] + 1
            groups.append(",".join(map(str, a[before[0] : now[0]])) + "|" + ",".join(map(str, b[before[1] : now[1]])))
            before = now
        out.append((a, b, groups, links))
    highest = Counter()
    for (_, b), n in all_links.items():
        highest[b] = max(highest[b], n)
    return [
        (len(a), len(b), len(groups), len(links), sum(all_links[x] == highest[x[1]] for x in links), sum(all_links[x] for x in links),
         hashlib.sha256(";".join(groups).encode()).hexdigest() if a else "")
        for a, b, groups, links in out
    ]


@pytest.mark.parametrize("held", [1, 300, 2_000_000])
def test_alignment_equals_a_walk_over_the_offsets(spark, monkeypatch, held):
    monkeypatch.setattr(alignment, "RUN_LINKS", held)
    monkeypatch.setattr(alignment, "FAN", 3)
    rng = random.Random(5)
    syllables = ["ta", "Ro", "ing", "the", "北京", "é", "'s", " ", "  ", "\n", "12", "<|endoftext|>", "<s>", "▁", "🙂", "\x00", " ", "ﬁ"]
    texts = ["".join(rng.choice(syllables[: rng.choice([11, 18])]) + rng.choice(["", " "]) for _ in range(rng.randint(1, 60))) for _ in range(40)]
    texts += [" ", "a", "a" * 5_000, None, "", texts[0], "word " * 3_000]
    rows = [(None if i == 3 else i, t, "own", "own") for i, t in enumerate(texts)]
    rows.append(rows[0])
    got = alignment.aligned_tokens(spark.createDataFrame(rows, DOCS).repartition(5), bpe.read_ranks(), bpe.read_ranks(name=alignment.PIECES_FILE))
    want = simple_alignments([t or "" for _, t, *_ in rows])
    assert sorted(map(tuple, got.collect()), key=str) == sorted(((i, *figures) for (i, *_), figures in zip(rows, want)), key=str)


def test_alignment_of_no_rows(spark):
    none = spark.createDataFrame([], DOCS)
    assert alignment.aligned_tokens(none, bpe.read_ranks(), bpe.read_ranks(name=alignment.PIECES_FILE)).collect() == []
