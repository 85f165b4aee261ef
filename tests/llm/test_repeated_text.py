"""Removal of repeated passages against a plain search for every string.  All texts are made up."""

import hashlib
import random

from cardwatch.llm import repeated_text

LATEST = 1 << 62


def plainly(rows):
    """The result by looking up every string of 50 bytes."""
    size, first = 50, {}
    texts = [(LATEST if doc is None else doc, (text or "").encode()) for doc, text in rows]
    for doc, text in texts:
        for k in range(len(text) - size + 1):
            first[text[k:k + size]] = min(first.get(text[k:k + size], doc), doc)
    out = []
    for doc, text in texts:
        gone = [False] * len(text)
        for k in range(len(text) - size + 1):
            if first[text[k:k + size]] < doc:
                gone[k:k + size] = [True] * size
        kept = bytes(x for x, cut in zip(text, gone) if not cut)
        spans = sum(cut and not (k and gone[k - 1]) for k, cut in enumerate(gone))
        out.append((None if doc == LATEST else doc, len(text), sum(gone), spans, hashlib.sha256(kept).hexdigest(), kept))
    return sorted(out, key=str)


def check(spark, rows):
    docs = spark.createDataFrame([(doc, text, "x") for doc, text in rows], "doc_id bigint, text string, block string")
    found = [(*row[:5], bytes(row[5])) for row in repeated_text.without_repeats(docs).collect()]
    assert sorted(found, key=str) == plainly(rows)


def test_equals_a_plain_search(spark):
    draw = random.Random(5)
    words = [f"w{draw.randrange(60)}é" for _ in range(80)]
    passages = [" ".join(draw.choice(words) for _ in range(60)) for _ in range(6)]
    rows = []
    for _ in range(150):
        text = ""
        for _ in range(draw.randrange(4)):
            passage = draw.choice(passages)
            start = draw.randrange(len(passage))
            text += passage[start:start + draw.randrange(200)] + " ".join(draw.choice(words) for _ in range(draw.randrange(20)))
        rows.append((draw.randrange(100), text))
    check(spark, rows)


def test_odd_texts(spark):
    check(spark, [(None, "x" * 70 + "y"), (None, "x" * 70 + "z"), (1, "x" * 60), (5, None), (6, ""), (7, "a" * 500),
                  (8, "a" * 49), (9, "a" * 50), (9, "a" * 50), (10, "ab" * 90), (11, "ba" * 40), (12, "\0" * 120), (13, "\0" * 60)])
    check(spark, [])


def test_texts_longer_than_a_stretch(spark):
    draw = random.Random(8)
    text = "".join(draw.choice("abcdefgh ") for _ in range(repeated_text.STRETCH + 5000))
    found = {r.doc_id: r for r in repeated_text.without_repeats(spark.createDataFrame(
        [(1, text), (2, "new" + text[100:] + "end"), (3, text[-5000:])], "doc_id bigint, text string")).collect()}
    assert bytes(found[2].kept) == b"newend" and bytes(found[3].kept) == b"" and found[1].n_removed == 0


def test_merged_runs_are_in_order():
    draw = random.Random(1)
    for _ in range(200):
        runs = [sorted([draw.randrange(3) for _ in range(4)] for _ in range(draw.randrange(1, 9)))
                for _ in range(draw.randrange(1, 7))]
        heads = [iter(run) for run in runs]
        assert [next(heads[k]) for k in repeated_text.merge_runs(runs)] == sorted(x for run in runs for x in run)
