"""Spelling variants against comparing every pair of words.  All words are made up."""

import collections
import random

from cardwatch.llm import spelling


def near(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def plainly(words):
    counts = {w: n for w, n in collections.Counter(w for w in words if w).items() if len(w) >= 7 and n >= 2}
    out, forms = {}, {}
    for word, n in counts.items():
        close = sorted((-counts[w], w) for w in counts if near(word, w))
        if close and -close[0][0] >= 10 * n:
            forms[word] = close[0][1]
        out[word] = n, len(close)
    rows = []
    for word, (n, n_near) in out.items():
        root = word
        while root in forms:
            root = forms[root]
        rows.append((word, forms.get(word), root, n, n_near, counts[forms[word]] if word in forms else None))
    return sorted(rows)


def made_up(draw, n):
    out = []
    for _ in range(n):
        word = "".join(draw.choice("abcdeé") for _ in range(draw.randrange(7, 11)))
        many = draw.choice([1, 2, 3, 40, 500])
        out += [word] * many
        for _ in range(draw.randrange(5)):
            k = draw.randrange(len(word))
            changed = draw.choice([word[:k] + word[k + 1:], word[:k] + "z" + word[k:], word[:k] + "è" + word[k + 1:]])
            out += [changed] * draw.choice([2, 3, many // 11 + 1])
    return out


def test_equals_comparing_every_pair(spark, monkeypatch):
    words = made_up(random.Random(3), 250) + [None, "", "short", "x" * 300, "x" * 300, "x" * 301, "x" * 301, "ж" * 8, "ж" * 8]
    table = spark.createDataFrame([(1, w) for w in words], "n bigint, word string")
    expected = plainly(words)
    assert sorted(map(tuple, spelling.variants(table).collect())) == expected
    monkeypatch.setattr(spelling, "CELL", 20)  # many cells
    monkeypatch.setattr(spelling, "LEAF", 3)
    assert sorted(map(tuple, spelling.variants(table).collect())) == expected


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "ABCDEFG abcdef, ÉABCDEFg1hijklmnĀopqrstu"), (2, None), (3, "")], "doc_id bigint, text string")
    assert [r.word for r in spelling.words(docs).collect()] == ["abcdefg", "Éabcdefg", "hijklmn", "opqrstu"]
    assert spelling.variants(spelling.words(docs.limit(0))).count() == 0
