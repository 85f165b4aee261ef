"""Spelling variants: words one edit apart, each led back to the common form it varies.

One inserted or deleted letter changes a word's letter counts by one in total, a replaced one
by two.  So k-d trees over letter counts find all candidates by pruning boxes that are
further away, for each pair of lengths (equal, or one letter more), and only within the
leaves that remain is the order of letters compared.  No pair is lost.

The upper part of each tree is grown from a sample of words and cuts the vocabulary into
cells of bounded size.  A word is sent to every cell that its near words can be in; there a
tree over the cell's own words answers it.  The sample's size (``SAMPLE``) changes how
evenly the cells are filled, not the result.

Cases: null and empty words are ignored, equal words are counted.  Words may hold any
characters.  Other columns are ignored.  Without words the result is empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cardwatch.sources.tables import Workspace

LETTERS = "a-zÀ-ÿ"
SHORTEST = 7
LEAST = 2  # occurrences of a word that counts
TIMES = 10  # how much more frequent than a variant its form is
# Characters are counted in so many bins, which can only bring words closer.
BINS = 96
SAMPLE = 1 << 17
CELL = 1 << 15
LEAF = 32
PAIRS = 1 << 18

CELLS = "length int, cell int, home boolean, word string, n bigint"


def words(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """(doc_id, word): each longest run of Latin letters in the texts that is long enough, with A-Z as a-z."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    runs = F.regexp_extract_all(F.translate("text", upper, upper.lower()), F.lit(f"[{LETTERS}]{{{shortest},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def variants(words: DataFrame, shortest: int = SHORTEST, least: int = LEAST, times: int = TIMES) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each distinct ``word`` that is long and frequent enough.

    ``form`` is the most frequent near word if it is ``times`` as frequent, ``root`` the last
    of the forms that follow from there.
    """
    with Workspace(words.sparkSession, "spelling") as work:
        known = work.save(words.where(F.char_length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n"))
                          .where(F.col("n") >= least))
        near = (known.mapInArrow(_sent(*_trees(known)), CELLS).groupBy("length", "cell")
                .applyInArrow(_near_in_cell, "word string, near string, near_n bigint"))
        best = near.groupBy("word").agg(
            F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
        formed = F.expr(f"-best.less >= {times} * n")
        found = work.save(known.join(best, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(formed, F.col("best.near")).alias("form"), F.when(formed, -F.col("best.less")).alias("form_n")))
        roots = _ends(found.where("form is not null").select("word", F.col("form").alias("root")), work)
        return work.keep(found.join(roots, "word", "left").select(
            "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def _ends(steps: DataFrame, work: Workspace) -> DataFrame:
    """The last word of the chain that starts at each (word, root); every pass doubles the steps taken."""
    steps = work.save(steps)
    while True:
        after = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = work.save(steps.join(after, "root", "left"))
        if further.where("next is not null").isEmpty():
            return steps
        steps = work.save(further.select("word", F.coalesce("next", "root").alias("root")))


def _codes(words: list[str], length: int) -> np.ndarray:
    """One row of code points for each word of ``length`` characters."""
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(-1, length)


def _counts(codes: np.ndarray) -> np.ndarray:
    """How many characters of each word fall into each bin."""
    out = np.zeros((len(codes), BINS), dtype=np.uint8 if codes.shape[1] < 256 else np.int32)
    rows = np.arange(len(codes))
    for column in (codes % BINS).T:
        out[rows, column] += 1
    return out


def grow(counts: np.ndarray, rows: np.ndarray, most: int) -> tuple:
    """A tree (bin, bound, rows up to it, rows above) over ``rows``; leaves are (rows,).

    Leaves hold at most ``most`` rows, or rows with equal counts.
    """
    if len(rows) > most:
        own = counts[rows]
        shares = np.array([(own > bound).mean(axis=0) for bound in range(3)])
        bound, letter = np.unravel_index(np.abs(shares - 0.5).argmin(), shares.shape)
        if not 0 < shares[bound, letter] < 1:  # more than three of each letter, or all alike
            letter = int((own.max(axis=0) - own.min(axis=0).astype(np.int64)).argmax())
            bound = int(np.median(own[:, letter]))
            bound -= bound == own[:, letter].max()
        above = own[:, letter] > bound
        if above.any() and not above.all():
            return int(letter), int(bound), grow(counts, rows[~above], most), grow(counts, rows[above], most)
    return (rows,)


def reach(tree: tuple, counts: np.ndarray, more: int, fewer: int) -> Iterator[tuple[tuple, np.ndarray]]:
    """Each leaf with the rows of ``counts`` that get into its box by adding ``more`` and removing ``fewer`` letters."""
    def visit(node, rows, up, down, low, high):
        if len(node) == 1:
            yield node, rows
            return
        letter, bound, under, above = node
        own = counts[rows, letter].astype(np.int64)
        was = low.get(letter, 0), high.get(letter, 1 << 40)
        rise = up - np.maximum(was[0] - own, 0) + np.maximum(bound + 1 - own, 0)
        fall = down - np.maximum(own - was[1], 0) + np.maximum(own - bound, 0)
        k = fall <= fewer
        if k.any():
            yield from visit(under, rows[k], up[k], fall[k], low, high | {letter: bound})
        k = rise <= more
        if k.any():
            yield from visit(above, rows[k], rise[k], down[k], low | {letter: bound + 1}, high)

    if len(counts):
        none = np.zeros(len(counts), dtype=np.int64)
        yield from visit(tree, np.arange(len(counts)), none, none, {}, {})


def _trees(known: DataFrame) -> tuple[dict[int, tuple], set[int]]:
    """For each length with many words, a tree whose leaves are cells, grown from a sample; and all lengths."""
    sizes = dict(known.groupBy(F.char_length("word").alias("length")).count().toArrow().to_pandas().itertuples(index=False))
    large = [length for length, n in sizes.items() if n > CELL and length < 256]
    every = max(1, sum(sizes[length] for length in large) // SAMPLE)
    sample = known.where(F.char_length("word").isin(large)).where(F.pmod(F.xxhash64("word"), F.lit(every)) == 0)
    by_length: dict[int, list[str]] = {}
    for word in sample.select("word").toArrow()["word"].to_pylist() if large else ():
        by_length.setdefault(len(word), []).append(word)
    trees = {}
    for length, own in by_length.items():
        numbers = iter(range(len(own)))
        number = lambda node: (next(numbers),) if len(node) == 1 else (*node[:2], number(node[2]), number(node[3]))
        tree = grow(_counts(_codes(own, length)), np.arange(len(own)), max(16, CELL // every))
        trees[length] = number(tree)
    return trees, set(sizes)


def _by_length(words: list[str]) -> Iterator[tuple[int, np.ndarray]]:
    lengths = np.array([len(w) for w in words], dtype=np.int64)
    for length in np.unique(lengths):
        yield int(length), np.flatnonzero(lengths == length)


def _sent(trees: dict[int, tuple], lengths: set[int]):
    """Each word once to its own cell (home), and to all others that its near words can be in."""
    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column(0).to_pylist()
            for length, rows in _by_length(words):
                counts = _counts(_codes([words[k] for k in rows], length))
                home = np.full(len(rows), -1)
                for (cell,), own in reach(trees.get(length, (0,)), counts, 0, 0):
                    home[own] = cell
                for target, more, fewer in ((length, 1, 1), (length + 1, 1, 0)):
                    if target in lengths:
                        for (cell,), own in reach(trees.get(target, (0,)), counts, more, fewer):
                            at_home = (home[own] == cell) & (target == length)
                            picked = batch.take(pa.array(rows[own]))
                            yield pa.record_batch({
                                "length": pa.array(np.full(len(own), target), pa.int32()),
                                "cell": pa.array(np.full(len(own), cell), pa.int32()),
                                "home": pa.array(at_home), "word": picked.column(0), "n": picked.column(1)})

    return sent


def _one_replaced(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a[:, None] != b[None]).sum(axis=2) == 1


def _one_more(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether a word of b is one of a with a letter put in: what they share at both ends covers a."""
    front = np.logical_and.accumulate(a[:, None] == b[None, :, :-1], axis=2).sum(axis=2)
    back = np.logical_and.accumulate((a[:, None] == b[None, :, 1:])[:, :, ::-1], axis=2).sum(axis=2)
    return front + back >= a.shape[1]


def _near_in_cell(table: pa.Table) -> pa.Table:
    """(word, near, near_n): the near words of a cell's own words."""
    length, words = table.column("length")[0].as_py(), table.column("word").to_pylist()
    home = table.column("home").to_numpy()
    points = np.flatnonzero(home)
    found = [[np.zeros(0, np.int64)] * 2]
    small = np.uint8 if all(map(str.isascii, words)) or max(map(max, words)) < "Ā" else np.uint32
    codes = _codes([words[k] for k in points], length).astype(small)
    tree = grow(_counts(codes), np.arange(len(points)), LEAF) if len(points) else None
    for size, rows in _by_length(words) if len(points) else ():
        asked = _codes([words[k] for k in rows], size).astype(small)
        test, fewer = (_one_replaced, 1) if size == length else (_one_more, 0)
        for (leaf,), own in reach(tree, _counts(asked), 1, fewer):
            step = max(1, PAIRS // (len(leaf) * length))
            for at in range(0, len(own), step):
                a, b = np.nonzero(test(asked[own[at:at + step]], codes[leaf]))
                query, point = rows[own[at + a]], points[leaf[b]]
                found.append([point, query])
                if size < length:  # nobody else tells the shorter word
                    found.append([query, point])
    word, near = (pa.array(np.concatenate(x)) for x in zip(*found, strict=True))
    return pa.table({"word": table.column("word").take(word), "near": table.column("word").take(near),
                     "near_n": table.column("n").take(near)})
