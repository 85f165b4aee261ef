"""Document quality by weak supervision.

Each rule looks at counts of a whole text and votes good, bad or not at all.  No rule
is trusted by itself: expectation-maximisation over the vote patterns of all documents
estimates how often good and bad documents get each vote from each rule, and with these
accuracies a document's votes give the probability that it is good.  One bad vote is
outweighed where other rules clearly speak for the text: a page of prices has many
symbols, but its words and sentences are those of prose.

A few documents fail outright: those under 20 words, and those with over 30 % of their
words in repeated runs of eight.

Cases: a null text has no words and fails.  Equal texts get equal verdicts.  An empty
table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T

from cardwatch.llm.words import slices, text_bytes, window_hashes, word_bounds, word_hashes
from cardwatch.sources.tables import Workspace, read_table

REPEAT_WINDOW = 8
KEEP_FROM = 0.5
# No rule is taken to be surer than this: in either class, each of its votes has at least
# this probability.  So no single vote decides, however rare the exceptions seen so far.
LEAST = 0.01
# At most this share of good documents gets a bad vote from any one rule.  Without such a
# bound, estimation may take a common fault for a trait of good documents.
FALSE_ALARMS = 0.1
# A bad vote is at least so many times as common among bad documents as among good ones, so
# it never speaks for a document, even where few documents show that fault.
SWAY = 3.0
BASE_FAILED = "n_words < 20 or 100 * n_repeat_words > 30 * n_words"

# Name: (votes good if, votes bad if).  The second holds where both do.  Short words are
# mostly the articles and prepositions of prose; the rule abstains on text in other scripts.
RULES = {
    "symbols": ("200 * n_symbols <= word_chars", "50 * n_symbols > word_chars"),
    "shouting": ("100 * n_upper <= 12 * n_letters and 100 * n_exclamations <= 2 * n_words",
                 "100 * n_upper > 25 * n_letters or 100 * n_exclamations > 10 * n_words"),
    "repetition": ("100 * n_repeat_words <= 15 * n_words and 100 * n_distinct_words > 25 * least(n_words, 400)",
                   "100 * n_repeat_words > 25 * n_words or 100 * n_distinct_words < 20 * least(n_words, 400)"),
    "plain_words": ("100 * n_plain_words >= 90 * n_words", "100 * n_plain_words < 75 * n_words"),
    "short_words": ("2 * n_letters > word_chars and 100 * n_short_words >= 15 * n_words",
                    "2 * n_letters > word_chars and 100 * n_short_words < 8 * n_words"),
    "word_length": ("word_chars between 3 * n_words and 9 * n_words",
                    "word_chars < 2 * n_words or word_chars > 14 * n_words"),
    "sentences": ("n_words <= 60 * n_stops", "n_words > 200 * greatest(n_stops, 1)"),
}

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_upper", "n_letters", "n_exclamations", "n_distinct_words", "n_stops",
          "n_plain_words", "n_short_words"]


def _classes(characters: str) -> np.ndarray:
    table = np.zeros(256, dtype=np.uint8)
    table[list(characters.encode())] = 1
    return table


_CLASSES = {
    "n_symbols": _classes("#*$%&|<>"),
    "n_upper": _classes("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    "n_letters": _classes("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"),
    "n_exclamations": _classes("!"),
    "n_stops": _classes(".?"),
}
# Plain words are letters, with at most such marks around or between them.
_NOT_PLAIN = _classes("".join(c for c in map(chr, range(33, 127)) if not c.isalpha() and c not in ".,;:!?'\"()-"))
_LETTERS = _CLASSES["n_letters"].copy()
_LETTERS[0xC0:] = 1
SHORT_WORD = 3
# Bytes that begin a character and are not white space.
_IN_WORDS = np.ones(256, dtype=np.uint8)
_IN_WORDS[0x80:0xC0] = 0
_IN_WORDS[list(b" \t\n\v\f\r")] = 0


@F.arrow_udf(T.StructType([T.StructField(c, T.LongType()) for c in COUNTS]))
def text_counts(texts: pa.Array) -> pa.Array:
    """Counts of each whole text, by the names in COUNTS."""
    found = {name: [] for name in COUNTS}
    for part in slices(texts):
        data, offsets = text_bytes(part)
        for name, table in {**_CLASSES, "word_chars": _IN_WORDS}.items():
            sums = np.concatenate([[0], np.cumsum(table[data], dtype=np.int64)])
            found[name].extend(np.diff(sums[offsets]))
        starts, ends, first = word_bounds(data, offsets)
        odd, letters = (np.concatenate([[0], np.cumsum(table[data], dtype=np.int64)]) for table in (_NOT_PLAIN, _LETTERS))
        size = letters[ends] - letters[starts]
        plain = (odd[ends] == odd[starts]) & (size > 0)
        for name, chosen in (("n_plain_words", plain), ("n_short_words", plain & (size <= SHORT_WORD))):
            found[name].extend(np.diff(np.concatenate([[0], np.cumsum(chosen)])[first]))
        words = word_hashes(data, starts, ends)
        runs = window_hashes(words, REPEAT_WINDOW)
        found["n_words"].extend(np.diff(first))
        for low, high in zip(first[:-1], first[1:], strict=True):
            found["n_distinct_words"].append(len(np.unique(words[low:high])))
            found["n_repeat_words"].append(_repeated(runs[low:max(low, high - REPEAT_WINDOW + 1)]))
        for text in part.to_pylist():
            lines = [x for x in (text or "").split("\n") if x.strip(" \t\v\f\r")]
            found["n_dup_lines"].append(len(lines) - len(set(lines)))
    return pa.StructArray.from_arrays([pa.array(found[c], pa.int64()) for c in COUNTS], COUNTS)


def _repeated(runs: np.ndarray) -> int:
    """How many words lie in runs that occur twice or more."""
    order = np.argsort(runs, kind="stable")
    same = runs[order][1:] == runs[order][:-1]
    if not same.any():
        return 0
    again = np.zeros(len(runs), dtype=bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    at = np.flatnonzero(again)
    return int(np.minimum(np.diff(at), REPEAT_WINDOW).sum()) + REPEAT_WINDOW


def votes() -> Column:
    """An array with each rule's vote: 1 good, -1 bad, 0 none."""
    return F.array(*[F.when(F.expr(bad), -1).when(F.expr(good), 1).otherwise(0) for good, bad in RULES.values()])


def fit(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200,
        false_alarms: float = FALSE_ALARMS) -> tuple[float, np.ndarray]:
    """Expectation-maximisation over vote patterns (rows) and how many documents have them.

    Returns the share of good documents and a table [class, rule, vote + 1] of vote
    probabilities (class 0 bad, 1 good).  It starts from taking documents with two bad
    votes or more for bad, and those with one for uncertain.
    """
    given = np.stack([patterns + 1 == v for v in range(3)], axis=2).astype(float)
    good = np.array([0.999, 0.5, 0.001])[np.minimum((patterns < 0).sum(axis=1), 2)]
    for _ in range(rounds):
        weights = np.stack([(1 - good) * counts, good * counts])
        table = np.einsum("cp,prv->crv", weights, given) + 0.5
        table /= table.sum(axis=2, keepdims=True)
        table[1, :, 0] = np.minimum(table[1, :, 0], false_alarms)
        table = np.maximum(table, LEAST)
        table[0, :, 0] = np.maximum(table[0, :, 0], SWAY * table[1, :, 0])
        table[:, :, 1] = table[:, :, 1].mean(axis=0)  # to abstain says nothing
        share = (weights[1].sum() + 1) / (counts.sum() + 2)
        logs = np.einsum("crv,prv->cp", np.log(table), given) + np.log([[1 - share], [share]])
        before, good = good, 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))
        if np.abs(good - before).max(initial=0) < 1e-6:
            break
    return float(share), table


def judged(counted: DataFrame, keep_from: float = KEEP_FROM) -> DataFrame:
    """Add votes, base_failed, p_good (the probability of a good document) and kept.

    ``counted`` has the columns of COUNTS; it is read twice.
    """
    voted = counted.withColumn("votes", votes()).withColumn("base_failed", F.expr(BASE_FAILED))
    # At most three to the power of the number of rules patterns, whatever the input's size.
    seen = voted.groupBy("votes").agg(F.count("*").alias("n")).collect()
    patterns = np.array([r["votes"] for r in seen], dtype=int).reshape(len(seen), len(RULES))
    share, table = fit(patterns, np.array([r["n"] for r in seen], dtype=float))
    odds = F.lit(float(np.log(share / (1 - share))))
    for k, gain in enumerate(np.log(table[1] / table[0])):
        odds = odds + F.element_at(F.array(*map(F.lit, map(float, gain))), F.col("votes")[k] + 2)
    return (voted.withColumn("p_good", 1 / (1 + F.exp(-odds)))
            .withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= keep_from)))


def good_documents(docs: DataFrame, keep_from: float = KEEP_FROM) -> DataFrame:
    """The rows of ``docs`` that pass."""
    with Workspace(docs.sparkSession, "good-documents") as work:
        counted = work.save(docs.withColumn("_counts", text_counts("text")))
        row = F.struct(*docs.columns).alias("_row")
        return work.keep(judged(counted.select(row, "_counts.*"), keep_from).where("kept").select("_row.*"))


def document_quality(spark, data_dir: str) -> DataFrame:
    """Counts, quality and verdict of every document."""
    docs = read_table(spark, data_dir, "documents")
    with Workspace(spark, "document-quality") as work:
        counted = work.save(docs.select("doc_id", text_counts("text").alias("c")).select("doc_id", "c.*"))
        return work.keep(judged(counted).select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
            "p_good", "votes"))
