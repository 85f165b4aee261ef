"""Personal data in text: patterns, and a conditional random field for what they miss.

Patterns find e-mail addresses, IP addresses, payment-card numbers that pass the Luhn
check, and international phone numbers.  A linear-chain conditional random field over
word shapes, trained from the small labelled table below, adds spans that the patterns
reject as a whole: card numbers with a wrong check digit, or a phone number that runs
into the number after it.

Only words with a digit or an @ can be part of a span, so every other word splits the
chain and the runs between them are decoded exactly, in batches.  The two words before a
run with seven digits or more count as well: "order" speaks against a card number, "call"
for a phone number without a country code.

Positions are code points, ends exclusive.  A null text is empty and has no spans.  ``find``
replaces an input column named ``spans``; ``masked`` keeps all columns but the text as they are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from cardwatch.llm.words import slices, text_bytes, word_bounds
from cardwatch.sources.tables import bound_batches, read_table

KINDS = ("email", "ip", "card", "phone")
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
EMAIL_BEFORE = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
DATE = re.compile(r"(?:19|20)[0-9]{2}([-/.])[0-9]{1,2}\1[0-9]{1,2}|[0-9]{1,2}([-/.])[0-9]{1,2}\2(?:19|20)[0-9]{2}")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Made-up sentences; spans are marked as [kind:text].
EXAMPLES = """
write to [email:ana.lima@example.com] or call [phone:+44 20 7946 0958] today
reach me at [email:j_doe99@mail.example.org], thanks
card [card:4929 1234 5678 9012] expires 09/27
paid with [card:5100112233445566] on 2024-03-05
cards [card:6011000011112222] [card:3530111333300000] were used
the number [card:9807123456789012] and [card:1234567890123456].
account [card:4000-1234-5678-9010] was closed
from [ip:10.20.30.40] at 12:30:05
server [ip:192.0.2.15] answered in 35 ms
hosts [ip:198.51.100.7] [ip:203.0.113.99] are down
phone [phone:+1 (212) 555-0147] or [phone:+1 (646) 555-0199]
[phone:+1 (303) 555-0123] [ip:203.0.113.5] [email:b7@mail2.example.net] were logged
[phone:+1 (404) 555-0188] [card:7420123412341234] in one line
ring [phone:+49 30 901820] before 18:00
[card:8123456712345678] [email:x.12@mail4.example.com] joined
tel [phone:+33 1 99 00 12 34] fax
[ip:100.64.12.200] [card:2720123456781234] twice
[phone:+1 (505) 555-0104] [ip:10.0.0.7] and [phone:+1 (606) 555-0105] [ip:192.0.2.1]
[phone:+1 (707) 555-0106] [card:5555123412341234] follow
upgrade to v2.0 or v3.1.4, then python3.12 and x86_64
address 999.1.1.1 and 300.400.1.2 are no addresses
b2b and mp3 files in h264, a4 or 3d
licensed under the license, version 2.0. all rights
version 3. of 29 june 2007
under cc by-nc 4.0. and by-sa 3.0
release 10.15.7 and build 1.2.3 of 2021
token = "04dbebab91ab85687d33eeaaf9ac699e1188f962" was leaked
key 9f86d081884c7d659a2feaa0c55ad015 is a hash
in 1999 and 2024 there were 1,250,000 people
price 19.99 or 1200 for 3 items
order 100200300 shipped on 12.05.2023
id 20230512123045123456789 is long
isbn 978-3-16-148410-0 on page 12
about 3-4 hours, 10% of 50 kg, at 7:45
room 101, floor 2, 4th street 15b
@anna and @bob2 said so @ 5 pm
chapter 4 section 2.1.3 table 12
timestamp 1700000000 or 1700000000123
stock 0001 0002 0003 0004 in rows
values 020 7946 0958 and 030 901820
part 555-0142 or 212-555-0142
""".strip()

# Made-up numbers that only the words before them tell apart.  Here these words are learned;
# the examples above are learned without them.
IN_CONTEXT = """
order 1234567890123456 order number 9807123456789012 order 4929 1234 5678 9012
invoice 5100112233445566 invoice number 6011000011112222
tracking 7420123412341234 tracking number 8123456712345678
parcel 4000123456789010 shipment 2720123456781234
serial 3530111333300000 serial number 1234567890123456
ticket 9807123456789012 reference 5555123412341234 batch 4929123456789012
timestamp 1700000000123456 transaction 8123456712345678
card [card:4929 1234 5678 9012] card number [card:9807123456789012]
visa [card:4000123456789010] mastercard [card:5100112233445566]
call [phone:020 7946 0958] call [phone:212-555-0142] call [phone:(212) 555-0142]
phone [phone:030 901820] phone number [phone:020 7946 0111] phone [phone:555-0142]
mobile [phone:07700 900123] mobile number [phone:07700900456]
tel [phone:030 901820] tel [phone:(212) 555-0177] telephone [phone:020 7946 0222]
ring [phone:0161 496 0123] dial [phone:555-0199] dial [phone:01 99 00 12 34]
fax [phone:030 901821] fax [phone:212-555-0143] whatsapp [phone:07700 900789]
order 555-0142 order number 020 7946 0958 part number 212-555-0142 serial number 030 901820
call 2024-03-05 phone 12.05.2023 dial 2023/12/24 mobile 1999-10-31 tel 1.12.2021
""".strip()

STATES = ["O", *(f"{at}-{kind}" for kind in KINDS for at in "BI")]
IMPOSSIBLE = -1e4
SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                                  T.StructField("end", T.IntegerType()), T.StructField("by_pattern", T.BooleanType())]))


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind number, start, end) of the pattern matches, by kind, then start."""
    found = []
    at = text.find("@")
    free = 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in EMAIL_BEFORE:
            start -= 1
        match = EMAIL.match(text, start)
        if match:
            found.append((0, start, match.end()))
            free = match.end()
        at = text.find("@", max(at + 1, free))
    for m in IP.finditer(text):
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in (q.lstrip("0") for q in m[0].split("."))):
            found.append((1, *m.span()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16 and _luhn(m[0].replace(" ", "").replace("-", "")):
            found.append((2, *m.span()))
    if "+" in text:
        found += [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


def _luhn(digits: str) -> bool:
    if not 16 <= len(digits) <= 19:
        return False
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def core(word: str) -> tuple[int, int]:
    """Where a word starts and ends without the punctuation around it."""
    start, end = 0, len(word)
    while start < end and not (word[start].isalnum() or word[start] in "+(@"):
        start += 1
    while end > start and not word[end - 1].isalnum():
        end -= 1
    return start, end


def shape_features(word: str) -> tuple[str, ...]:
    """What the model sees of a word: its shape, and how long its digits are."""
    octets = word.split(".")
    address = len(octets) == 4 and all(re.fullmatch("[0-9]{1,3}", p) and int(p) < 256 for p in octets)
    date = bool(DATE.fullmatch(word))
    word = re.sub(r"[^\W\d_]+", "a", word)
    runs = [len(r) for r in re.findall(r"[0-9]+", word)]
    short = re.sub(r"(a?d)+a?", lambda m: m[0] if len(m[0]) < 4 else "mix", re.sub(r"[0-9]+", "d", word))
    digits = sum(runs)
    size = next((str(k) for k in (0, 3, 7, 11, 15, 19) if digits <= k), "more")
    return f"shape {short[:24]}", f"digits {size}", f"shape {short[:24]} digits {size}", \
        f"longest {min(max(runs, default=0), 20)}", f"first {short[:1]}", f"at {'@' in word} dots {min(word.count('.'), 4)}", \
        f"address {address}", f"date {date}"


def context_features(before: list[str], digits: int) -> tuple[str, ...]:
    """What the model sees of the words before a run, which has so many digits."""
    if digits < 7:
        return ()
    size = "up to 15" if digits <= 15 else "up to 19" if digits <= 19 else "more"
    return tuple(f"after {word.strip('.,:;#()').lower()} digits {size}" for word in before[-2:])


@dataclass(frozen=True)
class Model:
    """Weights of features by state, and of one state after another (row, then column)."""

    features: dict[str, int]
    weights: np.ndarray
    moves: np.ndarray

    def scores(self, word: str) -> np.ndarray:
        return self.total(shape_features(word))

    def total(self, features: tuple[str, ...]) -> np.ndarray:
        return self.weights[[self.features[f] for f in features if f in self.features]].sum(axis=0)


def labelled_runs(examples: str, in_context: bool = False) -> list[tuple[list[str], list[int], tuple[str, ...]]]:
    """Runs of words that can be part of a span, with their states and context features."""
    runs = []

    def close():
        if words:
            digits = sum(map(str.isdigit, "".join(words)))
            runs.append((words, states, context_features(before, digits) if in_context else ()))

    for line in examples.splitlines():
        before, words, states = [], [], []
        for kind, inside, outside in re.findall(r"\[(\w+):([^\]]*)\]|([^\s\[]+)", line):
            for k, word in enumerate((inside or outside).split()):
                start, end = core(word)
                if not re.search(r"[0-9@]", word):
                    close()
                    before, words, states = [*(before if not words else []), word], [], []
                elif start < end:
                    words.append(word[start:end])
                    states.append(STATES.index(f"{'I' if k else 'B'}-{kind}") if kind else 0)
        close()
    return runs


def train(examples: str = EXAMPLES, in_context: str = IN_CONTEXT, steps: int = 300, rate: float = 0.2,
          shrink: float = 0.02) -> Model:
    """Maximise the likelihood of the labelled runs by gradient ascent over all runs at once."""
    runs = labelled_runs(examples) + labelled_runs(in_context, True)
    names = sorted({f for words, _, around in runs for f in [*around, *(f for w in words for f in shape_features(w))]})
    index = {f: k for k, f in enumerate(names)}
    longest, n = max(len(w) for w, _, _ in runs), len(STATES)
    shape = (len(runs), longest)
    there, gold = np.zeros(shape, bool), np.zeros(shape, int)
    seen = np.zeros((*shape, len(names)))
    for r, (words, states, around) in enumerate(runs):
        there[r, :len(words)], gold[r, :len(words)] = True, states
        for k, word in enumerate(words):
            seen[r, k, [index[f] for f in (*shape_features(word), *around)]] = 1
    # Within a span the inside state follows the first or an inside state of its kind.
    allowed = np.array([[not b.startswith("I") or a[2:] == b[2:] for b in STATES] for a in STATES])
    weights, moves = np.zeros((len(names), n)), np.zeros((n, n))
    sums = np.full_like(weights, 1e-8), np.full_like(moves, 1e-8)
    # After its last word a run stays in state O at no cost: outside words follow.
    want = np.eye(n)[gold] * there[:, :, None]
    before = np.concatenate([np.zeros((len(runs), 1), int), gold[:, :-1]], axis=1)
    want_moves = np.zeros((n, n))
    np.add.at(want_moves, (before[there], gold[there]), 1)
    for _ in range(steps):
        at, step = seen @ weights, np.where(allowed, moves, IMPOSSIBLE)
        forward = np.empty((*shape, n))
        back = np.zeros((*shape, n))
        forward[:, 0] = step[0] + at[:, 0]
        for k in range(1, longest):
            forward[:, k] = _log_sum(forward[:, k - 1, :, None] + step, 1) + at[:, k]
        for k in range(longest - 2, -1, -1):
            later = _log_sum(step + (at[:, k + 1] + back[:, k + 1])[:, None], 2)
            back[:, k] = np.where(there[:, k + 1, None], later, 0)
        both = forward + back
        total = _log_sum(both, 2)
        have = np.exp(both - total[:, :, None]) * there[:, :, None]
        pairs = np.exp(forward[:, :-1, :, None] + step + (at + back)[:, 1:, None] - total[:, 1:, None, None])
        have_moves = (pairs * there[:, 1:, None, None]).sum(axis=(0, 1))
        have_moves[0] += have[:, 0].sum(axis=0)
        slopes = (np.einsum("rkf,rks->fs", seen, want - have) - shrink * weights,
                  want_moves - have_moves - shrink * moves)
        for value, slope, total_slope in zip((weights, moves), slopes, sums, strict=True):
            total_slope += slope ** 2
            value += rate * slope / np.sqrt(total_slope)
    return Model(index, weights, np.where(allowed, moves, IMPOSSIBLE))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


def decode(scores: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """The best states of runs of one length: scores [run, word, state] to states [run, word]."""
    best, came = moves[0] + scores[:, 0], []
    for k in range(1, scores.shape[1]):
        ways = best[:, :, None] + moves
        came.append(ways.argmax(axis=1))
        best = ways.max(axis=1) + scores[:, k]
    states = [best.argmax(axis=1)]
    for back in reversed(came):
        states.append(np.take_along_axis(back, states[-1][:, None], axis=1)[:, 0])
    return np.stack(states[::-1], axis=1)


_MARKS = np.zeros(256, dtype=np.int64)
_MARKS[list(b"0123456789@")] = 1
_DIGITS = _MARKS.copy()
_DIGITS[ord("@")] = 0


def model_spans(texts: pa.Array, model: Model) -> Iterator[list[tuple[int, int, int]]]:
    """For each text, the (kind number, start, end) that the model finds."""
    data, offsets = text_bytes(texts)
    starts, ends, first = word_bounds(data, offsets)
    marks = np.concatenate([[0], np.cumsum(_MARKS[data])])
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    chosen = np.flatnonzero(marks[ends] > marks[starts])
    row = np.searchsorted(first, chosen, "right") - 1
    scores = lru_cache(1 << 16)(model.scores)
    words, spans, kept = [], [], []
    for k, w in enumerate(chosen):
        word = data[starts[w]:ends[w]].tobytes().decode()
        low, high = core(word)
        if low < high:
            begin = int(points[starts[w]] - points[offsets[row[k]]])
            words.append(word[low:high])
            spans.append((begin + low, begin + high))
            kept.append(k)
    chosen, row = chosen[kept], row[kept]
    found: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
    if len(chosen):
        at = np.stack([scores(w) if len(w) < 100 else model.scores(w) for w in words])
        cuts = np.flatnonzero(np.concatenate([[True], (np.diff(chosen) > 1) | (np.diff(row) > 0), [True]]))
        lengths = np.diff(cuts)
        digits = np.concatenate([[0], np.cumsum(_DIGITS[data])])
        in_run = digits[ends[chosen[cuts[1:] - 1]]] - digits[starts[chosen[cuts[:-1]]]]
        for k in np.flatnonzero(in_run >= 7):
            w = chosen[cuts[k]]
            # No known word is longer than 40 bytes.
            before = [data[starts[b]:min(ends[b], starts[b] + 40)].tobytes().decode(errors="replace")
                      for b in range(max(first[row[cuts[k]]], w - 2), w)]
            at[cuts[k]:cuts[k + 1]] += model.total(context_features(before, int(in_run[k])))
        states = np.zeros(len(chosen), dtype=int)
        for length in np.unique(lengths):
            where = cuts[:-1][lengths == length][:, None] + np.arange(length)
            states[where] = decode(at[where], model.moves)
        for k in np.flatnonzero(states % 2 == 1):
            last = k  # a run never begins with an inside state
            while last + 1 < len(states) and states[last + 1] == states[k] + 1:
                last += 1
            found[row[k]].append((int(states[k]) // 2, spans[k][0], spans[last][1]))
    yield from found


def find(docs: DataFrame, model: Model | None = None, name: str = "spans") -> DataFrame:
    """``docs`` with the column ``name``: kind, start, end, and whether a pattern found it.

    Sorted by kind, in the order of KINDS, then start.  The model's spans do not overlap
    those of the patterns.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model or train())
    bound_batches(docs.sparkSession)

    @F.arrow_udf(SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        out = []
        for part in slices(texts):
            for text, more in zip(part.to_pylist(), model_spans(part, shared.value), strict=True):
                base = pattern_spans(text) if text else []
                more = [m for m in more if all(m[2] <= s or e <= m[1] for _, s, e in base)]
                out.append([{"kind": KINDS[k], "start": s, "end": e, "by_pattern": p}
                            for k, s, e, p in sorted([(*b, True) for b in base] + [(*m, False) for m in more])])
        return pa.array(out, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()),
                                                 ("end", pa.int32()), ("by_pattern", pa.bool_())])))

    return docs.withColumn(name, spans("text"))


def masked(docs: DataFrame, model: Model | None = None) -> DataFrame:
    """``docs`` with every span replaced by its kind in angle brackets, as in ``<email>``."""
    order = F.array_sort("_personal", lambda a, b: a["start"] - b["start"])
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def cut(done, span):
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.when(
            span["start"] < done["at"], done["parts"]).otherwise(F.concat(done["parts"], F.array(
                F.substring("text", done["at"] + 1, span["start"] - done["at"]),
                F.concat(F.lit("<"), span["kind"], F.lit(">"))))).alias("parts"))

    clean = F.aggregate(order, start, cut, lambda done: F.concat(
        F.array_join(done["parts"], ""), F.substring("text", done["at"] + 1, F.char_length("text"))))
    return find(docs, model, "_personal").withColumn(
        "text", F.when(F.size("_personal") > 0, clean).otherwise(F.col("text"))).drop("_personal")


def personal_data(spark, data_dir: str) -> DataFrame:
    """Per document: how many spans patterns find of each kind, and all spans as text."""
    found = find(read_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["by_pattern"])
    counts = [F.size(F.array_remove(F.transform(base, lambda s: s["kind"] != kind), True)).cast("bigint").alias(f"n_{kind}")
              for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed("spans").alias("spans"))
