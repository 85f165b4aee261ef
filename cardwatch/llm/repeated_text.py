"""Removal of passages that already stand in an earlier document, by merging sorted suffixes.

A byte goes if it lies in a string of ``WINDOW`` bytes that also starts in a document with
a smaller ``doc_id``.  The result is exact: strings are compared, hashes only sort out text
that occurs once.

* Texts are packed into blocks.  Of every window, the anchor is its ``ANCHOR`` bytes with
  the smallest hash; equal windows have the same anchor at the same place.  Neighbouring
  windows mostly share it and form a unit.
* Only anchors found in two documents or more are followed up.  Blocks exchange 32-bit
  fingerprints to find them.
* For each of these, a block lists the suffix from the anchor to the end of the unit, and
  behind it the text before the anchor, backwards.  Sorted and front-coded, these runs are
  sent to the part that their anchor belongs to, where a loser tree merges them.  It
  remembers how far each run's head agrees with the last string given out, so a known
  common prefix is never compared again.
* In merged order, equal units and units with one anchor are neighbours.  Equal units leave
  only the smallest ``doc_id`` to look at; for units that differ, the windows around the
  anchor are compared.

A text that many documents share is sent once by each block.

Cases: a null text counts as empty.  Rows with one ``doc_id`` remove nothing from each other,
and a null ``doc_id`` counts as the largest.  Other columns are ignored.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from cardwatch.llm.words import mix, text_bytes
from cardwatch.sources.tables import Workspace, read_table

WINDOW = 50
ANCHOR = 24
# A unit has at most so many windows, and so many bytes before its anchor, one less.
SPAN = WINDOW - ANCHOR + 1
BLOCK = 4 << 20
# Positions looked at together; they fit the low bits of a key.
PLACE_BITS = 19
STRETCH = 1 << PLACE_BITS
# Bytes of a sorted string: anchor, bytes before and from the anchor on, rest, text before it.
WIDTH = 80
REST, BEFORE = ANCHOR + 2, WINDOW + 2
_BASE = 0x9E3779B97F4A7C15 | 1
_NO_ID = np.iinfo(np.int64).max

BLOCKS = "block bigint, ids binary, ends binary, data binary"
RUNS = "part int, block bigint, same binary, chars binary, docs binary, starts binary, hits binary"
RESULT = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary"


def without_repeats(docs: DataFrame, texts: bool = True) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept) for each row of ``docs`` (doc_id, text).

    ``kept`` is what remains of the text as UTF-8 bytes (a cut may fall inside a character);
    without ``texts`` it is left out.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with Workspace(spark, "repeated-text") as work, _placed(docs.select("doc_id", "text").mapInArrow(_packed, BLOCKS), parts) as blocks:
        prints = blocks.mapInArrow(_fingerprints(parts), "part int, block bigint, prints binary")
        again = prints.groupBy("part").applyInArrow(_found_twice, "part int, block bigint, prints binary")
        runs = blocks.groupBy("block").cogroup(again.groupBy("block")).applyInArrow(_runs(parts), RUNS)
        hits = runs.groupBy("part").applyInArrow(_merged, "block bigint, starts binary, hits binary")
        found = blocks.groupBy("block").cogroup(hits.groupBy("block")).applyInArrow(_cut(texts), RESULT)
        return work.keep(found if texts else found.drop("kept"))


@contextmanager
def _placed(blocks: DataFrame, parts: int) -> Iterator[DataFrame]:
    """``blocks`` as a table in buckets, so that what is found for a block comes to its texts and not they to it."""
    spark, name = blocks.sparkSession, f"text_blocks_{uuid.uuid4().hex}"
    with Workspace(spark, "text-blocks") as work:
        blocks.write.bucketBy(parts, "block").option("path", work.folder()).saveAsTable(name)
        try:
            yield spark.table(name)
        finally:
            spark.sql(f"DROP TABLE {name}")


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (doc_id, text) as blocks of about BLOCK bytes."""
    number = TaskContext.get().partitionId() << 33
    ids, texts, size = [], [], 0
    press = zstandard.ZstdCompressor()

    def block() -> pa.RecordBatch:
        values = np.concatenate(ids), np.cumsum([len(t) for t in texts]), b"".join(texts)
        return pa.record_batch({"block": [number], "ids": [values[0].tobytes()], "ends": [values[1].tobytes()],
                                "data": [press.compress(values[2])]})

    for batch in batches:
        data, offsets = text_bytes(batch.column(1))
        own = batch.column(0).cast(pa.int64()).fill_null(_NO_ID).to_numpy(zero_copy_only=False)
        for k, doc in enumerate(own):
            ids.append(own[k:k + 1])
            texts.append(data[offsets[k]:offsets[k + 1]].tobytes())
            size += len(texts[-1])
            if size >= BLOCK:
                yield block()
                ids, texts, size, number = [], [], 0, number + 1
    if texts:
        yield block()


class _Block:
    """One block's texts and units."""

    def __init__(self, row: dict):
        self.number = row["block"]
        self.ids = np.frombuffer(row["ids"], np.int64)
        self.ends = np.frombuffer(row["ends"], np.int64)
        text = zstandard.ZstdDecompressor().decompress(row["data"]) if self.ends[-1] else b""
        self.data = np.frombuffer(text, np.uint8)

    def units(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """First window, number of windows, anchor's place and anchor's hash of each unit."""
        crossing = np.zeros(len(self.data), dtype=bool)
        for end in self.ends:
            crossing[max(0, end - WINDOW + 1):end] = True
        found = [[np.zeros(0, np.int64)] * 3 + [np.zeros(0, np.uint64)]]
        for at in range(0, len(self.data) - WINDOW + 1, STRETCH - WINDOW):
            part = self.data[at:at + STRETCH - 1]
            hashes = _hashes(part)
            place = _smallest((hashes >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS))
                              | np.arange(len(hashes), dtype=np.uint64))
            place = (place & np.uint64(STRETCH - 1)).astype(np.int64)
            place[crossing[at:at + len(place)]] = -1
            first = np.concatenate([[0], np.flatnonzero(place[1:] != place[:-1]) + 1])
            many = np.diff(first, append=len(place))
            inside = place[first] >= 0
            anchor = place[first][inside]
            found.append([first[inside] + at, many[inside], anchor + at, hashes[anchor]])
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))

    def docs(self, places: np.ndarray) -> np.ndarray:
        """Where in ``ids`` the documents at these places stand."""
        return np.searchsorted(self.ends, places, "right")


def _hashes(data: np.ndarray) -> np.ndarray:
    """A hash of every ANCHOR bytes, put together from hashes of 8 bytes."""
    out, size = data.astype(np.uint64) + np.uint64(1), 1
    while size < 8:
        out = out[:-size] * np.uint64(pow(_BASE, size, 1 << 64)) + out[size:]
        size *= 2
    step, total = np.uint64(pow(_BASE, 8, 1 << 64)), 0
    for k in range(0, ANCHOR, 8):
        total = total * step + out[k:len(out) - ANCHOR + 8 + k]
    return mix(total)


def _smallest(keys: np.ndarray) -> np.ndarray:
    """The smallest of every SPAN neighbouring keys."""
    size = 1
    while 2 * size <= SPAN:
        keys = np.minimum(keys[:-size], keys[size:])
        size *= 2
    return np.minimum(keys[:len(keys) - SPAN + size], keys[SPAN - size:])


def _rows(table: pa.Table) -> Iterator[dict]:
    for k in range(table.num_rows):
        yield {name: table.column(name)[k].as_py() for name in table.column_names}


def _fingerprints(parts: int):
    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in _rows(batch):
                block = _Block(row)
                first, _, _, hashes = block.units()
                docs = block.docs(first)
                order = np.lexsort((docs, hashes))
                hashes, docs = hashes[order], docs[order]
                once = np.ones(len(hashes), dtype=bool)  # each document names an anchor once
                once[1:] = (hashes[1:] != hashes[:-1]) | (docs[1:] != docs[:-1])
                hashes = hashes[once]
                part = (hashes % np.uint64(parts)).astype(np.int32)
                order = np.argsort(part, kind="stable")
                short = (hashes[order] >> np.uint64(32)).astype(np.uint32)
                own, at = np.unique(part[order], return_index=True)
                yield pa.record_batch({
                    "part": pa.array(own, pa.int32()), "block": pa.array([block.number] * len(own), pa.int64()),
                    "prints": pa.array([x.tobytes() for x in np.split(short, at[1:])][:len(own)], pa.binary())})

    return prints


def _found_twice(table: pa.Table) -> pa.Table:
    """The fingerprints of each block that two documents or more have."""
    prints = [np.frombuffer(x, np.uint32) for x in table.column("prints").to_pylist()]
    every = np.concatenate(prints)
    order = np.argsort(every, kind="stable")
    same = every[order[1:]] == every[order[:-1]]
    twice = np.zeros(len(every), dtype=bool)
    twice[order[1:]] |= same
    twice[order[:-1]] |= same
    cuts = np.cumsum([len(x) for x in prints])[:-1]
    kept = [np.unique(x[own]).tobytes() for x, own in zip(prints, np.split(twice, cuts), strict=True)]
    return table.set_column(2, "prints", pa.array(kept, pa.binary()))


def _strings(data: np.ndarray, first: np.ndarray, many: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """A row of WIDTH bytes for each unit; equal rows stand for equal units."""
    out = np.zeros((len(first), WIDTH), dtype=np.uint8)
    before = anchor - first
    after = many + WINDOW - 1 - before
    out[:, :ANCHOR] = data[anchor[:, None] + np.arange(ANCHOR)]
    out[:, ANCHOR], out[:, ANCHOR + 1] = before, after
    for k in range(ANCHOR, WINDOW):
        own = np.flatnonzero(after > k)
        out[own, REST + k - ANCHOR] = data[anchor[own] + k]
    for k in range(SPAN - 1):
        own = np.flatnonzero(before > k)
        out[own, BEFORE + k] = data[anchor[own] - 1 - k]
    return out


def _words(strings: np.ndarray) -> np.ndarray:
    """Strings as big numbers of 8 bytes each, which sort alike."""
    return np.ascontiguousarray(strings).view(">u8").astype(np.uint64)


def _all_windows(many: np.ndarray) -> np.ndarray:
    """A bit for each of a unit's windows."""
    return ((np.uint64(1) << many.astype(np.uint64)) - np.uint64(1)).astype(np.uint32)


def _runs(parts: int):
    """Sorted, front-coded strings of a block for each part; and in any part, hits that the block settles itself."""
    def runs(blocks: pa.Table, again: pa.Table) -> pa.Table:
        out = {name: [] for name in ("part", "block", "same", "chars", "docs", "starts", "hits")}
        press = zstandard.ZstdCompressor()

        def give(part: int, number: int, **columns: np.ndarray) -> None:
            for name in out:
                out[name].append(press.compress(columns[name].tobytes()) if name in columns else None)
            out["part"][-1], out["block"][-1] = part, number

        for row in _rows(blocks) if again.num_rows else ():
            block = _Block(row)
            first, many, anchor, hashes = block.units()
            known = np.sort(np.concatenate([
                np.frombuffer(x["prints"], np.uint32).astype(np.uint64) << np.uint64(32) | np.uint64(x["part"])
                for x in _rows(again)]))
            part = hashes % np.uint64(parts)
            key = hashes >> np.uint64(32) << np.uint64(32) | part
            at = np.minimum(np.searchsorted(known, key), max(0, len(known) - 1))
            own = np.flatnonzero(known[at] == key) if len(known) else at[:0]
            first, many, anchor, part = first[own], many[own], anchor[own], part[own].astype(np.int64)
            if not len(own):
                continue
            docs = block.ids[block.docs(first)]
            strings = _strings(block.data, first, many, anchor)
            words = _words(strings)
            order = np.lexsort((docs, *words.T[::-1], part))
            first, many, docs, part, strings = first[order], many[order], docs[order], part[order], strings[order]
            fresh = np.ones(len(order), dtype=bool)
            fresh[1:] = (strings[1:] != strings[:-1]).any(axis=1) | (part[1:] != part[:-1])
            least = docs[np.flatnonzero(fresh)][np.cumsum(fresh) - 1]
            later = docs > least
            if later.any():
                give(block.number % parts, block.number, starts=first[later].astype(np.uint32), hits=_all_windows(many[later]))
            first, docs, part, strings = (x[~later] for x in (first, docs, part, strings))
            cuts = np.flatnonzero(np.diff(part, prepend=-1))
            same = np.zeros(len(part), dtype=np.uint8)
            unlike = strings[1:] != strings[:-1]
            same[1:] = np.where(unlike.any(axis=1), unlike.argmax(axis=1), WIDTH)
            same[cuts] = 0
            for low, high in zip(cuts, [*cuts[1:], len(part)], strict=True):
                rest = np.arange(WIDTH) >= same[low:high, None]
                give(int(part[low]), block.number, same=same[low:high], chars=strings[low:high][rest],
                     docs=docs[low:high], starts=first[low:high].astype(np.uint32))
        return pa.table({
            "part": pa.array(out["part"], pa.int32()), "block": pa.array(out["block"], pa.int64()),
            **{name: pa.array(out[name], pa.binary()) for name in list(out)[2:]}})

    return runs


def _decoded(same: np.ndarray, chars: np.ndarray) -> np.ndarray:
    """The strings of a front-coded run."""
    out = np.zeros((len(same), WIDTH), dtype=np.uint8)
    out[np.arange(WIDTH) >= same[:, None]] = chars
    rows = np.arange(len(same))
    for k in range(WIDTH):
        out[:, k] = out[np.maximum.accumulate(np.where(same <= k, rows, 0)), k]
    return out


def merge_runs(runs: Iterable[Iterable[list[int]]]) -> list[int]:
    """From which run each string of the merged order comes; runs give sorted, equally long lists of numbers.

    A loser tree in which every head knows how many numbers it shares with the string given
    out last.  The head that shares more is the smaller one; only heads that share equally many
    are compared, from there on.
    """
    sources, size = [iter(run) for run in runs], 1
    while size < len(sources):
        size *= 2
    heads = [next(s, None) for s in sources] + [None] * (size - len(sources))
    width = max(len(head or ()) for head in heads)
    shared = [-1 if head is None else 0 for head in heads]
    losers = [0] * size
    out = []

    def climb(run: int, node: int, stop: int) -> int:
        """Play ``run`` against the losers above ``node``; returns the winner."""
        head, own = heads[run], shared[run]
        while node > stop:
            other = losers[node]
            theirs = shared[other]
            if own == theirs and own >= 0:
                theirs_head = heads[other]
                while own < width and head[own] == theirs_head[own]:
                    own += 1
                if own < width and theirs_head[own] < head[own]:
                    shared[run], losers[node] = own, run
                    run, head, own = other, theirs_head, theirs
                else:
                    shared[other], own = own, theirs
            elif own < theirs:
                shared[run], losers[node] = own, run
                run, head, own = other, heads[other], theirs
            node >>= 1
        shared[run] = own
        return run

    winners = [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        losers[node] = winners[2 * node + 1]
        winners[node] = climb(winners[2 * node], node, node >> 1)
    run = winners[1]
    while heads[run] is not None:
        out.append(run)
        last, head = heads[run], next(sources[run], None)
        heads[run] = head
        own = -1
        if head is not None:
            own = 0
            while own < width and head[own] == last[own]:
                own += 1
        shared[run] = own
        run = climb(run, (run + size) >> 1, 0)
    return out


def _listed(strings: np.ndarray) -> Iterator[list[int]]:
    for at in range(0, len(strings), 1024):
        yield from _words(strings[at:at + 1024]).tolist()


def _merged(table: pa.Table) -> pa.Table:
    """The windows of each block's strings that also stand in a document with a smaller id."""
    unpack = zstandard.ZstdDecompressor()
    numbers = lambda row, name, kind: np.frombuffer(unpack.decompress(row[name]), kind)
    rows, found = [], []
    for row in _rows(table):
        if row["hits"]:
            found.append((row["block"], unpack.decompress(row["starts"]), unpack.decompress(row["hits"])))
        else:
            rows.append(row)
    runs = [_decoded(numbers(r, "same", np.uint8), numbers(r, "chars", np.uint8)) for r in rows]
    source = np.array(merge_runs(map(_listed, runs)), dtype=np.int64)
    order = np.empty(len(source), dtype=np.int64)  # the k-th string from a run is the run's k-th string
    order[np.argsort(source, kind="stable")] = np.arange(len(source))
    hits = np.empty(len(order), dtype=np.uint32)
    if rows:
        docs = np.concatenate([numbers(r, "docs", np.int64) for r in rows])
        hits[order] = _hits(np.concatenate(runs)[order], docs[order])
    for row, own in zip(rows, np.split(hits, np.cumsum([len(r) for r in runs])[:-1]), strict=False):
        found.append((row["block"], numbers(row, "starts", np.uint32)[own > 0].tobytes(), own[own > 0].tobytes()))
    return pa.table({"block": pa.array([x[0] for x in found], pa.int64()),
                     "starts": pa.array([x[1] for x in found], pa.binary()),
                     "hits": pa.array([x[2] for x in found], pa.binary())})


def _hits(strings: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each sorted string, a bit for every window of its unit that an earlier document has."""
    fresh = np.ones(len(strings), dtype=bool)
    fresh[1:] = (strings[1:] != strings[:-1]).any(axis=1)
    heads = np.flatnonzero(fresh)
    unit = np.cumsum(fresh) - 1
    least = np.minimum.reduceat(docs, heads)
    texts = strings[heads]
    before, after = texts[:, ANCHOR].astype(np.int64), texts[:, ANCHOR + 1].astype(np.int64)
    every = _all_windows(before + after - WINDOW + 1)

    lone = np.ones(len(heads) + 1, dtype=bool)  # whether the unit has another anchor than the one before
    lone[1:-1] = (texts[1:, :ANCHOR] != texts[:-1, :ANCHOR]).any(axis=1)
    rows = np.flatnonzero(~(lone[:-1] & lone[1:]))
    earlier = np.zeros(len(heads), dtype=np.uint32)
    # The text around the anchor, which stands in the same columns of every row.
    around = np.concatenate([texts[rows, BEFORE:BEFORE + SPAN - 1][:, ::-1], texts[rows, :ANCHOR],
                             texts[rows, REST:REST + WINDOW - ANCHOR]], axis=1)
    weights = mix(np.arange(1, around.shape[1] + 1, dtype=np.uint64)) | np.uint64(1)
    sums = np.zeros((len(rows), around.shape[1] + 1), dtype=np.uint64)
    np.cumsum((around.astype(np.uint64) + np.uint64(1)) * weights, axis=1, out=sums[:, 1:])
    for column in range(SPAN):
        back = SPAN - 1 - column  # bytes of the window before the anchor
        own = np.flatnonzero((before[rows] >= back) & (after[rows] >= WINDOW - back))
        if not len(own):
            continue
        windows = around[own, column:column + WINDOW]
        kind = sums[own, column + WINDOW] - sums[own, column]
        order = np.argsort(kind, kind="stable")
        new = np.ones(len(own), dtype=bool)
        new[1:] = kind[order][1:] != kind[order][:-1]
        if (windows[order][1:] != windows[order][:-1])[~new[1:]].any():  # one sum for two strings
            kind = np.unique(np.ascontiguousarray(windows).view(f"V{WINDOW}").ravel(), return_inverse=True)[1]
            order = np.argsort(kind, kind="stable")
            new[1:] = kind[order][1:] != kind[order][:-1]
        first = np.minimum.reduceat(least[rows[own[order]]], np.flatnonzero(new))[np.cumsum(new) - 1]
        hit = rows[own[order]][first < least[rows[own[order]]]]
        earlier[hit] |= (np.uint32(1) << (before[hit] - back).astype(np.uint32))
    return np.where(docs > least[unit], every[unit], earlier[unit])


def _cut(texts: bool):
    """The result rows of a block."""
    def cut(blocks: pa.Table, hits: pa.Table) -> pa.Table:
        out = []
        for row in _rows(blocks):
            block = _Block(row)
            begins = np.zeros(len(block.data) + 1, dtype=np.int32)
            for found in _rows(hits):
                starts, bits = np.frombuffer(found["starts"], np.uint32), np.frombuffer(found["hits"], np.uint32)
                for k in range(SPAN):
                    begins[starts[bits >> np.uint32(k) & np.uint32(1) > 0] + np.uint32(k)] = 1
            total = np.concatenate([[0], np.cumsum(begins[:-1])])
            low = np.maximum(np.arange(len(block.data)) - WINDOW + 1, 0)
            gone = total[1:] > total[low]
            for doc_id, start, end in zip(block.ids.tolist(), [0, *block.ends[:-1]], block.ends, strict=True):
                own = gone[start:end]
                kept = block.data[start:end][~own].tobytes()
                spans = int(own[:1].sum() + (own[1:] & ~own[:-1]).sum())
                out.append((None if doc_id == _NO_ID else doc_id, len(own), int(own.sum()), spans,
                            hashlib.sha256(kept).hexdigest(), kept if texts else None))
        kinds = [pa.int64()] * 4 + [pa.string(), pa.binary()]
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
        return pa.table([pa.array([r[k] for r in out], kind) for k, kind in enumerate(kinds)], names)

    return cut


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without passages of earlier ones."""
    return without_repeats(read_table(spark, data_dir, "documents"), texts=False)
