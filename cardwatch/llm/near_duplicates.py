"""Near-duplicate documents by an exact set-similarity self-join on word shingles.

A document's set holds its distinct runs of five lower-cased words (a shorter text is
one run).  Two documents link when their sets' Jaccard similarity reaches the
threshold; a class holds all documents that links connect.  No link is lost.

The join uses relations between sets to skip work:

* Sets that are equal become one.
* Two similar sets share an element among the first few of either, in any common
  order.  Only these prefixes are indexed, common elements last.
* Every index list first compares each member with the one before it only, in an order
  of about equal sizes that differs between lists.  Sets that link need no further
  comparison inside the resulting class: a member's class follows from the answers
  already found for the set it resembles.
* What remains of a list is cut by position into blocks of bounded length.  A pair of
  blocks is skipped when their set sizes cannot match or when they hold one class.  Of the
  others, sets whose size and place of the shared element leave no partner are dropped; the
  rest is compared in arrays with a bit-map bound, and only pairs that pass it are counted
  exactly.
* Two sets that share several lists are left to the list of the first element they share,
  if the first elements of both prefixes tell it.

Elements and sets are known by 64-bit hashes: among a billion distinct texts, the
chance that any two are taken for one is about 3 %.

Cases: a null or empty text has no shingles and links with nothing.  Rows with one
``doc_id`` are told apart by their text.  A class is named by its smallest ``doc_id``
that is not null.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cardwatch.llm.components import connected_components
from cardwatch.llm.words import mix, slices, text_bytes, window_hashes, word_bounds, word_hashes
from cardwatch.sources.tables import Workspace, read_table

SHINGLE = 5
PERCENT = 75
# Elements put last in the common order, and how many each task may propose.  They only
# shorten index lists: the result is the same for any choice.
COMMON = 1 << 18
PER_TASK = 1 << 17
BITS = 1024
BLOCK = 4096
# Elements of a prefix that tell which list answers for a pair.
HEAD = 16

FEATURES = "struct<node: bigint, n: int, prefix: array<bigint>, bits: binary>"
SET = "struct<node: bigint, items: array<bigint>>"


def near_duplicates(docs: DataFrame, percent: int = PERCENT, work: Workspace | None = None) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of ``docs`` (doc_id, text)."""
    if work is None:
        with Workspace(docs.sparkSession, "near-duplicates") as work:
            return work.keep(near_duplicates(docs, percent, work))
    sets, classes = _classes(docs.select("doc_id", "text"), percent, work)
    names = classes.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = classes.join(names, "root").select("node", "component_id")
    return sets.select("doc_id", "node", F.col("n").cast("bigint").alias("n_shingles")).join(
        named, "node", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _classes(docs: DataFrame, percent: int, work: Workspace) -> tuple[DataFrame, DataFrame]:
    """The set of each row of ``docs``, with all columns but the text, and the class (root) of each set (node)."""
    others = [c for c in docs.columns if c != "text"]
    sets = work.save(docs.select(*others, _features(common_shingles(docs), percent)("text").alias("f"))
                     .select(*others, "f.*"))
    nodes = work.save(sets.where("n > 0").groupBy("node", "n").agg(
        F.min("doc_id").alias("doc_id"), F.first("prefix").alias("prefix"), F.first("bits").alias("bits")))
    lists = work.save(
        nodes.select("node", "n", F.posexplode("prefix").alias("at", "token"))
        .select("token", "node", "n", (F.col("n") - F.col("at")).alias("rest"))
        .repartition("token")
        .sortWithinPartitions("token", F.floor(F.log("n") * 16), F.xxhash64("token", "node"))
        .mapInArrow(_shared, "token bigint, node bigint, n int, rest int, place bigint, before bigint, before_n int"))

    neighbours = lists.where(
        f"place > 0 and 100L * least(before_n, n) >= {percent}L * greatest(before_n, n)").select(
        F.least("before", "node").alias("a"), F.greatest("before", "node").alias("b")).distinct()
    links = _verified(_possible(neighbours, nodes, percent), nodes, docs, percent, work)
    rest = _crossing(lists, connected_components(links, work), nodes, percent, work)
    links = links.union(_verified(rest, nodes, docs, percent, work))

    return sets, (nodes.select("node", "doc_id").join(connected_components(links, work), "node", "left")
                  .withColumn("root", F.coalesce("root", "node")))


def one_per_class(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one row of each class: one with the smallest ``doc_id``.

    Rows are told apart by ``doc_id`` and text, so different texts under one ``doc_id`` stay
    unless they are near duplicates.  A text without words is a class of its own under each
    ``doc_id``.  Rows without ``doc_id`` stay.
    """
    marked = docs.withColumn("_mark", F.xxhash64("text"))
    with Workspace(docs.sparkSession, "one-per-class") as work:
        sets, classes = _classes(marked.where("doc_id is not null").select("doc_id", "text", "_mark"), percent, work)
        rows = sets.groupBy("doc_id", "_mark", "node", "n").agg(F.count("*").alias("_rows"))
        first = (rows.where("n > 0").join(classes.select("node", "root"), "node").groupBy("root")
                 .agg(F.min(F.struct("doc_id", "_mark", "_rows")).alias("row")).select("row.*"))
        chosen = work.keep(first.union(rows.where("n = 0").select("doc_id", "_mark", "_rows")))
    keys = ["doc_id", "_mark"]
    once = marked.join(chosen.where("_rows = 1").select(keys), keys, "left_semi")
    again = marked.join(chosen.where("_rows > 1").select(keys), keys, "left_semi").dropDuplicates(keys)
    return once.unionByName(again).unionByName(marked.where("doc_id is null")).select(docs.columns)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for part in slices(texts):
        data, offsets = text_bytes(part)
        starts, ends, first = word_bounds(data, offsets)
        words = word_hashes(data, starts, ends, lower=True)
        runs = window_hashes(words, SHINGLE)
        for low, high in zip(first[:-1], first[1:], strict=True):
            if high - low >= SHINGLE:
                yield np.unique(runs[low:high - SHINGLE + 1])
            else:
                yield window_hashes(words[low:high], int(high - low)) if high > low else runs[:0]


def node_of(items: np.ndarray) -> int:
    """A 64-bit name of a set."""
    total = items.sum(dtype=np.uint64) + np.uint64(len(items))
    return int(mix(np.array([total], dtype=np.uint64)).view(np.int64)[0])


def parity_map(items: np.ndarray) -> bytes:
    """Whether an odd number of items falls on each of so many places, at least one per item.

    Two sets differ in at least as many elements as their maps do in places.
    """
    size = BITS
    while size < len(items):
        size *= 4
    return np.packbits((np.bincount((items % np.uint64(size)).astype(np.int64), minlength=size) & 1).astype(bool)).tobytes()


def _by_width(bits: pa.Array) -> tuple[np.ndarray, dict[int, tuple[np.ndarray, np.ndarray]]]:
    """Each map's width in 64-bit words, and for each width w: where in its matrix each map at least
    as wide stands, and the matrix of these, folded to w."""
    if isinstance(bits, pa.ChunkedArray):
        bits = bits.combine_chunks()
    maps = bits.to_pylist()
    widths = np.array([len(m) // 8 for m in maps], dtype=np.int64)
    out = {}
    for width in np.unique(widths):
        place, parts = np.full(len(maps), -1), []
        for wider in np.unique(widths[widths >= width]):
            own = np.flatnonzero(widths == wider)
            place[own] = sum(map(len, parts)) + np.arange(len(own))
            words = np.frombuffer(b"".join(maps[k] for k in own), dtype=np.uint64)
            parts.append(np.bitwise_xor.reduce(words.reshape(len(own), -1, width), axis=1))
        out[int(width)] = place, np.concatenate(parts)
    return widths, out


def common_shingles(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles and their document counts, sorted by hash.

    Every task counts all its documents' shingles and proposes those it saw twice or more.
    """
    def count(batches):
        known = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        waiting, size = [], 0
        for batch in batches:
            for items in shingle_sets(batch.column(0)):
                waiting.append(items)
                size += len(items)
                if size > 1 << 20:
                    known, waiting, size = _tally(known, waiting), [], 0
        tokens, counts = _tally(known, waiting)
        seen = counts > 1
        yield pa.record_batch({"token": tokens[seen].view(np.int64), "docs": counts[seen]})

    top = (docs.select("text").mapInArrow(count, "token bigint, docs bigint")
           .groupBy("token").agg(F.sum("docs").alias("docs")).where("docs >= 16")
           .orderBy(F.desc("docs"), "token").limit(COMMON).toArrow())
    tokens = top["token"].to_numpy().astype(np.int64).view(np.uint64)
    order = np.argsort(tokens)
    return tokens[order], top["docs"].to_numpy()[order]


def _tally(known: tuple[np.ndarray, np.ndarray], sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Add sets to (tokens, counts); beyond PER_TASK tokens, the most frequent are kept."""
    fresh, counts = np.unique(np.concatenate([known[0][:0], *sets]), return_counts=True)
    tokens, where = np.unique(np.concatenate([known[0], fresh]), return_inverse=True)
    total = np.bincount(where, np.concatenate([known[1], counts]), len(tokens)).astype(np.int64)
    if len(tokens) > PER_TASK:
        top = np.sort(np.argpartition(-total, PER_TASK)[:PER_TASK])
        tokens, total = tokens[top], total[top]
    return tokens, total


def _features(common: tuple[np.ndarray, np.ndarray], percent: int):
    tokens, counts = common

    @F.arrow_udf(FEATURES)
    def features(texts: pa.Array) -> pa.Array:
        nodes, sizes, prefixes, bits = [], [], [np.zeros(0, np.uint64)], []
        for items in shingle_sets(texts):
            n = len(items)
            nodes.append(node_of(items))
            sizes.append(n)
            bits.append(parity_map(items))
            if n and len(tokens):
                at = np.minimum(np.searchsorted(tokens, items), len(tokens) - 1)
                often = np.where(tokens[at] == items, counts[at], 0)
                if often.any():
                    items = items[np.argsort(often, kind="stable")]
            prefixes.append(items[:n + (-percent * n // 100) + 1] if n else items)
        ends = np.cumsum([len(p) for p in prefixes]).astype(np.int32)
        lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(prefixes).view(np.int64)))
        return pa.StructArray.from_arrays(
            [pa.array(nodes, pa.int64()), pa.array(sizes, pa.int32()), lists, pa.array(bits, pa.binary())],
            ["node", "n", "prefix", "bits"])

    return features


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows (token, node, n, rest) sorted by token, those whose token has several rows.

    Adds the place in the token's list and the set before it there.  Only the last row is
    carried from one batch to the next.
    """
    last = None  # token, node, n, rest, place, whether it was given out
    for batch in batches:
        if not batch.num_rows:
            continue
        token, node, n, rest = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(4))
        if last:
            token, node, n, rest = (np.concatenate([[x], y]).astype(y.dtype)
                                    for x, y in zip(last[:4], (token, node, n, rest), strict=True))
        fresh = np.concatenate([[True], token[1:] != token[:-1]])
        head = np.flatnonzero(fresh)[np.cumsum(fresh) - 1]
        place = np.arange(len(token)) - head
        if last:
            place += (head == 0) * last[4]
        several = place > 0
        several[:-1] |= ~fresh[1:]
        given = bool(several[-1])
        if last and last[5]:
            several[0] = False
        last = token[-1], node[-1], n[-1], rest[-1], place[-1], given
        # A first row's neighbour is never used: its place is 0, or it was given out before.
        out = [token, node, n, rest, place, np.roll(node, 1), np.roll(n, 1)]
        yield pa.record_batch([pa.array(x[several]) for x in out],
                              ["token", "node", "n", "rest", "place", "before", "before_n"])


def _reachable(n_a: np.ndarray, n_b: np.ndarray, differ: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of these sizes that differ in at least ``differ`` elements can link."""
    both = n_a.astype(np.int64) + n_b
    return (100 + percent) * (both - differ) >= 2 * percent * both


def _differ(maps: tuple, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """In how many places the maps of a and b differ, at the width of the narrower."""
    widths, folded = maps
    out, narrow = np.zeros(len(a), dtype=np.int64), np.minimum(widths[a], widths[b])
    for width, (place, words) in folded.items():
        own = np.flatnonzero(narrow == width)
        for at in range(0, len(own), 1 << 14):
            k = own[at:at + (1 << 14)]
            out[k] = np.bitwise_count(words[place[a[k]]] ^ words[place[b[k]]]).sum(axis=1, dtype=np.int64)
    return out


def _heads(prefixes: pa.ChunkedArray) -> np.ndarray:
    """One row of HEAD elements for each list, filled up with zeros."""
    lists = prefixes.combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    out = np.zeros((len(lists), HEAD), dtype=np.int64)
    out[np.arange(HEAD) < lengths[:, None]] = lists.flatten().to_numpy()
    return out


def _answers(token: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the list of ``token`` answers for the pair with these heads.

    It is the list of the first element that both heads hold; without one, every list answers.
    """
    out = np.empty(len(token), dtype=bool)
    for at in range(0, len(token), 1 << 14):
        k = slice(at, at + (1 << 14))
        common = (a[k][:, :, None] == b[k][:, None, :]).any(axis=2) & (a[k] != 0)
        first = np.take_along_axis(a[k], common.argmax(axis=1)[:, None], axis=1)[:, 0]
        out[k] = (first == token[k]) | ~common.any(axis=1)
    return out


def _possible(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that the bit maps do not rule out."""
    @F.arrow_udf("boolean")
    def possible(n_a: pa.Array, n_b: pa.Array, bits_a: pa.Array, bits_b: pa.Array) -> pa.Array:
        rows = len(n_a)
        differ = _differ(_by_width(pa.concat_arrays([bits_a, bits_b])), np.arange(rows), np.arange(rows, 2 * rows))
        return pa.array(_reachable(n_a.to_numpy(), n_b.to_numpy(), differ, percent))

    side = lambda x: nodes.select(F.col("node").alias(x), F.col("n").alias(f"n_{x}"), F.col("bits").alias(f"bits_{x}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").where(
        possible("n_a", "n_b", "bits_a", "bits_b")).select("a", "b")


def _verified(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, percent: int, work: Workspace) -> DataFrame:
    """The pairs (a, b) whose sets, rebuilt from the texts they need, are similar enough."""
    @F.arrow_udf(SET)
    def items_of(texts: pa.Array) -> pa.Array:
        sets = list(shingle_sets(texts))
        ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
        items = np.concatenate([np.zeros(0, np.uint64), *sets]).view(np.int64)
        return pa.StructArray.from_arrays([pa.array(map(node_of, sets), pa.int64()),
                                           pa.ListArray.from_arrays(ends, pa.array(items))], ["node", "items"])

    @F.arrow_udf("boolean")
    def similar(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(a, b, strict=True):
            x, y = x.values.to_numpy(), y.values.to_numpy()
            both = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * both >= percent * (len(x) + len(y) - both))
        return pa.array(out, pa.bool_())

    pairs = work.save(pairs)
    wanted = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    wanted = work.save(nodes.join(wanted, "node", "left_semi").select("node", "doc_id"))
    sets = work.save(docs.join(wanted.select("doc_id").distinct(), docs.doc_id.eqNullSafe(wanted.doc_id), "left_semi")
                     .select(items_of("text").alias("s")).select("s.*")
                     .join(wanted.select("node"), "node", "left_semi").dropDuplicates(["node"]))
    side = lambda x: sets.select(F.col("node").alias(x), F.col("items").alias(f"items_{x}"))
    return work.save(pairs.join(side("a"), "a").join(side("b"), "b").where(similar("items_a", "items_b")).select("a", "b"))


def _crossing(lists: DataFrame, roots: DataFrame, nodes: DataFrame, percent: int, work: Workspace) -> DataFrame:
    """Possible pairs (a, b) of one list but of different classes, from lists of three sets or more."""
    longer = lists.where("place = 2").select("token")
    members = (lists.join(longer, "token", "left_semi").select("token", "node", "n", "rest", "place")
               .join(roots, "node", "left")
               .select("token", "node", "n", "rest", F.coalesce("root", "node").alias("root"),
                       F.expr(f"place div {BLOCK}").alias("block")))
    members = work.save(members)
    blocks = members.groupBy("token", "block").agg(
        F.min("n").alias("low"), F.max("n").alias("high"), F.min("root").alias("root"), F.max("root").alias("last"))
    x, y = blocks.alias("x"), blocks.alias("y")
    meet = x.join(y, F.expr(
        f"x.token = y.token and x.block <= y.block and 100L * x.high >= {percent} * y.low "
        "and not (x.root = x.last and y.root = y.last and x.root = y.root)")).selectExpr(
        "x.token", "x.block as i", "y.block as j")
    in_order = lambda rows: rows.repartition("token", "i", "j").sortWithinPartitions("token", "i", "j", "n")

    def partnered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows with at least one other that size, place and class do not rule out."""
        for table in _whole_groups(batches, ["token", "i", "j"]):
            kept = np.zeros(table.num_rows, dtype=bool)
            for x, step in _open_pairs(table, percent):
                kept[x] = kept[x + step] = True
            yield from table.filter(pa.array(kept)).to_batches()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, ["token", "i", "j"]):
            token, node, n = (table.column(c).to_numpy() for c in ("token", "node", "n"))
            maps, heads = _by_width(table.column("bits")), _heads(table.column("head"))
            for x, step in _open_pairs(table, percent):
                x = x[_reachable(n[x], n[x + step], _differ(maps, x, x + step), percent)]
                x = x[_answers(token[x], heads[x], heads[x + step])]
                if len(x):
                    yield pa.record_batch({"a": np.minimum(node[x], node[x + step]), "b": np.maximum(node[x], node[x + step])})

    rows = members.withColumn("i", F.col("block")).join(
        meet.where("i = j").select("token", "i", "j"), ["token", "i"]).select(*(columns := [*members.columns, "i", "j"]))
    across = members.join(meet.where("i < j"), "token").where("block = i or block = j").select(*columns)
    rows = in_order(rows.union(across)).mapInArrow(
        partnered, "token bigint, node bigint, n int, rest int, root bigint, block bigint, i bigint, j bigint")
    rows = in_order(rows.join(nodes.select("node", "bits", F.slice("prefix", 1, HEAD).alias("head")), "node"))
    return rows.mapInArrow(compare, "a bigint, b bigint").distinct()


def _open_pairs(table: pa.Table, percent: int) -> Iterator[tuple[np.ndarray, int]]:
    """Pairs (row, row + step) of one group that may link: of other classes, and large enough from the shared element on.

    An element that two sets share first leaves them no more in common than either has from there on.
    """
    i, j, block, n, root, rest = (table.column(c).to_numpy() for c in ("i", "j", "block", "n", "root", "rest"))
    ends = np.concatenate([np.flatnonzero(_changes(table, ["token", "i", "j"])) + 1, [len(n)]])
    end = ends[np.searchsorted(ends, np.arange(len(n)), "right")]
    # Compare every row with the next in its group, then with the one after, and so on,
    # until the group ends or the sets, which are in order of size, become too large.
    a, step = np.arange(len(n)), 1
    while len(a := a[a + step < end[a]]):
        a = a[percent * n[a + step].astype(np.int64) <= 100 * n[a].astype(np.int64)]
        x = a[(root[a] != root[a + step]) & ((i[a] == j[a]) | (block[a] != block[a + step]))]
        apart = n[x].astype(np.int64) + n[x + step] - 2 * np.minimum(rest[x], rest[x + step]).astype(np.int64)
        yield x[_reachable(n[x], n[x + step], apart, percent)], step
        step += 1


def _changes(table: pa.Table, keys: list[str]) -> np.ndarray:
    """Whether each row but the first has other keys than the one before."""
    changed = np.zeros(max(0, table.num_rows - 1), dtype=bool)
    for key in keys:
        values = table.column(key).to_numpy()
        changed |= values[1:] != values[:-1]
    return changed


def _whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Sorted batches cut anew, so that rows with equal keys are together."""
    kept: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        own = np.flatnonzero(_changes(pa.concat_tables([kept[-1].slice(kept[-1].num_rows - 1), table]) if kept else table, keys))
        own = own if kept else own + 1
        if len(own):
            yield pa.concat_tables([*kept, table.slice(0, own[-1])])
            kept = []
            table = table.slice(own[-1])
        kept.append(table)
    if kept:
        yield pa.concat_tables(kept)


def document_classes(spark, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
