"""Finding and removing benchmark passages in training text.

Texts are lower-cased (A-Z only) and cut into words: runs of letters, digits and all
characters beyond ASCII.  A benchmark item gives every window of ten consecutive words;
an item with fewer words is one window.  Every window of every document is looked up in
a broadcast hash table of these, and a match of hashes is verified word by word.

A benchmark too large to broadcast is looked up in several passes of bounded size, so
the result is the same at any size.

Cases: a null or empty text has no words, hits nothing and is kept.  Repeated rows each
get their own result.  An item without ``item_id`` marks words but is not counted as an
item; items with one id count once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from cardwatch.sources.tables import Workspace, read_table

WINDOW = 10
# Windows (of ten words, about 200 bytes each) in one broadcast table.
BROADCAST_WINDOWS = 200_000
# Characters between words, in a text of any case.
BETWEEN = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """The lower-cased words of a text; none for null."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), f"[{BETWEEN}]+"), "")


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """(size, window, items): each distinct run of words to look for and the items it is in."""
    items = benchmark.select("item_id", words(F.col("text")).alias("w")).where("size(w) > 0")
    runs = items.select("item_id", F.least(F.size("w"), F.lit(window)).alias("size"), "w").select(
        "item_id", "size", F.explode(F.expr("transform(sequence(1, size(w) - size + 1), i -> slice(w, i, size))")).alias("window"))
    return runs.groupBy("size", "window").agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))


def contamination(docs: DataFrame, benchmark: DataFrame, work: Workspace, window: int = WINDOW) -> DataFrame:
    """(doc_id, text_hash, n_words, hits, items, copies) for each distinct (doc_id, text).

    ``hits`` has the word positions, from 0, inside any occurrence of a window, in order;
    ``copies`` the number of equal rows.
    """
    windows = work.save(benchmark_windows(benchmark, window))
    # At most ``window`` sizes, whatever the benchmark's length.
    counts = {r["size"]: r["n"] for r in windows.groupBy("size").agg(F.count("*").alias("n")).collect()}
    passes = max(1, -(-sum(counts.values()) // BROADCAST_WINDOWS))
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words(F.col("text")).alias("w"))
    runs = [F.expr(f"transform(sequence(1, size(w) - {k - 1}), i -> struct({k} as k, i, xxhash64(slice(w, i, {k})) as h))")
            for k in counts]
    runs = [F.when(F.size("w") >= k, run).otherwise(F.array().cast("array<struct<k:int,i:int,h:bigint>>"))
            for k, run in zip(counts, runs, strict=True)]
    # One row stands for the document itself, so that those without a hit stay.  ``explode_outer``
    # gives the same rows as ``explode``, for which Spark would compute the array once more in a filter.
    itself = F.expr("array(struct(0 as k, 0 as i, cast(null as bigint) as h))")
    every = texts.withColumn("run", F.concat(itself, *runs)).select("doc_id", "text_hash", "w", F.explode_outer("run").alias("run"))

    def look_up(part: int) -> DataFrame:
        table = windows.select("window", "items", F.xxhash64("window").alias("h")).where(F.pmod("h", F.lit(passes)) == part)
        # Words are compared after the join: as a part of its key they would be cut out for every window.
        found = every.join(F.broadcast(table), F.col("run.h") == F.col("h"), "left").where(
            "(items is not null and slice(w, greatest(run.i, 1), run.k) = window)" + " or run.k = 0" * (part == 0))
        return found.select("doc_id", "text_hash", F.expr("if(run.k = 0, size(w), null)").alias("n_words"),
                            F.expr("if(run.k > 0, struct(run.i, run.k), null)").alias("at"), "items")

    found = reduce(DataFrame.unionAll, map(look_up, range(passes)))
    return found.groupBy("doc_id", "text_hash").agg(
        F.max("n_words").alias("n_words"), F.count("n_words").alias("copies"),
        F.collect_set("at").alias("at"), F.collect_set("items").alias("items")).select(
        "doc_id", "text_hash", "n_words", "copies",
        F.expr("array_sort(array_distinct(flatten(transform(at, x -> sequence(x.i - 1, x.i + x.k - 2)))))").alias("hits"),
        F.expr("array_sort(array_distinct(flatten(items)))").alias("items"))


def decontaminated(docs: DataFrame, benchmark: DataFrame, remove: str = "documents", window: int = WINDOW) -> DataFrame:
    """``docs`` without benchmark passages.

    ``remove`` is "documents" to drop every document with a hit, or "spans" to cut the
    words that are hit out of its text, each with the characters up to the next word.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove is {remove!r}")
    with Workspace(docs.sparkSession, "decontaminated") as work:
        hit = (contamination(docs, benchmark, work, window).where("size(hits) > 0")
               .select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("hits").alias("_hits")))
        same = docs.doc_id.eqNullSafe(F.col("_id")) & (F.xxhash64(docs.text) == F.col("_hash"))
        if remove == "documents":
            return work.keep(docs.join(hit, same, "left_anti"))
        before = F.regexp_extract("text", f"^[{BETWEEN}]*", 0)
        pieces = F.regexp_extract_all("text", F.lit(f"[^{BETWEEN}]+[{BETWEEN}]*"), F.lit(0))
        rest = F.array_join(F.filter(pieces, lambda _, i: ~F.array_contains("_hits", i)), "")
        return work.keep(docs.join(hit, same, "left").withColumn(
            "text", F.when(F.col("_id").isNull() & F.col("_hash").isNull(), F.col("text")).otherwise(F.concat(before, rest)))
            .select(docs.columns))


def contaminated_documents(spark, data_dir: str) -> DataFrame:
    """For every document: its words, those inside benchmark windows, and the items they are from."""
    with Workspace(spark, "contaminated") as work:
        found = contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), work)
        return work.keep(found.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(
            "doc_id", F.col("n_words").cast("bigint").alias("n_words"), F.size("hits").cast("bigint").alias("n_hit"),
            F.size("items").cast("bigint").alias("n_items"),
            F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated")))
