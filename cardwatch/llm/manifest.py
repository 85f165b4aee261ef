"""A Merkle manifest of a dataset: a root hash, and for every row what proves that it belongs.

Each row is a leaf.  The leaves of a group, in order of their key, form a tree whose nodes
have three children; the groups' roots, in order of the groups, form another one.  With the
siblings on its way up, a row's copy is checked against the root without any other row.

Rows are numbered by a sort over all tasks and cut into stretches of ``STRETCH`` leaves.
Within a stretch, nodes of level k stand ``3 ** k`` rows apart, on the row of their first
leaf, so ``lag`` and ``lead`` by fixed distances find the siblings, and what a node knows is
handed to the rows behind it.  Stretches leave one node each, which are the rows of the next
stage.  No task needs a whole group.

Cases: a null field differs from an empty one.  Rows with a null group form a group, which is
the first; null keys come first.  Equal keys are ordered by their leaves, so equal rows are
interchangeable.  An empty table gives an empty result.  Columns that are not asked for are
ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from cardwatch.sources.tables import Workspace

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
ARITY = 3
LEVELS = 6
STRETCH = ARITY ** LEVELS
SIBLINGS = "array<struct<left: string, right: string>>"


def leaf_hash(*fields: Column) -> Column:
    """The hash of a row: each field as ``-`` if null, else its length in bytes, a colon and its text."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded_root(leaf: Column, siblings: Column) -> Column:
    """The root that follows from a leaf and the siblings on its way up."""
    return F.aggregate(siblings, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def manifest(docs: DataFrame, fields: Sequence[str] = FIELDS, group: str = "source", key: str = "doc_id",
             keep: Sequence[str] = ()) -> DataFrame:
    """(key, leaf, subroot, root, siblings) for each row of ``docs``, and the columns in ``keep``."""
    with Workspace(docs.sparkSession, "manifest") as work:
        leaves = docs.select(
            F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
            F.struct(F.col(key), *keep).alias("row"), leaf_hash(*map(F.col, fields)).alias("digest"))
        nodes, largest = _numbered(leaves, ["tree", f"row.{key}", "digest"], work)

        def joined(subroots: DataFrame) -> DataFrame:
            """The tree over the groups' roots."""
            tops, groups = _numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("row"), "digest"), ["row"], work)
            whole = lambda top: top.select("tree", F.col("digest").alias("subroot"), F.col("digest").alias("root"),
                                           F.array().cast(SIBLINGS).alias("siblings"))
            return _proofs(tops, groups, whole, work).select(
                F.col("row").alias("tree"), F.col("digest").alias("subroot"), "root", "siblings")

        return work.keep(_proofs(nodes, largest, joined, work).select(
            "row.*", F.col("digest").alias("leaf"), "subroot", "root", "siblings"))


def _numbered(leaves: DataFrame, order: list[str], work: Workspace) -> tuple[DataFrame, int]:
    """``leaves`` with each one's place in its tree and the tree's size; and the largest size."""
    rows = work.save(work.save(leaves).orderBy(*order).withColumn("at", F.monotonically_increasing_id()))
    rows = rows.withColumn("piece", F.shiftright("at", 33))  # the task that sorted the row
    pieces = rows.groupBy("tree", "piece").agg(F.min("at").alias("low"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("piece").rowsBetween(Window.unboundedPreceding, -1))
    pieces = work.save(pieces.select("tree", "piece", (F.coalesce(before, F.lit(0)) - F.col("low")).alias("shift"),
                                     F.sum("n").over(tree).alias("size")))
    nodes = rows.join(pieces, ["tree", "piece"]).withColumn("place", F.col("at") + F.col("shift"))
    return nodes.select("tree", "row", "digest", "place", "size"), pieces.agg(F.max("size")).first()[0] or 0


def _proofs(nodes: DataFrame, largest: int, finish: Callable[[DataFrame], DataFrame], work: Workspace) -> DataFrame:
    """``nodes`` with (subroot, root, siblings); ``finish`` says these for the last node of each tree."""
    low = _stretches(nodes)
    tops = work.save(low.where(F.col("place") % STRETCH == 0).select(
        "tree", F.expr(f"place div {STRETCH}").alias("place"), F.ceil(F.col("size") / STRETCH).alias("size"),
        F.col("top").alias("digest")))
    if largest > STRETCH:
        above = _proofs(tops, -(-largest // STRETCH), finish, work)
    else:
        above = finish(tops).withColumn("place", F.lit(0).cast("bigint"))
    above = above.select("tree", F.col("place").alias("stretch"), "subroot", "root", F.col("siblings").alias("higher"))
    return low.join(above, ["tree", "stretch"]).withColumn("siblings", F.concat("siblings", "higher")).drop("higher", "top", "stretch")


def _stretches(nodes: DataFrame) -> DataFrame:
    """Climb LEVELS levels in each stretch: adds the siblings on the way and, on its first row, the node on top."""
    rows = nodes.withColumn("stretch", F.expr(f"place div {STRETCH}")).withColumn("top", F.col("digest"))
    stretch = Window.partitionBy("tree", "stretch").orderBy("place")
    text = lambda c: F.coalesce(c, F.lit(""))
    for level in range(LEVELS):
        step = ARITY ** level
        slot = F.expr(f"place div {step} % {ARITY}")
        several = F.col("size") > step  # else the tree has one node left, which stays
        rows = rows.select("*", *[f("top", k * step).over(stretch).alias(f"{name}{k}")
                                  for name, f in (("lag", F.lag), ("lead", F.lead)) for k in range(1, ARITY)])
        left = F.concat(*[F.when(slot >= k, text(F.col(f"lag{k}"))).otherwise("") for k in range(ARITY - 1, 0, -1)])
        right = F.concat(*[F.when(slot + k < ARITY, text(F.col(f"lead{k}"))).otherwise("") for k in range(1, ARITY)])
        rows = rows.withColumn(f"near{level}", F.when(
            several & (F.col("place") % step == 0), F.struct(left.alias("left"), right.alias("right"))))
        parent = F.when(several, F.sha2(F.concat("top", right), 256)).otherwise(F.col("top"))
        rows = rows.withColumn("top", F.when(F.col("place") % (step * ARITY) == 0, parent)).select(
            *nodes.columns, "stretch", "top", *[f"near{k}" for k in range(level + 1)])
    so_far = stretch.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.select(*nodes.columns, "stretch", "top",
                       *[F.last(f"near{k}", ignorenulls=True).over(so_far).alias(f"near{k}") for k in range(LEVELS)])
    siblings = F.filter(F.array(*[f"near{k}" for k in range(LEVELS)]), lambda s: s.isNotNull())
    return rows.select(*nodes.columns, "stretch", "top", siblings.cast(SIBLINGS).alias("siblings"))


def verified_copies(docs: DataFrame, fields: Sequence[str] = FIELDS, group: str = "source", key: str = "doc_id") -> DataFrame:
    """Check the copy of each row, a struct column ``copy`` with the same fields, against the manifest of ``docs``.

    Returns (key, leaf, subroot, root, proof_sha256, folded_root, verified).
    """
    rows = docs.withColumn("copy_leaf", leaf_hash(*[F.col("copy")[f] for f in fields]))
    found = manifest(rows, fields, group, key, keep=["copy_leaf"])
    beside = F.array_join(F.transform("siblings", lambda s: F.concat(s["left"], s["right"])), "")
    return found.select(
        key, "leaf", "subroot", "root", F.sha2(beside, 256).alias("proof_sha256"),
        folded_root(F.col("copy_leaf"), F.col("siblings")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
