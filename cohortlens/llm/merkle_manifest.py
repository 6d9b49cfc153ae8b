"""Prove which rows a dataset holds, with a tree of digests per group of rows.

Every row is a leaf.  Leaves are cut into aligned blocks, and a block keeps each level
of its tree as one string of hexadecimal digests of equal width: a parent is the digest
of two neighbours in it, and a row's proof is what flanks its ancestors.  The roots of
the blocks are the leaves of the next, much smaller table, until one root is left.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm.graph import written
from cohortlens.sources.tables import read_table

#: A block has 2 ** DEPTH leaves: 64 KB of digests.
DEPTH = 10
#: A block's leaves and the ``depth`` levels above them, a string each.  It is stored as binary, which
#: is cut at a fixed width without counting characters.
LEVELS = f"""
    aggregate(slice(sequence(1, {DEPTH}), 1, depth), array(cast(array_join(nodes.hash, '') AS binary)), (levels, k) ->
        concat(levels, array(cast(array_join(transform(
            sequence(0, cast((octet_length(element_at(levels, -1)) - 1) div 128 AS int)),
            i -> sha2(substring(element_at(levels, -1), 128 * i + 1, 128), 256)), '') AS binary))))
"""
#: Each row of a block with its digest and, level by level, what stands left and right of its ancestor in the run of two.
PROOFS = """
    transform(carried, (row, i) -> named_struct('row', row, 'hash', cast(substring(levels[0], 64 * i + 1, 64) AS string), 'steps',
        transform(slice(levels, 1, depth), (level, k) -> named_struct(
            'left', if(shiftright(i, k) & 1 = 1, cast(substring(level, 64 * shiftright(i, k) - 63, 64) AS string), ''),
            'right', if(shiftright(i, k) & 1 = 0, cast(substring(level, 64 * shiftright(i, k) + 65, 64) AS string), '')))))
"""
NO_STEPS = "cast(array() AS array<struct<left:string,right:string>>)"


def row_digest(values: list[Column]) -> Column:
    """Digest of a row: each value as its length in UTF-8 bytes, a colon and its text, or a hyphen for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded(leaf: Column, steps: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(steps, leaf, lambda h, step: F.sha2(F.concat(step["left"], h, step["right"]), 256))


def siblings(steps: Column) -> Column:
    """All digests of a proof, one after the other, from the leaf to the root."""
    return F.array_join(F.transform(steps, lambda step: F.concat(step["left"], step["right"])), "")


def _numbered(spark: SparkSession, leaves: DataFrame, *order: str) -> DataFrame:
    """``leaves`` with ``n``, the place in the row's ``tree`` from 0, and ``size``, the tree's number of rows.

    Rows are dealt out by ranges, so that a large tree spreads over many tasks; running
    totals are taken over one row per range and tree.
    """
    ranged = leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranged = written(spark, ranged.withColumn("at", F.monotonically_increasing_id()), "manifest-leaves").withColumn("part", F.shiftright("at", 33))
    counts = ranged.groupBy("tree", "part").agg(F.count("*").alias("rows"), F.min("at").alias("first"))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("part")) - F.col("rows")
    offsets = counts.select(F.col("tree").alias("t"), F.col("part").alias("p"), (before - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("size"))
    placed = ranged.join(offsets, ranged["tree"].eqNullSafe(offsets["t"]) & (ranged["part"] == offsets["p"]))
    return placed.select(*leaves.columns, "size", (F.col("at") + F.col("shift")).alias("n"))


def _proven(spark: SparkSession, leaves: DataFrame, largest: int, finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Add ``steps`` to leaves (tree, n, size, hash, row) of trees with up to ``largest`` leaves.

    ``finish`` gets the one node that is left of each tree, and returns it with the steps
    above it and any further columns for all rows of the tree.
    """
    if largest <= 1:
        return finish(leaves)
    needed = F.when(F.col("size") > 1, F.least(F.lit(DEPTH), F.length(F.bin(F.col("size") - 1)))).otherwise(0)
    blocks = leaves.groupBy("tree", "size", F.shiftright("n", DEPTH).alias("block")).agg(F.sort_array(F.collect_list(F.struct("n", "hash", "row"))).alias("nodes"))
    blocks = blocks.withColumn("depth", needed.cast("int")).select("tree", "size", "block", "depth", F.expr(LEVELS).alias("levels"), F.col("nodes.row").alias("carried"))
    blocks = written(spark, blocks, "manifest-blocks")
    tops = blocks.select(
        "tree", F.col("block").alias("n"), F.ceil(F.col("size") / 2**DEPTH).alias("size"), F.element_at("levels", -1).cast("string").alias("hash"),
        F.struct(F.col("tree").alias("t"), F.col("block").alias("b")).alias("row"))
    above = _proven(spark, tops, -(-largest // 2**DEPTH), finish).drop("tree", "n", "size", "hash").withColumnRenamed("steps", "more")
    joined = blocks.join(above, blocks["tree"].eqNullSafe(above["row.t"]) & (blocks["block"] == above["row.b"])).drop("row")
    rows = joined.withColumn("x", F.explode(F.expr(PROOFS))).select("*", F.col("x.row").alias("row"), F.col("x.hash").alias("hash"), F.concat("x.steps", "more").alias("steps"))
    return rows.drop("block", "depth", "levels", "carried", "more", "x")


def build_manifest(
    spark: SparkSession, rows: DataFrame, columns: list[str], order_column: str = "doc_id", group_column: str = "lang", carry: tuple[str, ...] = ()
) -> DataFrame:
    """A row for each of ``rows``: order and group column, those to ``carry``, ``leaf``, ``subroot``, ``root`` and ``steps``.

    A leaf is the digest of ``columns``.  In each group leaves follow ``order_column``, nulls
    first; rows that share it follow their digests, so the result does not depend on
    how the table is stored.  Two neighbours at a time become the digest of both, a
    last one alone the digest of itself, until one is left: the group's ``subroot``.  The
    subroots, that of the null group first and then by the group's bytes, lead to ``root``
    likewise.  ``steps`` is the proof: what stands left and right of the row's ancestor
    at each level (see ``folded``).  Repeated rows are leaves each.  Values of any length are
    read whole.  An empty table gives an empty manifest.  Carried columns should be
    small, as they move with the leaves, and not be named like the new ones.
    """
    kept = list(dict.fromkeys([order_column, group_column, *carry]))
    leaves = rows.select(rows[group_column].alias("tree"), rows[order_column].alias("place"), row_digest([rows[c] for c in columns]).alias("hash"), F.struct(*kept).alias("row"))
    leaves = _numbered(spark, leaves, "place", "hash").drop("place")

    def whole(subroots: DataFrame) -> DataFrame:
        """Join the groups' trees into one."""
        groups = subroots.select(F.lit(0).alias("tree"), F.col("tree").alias("place"), "hash", F.struct("row", "hash").alias("row"))
        groups = _numbered(spark, groups, "place").drop("place")
        top = lambda last: last.withColumns({"root": F.col("hash"), "steps": F.expr(NO_STEPS)})
        proven = _proven(spark, groups, groups.count(), top)
        return proven.withColumn("subroot", F.col("row.hash")).withColumn("row", F.col("row.row"))

    proven = _proven(spark, leaves, leaves.agg(F.max("size")).first()[0] or 0, whole)
    return proven.select("row.*", F.col("hash").alias("leaf"), "subroot", "root", "steps")


def document_proofs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's digests and proof, checked again after one value of about every seventh document is changed."""
    docs = read_table(spark, sf_dir, "documents")
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, row_digest([docs[c] + 1 if c == "n_chars" else docs[c] for c in columns]))
    manifest = build_manifest(spark, docs.withColumn("changed", changed), columns, carry=("changed",))
    checked = manifest.withColumn("folded_root", folded(F.coalesce("changed", "leaf"), F.col("steps")))
    return checked.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings(F.col("steps")), 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))
