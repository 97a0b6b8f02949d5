"""A Merkle manifest of a dataset: one root hash for all rows, and a proof for each row.

Rows are leaves, ordered by id inside their group. Every run of ``fanout``
nodes of a level is hashed into one parent until one node, the group's
subroot, remains; the subroots, ordered by group, give the root in the same
way. A row's path lists its siblings on every level, so anyone who holds the
root can check a single row without reading the others.

Nodes are gathered in aligned blocks of bounded size. A block keeps each level
as one string of hex digests: parents hash fixed-width pieces of it, and the
pieces beside a node are its siblings. The roots of the blocks are the nodes
of the next round, so a group of any size takes a few rounds and no task ever
holds more than one block at a time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.operators.joins import lookup_join
from starcast.operators.ordering import ordinal
from starcast.session import materialize, materialize_counted

DIGEST = 64
"""Characters of a SHA-256 digest in hex."""
BLOCK_LEVELS = 10
PATH_TYPE = "array<struct<before:string,after:string>>"


def leaf_hash(values: Sequence[Column]) -> Column:
    """SHA-256 of values one after another: ``-`` for null, else UTF-8 byte count, ``:`` and the value as text."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold_path(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings on its path."""
    return F.aggregate(path, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def path_digest(path: Column) -> Column:
    """SHA-256 of all siblings on a path, level by level and left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def _blocks(nodes: DataFrame, fanout: int) -> DataFrame:
    """Gather nodes (tree, index, total, hash, item) into blocks and hash each block upwards.

    One row per block with its nodes and, as binary hex text, its levels: the
    last holds the block's root. A tree of several blocks has full height in
    each; in the last block a run may be short.
    """
    size = fanout**BLOCK_LEVELS
    heights = F.array(*[F.lit(fanout**k).cast("bigint") for k in range(BLOCK_LEVELS)])

    def parents(level: Column) -> Column:
        runs = F.sequence(F.lit(0), F.ceil(F.length(level) / (DIGEST * fanout)).cast("int") - 1)
        digests = F.transform(runs, lambda i: F.sha2(level.substr(i * DIGEST * fanout + 1, F.lit(DIGEST * fanout)), 256))
        return F.array_join(digests, "").cast("binary")

    members = F.array_sort(F.collect_list(F.struct("index", "hash", "item")))
    gathered = nodes.groupBy("tree", F.expr(f"index div {size}").alias("block"), "total").agg(members.alias("nodes"))
    leaves = F.array(F.array_join("nodes.hash", "").cast("binary"))
    folds = F.filter(heights, lambda below: below < F.col("total"))
    levels = F.aggregate(folds, leaves, lambda done, _: F.concat(done, F.array(parents(F.element_at(done, -1)))))
    return gathered.withColumn("levels", levels)


def _climb(nodes: DataFrame, largest: int, fanout: int) -> tuple[DataFrame, list[DataFrame]]:
    """Hash trees up to their roots (tree, hash); also the blocks of every round, the lowest first."""
    rounds = []
    size = fanout**BLOCK_LEVELS
    while True:
        blocks = materialize(_blocks(nodes, fanout))
        rounds.append(blocks)
        root = F.element_at("levels", -1).cast("string")
        largest = -(-largest // size)
        if largest <= 1:
            return blocks.select("tree", root.alias("hash")), rounds
        total = F.ceil(F.col("total") / size).cast("bigint")
        nodes = blocks.select("tree", F.col("block").alias("index"), total.alias("total"), root.alias("hash"), F.lit(None).cast("int").alias("item"))


def _descend(rounds: list[DataFrame], above: DataFrame, fanout: int) -> DataFrame:
    """Paths of the lowest nodes; ``above`` holds the path of each tree's root and what its nodes inherit.

    ``above`` has the columns tree, path and inherited. The result has tree,
    item, hash, path and inherited.
    """

    def flanks(level: Column, place: Column) -> Column:
        start = place - place % fanout
        before = level.substr((start * DIGEST + 1).cast("int"), ((place - start) * DIGEST).cast("int"))
        after = level.substr(((place + 1) * DIGEST + 1).cast("int"), ((start + fanout - place - 1) * DIGEST).cast("int"))
        return F.struct(before.cast("string").alias("before"), after.cast("string").alias("after"))

    def located(node: Column, i: Column) -> Column:
        inner = F.slice("levels", F.lit(1), F.size("levels") - 1)
        own = F.transform(inner, lambda level, k: flanks(level, F.floor(i / F.pow(F.lit(float(fanout)), k)).cast("bigint")))
        return F.struct(node["index"].alias("index"), node["item"].alias("item"), node["hash"].alias("hash"), own.alias("own"))

    upper = above.withColumn("block", F.lit(0).cast("bigint"))
    for blocks in reversed(rounds):
        paths = blocks.select("tree", "block", F.transform("nodes", located).alias("located")).join(upper, ["tree", "block"])
        each = paths.select("tree", "path", "inherited", F.inline("located"))
        found = each.select("tree", F.col("index").alias("block"), "item", "hash", F.concat("own", "path").alias("path"), "inherited")
        upper = found.drop("item", "hash")
    return found.drop("block")


def manifest(rows: DataFrame, leaf: Column, id_column: str = "doc_id", group_column: str = "lang", keep: dict[str, Column] | None = None, fanout: int = 2) -> DataFrame:
    """Leaf hash, subroot, root and path of every row.

    ``leaf`` computes a row's hash, as ``leaf_hash`` does; ``keep`` names more
    columns to carry along. Result: the id, leaf, subroot, root, path (an entry
    per level with the sibling digests before and after the node; both empty
    for a node without siblings) and the kept columns.

    A null group is a group of its own and comes first, as a null id does in
    its group. Rows with equal ids are ordered by their hashes, so the root
    depends only on the rows. A group of one row has the leaf as its subroot.
    No rows give no rows. Other columns of ``rows``, whatever their names, are
    ignored.
    """
    kept = keep or {}
    item = F.struct(F.col(f"`{id_column}`").alias("id"), *[value.alias(f"kept_{name}") for name, value in kept.items()])
    leaves = materialize(rows.select(F.col(f"`{group_column}`").alias("group"), leaf.alias("hash"), item.alias("item")))
    placed = ordinal(leaves, [F.col("group").asc_nulls_first(), F.col("item.id").asc_nulls_first(), F.col("hash").asc()], name="place")
    groups, n_groups = materialize_counted(placed.groupBy("group").agg(F.min("place").alias("tree"), F.count(F.lit(1)).alias("total")))
    largest = groups.agg(F.max("total")).first()[0] or 0
    placed = lookup_join(placed, groups, ["group"], "inner", n_groups)
    subroots, rounds = _climb(placed.select("tree", (F.col("place") - F.col("tree")).alias("index"), "total", "hash", "item"), largest, fanout)

    # A group is known by the place of its first row, which ascends with the group.
    ordered = ordinal(subroots, [F.col("tree").asc()], name="place")
    tops = ordered.select(F.lit(0).cast("bigint").alias("tree"), (F.col("place") - 1).alias("index"), F.lit(n_groups).cast("bigint").alias("total"), "hash", F.col("tree").alias("item"))
    root, top_rounds = _climb(tops, n_groups, fanout)
    start = root.select("tree", F.array().cast(PATH_TYPE).alias("path"), F.col("hash").alias("inherited"))
    above = _descend(top_rounds, start, fanout).select(F.col("item").alias("tree"), "path", F.struct(F.col("hash").alias("subroot"), F.col("inherited").alias("root")).alias("inherited"))
    found = _descend(rounds, above, fanout)
    return found.select(
        F.col("item.id").alias(id_column),
        F.col("hash").alias("leaf"),
        "inherited.subroot",
        "inherited.root",
        "path",
        *[F.col(f"item.kept_{name}").alias(name) for name in kept],
    )
