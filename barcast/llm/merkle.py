"""A Merkle manifest of a dataset, and proofs that single rows belong to it.

Each row's digest is a leaf. The leaves of a group (a source, say) form a tree
of runs of three whose root stands for the group; the groups' roots form one
more tree, whose root stands for the dataset. The levels are built once, from
the leaves up, and stored two by two, each row under the name of the node above
both. A recursive query then climbs from every leaf at once: each step joins the
nodes reached with their rows, appends the digests beside them and beside their
parents to the proof and folds them into the digest carried along. What arrives at the top equals the recorded
root only if the row is unchanged.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barcast.llm.session import cut

RUN = 3
TASK_ROWS = 100_000
TOP = -1  # names the tree over the groups' roots

# `size` is how many nodes there are where a climber stands. One step takes it up
# two levels, or one if its tree ends there. At the top of its group's tree it
# goes on as leaf number `tree` of the tree over all groups.
CLIMB = """
WITH RECURSIVE climb(row, key, step, tree, level, at, size, folded, own, before, after, before_parent, after_parent) AS (
    SELECT row, key, 0, if(size = 1, {top}, tree), 0, if(size = 1, tree, at), if(size = 1, {groups}, size), claimed, hash,
        cast(NULL AS BINARY), cast(NULL AS BINARY), cast(NULL AS BINARY), cast(NULL AS BINARY)
    FROM {leaves}
    UNION ALL
    SELECT row, key, step + 1,
        if(ends, {top}, tree), if(ends, 0, level + 2), if(ends, tree, at div {square}), if(ends, {groups}, (size + {square} - 1) div {square}),
        if(before_parent IS NULL, parent, unhex(sha2(concat(lower(hex(before_parent)), lower(hex(parent)), lower(hex(after_parent))), 256))),
        own, before, after, before_parent, after_parent
    FROM (
        SELECT *, unhex(sha2(concat(lower(hex(before)), lower(hex(folded)), lower(hex(after))), 256)) AS parent
        FROM (
            SELECT row, key, step, tree, level, at, size, folded, ends,
                if(tree = {top} AND level = 0, substring(run, 32 * nth + 1, 32), NULL) AS own,
                substring(run, 1, 32 * nth) AS before, substring(run, 32 * nth + 33) AS after,
                if(size > {width}, substring(parents, 1, 32 * nth_parent), NULL) AS before_parent,
                if(size > {width}, substring(parents, 32 * nth_parent + 33), NULL) AS after_parent
            FROM (
                SELECT c.row, c.key, c.step, c.tree, c.level, c.at, c.size, c.folded, n.parents,
                    cast(c.at % {width} AS INT) AS nth, cast(c.at div {width} % {width} AS INT) AS nth_parent,
                    substring(n.nodes, cast(32 * {width} * (c.at div {width} % {width}) AS INT) + 1, 32 * {width}) AS run,
                    c.size <= {square} AND c.tree != {top} AS ends
                FROM climb c JOIN {blocks} n ON c.tree = n.tree AND c.level = n.level AND c.at div {square} = n.at
            )
        )
    )
)
SELECT row, key, step, folded, own, before, after, before_parent, after_parent FROM climb LIMIT ALL
"""


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of a row's values, each with its length, so that no two rows read alike. Null is `-`."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def _numbered(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """Add `at`, the number of each row in its group, from 0, the group's `size`, and a unique `row`.

    Rows are sorted over all partitions and numbered inside each; only the
    counts per partition and group are summed up, so a group can be of any size.
    """
    ranged = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    placed = cut(ranged.withColumns({"part": F.spark_partition_id(), "row": F.monotonically_increasing_id()}))
    parts = placed.groupBy(F.col(group).alias("of"), F.col("part").alias("in")).agg(F.count("*").alias("n"), F.min("row").alias("first"))
    whole = Window.partitionBy("of")
    earlier = whole.orderBy("in").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumns({"size": F.sum("n").over(whole), "start": F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")})
    return placed.join(parts, (F.col("part") == F.col("in")) & F.col(group).eqNullSafe(F.col("of"))).select(
        *rows.columns, "row", "size", (F.col("start") + F.col("row")).alias("at")
    )


def _grown(nodes: DataFrame, most: int, count: int) -> tuple[list[DataFrame], DataFrame]:
    """Build all levels above the nodes of several trees: (runs level by level, one root a tree).

    nodes: the leaves' (tree, at, size, hash); most: leaves of the largest tree;
    count: leaves in all. Levels shrink fast, and so do their partitions. A run holds the digests of the nodes whose parent is number `at` of the next level.
    """
    runs, roots, level = [], [nodes.where("size = 1")], 0
    while most > 1:
        members = F.array_sort(F.collect_list(F.struct("at", "hash")))
        run = nodes.where("size > 1").groupBy("tree", F.expr(f"at div {RUN}").alias("parent"))
        run = run.agg(F.min("size").alias("size"), members.alias("members"))
        joined = F.aggregate("members", F.lit(b""), lambda digests, m: F.concat(digests, m.hash))
        run = run.select("tree", F.lit(level).alias("level"), F.col("parent").alias("at"), "size", joined.alias("run"))
        count = -(-count // RUN)
        run = cut(run.coalesce(1 + count // TASK_ROWS))
        runs.append(run)
        parent = F.unhex(F.sha2(F.lower(F.hex("run")).cast("binary"), 256))
        nodes = run.select("tree", "at", F.expr(f"(size + {RUN - 1}) div {RUN}").alias("size"), parent.alias("hash"))
        roots.append(nodes.where("size = 1"))
        most, level = -(-most // RUN), level + 1
    return runs, reduce(DataFrame.union, roots)


def _paired(runs: DataFrame) -> DataFrame:
    """Put every second level's runs into one row with the run of their parents.

    runs: (tree, level, at, run). Returns (tree, level, at, nodes, parents):
    `nodes` holds the digests of up to nine nodes of an even level, `parents`
    those of their parents, if these are not the top themselves.
    """
    lower = F.col("level") % 2 == 0
    block = F.when(lower, F.expr(f"at div {RUN}")).otherwise(F.col("at"))
    members = F.array_sort(F.collect_list(F.when(lower, F.struct("at", "run"))))
    blocks = runs.groupBy("tree", (F.col("level") - F.col("level") % 2).alias("level"), block.alias("at"))
    blocks = blocks.agg(members.alias("members"), F.max(F.when(~lower, F.col("run"))).alias("parents"))
    nodes = F.aggregate("members", F.lit(b""), lambda digests, m: F.concat(digests, m.run))
    return cut(blocks.select("tree", "level", "at", nodes.alias("nodes"), "parents"))  # every step reads all levels


def merkle_proofs(docs: DataFrame, recorded: Column, found: Column, key: str = "doc_id", group: str = "source") -> DataFrame:
    """Check every row against the dataset's Merkle root.

    recorded: digest of the row as it was when the manifest was made; found:
    its digest now (both as `row_digest` gives them). Leaves stand in the order
    of `key` inside a group and groups in the order of `group`, nulls first;
    rows of one key stand in the order of their digests, and each has its own
    place. Every three nodes in a row have one parent, the last of a level may
    have fewer children; a level of one node is the root.

    Returns a row per row of docs: (key, leaf, subroot, root, proof,
    folded_root, verified). proof lists, from the leaf up, the digests `before`
    and `after` the node in its run; folded_root is the root that follows from
    the digest found. An empty table gives no rows.
    """
    rows = docs.select(
        F.col(key).alias("key"), F.col(group).alias("group"), F.unhex(recorded).alias("hash"), F.unhex(found).alias("claimed")
    )
    leaves = _numbered(rows, "group", "key", "hash")
    groups = _numbered(leaves.select("group").distinct().withColumn("all", F.lit(0)), "all", "group")
    groups = groups.select(F.col("group").alias("named"), F.col("at").alias("tree"), F.col("size").alias("groups"))
    leaves = cut(leaves.join(groups, F.col("group").eqNullSafe(F.col("named"))).drop("group", "named"))

    most, count, total = leaves.agg(F.max("size"), F.max("groups"), F.count("*")).first()
    nodes = leaves.select("tree", "at", "size", "hash")
    lower, roots = _grown(nodes, most or 0, total)
    top = roots.select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("at"), F.lit(count or 0).cast("long").alias("size"), "hash")
    upper, root = _grown(top, count or 0, count or 0)
    root = root.first()
    root = F.lit(bytes(root.hash) if root else None).cast("binary")

    # A dataset of one row has no runs.
    runs = reduce(DataFrame.union, [*lower, *upper] or [nodes.limit(0).selectExpr("tree", "0 AS level", "at", "size", "hash AS run")])
    steps = docs.sparkSession.sql(CLIMB, leaves=leaves, blocks=_paired(runs), top=TOP, groups=count or 0, width=RUN, square=RUN * RUN)

    digest = lambda c: F.lower(F.hex(c))
    beside = F.struct("step", "before", "after", "before_parent", "after_parent")
    done = steps.groupBy("row", "key").agg(
        F.max(F.when(F.col("step") == 0, F.col("own"))).alias("leaf"),
        F.max(F.when(F.col("step") > 0, F.col("own"))).alias("subroot"),
        F.max(F.struct("step", "folded")).folded.alias("folded"),
        F.array_sort(F.collect_list(F.when(F.col("step") > 0, beside))).alias("steps"),
    )
    pair = lambda before, after: F.struct(digest(before).alias("before"), digest(after).alias("after"))
    proof = F.flatten(F.transform("steps", lambda s: F.array(pair(s.before, s.after), pair(s.before_parent, s.after_parent))))
    return done.select(
        F.col("key").alias(key),
        digest("leaf").alias("leaf"),
        digest(F.coalesce("subroot", root)).alias("subroot"),
        digest(root).alias("root"),
        F.filter(proof, lambda p: p.before.isNotNull()).alias("proof"),
        digest("folded").alias("folded_root"),
        (F.col("folded") == root).alias("verified"),
    )
