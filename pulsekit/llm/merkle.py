"""A manifest of hashes that proves which documents of a dataset are unchanged.

Every document is a leaf. Runs of 16 hashes are hashed again, level by level,
first within each source and then over the sources, until one root is left.
A changed document changes the root, and the siblings on its way up are all
that is needed to check it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pulsekit.llm.frames import stored

#: Hashes that become one hash on the next level.
RUN = 16

#: Columns hashed into a leaf, in this order.
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

#: Spark stops a recursive query at a million rows unless this setting says otherwise.
_ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

# Each row of the recursion is a run of leaves: they share all siblings but
# those within the run, so these are fetched once for all of them.
_CLIMB = """
WITH RECURSIVE climb AS (
    SELECT node, ids, leaves, folded, subroot, siblings FROM {runs}
    UNION ALL
    SELECT
        n.parent,
        c.ids,
        c.leaves,
        transform(c.folded, f -> sha2(concat(n.before, f, n.after), 256)),
        coalesce(c.subroot, n.subroot),
        concat(c.siblings, n.before, n.after)
    FROM climb c JOIN {nodes} n ON c.node = n.node
)
SELECT ids, leaves, folded, subroot, siblings FROM climb WHERE node = :root
"""


@dataclass(frozen=True)
class Manifest:
    """``leaves``: ``id, source, place`` in the source, ``size`` of the source and ``leaf``.

    ``nodes``: every hash above the leaves but the root, with its ``parent`` and
    the siblings ``before`` and ``after`` it; ``subroot`` repeats the hash where
    it covers a whole source. ``root`` is null if there are no documents.
    """

    leaves: DataFrame
    nodes: DataFrame
    root_node: str | None
    root: str | None


def leaf_hash(columns: Sequence[str] = LEAF_COLUMNS) -> Column:
    """SHA-256 of the columns, each as ``-`` if null, else its length in bytes, a colon and its text."""
    texts = [F.col(f"`{c}`").cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _numbered(rows: DataFrame, group: str, order: Sequence[str], name: str) -> DataFrame:
    """Adds each row's ``place`` in its group, from 0, and the group's ``size``.

    Rows are sorted in ranges over all groups, so a large group is spread over
    many tasks. Ids then ascend in that order, with gaps only between tasks.
    """
    keys = [group, *order]
    placed = stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("at", F.monotonically_increasing_id()), name)
    placed = placed.withColumn("task", F.shiftright("at", 33))
    parts = placed.groupBy(group, "task").agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    whole = Window.partitionBy(group)
    earlier = F.coalesce(F.sum("rows").over(whole.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select(F.col(group).alias("of group"), F.col("task").alias("of task"), (earlier - F.col("first")).alias("shift"), F.sum("rows").over(whole).alias("size"))
    joined = placed.join(parts, F.col(group).eqNullSafe(F.col("of group")) & (F.col("task") == F.col("of task")))
    return joined.select(*rows.columns, (F.col("at") + F.col("shift")).alias("place"), "size")


def _node(level: int, place: Column, tree: str) -> Column:
    """A node's name; a null source ends it early, so it differs from an empty one."""
    return F.concat_ws("/", F.lit(str(level)), place.cast("string"), F.col(tree))


def _climbed(level: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Hashes runs until every tree has one node left: the node rows of each level, and the nodes left.

    ``level`` has ``tree, place, size, node, hash``. Levels are small next to the
    leaves, and each is stored before the next one is built on it.
    """
    levels, left, depth = [], [], 0
    largest = level.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        depth += 1
        left.append(level.where("size = 1"))
        runs = (
            level.where("size > 1")
            .groupBy("tree", F.floor(F.col("place") / RUN).alias("place"), F.ceil(F.col("size") / RUN).alias("size"))
            .agg(F.sort_array(F.collect_list(F.struct("place", "node", "hash"))).alias("run"))
            .select("tree", "place", "size", _node(depth, F.col("place"), "tree").alias("parent"), F.sha2(F.array_join("run.hash", ""), 256).alias("hash"), F.col("run.hash").alias("hashes"), F.posexplode("run.node").alias("at", "node"))
        )
        is_node = F.col("node").isNotNull()
        runs = runs.withColumn("before", F.when(is_node, _others("hashes", F.col("at"), True))).withColumn("after", F.when(is_node, _others("hashes", F.col("at"), False)))
        runs = runs.withColumn("own", F.col("hashes")[F.col("at")]).drop("hashes")
        # Single leaves need no rows of their own: what a run of them becomes is enough.
        levels.append(stored(runs.where("node is not null or at = 0"), "manifest_level"))
        level = levels[-1].where("at = 0").select("tree", "place", "size", F.col("parent").alias("node"), "hash")
        largest = -(-largest // RUN)
    for other in left:
        level = level.unionByName(other)
    return levels, level


def write_manifest(documents: DataFrame, columns: Sequence[str] = LEAF_COLUMNS) -> Manifest:
    """Hashes all documents and stores the tree above them.

    Leaves are ordered by source, then ``doc_id``, both with nulls first; rows
    that share an id are ordered by their hash. The last run of a level may be
    shorter. A source's only leaf is passed on as it is.
    """
    leaves = documents.select(F.col("doc_id").alias("id"), F.col("source").cast("string").alias("source"), leaf_hash(columns).alias("leaf"))
    leaves = _numbered(leaves, "source", ["id", "leaf"], "manifest_leaves")
    name = F.when(F.col("size") == 1, _node(0, F.col("place"), "source"))
    sources, subroots = _climbed(leaves.select(F.col("source").alias("tree"), "place", "size", name.alias("node"), F.col("leaf").alias("hash")))
    subroots = _numbered(subroots.select(F.lit("sources").alias("tree"), F.col("tree").alias("source"), "node", "hash"), "tree", ["source"], "manifest_sources")
    upper, root = _climbed(subroots.drop("source"))
    top = root.select("node", "hash").first()
    rows = [(x, F.lit(None).cast("string")) for x in sources[1:]] + [(x, F.lit(None).cast("string") if i else F.col("own")) for i, x in enumerate(upper)]
    nodes = [x.select("node", "parent", "before", "after", subroot.alias("subroot")) for x, subroot in rows]
    if not nodes:
        nodes = [documents.sparkSession.createDataFrame([], "node string, parent string, before string, after string, subroot string")]
    return Manifest(leaves, reduce(DataFrame.unionByName, nodes), top and top.node, top and top.hash)


def check_documents(manifest: Manifest, documents: DataFrame, columns: Sequence[str] = LEAF_COLUMNS) -> DataFrame:
    """Checks every document of the manifest as it is now in ``documents``.

    Returns ``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified``.
    ``proof_sha256`` is the hash of all siblings on the way to the root;
    ``folded_root`` is the root that today's document gives with them, null if
    it is gone. Where rows share an id, one that still has the leaf's hash is
    taken for it, else that with the smallest hash. Documents added since have
    no leaf and are not listed.
    """
    spark = documents.sparkSession
    now = stored(documents.select(F.col("doc_id").alias("now id"), leaf_hash(columns).alias("now")).distinct(), "manifest_now")
    any_row = now.groupBy("now id").agg(F.min("now").alias("now"))
    same_id = F.col("id").eqNullSafe(F.col("now id"))
    found = manifest.leaves.join(any_row, same_id, "left").drop("now id")
    same = now.withColumnRenamed("now", "same")
    found = found.join(same, same_id & (F.col("leaf") == F.col("same")), "left").withColumn("now", F.coalesce("same", "now"))
    runs = (
        found.groupBy("source", F.floor(F.col("place") / RUN).alias("run"), "size")
        .agg(F.sort_array(F.collect_list(F.struct("place", "id", "leaf", "now"))).alias("members"))
        .select(
            F.when(F.col("size") == 1, _node(0, F.col("run"), "source")).otherwise(_node(1, F.col("run"), "source")).alias("node"),
            F.col("members.id").alias("ids"),
            F.col("members.leaf").alias("leaves"),
            F.col("members.now").alias("now"),
            "size",
        )
    )
    folded = F.transform("now", lambda x, i: F.when(F.col("size") == 1, x).otherwise(F.sha2(F.concat(_others("leaves", i, True), x, _others("leaves", i, False)), 256)))
    runs = runs.select("node", "ids", "leaves", folded.alias("folded"), F.when(F.col("size") == 1, F.col("leaves")[0]).alias("subroot"), F.lit("").alias("siblings"))
    limit = spark.conf.get(_ROW_LIMIT, None)
    spark.conf.set(_ROW_LIMIT, "-1")
    try:
        climbed = stored(spark.sql(_CLIMB, args={"root": manifest.root_node}, runs=runs, nodes=manifest.nodes), "manifest_proofs")
    finally:
        spark.conf.unset(_ROW_LIMIT) if limit is None else spark.conf.set(_ROW_LIMIT, limit)
    siblings = F.concat(_others("leaves", F.col("at"), True), _others("leaves", F.col("at"), False), "siblings")
    return climbed.select("*", F.posexplode("ids").alias("at", "doc_id")).select(
        "doc_id",
        F.col("leaves")[F.col("at")].alias("leaf"),
        F.coalesce("subroot", F.lit(manifest.root)).alias("subroot"),
        F.lit(manifest.root).alias("root"),
        F.sha2(siblings, 256).alias("proof_sha256"),
        F.col("folded")[F.col("at")].alias("folded_root"),
        F.coalesce(F.col("folded")[F.col("at")] == F.lit(manifest.root), F.lit(False)).alias("verified"),
    )


def _others(hashes: str, at: Column, before: bool) -> Column:
    """The hashes before or after position ``at`` of a run, joined."""
    return F.array_join(F.slice(hashes, F.lit(1), at) if before else F.slice(hashes, at + 2, F.lit(RUN)), "")
