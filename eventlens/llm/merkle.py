"""A Merkle manifest of a dataset: one root for all rows, and a proof for each.

The rows of a group, in order, are the leaves of its tree; every few neighbours are
hashed into their parent until one node is left.  The groups' roots are the leaves of
one more tree, whose root stands for the dataset.  Proofs come from pointer jumping:
every node starts with its siblings and a pointer to its parent, and each self-join of
the nodes appends the siblings held where a pointer leads, which doubles the distance
of all pointers.  A tree of depth d takes about log2(d) joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.session import work_root

FANOUT = 3
#: Number of the tree above the groups' trees; those count from 0.
TOP = -1


def leaf_hash(*values: Column) -> Column:
    """SHA-256 of the values: ``-`` for null, else the text's length in bytes, a colon and the text."""

    def spelled(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(spelled, values)), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_hash(proof: Column) -> Column:
    """SHA-256 of all hashes of a proof, from the leaf's siblings upwards, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def _in_order(rows: DataFrame, group: list[str], order: list[str], path: str) -> DataFrame:
    """The rows with ``place``, counted from 0 within their group, and the group's ``count`` of rows.

    A group may span many partitions: rows are sorted over all of them, and each
    partition's first place follows from the counts of those before it.
    """
    number = F.monotonically_increasing_id()
    ordered = rows.repartitionByRange(*group, *order).sortWithinPartitions(*group, *order)
    ordered.withColumn("_at", number).withColumn("_part", F.shiftright("_at", 33)).withColumn("_group", F.struct(F.lit(0), *group)).write.parquet(path)
    ordered = rows.sparkSession.read.parquet(path)
    earlier = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ordered.groupBy("_group", "_part").agg(F.count("*").alias("own"), F.min("_at").alias("first"))
    parts = parts.select(
        "_group",
        "_part",
        (F.coalesce(F.sum("own").over(earlier), F.lit(0)) - F.col("first")).alias("_shift"),
        F.sum("own").over(Window.partitionBy("_group")).alias("count"),
    )
    return ordered.join(parts, ["_group", "_part"]).withColumn("place", F.col("_at") + F.col("_shift")).drop("_group", "_part", "_at", "_shift")


def _grow(leaves: DataFrame, root: str, fanout: int) -> tuple[DataFrame, int]:
    """Every node of the trees that stand on ``leaves``, level by level, and the highest level.

    Leaves have tree, place, count and hash.  ``count`` is how many nodes the tree has on a
    node's level, ``children`` the hashes of the run that a node stands for.
    """
    spark = leaves.sparkSession
    leaves.withColumn("children", F.lit(None).cast("array<string>")).write.parquet(f"{root}/level=0")
    schema = spark.read.parquet(f"{root}/level=0").schema
    widest, level = spark.read.parquet(f"{root}/level=0").agg(F.max("count")).first()[0] or 0, 0
    while widest > 1:
        below = spark.read.schema(schema).parquet(f"{root}/level={level}").filter("count > 1")
        above = [F.col("tree"), F.floor(F.col("place") / fanout).alias("place"), F.ceil(F.col("count") / fanout).alias("count")]
        runs = below.groupBy(*above).agg(F.sort_array(F.collect_list(F.struct("place", "hash")))["hash"].alias("children"))
        widest, level = -(-widest // fanout), level + 1
        runs.withColumn("hash", F.sha2(F.array_join("children", ""), 256)).write.parquet(f"{root}/level={level}")
    return spark.read.schema(schema).parquet(root), level


def _node(tree: Column, level: Column, place: Column, count: Column) -> Column:
    """A node's name.  The root of a group's tree goes by its name as a leaf of the tree above."""
    inner = F.struct(tree.cast("long").alias("tree"), level.cast("int").alias("level"), place.cast("long").alias("place"))
    return F.when(count > 1, inner).otherwise(F.struct(F.lit(TOP).cast("long").alias("tree"), F.lit(0).alias("level"), tree.cast("long").alias("place")))


def _steps(nodes: DataFrame, fanout: int) -> DataFrame:
    """Each node below a root: its name, its parent's as ``up``, and its siblings as a path of one step."""
    child = nodes.filter("level > 0").select("*", F.posexplode("children").alias("at", "own"))
    joined = lambda part: F.array_join(part, "")
    siblings = F.struct(
        joined(F.slice("children", F.lit(1), F.col("at"))).alias("before"),
        joined(F.slice("children", F.col("at") + 2, F.lit(fanout))).alias("after"),
    )
    return child.select(
        _node(F.col("tree"), F.col("level") - 1, F.col("place") * fanout + F.col("at"), F.lit(2)).alias("node"),
        _node(F.col("tree"), F.col("level"), F.col("place"), F.col("count")).alias("up"),
        F.array(siblings).alias("path"),
    )


def _jump(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """The rows with the path of the node that ``up`` names appended, and its pointer taken over."""
    ahead = nodes.select(F.col("node").alias("_node"), F.col("up").alias("_up"), F.col("path").alias("_path"))
    no_steps = F.array().cast(nodes.schema["path"].dataType)
    path = F.concat(F.col("path"), F.coalesce("_path", no_steps))
    return rows.join(ahead, F.col("up") == F.col("_node"), "left").withColumn("path", path).withColumn("up", F.col("_up")).drop("_node", "_up", "_path")


def prove(leaves: DataFrame, group: str = "source", order: str = "doc_id", fanout: int = FANOUT) -> DataFrame:
    """All columns of ``leaves`` with ``subroot``, ``root`` and ``proof``.

    ``leaves`` has a column ``leaf`` (see ``leaf_hash``).  Groups are ordered by name, null
    first; a group's rows by ``order``, null first, ties by hash, so equal tables have equal
    roots in whatever order their rows come.  Columns of ``leaves`` named like new ones give way.  A lone node is its own root, but the last run
    of a level is hashed even if it holds one node.  ``proof`` has a step for each level:
    the hashes ``before`` and ``after`` the node in its run, joined.  Repeated rows are
    leaves of their own.  An empty table gives an empty result.
    """
    spark = leaves.sparkSession
    root = work_root(spark, "merkle")
    kept = F.struct(*[name for name in leaves.columns if name.lower() not in ("subroot", "root", "proof")])
    leaves.select(
        kept.alias("row"), F.col(group).alias("group"), F.col(order).alias("order"), F.col("leaf").alias("hash"), F.monotonically_increasing_id().alias("number")
    ).write.parquet(f"{root}/given")
    placed = _in_order(spark.read.parquet(f"{root}/given"), ["group"], ["order", "hash", "number"], f"{root}/ordered")
    groups = spark.read.parquet(f"{root}/ordered").select("group").distinct()
    trees = _in_order(groups, [], ["group"], f"{root}/groups").select(F.struct("group").alias("key"), F.col("place").alias("tree"))
    numbered = placed.withColumn("key", F.struct("group")).join(trees, "key").select("row", "tree", "place", "count", "hash")
    lower, depth = _grow(numbered, f"{root}/lower", fanout)
    subroots = lower.filter("count = 1").select("tree", F.col("hash").alias("subroot"))
    across = subroots.select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("place"), F.col("subroot").alias("hash"))
    upper, height = _grow(across.join(subroots.agg(F.count("*").alias("count"))), f"{root}/upper", fanout)
    top = upper.filter("count = 1").select("hash").first()

    first = lower.filter("level = 0")
    start = _node(F.col("tree"), F.lit(0), F.col("place"), F.col("count"))
    steps = _steps(lower, fanout).unionByName(_steps(upper, fanout))
    proofs = first.select("row", "tree", start.alias("up"), F.array().cast(steps.schema["path"].dataType).alias("path"))
    reached = 0
    while reached < depth + height:
        steps.write.parquet(f"{root}/steps{reached}")
        steps = spark.read.parquet(f"{root}/steps{reached}")
        proofs = _jump(proofs, steps)
        # Pointers of leaves now lead 1, 3, 7, ... levels up: nodes on other levels are not needed any more.
        reached = 2 * reached + 1
        needed = (F.col("node.tree") == TOP) | (F.col("node.level") % (reached + 1) == reached)
        steps = _jump(steps.filter(needed), steps)
    return proofs.join(subroots, "tree").select("row.*", "subroot", F.lit(top[0] if top else None).alias("root"), F.col("path").alias("proof"))
