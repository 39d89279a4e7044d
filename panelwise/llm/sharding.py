"""Sharding by a hierarchical weighted hash tree: region, then rack, then shard.

At each level a key draws a number for every child of the node it is in and
goes to the child with the best draw in relation to its weight (the sum of the
shard weights below it).  Only the key and the tree decide, so a row's place
never depends on other rows, on the order of the input or on a lost executor.
When a node's weight rises, keys move only into that node; all others stay.
A shard added as a subtree of its own therefore takes rows only into itself.

Defined results: NULL keys share one draw, like any other equal keys; repeated
rows go to the same shard and get slots of their own.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Tree = Mapping[str, "Tree | tuple[int, float]"]


def regular_tree(regions: int, racks: int, shards: int) -> dict:
    """A tree of equal weights; its leaves are ``(shard number, weight)``."""
    return {f"region{r}": {f"rack{k}": {f"shard{s}": ((r * racks + k) * shards + s, 1.0)
                                        for s in range(shards)} for k in range(racks)}
            for r in range(regions)}


def with_new_region(tree: Tree, name: str, shard: int, weight: float = 1.0) -> dict:
    """``tree`` with one more region that holds one more shard."""
    if name in tree:
        raise ValueError(f"the tree already has a region {name}")
    return {**tree, name: {"rack0": {"shard0": (shard, weight)}}}


def _weight(node) -> float:
    return float(node[1]) if isinstance(node, tuple) else sum(map(_weight, node.values()))


def place(key: Column, tree: Tree, path: str = "") -> Column:
    """The number of the shard that ``key`` belongs to."""
    children = sorted(tree.items())

    def below(name, node):
        return F.lit(node[0]) if isinstance(node, tuple) else place(key, node, f"{path}/{name}")

    if len(children) == 1:
        return below(*children[0])

    def draw(name, node):
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(f"{path}/{name}")), 11) + 0.5) / 2.0**53
        return -F.log(uniform) / _weight(node)

    draws = [F.struct(draw(*c).alias("cost"), F.lit(i).alias("child")) for i, c in enumerate(children)]
    best = F.least(*draws)["child"]
    choice = F.element_at(F.array(*[F.lit(i) for i in range(len(children))]), best + 1)
    if all(isinstance(node, tuple) for _, node in children):
        return F.element_at(F.array(*[F.lit(node[0]) for _, node in children]), best + 1)
    out = F.when(choice == 0, below(*children[0]))
    for i, child in enumerate(children[1:], 1):
        out = out.when(choice == i, below(*child))
    return out


def with_slots(rows: DataFrame, shard: str, order: list[str], slot: str = "slot") -> DataFrame:
    """Number the rows of each shard 0, 1, 2, ... without one task per shard.

    Rows fall into buckets by a hash of ``order``; a bucket's rows follow those of
    the shard's earlier buckets, whose counts form a table of bounded size.
    """
    buckets = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)).cast("int"))
    sizes = dealt.groupBy(shard, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.partitionBy(shard).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(shard, "_bucket",
                           F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(shard, "_bucket").orderBy(*order)
    return (dealt.withColumn("_index", F.row_number().over(within) - 1)
            .join(offsets, [shard, "_bucket"])
            .withColumn(slot, F.col("_offset") + F.col("_index"))
            .drop("_bucket", "_index", "_offset"))


def shard_plan(docs: DataFrame, tree: Tree, grown: Tree, id_column: str = "doc_id",
               text_column: str = "text") -> DataFrame:
    """Size, checksum, shard, slot in the shard and shard in the ``grown`` tree of every row.

    ``size`` is the UTF-8 length of the text plus 1; a NULL text counts as empty.
    """
    body = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    rows = docs.select(
        F.col(id_column), (F.octet_length(body) + 1).cast("long").alias("size"),
        F.crc32(body).alias("text_crc32"), F.lit("key").alias("law"),
        place(F.col(id_column), tree).alias("shard"),
        place(F.col(id_column), grown).alias("grown_shard"))
    numbered = with_slots(rows, "shard", [id_column, "size", "text_crc32"])
    return numbered.select(id_column, "size", "text_crc32", "law", "shard", "slot", "grown_shard")
