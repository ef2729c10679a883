"""Documents dealt to storage shards by weighted hash draws down a tree of regions, racks and shards."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .groups import corpus_table

#: Parts of a shard in which its rows are numbered, so that no task has to hold a shard.
PARTS = 256


@dataclass(frozen=True)
class Node:
    """A region, rack or shard. A shard has a number and its own weight, the others the weight of what they hold."""

    name: str
    children: tuple[Node, ...] = ()
    shard: int | None = None
    own_weight: float = 1.0

    @property
    def weight(self) -> float:
        return sum(x.weight for x in self.children) if self.children else self.own_weight


def storage_tree(shards: int, racks_per_region: int = 2, shards_per_rack: int = 4) -> Node:
    """A tree of equal shards, numbered from 0."""
    leaves = [Node(f"shard{i}", shard=i) for i in range(shards)]
    racks = [Node(f"rack{i}", tuple(leaves[i * shards_per_rack : (i + 1) * shards_per_rack]))
             for i in range(-(-shards // shards_per_rack))]
    return Node("all", tuple(Node(f"region{i}", tuple(racks[i * racks_per_region : (i + 1) * racks_per_region]))
                             for i in range(-(-len(racks) // racks_per_region))))


def with_new_region(tree: Node, shard: int, weight: float = 1.0) -> Node:
    """The tree with one more shard, in a region of its own: only rows that move into the new shard move at all."""
    leaf = Node(f"shard{shard}", shard=shard, own_weight=weight)
    region = Node(f"new-region{shard}", (Node(f"new-rack{shard}", (leaf,)),))
    return replace(tree, children=(*tree.children, region))


def shard_of(key: Column, tree: Node) -> Column:
    """The shard of a key: at each level the child with the smallest draw, down to a shard.

    A child draws -ln(u) / weight, where u in (0, 1) is a hash of the key and the child's name. So it wins in
    proportion to its weight, and a changed weight changes no other child's draw: rows only move into a subtree that
    gained weight, or out of one that lost it. Null keys draw like any other key.
    """
    if tree.shard is not None:
        return F.lit(tree.shard)
    if len(tree.children) == 1:
        return shard_of(key, tree.children[0])

    def draw(child: Node) -> Column:
        u = (F.shiftrightunsigned(F.xxhash64(key, F.lit(child.name)), 11).cast("double") + 0.5) / float(1 << 53)
        return -F.log(u) / child.weight

    winner = F.array_min(F.array(*(F.struct(draw(x).alias("draw"), F.lit(i).alias("i"))
                                   for i, x in enumerate(tree.children))))["i"]
    if all(x.shard is not None for x in tree.children):
        return F.get(F.array(*(F.lit(x.shard) for x in tree.children)), winner)
    return F.aggregate(F.array(winner), F.lit(0), lambda _, i: _chosen(i, [shard_of(key, x) for x in tree.children]))


def _chosen(i: Column, values: list[Column]) -> Column:
    """The value with the number i; the others are not computed."""
    result = F.when(i == 0, values[0])
    for k, value in enumerate(values[1:], 1):
        result = result.when(i == k, value)
    return result


def placed(docs: DataFrame, tree: Node, key_column: str = "doc_id", shard_column: str = "shard",
           slot_column: str = "slot") -> DataFrame:
    """The documents with their shard and a place in it, counted from 0 without gaps.

    The shard depends on the key and the tree alone, so rows with equal keys, null included, share a shard; each still
    has its own place. Places follow a hash of the key, then the key. Columns that already have the new names give way.

    Rows are numbered in many small parts of each shard. The sizes of the parts, whose number is fixed, say where each
    part's numbers begin.
    """
    key = F.col(key_column)
    rows = docs.drop(*({shard_column, slot_column} - {key_column})).select(
        F.struct("*").alias("row"), key.alias("key"), shard_of(key, tree).alias("shard"),
        F.pmod(F.xxhash64(key, F.lit("part")), F.lit(PARTS)).alias("part"))
    from pyspark.sql import Window

    sizes = rows.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n"))
    before = sizes.select("shard", "part", (F.sum("n").over(Window.partitionBy("shard").orderBy("part")) - F.col("n"))
                          .alias("before"))
    number = F.row_number().over(Window.partitionBy("shard", "part").orderBy("key")) - 1
    return (rows.withColumn("number", number).join(F.broadcast(before), ["shard", "part"])
            .select("row.*", F.col("shard").alias(shard_column), (F.col("before") + F.col("number")).alias(slot_column)))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Shard, place and size of each document, and its shard once there is one shard more."""
    text = F.coalesce("text", F.lit(""))
    tree = storage_tree(shards)
    return placed(corpus_table(spark, data_dir, "documents"), tree).select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"), "shard", F.col("slot").cast("long"),
        shard_of(F.col("doc_id"), with_new_region(tree, shards)).alias("grown_shard"))
