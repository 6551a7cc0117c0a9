"""A Merkle manifest of a dataset: one digest for all of it, and a short proof for every record.

Records form one tree for each group, and the groups' roots form a tree above them. A tree grows level by
level: the children of one parent are spread into one column for each slot, the columns joined and hashed
are the parent, and the same columns without a child's own slot are that child's siblings. A record's siblings up to
the root are its proof: whoever holds the root can check a copy of the record without the rest.

Digests are SHA-256 in lower-case hexadecimal; those of several digests cover their text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.frames import settled, without
from ledgerflow.operators.joins import join_lookup
from ledgerflow.operators.ordering import number_in_order

FANOUT = 8
ADDED = ["subroot", "root", "siblings"]


def record_digest(fields: Sequence[Column]) -> Column:
    """Digest of a record's fields, each as its length in bytes, a colon and its text, or ``-`` if null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _joined(slots: range) -> str:
    """SQL for the digests of these slot columns one after the other; empty slots add nothing."""
    return f"concat_ws('', {', '.join(f'slot{k}.digest' for k in slots) or 'null'})"


def _grown(nodes: DataFrame, largest: int, fanout: int) -> list[DataFrame]:
    """All levels of parents above ``nodes`` (tree, pos, size, digest, item), the lowest first.

    A tree that is down to one node passes it on unhashed until the largest tree is done.
    """
    levels = []
    while not levels or largest > 1:
        child = "struct(digest, item)" if "item" in nodes.columns else "struct(digest)"
        spread = nodes.groupBy("tree", "size", F.expr(f"pos div {fanout}").alias("pos")).agg(
            *[F.expr(f"first(case when pos % {fanout} = {k} then {child} end, true) as slot{k}") for k in range(fanout)])
        digest = F.expr(f"if(size = 1, slot0.digest, sha2({_joined(range(fanout))}, 256)) as digest")
        levels.append(settled(spread.select("*", digest)))
        nodes = levels[-1].select("tree", "pos", F.ceil(F.col("size") / fanout).alias("size"), "digest")
        largest = -(-largest // fanout)
    return levels


def _proven(levels: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """The lowest children with their siblings, from ``tops`` (tree, siblings above it, and more) downwards."""
    known = tops.withColumn("pos", F.lit(0).cast("long"))
    more = [c for c in tops.columns if c not in ("tree", "siblings")]
    for parents in reversed(levels):
        children = F.expr("array(%s)" % ", ".join(
            f"if(slot{k} is null, null, struct(pos * {fanout} + {k} as pos, slot{k} as own, struct({_joined(range(k))} as before, "
            f"{_joined(range(k + 1, fanout))} as after) as beside))" for k in range(fanout)))
        found = parents.join(known, ["tree", "pos"]).select("tree", "size", "siblings", *more, F.explode(children).alias("child"))
        siblings = F.when(F.col("size") == 1, F.col("siblings")).otherwise(F.concat(F.array("child.beside"), "siblings"))
        known = found.where("child is not null").select("tree", "child.pos", "child.own", siblings.alias("siblings"), *more)
    return known


def merkle_proofs(records: DataFrame, digest_col: str, group_col: str, order_cols: Sequence[str],
                  fanout: int = FANOUT) -> DataFrame:
    """Add every record's ``subroot`` (of its group), the ``root`` of all and its ``siblings`` on the way there.

    ``records`` should hold little but digests and keys, as its rows are sorted. Groups come in ascending
    order, null first; records within one by ``order_cols``, nulls first, then digest. ``siblings`` is an array from the record
    upwards with the joined digests ``before`` and ``after`` the node; it lacks levels at which the node stood alone as the last of its
    tree. Equal records each have a place. Input columns with the new names are replaced. An empty table gives none.
    """
    records = without(records, ADDED)
    keys = [F.col(c).asc_nulls_first() for c in [group_col, *order_cols, digest_col]]
    numbered = settled(number_in_order(records.select(F.struct(*[f"`{c}`" for c in records.columns]).alias("item"), "*"), keys, "__place")
                       .select("item", F.col(group_col).alias("group"), F.col(digest_col).alias("digest"), "__place"))
    groups = settled(numbered.groupBy("group").agg(F.min("__place").alias("tree"), F.count(F.lit(1)).alias("size")))
    trees, largest = groups.agg(F.count(F.lit(1)), F.coalesce(F.max("size"), F.lit(0))).first()
    leaves = join_lookup(numbered, groups, ["group"], how="inner") \
        .select("tree", (F.col("__place") - F.col("tree")).alias("pos"), "size", "digest", "item")
    levels = _grown(leaves, largest, fanout)

    subroots = number_in_order(levels[-1].select(F.struct("tree", F.col("digest").alias("subroot")).alias("item"), "digest"),
                               [F.col("item.tree")], "__place")
    above = _grown(subroots.select(F.lit(0).cast("long").alias("tree"), (F.col("__place") - 1).alias("pos"),
                                   F.lit(trees).alias("size"), "digest", "item"), trees, fanout)
    nothing = F.array().cast("array<struct<before:string,after:string>>")
    root = above[-1].select("tree", F.col("digest").alias("root"), nothing.alias("siblings"))
    tops = _proven(above, root, fanout).select("own.item.tree", "own.item.subroot", "root", "siblings")
    return _proven(levels, settled(tops), fanout).select("own.item.*", *ADDED)


def folded(digest: Column, siblings: Column) -> Column:
    """The root that a record's digest leads to with these siblings."""
    return F.aggregate(siblings, digest, lambda own, level: F.sha2(F.concat(level["before"], own, level["after"]), 256))


def proof_digest(siblings: Column) -> Column:
    """Digest of all siblings of a proof, from the record upwards."""
    return F.sha2(F.array_join(F.transform(siblings, lambda s: F.concat(s["before"], s["after"])), ""), 256)
