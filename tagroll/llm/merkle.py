"""Merkle manifest of a dataset: one root digest for all documents, and a proof for
each document that its content belongs to it.

The documents of a source are the leaves of a tree, in ascending order of their id.
Every FANOUT neighbours become one node, level by level, until one is left: the
subroot of the source. The subroots, in order of their source, make the root the
same way. A digest is lower-case hex SHA-256 and a node is the digest of its
children's hex text.

Only every second level is stored. A proof needs the levels between as well: they are
computed again from the stored nodes of one subtree at a time (at most FANOUT squared)
and are gone with it, so the stored nodes are less than half a percent of the leaves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagroll.session import stored

FANOUT = 16
SUBTREE = FANOUT**2
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(columns) -> Column:
    """Digest of some columns: each is `-` if null, else its size in bytes, a colon
    and its text, so no two different rows give the same input."""
    def field(name: str) -> Column:
        value = F.col(f"`{name}`").cast("string")
        return F.when(value.isNull(), "-").otherwise(F.concat(F.octet_length(value), F.lit(":"), value))
    return F.sha2(F.concat(*map(field, columns)).cast("binary"), 256)


def _joined(digests: Column) -> Column:
    return F.sha2(F.array_join(digests, "").cast("binary"), 256)


def _parents(digests: Column) -> Column:
    last = F.floor((F.size(digests) - 1) / FANOUT).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda i: _joined(F.slice(digests, i * FANOUT + 1, F.lit(FANOUT))))


def _numbered(nodes: DataFrame) -> DataFrame:
    """`nodes` (`tree`, `id`, `digest` and others) with `pos`, the place in its tree
    from 0, and `size`, the nodes of the tree. Sorted ranges are numbered on their
    own and shifted by what lies before them, so a large tree is no single task."""
    ranges = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["tree", "id", "digest"]
    placed = stored(nodes.repartitionByRange(ranges, *order).sortWithinPartitions(*order).withColumn(
        "row", F.monotonically_increasing_id()), "merkle-leaves").withColumn("range", F.shiftright("row", 33))
    held = placed.groupBy("tree", "range").agg(F.min("row").alias("first"), F.count("*").alias("held"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("held").over(tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    held = held.select("tree", "range", (before - F.col("first")).alias("shift"), F.sum("held").over(tree).alias("size"))
    return placed.join(held, ["tree", "range"]).withColumn("pos", F.col("row") + F.col("shift")).drop("row", "range", "shift", "id")


def _subtrees(nodes: DataFrame) -> DataFrame:
    """One row for each aligned subtree: `nodes` in order, and the two levels above."""
    held = [c for c in nodes.columns if c not in ("tree", "pos", "size")]
    groups = nodes.groupBy("tree", "size", F.floor(F.col("pos") / SUBTREE).alias("pos")).agg(
        F.array_sort(F.collect_list(F.struct("pos", *held))).alias("nodes"))
    groups = groups.withColumn("digests", F.transform("nodes", lambda n: n["digest"]))
    return groups.withColumn("between", _parents(F.col("digests")))


def _level_above(nodes: DataFrame) -> DataFrame:
    """The next stored level. A tree stops growing at one node."""
    top = F.when(F.col("size") == 1, F.col("digests")[0]).when(F.col("size") <= FANOUT, F.col("between")[0])
    return _subtrees(nodes).select("tree", "pos", F.ceil(F.col("size") / SUBTREE).alias("size"),
                                   top.otherwise(_joined(F.col("between"))).alias("digest"))


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """The stored levels of all trees, from the leaves to one node each."""
    levels = [nodes]
    while (levels[-1].agg(F.max("size")).first()[0] or 1) > 1:
        levels.append(stored(_level_above(levels[-1]), "merkle-nodes"))
    return levels


def _siblings(digests: str, at: Column) -> Column:
    """What lies left and right of a node in its run, each in one string."""
    inside = at % FANOUT
    return F.struct(F.array_join(F.slice(digests, at - inside + 1, inside), "").alias("left"),
                    F.array_join(F.slice(digests, at + 2, FANOUT - 1 - inside), "").alias("right"))


def _proofs(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The lowest level with `proof` for every node. `above` has the proofs of the top
    nodes by `tree`, and columns that are handed down."""
    proofs = above.withColumn("pos", F.lit(0).cast("long"))
    handed = [c for c in above.columns if c not in ("tree", "proof")]
    steps = F.when(F.col("size") == 1, F.array()).when(F.col("size") <= FANOUT, F.array(_siblings("digests", F.col("at")))).otherwise(
        F.array(_siblings("digests", F.col("at")), _siblings("between", F.floor(F.col("at") / FANOUT).cast("int"))))
    for nodes in levels[::-1] if len(levels) == 1 else levels[-2::-1]:
        each = _subtrees(nodes).join(proofs.select("tree", "pos", "proof", *handed), ["tree", "pos"]).select("tree", "size", "digests", "between", "proof", *handed, F.posexplode("nodes").alias("at", "node"))
        proofs = each.select("tree", "node.*", *handed, F.concat(steps, "proof").alias("proof"))
    return proofs


def document_proofs(docs: DataFrame, columns=COLUMNS, id_col: str = "doc_id", source_col: str = "source",
                    received: dict[str, str] | None = None) -> DataFrame:
    """One row per document: `id_col`, `leaf`, `subroot`, `root` and `proof`, the
    siblings on each level up to the root as pairs `left` and `right`.

    `received` names columns of `docs` that hold another version of some of `columns`,
    such as the text after a transfer; `received_leaf` is the digest of that version.
    Null ids come first and null sources are a source of their own, before all others.
    Rows with one id lie in order of their digests, so repeated rows are leaves of
    their own. An empty table has no root and gives no rows.
    """
    theirs = [(received or {}).get(c, c) for c in columns]
    tree = F.coalesce(F.concat(F.lit("="), F.col(f"`{source_col}`").cast("string")), F.lit(""))
    leaves = docs.select(tree.alias("tree"), F.col(f"`{id_col}`").alias("id"), F.col(f"`{id_col}`").alias("_document"),
                         leaf_digest(columns).alias("digest"), leaf_digest(theirs).alias("received_leaf"))
    levels = _levels(_numbered(leaves))
    subroots = levels[-1].select("tree", "digest")
    upper = _levels(_numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("id"), F.col("tree").alias("source"), "digest")))
    root = upper[-1].select("tree", F.col("digest").alias("root"), F.array().cast("array<struct<left:string,right:string>>").alias("proof"))
    above = stored(_proofs(upper, root).select(F.col("source").alias("tree"), F.col("digest").alias("subroot"), "root", "proof"), "merkle-subroots")
    return _proofs(levels, above).select(F.col("_document").alias(id_col), F.col("digest").alias("leaf"), "received_leaf", "subroot", "root", "proof")


def proof_digest(proof: str | Column) -> Column:
    """One digest for all siblings of a proof, from the leaves up, left to right."""
    return _joined(F.transform(proof, lambda s: F.concat(s["left"], s["right"])))


def folded_root(leaf: str | Column, proof: str | Column) -> Column:
    """The root that a leaf and a proof lead to. It is the manifest's root only if the
    leaf is the one that the manifest was made with."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, start, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]).cast("binary"), 256))


def verified_documents(docs: DataFrame, received: dict[str, str], **options) -> DataFrame:
    """Check a received version of every document against the manifest of `docs`.
    Columns: those of document_proofs(), with digests for the proofs, `folded_root` and
    `verified`."""
    id_col = options.get("id_col", "doc_id")
    proofs = document_proofs(docs, received=received, **options)
    return proofs.select(id_col, "leaf", "subroot", "root", proof_digest("proof").alias("proof_sha256"),
                         folded_root("received_leaf", "proof").alias("folded_root")).withColumn("verified", F.expr("folded_root = root"))
