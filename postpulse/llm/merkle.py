"""Hash trees over a corpus: one digest stands for all rows, and each row can be proved part of it.

The documents of a language, by id, are the leaves of a tree; the trees' roots
are the leaves of one more tree.  Every eight neighbours, the last ones maybe
fewer, are hashed into the node above them.

Proofs are found by pointer jumping.  Every inner node starts with the siblings
beside it and a pointer to the node above.  Each round joins the table with
itself: a node takes on the siblings and the pointer of the node it points at,
which doubles how far it has come.  Leaves, most of the rows, join once, when
the nodes above them have arrived.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.common import bounded_broadcast
from .places import numbered
from .store import materialize, whole_rows

FAN = 8
# Name and first level of the tree over the languages; no tree below is so high.
TOP, TOP_LEVEL = "top", 64
PATH = "array<struct<left:string,right:string>>"


def leaf_digest(doc_id, source, lang, n_chars, text) -> Column:
    """SHA-256 of a document's fields, each with its length in bytes before it, or ``-`` for NULL."""
    def field(value) -> Column:
        value = (F.col(value) if isinstance(value, str) else value).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))
    return F.sha2(F.concat(*map(field, (doc_id, source, lang, n_chars, text))), 256)


def fold(leaf, path) -> Column:
    """The root that a leaf's digest leads to by the siblings of its path."""
    return F.aggregate(path, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def path_digest(path) -> Column:
    """SHA-256 of all siblings of a path, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def _step(digests: Column, at: Column) -> Column:
    """What stands left and right of one digest in its run."""
    at = at.cast("int")
    return F.struct(F.array_join(F.slice(digests, F.lit(1), at), "").alias("left"),
                    F.array_join(F.slice(digests, at + 2, F.lit(FAN)), "").alias("right"))


def _node(level: int, place: Column, tree: Column) -> Column:
    return F.concat_ws(":", F.lit(level), place.cast("string"), tree)


def _grow(nodes: DataFrame, level: int = 0) -> tuple[list[DataFrame], DataFrame]:
    """All runs of the trees above nodes (tree, place, held, node, digest), and each tree's root.

    A run is a node with its level and its ``members``, the nodes below it."""
    runs, roots = [], nodes.where("held = 1")
    while not (nodes := nodes.where("held > 1")).isEmpty():
        level += 1
        members = F.sort_array(F.collect_list(F.struct("place", "node", "digest")))
        place = F.floor(F.col("place") / FAN)
        nodes = materialize(
            nodes.groupBy("tree", place.alias("place"), F.ceil(F.col("held") / FAN).alias("held"))
            .agg(members.alias("members"))
            .select("tree", "place", "held", _node(level, F.col("place"), F.col("tree")).alias("node"),
                    F.sha2(F.array_join("members.digest", ""), 256).alias("digest"),
                    F.lit(level).alias("level"), "members"), "tree-level")
        runs.append(nodes)
        roots = roots.unionByName(nodes.where("held = 1").select(*roots.columns))
    return runs, roots


def _climb(runs: list[DataFrame]) -> DataFrame | None:
    """(node, path) of every member of the runs, its path leading to the root."""
    if not runs:
        return None
    steps = [run.select(F.posexplode("members").alias("at", "member"), F.col("node").alias("up"), "level",
                        F.col("members.digest").alias("digests")) for run in runs]
    nodes = steps[0]
    for more in steps[1:]:
        nodes = nodes.unionByName(more)
    nodes = materialize(nodes.select(F.col("member.node").alias("node"), "up", "level",
                                     F.array(_step(F.col("digests"), F.col("at"))).alias("path")), "tree-paths")
    reach = 1
    while not nodes.where("up IS NOT NULL").isEmpty():
        # Pointers reach at least so high by now; few nodes are left to point at.
        ahead = nodes.where(F.col("level") > reach).select(
            F.col("node").alias("up"), F.col("up").alias("next"), F.col("path").alias("more"))
        jumped = nodes.where("up IS NOT NULL").join(bounded_broadcast(ahead), "up", "left").select(
            "node", F.col("next").alias("up"), "level",
            F.concat("path", F.coalesce("more", F.array().cast(PATH))).alias("path"))
        nodes = materialize(nodes.where("up IS NULL").unionByName(jumped), "tree-paths")
        reach *= 2
    return nodes.select("node", "path")


def prove(leaves: DataFrame) -> DataFrame:
    """(row, subroot, root, path) per row of leaves (doc_id, lang, leaf, any others), whole in ``row``.

    ``leaf`` is the digest of a document, ``subroot`` the root of its language
    and ``path`` the siblings from the leaf up to the root, as structs of hex
    digests left and right of the way.  Languages are ordered by their bytes,
    NULL first; so are NULL ids.  Repeated rows are leaves of their own.  A lone
    leaf is its own root and has an empty path; an empty table gives no rows."""
    tree = F.coalesce(F.concat(F.lit("="), "row.lang"), F.lit(""))
    # Digests are stored first, so that texts are read once.
    placed = numbered(whole_rows(materialize(leaves, "tree-leaves")), F.col("row.lang"), [F.col("row.doc_id"), F.col("row.leaf")])
    placed = placed.select("row", tree.alias("tree"), "place", "held").withColumn(
        "node", _node(0, F.col("place"), F.col("tree")))
    runs, subroots = _grow(placed.select("tree", "place", "held", "node", F.col("row.leaf").alias("digest")))
    subroots = materialize(subroots.select("tree", "node", "digest"), "tree-roots")
    tops = numbered(whole_rows(subroots), F.lit(TOP), [F.col("row.tree")]).select(
        F.lit(TOP).alias("tree"), "place", "held", "row.node", "row.digest")
    top_runs, root = _grow(tops, TOP_LEVEL)
    root = root.first()
    # Leaves are members of the lowest runs only; all others climb.
    paths = _climb(runs[1:] + top_runs)
    # Where a leaf joins: the run that holds it, or itself if it is alone in its language.
    heads = subroots.where(F.col("node").startswith("0:")).select("node", F.array().cast("array<string>").alias("run"))
    if runs:
        heads = heads.unionByName(runs[0].select("node", F.col("members.digest").alias("run")))
    rest = F.array().cast(PATH)
    if paths is None:
        heads = heads.withColumn("path", rest)
    else:
        heads = heads.join(paths, "node", "left").withColumn("path", F.coalesce("path", rest))
    alone = F.col("held") == 1
    above = F.when(alone, F.col("node")).otherwise(_node(1, F.floor(F.col("place") / FAN), F.col("tree")))
    own = F.when(alone, rest).otherwise(F.array(_step(F.col("run"), F.col("place") % FAN)))
    return (placed.withColumn("node", above).join(heads, "node")
            .join(bounded_broadcast(subroots.select("tree", F.col("digest").alias("subroot"))), "tree")
            .select("row", "subroot", F.lit(root["digest"] if root else None).cast("string").alias("root"),
                    F.concat(own, "path").alias("path")))
