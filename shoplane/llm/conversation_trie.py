"""Build the prefix tree of logged conversations as a burst trie.

Conversations that begin alike share the work of a model that has read their
common turns.  The tree's upper nodes, the heads, are the beginnings with so many
different conversations below them that one container could not hold them: a
container that is too large bursts by the next turn, again and again, which
leaves a head at every turn on the way.  What is below the heads lies in small
containers of turn sequences, each of which is sorted and swept into nodes
by a single task.  Figures of the heads are summed from the containers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shoplane.llm.storage import saved

# Different conversations that a container holds, at most.
CONTAINER = 1_000
# Turns that one task sweeps, about.
TASK_TURNS = 200_000
# Binary digits of the conversation ids whose lists are joined at once.
ID_BITS = 12
NODES = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_bytes long, ends_sha256 string, up_a long, up_b long"
)


def _prefixes(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Every beginning of every conversation: ``conv_id, n, a, b, up_a, up_b, size, whole``.

    ``a`` and ``b`` are 128 bits of hash that name the first ``n`` turns, ``up_a``
    and ``up_b`` those of one turn less, ``size`` is the last turn's text in bytes.
    """
    turn = [F.coalesce(c, F.lit("")) for c in ("role", "text")]
    said = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.lit(1).alias("spoken"),
        "turn",
        F.xxhash64(*turn).alias("x"),
        F.xxhash64(F.lit("second"), *turn).alias("y"),
        F.octet_length(turn[1]).alias("size"),
        turn[0].alias("role"),
    )
    ids = said.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")))
    start = {"spoken": 0, "turn": None, "x": 0, "y": 0, "size": 0, "role": ""}
    root = ids.distinct().select("conv_id", *(F.lit(value).alias(c) for c, value in start.items()))
    order = W.partitionBy("conv_id").orderBy("spoken", "turn", "role", "x", "y")
    so_far = order.rowsBetween(W.unboundedPreceding, 0)
    rolled = [F.bit_xor(F.when(F.col("n") > 0, F.xxhash64("n", c)).otherwise(0)).over(so_far).alias(k) for c, k in (("x", "a"), ("y", "b"))]
    return (
        said.unionByName(root)
        .withColumn("n", F.row_number().over(order) - 1)
        .select("conv_id", "n", "size", *rolled)
        .withColumn("up_a", F.lag("a").over(W.partitionBy("conv_id").orderBy("n")))
        .withColumn("up_b", F.lag("b").over(W.partitionBy("conv_id").orderBy("n")))
        .withColumn("whole", F.lead("n").over(W.partitionBy("conv_id").orderBy("n")).isNull())
    )


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each run of equal ``a, b``: the least id, the number of ids and the digest of their list."""
    key, rows, digest = None, [], hashlib.sha256()
    for batch in batches:
        for a, b, conv_id, n, ids in batch[["a", "b", "conv_id", "n_ends", "ids"]].itertuples(index=False):
            if (a, b) == key:
                rows[-1][3] += n
                digest.update(b",")
            else:
                if rows:
                    rows[-1][4] = digest.hexdigest()
                key, digest = (a, b), hashlib.sha256()
                rows.append([a, b, conv_id, n, ""])
            digest.update(ids.encode())
        # The last row may go on in the next batch.
        yield pd.DataFrame(rows[:-1], columns=["a", "b", "conv_id", "n_ends", "ends_sha256"])
        rows = rows[-1:]
    if rows:
        rows[-1][4] = digest.hexdigest()
    yield pd.DataFrame(rows, columns=["a", "b", "conv_id", "n_ends", "ends_sha256"])


def _endings(prefixes: DataFrame) -> DataFrame:
    """The different conversations: ``a, b, conv_id, n_ends, ends_sha256``, named by their least id.

    Lists of ids are joined in pieces before they meet, so even a conversation
    that a third of the log repeats sends one row for thousands of copies.
    """
    return (
        prefixes.where("whole")
        .groupBy("a", "b", F.shiftright("conv_id", ID_BITS).alias("piece"))
        .agg(
            F.min("conv_id").alias("conv_id"),
            F.count(F.lit(1)).alias("n_ends"),
            F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"),
        )
        .repartition("a", "b")
        .sortWithinPartitions("a", "b", "piece")
        .mapInPandas(_digests, "a long, b long, conv_id long, n_ends long, ends_sha256 string")
    )


def sweep(container: list[tuple]) -> list[list]:
    """The nodes of a container of ``(turns, sizes, conv_id, n_ends, ends_sha256)``, parents first.

    A node is ``[conv_id, level, parent, n_convs, n_children, n_leaves, saved, digest]``,
    its parent being a position in the list or None.
    """
    nodes, path, before = [], [], []
    for turns, sizes, conv_id, n_ends, digest in sorted(container):
        shared = next((k for k, (x, y) in enumerate(zip(turns, before)) if x != y), min(len(turns), len(before)))
        del path[shared:]
        for level in range(shared, len(turns)):
            path.append(len(nodes))
            nodes.append([conv_id, level, path[-2] if level else None, 0, 0, 0, sizes[level], None])
        nodes[-1][3], nodes[-1][7] = n_ends, digest
        nodes[-1][0] = min(nodes[-1][0], conv_id)
        before = turns
    saved_below = [0] * len(nodes)
    for k in range(len(nodes) - 1, -1, -1):
        conv_id, _, parent, n_convs, n_children, n_leaves, size, _ = nodes[k]
        nodes[k][5] = n_leaves = n_leaves or 1
        nodes[k][6] = saved_below[k] = saved_below[k] + (n_convs - 1) * size
        if parent is not None:
            up = nodes[parent]
            up[0], up[3], up[4], up[5] = min(up[0], conv_id), up[3] + n_convs, up[4] + 1, up[5] + n_leaves
            saved_below[parent] += saved_below[k]
    return nodes


def _sweep_all(rows: pa.Table) -> pa.Table:
    containers: dict[tuple, list] = {}
    for row in rows.to_pylist():
        turns, sizes = [t["a"] for t in row["path"]], [t["size"] for t in row["path"]]
        containers.setdefault(tuple(row["top"].values()), []).append((turns, sizes, row["conv_id"], row["n_ends"], row["ends_sha256"]))
    found = []
    for (n, _, up_a, up_b), container in containers.items():
        nodes = sweep(container)
        for conv_id, level, parent, *figures, digest in nodes:
            above = (None, up_a, up_b) if parent is None else (nodes[parent][0], None, None)
            found.append((conv_id, n + level, above[0], *figures, digest, *above[1:]))
    names = [c.split()[0] for c in NODES.split(", ")]
    types = [pa.string() if c.endswith("string") else pa.int64() for c in NODES.split(", ")]
    columns = zip(*found) if found else [[]] * len(names)
    return pa.table([pa.array(list(c), t) for c, t in zip(columns, types)], names)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each different beginning of the conversations, from the empty one on.

    ``turns`` has ``conv_id, turn, role, text``; ``conversations`` may name more
    ``conv_id``s, which have no turn.  Turns are ordered by ``turn``, null first,
    ties by role, then by hash; repeated rows are repeated turns.  A null role
    or text is an empty one.  Rows without ``conv_id`` are ignored, and without any
    conversation there is no row.  Returns

    * ``conv_id``: the least id of the conversations that begin so, ``n_convs`` of them,
    * ``depth``: the number of turns, and ``parent_conv_id``: the ``conv_id`` of the
      beginning that is one turn shorter, null for the empty one,
    * ``n_children, n_leaves``: beginnings one turn longer, and those below, or
      here, that nothing continues,
    * ``saved_bytes``: text that need not be read again, summed over this node and
      all below it: the bytes of a node's last text for every conversation but one,
    * ``ends_sha256``: the digest of the ids that end here, ascending, with commas.

    The turns of one conversation, as hashes, fit in a task.
    """
    prefixes = saved(_prefixes(turns, conversations), "trie-prefixes")
    endings = saved(_endings(prefixes), "trie-endings")
    different = prefixes.join(endings.select("conv_id", "n_ends", "ends_sha256"), "conv_id")
    key = ["a", "b"]
    heads = (
        different.groupBy(*key)
        .agg(
            F.min("conv_id").alias("conv_id"),
            F.max("n").alias("n"),
            F.sum("n_ends").alias("n_convs"),
            F.count(F.lit(1)).alias("held"),
            *(F.max(c).alias(c) for c in ("size", "up_a", "up_b")),
        )
        .where((F.col("held") > CONTAINER) | (F.col("n") == 0))
    )
    heads = saved(heads, "trie-heads")
    # The empty beginning is a head of every conversation, so its rows need no join.
    below = different.where("n > 0").join(heads.select(*key, F.lit(True).alias("burst")), key, "left").where("burst IS NULL")
    held = (
        below.groupBy("conv_id")
        .agg(
            F.min(F.struct("n", "a", "up_a", "up_b")).alias("top"),
            F.array_sort(F.collect_list(F.struct("n", "a", "size"))).alias("path"),
            *(F.first(c).alias(c) for c in ("n_ends", "ends_sha256")),
        )
    )
    tasks = prefixes.count() // TASK_TURNS + 1
    task = F.pmod(F.xxhash64("top"), F.lit(tasks))
    nodes = saved(held.groupBy(task.alias("task")).applyInArrow(_sweep_all, NODES), "trie-nodes")
    tops = nodes.where("up_a IS NOT NULL")
    # Heads sum what the containers below them and they themselves bring in.
    parts = tops.select("conv_id", F.col("depth"), (F.col("depth") - 1).alias("last"), "n_leaves", F.col("saved_bytes").alias("saved")).union(
        heads.select("conv_id", "n", "n", F.lit(0), (F.col("n_convs") - 1) * F.col("size"))
    )
    sums = (
        prefixes.select("conv_id", "n", *key)
        .join(parts, "conv_id")
        .where("n <= last")
        .groupBy(*key)
        .agg(F.count_if(F.col("n") == F.col("depth") - 1).alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved_bytes"))
    )
    named = (
        heads.join(sums, key)
        .join(endings.select(*key, "ends_sha256"), key, "left")
        .select(
            "conv_id",
            F.col("n").cast("long").alias("depth"),
            "n_convs",
            "n_children",
            F.greatest("n_leaves", F.lit(1)).alias("n_leaves"),
            "saved_bytes",
            "ends_sha256",
            "up_a",
            "up_b",
        )
    )
    above = heads.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"))
    under_heads = tops.drop("parent_conv_id").unionByName(named).join(above, ["up_a", "up_b"], "left")
    nothing = F.lit(hashlib.sha256(b"").hexdigest())
    return (
        nodes.where("up_a IS NULL")
        .unionByName(under_heads)
        .drop("up_a", "up_b")
        .withColumn("ends_sha256", F.coalesce("ends_sha256", nothing))
    )
