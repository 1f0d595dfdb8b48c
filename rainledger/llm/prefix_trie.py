"""Trie of conversation prefixes: which opening turns conversations share, and what sharing saves.

A node stands for one sequence of turns. Its digest combines a hash of each turn and its place by
exclusive or, so any stretch of a conversation can be digested on its own. The work is done shard by
shard, and a shard holds a bounded number of turns:

1. A shard enumerates the distinct prefix digests of its turns and gives each a slot of a minimal
   perfect hash, checked against the stored digest. Counts are scattered into flat arrays by slot, and
   Spark merges the counts of all shards.
2. With the merged counts each node belongs to one shard, that of its smallest conversation, which
   passes through all its ancestors. So shards can add up subtrees alone: values go from slot to
   parent slot, the deepest first, and Spark adds the shards' sums.

Conversations of more than ``STRETCH`` turns are cut into stretches that go to different shards; what
lies below a stretch is added to its last node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rainledger.llm import blocks
from rainledger.llm.tables import running_total, written

# Turns of one conversation that stay together, and turns of one shard, about.
STRETCH = 50_000
SHARD_TURNS = 500_000
# Conversation ids hashed as one piece of text.
ID_RUN = 200

_NODES = "shard long, a long, b long, up_a long, up_b long, depth long, length long, here long, least long"
_SUMS = "a long, b long, parent_conv_id long, n_children long, n_leaves long, saved_tokens long"


class SlotTable:
    """A minimal perfect hash of digests: each distinct digest has one of the slots from 0 on.

    All digests are thrown into an array, and the last one to land on a place keeps it. Those that
    find another digest there go on to the next, smaller array.
    """

    def __init__(self, digests: np.ndarray):
        self.levels, self.size = [], 0
        rows, firsts = np.arange(len(digests)), []
        while len(rows):
            places = self._places(digests[rows], len(self.levels), len(rows))
            keeper = np.full(len(rows), -1)
            keeper[places] = rows
            used = keeper >= 0
            slots = np.where(used, self.size + np.cumsum(used) - 1, -1)
            self.levels.append((slots, digests[np.maximum(keeper, 0)]))
            self.size += int(used.sum())
            firsts.append(keeper[used])
            rows = rows[(digests[keeper[places]] != digests[rows]).any(axis=1)]
        # A row of ``digests`` that each slot stands for.
        self.rows = np.concatenate([*firsts, np.zeros(0, dtype=np.int64)])

    @staticmethod
    def _places(digests: np.ndarray, level: int, width: int) -> np.ndarray:
        return (blocks.mix(digests[:, 0] + blocks.mix(digests[:, 1] + np.uint64(level))) % np.uint64(width)).astype(np.int64)

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """Slot of each digest, -1 for an unknown one."""
        found, rows = np.full(len(digests), -1), np.arange(len(digests))
        for level, (slots, stored) in enumerate(self.levels):
            places = self._places(digests[rows], level, len(slots))
            same = (slots[places] >= 0) & (stored[places] == digests[rows]).all(axis=1)
            found[rows[same]] = slots[places[same]]
            rows = rows[~same]
        return found


def _columns(table: pa.Table, *names: str) -> list[np.ndarray]:
    return [table.column(name).to_numpy() for name in names]


def _digests(table: pa.Table, *names: str) -> np.ndarray:
    return np.stack(_columns(table, *names), axis=1).view(np.uint64)


def _enumerate(table: pa.Table) -> pa.Table:
    """Nodes of one shard's turns: how many of its conversations pass through, and the smallest of them."""
    table = table.sort_by([("conv_id", "ascending"), ("depth", "ascending")])
    shard, convs, depths, lengths = _columns(table, "shard", "conv_id", "depth", "length")
    codes, before = _digests(table, "code_a", "code_b"), _digests(table, "before_a", "before_b")
    first = np.concatenate([[True], (convs[1:] != convs[:-1]) | (depths[1:] != depths[:-1] + 1)])
    start = np.flatnonzero(first)[np.cumsum(first) - 1]
    chained = np.bitwise_xor.accumulate(codes, axis=0)
    digests = chained ^ chained[start] ^ codes[start] ^ before[start]
    parents = digests ^ codes
    nodes = SlotTable(digests)
    slots, rows = nodes.slots(digests), nodes.rows
    least = np.full(nodes.size, np.iinfo(np.int64).max)
    np.minimum.at(least, slots, convs)
    # Nodes above a stretch are needed for their names; they are counted where their own turns are.
    above = first & (depths > 0)
    above[above] = nodes.slots(parents[above]) < 0
    names, at = np.unique(parents[above], axis=0, return_index=True)
    n, kept = len(names), np.concatenate([digests[rows], names]).view(np.int64)
    up = np.concatenate([parents[rows], np.zeros_like(names)]).view(np.int64)
    return pa.table({
        "shard": np.full(len(kept), shard[0]), "a": kept[:, 0], "b": kept[:, 1], "up_a": up[:, 0], "up_b": up[:, 1],
        "depth": np.concatenate([depths[rows], depths[above][at] - 1]), "length": np.concatenate([lengths[rows], np.zeros(n, dtype=np.int64)]),
        "here": np.concatenate([np.bincount(slots, minlength=nodes.size), np.zeros(n, dtype=np.int64)]),
        "least": np.concatenate([least, np.full(n, np.iinfo(np.int64).max)])})


def _accumulate(stretch: int):
    def run(table: pa.Table) -> pa.Table:
        return _subtree_sums(table, stretch)
    return run


def _subtree_sums(table: pa.Table, stretch: int) -> pa.Table:
    """What one shard adds to each of its nodes: children, and leaves and savings of the subtree."""
    digests, ups = _digests(table, "a", "b"), _digests(table, "up_a", "up_b")
    nodes = SlotTable(digests)
    # From here on everything is in the order of the slots.
    digests, ups = digests[nodes.rows], ups[nodes.rows]
    depth, here, least, conv, leaves, saved, more_leaves, more_saved = (c[nodes.rows] for c in _columns(
        table, "depth", "here", "least", "conv_id", "leaf", "saved", "more_leaves", "more_saved"))
    own = least == conv
    parents = np.where((depth > 0) & (here > 0), nodes.slots(ups), -1)
    children = np.bincount(parents[own & (parents >= 0)], minlength=nodes.size)
    totals = np.stack([leaves * own + more_leaves, saved * own + more_saved], axis=1)
    deepest_first = np.argsort(-depth, kind="stable")
    for level in np.split(deepest_first, np.flatnonzero(np.diff(depth[deepest_first])) + 1):
        level = level[(parents[level] >= 0) & (depth[level] % stretch > 0)]
        np.add.at(totals, parents[level], totals[level])
    return pa.table({"a": digests[:, 0].view(np.int64), "b": digests[:, 1].view(np.int64),
                     "parent_conv_id": pa.array(conv[parents], mask=~own | (parents < 0)),
                     "n_children": children, "n_leaves": totals[:, 0], "saved_tokens": totals[:, 1]})


def _id_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted conversation ids of each node as comma-joined texts of up to ``ID_RUN`` ids."""
    for batch in batches:
        a, b, ids = _columns(batch, "a", "b", "conv_id")
        bounds = np.concatenate([[0], np.flatnonzero((a[1:] != a[:-1]) | (b[1:] != b[:-1])) + 1, [len(a)]]).tolist()
        starts = [at for start, end in zip(bounds, bounds[1:]) for at in range(start, end, ID_RUN)]
        ends = [*starts[1:], len(a)]
        texts = [",".join(map(str, ids[start:end].tolist())) for start, end in zip(starts, ends)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(a[starts]), pa.array(b[starts]), pa.array(ids[starts]), pa.array(np.subtract(ends, starts)), pa.array(texts, pa.string())],
            names=["a", "b", "conv_id", "n", "ids"])


def _hash_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count and SHA-256 of each node's whole list, from its sorted texts: one text in memory at a time."""
    node, total, digest = None, 0, None
    for batch in batches:
        done = []
        for a, b, n, ids in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "n", "ids"))):
            if node == (a, b):
                digest.update(b",")
            else:
                if node:
                    done.append((*node, total, digest.hexdigest()))
                node, total, digest = (a, b), 0, hashlib.sha256()
            total += n
            digest.update(ids.encode())
        yield _endings(done)
    if node:
        yield _endings([(*node, total, digest.hexdigest())])


def _endings(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 4
    return pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.string())],
                                      names=["a", "b", "n_ends", "ends_sha256"])


def _coded_turns(turns: DataFrame, without_turns: DataFrame | None, stretch: int) -> DataFrame:
    """One row a turn, and one of depth 0 a conversation: conv_id, depth, length, code_a, code_b."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", role, text)
    rows = rows.withColumns({"hash_a": F.xxhash64("role", "text"), "hash_b": F.xxhash64("text", F.lit(1), "role"), "length": F.char_length("text")})
    part = F.coalesce(F.floor(F.col("turn") / stretch), F.lit(-(1 << 62)))
    numbered = running_total(rows, ["conv_id"], part, [F.col("turn"), F.col("role"), F.col("text")], F.lit(1), "depth")
    coded = numbered.select("conv_id", F.col("depth").cast("long").alias("depth"), F.col("length").cast("long").alias("length"),
                            F.xxhash64("hash_a", "depth").alias("code_a"), F.xxhash64("hash_b", "depth").alias("code_b"))
    tops = coded.where("depth = 1").select("conv_id")
    if without_turns is not None:
        tops = tops.unionByName(without_turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct())
    nothing = [F.lit(0).cast("long").alias(c) for c in coded.columns[1:]]
    return coded.unionByName(tops.select("conv_id", *nothing))


def prefix_trie(turns: DataFrame, without_turns: DataFrame | None = None, stretch: int = STRETCH,
                shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row for each distinct sequence of opening turns, from the empty one on.

    ``turns`` has conv_id (integer), turn, role and text; other columns are ignored. Turns go by turn
    (null first), then role and text, so repeated rows are turns of their own; a null role or text is
    empty. Rows without a conv_id are in no conversation and are left out. ``without_turns`` lists the
    conv_ids of conversations that have no turns; they belong to the empty sequence alone. Without any
    conversation the result is empty. ``stretch`` and ``shard_turns`` bound the memory of a task, not the
    result.

    Columns: conv_id (smallest conversation that starts so), depth (turns), parent_conv_id (of the
    sequence without its last turn), n_convs, n_children, n_leaves (longest sequences below, itself
    included), saved_tokens (characters of last turns that need not be stored again, for the whole
    subtree) and ends_sha256 (digest of the comma-joined ids of conversations that end here).
    """
    coded = written(_coded_turns(turns, without_turns, stretch).withColumn("stretch", F.expr(f"depth div {stretch}")), "turns")
    shards = coded.count() // shard_turns + 1
    shard = F.expr(f"pmod(xxhash64(conv_id, stretch), {shards})")
    totals = [F.bit_xor("code_a").alias("a"), F.bit_xor("code_b").alias("b")]

    # Digests before each later stretch; only conversations with a turn at that depth have any.
    long = coded.join(coded.where(f"depth = {stretch}").select("conv_id"), "conv_id", "left_semi")
    earlier = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    later = written(long.groupBy("conv_id", "stretch").agg(*totals).select(
        "conv_id", "stretch", F.bit_xor("a").over(earlier).alias("before_a"), F.bit_xor("b").over(earlier).alias("before_b"))
        .where("stretch > 0"), "stretches")
    local = written(coded.join(later, ["conv_id", "stretch"], "left").fillna(0, ["before_a", "before_b"]).withColumn("shard", shard)
                    .groupBy("shard").applyInArrow(_enumerate, _NODES), "shard_nodes")

    ends = written(coded.groupBy("conv_id").agg(*totals), "ends")
    runs = (ends.repartitionByRange("a", "b", "conv_id").sortWithinPartitions("a", "b", "conv_id")
            .mapInArrow(_id_runs, "a long, b long, conv_id long, n long, ids string"))
    endings = (runs.repartition("a", "b").sortWithinPartitions("a", "b", "conv_id")
               .mapInArrow(_hash_runs, "a long, b long, n_ends long, ends_sha256 string"))
    merged = (local.where("here > 0").groupBy("a", "b").agg(F.min("least").alias("conv_id"), F.sum("here").alias("n_convs"), F.max("depth").alias("depth"))
              .join(endings, ["a", "b"], "left"))
    merged = written(merged.withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))), "nodes")

    known = local.join(merged.select("a", "b", "conv_id", "n_convs", "n_ends"), ["a", "b"]).withColumns({
        "leaf": F.when(F.col("n_ends") == F.col("n_convs"), 1).otherwise(0).cast("long"),
        "saved": (F.col("n_convs") - 1) * F.col("length")})
    # What the later stretches of a conversation own goes to the last node before each of them.
    following = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(0, Window.unboundedFollowing)
    owned = (known.where("least = conv_id").groupBy("conv_id", F.expr(f"depth div {stretch}").alias("stretch"))
             .agg(F.sum("leaf").alias("leaf"), F.sum("saved").alias("saved")))
    more = (later.join(owned, ["conv_id", "stretch"], "left").fillna(0, ["leaf", "saved"])
            .select("conv_id", (F.col("stretch") - 1).alias("stretch"), F.col("before_a").alias("a"), F.col("before_b").alias("b"),
                    F.sum("leaf").over(following).alias("more_leaves"), F.sum("saved").over(following).alias("more_saved"))
            .groupBy(shard.alias("shard"), "a", "b").agg(F.sum("more_leaves").alias("more_leaves"), F.sum("more_saved").alias("more_saved")))
    sums = (known.join(more, ["shard", "a", "b"], "left").fillna(0, ["more_leaves", "more_saved"])
            .groupBy("shard").applyInArrow(_accumulate(stretch), _SUMS).groupBy("a", "b")
            .agg(F.max("parent_conv_id").alias("parent_conv_id"), *(F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens"))))
    return merged.join(sums, ["a", "b"]).select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
