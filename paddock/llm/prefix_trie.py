"""How much conversations have in common at their start: the trie of their turns.

A prefix is named by a digest that chains its turns, so no text is moved.  The sorted
conversations are cut into shards.  A shard's distinct prefixes get slots from a minimal
perfect hash and become flat arrays; counts are scattered into them, and sums over
subtrees run through the array of parents from the deepest level up.

A prefix that occurs in several shards is owned by the first one.  Only the owner puts the
prefix's own share into the sums, so the shards' sums for a prefix add up to the sum over
its whole subtree, and no subtree has to lie in one place.
"""

from __future__ import annotations

from collections import defaultdict
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.tables import grouped, keep
from paddock.llm.wordhash import mix

SHARD_TURNS = 1 << 18    # a shard ends with the conversation that passes this
ROOT = bytes(16)
_NODES = ("shard long, slot int, parent int, digest binary, depth int, size long, convs long, "
          "first long, inner boolean, ends string")


class PerfectHash:
    """Numbers distinct 128-bit keys from 0 to n - 1.

    Each level keeps the places that just one of the remaining keys falls on; the
    others go on to the next level.  A key's number is the rank of its place.
    """

    def __init__(self, keys: np.ndarray):
        self.levels, used = [], 0
        while len(keys):
            place = self._places(keys, 2 * len(keys))
            alone = np.bincount(place, minlength=2 * len(keys)) == 1
            self.levels.append((alone, np.cumsum(alone) - 1 + used))
            used += np.count_nonzero(alone)
            keys = keys[~alone[place]]

    def _places(self, keys: np.ndarray, size: int, level: int | None = None) -> np.ndarray:
        odd = np.uint64(2 * (len(self.levels) if level is None else level) + 1)
        return (mix(keys[:, 0] * odd + mix(keys[:, 1] + odd)) % np.uint64(size)).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        slots, left = np.full(len(keys), -1), np.arange(len(keys))
        for level, (alone, rank) in enumerate(self.levels):
            place = self._places(keys[left], len(alone), level)
            slots[left[alone[place]]] = rank[place[alone[place]]]
            left = left[~alone[place]]
        return slots


def _shard_nodes(digests: list[bytes], depths: list[int], sizes: list[int], convs: list[int]) -> pa.RecordBatch:
    """The distinct prefixes of some conversations, from all their prefixes in order."""
    keys = np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2)
    depth, conv = np.array(depths), np.array(convs)
    order = np.lexsort(keys.T)
    new = np.ones(len(keys), bool)
    new[1:] = (keys[order[1:]] != keys[order[:-1]]).any(axis=1)
    slot = PerfectHash(keys[order[new]])(keys)
    nodes = np.count_nonzero(new)
    table = np.zeros((nodes, 2), np.uint64)
    table[slot] = keys
    if (table[slot] != keys).any():
        raise ValueError("two prefixes share a slot")

    def scatter(values) -> np.ndarray:
        """Each node's value at its first occurrence."""
        out = np.zeros(nodes, np.int64)
        out[slot[::-1]] = values[::-1]
        return out

    before = np.where(depth > 0, np.roll(slot, 1), -1)
    last = np.append(depth[1:] == 0, True)
    ends = defaultdict(list)
    for s, c in zip(slot[last].tolist(), conv[last].tolist()):
        ends[s].append(str(c))
    inner = np.zeros(nodes, bool)
    inner[before[depth > 0]] = True
    return pa.record_batch({
        "shard": np.full(nodes, convs[0]), "slot": np.arange(nodes, dtype=np.int32), "parent": scatter(before).astype(np.int32),
        "digest": pa.array([d.tobytes() for d in table], pa.binary()), "depth": scatter(depth).astype(np.int32),
        "size": scatter(np.array(sizes)), "convs": np.bincount(slot, minlength=nodes), "first": scatter(conv), "inner": inner,
        "ends": pa.array([",".join(ends[s]) if s in ends else None for s in range(nodes)], pa.string())})


def _nodes(batches):
    prefixes: tuple[list, ...] = ([], [], [], [])
    current, digest, depth = None, ROOT, 0

    def add(*values):
        for column, value in zip(prefixes, values):
            column.append(value)

    for batch in batches:
        for conv, turn, size in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn_digest", "size"))):
            if conv != current:
                if len(prefixes[0]) >= SHARD_TURNS:
                    yield _shard_nodes(*prefixes)
                    prefixes = ([], [], [], [])
                current, digest, depth = conv, ROOT, 0
                add(digest, depth, 0, conv)
            if turn is not None:
                digest, depth = blake2b(digest + turn, digest_size=16).digest(), depth + 1
                add(digest, depth, size, conv)
    if prefixes[0]:
        yield _shard_nodes(*prefixes)


def _subtree_sums(table: pa.Table) -> pa.RecordBatch:
    slot = table.column("slot").to_numpy()
    at = np.empty(len(slot), np.int64)
    at[slot] = np.arange(len(slot))
    column = lambda name: table.column(name).to_numpy()[at]
    parent, depth, first, own = column("parent"), column("depth"), column("first"), column("own")
    leaves, saved = column("leaf").astype(np.int64), column("saved").copy()
    children = np.bincount(parent[own & (parent >= 0)], minlength=len(slot))
    by_depth = np.argsort(depth, kind="stable")
    levels = np.searchsorted(depth[by_depth], np.arange(1, depth.max() + 2))
    for start, end in zip(levels[-2::-1], levels[:0:-1]):
        level = by_depth[start:end]
        np.add.at(leaves, parent[level], leaves[level])
        np.add.at(saved, parent[level], saved[level])
    return pa.record_batch({
        "digest": table.column("digest").combine_chunks().take(pa.array(at)), "conv_id": first,
        "parent_conv_id": pa.array(first[parent], mask=parent < 0), "depth": depth.astype(np.int64), "n_convs": column("convs"),
        "n_children": children, "n_leaves": leaves, "saved_bytes": saved})


def _end_hashes(batches):
    """One hash per digest over the ids that the shards list, read in order and never held together."""
    current, running = None, None
    for batch in batches:
        digests, hashes = [], []
        for digest, ends in zip(batch.column("digest").to_pylist(), batch.column("ends").to_pylist()):
            if digest == current:
                running.update(b"," + ends.encode())
                continue
            if running:
                digests.append(current)
                hashes.append(running.hexdigest())
            current, running = digest, sha256(ends.encode())
        yield pa.record_batch({"digest": pa.array(digests, pa.binary()), "ends_sha256": pa.array(hashes, pa.string())})
    if running:
        yield pa.record_batch({"digest": pa.array([current], pa.binary()), "ends_sha256": [running.hexdigest()]})


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct start of the conversations, the empty one included.

    ``turns`` needs ``conv_id, turn, role, text``; other columns are ignored.  Turns are
    taken by ``turn``, null first; of turns with an equal number a digest of role and text
    decides.  A null role or text is empty; a null ``conv_id`` is left out.  ``conversations``
    may name more ids, in ``conv_id``, that count even without a turn.  No conversation gives
    no row.  One conversation is handled in one task, at about 100 bytes for each turn.

    Returns ``conv_id`` (the smallest conversation that starts so), ``depth`` (turns),
    ``parent_conv_id`` (``conv_id`` of the start that is one turn shorter), ``n_convs``,
    ``n_children``, ``n_leaves`` (starts below, or this one, that nothing continues),
    ``saved_bytes`` (UTF-8 bytes of text that need not be stored or computed again when all
    conversations share this subtree) and ``ends_sha256`` (of the ids of the conversations
    that end here, rising and comma-joined).
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.sha2(F.concat(F.length(role), F.lit(":"), role, text), 256))
    rows = turns.select("conv_id", "turn", F.substring(digest, 1, 16).alias("turn_digest"), F.octet_length(text).cast("long").alias("size"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    # Stored first, since dealing by range reads its input twice.
    rows = keep(rows.select(F.col("conv_id").cast("long"), "turn", "turn_digest", "size").dropna(subset="conv_id"))
    nodes = keep(rows.repartitionByRange("conv_id").sortWithinPartitions("conv_id", "turn", "turn_digest").mapInArrow(_nodes, _NODES))
    same = Window.partitionBy("digest")
    own = F.col("shard") == F.min("shard").over(same)
    convs = F.sum("convs").over(same)
    whole = nodes.select("shard", "slot", "parent", "digest", "depth", F.min("first").over(same).alias("first"), convs.alias("convs"), own.alias("own"),
                         (own & ~F.max("inner").over(same)).alias("leaf"),
                         F.when(own, (convs - 1) * F.col("size")).otherwise(0).alias("saved"))
    sums = grouped(whole, "shard", _subtree_sums, "digest binary, conv_id long, parent_conv_id long, depth long, n_convs long, "
                   "n_children long, n_leaves long, saved_bytes long")
    equal = ("conv_id", "parent_conv_id", "depth", "n_convs")
    found = sums.groupBy("digest").agg(*[F.max(c).alias(c) for c in equal],
                                       *[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_bytes")])
    ends = (nodes.where("ends is not null").select("digest", "shard", "ends").repartition("digest")
            .sortWithinPartitions("digest", "shard").mapInArrow(_end_hashes, "digest binary, ends_sha256 string"))
    return found.join(ends, "digest", "left").select(
        *equal, "n_children", "n_leaves", "saved_bytes", F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256"))
