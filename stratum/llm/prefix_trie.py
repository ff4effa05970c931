"""The trie of all conversation openings: which turns conversations share from their start on.

Every opening of a conversation gets a digest. A count-min sketch of all digests tells most
openings that no other conversation has: if one of an opening's counters is one, it is the
only one. All that follows such an opening is a chain of nodes that belong to one
conversation, so its rows are finished where they are. Only openings that may be shared are
shuffled, grouped exactly, and given the sums over their subtrees.

The smallest conversation of a node is also the smallest of one of its children, so a node is
named by that conversation and its depth.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratum.llm.batches import with_columns

#: Counters in each row of the sketch: four for every opening, up to this many bits to send out.
MOST_COUNTERS = 1 << 28
#: Nodes with more than this part of all openings are looked up by broadcast; there are fewer than its inverse.
HOT_PART = 1e-5
#: Conversation numbers written as one piece of text.
PIECE_IDS = 50_000


def prefix_trie(
    turns: DataFrame,
    all_ids: DataFrame | None = None,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    most_counters: int = MOST_COUNTERS,
    hot_part: float = HOT_PART,
) -> DataFrame:
    """One row per node: ``conv_id``, ``depth``, ``parent_conv_id`` and what the subtree holds.

    ``conv_id`` is the smallest conversation that starts with the node's turns. ``n_convs``
    counts these conversations, ``n_children`` and ``n_leaves`` the nodes right below and the
    childless ones of the subtree. ``saved_tokens`` adds up, over the subtree, the characters of
    each node's last text for every conversation but the first. ``ends_sha256`` is the SHA-256
    of the numbers of the conversations that end at the node, in order, separated by commas.

    Turns are ordered by ``turn_col`` (NULL first), then role and text; NULL roles and texts
    count as empty, repeated rows as turns of their own. Rows without a whole-number
    conversation are left out. Conversations of ``all_ids`` without turns belong to the root.
    No conversations give no nodes. The turns of one conversation are put in order by one task,
    which spills to disk.
    """
    own = Window.partitionBy("conv")
    rows = turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("conv"), F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    rows = rows.withColumn("depth", F.row_number().over(own.orderBy("turn", "role", "text")).cast("long"))
    in_order = own.orderBy("depth")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    # The place is part of each hash, so the turns' order counts although their hashes are combined by XOR.
    digest = lambda seed: F.bit_xor(F.xxhash64(F.lit(seed), "depth", "role", "text")).over(so_far)
    openings = rows.select("conv", "depth", digest(1).alias("k1"), digest(2).alias("k2"), F.length("text").cast("long").alias("chars"))
    above = lambda key: F.coalesce(F.lag(key).over(in_order), F.lit(0))
    openings = openings.select("*", above("k1").alias("p1"), above("k2").alias("p2"), F.lead("depth").over(in_order).isNull().alias("last")).checkpoint()

    screened = _screen(openings, most_counters)
    tails = screened.where("tail")
    root = openings.where("depth = 1").select("conv", F.lit(False).alias("last"))
    if all_ids is not None:
        ids = all_ids.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("conv")).distinct()
        root = root.unionByName(ids.join(root, "conv", "left_anti").withColumn("last", F.lit(True)))
    zero = F.lit(0).cast("long")
    root = root.select("conv", zero.alias("depth"), zero.alias("k1"), zero.alias("k2"), zero.alias("chars"), F.lit(None).cast("long").alias("p1"), F.lit(None).cast("long").alias("p2"), "last")
    shared = screened.where("not tail").select(*root.columns).unionByName(root)

    # Exact groups of the openings that may be shared.
    groups = shared.groupBy("k1", "k2", "depth").agg(
        F.count("*").alias("n_convs"), F.min("conv").alias("conv_id"), F.first("chars").alias("chars"), F.first("p1").alias("p1"), F.first("p2").alias("p2")
    )
    first_tails = tails.where("first")
    children = groups.select("p1", "p2").unionByName(first_tails.select("p1", "p2")).groupBy("p1", "p2").agg(F.count("*").alias("n_children"))
    groups = groups.join(children.select(F.col("p1").alias("k1"), F.col("p2").alias("k2"), "n_children"), ["k1", "k2"], "left")
    groups = groups.withColumn("n_children", F.coalesce("n_children", F.lit(0))).checkpoint()

    # Each node's own part of the sums goes to its smallest conversation, and up along that one's turns.
    parts = groups.select(
        F.col("conv_id").alias("conv"), "depth",
        (F.col("n_children") == 0).cast("long").alias("leaf"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"),
    )
    ends = first_tails.select("conv", (F.col("depth") - 1).alias("depth"), F.lit(1).alias("tail_leaf"))
    upward = Window.partitionBy("conv").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    sums = (
        shared.select("conv", "depth", "k1", "k2").join(parts, ["conv", "depth"], "left").join(ends, ["conv", "depth"], "left")
        .select(
            "k1", "k2",
            F.sum(F.coalesce("leaf", F.lit(0)) + F.coalesce("tail_leaf", F.lit(0))).over(upward).alias("leaf"),
            F.sum(F.coalesce("saved", F.lit(0))).over(upward).alias("saved"),
        )
        .groupBy("k1", "k2").agg(F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    )
    nothing = hashlib.sha256().hexdigest()
    nodes = groups.join(sums, ["k1", "k2"]).join(_end_digests(shared.where("last")), ["k1", "k2"], "left")
    nodes = nodes.withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(nothing)))
    alone = tails.select(
        F.col("conv").alias("conv_id"), "depth", "p1", "p2", "first", F.lit(1).cast("long").alias("n_convs"), (~F.col("last")).cast("long").alias("n_children"),
        F.lit(1).cast("long").alias("n_leaves"), zero.alias("saved_tokens"),
        F.when(F.col("last"), F.sha2(F.col("conv").cast("string"), 256)).otherwise(nothing).alias("ends_sha256"),
    )
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    below = nodes.where("depth > 0").select(*(c for c in alone.columns if c != "first")).unionByName(alone.where("first").drop("first"))
    return (
        _with_parents(below, groups, hot_part).select(*columns)
        .unionByName(nodes.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long")).select(*columns))
        .unionByName(alone.where("not first").withColumn("parent_conv_id", F.col("conv_id")).select(*columns))
    )


def _screen(openings: DataFrame, most_counters: int) -> DataFrame:
    """Add ``tail``, true from the first opening on that no other conversation has, and ``first`` for that one."""
    spark = openings.sparkSession
    counters = min(1 << max(6, (4 * openings.count()).bit_length()), most_counters)
    cell = lambda k: F.struct(F.lit(k).alias("line"), F.col(f"k{k}").bitwiseAND(counters - 1).alias("slot"))
    cells = openings.select(F.explode(F.array(cell(1), cell(2))).alias("cell")).groupBy("cell").agg(F.count("*").alias("n"))
    # Whether a counter is one is all that matters: a bit each, 64 to a number.
    several = (
        cells.where("n > 1").groupBy("cell.line", F.shiftright("cell.slot", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(cell.slot & 63 as int))")).alias("bits")).toArrow()
    )
    words = np.zeros((3, max(counters >> 6, 1)), np.int64)
    words[several["line"].to_numpy(), several["word"].to_numpy()] = several["bits"].to_numpy()
    shared = spark.sparkContext.broadcast(words[1:])
    schema = openings.schema.add("tail", "boolean").add("first", "boolean")
    return openings.sortWithinPartitions("conv", "depth").mapInArrow(lambda batches: _tails(batches, shared.value, counters), schema)


def _tails(batches: Iterator[pa.RecordBatch], words: np.ndarray, counters: int) -> Iterator[pa.RecordBatch]:
    last, in_tail = None, False
    for batch in batches:
        if not batch.num_rows:
            continue
        single = np.zeros(batch.num_rows, bool)
        for line, key in zip(words, ("k1", "k2")):
            slot = batch.column(key).to_numpy() & (counters - 1)
            single |= (line[slot >> 6] >> (slot & 63) & 1) == 0
        conv = batch.column("conv").to_numpy()
        start = np.append(True, conv[1:] != conv[:-1])
        start[0] = conv[0] != last
        # Singles seen since the conversation's start; the first one may lie in an earlier batch.
        seen = np.cumsum(single) + (in_tail and not start[0])
        before = np.maximum.accumulate(np.where(start, seen - single, 0))
        tail = seen > before
        first = tail & (start | ~np.append(in_tail, tail[:-1]))
        last, in_tail = conv[-1], bool(tail[-1])
        yield with_columns(batch, [], tail=pa.array(tail), first=pa.array(first))


def _with_parents(nodes: DataFrame, groups: DataFrame, hot_part: float) -> DataFrame:
    """Add ``parent_conv_id``, the smallest conversation of the node that ``p1`` and ``p2`` name."""
    parents = groups.select(F.col("k1").alias("p1"), F.col("k2").alias("p2"), "n_convs", F.col("conv_id").alias("parent_conv_id"))
    least = hot_part * (groups.agg(F.sum("n_convs")).first()[0] or 0)
    hot, others = (parents.where(x).drop("n_convs") for x in (F.col("n_convs") > least, F.col("n_convs") <= least))
    tried = nodes.join(F.broadcast(hot), ["p1", "p2"], "left")
    rest = tried.where("parent_conv_id is null").drop("parent_conv_id").join(others, ["p1", "p2"])
    return tried.where("parent_conv_id is not null").unionByName(rest)


def _end_digests(ends: DataFrame) -> DataFrame:
    """``ends_sha256`` per node, from rows with ``k1``, ``k2`` and ``conv``.

    The numbers are first written as pieces of text by many tasks; a node's pieces are then
    hashed one after the other, so that a node with very many ends needs little memory.
    """
    ordered = ends.select("k1", "k2", "conv").repartitionByRange("k1", "k2", "conv").sortWithinPartitions("k1", "k2", "conv")
    pieces = ordered.mapInArrow(_number_pieces, "k1 long, k2 long, conv long, text string")
    return pieces.repartition("k1", "k2").sortWithinPartitions("k1", "k2", "conv").mapInArrow(_hashed, "k1 long, k2 long, ends_sha256 string")


def _number_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        k1, k2, conv = (batch.column(c).to_numpy() for c in ("k1", "k2", "conv"))
        new = np.append(True, (k1[1:] != k1[:-1]) | (k2[1:] != k2[:-1])) if len(conv) else np.zeros(0, bool)
        new[::PIECE_IDS] = True
        cuts = [*np.flatnonzero(new).tolist(), len(conv)]
        texts = [",".join(map(str, conv[a:b].tolist())) for a, b in zip(cuts, cuts[1:])]
        yield pa.RecordBatch.from_arrays([*(pa.array(x[cuts[:-1]]) for x in (k1, k2, conv)), pa.array(texts, pa.string())], names=["k1", "k2", "conv", "text"])


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    key, digest = None, None
    names = ["k1", "k2", "ends_sha256"]
    for batch in batches:
        done = []
        for k1, k2, text in zip(*(batch.column(c).to_pylist() for c in ("k1", "k2", "text"))):
            if (k1, k2) == key:
                digest.update(b"," + text.encode())
                continue
            if key:
                done.append((*key, digest.hexdigest()))
            key, digest = (k1, k2), hashlib.sha256(text.encode())
        if done:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*done))), names=names)
    if key:
        yield pa.RecordBatch.from_pydict(dict(zip(names, [[key[0]], [key[1]], [digest.hexdigest()]])))
