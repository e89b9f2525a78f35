"""Prefix trie of conversations that may begin with another conversation's turns.

The fingerprint of a run of turns is a sum of content hashes times powers of a base by
position. Sums compose: the fingerprint of a base conversation's head followed by a
conversation's own rest comes from two running sums and one shift of powers, so the
rebuilt conversations are never written out. Turns of equal depth and fingerprint form a
node. They refer to stored turns by content digest; if the turns of every node have one
digest each, all their prefixes are equal, turn by turn, and otherwise the fingerprints
are made anew from other powers.

Figures of subtrees need no walk over the trie. A node belongs to its smallest member, so
each conversation owns the end of its own path, from some depth on. What a subtree
holds is then a sum over its members of what each member owns there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.work import stored
from streamtally.operators.ordered import keyed_row_number, keyed_running, order_bounds

_PRIME = (1 << 31) - 1
_LANES = range(3)
_STRETCH = 1024  # a conversation with more turns is numbered and summed in stretches of about so many
_NODE = ["depth", "f", "g"]


def _powers_of(seed: int) -> list[int]:
    """A base for each lane, from which its powers are made."""
    return [int.from_bytes(hashlib.sha256(f"{seed} {i}".encode()).digest()[:8]) % (_PRIME - 2) + 2 for i in _LANES]


def _power(base: int, exponent: Column) -> Column:
    """base to the exponent (below 2**32), modulo the prime, from its hexadecimal digits."""
    out = F.lit(1).cast("long")
    for place in range(8):
        step = F.array(*(F.lit(pow(base, digit << 4 * place, _PRIME)).cast("long") for digit in range(16)))
        out = out * F.element_at(step, F.shiftright(exponent, 4 * place).bitwiseAND(15).cast("int") + 1) % _PRIME
    return out


def number_turns(turns: DataFrame) -> DataFrame:
    """Rows (conv_id, pos, x0, x1, x2, size): the place of every turn, 60-bit parts of its digest, its code points."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.length(role), F.lit(":"), role, text), 256)
    part = lambda i: F.conv(F.substring(digest, 15 * i + 1, 15), 16, 10).cast("long").alias(f"x{i}")
    low, high = order_bounds(turns.select("turn"), "turn")
    rows = turns.where("conv_id is not null").select(
        "conv_id", F.coalesce("turn", F.lit(low or 0)).cast("long").alias("at"), F.col("turn").isNotNull().alias("given"),
        *map(part, _LANES), F.length(text).cast("long").alias("size"))
    stretches = min(1 << 16, ((high or 0) - (low or 0)) // _STRETCH + 1)
    return keyed_row_number(rows, ["conv_id"], ["at", "given", "x0", "x1", "x2"], "pos", stretches, (low or 0, high or 0)).drop("at", "given")


def running_sums(numbered: DataFrame, bases: list[int]) -> DataFrame:
    """Adds w0 to w2, each turn's part of the fingerprint, s0 to s2, their running sums, and chars, that of sizes."""
    rows = numbered.select("*", *((F.col(f"x{i}") % _PRIME * _power(bases[i], F.col("pos")) % _PRIME).alias(f"w{i}") for i in _LANES))
    longest = order_bounds(numbered.select("pos"), "pos")[1] or 1
    sums = {f"s{i}": ("sum", F.col(f"w{i}")) for i in _LANES} | {"chars": ("sum", F.col("size"))}
    out = keyed_running(rows, ["conv_id"], ["pos"], sums, n_buckets=longest // _STRETCH + 1, bounds=(1, longest))
    return out.withColumns({f"s{i}": F.col(f"s{i}") % _PRIME for i in _LANES})


def rebuilt_prefixes(sums: DataFrame, source: Callable[[Column], Column], head: Callable[[Column], Column], longest_head: int, bases: list[int]) -> DataFrame:
    """One row per conversation and depth, from 0: the prefix's fingerprint (f, g) and that of the prefix before it.

    x and y are digest parts of the last turn, size its code points, rest those from there
    to the end, length the number of turns of the whole rebuilt conversation.
    """
    names = ["x0", "x1", "size", "chars", *(f"{k}{i}" for k in "ws" for i in _LANES)]
    at_head = lambda name: F.coalesce(F.max(F.when(F.col("pos") == head(F.col("conv_id")), F.col(name))), F.lit(0)).alias(f"own_{name}")
    whole = sums.groupBy("conv_id").agg(F.max("pos").alias("n"), F.max("chars").alias("all_chars"), *map(at_head, ["chars", "s0", "s1", "s2"])).select(
        "*", source(F.col("conv_id")).alias("source"), head(F.col("conv_id")).alias("head"))
    wanted = whole.where("head > 0").select(F.col("source").alias("conv_id")).distinct()
    heads = sums.where(F.col("pos") <= longest_head).join(wanted, "conv_id", "left_semi").groupBy(F.col("conv_id").alias("source")).agg(
        F.array_sort(F.collect_list(F.struct("pos", *names))).alias("turns"))  # longest_head turns at most
    joined = whole.join(heads, "source", "left").withColumn("taken", F.least("head", F.coalesce(F.size("turns"), F.lit(0))).cast("long"))
    base = lambda name: F.when(F.col("taken") > 0, F.get("turns", F.col("taken").cast("int") - 1)[name]).otherwise(0).alias(f"base_{name}")
    joined = joined.select("*", *map(base, ["chars", "s0", "s1", "s2"])).select(
        "*", (F.col("taken") + F.greatest(F.col("n") - F.col("head"), F.lit(0))).alias("length"),
        (F.col("base_chars") + F.when(F.col("n") > F.col("head"), F.col("all_chars") - F.col("own_chars")).otherwise(0)).alias("total"))

    def prefix(f: list[Column], before: list[Column], depth: Column, x: Column, y: Column, size: Column, chars: Column) -> list[Column]:
        pair = lambda lanes, names: [(F.shiftleft(lanes[0], 31) + lanes[1]).alias(names[0]), lanes[2].alias(names[1])]
        return [F.col("conv_id"), depth.cast("long").alias("depth"), *pair(f, "fg"), *pair(before, ["before_f", "before_g"]),
                x.alias("x"), y.alias("y"), size.alias("size"), (F.col("total") - chars + size).alias("rest"), F.col("length")]

    turn = F.get("turns", F.col("d") - 1)
    of_head = lambda name: F.when(F.col("d") > 0, turn[name]).otherwise(F.lit(0).cast("long"))
    first = joined.withColumn("d", F.explode(F.sequence(F.lit(0), F.col("taken").cast("int")))).select(*prefix(
        [of_head(f"s{i}") for i in _LANES], [(of_head(f"s{i}") - of_head(f"w{i}") + _PRIME) % _PRIME for i in _LANES],
        F.col("d"), *map(of_head, ["x0", "x1", "size", "chars"])))

    missing = (F.col("head") - F.col("taken")).cast("int")
    shift = [F.element_at(F.array(*(F.lit(pow(b, -k, _PRIME)).cast("long") for k in range(longest_head + 1))), missing + 1) for b in bases]
    moved = lambda i, value: (F.col(f"base_s{i}") + (value - F.col(f"own_s{i}") + 2 * _PRIME) % _PRIME * shift[i]) % _PRIME
    own = sums.join(joined.drop("turns", "source", "n", "all_chars"), "conv_id").where("pos > head").select(*prefix(
        [moved(i, F.col(f"s{i}")) for i in _LANES], [moved(i, F.col(f"s{i}") - F.col(f"w{i}")) for i in _LANES],
        F.col("pos") - missing, F.col("x0"), F.col("x1"), F.col("size"), F.col("chars") - F.col("own_chars") + F.col("base_chars")))
    return first.unionAll(own)


def _digest_of_members(ends: DataFrame) -> DataFrame:
    """SHA-256 of the conv_ids at each node, ascending and joined by commas.

    Ids are joined in runs of up to 4,096 first; a task then reads a node's runs in order and holds one at a time.
    """
    runs = ends.groupBy(*_NODE, F.shiftright("conv_id", 12).alias("run")).agg(F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def table(done: list[tuple]) -> pa.RecordBatch:
            *keys, digests = zip(*done)
            return pa.RecordBatch.from_arrays([*(pa.array(k, pa.int64()) for k in keys), pa.array(digests)], [*_NODE, "ends_sha256"])

        node, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for *key, ids in zip(*(batch[name].to_pylist() for name in [*_NODE, "ids"])):
                if key == node:
                    state.update(b",")
                else:
                    if node is not None:
                        done.append((*node, state.hexdigest()))
                    node, state = key, hashlib.sha256()
                state.update(ids.encode())
            if done:
                yield table(done)
        if node is not None:
            yield table([(*node, state.hexdigest())])

    ordered = runs.repartition(*_NODE).sortWithinPartitions(*_NODE, "run").select(*_NODE, "ids")
    return ordered.mapInArrow(digest, "depth long, f long, g long, ends_sha256 string")


def prefix_trie(turns: DataFrame, source: Callable[[Column], Column], head: Callable[[Column], Column], longest_head: int) -> DataFrame:
    """One row per distinct prefix of the rebuilt conversations in turns (conv_id, turn, role, text).

    A conversation's first head(conv_id) turns, at most longest_head, are replaced by as many
    of the conversation source(conv_id), fewer if it has fewer. Both are given as functions
    of a column. Columns: conv_id (the smallest with this prefix), depth, parent_conv_id,
    n_convs, n_children, n_leaves, saved_tokens (code points not stored again in the subtree)
    and ends_sha256 of the conversations that end here.

    Turns are ordered by number, null first; turns with equal numbers by a hash of their
    content. Null roles and texts count as empty, repeated rows as turns of their own, rows
    without conv_id not at all. Other columns are not read. An empty table gives no rows.
    """
    numbered = stored(number_turns(turns), "turns")
    for seed in count():
        bases = _powers_of(seed)
        prefixes = stored(rebuilt_prefixes(stored(running_sums(numbered, bases), "running-sums"), source, head, longest_head, bases), "prefixes")
        nodes = stored(prefixes.groupBy(*_NODE).agg(
            F.min("conv_id").alias("owner"), F.count("*").alias("n_convs"), F.max("length").alias("deepest"), F.min("size").alias("size"),
            F.min("before_f").alias("before_f"), F.min("before_g").alias("before_g"),
            ((F.min("x") != F.max("x")) | (F.min("y") != F.max("y"))).alias("mixed")), "nodes")
        if nodes.where("mixed").isEmpty():
            break

    owned = nodes.groupBy(F.col("owner").alias("conv_id")).agg(
        F.min("depth").alias("since"), F.sum("size").alias("owned"), F.max((F.col("deepest") == F.col("depth")).cast("int")).alias("leaf"))
    since, depth = F.col("since"), F.col("depth")
    figures = prefixes.join(owned, "conv_id", "left").groupBy(*_NODE).agg(
        F.count_if((since <= depth + 1) & (depth < F.col("length"))).alias("n_children"),
        F.sum(F.coalesce("leaf", F.lit(0))).alias("n_leaves"),
        F.sum(F.when(since <= depth, 0).otherwise(F.col("rest") - F.coalesce("owned", F.lit(0)))).alias("saved_tokens"))
    above = nodes.select((depth + 1).alias("depth"), F.col("f").alias("before_f"), F.col("g").alias("before_g"), F.col("owner").alias("parent_conv_id"))
    ends = _digest_of_members(prefixes.where("depth = length").select(*_NODE, "conv_id"))
    return nodes.join(figures, _NODE).join(ends, _NODE, "left").join(above, ["depth", "before_f", "before_g"], "left").select(
        F.col("owner").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"))


def conversations_trie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trie of all conversations; each takes zero to five first turns from the first conversation of its hundred."""
    return prefix_trie(spark.read.parquet(f"{tables_dir}/conversations.parquet"),
                       lambda c: c - c % 100, lambda c: F.crc32(c.cast("string")) % 6, 5)
