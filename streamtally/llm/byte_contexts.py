"""Language-model scores by context-tree weighting over the bytes of whole texts.

A text is modelled as its bytes, A-Z lower-cased, and one end mark. Every byte is coded as
eight binary decisions. For each decision and each number of preceding bytes from none to
depth, a node counts zeros and ones over the whole training corpus; the probability of a
decision mixes the Krichevsky-Trofimov estimates of all depths with the weights that
context-tree weighting gives them. Contexts run across words and lines; before the start of
a text they hold end marks. A context that training never met hands its weight to the
longest one that it did.

The tree is never in one place. An event is a byte with the depth bytes before it; the counts
of all events are spread by the nearest bytes of their contexts, so that each task holds whole
subtrees. Only the nodes above them, with contexts of at most two bytes, meet on the driver.
The probabilities of the most frequent events and words are broadcast, up to a fixed number,
and the texts' other events and words are joined: the numbers change no score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.words import column_bytes, find_words, hash_spans, lower_case, slices
from streamtally.llm.work import stored

DEPTH = 5
_TOP = 2  # contexts up to this many bytes are weighed on the driver
_END = 0xFF  # no UTF-8 text holds this byte
_END_HASH = np.uint64(0x656E64)  # stands for the end mark among the word hashes
_WORD, _EVENT = 0, 1
_PART_EVENTS = 1 << 17


def _mask(n: int) -> np.uint64:
    return np.uint64((1 << 8 * n) - 1)


def byte_events(texts: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Every byte and end mark of the texts with the depth bytes before it, as one integer, and each text's first event."""
    data, offsets = column_bytes(texts)
    size = np.diff(offsets) + depth + 1  # end marks stand before and after each text
    first = np.cumsum(size) - size
    real = np.ones(size.sum(), bool)
    for k in range(depth):
        real[first + k] = False
    inner = real.copy()
    inner[first + size - 1] = False
    stream = np.full(len(real), _END, np.uint8)
    stream[inner] = lower_case(data)
    stream = stream.astype(np.uint64)
    for k in (1, 2, 4):
        stream[k:] |= stream[:-k] << np.uint64(8 * k)
    return stream[real] & _mask(depth + 1), offsets[:-1] + np.arange(len(size))


def _summed(tables: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """Tables of ascending keys and their counts as one."""
    keys, *counts = (np.concatenate(column) for column in zip(*tables))
    order = np.argsort(keys, kind="stable")  # merges the ascending runs
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[first], *(np.add.reduceat(c[order], first) if len(first) else c for c in counts)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    shift = sum(np.log(x + k) for k in range(8))
    x = x + 8
    return (x - 0.5) * np.log(x) - x + 0.9189385332046727 + 1 / (12 * x) - 1 / (360 * x**3) - shift


def _block(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives to so many zeros and ones."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - np.log(np.pi)


def decisions(event: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Nodes of the events' eight decisions each, with counted zeros and ones.

    A node is a context and the bits already known, after a leading one. Returns (nodes, zeros,
    ones, node number of each decision, its bit), the events' first decisions before their second.
    """
    context, byte = event & ~np.uint64(255), event & np.uint64(255)
    node = np.concatenate([context | np.uint64(1 << i) | byte >> np.uint64(8 - i) for i in range(8)])
    bit = np.concatenate([byte >> np.uint64(7 - i) & np.uint64(1) for i in range(8)])
    node, at = np.unique(node, return_inverse=True)
    total, ones = (np.bincount(at, x, minlength=len(node)) for x in (np.tile(n, 8), np.tile(n, 8) * bit))
    return node, total - ones, ones, at, bit


def weigh(node, zeros, ones, below, depth: int, top: int):
    """Weigh nodes of contexts of depth bytes, and all above them down to top bytes.

    below is the log probability of the nodes' children, or None for leaves. Returns the levels,
    shortest contexts first, and the sums (node, zeros, ones, below) for contexts one byte shorter.
    """
    levels = []
    for d in range(depth, top - 1, -1):
        own = _block(zeros, ones)
        if below is None:
            weight, stop = own, np.ones(len(node))
        else:
            weight = np.logaddexp(own, below) - np.log(2)
            stop = np.exp(np.minimum(0, own - np.log(2) - weight))
        up, at = np.unique(node & _mask(d), return_inverse=True)
        levels.append((zeros + ones, ones, stop, at))
        node, (zeros, ones, below) = up, (np.bincount(at, x, minlength=len(up)) for x in (zeros, ones, weight))
    return levels[::-1], (node, zeros, ones, below)


def mix_down(levels, mixed: np.ndarray, left: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Carry the mixed probability of a one, the weight left and the last estimate from shorter to longer contexts."""
    for total, ones, stop, at in levels:
        last = np.where(total > 0, (ones + 0.5) / (total + 1), last[at])
        mixed, left = mixed[at] + left[at] * stop * last, left[at] * (1 - stop)
    return mixed, left, last


def _whole(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """Events, training counts and uses of a whole part; None if it is empty."""
    table = [b for b in batches if b.num_rows]
    if not table:
        return None
    table = pa.Table.from_batches(table)
    return table["key"].to_numpy().view(np.uint64), table["n"].to_numpy(), table["uses"].to_numpy()


def _subtree_sums(depth: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = _whole(batches)
        if part:
            node, zeros, ones, _, _ = decisions(*part[:2])
            _, (node, *sums) = weigh(node, zeros, ones, None, depth, _TOP + 1)
            yield pa.RecordBatch.from_arrays([pa.array(node.view(np.int64)), *map(pa.array, sums)], ["node", "zeros", "ones", "below"])
    return run


def _event_scores(depth: int, top):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = _whole(batches)
        if part:
            event, n, uses = part
            node, zeros, ones, at, bit = decisions(event, n)
            levels, (above, *_) = weigh(node, zeros, ones, None, depth, _TOP + 1)
            known, *state = top.value
            place = np.searchsorted(known, above)
            one = mix_down(levels, *(x[place] for x in state))[0][at]
            score = np.log10(np.where(bit == 1, one, 1 - one)).reshape(8, -1).sum(axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(event.view(np.int64)), pa.array(uses), pa.array(score)], ["event", "uses", "score"])
    return run


def score_events(events: DataFrame, depth: int = DEPTH) -> DataFrame:
    """Log10 probability of every event (key, n in training, uses) under the tree of all training counts; depth is 3 to 7."""
    spark = events.sparkSession
    near = F.shiftright("key", 8).bitwiseAND((1 << 8 * (_TOP + 1)) - 1)
    parts = events.select("key", "n", "uses").repartition(events.count() // _PART_EVENTS + 1, near)
    sums = parts.mapInArrow(_subtree_sums(depth), "node long, zeros double, ones double, below double")
    sums = sums.groupBy("node").agg(*(F.sum(c).alias(c) for c in ("zeros", "ones", "below"))).orderBy("node").toArrow()
    node, *rest = (sums[c].to_numpy() for c in ("node", "zeros", "ones", "below"))
    levels, _ = weigh(node.view(np.uint64), *rest, _TOP, 0)
    top = spark.sparkContext.broadcast((node.view(np.uint64), *mix_down(levels, np.zeros(1), np.ones(1), np.full(1, 0.5))))
    return parts.mapInArrow(_event_scores(depth, top), "event long, uses long, score double")


def _count(depth: int, merge: int = 1 << 19, most: int = 1 << 21):
    """Words and events in the texts of a task with their training counts and uses, summed before they leave it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {_WORD: [], _EVENT: []}  # the merged table first, then those of single slices

        def add(kind: int, keys: np.ndarray, trains: bool) -> None:
            keys, uses = np.unique(keys, return_counts=True)
            held[kind].append((keys, uses * trains, uses))
            if sum(len(t[0]) for t in held[kind][1:]) > merge:
                held[kind] = [_summed(held[kind])]

        def flush(kind: int) -> Iterator[pa.RecordBatch]:
            keys, n, uses = _summed(held[kind])
            held[kind] = []
            for a in range(0, len(keys), 1 << 16):
                part = [pa.array(x[a : a + (1 << 16)]) for x in (keys.view(np.int64), n, uses)]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(part[0]), kind, np.int8)), *part], ["kind", "key", "n", "uses"])

        for batch in slices(batches, "text", 1 << 20):
            asked = batch["held_out"]
            add(_EVENT, byte_events(batch["text"].filter(asked), depth)[0], False)
            texts = batch["text"].filter(pc.invert(asked))
            add(_EVENT, byte_events(texts, depth)[0], True)
            words = find_words(texts, lower=True)
            add(_WORD, np.append(hash_spans(words.data, words.start, words.end), np.full(len(texts), _END_HASH)), True)
            for kind in held:
                if len(held[kind][0][0]) > most:
                    yield from flush(kind)
        for kind in held:
            if held[kind]:
                yield from flush(kind)
    return run


def _score(events, head, depth: int, total: int, distinct: int):
    """Score every text; words and events that are not among the frequent ones are listed for the joins."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (known, counts), (frequent_event, event_score) = head.value, events.value

        def listed(keys: np.ndarray, out: np.ndarray, first: np.ndarray) -> pa.Array:
            before = np.concatenate([[0], np.cumsum(out)])
            return pa.ListArray.from_arrays(pa.array(before[first].astype(np.int32)), pa.array(keys[out].view(np.int64)))

        for batch in slices(batches, "text", 1 << 20):
            event, first = byte_events(batch["text"], depth)
            at = frequent_event.get_indexer(event)
            coded = np.add.reduceat(np.where(at < 0, 0.0, event_score[at]), first)
            first = np.append(first, len(event))
            unknown = listed(event, at < 0, first)
            words = find_words(batch["text"], lower=True)
            every = hash_spans(words.data, words.start, words.end)
            place = known.get_indexer(every)
            seen = place >= 0
            base = np.where(seen, np.log10((counts[place] + 0.1) / (total + 0.1 * (distinct + 1))), 0.0)
            yield pa.RecordBatch.from_arrays([
                batch["row"], batch["doc_id"], batch["held_out"], pa.array(np.diff(words.first) + 1),
                pa.array(np.bincount(words.row, seen, minlength=batch.num_rows).astype(np.int64)),
                pa.array(np.bincount(words.row, base, minlength=batch.num_rows)),
                pa.array(coded), pa.array(np.diff(first)), listed(every, ~seen, words.first), unknown,
            ], ["row", "doc_id", "held_out", "n_tokens", "n_frequent", "base", "score", "n_bytes", "rare", "unknown"])
    return run


def _most_frequent(table: DataFrame, key: str, n: str, value: str, most: int) -> tuple[pd.Index, np.ndarray]:
    """Keys and values of the rows with the highest n, at most so many: all above a power of 2 to a quarter."""
    step = F.floor(4 * F.log2(n))
    kept, least = 0, None
    for r in table.groupBy(step.alias("step")).agg(F.count("*").alias("rows")).orderBy(F.desc("step")).collect():
        kept += r.rows
        if kept > most:
            break
        least = r.step
    top = table.where(step >= least if least is not None else F.lit(False)).select(key, value).toArrow()
    if top.num_rows == 0:  # one key that no text holds keeps lookups valid
        return pd.Index(np.array([_END_HASH])), np.zeros(1)
    return pd.Index(top[key].to_numpy().view(np.uint64)), top[value].to_numpy()


def score_texts(
    docs: DataFrame, held_out: Column, depth: int = DEPTH, frequent_words: int = 1 << 20, frequent_events: int = 1 << 20
) -> DataFrame:
    """Score every row of docs (doc_id, text) with a model of all rows that held_out does not mark.

    Returns doc_id, held_out, n_tokens (words and one end mark), n_known (tokens seen in training),
    train_tokens, base_score (log10 probability under smoothed token frequencies), score (log10
    probability of the text's bytes and end mark under the context tree) and bits_per_byte. Null
    texts are empty: only the end mark is scored. Repeated rows are scored each. Without training
    texts every decision has probability one half. Other columns are not read. frequent_words and
    frequent_events bound what is broadcast, not what is counted or scored.
    """
    docs = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    counts = stored(
        docs.select("text", "held_out").mapInArrow(_count(depth), "kind byte, key long, n long, uses long")
        .groupBy("kind", "key").agg(F.sum("n").alias("n"), F.sum("uses").alias("uses")), "counts")
    words = counts.where(F.col("kind") == _WORD).select(F.col("key").alias("word"), "n")
    total, distinct, end = words.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.coalesce(F.sum(F.when(F.col("word") == int(_END_HASH), F.col("n"))), F.lit(0))).first()
    events = stored(score_events(counts.where(F.col("kind") == _EVENT), depth), "events")

    share = docs.sparkSession.sparkContext.broadcast
    scored = stored(
        docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "held_out", "text").mapInArrow(
            _score(share(_most_frequent(events, "event", "uses", "score", frequent_events)),
                   share(_most_frequent(words, "word", "n", "n", frequent_words)), depth, total, distinct),
            "row long, doc_id long, held_out boolean, n_tokens long, n_frequent long, base double, score double, n_bytes long, rare array<long>,"
            " unknown array<long>"), "scored")
    smooth = total + 0.1 * (distinct + 1)
    rare = (
        scored.select("row", F.explode("rare").alias("word")).join(words, "word", "left")
        .groupBy("row").agg(F.count("n").alias("n_rare"), F.sum(F.log10((F.coalesce("n", F.lit(0)) + 0.1) / smooth)).alias("rare_base"))
    )
    unknown = (
        scored.select("row", F.explode("unknown").alias("event")).join(events.select("event", F.col("score").alias("s")), "event")
        .groupBy("row").agg(F.sum("s").alias("rest"))
    )
    score = F.col("score") + F.coalesce("rest", F.lit(0.0))
    return scored.join(rare, "row", "left").join(unknown, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0)) + int(end > 0)).cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", F.lit(0.0)) + float(np.log10((end + 0.1) / smooth))).alias("base_score"),
        score.alias("score"), (-score * float(np.log2(10)) / F.col("n_bytes")).alias("bits_per_byte"))


def documents_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every document under a model of the nine tenths of them whose id is not held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 10 == 0)
