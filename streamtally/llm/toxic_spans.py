"""Toxic spans by a linear-chain conditional random field over the words of a text.

Each word is toxic or not. The field scores words by themselves and their beginnings,
and neighbouring words by whether toxicity continues. It is trained on labelled words:
in documents labelled toxic, the words whose spelling is significantly tied to that
label; all other words are clean. Forward-backward gives each word its marginal
probability. The marginals of a document aggregate to its score, calibrated on the
labelled documents, and words with a marginal of one half or more are reported as spans.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.words import Words, find_words, hash_spans, slices

SLOTS = 1 << 20
PREFIXES = (3, 4, 5, 6, 7, 8)  # bytes
FIT_DOCUMENTS, FIT_CHARS = 6_000, 30_000_000  # bounds of the labelled sample that the field is fitted on
WINDOW = 12
_TAGS = pa.struct({"score": pa.float64(), "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))})


def word_features(words: Words, first: np.ndarray) -> np.ndarray:
    """Slots of the whole word and its beginnings, one row per word; slot 0 where a beginning is the word."""
    start, end = words.start[first], words.end[first]
    order = np.argsort(start)
    out = np.zeros((len(first), len(PREFIXES) + 1), np.int32)
    for k, size in enumerate((1 << 40, *PREFIXES)):
        cut = np.minimum(end, start + size)[order]
        slot = (hash_spans(words.data, start[order], cut) + np.uint64(0 if k == 0 else 1)) % np.uint64(SLOTS - 1) + np.uint64(1)
        out[order, k] = np.where((k == 0) | (cut < end[order]), slot, 0)
    return out


def distinct_words(column: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """Words of the lower-cased texts, the features of distinct ones, and which of them each word is."""
    words = find_words(pc.utf8_lower(column))
    _, first, at = np.unique(hash_spans(words.data, words.start, words.end), return_index=True, return_inverse=True)
    return words, word_features(words, first), at


@dataclass
class Field:
    """Log weights: of slots and bias for toxic over clean words, and of the four steps between neighbours."""

    slots: np.ndarray
    bias: float
    step: np.ndarray
    calibration: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        return self.slots[features].sum(axis=1) + self.bias

    def score(self, marginal: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Probability that a document is toxic, from the marginals of its words."""
        return 1 / (1 + np.exp(-np.clip(document_features(marginal, first) @ self.calibration, -30, 30)))


def document_features(marginal: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One, the largest word's log odds, and the log of the expected number of clearly toxic words."""
    sums = np.concatenate([[0], np.cumsum(np.where(marginal > 0.1, marginal, 0))])
    most = np.zeros(len(first) - 1)
    filled = np.flatnonzero(np.diff(first))
    if len(filled):
        most[filled] = np.maximum.reduceat(marginal, first[:-1][filled])
    most = np.clip(most, 1e-4, 1 - 1e-4)
    return np.column_stack([np.ones(len(most)), np.log(most / (1 - most)), np.log1p(np.maximum(0, sums[first[1:]] - sums[first[:-1]]))])


def chain_odds(emission: np.ndarray, first: np.ndarray, step: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Odds of toxic for each word from the words up to it, and from those after it; all texts advance together."""
    size = np.diff(first)
    order = np.argsort(-size, kind="stable")
    start, size = first[:-1][order], size[order]
    toxic = np.exp(np.clip(emission, -30, 30))
    (cc, ct), (tc, tt) = np.exp(step)
    ahead, after = np.empty(len(emission)), np.empty(len(emission))
    live = np.searchsorted(-size, -np.arange(size[0] if len(size) else 0), "left")  # texts with more than t words
    left, right = np.ones(len(size)), np.ones(len(size))
    for t, n in enumerate(live):
        at = start[:n] + t
        before = left[:n]
        left = toxic[at] if t == 0 else toxic[at] * (before * tt + ct) / (before * tc + cc)
        ahead[at] = left
        at = start[:n] + size[:n] - 1 - t
        after[at] = right[:n]
        seen = right[:n] * toxic[at]
        right = (tt * seen + tc) / (ct * seen + cc)
    return ahead, after


def marginals(emission: np.ndarray, first: np.ndarray, step: np.ndarray) -> np.ndarray:
    """Probability that each word is toxic given its whole text."""
    ahead, after = chain_odds(emission, first, step)
    return ahead * after / (1 + ahead * after)


def label_words(features: np.ndarray, at: np.ndarray, row: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Label the words of toxic documents whose slots are tied to that label beyond chance.

    A slot counts once for each word that it follows, so that copies of a document don't add up.
    """
    seen = np.zeros((2, SLOTS))
    before = np.concatenate([[0], at[:-1]])
    for side in (0, 1):
        pairs = np.unique(before[toxic[row] == side] * len(features) + at[toxic[row] == side])
        for k in range(features.shape[1]):
            slot = np.unique(pairs // len(features) * SLOTS + features[pairs % len(features), k]) % SLOTS
            seen[side] += np.bincount(slot, minlength=SLOTS)
    seen[:, 0] = 0
    clean, bad = seen
    base = np.clip(bad.sum() / max(1, seen.sum()), 1e-3, 0.999)
    share = np.clip(bad / np.maximum(clean + bad, 1), 1e-9, 1 - 1e-9)
    gain = bad * np.log(share / base) + clean * np.log((1 - share) / (1 - base))
    tied = (share >= 0.6) & (gain > np.log((clean + bad > 1).sum() + 1) + 1)
    tied[0] = False
    return tied[features].any(axis=1)[at] & (toxic[row] == 1)


def fit_field(texts: pa.Array, toxic: np.ndarray, epochs: int = 60) -> Field:
    """Train the field on documents with labels 0 or 1, and calibrate document scores."""
    words, features, at = distinct_words(texts)
    row, n = words.row, len(words.start)
    label = label_words(features, at, row, toxic) if n else np.zeros(0, bool)
    rng = np.random.default_rng(7)
    # windows around labelled words, as many around words that share a slot with them, and as many elsewhere
    hot = np.zeros(SLOTS, bool)
    hot[features[at[label]]] = True
    hot[0] = False
    like = np.flatnonzero(hot[features].any(axis=1)[at] & ~label) if n else np.zeros(0, int)
    some = np.flatnonzero(label)
    centre = np.concatenate([rng.permutation(x)[:20_000] for x in (some, like, np.arange(n))]).astype(int)
    begin = np.maximum(words.first[row[centre]], centre - rng.integers(0, WINDOW, len(centre))) if n else centre
    begin = np.minimum(begin, np.maximum(words.first[row[centre]], words.first[row[centre] + 1] - WINDOW)) if n else begin
    begin = np.unique(begin)
    size = np.minimum(WINDOW, words.first[row[begin] + 1] - begin) if n else begin
    first = np.concatenate([[0], np.cumsum(size)]).astype(int)
    token = np.arange(first[-1]) + np.repeat(begin - first[:-1], size)
    x, y = features[at[token]], label[token].astype(float)
    inner = np.ones(len(token), bool)
    inner[first[:-1][size > 0]] = False  # words with a neighbour on the left
    inner = np.flatnonzero(inner)
    weight, bias, step = np.zeros(SLOTS), -3.0, np.zeros((2, 2))
    squares, others = np.full(SLOTS, 1e-6), np.full(5, 1e-6)
    for _ in range(epochs if len(token) else 0):
        emission = weight[x].sum(axis=1) + bias
        ahead, after = chain_odds(emission, first, step)
        p = ahead * after / (1 + ahead * after)
        slope = np.bincount(x.ravel(), np.repeat(y - p, x.shape[1]), minlength=SLOTS) - 0.05 * weight
        slope[0] = 0
        joint = np.zeros((2, 2))  # expected steps: given a word, the one before depends only on what lies left of it
        for b, share in ((0, 1 - p[inner]), (1, p[inner])):
            toxic_before = ahead[inner - 1] * np.exp(step[1, b])
            toxic_before /= toxic_before + np.exp(step[0, b])
            joint[:, b] = (share * (1 - toxic_before)).sum(), (share * toxic_before).sum()
        a, b = y[inner - 1].astype(int), y[inner].astype(int)
        seen = np.bincount(2 * a + b, minlength=4).reshape(2, 2)
        rest = np.append((seen - joint).ravel() - 0.05 * step.ravel(), (y - p).sum())
        squares += slope**2
        others += rest**2
        weight += 0.5 * slope / np.sqrt(squares)
        move = 0.2 * rest / np.sqrt(others)
        step, bias = step + move[:4].reshape(2, 2), bias + move[4]
    field = Field(weight.astype(np.float32), float(bias), step, np.zeros(3))
    doc = document_features(marginals(field.emissions(features)[at], words.first, step), words.first)
    beta = np.array([-2.0, 0.5, 0.0])
    for _ in range(50):  # Newton steps of a logistic regression
        p = 1 / (1 + np.exp(-np.clip(doc @ beta, -30, 30)))
        hess = (doc * (p * (1 - p))[:, None]).T @ doc + np.eye(3)
        beta = beta + np.linalg.solve(hess, doc.T @ (toxic - p) - beta)
    field.calibration = beta
    return field


def _fit_rows(docs: DataFrame, labels: DataFrame, most: int, most_chars: int) -> tuple[pa.Table, float]:
    """Texts and labels of a bounded sample of labelled documents, chosen by a hash of their id.

    Also says how many times as likely a toxic document is to be chosen as a clean one.
    """
    labels = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1e6
    sizes = {r.toxic: r["count"] for r in labels.groupBy("toxic").count().collect()}
    rate = {side: min(1.0, part * most / max(1, sizes.get(side, 0))) for side, part in ((0, 2 / 3), (1, 1 / 3))}
    share = F.when(F.col("toxic") == 1, rate[1]).otherwise(rate[0])
    chosen = F.broadcast(labels.where(place < share))  # about `most` rows
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(chosen, "doc_id")
    chars = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    return texts.where(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1_000_000)) / 1e6 < most_chars / max(1, chars)).select("text", "toxic").toArrow(), rate[1] / rate[0]


def _tagger(field):
    def tag(texts: pa.Array) -> pa.Array:
        model, parts = field.value, []
        for batch in slices([pa.record_batch({"text": texts})], "text"):
            words, features, at = distinct_words(batch["text"])
            p = marginals(model.emissions(features)[at], words.first, model.step)
            flagged = np.flatnonzero(p >= 0.5)
            place = find_words(batch["text"]) if len(flagged) else words  # lower-casing may change lengths
            code_points = np.concatenate([[0], np.cumsum((place.data & 0xC0) != 0x80)])
            zero = code_points[place.offsets[words.row[flagged]]]
            bounds = pa.array(np.searchsorted(flagged, words.first).astype(np.int32))
            spans = pa.StructArray.from_arrays(
                [pa.array(code_points[side[flagged]] - zero) for side in (place.start, place.end)], ["start", "end"])
            parts.append(pa.StructArray.from_arrays(
                [pa.array(model.score(p, words.first)), pa.ListArray.from_arrays(bounds, spans)], ["score", "spans"]))
        return pa.concat_arrays(parts) if parts else pa.array([], _TAGS)
    return F.arrow_udf(tag, "score double, spans array<struct<start:long,end:long>>")


def score_toxicity(docs: DataFrame, labels: DataFrame, fit_documents: int = FIT_DOCUMENTS, fit_chars: int = FIT_CHARS) -> DataFrame:
    """docs (doc_id, text and any others) with a column toxicity (score, spans), learned from labels (doc_id, toxic 0 or 1).

    score is the probability that a document is toxic; spans lists the toxic words as
    start and end in code points. Null and blank texts have no spans and a low score;
    repeated rows are scored each. Labels that are null or lack a document are passed over,
    a document with several labels counts as toxic if one says so. Without labels nothing is
    found. A column named toxicity is replaced. The field is fitted on about fit_documents documents with about fit_chars
    characters, a third of them toxic if there are so many; every document is scored.
    """
    rows, surplus = _fit_rows(docs, labels, fit_documents, fit_chars)
    field = fit_field(rows["text"].cast(pa.large_string()).combine_chunks(), rows["toxic"].to_numpy())
    field.calibration[0] -= np.log(surplus)
    model = docs.sparkSession.sparkContext.broadcast(field)
    return docs.withColumn("toxicity", _tagger(model)(F.coalesce("text", F.lit(""))))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, to measure accuracy: a fifth of them, by checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def documents_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that are not held out."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "labels"))
    scored = score_toxicity(docs.select("doc_id", "text"), labels.where(~held_out(F.col("doc_id")))).select("doc_id", "toxicity")
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity.score").alias("score"),
        (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"), F.col("toxicity.spans").alias("spans"))
