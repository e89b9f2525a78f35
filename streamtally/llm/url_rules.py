"""URL rules by Bloom filter cascades: exact verdicts without a join.

A rule names a host and the beginning of a path; it fits that host and its subdomains.
Every URL has a few keys that could be rules: the endings of its host, each with the
beginnings of its path. A cascade answers whether a key is listed: its first filter holds
the listed keys, the next one the corpus keys that the first wrongly lets through, the
next the listed keys that the second lets through, and so on until none is left. As it is
built over all keys of the corpus, it is exact for them. About 1.44 log2(N / n) + 4 bits
for each of n listed keys, among N, are sent to the tasks, whatever the corpus holds.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.work import stored

ALLOW, BLOCK = "allow", "block"
#: The shipped list: rules by host and beginning of the path, each with its verdict.
RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass
class BloomFilter:
    seed: int
    hashes: int
    words: np.ndarray

    def places(self, key: str) -> list[int]:
        """The bits of a key."""
        both = xxhash.xxh3_128_intdigest(key, self.seed)
        a, b = both & (1 << 64) - 1, both >> 64 | 1
        return [(a + i * b) % (64 * len(self.words)) for i in range(self.hashes)]

    def __contains__(self, key: str) -> bool:
        return all(int(self.words[p >> 6]) >> (p & 63) & 1 for p in self.places(key))


@dataclass
class Cascade:
    filters: list[BloomFilter] = field(default_factory=list)

    def __contains__(self, key: str) -> bool:
        """Whether the key is listed, for any key of the universe that the cascade was built over."""
        for depth, f in enumerate(self.filters):
            if key not in f:
                return depth % 2 == 1
        return len(self.filters) % 2 == 1


def _filter_of(keys: DataFrame, n: int, miss: float, seed: int) -> BloomFilter:
    """A Bloom filter over the n rows of keys (key) that lets through other keys with probability miss."""
    hashes = max(1, round(-math.log2(miss)))
    empty = BloomFilter(seed, hashes, np.zeros(max(1, math.ceil(n * hashes / math.log(2) / 64)), np.uint64))
    size, shape = len(empty.words), BloomFilter(seed, hashes, np.broadcast_to(np.uint64(0), len(empty.words)))

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = np.array([p for k in batch["key"].to_pylist() for p in shape.places(k)], np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(places >> 6), pa.array((np.uint64(1) << (places & 63).astype(np.uint64)).view(np.int64))], ["word", "bits"])

    found = keys.select("key").mapInArrow(bits, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    words = np.zeros(size, np.uint64)
    words[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return BloomFilter(seed, hashes, words)


def build_cascade(universe: DataFrame) -> Cascade:
    """The cascade over distinct rows (key, listed) that holds the keys with listed true."""
    sides = [universe.where("listed"), universe.where("not listed")]
    counts = [s.count() for s in sides]
    cascade, depth = Cascade(), 0
    while counts[depth % 2]:
        inside, outside = depth % 2, 1 - depth % 2
        miss = min(0.5, counts[inside] / max(1, counts[outside])) if depth == 0 else 0.5
        level = _filter_of(sides[inside], counts[inside], miss, depth)
        cascade.filters.append(level)
        share = universe.sparkSession.sparkContext.broadcast(level)

        @F.pandas_udf("boolean")
        def passes(keys: pd.Series) -> pd.Series:
            return pd.Series([k in share.value for k in keys], dtype=bool)

        sides[outside] = stored(sides[outside].where(passes("key")), "passed")
        counts[outside] = sides[outside].count()
        depth += 1
    return cascade


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ://."""
    url = F.coalesce(url, F.lit(""))
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return F.translate(F.regexp_extract(url, pattern, 1), _UPPER, _LOWER), F.regexp_extract(url, pattern, 2)


def candidate_keys(host: Column, path: Column, path_sizes: list[int]) -> Column:
    """All keys of a URL that could be rules, given the lengths of the rules' paths; the longest come first."""
    labels = F.split(host, r"\.", -1)
    endings = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.filter(F.array(*(F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in path_sizes)), lambda p: p.isNotNull())
    keys = F.flatten(F.transform(endings, lambda h: F.transform(starts, lambda p: F.concat(h, p))))
    ordered = F.transform(F.sort_array(F.transform(keys, lambda k: F.struct(F.length(k).alias("size"), k.alias("key"))), asc=False), lambda s: s.key)
    return F.when(F.length(host) > 0, ordered).otherwise(F.array().cast("array<string>"))


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = ALLOW) -> DataFrame:
    """Rows (page_id, host, path, rule, verdict) for every row of pages (page_id, url).

    rules has rows (rule, verdict), a rule being a host and the beginning of a path that
    starts with /. The longest rule that fits decides. URLs that none fits have a null rule and
    the verdict given by otherwise: no key of theirs is listed. Null URLs and URLs without ://
    have an empty host and path. A rule listed twice blocks if one entry does; null rules are
    passed over. Repeated pages are judged each; other columns are not read.
    """
    spark = pages.sparkSession
    rules = rules.where("rule is not null").groupBy("rule").agg(F.max(F.col("verdict") == BLOCK).alias("blocks"))
    sizes = [r.n for r in rules.select((F.length("rule") - F.instr("rule", "/") + 1).alias("n")).distinct().orderBy("n").collect()]
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    keyed = parts.withColumn("keys", candidate_keys(F.col("host"), F.col("path"), sizes))
    universe = stored(
        keyed.select(F.explode("keys").alias("key")).distinct().join(rules, F.col("key") == F.col("rule"), "left")
        .select("key", F.col("rule").isNotNull().alias("listed"), "blocks"), "keys")
    listed = build_cascade(universe.select("key", "listed"))
    blocked = build_cascade(universe.where("listed").select("key", F.col("blocks").alias("listed")))
    share = spark.sparkContext.broadcast((listed, blocked))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, bad = share.value
        for batch in batches:
            rules = [next((k for k in row if k in known), None) for row in batch["keys"].to_pylist()]
            verdicts = [otherwise if r is None else BLOCK if r in bad else ALLOW for r in rules]
            yield pa.RecordBatch.from_arrays(
                [*batch.select(["page_id", "host", "path"]).columns, pa.array(rules, pa.string()), pa.array(verdicts, pa.string())],
                ["page_id", "host", "path", "rule", "verdict"])

    return keyed.mapInArrow(judge, "page_id long, host string, path string, rule string, verdict string")


def pages_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict of the shipped rules on every page."""
    rules = spark.createDataFrame(list(RULES.items()), "rule string, verdict string")
    return judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"), rules)
