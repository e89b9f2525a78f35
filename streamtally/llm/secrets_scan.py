"""Secrets in texts: fixed patterns, and a battery of randomness tests for other encoded strings.

Everything is built from Spark's own functions. Patterns find assigned passwords and
tokens, access keys and long hexadecimal runs. Other runs of encoded characters are
candidates: their alphabet is inferred, and three tests ask whether their symbols could
be drawn at random (chi-squared uniformity, runs around the middle, serial correlation).
Strings are dismissed as not random by the Benjamini-Hochberg procedure among candidates
of like length, so that short strings, on which the tests say little, don't cost long
ones their power. What is not dismissed is reported, unless it reads as written words,
names or paths: these are no evidence of a secret, whatever the tests say.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.spans import covered, let, matches

KINDS = ("assign", "access", "hex", "random")
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
ENCODED = r"(?<![A-Za-z0-9+/_\x00-])[A-Za-z0-9+/_-]{20,}+(?!\x00)"  # not next to a covered match
#: Of encoded strings, only those of lower-case letters alone are taken for words untested; random ones may lack digits.
CODED = r"[A-Z0-9]|[a-z][+/_-]+[a-z]"
#: Words, names in camel case and short numbers, joined by hyphens, slashes and the like. Of random strings, about one in a thousand looks so.
WRITTEN = (r"^(?:(?:[A-Z]?[a-z]++(?:[A-Z][a-z]{2,}+)*+[0-9]{0,4}+|[A-Z]++[0-9]{0,4}+|[0-9]{1,8}+)(?:[-_/+]++|$)|[-_/+]++)++$")
#: Alphabets by which bytes are written, from the smallest; the first that holds all symbols counts.
ALPHABETS = {
    "^[0-9a-f]+$": "0123456789abcdef",
    "^[0-9A-F]+$": "0123456789ABCDEF",
    "^[A-Z2-7]+$": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "^[A-Za-z0-9]+$": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_",
}
FALSE_DISMISSALS = 0.01  # share of random strings tolerated among the dismissed
_SPANS = "array<struct<kind:int,start:int,end:int,value:string>>"


def _fixed(text: Column) -> tuple[Column, Column]:
    """Spans of the fixed patterns, and the text with these matches covered."""
    patterns = [(ASSIGN, 1, 6, text.contains(":") | text.contains("=")), (ACCESS, 0, 20, text.contains("AKIA")), (HEX, 0, 24, None)]
    spans, rest = [], text
    for kind, (pattern, group, least, needs) in enumerate(patterns):
        spans.append(_spans(F.filter(matches(text, pattern, group, needs=needs), lambda s: F.length(s.value) >= least), kind))
        long_enough = lambda m: F.length(F.regexp_extract(m, pattern, group)) >= least
        rest = let(rest, lambda t: covered(t, pattern, long_enough))
    return F.concat(*spans), rest


def _spans(found: Column, kind: int) -> Column:
    return F.transform(found, lambda s: F.struct(F.lit(kind).alias("kind"), s.start.alias("start"), s.end.alias("end"), s.value.alias("value"))).cast(_SPANS)


def _upper_tail(z: Column) -> Column:
    """Probability that a standard normal value exceeds z >= 0, to about 1e-7 of an absolute error."""
    t = 1 / (1 + 0.3275911 * z / 2**0.5)
    series = t * (0.254829592 + t * (-0.284496736 + t * (1.421413741 + t * (-1.453152027 + t * 1.061405429))))
    return series * F.exp(-z * z / 2) / 2


def randomness(value: Column) -> Column:
    """P-value of the hypothesis that the symbols of a string are drawn at random from its alphabet.

    Three times the smallest of the three tests' p-values, at most 1.
    """
    letters = F.coalesce(*(F.when(value.rlike(p), F.lit(a)) if p else F.lit(a) for p, a in ALPHABETS.items()))
    n = F.length(value).cast("double")
    def tests(alphabet: Column) -> Column:
        k = F.length(alphabet).cast("double")
        signs = lambda text: F.regexp_extract_all(text, F.lit("."), F.lit(0))
        symbols = F.transform(signs(value), lambda c: F.instr(alphabet, c) - (k + 1) / 2)
        repeats = F.aggregate(signs(alphabet), F.lit(0.0), lambda acc, c: acc + F.pow(n - F.length(F.replace(value, c, F.lit(""))), F.lit(2)))
        share = 2 / (9 * (k - 1))
        uneven = (F.cbrt((k * repeats / n - n) / (k - 1)) - (1 - share)) / F.sqrt(share)
        def chain(x: Column) -> Column:
            pairs = F.zip_with(F.slice(x, F.lit(1), F.size(x) - 1), F.slice(x, F.lit(2), F.size(x) - 1),
                               lambda a, b: F.struct((a * b).alias("product"), (F.signum(a) != F.signum(b)).cast("double").alias("turn")))
            turns = F.aggregate(pairs, F.lit(0.0), lambda acc, p: acc + p.turn)
            product = F.aggregate(pairs, F.lit(0.0), lambda acc, p: acc + p.product)
            runs = F.abs(turns - (n - 1) / 2) / F.sqrt((n - 1) / 4)
            serial = F.abs(product) / ((k * k - 1) / 12) / F.sqrt(n - 1)
            return F.least(F.when(uneven > 0, _upper_tail(uneven)).otherwise(0.5), 2 * _upper_tail(runs), 2 * _upper_tail(serial))
        return F.element_at(F.transform(F.array(symbols), chain), 1)
    return F.least(F.lit(1.0), 3 * F.element_at(F.transform(F.array(letters), tests), 1))


def _length_band(value: Column) -> Column:
    return F.least(F.floor(F.log2(F.length(value) / 20.0) * 2), F.lit(12)).cast("int")


def _dismissal_bounds(tested: DataFrame, share: float) -> dict[int, float]:
    """For each length band, the p-value up to which its candidates are dismissed.

    Benjamini-Hochberg on p-values rounded up to a thirty-second of a power of ten, of which there are few.
    """
    step = F.greatest(F.ceil(32 * F.log10(F.greatest("p", F.lit(1e-12)))), F.lit(-384)).cast("int")
    bounds: dict[int, float] = {}
    rows = tested.groupBy("band", step.alias("step")).count().orderBy("band", "step").collect()
    total: dict[int, int] = {}
    for r in rows:
        total[r.band] = total.get(r.band, 0) + r["count"]
    seen: dict[int, int] = {}
    for r in rows:
        seen[r.band] = seen.get(r.band, 0) + r["count"]
        if 10 ** (r.step / 32) <= share * seen[r.band] / total[r.band]:
            bounds[r.band] = 10 ** (r.step / 32)
    return bounds


def find_secrets(docs: DataFrame, share: float = FALSE_DISMISSALS) -> DataFrame:
    """docs (text and any other columns) with a column secret_spans: structs (kind, start, end, value).

    kind is a place in KINDS; spans are ordered by start, then kind, in code points with the
    end exclusive. Null and empty texts have none. Repeated rows are scanned each. An input
    column named secret_spans is replaced.
    """
    fixed, rest = _fixed(F.coalesce("text", F.lit("")))
    coded = lambda s: s.value.rlike(CODED) & s.value.rlike("[A-Za-z]") & ~s.value.rlike(WRITTEN)
    others = _spans(F.filter(let(rest, lambda t: matches(t, ENCODED)), coded), 3)
    tested = F.transform(others, lambda s: F.struct(s.alias("span"), _length_band(s.value).alias("band"), randomness(s.value).alias("p")))
    found = docs.withColumn("secret_spans", F.struct(fixed.alias("fixed"), tested.alias("tested")))
    bounds = _dismissal_bounds(found.select(F.explode("secret_spans.tested").alias("c")).select("c.band", "c.p"), share)

    def stays(c: Column) -> Column:
        limit = F.lit(0.0)
        for band, p in bounds.items():
            limit = F.when(c.band == band, p).otherwise(limit)
        return c.p > limit
    more = F.coalesce(F.transform(F.filter("secret_spans.tested", stays), lambda c: c.span), F.array().cast(_SPANS))
    ordered = F.array_sort(F.transform(F.concat("secret_spans.fixed", more), lambda s: F.struct(s.start.alias("start"), s.kind.alias("kind"), s.end.alias("end"), s.value.alias("value"))))
    return found.withColumn("secret_spans", F.transform(ordered, lambda s: F.struct(s.kind.alias("kind"), s.start.alias("start"), s.end.alias("end"), s.value.alias("value"))))


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with its spans replaced by a mark; spans that overlap are replaced together."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    cut = F.aggregate(
        spans, start,
        lambda acc, s: F.struct(
            F.greatest(acc["at"], s.end).alias("at"),
            F.when(s.start >= acc["at"], F.concat(acc.out, F.substring(text, acc["at"] + 1, s.start - acc["at"]), F.lit(mark))).otherwise(acc.out).alias("out")),
        lambda acc: F.concat(acc.out, F.substring(text, acc["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, cut).otherwise(text)


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s.kind + 1), s.start, s.end)), ",")


def documents_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts of the fixed patterns, a digest of their spans, and all spans."""
    found = find_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")).select("doc_id", "secret_spans")
    count = lambda kind: F.size(F.filter("secret_spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{KINDS[kind]}")
    fixed = F.filter("secret_spans", lambda s: s.kind < 3)
    return found.select("doc_id", *map(count, range(3)), F.sha2(_listed(fixed), 256).alias("base_sha256"), _listed(F.col("secret_spans")).alias("spans"))
