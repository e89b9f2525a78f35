r"""Personal data in texts: fixed patterns, and further spans by weak supervision.

Everything is built from Spark's own functions. E-mail and network addresses, card and
international phone numbers are found by fixed patterns and always reported. What these
leave uncovered is searched for candidates of less certain form: spelled-out addresses,
national phone, identity and account numbers, and persons. Labelers vote on each
candidate or abstain: its format, its check digits, a gazetteer, the words before it and
other personal data beside it. Expectation-maximisation estimates the labelers'
reliabilities from how often they agree over all texts. Its posterior probabilities, and
the matches of fixed patterns that passed or failed their own checks, then train a naive
Bayes classifier on votes, shapes and neighbouring words, which decides on the candidates.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.spans import COVER, covered, let, matches
from streamtally.llm.work import stored

KINDS = ("email", "ip", "card", "phone", "spelled_email", "national_phone", "identity_number", "account", "person")
N_FIXED = 4
#: Possessive quantifiers and the look-behinds give the same matches as the plain patterns, in one pass over long runs.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_PART = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"

#: Words of the gazetteer: frequent given names, titles, and words that announce or rule out personal data.
GIVEN = """Anna Antonio Carlos Carmen Charles Christine Claude David Elizabeth Emma Francisco Hans Isabel James Jean John Jose
Juan Karl Klaus Laura Linda Lucia Maria Marie Mary Michael Michel Monique Nathalie Patricia Paul Peter Philippe Pierre Robert
Sabine Sarah Sophie Stefan Susan Thomas Ursula William Wolfgang""".split()
TITLES = "Mr Mrs Ms Dr Prof Herr Frau Mme Monsieur Madame Señor Señora Sr Sra Don Doña".split()
ANNOUNCED = """phone tel telephone mobile cell fax call contact mail email ssn passport iban account konto telefon handy anruf kontakt ausweis
téléphone portable appelez compte passeport teléfono móvil llame cuenta pasaporte name nombre nom born geboren né née nacido""".split()
RULED_OUT = "isbn issn doi order invoice item part model version page pages chapter total price article seite artikel preis prix prezzo precio página".split()

_NAME = r"\p{Lu}\p{Ll}+"
_CANDIDATES = "|".join([
    r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++ ?[\[(] ?(?i:at) ?[\])] ?[A-Za-z0-9-]++(?: ?(?:\.|[\[(] ?(?i:dot) ?[\])]) ?[A-Za-z0-9-]++)++",
    r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    r"(?<![0-9A-Za-z-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9A-Za-z-])",
    r"(?<![0-9A-Za-z+.,/-])(?<![0-9] )(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ /-])[0-9](?:[ -]?[0-9]){4,9}(?![ .,/-]?[0-9]|[A-Za-z])",
    rf"(?<!\p{{L}})(?:(?:{'|'.join(TITLES)})\.? {_NAME}|(?:{'|'.join(GIVEN)}) (?:\p{{Lu}}\. )?{_NAME})(?: {_NAME})?",
])
_MAY = r"[0-9]{2}|\p{Ll} ?\p{Lu}|[\[(] ?(?i:at) ?[\])]"
LABELERS = 5
_BUCKETS = 2048  # of the classifier's features, by hash
_NEAR = 40
_FOUND = "array<struct<kind:int,start:int,end:int,known:int,votes:string,features:array<int>>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(value: Column) -> Column:
    """Whether the digits of a text pass the Luhn check; separators don't count."""
    doubled = F.array(*map(F.lit, [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]))
    digits = F.transform(F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), F.lit(0)), lambda d: d.cast("int"))
    return F.aggregate(F.transform(digits, lambda d, i: F.when(i % 2 == 1, F.get(doubled, d)).otherwise(d)), F.lit(0), lambda a, d: a + d) % 10 == 0


def account_check(value: Column) -> Column:
    """Whether an international account number leaves remainder 1 modulo 97."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    turned = F.concat(F.substr(plain, F.lit(5)), F.left(plain, F.lit(4)))
    signs = F.regexp_extract_all(turned, F.lit("[0-9A-Z]"), F.lit(0))
    return F.aggregate(signs, F.lit(0), lambda a, c: F.when(c <= "9", a * 10 + F.ascii(c) - 48).otherwise(a * 100 + F.ascii(c) - 55) % 97) == 1


def _vote(yes: Column, no: Column) -> Column:
    return F.when(yes, "+").when(no, "-").otherwise(".")


def _judged(span: Column, kind: Column, passed: Column, checked: Column, known: Column) -> Column:
    """A span with its votes and the numbers of its features.

    passed says whether it has a proper format, checked whether its check digits hold (null if
    it has none), known whether it is personal data, 1 or 0, null if that is to be found out.
    """
    words = F.lower(F.concat_ws(" ", span.before, span.value))
    one_of = lambda names: words.rlike(r"(?<!\p{L})(?:" + "|".join(names) + r")(?!\p{L})")
    listed = span.value.rlike(r"(?<!\p{L})(?:" + "|".join(GIVEN) + r")(?!\p{L})|(?i:\b(?:com|org|net|edu|gov|de|fr|es|uk|eu)$)")
    votes = F.concat(_vote(passed, ~passed), _vote(checked, ~checked), _vote(listed, F.lit(False)), _vote(one_of(ANNOUNCED), one_of(RULED_OUT)),
                     _vote(F.concat(span.before, span.after).contains(COVER), F.lit(False)))
    last_word = F.regexp_extract(F.lower(span.before), r"(\p{L}+)[^\p{L}]*$", 1)
    shape = F.regexp_replace(F.regexp_replace(F.regexp_replace(span.value, "[0-9]+", "9"), r"\p{L}+", "a"), "(?:9[ -]?)++", "9")
    vote = lambda i: F.substring(votes, i + 1, 1)
    features = [*(F.when(vote(i) != ".", F.concat(F.lit(f"vote {i} "), vote(i))) for i in range(LABELERS)),
                F.concat(F.lit("word "), last_word), F.concat(F.lit("shape "), kind, F.lit(" "), shape)]
    return F.struct(kind.cast("int").alias("kind"), span.start.alias("start"), span.end.alias("end"), known.alias("known"), votes.alias("votes"),
                    F.array_compact(F.array(*((F.crc32(f) % _BUCKETS).cast("int") for f in features))).alias("features"))


def _searched(text: Column) -> Column:
    """All matches of fixed patterns, known by their own checks, and further candidates in what they leave."""
    size = lambda value: F.length(_digits(value))
    fixed = [(EMAIL, text.contains("@"), lambda v: F.lit(True)), (IP, None, lambda v: v.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$")),
             (CARD, None, lambda v: (size(v) <= 19) & luhn(v)), (PHONE, text.contains("+"), lambda v: size(v).between(9, 15))]

    def judged(k: int) -> Column:
        pattern, needs, ok = fixed[k]
        checked = lambda right: right if k == 2 else F.lit(None).cast("boolean")
        return F.transform(matches(text, pattern, around=_NEAR, needs=needs), lambda s: _judged(
            s, F.lit(k), ok(s.value) | F.lit(k == 2), checked(ok(s.value)), ok(s.value).cast("int")))

    rest = text
    for pattern, _, ok in fixed:
        rest = let(rest, lambda t: covered(t, pattern, ok))

    def candidate(s: Column) -> Column:
        value, digits = s.value, size(s.value)
        kind = F.when(value.rlike(r"(?i)[\[(] ?at ?[\])]"), 4).when(~value.rlike("[0-9]"), 8).when(value.rlike("^[A-Z]"), 7).when(value.rlike("^[0-9]{3}-[0-9]{2}-"), 6).otherwise(5)
        proper = (F.when(kind == 5, value.rlike(r"^[(0]") & digits.between(9, 11)).when(kind == 6, ~value.rlike("^(?:000|666|9)|-00-|-0000$"))
                  .when(kind == 7, digits >= 10).otherwise(F.lit(True)))
        return _judged(s, kind, proper, F.when(kind == 7, account_check(value)), F.lit(None).cast("int"))

    more = let(rest, lambda t: F.transform(matches(t, _CANDIDATES, around=_NEAR, needs=t.rlike(_MAY)), candidate))
    return F.concat(*(part.cast(_FOUND) for part in [*map(judged, range(N_FIXED)), more]))


def fit_labelers(seen: dict[tuple[str, int | None], int], steps: int = 200) -> dict[str, float]:
    """Probability that candidates with given votes are personal data, by expectation-maximisation.

    seen counts the candidates for each combination of votes and what is known of them (1, 0
    or None). Only cast votes speak. A labeler starts out as right in two cases of three.
    """
    good = {v: (v.count("+") + 1) / (v.count("+") + v.count("-") + 2) for v, _ in seen}
    for _ in range(steps):
        sides = [[[1.0, 2.0] for _ in range(LABELERS)], [[2.0, 1.0] for _ in range(LABELERS)]]  # per class and labeler: votes for and against
        total = [1.0, 1.0]
        for (votes, known), n in seen.items():
            p = good[votes] if known is None else known
            for side, weight in ((0, (1 - p) * n), (1, p * n)):
                total[side] += weight
                for i, vote in enumerate(votes):
                    if vote != ".":
                        sides[side][i][vote == "-"] += weight
        new = {}
        for votes in good:
            odds = math.log(total[1] / total[0])
            for i, vote in enumerate(votes):
                if vote != ".":
                    yes, no = ((side[i][vote == "-"] / sum(side[i])) for side in (sides[1], sides[0]))
                    odds += math.log(yes / no)
            new[votes] = 1 / (1 + math.exp(-odds))
        moved = max(abs(new[v] - good[v]) for v in good)
        good = new
        if moved < 1e-9:
            break
    return good


def _classifier(found: DataFrame) -> tuple[float, list[float]]:
    """Log odds that a candidate is personal data: of any one, and added by each feature."""
    each = found.select(F.inline("spans"))
    seen = {(r.votes, r.known): r["count"] for r in each.groupBy("votes", "known").count().collect()}  # 3 ** (LABELERS + 1) at most
    if not seen:
        return 0.0, [0.0] * _BUCKETS
    good = dict(sorted(fit_labelers(seen).items()))
    posterior = F.get(F.split(F.lit(",".join(map(str, good.values()))), ",").cast("array<double>"), F.array_position(F.array(*map(F.lit, good)), F.col("votes")).cast("int") - 1)
    weighed = each.withColumn("p", F.coalesce("known", posterior))
    yes, no = (total + 1e-3 for total in weighed.agg(F.sum("p"), F.sum(1 - F.col("p"))).first())
    unseen = 2 / (yes + no)  # added to both classes' shares, so that a rare feature says little
    weights = [0.0] * _BUCKETS
    for r in weighed.select(F.explode("features").alias("f"), "p").groupBy("f").agg(F.sum("p").alias("yes"), F.sum(1 - F.col("p")).alias("no")).collect():
        weights[r.f] = math.log((r.yes / yes + unseen) / (r.no / no + unseen))
    return math.log((yes + 1) / (no + 1)), weights


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, spans) for every row of docs (doc_id, text): an array of structs (kind, start, end).

    kind is a place in KINDS; the first N_FIXED are those of fixed patterns. Spans are ordered
    by kind, then start, in code points with the end exclusive. Null and empty texts have
    none. Repeated rows are searched each; other columns are not read. An empty table gives
    an empty result. Spans of one kind never overlap, those of fixed patterns may overlap
    others of them.
    """
    found = stored(docs.select("doc_id", _searched(F.coalesce("text", F.lit(""))).alias("spans")), "personal-data")
    prior, weights = _classifier(found)
    table = F.split(F.lit(",".join(f"{w:.6f}" for w in weights)), ",").cast("array<double>")
    likely = lambda s: F.aggregate(s.features, F.lit(float(prior)), lambda a, f: a + F.get(table, f)) >= 0
    plain = F.transform(F.filter("spans", lambda s: F.coalesce(s.known == 1, likely(s))), lambda s: F.struct(s.kind.alias("kind"), s.start.alias("start"), s.end.alias("end")))
    return found.select("doc_id", F.array_sort(plain).alias("spans"))


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s.kind), s.start, s.end)), ",")


def documents_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts of the fixed patterns, a digest of their spans, and all spans."""
    found = find_personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    kinds = F.transform("spans", lambda s: s.kind)
    counts = [(F.size("spans") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{KINDS[k]}") for k in range(N_FIXED)]
    fixed = F.filter("spans", lambda s: s.kind < N_FIXED)
    return found.select("doc_id", *counts, F.sha2(_listed(fixed), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
