"""Pages, URL rules, secrets, token ids and fingerprints on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import string

import pytest
from pyspark.sql import functions as F

from streamtally.llm import bpe_words, fingerprints, page_text, secrets_scan, url_rules

DOCS = "doc_id long, text string, kind string"


def length_of_common(a: list[str], b: list[str]) -> int:
    table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
    return table[-1][-1]


def test_common_lines_are_longest():
    rng = random.Random(0)
    for _ in range(500):
        a, b = ([rng.choice("abcd") for _ in range(rng.randrange(9))] for _ in range(2))
        rest = iter(b)
        places = sorted(page_text.common_lines(a, b))
        assert len(places) == length_of_common(a, b) and all(a[i] in rest for i in places)


def test_pages_lose_their_template(spark):
    page = "<html><title>x</title><div>Site name</div><div>{}</div><p>{} &amp; more<br>end</p><div>All rights</div>"
    article = "<body><nav>menu</nav><article><h1>Head</h1><p class='x'>It&#39;s  <b>bo</b>ld<script>no</script></p></article><div class=comments>hi"
    rows = [(1, "http://a.b/x/1", page.format("one", "first")), (2, "http://a.b/x/2", page.format("two", "second")),
            (3, "http://c.d/", article), (4, None, None), (5, "http://a.b/y", ""), (3, "http://c.d/", article), (6, "nothing", "plain < text")]
    got = sorted((r.page_id, r.text) for r in page_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), 2).collect())
    assert got == [(1, "one first & more end"), (2, "two second & more end"), (3, "Head It's bold"), (3, "Head It's bold"), (4, ""), (5, ""), (6, "plain < text")]
    assert page_text.extract_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_shared_lines_go_inside_articles_and_own_lines_outside_stay():
    page = "<div>Site name</div><article><h1>{0} head</h1><p>{0} is a story of its own.</p><p>Get our letter</p></article>"
    teaser = "<div>Site name</div><article>See also {0}</article><div>{0} is the main text, outside the article.</div>"
    one, two, revised, tease, other = map(page_text.page_lines, (
        page.format("One"), page.format("Two"), page.format("One").replace("head", "title"), teaser.format("A"), teaser.format("B")))
    assert page_text.main_text(one, two) == "One head One is a story of its own."
    assert page_text.main_text(one, revised, two) == "One head One is a story of its own."
    assert page_text.main_text(one, revised) == "Site name One head One is a story of its own. Get our letter"
    assert page_text.main_text(tease, other) == "See also A A is the main text, outside the article."


@pytest.mark.parametrize("wrapper", ["form", "div class=has-sidebar", "div class='page with-nav'"])
def test_articles_within_wrappers_are_text(wrapper):
    page = (f"<body><{wrapper}><nav><article>Menu</article></nav><div>Log in</div><article class=post><h1>Head</h1><p>Story</p><div class=share>Share</div></article>"
            f"<div class=comments-area><article class=comment-body>First!</article></div></{wrapper.split()[0]}><p>After")
    assert page_text.main_text(page_text.page_lines(page)) == "Head Story After"


def test_longest_rule_decides(spark):
    rng = random.Random(1)
    rules = {"com/": "allow", "b.com/en/": "block", "a.b.com/en/": "allow", "net/x": "block"}
    urls = [f"http://{rng.choice(['', 'a.', 'c.a.', 'xa.'])}{rng.choice(['b.COM', 'com', 'net', 'b.net', 'org'])}{rng.choice(['', '/', '/en/', '/en', '/xy?/en/'])}" for _ in range(200)]
    urls += [None, "", "no address", "x://", "http://http://b.com/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("rule", F.lit("clash"))
    got = {r.page_id: r for r in url_rules.judge_urls(pages, spark.createDataFrame(list(rules.items()), "rule string, verdict string")).collect()}
    for i, url in enumerate(urls):
        _, found, rest = (url or "").partition("://")
        rest = rest.split("?")[0].split("#")[0] if found else ""
        host, slash, path = rest.partition("/")
        host, path = host.lower(), slash + path
        fit = [r for r in rules if ("." + host).endswith("." + r.split("/")[0]) and path.startswith("/" + r.split("/", 1)[1])]
        rule = max(fit, key=len, default=None)
        assert (got[i].host, got[i].path, got[i]["rule"], got[i].verdict) == (host, path, rule, rules.get(rule, "allow"))


def test_cascade_is_exact_over_its_universe(spark):
    keys = spark.range(5000).select(F.col("id").cast("string").alias("key"), (F.col("id") % 50 == 0).alias("listed"))
    cascade = url_rules.build_cascade(keys)
    assert len(cascade.filters) > 1
    assert [i for i in range(5000) if str(i) in cascade] == list(range(0, 5000, 50))


def test_secrets_are_found_and_redacted(spark):
    rng = random.Random(3)
    coded = ["".join(rng.choice(string.ascii_letters + string.digits) for _ in range(40)) for _ in range(20)]  # made-up keys
    rows = [(1, "é PassWord = 'hunter22' and token: short"), (2, "AKIA" + "Z9" * 10 + " x " + "0a" * 12), (3, None), (4, ""), (5, "secret:token=abcdefgh")]
    rows += [(10 + i, f"see {c} here") for i, c in enumerate(coded)] + [(90, "q1" * 30)]
    got = {r.doc_id: r for r in secrets_scan.find_secrets(spark.createDataFrame([(*r, "x") for r in rows], DOCS)).withColumn(
        "clean", secrets_scan.redact(F.col("text"), F.col("secret_spans"))).collect()}
    assert got[1].clean == "é [secret]' and token: short" and got[5].clean == "[secret]"
    assert got[2].clean == "[secret] x [secret]" and got[3].clean is None and got[4].clean == ""
    assert sum(got[10 + i].clean == "see [secret] here" for i in range(20)) >= 19
    assert got[90].secret_spans == []  # an alternation is no random string


def test_secrets_without_digits_are_found(spark):
    rng = random.Random(8)
    draw = lambda symbols: "".join(rng.choice(symbols) for _ in range(24))
    keys = [draw(string.ascii_letters) for _ in range(40)] + [draw(string.ascii_letters + "+/") for _ in range(40)]  # made-up keys
    plain = ["/usr/share/common-licenses/readme", "internationalization-settings", "Donaudampfschifffahrtsgesellschaft", "state-of-the-art-text-processing",
             "getElementsByTagNameAndClassName", "electroencephalographically", "src/main/resources/templates/messages", "----------------------------"]
    rows = [(i, f"see {t} here", "x") for i, t in enumerate(keys + plain)]
    got = {r.doc_id: len(r.secret_spans) for r in secrets_scan.find_secrets(spark.createDataFrame(rows, DOCS)).collect()}
    assert sum(got[i] for i in range(80)) >= 78
    assert [t for i, t in enumerate(plain, 80) if got[i]] == []


def test_ids_equal_the_tokenizer_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe_words.VOCABULARY)
    library = tokenizers.Tokenizer.from_file(path)
    rng = random.Random(1)
    parts = ["a", "aa", "Th", "'s", "re", "1", "é", "é", " ", "\n", "\x1c", "😀", "ΑΣ", "İ", "<|endoftext|>", "<|", "!!", "ing", "tion", "中文", "\x00"]
    rows = [(i, "".join(rng.choice(parts) for _ in range(rng.randrange(12))), "x") for i in range(2000)] + [(None, None, None), (1, "x" * 50_000, None)]
    for r in bpe_words.encode_texts(spark.createDataFrame(rows, DOCS), path).join(spark.createDataFrame(rows, DOCS).where("doc_id <> 1"), "doc_id").collect():
        ids = library.encode(r.text, add_special_tokens=False).ids
        assert r.ids == ids and r.decoded == library.decode(ids, skip_special_tokens=False)
    assert bpe_words.digest_texts(spark.createDataFrame(rows, DOCS), path).count() == len(rows)


def test_forgotten_words_are_encoded_alike():
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe_words.VOCABULARY)
    small, large = bpe_words.WordEncoder(path, cached=3), bpe_words.WordEncoder(path)
    for text in ["one two, three four", "Two <|endoftext|>three", "", " \n", "five one's six seven", "one two, three four"]:
        ids, decoded = small.encode_and_decode(text)
        assert (ids, decoded) == large.encode_and_decode(text) and len(small.chunks) < 3 + len(text.split())
        assert small.encode(text) == [int(i) for i in ids.split()] and decoded == small.decode(small.encode(text))


def test_fingerprints_estimate_likeness(spark):
    rng = random.Random(6)
    texts = [" ".join(str(rng.randrange(10**6)) for _ in range(rng.randrange(400, 900))) for _ in range(30)] + [None, "", "é b", "é b"]
    rows = [(3 * i, t, "x") for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in fingerprints.compare_with_edits(spark.createDataFrame(rows, DOCS).orderBy("text"), rows_per_range=5).collect()}
    runs = lambda t: {tuple(t.split()[i : i + 5]) for i in range(max(1, len(t.split()) - 4))} if t.split() else set()
    for (i, text, _), (_, after, _) in zip(rows, rows[1:] + rows[:1]):
        text, after = text or "", after or ""
        edited = text[: len(text) - len(text) // 2] + after[: len(text) // 2]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and got[i].n_chars == len(text)
        a, b = runs(text), runs(edited)
        assert got[i].near_edited == pytest.approx(len(a & b) / len(a | b) if a | b else 1, abs=0.2)
    assert got[96].near_next == 1 and got[96].fingerprint == got[99].fingerprint
    assert fingerprints.compare_with_edits(spark.createDataFrame([], DOCS)).count() == 0
    one, other = (fingerprints.from_text(got[i].fingerprint) for i in (0, 3))
    both = fingerprints.sketches(fingerprints.pa.array([texts[0] + " . . . . " + texts[1]]))[0]
    assert fingerprints.containment(one, both) > 0.8 and len(set(fingerprints.merge(one, other)) & set(both)) > 110
    assert fingerprints.distinct_runs(one) == pytest.approx(len(runs(texts[0])), rel=0.3)


def test_malformed_tags_leave_later_text():
    # odd markup made up for the test; a page's paragraphs after it must stay
    odd = ["<svg/>", '<svg viewBox="0 0 1 1"/>', '<a href="x"">link</a>', "<b title=it's>x</b>", "<p title=\"open>", "<select>", "<i a=b=c'd>", "<svg>", "< p>", "<p <b>",
           "<title>", "<br/ >", '<img alt=">">', "<a =x>", "</>", "<noscript>", "<p a='\">"]
    for tag in odd:
        page = f"<html><body><article><p>before</p>{tag}<p>first after</p><div>second after</div></article></body></html>"
        texts = [text for role, _, text in page_text.page_lines(page) if role == page_text.ARTICLE]
        assert texts[0].startswith("before") and "second after" in texts[-1], tag
        assert any("first after" in t for t in texts), tag


def test_secrets_are_counted_by_kind(spark, tmp_path):
    access, digest = "AKIA" + "Z9" * 10, "0a" * 12  # made-up credentials
    rows = [(1, f"token = {digest} password: hunter22"), (2, f"{access} {access} {digest}"), (3, f"{digest} " * 3), (4, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: (r.n_assign, r.n_access, r.n_hex) for r in secrets_scan.documents_secrets(spark, str(tmp_path)).collect()}
    assert got == {1: (2, 0, 1), 2: (0, 2, 1), 3: (0, 0, 3), 4: (0, 0, 0)}


def test_many_matches_and_written_words(spark):
    import re
    import time

    hashes = " ".join(f"{i:032x}" for i in range(100_000))
    phrases = ["The-Quick-Brown-Fox-Jumps", "src/main/java/example/KafkaStreaming", "some_long_function_name_2024", "https//example/2024/10/11/a-title-of-words"]
    rows = [(1, hashes), *((10 + i, p) for i, p in enumerate(phrases)), (20, "key Zk8+fP2qX0vT7mLr9sWb4uYc1dNe6hGj"), (21, "x" * 40 + "9" * 300_000)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, _coded string")
    began = time.time()
    found = secrets_scan.find_secrets(docs)
    assert found.columns == ["doc_id", "text", "_coded", "secret_spans"]
    got = {r.doc_id: r.secret_spans for r in found.drop("text").collect()}
    assert time.time() - began < 60
    assert [(s.start, s.end) for s in got[1]] == [m.span() for m in re.finditer("[0-9a-f]{24,}", hashes)]
    assert not any(got[10 + i] for i in range(len(phrases)))
    assert [s.value[:4] for s in got[20]] == ["Zk8+"]


def test_fixed_secret_patterns_equal_plain_ones(spark):
    import random
    import re

    assign = re.compile(r"""(?a:([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Tt][Oo][Kk][Ee][Nn]))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    draw = random.Random(8)
    signs = ["password", "ToKeN", "=", ":", '"', "'", " ", "abc", "AKIA", "Z9Z9Z9Z9", "0a1b2c3d", "é", "🙂", ".", "\n"]  # made-up pieces of credentials
    texts = ["".join(draw.choices(signs, k=draw.randrange(1, 25))) for _ in range(1500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    for row in secrets_scan.find_secrets(docs).collect():
        want = [(0, *m.span()) for m in assign.finditer(row.text) if len(m[2]) >= 6]
        want += [(1, *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", row.text) if len(m[0]) >= 20]
        want += [(2, *m.span()) for m in re.finditer("[0-9a-f]+", row.text) if len(m[0]) >= 24]
        assert sorted((s.kind, s.start, s.end) for s in row.secret_spans if s.kind < 3) == sorted(want), row.text
