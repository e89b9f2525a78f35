"""Blocks, every-fifth totals, routing, joins and text counts on small hand-built inputs.

Names, ids, products and states below are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from streamtally.operators import blocks, ingest, joins, routing, sales, text


def lines_df(spark, values, order="seq"):
    return spark.createDataFrame(list(enumerate(values)), f"{order} bigint, value string")


def keyed_fixture(spark):
    vals, seq = [], 0
    two = iter(range(100, 109))
    for v in range(1, 25):
        vals.append(f"1,{v}")
        if v % 3 == 0:
            vals.append(f"2,{next(two)}")
    vals += ["x,5", " 1,2", "1,2.0", "1", ""]
    return ingest.keyed_values(lines_df(spark, vals))


def test_block_sums_and_collect(spark):
    rows = keyed_fixture(spark)
    assert sorted((r.key, r.block, r.block_sum) for r in blocks.block_sums(rows).collect()) == [(1, 0, 55), (1, 1, 155)]
    got = sorted((r.block, r.values_text, r.block_sum) for r in blocks.block_collect(rows).collect())
    assert got == [(0, " 1 2 3 4 5 6 7 8 9 10", 55), (1, " 11 12 13 14 15 16 17 18 19 20", 155)]
    reduced = blocks.block_reduce(rows, reducer=lambda acc, x: F.greatest(acc, x)).collect()
    assert sorted((r.block, r.reduced) for r in reduced) == [(0, 10), (1, 20)]


def test_every_fifth_keeps_first_labels_and_accumulates(spark):
    vals = []
    for p in range(1, 13):
        cat, prod = ("C1", "Pen") if p == 1 else ("C9", "Cup")
        vals.append(f"01-06-2018,June,{cat},{prod},{p}")
        if p % 3 == 0:
            vals.append(f"01-07-2018,July,C2,Bat,{p}")
    vals += ["01-06-2018,June,C1,Pen,1.5", "01-06-2018,june,C1,Pen,1", "bad"]
    recs = ingest.profit_records(lines_df(spark, vals))
    got = sorted(tuple(r) for r in sales.every_nth_totals(recs, n_buckets=3).collect())
    assert got == [("June", "C1", "Pen", 15, 5), ("June", "C1", "Pen", 55, 10)]


def test_routing(spark):
    df = lines_df(spark, ["0", "-3", "+5", " 4 ", "1.5", "x", "", "2147483648", "7\r"])
    assert [r.route for r in routing.parity_route(df).orderBy("seq").collect()] == [
        "even", "odd", "odd", "even", "invalid", "invalid", "invalid", "invalid", "odd"]
    assert [r.line for r in routing.parity_route(df).orderBy("seq").collect()][2:4] == ["+5", " 4 "]
    strict = routing.split_select(df).orderBy("seq").collect()
    assert [(r.number, r.label) for r in strict] == [(0, "even"), (-3, "odd"), (5, "odd"), (7, "odd")]


def people_places(spark, trim=True):
    p = lines_df(spark, ["1,John", "2,Albert", "3,Lui", "4,Smith", "5,Robert", " 1 , Ann ", "x,Bad", "1,", "7,Ann,x"], "line_no")
    loc = lines_df(spark, ["1,DC", "2,NY", "4,LA", "6,LU", "7,DL", "8,NH"], "line_no")
    return ingest.people(p, trim), ingest.places(loc, trim)


def test_joins_both_conventions(spark):
    p, loc = people_places(spark)
    inner = sorted(tuple(r) for r in joins.join_people_places(p, loc, "inner").collect())
    assert inner == [(1, "Ann", "DC"), (1, "John", "DC"), (2, "Albert", "NY"), (4, "Smith", "LA"), (7, "Ann", "DL")]
    right = joins.join_people_places(p, loc, "right").collect()
    assert sorted(tuple(r) for r in right if r.id is None) == [(None, None, "LU"), (None, None, "NH")]
    full = joins.join_people_places(p, loc, "full").collect()
    assert len(full) == 5 + 2 + 2
    lp, ll = people_places(spark, trim=False)
    filled = sorted(tuple(r) for r in joins.join_people_places_filled(lp, ll, "full").collect())
    assert (3, "Lui", "NULL") in filled and (6, "NULL", "LU") in filled
    assert all(v is not None for row in filled for v in row)


def test_text_counts(spark):
    df = text.lines(lines_df(spark, ["Nia met Nia", "met Nia", "nia", " Nia", "Nia met Nia\r"], "line_no"))
    kept = text.with_prefix(df, "N")
    assert sorted(tuple(r) for r in text.word_count(kept).collect()) == [("Nia", 4), ("met", 2)]
    assert sorted(tuple(r) for r in text.line_count(kept).collect()) == [("Nia met Nia", 2)]
    folded = dict(text.word_count(df, lower=True).collect())
    assert folded == {"nia": 7, "met": 3}
    log = text.running_count_log(text.word_tokens(kept, ["line_no"]), "word", ["line_no", "pos"], n_buckets=2)
    nia = sorted((r.line_no, r.pos, r.running_n) for r in log.collect() if r.word == "Nia")
    assert [x[2] for x in nia] == [1, 2, 3, 4]


def test_broker_records_are_decoded(spark):
    """Rows shaped like a broker's: binary key and value, nulls, bytes that are no UTF-8."""
    import datetime as dt

    from streamtally.sources.tables import decoded_records

    at = dt.datetime(2026, 3, 2, 1, 2, 3, 456000)
    rows = [(bytearray("clé".encode()), bytearray("a b 🙂".encode()), "t", 3, 2**40, at, 0), (None, None, "t", 0, 0, at, 0),
            (bytearray(b""), bytearray(b"ok \xff"), "t", 0, 1, at, 0)]
    raw = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")
    got = decoded_records(raw)
    assert got.dtypes == [("partition", "int"), ("offset", "bigint"), ("ts", "timestamp"), ("key", "string"), ("value", "string")]
    first, empty, odd = got.collect()
    assert tuple(first) == (3, 2**40, at, "clé", "a b 🙂")
    assert (empty.key, empty.value) == (None, None)
    assert odd.key == "" and odd.value.startswith("ok ")
