import datetime as dt

from campusflow.operators.sequencing import rank_in_sequence, rank_within_key


def test_rank_within_key_spans_days_ties_and_nulls(spark):
    d = lambda days, h=0: dt.datetime(2024, 1, 1) + dt.timedelta(days=days, hours=h)
    rows = [(1, "a", d(0)), (2, "a", d(3)), (3, "a", d(3)), (4, "a", None), (5, "a", d(40, 5)),
            (6, "b", None), (7, "b", d(1)), (8, "a", d(0))]
    df = spark.createDataFrame(rows, "id bigint, k string, ts timestamp_ntz")

    def brute(desc):
        out = {}
        for k in {"a", "b"}:
            mine = [r for r in rows if r[1] == k]
            dated = sorted((r for r in mine if r[2]), key=lambda r: (r[2], -r[0] if desc else r[0]),
                           reverse=desc)
            if desc:
                dated = sorted((r for r in mine if r[2]), key=lambda r: (-r[2].timestamp(), r[0]))
            undated = sorted((r for r in mine if r[2] is None), key=lambda r: r[0])
            for i, r in enumerate(dated + undated):
                out[r[0]] = (i + 1, len(mine))
        return out

    for desc in (False, True):
        got = {r.id: (r.rank, r.n) for r in
               rank_within_key(df, "k", "ts", "id", descending=desc, total="n").collect()}
        assert got == brute(desc)


def test_rank_in_sequence_skips_nothing(spark):
    df = spark.range(0, 200001, 7).withColumnRenamed("id", "seq")
    got = sorted((r.seq, r.rank) for r in rank_in_sequence(df).collect())
    assert [r for _, r in got] == list(range(1, len(got) + 1))
