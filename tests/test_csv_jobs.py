import pytest


def test_rank_does_not_depend_on_partitioning(spark, odd_dir):
    from wordloom.operators.ordering import range_sorted, with_global_rank
    from wordloom.session import read_table

    rows = read_table(spark, odd_dir, "token_rows").select("file", "row_no")
    a = with_global_rank(range_sorted(rows, ["file", "row_no"], 1, ["file", "row_no"])).select("file", "row_no", "seq")
    b = with_global_rank(range_sorted(rows, ["file", "row_no"], 13, ["file", "row_no"])).select("file", "row_no", "seq")
    assert sorted(a.collect()) == sorted(b.collect())


def test_forward_fill_carries_across_partitions(spark):
    from wordloom.operators.ordering import forward_fill, range_sorted

    # A null run that spans several range partitions, plus leading nulls.
    rows = [(i, ("k%d" % i) if i in (3, 40) else None) for i in range(60)]
    df = spark.createDataFrame(rows, "i long, key string")
    filled = forward_fill(range_sorted(df, ["i"], 7), "key").select("i", "key").collect()
    got = dict((r.i, r.key) for r in filled)
    for i in range(60):
        want = None if i < 3 else ("k3" if i < 40 else "k40")
        assert got[i] == want, (i, got[i])
