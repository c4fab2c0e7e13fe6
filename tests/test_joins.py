"""Test the bitmap semi-join. All join keys are synthetic."""

from tests.compare import to_multiset
from vitalmatch.operators import joins


def test_bitmap_prefilters_unmatched_rows_before_exact_join(spark, monkeypatch):
    df = spark.range(20_000).selectExpr("nullif(string(id % 10000), '7') AS mrn", "id")
    keys_df = df.filter("id % 50 = 7").select("mrn")
    expected = to_multiset(df.filter("id % 50 = 7"))
    assert to_multiset(joins.bitmap_semi_join(df, keys_df)) == expected
    assert joins.bitmap_semi_join(df, keys_df.limit(0)).isEmpty()

    monkeypatch.setattr(joins, "with_keys", lambda prefiltered_df, _: prefiltered_df)
    assert (
        len(expected)
        <= joins.bitmap_semi_join(df, keys_df).count()
        < 1.1 * len(expected)
    )
