"""The checkpoint folder comes from the session; stages are materialized as Parquet."""

from __future__ import annotations

from claimsight.session import checkpoint_dir, materialize


def test_checkpoint_dir_and_materialize(spark):
    folder = checkpoint_dir(spark)
    assert folder
    df = spark.range(100).selectExpr("id", "id * 2 AS twice")
    out = materialize(df, "unit")
    assert out.inputFiles() and all(folder.replace("file:", "") in f.replace("file:", "")
                                    for f in out.inputFiles())
    assert sorted(out.collect()) == sorted(df.collect())
    assert "Scan parquet" in out._jdf.queryExecution().executedPlan().toString()
    assert all(f.endswith(".zstd.parquet") for f in out.inputFiles())
