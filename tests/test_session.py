"""Session helpers: UTC, shared folders below the checkpoint root, written stages."""

from tickflow.session import checkpoint_root, job_folder, materialized, remove_job_folders, use_utc


def test_job_folders_are_new_and_their_paths_do_not_grow(spark):
    root = checkpoint_root(spark)
    names = [job_folder(spark, "x") for _ in range(500)]
    assert len(set(names)) == 500
    assert {len(n) for n in names} == {len(root) + len("/x-") + 12}
    assert checkpoint_root(spark) == root


def test_materialized_reads_back_the_same_rows(spark):
    df = spark.range(100).selectExpr("id", "id * 2 AS twice")
    back = materialized(df, "check")
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
    assert "FileScan parquet" in back._jdf.queryExecution().executedPlan().toString()


def test_job_folders_are_removed_on_request(spark, monkeypatch):
    monkeypatch.setattr("tickflow.session._folders", {})
    back = materialized(spark.range(3), "gone")
    path = back.inputFiles()[0].rsplit("/", 2)[0]
    there = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = there.getFileSystem(spark._jsc.hadoopConfiguration())
    assert fs.exists(there)
    assert remove_job_folders(spark) == 1 and not fs.exists(there)
    assert remove_job_folders(spark) == 0


def test_use_utc(spark):
    use_utc(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
