"""Session helpers: the shared work folder and path handling."""

from fleetstats.session import is_missing_path, local_path, new_work_dir, work_root


def test_local_path():
    assert local_path("file:/tmp/a/b") == "/tmp/a/b"
    assert local_path("file:///tmp/a") == "/tmp/a"
    assert local_path("/tmp/a") == "/tmp/a"
    assert local_path("s3://bucket/a") == "s3://bucket/a"


def test_work_dirs_are_fresh_and_under_checkpoint_dir(spark):
    root = work_root(spark)
    assert root.rstrip("/").endswith(spark.sparkContext.getCheckpointDir().rstrip("/"))
    a, b = new_work_dir(spark, "x"), new_work_dir(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_missing_path_is_told_apart(spark, scratch_dir):
    try:
        spark.read.parquet(f"{scratch_dir}/nothing-here")
    except Exception as exc:
        assert is_missing_path(exc)
    assert not is_missing_path(ValueError("other"))


def test_spark_schemes_for_arrow():
    from fleetstats.session import arrow_uri

    assert arrow_uri("s3a://bucket/a b/c.zip") == "s3://bucket/a b/c.zip"
    for same in ("s3://bucket/x", "hdfs://host/s3a://x", "/local/path", "file:/x"):
        assert arrow_uri(same) == same
