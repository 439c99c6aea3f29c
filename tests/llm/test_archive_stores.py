from pyarrow import fs

from ruleweave.llm import warc
from ruleweave.session import work_path


def test_folders_are_named_as_spark_names_them(spark):
    local, path = warc.open_store("file:///data/archives", {})
    assert isinstance(local, fs.LocalFileSystem) and path == "/data/archives"
    assert warc.open_store("dbfs:/data/archives", {})[1] == "/dbfs/data/archives"
    settings = {"region": "eu-west-1", "access_key": "made-up", "secret_key": "made-up"}    # invented for the test
    store, path = warc.open_store("s3a://bucket/data/archives", settings)
    assert store.type_name == "s3" and path == "bucket/data/archives"
    spark.conf.set("spark.hadoop.fs.s3a.endpoint", "http://store.example")
    assert warc.store_settings(spark) == {"endpoint_override": "http://store.example"}
    spark.conf.unset("spark.hadoop.fs.s3a.endpoint")


def test_reading_tasks_follow_the_archive_bytes(spark, monkeypatch):
    monkeypatch.setattr(warc, "TASK_BYTES", 1_000)
    monkeypatch.setattr(warc, "READ_BYTES", 500)
    pages = spark.range(200).selectExpr("id as page_id", "'http://a.example' as url", "sha2(string(id), 512) as html")
    folder = work_path(spark, "archive-test")
    records = warc.read_records(warc.write_archives(pages, folder), folder)
    assert records.rdd.getNumPartitions() > 8 and records.count() == 200
