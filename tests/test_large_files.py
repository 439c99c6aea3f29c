"""Large files read in splits give the rows that reading them whole gives."""

import json

from table_folders import data_dir

from ruleweave.plans import card_jobs
from ruleweave.sources import files
from ruleweave.sources.dimension import read_csv_dimension, write_csv


def test_splits_keep_the_order_of_records(spark, tmp_path):
    folder = tmp_path / "landing" / "CreditCardTransaction"
    folder.mkdir(parents=True)
    lines = [json.dumps({"User": i, "Note": "é" * (i % 90)}) if i % 7 else "  " for i in range(900)]
    (folder / "large.jsonl").write_text("\n".join(lines) + "\n\n")
    (folder / "small.jsonl").write_text('\n42\n{"a": NaN}')
    (folder / "broken.jsonl").write_text("\n".join([*lines, "{bad"]))
    (folder / "empty.jsonl").write_text("")
    (folder / "array.json").write_text("[1]")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000b")
    try:
        assert spark.read.text(str(folder / "large.jsonl")).rdd.getNumPartitions() > 5
        records, unreadable = files.split_json_lines(spark, str(tmp_path / "landing"))
        found = sorted(map(tuple, records.collect()))
        assert [tuple(r) for r in unreadable.collect()] == [
            ("landing/CreditCardTransaction/broken.jsonl", "CreditCardTransaction", f"record {900 - 129 + 1} is not valid JSON")]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    whole = files.decoded_files(files.read_landed_files(spark, str(tmp_path / "landing")))
    assert found == sorted(map(tuple, files.file_records(whole).where("path like '%.jsonl'").collect()))


def test_large_csv_files_are_read_by_many_tasks(spark, tmp_path):
    rows = spark.createDataFrame([(i, 5000 + i, f'Shop "{i}", é', None if i % 3 else " x ") for i in range(900)],
                                 "row_id int, MCC int, Category string, Description string")
    write_csv(rows, str(tmp_path / "codes"))
    cards = spark.read.parquet(f"{data_dir('sf0.001')}/card_transactions.parquet").coalesce(1)
    card_jobs.write_card_csv(cards, str(tmp_path / "cards"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8000b")
    try:
        for read, folder in ((read_csv_dimension, "codes"), (card_jobs.read_card_csv, "cards")):
            whole, split = read(spark, str(tmp_path / folder)), read(spark, str(tmp_path / folder), line_breaks=False)
            assert whole.rdd.getNumPartitions() == 1 and split.rdd.getNumPartitions() > 3
            assert sorted(map(str, split.collect())) == sorted(map(str, whole.collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
