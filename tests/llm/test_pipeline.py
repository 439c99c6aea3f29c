"""The whole corpus pipeline on a small odd table."""

import corpus_pipeline
from ruleweave.session import work_path

# Made up for the test: mild insults as toxic texts, a benchmark passage and an invented credential.
TOXIC = "YOU WRETCHED BLIGHTER!!!"
PASSAGE = "seven grey herons counted forty brass buttons while the old clock tower slowly struck noon"
CALM = [f"a quiet note number {i} about gardens and rivers in the {w} season of the year" for i, w in
        enumerate(["dry", "wet", "cold", "warm", "long", "short", "green", "white"])]
SECRET = "password = 'abcdefgh12345678'"
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, secrets string, Hits int, toxicity string, at int, row int"


def run(spark, rows):
    folder = work_path(spark, "pipeline-test")
    table = spark.createDataFrame([(*r, "en", "s", 1, "kept", 5, "mine", 6, 7) for r in rows], COLUMNS)
    table.write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(t == TOXIC)) for i, t in rows if i is not None and t]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("b1", PASSAGE)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    kept = {}
    docs = table
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.dtypes == table.dtypes
        kept[name] = [(r.doc_id, r.text) for r in docs.collect()]
        assert all((r.secrets, r.Hits, r.toxicity, r.at, r.row) == ("kept", 5, "mine", 6, 7) for r in docs.collect())
    return kept, corpus_pipeline.run(spark, folder).collect()


def test_pipeline_on_odd_rows(spark):
    rows = list(enumerate(CALM)) + [(20 + i, TOXIC) for i in range(8)]
    # Repeated ids: one row copies a text, the other holds a text of its own, which must stay.
    rows += [(3, CALM[0]), (None, CALM[1]), (None, "only this row without an id says this"), (4, CALM[4]), (50, None), (51, ""),
             (52, f"{PASSAGE} {' '.join(CALM)}"), (53, f"my {SECRET} is here")]
    kept, found = run(spark, rows)
    assert TOXIC not in {t for _, t in kept["toxicity"]} and len(kept["toxicity"]) == len(rows) - 8
    copies = sorted(kept["near copies"], key=str)
    assert copies == sorted([*enumerate(CALM), (None, rows[-6][1]), (50, None), rows[-2], rows[-1]], key=str)
    texts = {i: t for i, t in kept["secret scan"]}
    assert "herons" not in texts[52] and CALM[7] in texts[52] and texts[53] == "my [secret]' is here" and texts[50] is None
    assert sorted((str(r.doc_id), r.n_tokens > 0) for r in found) == sorted((str(i), bool(t)) for i, t in kept["secret scan"])


def test_pipeline_on_an_empty_table(spark):
    kept, found = run(spark, [])
    assert found == [] and not any(kept.values())
