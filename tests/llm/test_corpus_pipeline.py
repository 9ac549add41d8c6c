import os

import corpus_pipeline
from lakehold.llm import jobs

DATA = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_each_stage_keeps_columns_and_takes_out_what_it_finds(spark, scratch):
    docs = jobs.read_documents(spark, DATA)
    columns, left = docs.columns, [docs.count()]
    labels = {r["doc_id"]: r["toxic"] for r in spark.read.parquet(f"{DATA}/labels.parquet").collect()}
    items = [r["text"] for r in spark.read.parquet(f"{DATA}/benchmark.parquet").collect()]
    for name, stage in corpus_pipeline.STAGES:
        before = docs
        stage(spark, docs, DATA).write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        left.append(docs.count())
        if name == "encoding":
            assert docs.columns == ["doc_id", "ids", "decoded"]
            texts = {r["doc_id"]: r["text"] for r in before.collect()}
            assert all(r["decoded"] == (texts[r["doc_id"]] or "") for r in docs.collect())
            continue
        assert docs.columns == columns
        rows = docs.collect()
        if name == "toxicity":
            gone = {r["doc_id"] for r in before.collect()} - {r["doc_id"] for r in rows}
            known = [labels[doc_id] for doc_id in gone if doc_id in labels]
            assert sum(known) > 0.9 * len(known) > 10
        if name == "near duplicates":
            texts = [r["text"] for r in rows if r["text"] and r["text"].split()]
            assert len(texts) == len(set(texts))
        if name == "decontamination":
            assert not any(item in (r["text"] or "") for r in rows for item in items)
        if name == "personal data":
            assert not any("@mail" in (r["text"] or "") for r in rows)
            assert all(r["n_chars"] == len(r["text"]) for r in rows if r["text"] is not None)
    assert left[0] > left[1] > left[2] > left[3] == left[4] == left[5] > left[0] / 3


def test_odd_rows_pass_all_stages(spark, scratch):
    docs = spark.createDataFrame(
        [(1, None, None, None, None), (1, None, None, None, None), (2, "", "en", "a", 0), (None, "a b c", "en", "a", 5), (3, "same text", "en", "a", 9)] * 2,
        "doc_id bigint, text string, lang string, source string, n_chars bigint",
    )
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(3, 1)], "doc_id bigint, toxic int").limit(0).write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(None, None)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = corpus_pipeline.run(spark, scratch).collect()
    assert sorted((r["doc_id"] or 0, r["decoded"]) for r in rows) == [(0, "a b c")] * 2 + [(1, ""), (2, ""), (3, "same text")]
