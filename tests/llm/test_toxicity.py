import os
import zlib

import numpy as np
import pyarrow as pa

from lakehold.llm import jobs, toxicity

DATA = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_scores_separate_held_out_labels(spark):
    labels = {r["doc_id"]: r["toxic"] for r in spark.read.parquet(f"{DATA}/labels.parquet").collect()}
    rows = jobs.score_document_toxicity(spark, DATA).collect()
    assert len(rows) == jobs.read_documents(spark, DATA).count()
    for row in rows:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
    held = [(row["score"], labels[row["doc_id"]]) for row in rows if row["held_out"] and row["doc_id"] in labels]
    toxic, clean = ([score for score, label in held if label == kind] for kind in (1, 0))
    wins = sum((a > b) + 0.5 * (a == b) for a in toxic for b in clean)
    assert wins / (len(toxic) * len(clean)) > 0.75
    assert sum(score >= 0.3 for score in clean) <= 0.05 * len(clean)


def test_features_of_made_up_texts():
    texts = pa.array([None, "", "you are an 1d10t, idiot!", "THE CALM day at sea", "x" * 200_000])
    found = dict(zip(toxicity.FEATURES, toxicity._features(texts, np.empty(0, np.uint64)).T))
    assert found["words"][:2].tolist() == [0, 0]
    assert found["insults per word"].tolist()[2:] == [2 / 5, 0, 0]
    assert found["entries near a second person"][2] == 2 / 5
    assert found["words in capitals"].tolist()[2:] == [0, 2 / 5, 0]
    assert found["words with signs inside"][2] > 0


def test_without_two_kinds_of_labels_all_texts_score_alike(spark):
    docs = spark.createDataFrame([(1, "a", 0.5), (1, "a", 0.5), (2, None, None), (None, "", 0.1)], "doc_id bigint, text string, score double")
    labels = spark.createDataFrame([(1, 0), (2, None)], "doc_id bigint, toxic int")
    assert [r["score"] for r in toxicity.fit_toxicity(docs, labels).score(docs).collect()] == [0.0] * 4
    assert toxicity.score_corpus(docs.limit(0), labels.limit(0)).count() == 0
