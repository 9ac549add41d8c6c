import zlib

from lakehold.llm import jobs, sharding


def test_shards_hold_every_row_once_and_grow_by_moves_into_the_new_shard(spark, small_dir):
    docs = jobs.read_documents(spark, small_dir)
    texts = {r["doc_id"]: (r["text"] or "").encode() for r in docs.collect()}
    rows = jobs.shard_documents(spark, small_dir).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    slots = {}
    for row in rows:
        text = texts[row["doc_id"]]
        assert (row["size"], row["text_crc32"]) == (len(text) + 16, zlib.crc32(text))
        assert row["grown_shard"] in (row["shard"], jobs.SHARDS)
        slots.setdefault(row["shard"], []).append(row["slot"])
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    assert set(slots) <= set(range(jobs.SHARDS))
    keys = spark.range(4000)
    now, grown = sharding.shard_of(keys["id"], 10)
    larger, _ = sharding.shard_of(keys["id"], 11)
    moved = keys.select(now.alias("now"), grown.alias("grown"), larger.alias("larger")).collect()
    assert all(r["grown"] == r["larger"] and r["grown"] in (r["now"], 10) for r in moved)
    assert 250 < sum(r["grown"] == 10 for r in moved) < 480


def test_several_buckets_null_repeated_and_clashing(spark, scratch, monkeypatch):
    monkeypatch.setattr(sharding, "BUCKET_BYTES", 200)
    rows = [(i, "t" * (i % 7), i) for i in range(300)] + [(None, None, 0)] * 3 + [(5, "same", 1)] * 4
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, shard int")
    written = sharding.write_shards(docs, scratch + "/a", 3).collect()
    assert sorted(map(str, (tuple(r["document"]) for r in written))) == sorted(map(str, rows))
    by_shard = {s: sorted((r["slot"], r["document"]["doc_id"]) for r in written if r["shard"] == s) for s in range(3)}
    for found in by_shard.values():
        assert [slot for slot, _ in found] == list(range(len(found)))
        order = [doc_id for _, doc_id in found if doc_id is not None]
        assert order != sorted(order)
    again = sharding.write_shards(docs.repartition(5), scratch + "/b", 3).collect()
    assert by_shard == {s: sorted((r["slot"], r["document"]["doc_id"]) for r in again if r["shard"] == s) for s in range(3)}
    assert sharding.write_shards(docs.limit(0), scratch + "/c", 3).count() == 0


def test_slots_are_counted_without_shuffling_the_texts_again(spark, scratch):
    docs = spark.createDataFrame([(i, "t" * i) for i in range(20)], "doc_id bigint, text string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = sharding.write_shards(docs, scratch + "/a", 3)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
