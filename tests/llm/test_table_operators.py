"""Mixing, sharding, vectors, archives and the pipeline, on rows made up for these tests."""

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from laborstat.llm import embeddings, mixing, sharding, warc
from laborstat.llm.perfect_hash import PerfectHash
from laborstat.llm.running import running_total


def test_mix_reaches_its_targets(spark):
    rnd = random.Random(1)
    rows = [(i, rnd.choice(["a", "b", "b", "b", "c", None]), "w " * rnd.randint(0, 40)) for i in range(400)]
    rows += [(5, "b", None), (6, "b", " \t"), (7, "b", "same row"), (7, "b", "same row")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    size = mixing.word_count("text")
    mixed = mixing.in_training_order(mixing.mix_sources(docs, size, F.xxhash64("doc_id", "text"))).collect()
    assert len(mixed) == len(rows)
    sizes, weights = {}, {"a": 3, "b": 1, "c": 2, None: 3}
    for _, source, text in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    total, full = 1.5 * sum(sizes.values()), set()
    while True:  # fill up by weight, and share out what lies above twice a source's size
        level = (total - sum(2 * sizes[s] for s in full)) / sum(w for s, w in weights.items() if s not in full)
        more = {s for s in sizes if s not in full and level * weights[s] > 2 * sizes[s]}
        if not more:
            break
        full |= more
    for source, n in sizes.items():
        own = [r.mix for r in mixed if r.source == source]
        target = 2 * n if source in full else level * weights[source]
        assert all(abs(m.target - target) < 1e-6 and m.source_size == n for m in own)
        assert abs(sum(m.taken for m in own) - target) <= 1
        assert all(0 <= m.taken <= 2 * m.size for m in own)
    moments = [r.mix.positions[0] for r in mixed if r.mix.positions]
    assert moments == sorted(moments) and 0 <= moments[0] and moments[-1] <= 1
    again = mixing.mixed_documents(docs.repartition(7)).groupBy("doc_id").count().collect()
    once = mixing.mixed_documents(docs).groupBy("doc_id").count().collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, once))
    assert mixing.mixed_documents(docs.limit(0)).count() == 0


def test_a_source_is_read_when_its_schedule_says(spark):
    rows = [(i, s, "w") for i in range(300) for s in ("early", "late")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    curriculum = ((9.0, 1.0), (1.0, 9.0))
    mixed = mixing.mix_sources(docs, mixing.word_count("text"), F.xxhash64("doc_id"), curriculum, volume=1.0)
    first_half = F.avg((F.col("mix.positions")[0] < 0.5).cast("double"))
    shares = {r[0]: r[1] for r in mixed.groupBy("source").agg(first_half).collect()}
    assert abs(shares["early"] - 0.9) < 0.01 and abs(shares["late"] - 0.1) < 0.01


def test_new_shards_only_take_rows(spark):
    tree = sharding.even_tree(16)
    grown = sharding.with_region(tree, "new", {"new": {16: 1.0}})
    keys = spark.range(20000).select("id", sharding.shard_of(F.col("id"), tree).alias("old"), sharding.shard_of(F.col("id"), grown).alias("new"))
    rows = keys.collect()
    assert all(r.new in (r.old, 16) for r in rows)
    counts = np.bincount([r.new for r in rows])
    assert len(counts) == 17 and counts.min() > 900 and counts.max() < 1500
    none = spark.sql("select cast(null as long) k").select(sharding.shard_of(F.col("k"), tree)).first()[0]
    assert 0 <= none < 16


def test_weight_change_moves_keys_of_its_subtree_only(spark):
    tree = {"r": {"a": {0: 1.0, 1: 1.0}, "b": {2: 1.0, 3: 1.0}}}
    lighter = {"r": {"a": {0: 1.0, 1: 1.0}, "b": {2: 1.0, 3: 0.0}}}
    keys = spark.range(5000).select(sharding.shard_of(F.col("id"), tree).alias("old"), sharding.shard_of(F.col("id"), lighter).alias("new"))
    moves = {(r.old, r.new) for r in keys.collect() if r.old != r.new}
    assert moves and all(old in (2, 3) for old, _ in moves)


def test_running_total_numbers_rows_without_gaps(spark):
    rows = spark.range(3000).selectExpr("id % 3 as g", "xxhash64(id % 1000) as h", "id % 7 as v")
    got = running_total(rows, "g", "h", F.col("v"), "before").collect()
    for g in range(3):
        own = sorted((r.before, r.v) for r in got if r.g == g)
        assert sum(v for _, v in own) == max(b + v for b, v in own) and own[0][0] == 0


def test_perfect_hash_is_minimal():
    keys = np.unique(np.random.default_rng(1).integers(-(2**62), 2**62, 20000))
    built = PerfectHash.build(keys)
    assert sorted(built.slots(keys)) == list(range(len(keys)))
    assert len(PerfectHash.build(keys[:0]).slots(keys[:3])) == 3


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 16))
    rows = []
    for i in range(150):
        v = centres[i % 12] * rng.uniform(0.1, 9) + rng.normal(size=16) * 0.13 * (i % 3)
        rows.append((i, [float(x) for x in v.astype(np.float32)], i % 2 if i % 10 else None))
    rows += [(200, rows[1][1], 1), (201, rows[1][1], 1), (1, rows[1][1], 1), (202, None, 1), (203, [0.0] * 16, 1),
             (204, [float("nan")] * 16, 1), (205, [None] * 16, 1), (206, [], 1), (207, [1.0, 2.0], 1)]
    n, ok = len(rows), lambda v: v and None not in v and np.isfinite(v).all() and any(v)
    near = np.zeros((n, n), bool)
    for i, (_, a, x) in enumerate(rows):
        for j, (_, b, y) in enumerate(rows):
            if i != j and x is not None and x == y and ok(a) and ok(b) and len(a) == len(b):
                near[i, j] = np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b) >= 0.98
    root = np.array([r[0] for r in rows])
    for _ in range(n):
        root = np.array([min([root[i], *root[near[i]]]) for i in range(n)])
    want = sorted((rows[i][0], int(near[i].sum()), int(root[i]), bool(rows[i][0] == root[i])) for i in range(n))
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    assert near.sum() > 100
    for block in (2048, 7):
        got = embeddings.near_vectors(vectors, block_rows=block).collect()
        assert sorted(map(tuple, got)) == want
    assert embeddings.near_vectors(vectors.limit(0)).count() == 0


def test_archives_round_trip(spark, tmp_path):
    long = "<p>é</p>\r\n\r\n" * 200
    rows = [(1, "http://a/x?y=é z\n", long), (2, "http://b", long), (9, None, long), (3, "http://c", "short"),
            (4, "http://d", "short"), (5, "http://e", None), (None, "http://f", long), (6, "http://g", long + "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    index = warc.write_archives(pages, str(tmp_path))
    got = {r.page_id: r for r in warc.read_records(index).collect()}
    assert len(got) == len(rows)
    for page_id, _, html in rows:
        raw, r = (html or "").encode(), got[page_id]
        revisit = html == long and page_id != 9
        assert (r.payload_bytes, r.payload_digest) == (len(raw), hashlib.sha1(raw).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 9) if revisit else ("response", None))
    assert warc.read_records(index.where("page_id = 6")).count() == 1
    assert warc.read_records(warc.write_archives(pages.limit(0), str(tmp_path))).count() == 0


def test_archives_are_read_in_as_many_tasks_as_their_bytes_need(spark, tmp_path):
    pages = spark.range(40).selectExpr("id as page_id", "'u' as url", "repeat(uuid(), 40) as html")
    index = warc.write_archives(pages, str(tmp_path))
    total = sum(r["length"] for r in index.collect())
    assert warc.read_records(index, total // 5).rdd.getNumPartitions() == 6
    assert warc.read_records(index, total // 5).count() == 40


def test_byte_ranges_are_joined():
    places = [("a", 0, 10), ("a", 12, 5), ("a", 10**7, 5), ("b", 0, 5)]
    assert [(p, s, e, len(i)) for p, s, e, i in warc.coalesced(iter(places))] == [("a", 0, 17, 2), ("a", 10**7, 10**7 + 5, 1), ("b", 0, 5, 1)]


def test_pipeline_stages_on_a_small_corpus(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    before = docs
    for _, stage in corpus_pipeline.STAGES[:3]:
        after = stage(spark, before, sf0001)
        assert after.columns == docs.columns and 0 < after.count() <= before.count()
        before = after
    result = corpus_pipeline.run(spark, sf0001)
    assert result.columns == ["doc_id", "start", "n_tokens", "ids_crc32"] and result.count() > 0


def test_stages_keep_the_training_order_and_columns_named_like_helpers(spark, tmp_path):
    rows = [(i, f"w{i} " * (5 + i % 7) + "a b c d", "xyz"[i % 3]) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    extra = ["_size", "_range", "_key", "_text", "_id", "mix", "doc", "moment", "text_key", "id"]
    docs = docs.selectExpr("*", *(f"{n} as {name}" for n, name in enumerate(extra)))
    for _, stage in corpus_pipeline.STAGES[1:4:2]:
        docs = stage(spark, docs, "")
        assert docs.columns == ["doc_id", "text", "source", *extra]
        assert docs.select(*extra).distinct().collect() == [tuple(range(len(extra)))]
        docs.write.parquet(f"{tmp_path}/{stage.__name__}")
        docs = spark.read.parquet(f"{tmp_path}/{stage.__name__}")
    moments = {r.doc_id: r.mix.positions for r in mixing.mix_sources(
        spark.read.parquet(f"{tmp_path}/without_near_duplicates").select("doc_id", "text", "source"),
        mixing.word_count("text"), F.xxhash64("doc_id", "text")).collect()}
    places = sorted(corpus_pipeline.STAGES[4][1](spark, docs, "").collect(), key=lambda r: r.start)
    assert len(places) == docs.count() > 300 and [r.doc_id for r in places] != sorted(r.doc_id for r in places)
    seen, read = {}, []
    for r in places:
        read.append(moments[r.doc_id][seen.setdefault(r.doc_id, 0)])
        seen[r.doc_id] += 1
    assert read == sorted(read)
