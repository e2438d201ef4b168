import os

import corpus_pipeline


def test_stages_on_the_sample_tables(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    encoded = corpus_pipeline.run(spark, tables).collect()
    assert 0.5 * docs.count() < len(encoded) < docs.count()
    assert all(r.lossless and r.n_tokens == len(r.ids) for r in encoded)


def test_odd_documents(spark, make):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = make([(1, None), (2, ""), (None, "one two"), (4, "Plain words. " * 50), (5, "Plain words. " * 50), (5, "Plain words. " * 50)])
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), tables).count() == 0
        assert stage(spark, docs, tables).count() > 0
    kept = corpus_pipeline.keep_one_of_copies(spark, docs, tables)
    assert kept.columns == docs.columns and sorted((r.doc_id for r in kept.collect()), key=str) == [1, 4, None]


def test_repeated_and_missing_ids(spark, make):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    prose = [f"{' '.join(w + str(k) for k in range(40))} end." for w in ("ash", "birch", "cedar", "elm")]
    docs = make([(1, prose[0]), (1, prose[0]), (2, prose[0]), (None, prose[0]), (2, prose[1]), (None, prose[2]), (None, prose[2]), (None, prose[3])])
    kept = corpus_pipeline.keep_one_of_copies(spark, docs, tables).collect()
    assert sorted(((r.doc_id, r.text) for r in kept), key=str) == sorted([(1, prose[0]), (2, prose[1]), (None, prose[2]), (None, prose[3])], key=str)


def test_rejected_rows_do_not_take_others_of_their_id_along(spark, make, tmp_path):
    item = "the quick brown fox jumps over the lazy dog while seven wizards watch from a hill near the old mill"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = make([(1, f"See: {item}."), (1, "Something else."), (None, item), (None, "Nothing of it.")])
    kept = corpus_pipeline.drop_leaks(spark, docs, str(tmp_path)).collect()
    assert sorted(r.text for r in kept) == ["Nothing of it.", "Something else."]
