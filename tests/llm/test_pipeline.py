"""The corpus pipeline's stages over a small table."""

import random

import corpus_pipeline


def test_stages_keep_the_columns_and_pack_what_is_left(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = corpus_pipeline.staged(stage(spark, docs, odd_dir), "test_pipeline")
        assert left.dtypes == docs.dtypes and 0 < left.count() <= docs.count()
        docs = left
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, odd_dir)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_stages_drop_what_they_name_and_nothing_else(spark, odd_dir):
    r = random.Random(3)
    prose = lambda n: " ".join("".join(r.choice("abcdefghij") for _ in range(r.randint(3, 8))) for _ in range(n))
    item = next(row.text for row in spark.read.parquet(f"{odd_dir}/benchmark.parquet").select("text").collect()
                if row.text and len(row.text.split()) >= 8)
    copied = prose(90)
    texts = {1: prose(80), 2: copied, 3: copied, 4: f"{prose(40)} {item} {prose(40)}", 5: prose(70)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    kept = lambda stage: {row.doc_id for row in stage(spark, docs, odd_dir).select("doc_id").collect()}
    assert kept(corpus_pipeline.near_duplicates) == {1, 2, 4, 5}
    assert kept(corpus_pipeline.decontamination) == {1, 2, 3, 5}
