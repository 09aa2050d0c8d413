from collections import Counter

import corpus_pipeline


def test_stages_narrow_and_keep_columns(spark, data_dir):
    folder = f"{data_dir}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.columns == columns, name
        docs = spark.createDataFrame(after.collect(), docs.schema)
        assert docs.count() > 0
    packed = corpus_pipeline.packing(spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
    assert corpus_pipeline.packing(spark, docs.limit(0), folder).count() == 0


def test_repeated_rows_and_null_ids(spark):
    # made-up texts
    texts = [" ".join(f"{name}{i}" for i in range(20)) for name in ("red", "green", "blue")]
    rows = [(1, texts[0], "a")] * 4 + [(None, texts[0], "a"), (None, texts[1], "a"), (None, texts[1], "a"), (1, texts[2], "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    first = corpus_pipeline.near_duplicates(spark, docs, "")
    assert Counter(map(tuple, first.collect())) == Counter([(1, texts[0], "a"), (None, texts[1], "a"), (1, texts[2], "a")])

    mixed = corpus_pipeline.source_mix(spark, docs, "")
    found = Counter(map(tuple, mixed.collect()))
    assert found.keys() == set(rows)
    assert abs(sum(found.values()) - 1.5 * len(rows)) <= 1
    assert all(count <= found[row] <= 2 * count for row, count in Counter(rows).items())

    packed = corpus_pipeline.packing(spark, docs, "").collect()
    assert Counter(row.doc_id for row in packed) == Counter(row[0] for row in rows)
