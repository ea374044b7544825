import corpus_pipeline


def test_stages_keep_the_columns_until_packing(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    sizes = [docs.count()]
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, f"{data_dir}/sf0.001")
        assert docs.columns == columns
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] > sizes[2] >= sizes[3] > 0


def test_run_returns_packed_pieces(spark, data_dir):
    packed = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    assert {"doc_id", "sequence_id", "offset", "ids"} <= set(packed.columns) and packed.count() > 0
