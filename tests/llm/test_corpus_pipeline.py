import corpus_pipeline
import pytest


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_stages_keep_what_they_should(spark, data_root, size):
    data_dir = f"{data_root}/{size}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").cache()
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{data_dir}/labels.parquet").collect()}
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, data_dir).cache()
        assert docs.columns == columns
        assert docs.join(before, "doc_id", "left_anti").count() == 0 and docs.groupBy("doc_id").count().filter("count > 1").count() == 0
        counts.append(docs.count())
        if name == "quality" and size == "sf0.01":
            kept = {r.doc_id for r in docs.select("doc_id").collect()}
            good = [d for d, q in labels.items() if q]
            assert sum(d in kept for d in good) >= 0.97 * len(good)
    assert counts[0] > counts[1] == counts[2] > counts[3] > counts[4] > 0
    assert corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).count() == counts[-1]


def test_a_clean_corpus_stays_whole(spark, tmp_path):
    """Made-up documents without anything to remove, one extra column and nulls."""
    texts = [" ".join(f"w{i * 31 + k * k}" for k in range(60)) for i in range(20)]
    spark.createDataFrame([(i, t, None, i) for i, t in enumerate(texts)], "doc_id long, text string, kept string, score int").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, "a b c d e f g h i j k")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 20


def test_documents_without_an_id_stay(spark, tmp_path):
    """Made-up clean documents, two of them without an id."""
    rows = [(i if i > 1 else None, " ".join(f"w{i * 31 + k * k}" for k in range(60))) for i in range(8)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, "a b c d e f g h i j k")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    batches = corpus_pipeline.run(spark, str(tmp_path))
    assert batches.count() == 8 and batches.filter("doc_id is null").count() == 2
