"""The corpus pipeline over a small folder of made-up documents."""

import corpus_pipeline
from tests.llm.test_operators import made_up_texts


def test_stages_keep_columns_and_drop_copies(spark, scratch):
    texts = made_up_texts(120)
    junk = [" | ".join(t.upper().split()) for t in made_up_texts(60, 8)]
    rows = [(i, t, "en", "made up", len(t or "")) for i, t in enumerate([*texts, *junk, *texts[:20], None, "", "1 2"])]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{scratch}/documents.parquet"
    )
    labels = [(i, int(i < 120), 0) for i in range(180)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == columns, name
    kept = {r.doc_id for r in docs.collect()}
    assert len(kept & set(range(120))) > 90 and not kept & set(range(180, 200)) and len(kept & set(range(120, 180))) < 6
    packed = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in packed} == kept
