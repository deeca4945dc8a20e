"""The whole corpus pipeline on a small made-up corpus."""

import random
import uuid

import corpus_pipeline
from tidemark.session import work_dir

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def test_pipeline_cleans_and_encodes(spark):
    rng = random.Random(12)
    stems = {"aa": "ka lo mi ter san", "bb": "zur sse kno apf ei"}
    word = lambda x: "".join(rng.choices(stems[x].split(), k=3))
    texts = {i: [word("ab"[i % 2] * 2) for _ in range(60)] for i in range(400)}
    toxic = {i for i in texts if i % 7 == 0}
    for i in toxic:
        texts[i][10:10] = ["grobnik", "vilecur"]
    for i in range(1, 40, 2):
        texts[500 + i] = texts[i]
    rows = [(i, " ".join(t), "ab"[i % 2] * 2, "s", 0) for i, t in texts.items()] + [(900, None, None, None, None), (901, "", "aa", "s", 0)]
    base = f"{work_dir(spark)}/corpus-{uuid.uuid4().hex[:8]}"
    docs = spark.createDataFrame(rows, COLUMNS)
    docs.write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([(i, int(i in toxic)) for i in range(400)], "doc_id long, toxic int").write.parquet(f"{base}/labels.parquet")
    left = docs
    for _, stage in corpus_pipeline.STAGES[:3]:
        left = stage(spark, left, base)
    left, clean = {r.doc_id for r in left.collect()}, {i for i in range(400) if i not in toxic}
    assert len(left & toxic) <= 3 and len(clean - left) <= 5 and not [i for i in left if i >= 500 and i - 500 in left]
    kept = {r.doc_id: r for r in corpus_pipeline.run(spark, base).collect()}
    assert set(kept) <= left and 0.35 < len(kept) / len(left) < 0.65
    assert all(r.pieces and r.text == " ".join(texts[i]) for i, r in kept.items())

    empty = f"{base}-empty"
    docs.limit(0).write.parquet(f"{empty}/documents.parquet")
    spark.read.parquet(f"{base}/labels.parquet").limit(0).write.parquet(f"{empty}/labels.parquet")
    assert corpus_pipeline.run(spark, empty).count() == 0
