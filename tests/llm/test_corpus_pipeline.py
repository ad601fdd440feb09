"""Stages that drop documents, on made-up tables whose ids repeat or are missing."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from tests.llm.rows import prose

SCHEMA = "doc_id long, text string"


def test_one_row_of_each_class_stays(spark):
    base, other, third = prose(1, 80), prose(2, 80), prose(3, 80)
    rows = [*[(7, base)] * 5, (7, base + " more"), (3, base.upper()), (None, base), *[(None, other)] * 4,
            (None, other + " more"), (9, third), (9, third + " more"), (9, prose(4, 80)), (None, None), (5, "")]
    kept = corpus_pipeline.drop_similar(spark, spark.createDataFrame(rows, SCHEMA).repartition(3), "")
    assert kept.columns == ["doc_id", "text"]
    found = Counter((r["doc_id"], (r["text"] or "").lower().removesuffix(" more")) for r in kept.collect())
    assert found == Counter([(3, base), (None, other), (9, third), (9, prose(4, 80)), (None, ""), (5, "")])


def test_only_contaminated_rows_are_dropped(spark, tmp_path):
    item = prose(1, 12)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = [(None, prose(2, 30)), (None, None), (4, prose(3, 30)), (4, ""), (5, prose(4, 30))]
    docs = spark.createDataFrame([*clean, (None, item), (4, f"before {item} after"), (4, f"before {item} after")], SCHEMA)
    kept = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path))
    assert Counter(map(tuple, kept.collect())) == Counter(clean)


def test_stages_keep_columns_of_any_name(spark, tmp_path):
    insult, item = "blorgface snirk", prose(9, 12)
    texts = {i: prose(1000 + i, 40, 300) + (f" {insult}" if i % 4 == 0 else "") for i in range(400)}
    clean = {500: None, 501: "", 502: prose(502, 40, 300), 503: f"{prose(503, 30, 300)} password = hunter2secret"}
    rows = [(i, text, f"id {i}", "t", i) for i, text in (texts | clean | {504: f"{prose(504, 9, 300)} {item}"}).items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _id string, toxicity string, _spans int").repartition(3)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in texts], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
    found = {r["doc_id"]: r for r in kept.collect()}
    assert set(clean) <= set(found) and 504 not in found
    assert sum(i % 4 == 0 for i in found if i < 400) <= 3 and sum(i % 4 > 0 for i in found if i < 400) >= 297
    assert all((r["_id"], r["toxicity"], r["_spans"]) == (f"id {i}", "t", i) for i, r in found.items())
    assert found[503]["text"].endswith(" [REDACTED]") and "hunter2" not in found[503]["text"] and found[502]["text"] == clean[502]
