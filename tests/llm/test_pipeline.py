"""The whole pipeline over made-up documents, odd rows and columns with the names that stages use."""

import random

import corpus_pipeline
from feedwright.llm.near_duplicates import without_near_duplicates


def _text(draw, words):
    return " ".join("".join(draw.choices("abcdefghijklmnop", k=6)) for _ in range(words))


def test_near_duplicates_go_by_row(spark):
    draw = random.Random(3)
    a, b, c = (_text(draw, 40) for _ in range(3))
    rows = [(0, a, 1), (1, a, 2), (1, b, 3), (None, b, 4), (None, c, 5), (7, c, 6), (7, c, 7), (8, None, 8), (8, None, 9), (9, " ", 10)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, id_key int")
    got = without_near_duplicates(documents)
    assert got.columns == documents.columns
    found = sorted(r["id_key"] for r in got.collect())
    assert found in ([1, 3, 6, 8, 9, 10], [1, 3, 7, 8, 9, 10])  # of equal rows either may stay
    assert without_near_duplicates(documents.limit(0)).count() == 0


def test_pipeline_with_one_class_of_labels_and_clashing_columns(spark, tmp_path):
    draw = random.Random(4)
    shared = _text(draw, 50)
    rows = [(k, _text(draw, 60), "de", "web" if k % 3 else None, 0, 5, "x", [1], k) for k in range(40)]
    rows += [(100 + k, shared, "de", "web", 0, 5, "x", [1], k) for k in range(3)]
    rows += [(200, None, None, None, 0, 5, "x", None, 1), (201, "", None, "web", 0, 5, "x", None, 1), rows[0]]
    spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long, n_dropped int, decoded_text string, "
        "token_ids array<int>, mix_key long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, 1, 1) for k in range(30)], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert len(set(result.columns)) == len(result.columns)
    got = result.collect()
    assert all(r["round_trip"] and r["token_ids"] for r in got)
    assert sum(shared == r["text"] for r in got) <= 2  # one document stays, up to two copies of it are taken
    assert len({r["doc_id"] for r in got}) >= 15
