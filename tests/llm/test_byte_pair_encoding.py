"""Ids and texts equal those of the tokenizers library."""

import os
import random

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedwright.llm.byte_pair_encoding import decode, default_vocabulary, encode, encoded_documents


def test_same_ids_as_the_library(spark):
    draw = random.Random(6)
    # Made up for the test: characters that meet in unusual ways.
    parts = ["the", " ", "  ", "\n", "\t", "Über", "é", "é", "日本", "😀", "'ll", "'S", "123", "a" * 50, "…", "\x00", "<|endoftext|>", " "]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 40))) for _ in range(1500)] + [None, "", " ", "ab " * 100_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    library.no_truncation()
    library.no_padding()
    found = encoded_documents(rows, default_vocabulary()).collect()
    assert len(found) == len(texts)
    for row in found:
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.text == texts[row.doc_id]
        assert row.token_ids == ids
        assert row.decoded_text == library.decode(ids, skip_special_tokens=False)


def test_parts_and_odd_ids(spark):
    vocabulary = default_vocabulary()
    rows = spark.createDataFrame([(1, "a b"), (2, None)], "id int, text string")
    assert [r[0] for r in rows.select(decode(encode(F.col("text"), vocabulary), vocabulary)).collect()] == ["a b", ""]
    ids = spark.createDataFrame([([10**6, -1, None],), (None,)], "ids array<int>")
    assert [r[0] for r in ids.select(decode(F.col("ids"), vocabulary)).collect()] == ["", ""]
