"""Token packing: the worked example, token conservation, and the corpus
queries against SQL."""

import pytest
from pyspark.sql import functions as F

from featureline.operators.text import pack_blocks, pad_truncate


@pytest.fixture(scope="module")
def three_docs(spark):
    return spark.createDataFrame([(1, [1, 2, 3]), (2, [4, 5]), (3, [6, 7, 8, 9, 10])], "doc_id long, ids array<int>")


@pytest.mark.parametrize("per_bucket", [1_000_000, 1])
def test_worked_packing_example(three_docs, per_bucket):
    rolling = pack_blocks(three_docs, ["doc_id"], "ids", 4, rows_per_bucket=per_bucket).orderBy("block").collect()
    assert [r["input_ids"] for r in rolling] == [[1, 2, 3, 4], [5, 6, 7, 8]]
    padded = pack_blocks(three_docs, ["doc_id"], "ids", 4, keep_remainder=True, rows_per_bucket=per_bucket)
    ids, mask = pad_truncate(F.col("input_ids"), 4, 0)
    last = padded.orderBy("block").select(ids.alias("i"), mask.alias("m")).collect()[-1]
    assert last["i"] == [9, 10, 0, 0] and last["m"] == [1, 1, 0, 0]
    batched = pack_blocks(three_docs.withColumn("batch", F.floor((F.col("doc_id") - 1) / 2)), ["doc_id"], "ids", 4,
                          by=["batch"], rows_per_bucket=per_bucket).orderBy("batch", "block").collect()
    assert [r["input_ids"] for r in batched] == [[1, 2, 3, 4], [6, 7, 8, 9]]
