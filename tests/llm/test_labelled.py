"""Drawing labelled documents. The small tables are made up for the tests."""

from __future__ import annotations

from featureline.llm.labelled import labelled_documents


def test_other_columns_and_missing_values_do_no_harm(spark):
    docs = spark.createDataFrame([(1, "a", 7, "x", 0), (2, None, 8, "y", 0), (None, "c", 9, "z", 1), (4, "d", 9, "z", 1)],
                                 "doc_id long, text string, id long, label string, _id long")
    labels = spark.createDataFrame([(1, 1, "e"), (2, 0, "f"), (None, 1, "g"), (4, None, "h")], "doc_id long, toxic int, text string")
    found = labelled_documents(docs, labels, "toxic", 10)
    assert sorted(map(tuple, found.collect())) == [(1, 1, "a"), (2, 0, "")]
    assert labelled_documents(docs.limit(0), labels, "toxic", 10).count() == 0
    assert labelled_documents(docs, labels, "toxic", 1).count() == 2
