"""Token counts of documents without materialising token ids.

A tokenizer that drops white space treats every word on its own. So each task
collects the distinct words of its documents, has the tokenizer count each of
them once, joins the counts to the words of the documents and sums them. The
vocabulary of words grows with the corpus and most words of a long tail occur
in one place; it stays with the documents instead of being shuffled to them.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from featureline.llm.words import split_words, sums, text_slices
from featureline.sources.tables import read_table

KNOWN_WORDS = 1_000_000


def count_tokens(docs: DataFrame, tokenizer_json: str, key: str = "doc_id", text: str = "text",
                 limit: int = 2048) -> DataFrame:
    """One row per document: ``key``, n_bytes, n_tokens, over_limit.

    ``tokenizer_json`` is the content of a tokenizer file whose pre-tokenizer
    drops white space. Null and empty texts have no tokens. Repeated rows are
    counted each; other columns are ignored.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    kind = docs.schema[key].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(vocabulary.value)
        known: dict[int, int] = {}
        for batch in batches:
            n_bytes, n_tokens = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for _, data, offsets in text_slices(batch.column(1), 4 << 20):
                words = split_words(data, offsets)
                codes, first, place = np.unique(words.hashes, return_index=True, return_inverse=True)
                counts = [known.get(c, -1) for c in codes.tolist()]
                new = [i for i, n in enumerate(counts) if n < 0]
                starts, ends = words.starts[first[new]].tolist(), words.ends[first[new]].tolist()
                found = tokenizer.encode_batch_fast([data[a:b].tobytes().decode() for a, b in zip(starts, ends)],
                                                    add_special_tokens=False)
                for i, tokens in zip(new, found):
                    counts[i] = len(tokens)
                    if len(known) < KNOWN_WORDS:
                        known[int(codes[i])] = len(tokens)
                n_bytes.append(np.diff(offsets))
                n_tokens.append(sums(np.array(counts, np.int64)[place], words.offsets))
            total = np.concatenate(n_tokens)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(n_bytes)), pa.array(total),
                                              pa.array(total > limit)], [key, "n_bytes", "n_tokens", "over_limit"])

    return docs.select(key, text).mapInArrow(count, f"`{key}` {kind}, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of all documents under the lower-casing word tokenizer.
    ``tokenizers`` is the folder of vocabulary files, by default TOKENIZER_DIR."""
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return count_tokens(read_table(spark, root, "documents"), file.read())
