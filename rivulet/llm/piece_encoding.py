"""Encoding of documents into piece ids with a public SentencePiece vocabulary, and back.

Every text is encoded whole and decoded again; ``round_trip`` tells whether the
text came back unchanged. It is false only for texts that hold the space mark
U+2581 itself, which decodes to a space. Null and empty texts have no ids.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.common import map_arrow, read_columns
from rivulet.llm.piece_transducer import compiled


def encode_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, n_tokens, ids, round_trip) for every row of ``docs`` (doc_id, text)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def each(batches):
        transducer = compiled(shared.value)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            ids = [transducer.encode(text) for text in texts]
            same = [transducer.decode(i) == (text or "") for i, text in zip(ids, texts)]
            lengths = np.array([len(i) for i in ids], np.int64)
            offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
            values = pa.array(np.concatenate([np.empty(0, np.int32), *ids]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lengths), pa.ListArray.from_arrays(pa.array(offsets), values), pa.array(same)],
                names=["doc_id", "n_tokens", "ids", "round_trip"])

    return map_arrow(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), each,
                     "doc_id long, n_tokens long, ids array<int>, round_trip boolean")


def read_model(path: str | None = None) -> bytes:
    """The vocabulary file, by default the 32,000-piece one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def run_piece_encoding(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Every document as piece ids."""
    return encode_pieces(read_columns(spark, folder, "documents", "doc_id", "text"), read_model(model))
