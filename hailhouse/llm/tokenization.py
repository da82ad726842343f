"""Encode and decode documents with a SentencePiece model, without a shuffle."""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8, size

from hailhouse.llm.batches import slice_by_size, slice_texts
from hailhouse.llm.documents import to_keyed_rows, from_keyed_rows
from hailhouse.llm.pieces import PieceCodec

_DEFAULT_MODEL = "piece_bpe_32k.model"
_TOKEN_BATCH_SIZE = 1 << 18


def encode_documents(
    docs: DataFrame, model_path: str | None = None, *, verify: bool = False
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` to each document. Null or empty text has no tokens.

    The model file is read on the driver and shipped to the executors. It defaults to the
    32,000-piece model in ``TOKENIZER_DIR``. Token ids match the SentencePiece library, except that
    a literal U+2581, which the library would convert to a space, is preserved as bytes. With
    ``verify``, the ids are decoded again and ``round_trip`` indicates whether the result matches
    the text. Invalid UTF-8 bytes are treated as U+FFFD.
    """
    model = _read_model(model_path)

    @arrow_udf("token_ids array<int>, round_trip boolean")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = PieceCodec(model)
        for batch in batches:
            for rows in slice_texts(batch):
                ids = codec.encode(batch[rows])
                round_trip_ok = pc.equal(
                    codec.decode(ids) if verify else None, batch[rows]
                )
                yield pa.StructArray.from_arrays(
                    [ids, round_trip_ok], ["token_ids", "round_trip"]
                )

    output_cols = {
        "token_ids": col("encoded.token_ids"),
        "n_tokens": size("encoded.token_ids"),
    }
    if verify:
        output_cols["round_trip"] = col("encoded.round_trip")
    encoded = encode(make_valid_utf8("text")).alias("encoded")
    return from_keyed_rows(to_keyed_rows(docs).select("row", encoded), **output_cols)


def decode_documents(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column.

    Null and empty lists decode to an empty string. Control ids are skipped, null and
    out-of-vocabulary ids decode to the unknown marker, and invalid UTF-8 bytes become U+FFFD.
    """
    model = _read_model(model_path)

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = PieceCodec(model)
        for batch in batches:
            for rows in slice_by_size(np.diff(batch.offsets) + 1, _TOKEN_BATCH_SIZE):
                yield codec.decode(batch[rows])

    return encoded.withColumn("text", decode(col("token_ids").cast("array<bigint>")))


def _read_model(path: str | None) -> bytes:
    return Path(
        path or os.path.join(os.environ["TOKENIZER_DIR"], _DEFAULT_MODEL)
    ).read_bytes()
