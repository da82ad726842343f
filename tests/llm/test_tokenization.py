"""Test SentencePiece encoding and decoding against the reference library and with round trips."""

from __future__ import annotations

import os
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from hailhouse.frames import create_local_df
from hailhouse.llm.pieces import PieceCodec
from hailhouse.llm.tokenization import decode_documents, encode_documents
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    assign_random_ids,
    edge_case_texts,
)

# Serialized model type field of a model file, for BPE and unigram models.
BPE = b"\x18\x02\x20\x80"
UNIGRAM = b"\x18\x01\x20\x80"


@pytest.fixture(scope="module")
def model() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


@pytest.fixture(scope="module")
def bpe(model) -> tuple[PieceCodec, SentencePieceProcessor]:
    return PieceCodec(model), SentencePieceProcessor(model_proto=model)


@pytest.fixture(scope="module")
def unigram(model) -> tuple[PieceCodec, SentencePieceProcessor]:
    """Load the BPE model's pieces and scores as a unigram model."""
    assert model.count(BPE) == 1
    unigram_model = model.replace(BPE, UNIGRAM)
    return PieceCodec(unigram_model), SentencePieceProcessor(model_proto=unigram_model)


@settings(deadline=None, max_examples=400)
@given(text=st.text() | st.text("aeinst  .\n=-é梦😀\U000e0041", max_size=60))
def test_token_ids_match_sentencepiece_and_round_trip(bpe, text):
    codec, reference = bpe
    encoded = codec.encode(pa.array([text]))
    (ids,), (decoded,) = encoded.to_pylist(), codec.decode(encoded).to_pylist()
    assert decoded == text == reference.decode(ids)
    assert "▁" in text or ids == reference.encode(text)


@settings(deadline=None)
@given(word=st.text("aeinstrho", min_size=1, max_size=12))
def test_unigram_selects_highest_scoring_segmentation(unigram, word):
    codec, reference = unigram

    @cache
    def best_score(suffix: str) -> float:
        splits = [
            (reference.piece_to_id(suffix[:n]), suffix[n:])
            for n in range(1, len(suffix) + 1)
        ]
        return max(
            (
                reference.get_score(id_) + best_score(tail)
                for id_, tail in splits
                if id_
            ),
            default=0,
        )

    score = sum(map(reference.get_score, codec.encode(pa.array([word]))[0].as_py()))
    assert (
        score
        == best_score(f"▁{word}")
        == sum(map(reference.get_score, reference.encode(word)))
    )


def test_documents_round_trip(spark, bpe, sample_dir):
    sample = pq.read_table(f"{sample_dir}/documents.parquet")["text"].to_pylist()[::5]
    rows = assign_random_ids([*edge_case_texts(), *sample, "<s> </s> <0x41>", " " * 70])
    encoded_df = encode_documents(documents(spark, rows), verify=True)
    decoded_by_id = {
        row.doc_id: row for row in decode_documents(encoded_df.drop("text")).collect()
    }
    for doc_id, text in rows:
        row = decoded_by_id.pop(doc_id)
        assert row.token_ids == bpe[1].encode(text or "")
        assert (row.text, row.n_tokens, row.round_trip) == (
            text or "",
            len(row.token_ids),
            True,
        )
    assert not decoded_by_id
    assert_columns_preserved(encoded_df)


def test_decode_handles_edge_case_ids_and_empty_input(spark, bpe):
    id_lists = [None, [], [1, 2], [None], [-1], [2**40], [3 + 0xFF]]
    id_lists += bpe[0].encode(pa.array(["a▁b"])).to_pylist()
    ids_df = create_local_df(
        spark, enumerate(id_lists), "doc_id long, token_ids array<long>"
    )
    texts = [row.text for row in decode_documents(ids_df).orderBy("doc_id").collect()]
    assert texts == ["", "", "", "⁇ ", "⁇ ", "⁇ ", "�", "a▁b"]
    assert decode_documents(encode_documents(documents(spark, []))).isEmpty()
