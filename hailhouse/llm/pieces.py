"""Encode and decode text with a SentencePiece model.

An Aho-Corasick automaton over the vocabulary scans the text once. At each position, its output
links list the pieces ending there, and each one relaxes that position's best score. Backtracking
from the end gives the Viterbi segmentation.

That is sufficient for a unigram model. In a BPE model the scores are merge ranks, and the correct
segmentation is the only one in which every adjacent pair of pieces is unchanged when re-encoded
in isolation (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). For BPE,
transitions are restricted to such compatible pairs, which reproduces the model's token ids.

No piece can span a byte pair that never occurs in the vocabulary. Texts are split at these
boundaries into roughly word-sized chunks, and each distinct chunk is segmented only once.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Callable
from itertools import groupby

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from hailhouse.llm.batches import flatten_list_array, to_list_array

_SPACE_MARK = "▁"
_UNKNOWN_TEXT = " ⁇ "
_MAX_CACHED_ENTRIES = 500_000
_MAX_CACHED_PAIRS = 2_000_000
_MAX_CACHE_KEY_LENGTH = 32

# Protobuf field numbers and the BPE model type in SentencePiece's model format.
_TRAINER_SPEC, _MODEL_TYPE, _BPE = 2, 3, 2
_NORMALIZER_SPEC, _CHARACTER_MAP, _DUMMY_PREFIX, _SQUEEZE_SPACES = 3, 2, 3, 4


class PieceCodec:
    """Encoder and decoder for a serialized SentencePiece model, with bounded caches."""

    def __init__(self, model: bytes) -> None:
        self._model = SentencePieceProcessor(model_proto=model)
        specs = _fields(model)
        normalizer = _fields(specs.get(_NORMALIZER_SPEC, b""))
        self._is_bpe = _fields(specs.get(_TRAINER_SPEC, b"")).get(_MODEL_TYPE) == _BPE
        self._prefix = " " if normalizer.get(_DUMMY_PREFIX, True) else ""
        self._normalizes = normalizer.get(_CHARACTER_MAP) or normalizer.get(
            _SQUEEZE_SPACES, True
        )

        self._ids: dict[str, int] = {}
        self._byte_ids: dict[int, int] = {}
        surfaces = map(self._add_piece, range(self._model.get_piece_size()))
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._scores = {
            piece: self._model.get_score(id_) for piece, id_ in self._ids.items()
        }
        self._unknown_id = self._model.unk_id()

        self._may_follow: dict[str, dict[str, bool]] = {
            piece: {} for piece in self._ids
        }
        self._judged_pairs = 0
        self._automaton = ahocorasick.Automaton()
        for piece, score in self._scores.items():
            self._automaton.add_word(
                piece, (piece, len(piece), score, self._may_follow[piece])
            )
        self._automaton.make_automaton()

        # Never split a byte pair that occurs in a piece or inside a UTF-8 character.
        vocab_bytes = np.frombuffer(b"\xff".join(map(str.encode, self._ids)), np.uint8)
        self._hold_together = np.tile(np.arange(256) >> 6 == 2, 256)
        self._hold_together[_byte_pairs(vocab_bytes)] = True
        self._stretches = _Cache(self._encode_stretch)
        self._histories = _Cache(self._merge_history)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts as token ids. Out-of-vocabulary characters map to byte or unknown ids."""
        normalized = [
            self._normalized(text or "").encode() for text in texts.to_pylist()
        ]
        data = b"".join(normalized)
        text_offsets = np.cumsum([0, *map(len, normalized)])
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._hold_together[
            _byte_pairs(np.frombuffer(data, np.uint8))
        ]
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(chunk_offsets), pa.py_buffer(data)]
        chunks = pa.Array.from_buffers(
            pa.large_binary(), len(chunk_offsets) - 1, buffers
        ).dictionary_encode()

        packed_ids = list(
            map(self._stretches.__getitem__, np.asarray(chunks.dictionary))
        )
        sizes = np.fromiter(map(len, packed_ids), np.int64, len(packed_ids))
        ids_by_chunk = to_list_array(
            np.frombuffer(b"".join(packed_ids), np.int32), sizes // 4
        )
        ids, id_offsets = flatten_list_array(ids_by_chunk.take(chunks.indices))
        text_offsets = id_offsets[np.searchsorted(chunk_offsets, text_offsets)]
        is_unknown = ids == self._unknown_id
        repeated_unknowns = np.setdiff1d(
            np.flatnonzero(is_unknown[:-1] & is_unknown[1:]) + 1, text_offsets
        )
        return to_list_array(
            np.delete(ids, repeated_unknowns),
            np.diff(text_offsets - np.searchsorted(repeated_unknowns, text_offsets)),
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode token ids to text. Control ids are skipped; out-of-range ids decode as unknown."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown_id)
        surfaces = to_list_array(
            self._surfaces.take(ids), id_lists.value_lengths().fill_null(0)
        )
        joined = pc.binary_join(surfaces, pa.scalar(b"", pa.large_binary())).to_pylist()
        texts = [
            text.decode(errors="replace").removeprefix(self._prefix) for text in joined
        ]
        return pa.array(texts, pa.string())

    def _viterbi(self, text: str) -> list[str]:
        """Return the best segmentation of a text. Every character must be in the vocabulary."""
        # Index -1 is a sentinel for the start of the text.
        best_scores = [-math.inf] * len(text) + [0.0]
        last_pieces = [""] * (len(text) + 1)
        for end, (piece, length, score, transitions) in self._automaton.iter(text):
            score += best_scores[end - length]
            if score > best_scores[end]:
                allowed = transitions.get(last_pieces[end - length])
                if allowed or (
                    allowed is None and self._judge(last_pieces[end - length], piece)
                ):
                    best_scores[end], last_pieces[end] = score, piece

        pieces, end = [], len(text) - 1
        while end >= 0:
            pieces.append(last_pieces[end])
            end -= len(last_pieces[end])
        return pieces[::-1]

    def _add_piece(self, piece_id: int) -> bytes:
        """Register a piece id according to its type and return the bytes it decodes to."""
        piece = self._model.id_to_piece(piece_id).replace(_SPACE_MARK, " ")
        if self._model.is_byte(piece_id):
            self._byte_ids[int(piece[1:-1], 16)] = piece_id
            return bytes([int(piece[1:-1], 16)])
        if self._model.is_control(piece_id):
            return b""
        if self._model.is_unknown(piece_id):
            return _UNKNOWN_TEXT.encode()
        if not self._model.is_unused(piece_id):
            self._ids[piece] = piece_id
        return piece.encode()

    def _normalized(self, text: str) -> str:
        if self._normalizes:
            return self._model.normalize(text).replace(_SPACE_MARK, " ")
        return text and self._prefix + text

    def _encode_stretch(self, chunk: bytes) -> bytes:
        ids = array("i")
        text = chunk.decode(errors="replace")
        all_in_vocab = self._ids.keys() >= set(text)
        for in_vocab, part in (
            [(True, text)] if all_in_vocab else groupby(text, self._ids.__contains__)
        ):
            if in_vocab:
                ids.extend(map(self._ids.__getitem__, self._viterbi("".join(part))))
            elif self._byte_ids:
                ids.extend(self._byte_ids[byte] for byte in "".join(part).encode())
            else:
                ids.append(self._unknown_id)
        return ids.tobytes()

    def _judge(self, prev_piece: str, piece: str) -> bool:
        """Check whether ``piece`` can follow ``prev_piece``, caching the result until eviction."""
        self._judged_pairs += 1
        if self._judged_pairs % _MAX_CACHED_PAIRS == 0:
            for transitions in self._may_follow.values():
                transitions.clear()
        allowed = not self._is_bpe or self._stay_apart(prev_piece, piece)
        self._may_follow[piece][prev_piece] = allowed
        return allowed

    def _stay_apart(self, *pair: str) -> bool:
        """Return whether BPE-encoding two concatenated pieces yields the same two pieces.

        Replays both merge histories in rank order to see if a cross-boundary merge applies first.
        """
        left, right = (iter(self._histories[piece]) for piece in pair)
        (left_score, _, tail), (right_score, head, _) = next(left), next(right)
        while True:
            boundary_score = (
                self._scores.get(tail + head, -math.inf) if tail else -math.inf
            )
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return (tail, head) == pair
            if left_score >= right_score:
                left_score, _, tail = next(left)
            else:
                right_score, head, _ = next(right)

    def _merge_history(self, piece: str) -> list[tuple[float, str, str]]:
        """Return the score of each merge in a piece, with the first and last parts before it."""
        parts, history = list(piece) or [""], []
        while True:
            scores = [
                self._scores.get(a + b, -math.inf) for a, b in zip(parts, parts[1:])
            ]
            best_score = max(scores, default=-math.inf)
            history.append((best_score, parts[0], parts[-1]))
            if best_score == -math.inf:
                return history
            merge_idx = scores.index(best_score)
            parts[merge_idx] += parts.pop(merge_idx + 1)


class _Cache(dict):
    """Memoization cache that stores only short keys and is cleared when full."""

    def __init__(self, function: Callable) -> None:
        self._function = function

    def __missing__(self, key):
        value = self._function(key)
        if len(key) <= _MAX_CACHE_KEY_LENGTH:
            if len(self) >= _MAX_CACHED_ENTRIES:
                self.clear()
            self[key] = value
        return value


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]


def _fields(message: bytes) -> dict[int, int | bytes]:
    """Parse a protobuf message, keeping the last value for each field number."""
    position, fields = 0, {}

    def read_varint() -> int:
        nonlocal position
        value = shift = 0
        while True:
            byte = message[position]
            position += 1
            value |= (byte & 0x7F) << shift
            shift += 7
            if byte < 0x80:
                return value

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            fields[field_number] = read_varint()
        else:
            length = {1: 8, 5: 4}.get(wire_type) or read_varint()
            fields[field_number] = message[position : position + length]
            position += length
    return fields
