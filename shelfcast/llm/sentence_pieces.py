"""SentencePiece encoding with seeded BPE dropout (Provilkov et al., 2020), and decoding.

Encoding processes a priority queue of candidate merges, highest score first and then leftmost.
Whether a candidate is dropped depends on a hash of the seed, document id, position and piece. The
same word can thus be segmented differently in different places, while task retries give the same ids.
"""

from __future__ import annotations

import heapq
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from shelfcast.llm.frames import WorkerSingleton, with_struct_fields
from shelfcast.llm.pair_table import PairHashTable
from shelfcast.llm.ragged import RaggedArray, lengths_to_offsets, iter_chunk_ranges
from shelfcast.llm.texts import (
    GOLDEN_RATIO_64,
    code_points,
    map_characters,
    mix64,
    iter_text_slices,
)
from shelfcast.llm.tokenizing import read_tokenizer

SLICE_SYMBOLS = 2**18
LOCKSTEP_SYMBOLS = 64

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
# Sentinels for pairs with no merge: characters adjacent within some piece, and all other pairs.
_NEIGHBOURS, _APART = -1, -2
_POSITION, _NOTHING = 2**32 - 1, 2**62
_PROBE_TEXT = " The  ﬁrst ＡＢ test,\n\tof 1984 naïve 日本語 sentences 🙂 "


def encode_pieces(
    docs: DataFrame, model_path: str, dropout: float = 0.1, seed: int = 0
) -> DataFrame:
    """Add each text's piece ``ids`` and a ``lossless`` flag for whether they round-trip exactly.

    Without dropout the ids match the sentencepiece library, except that a literal U+2581 uses byte
    fallback, because the library would decode it as a space. A null or empty text has no pieces.
    Rows with the same ``doc_id``, including null, use the same random draws.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("The dropout is a probability")
    model = _broadcast_model(docs, model_path)

    @F.arrow_udf("struct<ids: array<int>, lossless: boolean>")
    def encode(texts: pa.Array, keys: pa.Array) -> pa.Array:
        results = []
        keys = keys.to_numpy().view(np.uint64)
        for chunk in iter_text_slices(texts, SLICE_SYMBOLS):
            ids = model.get().encode(chunk.to_pylist(), keys[: len(chunk)], dropout)
            fields = [ids.to_list_array(), pc.equal(model.get().decode(ids), chunk)]
            results.append(pa.StructArray.from_arrays(fields, ["ids", "lossless"]))
            keys = keys[len(chunk) :]
        return pa.concat_arrays(results)

    return with_struct_fields(
        docs, encode("text", F.xxhash64(F.lit(seed), "doc_id")), "ids", "lossless"
    )


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode each ``ids`` array into a ``text`` column.

    Null arrays and control pieces decode to the empty string, null or out-of-vocabulary ids decode
    as the unknown piece, and invalid UTF-8 bytes become U+FFFD.
    """
    model = _broadcast_model(encoded, model_path)

    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ids = RaggedArray(id_lists.flatten().fill_null(-1).to_numpy(), offsets)
        chunks = (
            ids.slice(*span) for span in iter_chunk_ranges(offsets, SLICE_SYMBOLS)
        )
        return pa.concat_arrays([model.get().decode(chunk) for chunk in chunks])

    return encoded.withColumn("text", decode("ids"))


def _broadcast_model(df: DataFrame, path: str) -> WorkerSingleton:
    proto = read_tokenizer(path)
    probe_ids = (
        PieceModel(proto)
        .encode([_PROBE_TEXT], np.zeros(1, np.uint64), 0.0)
        .values.tolist()
    )
    if probe_ids != SentencePieceProcessor(model_proto=proto).encode(_PROBE_TEXT):
        raise ValueError(
            f"{path} is not a merge model with byte fallback that keeps text as it is"
        )
    return WorkerSingleton(df.sparkSession, PieceModel, proto)


class PieceModel:
    """Lookup tables for a model. An out-of-vocabulary character maps to ``size`` + its code point."""

    def __init__(self, proto: bytes):
        model = SentencePieceProcessor(model_proto=proto)
        self.size = model.get_piece_size()
        self._unknown = model.unk_id()
        self._prefix = " " if model.normalize("a").startswith(_SPACE_MARK) else ""
        self._byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        normal_ids = [
            index
            for index in range(self.size)
            if not any(check(index) for check in special_checks)
        ]
        self._ids = {
            model.id_to_piece(index).replace(_SPACE_MARK, " "): index
            for index in normal_ids
        }

        id_to_bytes = {
            index: bytes([byte]) for byte, index in enumerate(self._byte_ids)
        }
        id_to_bytes |= {index: piece.encode() for piece, index in self._ids.items()}
        id_to_bytes[self._unknown] = model.decode([self._unknown]).encode()
        self._spellings = RaggedArray.of_lists(
            [id_to_bytes.get(i, b"") for i in range(self.size)], np.uint8
        )

        self.merges, adjacent_pairs = {}, {}
        for piece, index in self._ids.items():
            adjacent_pairs |= dict.fromkeys(
                pairwise(map(self._symbol, piece)), _NEIGHBOURS
            )
            for parts in (
                (piece[:split], piece[split:]) for split in range(1, len(piece))
            ):
                if all(len(part) == 1 or part in self._ids for part in parts):
                    self.merges[tuple(map(self._symbol, parts))] = index
        self.pairs = PairHashTable(adjacent_pairs | self.merges, _APART)
        scores = np.array([model.get_score(index) for index in range(self.size)])
        ranks = np.unique(-scores, return_inverse=True)[1]
        self.priority = np.concatenate([ranks << 32, [_NOTHING, _NOTHING]])

    def encode(self, texts: list[str], keys: np.ndarray, dropout: float) -> RaggedArray:
        """Encode each text to piece ids, using one 64-bit dropout key per text."""
        chars = code_points(
            [f"{self._prefix if text else ''}{text}\0" for text in texts]
        )
        symbols = map_characters(chars.values, self._symbol, np.int32)
        end_of_text = self.size + 0x110000
        symbols[chars.offsets[1:] - 1] = end_of_text
        positions = np.arange(len(symbols)) - chars.spread(chars.offsets[:-1])
        salts = chars.spread(keys) + (positions << 32).view(np.uint64) * GOLDEN_RATIO_64
        merged = RaggedArray(symbols, chars.offsets).keep(
            _MergeQueue(self, symbols, salts, dropout).run()
        )

        oov_positions = np.flatnonzero(merged.values >= self.size)
        oov_symbols, inverse = np.unique(
            merged.values[oov_positions], return_inverse=True
        )
        oov_bytes = [
            chr(symbol - self.size).encode() for symbol in oov_symbols[:-1]
        ] + [b""]
        fallback_ids = [
            [self._byte_ids[byte] for byte in char_bytes] for char_bytes in oov_bytes
        ]
        vocab_ids = RaggedArray(
            np.arange(self.size, dtype=np.int32), np.arange(self.size + 1)
        )
        merged.values[oov_positions] = self.size + inverse
        ids = RaggedArray.concatenate(
            [vocab_ids, RaggedArray.of_lists(fallback_ids, np.int32)]
        ).take(merged.values)
        return ids.join(merged.offsets)

    def decode(self, ids: RaggedArray) -> pa.Array:
        """Decode each sequence of ids to text."""
        valid_ids = np.where(
            (ids.values >= 0) & (ids.values < self.size), ids.values, self._unknown
        )
        text_bytes = self._spellings.take(valid_ids).join(ids.offsets)
        texts = [seq.tobytes().decode(errors="replace") for seq in text_bytes]
        return pa.array(
            [text.removeprefix(self._prefix) for text in texts], pa.string()
        )

    def _symbol(self, piece: str) -> int:
        return self._ids[piece] if piece in self._ids else self.size + ord(piece)


class _MergeQueue:
    """Priority queue of a batch's candidate merges, over a circular linked list of its symbols.

    No piece spans an ``_APART`` character pair, so the segments between such pairs are merged
    independently. Short segments are vectorized together, and each long one uses its own heap.
    """

    def __init__(
        self, model: PieceModel, symbols: np.ndarray, salts: np.ndarray, dropout: float
    ):
        self._model = model
        self._symbols = symbols
        self._salts = salts
        self._skip_below = np.uint64(dropout * 2**53)
        positions = np.arange(len(symbols))
        self._next = np.roll(positions, -1)
        self._previous = np.roll(positions, 1)
        self._alive = np.ones(len(symbols), bool)
        self._piece = model.pairs.get(symbols, np.roll(symbols, -1))
        self._entries = model.priority[self._piece] | positions

    def run(self) -> np.ndarray:
        """Merge the symbols in place and return a mask of those that remain."""
        boundaries = np.concatenate([[0], np.flatnonzero(self._piece == _APART) + 1])
        segments = np.column_stack([boundaries[:-1], boundaries[1:] - 1])
        lengths = np.diff(boundaries)
        for first, last in segments[lengths > LOCKSTEP_SYMBOLS]:
            self._run_one(first, last)
        self._run_together(segments[(lengths > 1) & (lengths <= LOCKSTEP_SYMBOLS)])
        return self._alive

    def _run_together(self, segments: np.ndarray) -> None:
        while len(segments):
            best = np.minimum.reduceat(self._entries, segments.ravel())[::2]
            active = np.flatnonzero(best < _NOTHING)
            segments = segments.take(active, axis=0)
            left = best[active] & _POSITION
            self._entries[left] = _NOTHING
            left = left[self._is_taken(left)]
            self._merge(left)
            changed = np.concatenate([self._previous[left], left])
            pair = self._symbols[changed], self._symbols[self._next[changed]]
            self._propose(changed, self._model.pairs.get(*pair))

    def _run_one(self, first: int, last: int) -> None:
        heap = sorted(self._entries[first:last].tolist())
        while heap and heap[0] < _NOTHING:
            entry = heapq.heappop(heap)
            left = entry & _POSITION
            if entry == self._entries[left] and self._is_taken([left])[0]:
                self._merge(left)
                for changed in (self._previous[left], left):
                    pair = self._symbols[changed], self._symbols[self._next[changed]]
                    self._propose(changed, self._model.merges.get(pair, _APART))
                    heapq.heappush(heap, int(self._entries[changed]))

    def _is_taken(self, left) -> np.ndarray:
        draws = mix64(
            self._salts[left] + self._piece[left].astype(np.uint64) * GOLDEN_RATIO_64
        )
        return draws >> np.uint64(11) >= self._skip_below

    def _merge(self, left) -> None:
        right = self._next[left]
        self._symbols[left] = self._piece[left]
        self._alive[right], self._entries[right] = False, _NOTHING
        self._next[left] = successor = self._next[right]
        self._previous[successor] = left

    def _propose(self, left, piece) -> None:
        self._piece[left] = piece
        self._entries[left] = self._model.priority[piece] | left
