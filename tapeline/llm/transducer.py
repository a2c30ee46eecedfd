"""SentencePiece encoding as the shortest path through a weighted finite-state transducer.

The normaliser is deterministic, so composing with it just rewrites the input. The lexicon is a
trie that consumes characters and emits a piece on returning to the root, with byte-fallback arcs
for out-of-vocabulary characters. Composing it with an input gives a lattice whose best path under
the tropical semiring (min, +) is the encoding.

For a unigram model, an arc's weight is its piece's negated score. BPE scores are merge priorities
and are not additive, but a sequence is the BPE encoding if and only if no two adjacent pieces would
merge across their boundary (Berglund and van der Merwe, 2023). For BPE, the lexicon is therefore
composed with a filter that tracks the previous piece and gives such arcs infinite weight.
"""

import codecs
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tapeline.llm.arrays import to_list_array, collapse_runs
from tapeline.llm.character_map import CharacterMap
from tapeline.llm.piece_model import (
    BPE,
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    PieceModel,
)
from tapeline.llm.texts import from_utf8, to_utf8

_UNKNOWN_SURFACE = " ⁇ "
_NO_PIECE_ID = -1
# Per-worker cache limits; eviction affects only performance.
_MAX_REMEMBERED_PAIRS = 2**19
_MAX_REMEMBERED_BYTES = 12 * 2**20
_PATHS_SCHEMA = pa.schema({"segment": pa.large_string(), "ids": pa.list_(pa.int32())})


class MergeFilter:
    """Checks which pieces can be adjacent in a BPE encoding. States are built lazily."""

    def __init__(self, model: PieceModel) -> None:
        self._texts = [piece.text for piece in model.pieces]
        self._scores = {
            piece.text: piece.score for piece in model.pieces if piece.kind == NORMAL
        }
        self._histories: dict[int, list[tuple[str, str, float]]] = {}
        self._remembered = 0
        self.known: list[dict[int, bool]] = [{} for _ in range(len(model.pieces) + 1)]

    def allows(self, left: int, right: int) -> bool:
        """Return whether ``right`` may follow ``left``, and cache it in ``known[left][right]``."""
        self._remembered += 1
        if self._remembered % _MAX_REMEMBERED_PAIRS == 0:
            for successors in self.known:
                successors.clear()
        is_reachable = self._history(right)[-1][0] == self._texts[right]
        is_allowed = is_reachable and (
            left == _NO_PIECE_ID or self._border_holds(left, right)
        )
        self.known[left][right] = is_allowed
        return is_allowed

    def _border_holds(self, left: int, right: int) -> bool:
        """Check that no merge crosses the boundary, replaying by priority (leftmost wins ties)."""
        left_steps = iter(self._history(left))
        right_steps = iter(self._history(right))
        (_, left_symbol, left_score), (right_symbol, _, right_score) = next(
            left_steps
        ), next(right_steps)
        while True:
            boundary_score = self._scores.get(left_symbol + right_symbol, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if right_score > left_score:
                right_symbol, _, right_score = next(right_steps)
            elif left_score > -math.inf:
                _, left_symbol, left_score = next(left_steps)
            else:
                return True

    def _history(self, piece_id: int) -> list[tuple[str, str, float]]:
        """Return (first symbol, last symbol, next merge score) for each BPE step of a piece."""
        if piece_id not in self._histories:
            symbols, steps = list(self._texts[piece_id]), []
            while True:
                scores = [
                    self._scores.get(a + b, -math.inf)
                    for a, b in zip(symbols, symbols[1:])
                ]
                best_score = max(scores, default=-math.inf)
                steps.append((symbols[0], symbols[-1], best_score))
                if best_score == -math.inf:
                    break
                index = scores.index(best_score)
                symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
            self._histories[piece_id] = steps
        return self._histories[piece_id]


class Encoder:
    """SentencePiece encoder compiled from a model's normaliser, lexicon and byte fallback.

    The space marker is stored internally as a plain space, saving two bytes per occurrence.
    """

    def __init__(self, model: PieceModel) -> None:
        self._add_prefix = model.add_dummy_prefix
        self._squeeze = model.remove_extra_spaces
        self._character_map = (
            CharacterMap(model.character_map) if model.character_map else None
        )
        self._filter = MergeFilter(model) if model.algorithm == BPE else None
        self._weights = [
            1.0 if self._filter else -piece.score for piece in model.pieces
        ]
        self._fallback_weight = max(self._weights) + 10
        self._unknown = [piece.kind for piece in model.pieces].index(UNKNOWN)
        self._byte_ids: dict[int, int] = {}
        self._remembered = _PATHS_SCHEMA.empty_table()
        # Each arc is [id of the piece ending here or _NO_PIECE_ID, outgoing arcs].
        self._root: dict[str, list] = {}
        self._spanned = np.zeros((256, 256), bool)
        self._spanned[:, 0x80:0xC0] = True
        for piece_id, piece in enumerate(model.pieces):
            if piece.kind == BYTE:
                self._byte_ids[int(piece.text[1:-1], 16)] = piece_id
            elif piece.kind == NORMAL:
                self._add_path(piece.text.replace(SPACE_MARK, " "), piece_id)

    def _add_path(self, text: str, piece_id: int) -> None:
        arc = [_NO_PIECE_ID, self._root]
        for character in text:
            arc = arc[1].setdefault(character, [_NO_PIECE_ID, {}])
        arc[0] = piece_id
        encoded = list(text.encode())
        self._spanned[encoded[:-1], encoded[1:]] = True

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the piece ids of each text, or an empty list for a null text.

        Where no piece spans two adjacent bytes, every path passes through the lexicon's root.
        Texts are split into independent segments there, and each distinct one is searched once.
        """
        data, offsets = to_utf8(self._normalise(texts))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._spanned.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = pc.dictionary_encode(from_utf8(data, boundaries))
        encoded_segments = self._paths(segments.dictionary).take(segments.indices)
        ids = encoded_segments.values.to_numpy()
        id_offsets = encoded_segments.offsets.to_numpy()[
            np.searchsorted(boundaries, offsets)
        ]
        if not self._byte_ids:
            ids, id_offsets = collapse_runs(ids, id_offsets, self._unknown)
        return to_list_array(ids, id_offsets)

    def _normalise(self, texts: pa.Array) -> pa.Array:
        texts = raw_texts = texts.cast(pa.string()).fill_null("")
        if self._character_map:
            texts = pa.array(
                map(self._character_map.rewrite, raw_texts.to_pylist()), pa.string()
            )
        if self._squeeze:
            texts = pc.replace_substring_regex(pc.utf8_ltrim(texts, " "), "  +", " ")
            texts = pc.utf8_rtrim(texts, " " + SPACE_MARK)
        if self._add_prefix:
            is_empty = pc.equal(texts if self._squeeze else raw_texts, "")
            texts = pc.if_else(
                is_empty, "", pc.binary_join_element_wise("", texts, " ")
            )
        return pc.replace_substring(texts, SPACE_MARK, " ")

    def _paths(self, segments: pa.Array) -> pa.ListArray:
        """Return the piece ids of distinct segments, searching only on a cache miss."""
        cache = self._remembered
        if cache.nbytes > _MAX_REMEMBERED_BYTES:
            # Frequent segments tend to be cached first, so evict the newer half.
            cache = cache[: len(cache) // 2]
        indices = (
            pc.index_in(segments, cache["segment"]).fill_null(-1).to_numpy().copy()
        )
        misses = segments.filter(indices < 0)
        indices[indices < 0] = len(cache) + np.arange(len(misses))
        new_entries = pa.table(
            [misses, list(map(self.shortest_path, misses.to_pylist()))],
            schema=_PATHS_SCHEMA,
        )
        self._remembered = pa.concat_tables([cache, new_entries]).combine_chunks()
        return self._remembered["ids"].take(indices).combine_chunks()

    def shortest_path(self, segment: str) -> list[int]:
        """Compose a normalised segment with the lexicon and return the best path's piece ids.

        Each prefix has a unique BPE encoding, so only one filter state is active per position.
        """
        length = len(segment)
        root = self._root
        weights = self._weights
        merge_filter = self._filter
        costs = [0.0] + [math.inf] * length
        backpointers = [0] * (length + 1)
        best_ids = [_NO_PIECE_ID] * (length + 1)
        for start in range(length):
            prefix_cost = costs[start]
            prev_id = best_ids[start]
            successor_cache = merge_filter and merge_filter.known[prev_id]
            arc, end = root.get(segment[start]), start + 1
            if arc is None or arc[0] == _NO_PIECE_ID:
                if prefix_cost + self._fallback_weight < costs[end]:
                    costs[end] = prefix_cost + self._fallback_weight
                    backpointers[end], best_ids[end] = start, _NO_PIECE_ID
            while arc is not None:
                piece_id, next_arcs = arc
                if (
                    piece_id != _NO_PIECE_ID
                    and prefix_cost + weights[piece_id] < costs[end]
                ):
                    is_allowed = merge_filter is None or successor_cache.get(piece_id)
                    if is_allowed or (
                        is_allowed is None and merge_filter.allows(prev_id, piece_id)
                    ):
                        costs[end] = prefix_cost + weights[piece_id]
                        backpointers[end], best_ids[end] = start, piece_id
                arc = next_arcs.get(segment[end]) if end < length else None
                end += 1
        ids, end = [], length
        while end:
            if best_ids[end] != _NO_PIECE_ID:
                ids.append(best_ids[end])
            else:
                ids.extend(reversed(self._fallback(segment[end - 1])))
            end = backpointers[end]
        return ids[::-1]

    def _fallback(self, character: str) -> list[int]:
        if not self._byte_ids:
            return [self._unknown]
        return [self._byte_ids[byte] for byte in character.encode()]


class Decoder:
    """Deterministic inverse transducer that maps each piece id to a fixed byte sequence."""

    def __init__(self, model: PieceModel) -> None:
        self._add_prefix = model.add_dummy_prefix
        self._squeeze = model.remove_extra_spaces
        to_bytes_by_kind = {
            NORMAL: lambda text: text.replace(SPACE_MARK, " ").encode(),
            BYTE: lambda text: bytes([int(text[1:-1], 16)]),
            UNKNOWN: lambda text: _UNKNOWN_SURFACE.encode(),
            CONTROL: lambda text: b"",
        }
        self._kinds = [piece.kind for piece in model.pieces]
        self._surfaces = [
            to_bytes_by_kind[piece.kind](piece.text) for piece in model.pieces
        ]
        self._surface_array = pa.array(self._surfaces, pa.binary())

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text, as specified by :func:`~.tokenization.decode_pieces`."""
        ids = id_lists.values.fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._kinds)), ids, self._kinds.index(UNKNOWN)
        )
        offsets = id_lists.offsets.to_numpy()
        byte_strings = pc.binary_join(
            to_list_array(self._surface_array.take(ids), offsets), b""
        ).to_pylist()
        codecs.register_error("replace_each_byte", lambda error: ("�", error.start + 1))
        texts = [
            text[self._added_spaces(ids[start:end]) :].decode(
                errors="replace_each_byte"
            )
            for text, start, end in zip(byte_strings, offsets, offsets[1:])
        ]
        return pc.if_else(id_lists.is_valid(), pa.array(texts, pa.string()), None)

    def _added_spaces(self, ids: np.ndarray) -> int:
        """Count the leading spaces that the normaliser added or would have removed."""
        num_spaces = 0
        for piece_id in ids if self._add_prefix or self._squeeze else ():
            if self._kinds[piece_id] == CONTROL:
                continue
            has_leading_space = self._kinds[piece_id] == NORMAL and self._surfaces[
                piece_id
            ].startswith(b" ")
            num_spaces += has_leading_space
            if not (
                self._squeeze and has_leading_space and self._surfaces[piece_id] == b" "
            ):
                break
        return num_spaces
