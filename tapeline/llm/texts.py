"""Vectorised UTF-8 conversion, word splitting and hashing. Null texts are treated as empty."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tapeline.llm.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    sliding_uint64_view,
    lengths_to_offsets,
    chunk_by_size,
    mix64,
    collapse_runs,
)

_LONG_WORD_BYTES = 32


def to_utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts, and each text's offsets into them."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from bytes and offsets; the inverse of :func:`to_utf8`."""
    buffers = map(pa.py_buffer, (offsets.astype(np.int64), np.ascontiguousarray(data)))
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def normalise_to_utf8(
    texts: pa.Array, is_allowed: Callable[[str], bool]
) -> tuple[np.ndarray, np.ndarray]:
    """Return :func:`to_utf8` of lower-cased texts, with one space per run of disallowed ASCII."""
    data, offsets = to_utf8(pc.utf8_lower(texts))
    byte_map = bytes(
        byte if byte > 127 or is_allowed(chr(byte)) else ord(" ") for byte in range(256)
    )
    return collapse_runs(
        np.frombuffer(data.tobytes().translate(byte_map), np.uint8), offsets, ord(" ")
    )


def iter_text_blocks(texts: pa.Array, block_bytes: int) -> Iterator[pa.Array]:
    """Split a batch at text boundaries into blocks of about ``block_bytes`` to limit memory use."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return (texts[rows] for rows in chunk_by_size(sizes, block_bytes))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and each text's offsets."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return word_lists.flatten(), lengths_to_offsets(
        pc.list_value_length(word_lists).fill_null(0).to_numpy()
    )


def join_words(words: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Join the words of each text with single spaces."""
    return pc.binary_join(to_list_array(words.cast(pa.string()), offsets), " ")


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash for each word, computed over all of its bytes."""
    data, offsets = to_utf8(words)
    starts = offsets[:-1]
    lengths = np.diff(offsets)
    uint64_view = sliding_uint64_view(data)
    masks = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)

    def update_hashes(
        hashes: np.ndarray, rows: np.ndarray | slice, byte_offset: int
    ) -> np.ndarray:
        chunk = uint64_view[starts[rows] + byte_offset] & masks.take(
            lengths[rows] - byte_offset, mode="clip"
        )
        return mix64(hashes ^ chunk)

    hashes = update_hashes(lengths.astype(np.uint64) * GOLDEN_RATIO_64, slice(None), 0)
    rows = np.flatnonzero(lengths > 8)
    for byte_offset in range(8, _LONG_WORD_BYTES, 8):
        hashes[rows] = update_hashes(hashes[rows], rows, byte_offset)
        rows = rows[lengths[rows] > byte_offset + 8]
    for row in rows:
        hashes[row] = xxhash.xxh3_64_intdigest(data[offsets[row] : offsets[row + 1]])
    return hashes


def hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash each window of ``n`` consecutive word hashes."""
    num_ngrams = max(len(word_hashes) - n + 1, 0)
    combined = word_hashes[:num_ngrams].copy()
    for shift in range(1, n):
        combined *= GOLDEN_RATIO_64
        combined += word_hashes[shift : shift + num_ngrams]
    return mix64(combined)
