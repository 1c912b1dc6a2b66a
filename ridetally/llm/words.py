"""Vectorised tokenisation of text batches into 64-bit word hashes.

An *alphabet* maps each character to an integer code: zero is a separator, and a word is a maximal
run of codes with the same sign. Scripts written without spaces therefore yield one word per phrase.
"""

import re
import unicodedata
from collections.abc import Callable, Iterator, Sequence

import numpy as np

from ridetally.llm.arrays import (
    expand_ranges,
    splitmix64,
    lengths_to_offsets,
    slices_by_size,
)

Alphabet = Callable[[str], int]

# Approximate block size. Bounds the per-character arrays regardless of text length.
BLOCK_CHARS = 1 << 17
_HASH_BASE = 0x2545F4914F6CDD1D
_SPACE = re.compile(r"\s")


def letters(character: str) -> int:
    """Map letters and combining marks to their lowercase code point, and anything else to 0."""
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LM" else 0
    )


def letters_and_digits(character: str) -> int:
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LMN" else 0
    )


def as_written(character: str) -> int:
    """Encode a character preserving case. Runs of punctuation or symbols form separate words."""
    if character.isspace():
        return 0
    return (
        ord(character)
        if unicodedata.category(character)[0] in "LMN"
        else -ord(character)
    )


# UTF-8 translation table: ASCII bytes map to their codes. Newlines and non-ASCII bytes are unchanged.
_LINE_END = ord("\n")
_BYTE_CODES = bytes(
    byte if byte > 127 or byte == _LINE_END else letters_and_digits(chr(byte))
    for byte in range(256)
)


class TextBlock:
    """Text chunks encoded as one ``codes`` array, with a separator before and after each chunk."""

    def __init__(
        self, text_indices: Sequence[int], chunks: Sequence[str], alphabet: Alphabet
    ):
        self.codes = _map_code_points(
            _code_points(" ".join(["", *chunks, ""])), alphabet
        )
        self._owners = np.array(text_indices, np.int32)
        self._offsets = lengths_to_offsets([len(chunk) + 1 for chunk in chunks])

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the source text index for each position. ``positions`` must be ascending."""
        return np.repeat(
            self._owners, np.diff(np.searchsorted(positions, self._offsets))
        )

    def word_spans(self) -> tuple[np.ndarray, np.ndarray]:
        signs = (self.codes > 0).view(np.int8) - (self.codes < 0).view(np.int8)
        boundaries = np.flatnonzero(signs[1:] != signs[:-1]) + 1
        start_idx = np.flatnonzero(signs[boundaries] != 0)
        return boundaries[start_idx], boundaries[start_idx + 1]

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a polynomial hash of each span from prefix sums over the block."""
        size = len(self.codes)
        powers = np.cumprod(np.broadcast_to(np.int64(_HASH_BASE), size))
        prefix_sums = np.cumsum(powers * self.codes)
        aligned = (prefix_sums[ends - 1] - prefix_sums[starts - 1]) * powers[
            size - starts
        ]
        return splitmix64(aligned.view(np.uint64) * pow(_HASH_BASE, -size, 1 << 64))


def iter_text_blocks(texts: Sequence[str], alphabet: Alphabet) -> Iterator[TextBlock]:
    """Yield ``texts`` as blocks, in order. Long texts split on whitespace to keep words intact."""
    text_indices, chunks = [], []
    for text_idx, text in enumerate(texts):
        for chunk in _pieces(text):
            text_indices.append(text_idx)
            chunks.append(chunk)
    for block_slice in slices_by_size([len(chunk) for chunk in chunks], BLOCK_CHARS):
        yield TextBlock(text_indices[block_slice], chunks[block_slice], alphabet)


def hash_words(
    texts: Sequence[str], alphabet: Alphabet = letters_and_digits
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every word, in order."""
    text_indices = [np.empty(0, np.int32)]
    hashes = [np.empty(0, np.uint64)]
    for block in iter_text_blocks(texts, alphabet):
        starts, ends = block.word_spans()
        text_indices.append(block.owners(starts))
        hashes.append(block.hashes(starts, ends))
    return np.concatenate(text_indices), np.concatenate(hashes)


def hash_words_by_line(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the line index (counted across all texts) and hash of every word, in order.

    Words are tokenised with :func:`letters_and_digits` and hashed eight bytes at a time. This is
    faster than :func:`hash_words` and produces different hash values.
    """
    line_indices = [np.empty(0, np.int32)]
    hashes = [np.empty(0, np.uint64)]
    line_offset = 0
    for chunk in _pieces("\n".join(texts)):
        data = _normalise_utf8(f" {chunk}{' ' * 8}")
        in_word = data > _LINE_END
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts = boundaries[::2] + 1
        sizes = boundaries[1::2] - boundaries[::2]
        line_breaks = np.searchsorted(starts, np.flatnonzero(data == _LINE_END))
        counts = np.diff(line_breaks, prepend=0, append=len(starts))
        line_indices.append(
            np.repeat(np.arange(len(counts), dtype=np.int32) + line_offset, counts)
        )
        hashes.append(_span_hashes(data, starts, sizes))
        line_offset += len(line_breaks)
    return np.concatenate(line_indices), np.concatenate(hashes)


def _pieces(text: str) -> Iterator[str]:
    start = 0
    while start < len(text):
        space = _SPACE.search(text, start + BLOCK_CHARS)
        end = space.end() if space else len(text)
        yield text[start:end]
        start = end


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _map_code_points(code_points: np.ndarray, alphabet: Alphabet) -> np.ndarray:
    charset = [*range(128), *np.unique(code_points[code_points > 127]).tolist()]
    lookup = np.zeros(max(charset) + 1, np.int32)
    lookup[charset] = [alphabet(chr(code_point)) for code_point in charset]
    return lookup.take(code_points)


def _normalise_utf8(text: str) -> np.ndarray:
    """Return ``text`` as lowercase UTF-8 bytes, with all separators except newlines zeroed."""
    data = np.frombuffer(bytearray(text.encode()).translate(_BYTE_CODES), np.uint8)
    non_ascii = np.flatnonzero(data > 127)
    code_points = _code_points(data[non_ascii].tobytes().decode())
    codes = _map_code_points(code_points, letters_and_digits).view(np.uint32)
    lowercased = np.where(codes > 0, codes, code_points)
    sizes = _utf8_sizes(code_points)
    if (size_changed := sizes != _utf8_sizes(lowercased)).any():
        # Some capitals (e.g. Turkish dotted I) change byte length, so cannot be lowercased in place.
        for uppercase in map(chr, np.unique(code_points[size_changed]).tolist()):
            text = text.replace(uppercase, chr(letters_and_digits(uppercase)))
        return _normalise_utf8(text)
    encoded = np.frombuffer(lowercased.tobytes().decode("utf-32-le").encode(), np.uint8)
    data[non_ascii] = encoded * np.repeat(codes > 0, sizes)
    return data


def _utf8_sizes(code_points: np.ndarray) -> np.ndarray:
    return (
        np.int8(1)
        + (code_points > 0x7F)
        + (code_points > 0x7FF)
        + (code_points > 0xFFFF)
    )


def _span_hashes(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash each span of non-zero bytes. Requires seven bytes of padding after the last span."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        unused_bits = (64 - 8 * np.minimum(remaining, 8)).view(np.uint64)
        return splitmix64(uint64_view[offsets] << unused_bits >> unused_bits)

    hashes = hash_chunks(starts, sizes)
    long_spans = np.flatnonzero(sizes > 8)
    span_idx, chunk_idx = expand_ranges(
        np.ones_like(long_spans), sizes[long_spans] - 1 >> 3
    )
    span_idx = long_spans[span_idx]
    tail_hashes = hash_chunks(
        starts[span_idx] + 8 * chunk_idx, sizes[span_idx] - 8 * chunk_idx
    )
    np.add.at(hashes, span_idx, splitmix64(tail_hashes + chunk_idx.view(np.uint64)))
    hashes[long_spans] = splitmix64(hashes[long_spans])
    return hashes
