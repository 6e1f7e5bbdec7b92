"""Vectorised word splitting and hashing for text batches, avoiding a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_PREFIX_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
_LONG_WORD_BYTES = 64


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finaliser."""
    values = values.view(np.uint64)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


@dataclass(frozen=True)
class Words:
    """Word offsets into a shared byte buffer.

    Word `w` is `data[starts[w]:ends[w]]`, and text `t` contains words `bounds[t]:bounds[t+1]`.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, processing eight bytes at a time."""
        lanes = self._lanes()
        lengths = self.ends - self.starts
        first_lane = lanes[self.starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(
            first_lane ^ lengths.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            lane = (
                lanes[self.starts[pending] + offset]
                & _PREFIX_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ lane)
            pending = pending[remaining > 8]
        for i in pending:
            hashes[i] = xxhash.xxh64_intdigest(self.data[self.starts[i] : self.ends[i]])
        return hashes

    def endings(self, suffix_length: int) -> np.ndarray:
        """Hash the last `suffix_length` bytes of each word. `suffix_length` must be at most 8."""
        lengths = np.minimum(self.ends - self.starts, suffix_length)
        return mix64(self._lanes()[self.ends - lengths] & _PREFIX_BYTE_MASKS[lengths])

    def _lanes(self) -> np.ndarray:
        """Return the eight bytes starting at each offset as a little-endian uint64."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data), "<u8", padded, strides=(1,))


def split_on_whitespace(texts: pa.Array) -> Words:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    data, offsets = _to_byte_buffer(pc.ascii_lower(texts))
    return _words_from_mask(
        data, offsets, (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    )


def split_on_punctuation(texts: pa.Array) -> Words:
    """Split into lowercase alphanumeric words, so case and punctuation are ignored."""
    data, offsets = _to_byte_buffer(pc.utf8_lower(texts))
    word_mask = (data >= 0x80) | (data - ord("a") < 26) | (data - ord("0") < 10)
    # The UTF-8 lead byte is C2 for Latin-1 symbols, and E2 for quotes, dashes and other symbols.
    for lead, size in ((0xC2, 2), (0xE2, 3)):
        word_mask.put(
            np.flatnonzero(data == lead)[:, None] + np.arange(size), False, mode="clip"
        )
    return _words_from_mask(data, offsets, word_mask)


def _to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one byte buffer of all texts, each followed by a space, and their offsets."""
    padded = pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", " ")
    offsets = np.frombuffer(padded.buffers()[1], np.int32, len(padded) + 1)
    return np.frombuffer(padded.buffers()[2], np.uint8, offsets[-1]), offsets


def _words_from_mask(
    data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
) -> Words:
    starts, ends = (
        np.flatnonzero(np.diff(word_mask, prepend=False)).reshape(-1, 2).T.copy()
    )
    return Words(data, starts, ends, np.searchsorted(starts, offsets))
