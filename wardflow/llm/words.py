"""Split batches of text into words and hash them without allocating a Python object per word."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardflow.llm.ragged import lengths_to_offsets, concat_ranges

WHITE_SPACE = b" \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def _build_translation_table(separators: bytes, fold_case: bool) -> bytes:
    upper = string.ascii_uppercase.encode() if fold_case else b""
    return bytes.maketrans(separators + upper, b" " * len(separators) + upper.lower())


# Normalisation modes, as byte translation tables that map separators to spaces. Case folding is ASCII-only.
VERBATIM = _build_translation_table(WHITE_SPACE, fold_case=False)
CASELESS = _build_translation_table(WHITE_SPACE, fold_case=True)
ALPHANUMERIC = _build_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum()), fold_case=True
)

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_BYTE_PREFIX_MASKS = np.array(
    [2 ** (8 * count) - 1 for count in range(9)], dtype=np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a pseudorandom bijection on 64-bit integers."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def hash_windows(
    word_hashes: np.ndarray, window_size: int, seed: int = 0
) -> np.ndarray:
    """Hash every sliding window of ``window_size`` words by repeated doubling.

    Hash collisions are independent across seeds.
    """
    hashes = mix64(word_hashes + np.uint64(seed))
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        hashes = mix64(hashes[:-step] * _GOLDEN_RATIO + hashes[step:])
        current_size += step
    return hashes


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as offsets into a shared byte buffer.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` contains words ``offsets[t]:offsets[t + 1]``.
    In ``data``, text ``t`` begins at ``text_starts[t]`` and is followed by one space.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    text_starts: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, translation_table: bytes = VERBATIM) -> "Words":
        """Split texts into words without truncation. Null texts have no words."""
        raw = texts.cast(pa.large_binary()).fill_null(b"")
        # Pad the buffer so that an 8-byte read from any position in a text stays in bounds.
        data = np.frombuffer(
            b" ".join([*raw.to_pylist(), b" " * 8]).translate(translation_table),
            np.uint8,
        )
        boundaries = np.flatnonzero(np.diff(data != ord(" "), prepend=False))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        text_starts = lengths_to_offsets(pc.binary_length(raw).to_numpy() + 1)
        return cls(
            data, starts, ends, np.searchsorted(starts, text_starts), text_starts
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def strings(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(self.ends - self.starts)),
            pa.py_buffer(self._letters()),
        ]
        return pa.Array.from_buffers(pa.large_string(), len(self.starts), buffers)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        lengths = self.ends - self.starts
        hashes = self._chunk_hashes(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        if len(long_words):
            n_chunks = (lengths[long_words] - 1) // 8
            word_idx = np.repeat(long_words, n_chunks)
            offsets = 8 * concat_ranges(np.ones_like(n_chunks), n_chunks)
            tail_hashes = self._chunk_hashes(
                self.starts[word_idx] + offsets, lengths[word_idx] - offsets
            )
            hashes[long_words] += np.add.reduceat(
                tail_hashes, lengths_to_offsets(n_chunks)[:-1]
            )
        return hashes

    def _letters(self) -> bytes:
        return self.data.tobytes().translate(None, b" ")

    def _chunk_hashes(self, starts: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        chunks = uint64_view[starts] & _BYTE_PREFIX_MASKS[np.minimum(bytes_left, 8)]
        return mix64(mix64(chunks) + bytes_left.astype(np.uint64) * _GOLDEN_RATIO)
