"""Vectorized word tokenization and hashing that avoids creating a Python object per word."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from opsflow.llm.arrays import positions_within_lists, run_starts, splitmix64

# Non-ASCII punctuation and spaces: the Latin-1, general, ideographic and full-width ranges.
UNICODE_PUNCTUATION_PATTERN = r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}]"
PUNCTUATION_TO_SPACE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
)
KARP_RABIN_BASE = 0x9E3779B97F4A7C15
LONG_WORD_BYTES = 32
SLICE_BYTES = 1 << 20


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at document boundaries into slices of about 1 MB of `text`."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
        starts = run_starts((np.cumsum(sizes) - sizes) // SLICE_BYTES)
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


class TokenizedTexts:
    """A batch of tokenized texts stored in one contiguous buffer.

    Word `i` is `data[starts[i]:ends[i]]`, and text `t` has `counts[t]` words starting at
    `offsets[t]`. Words are split on ASCII whitespace. If `folded` is set, texts are lowercased and
    also split on punctuation, with character offsets preserved.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray, folded: bool = False):
        if folded:
            texts = pc.replace_substring_regex(
                pc.utf8_lower(texts), UNICODE_PUNCTUATION_PATTERN, " "
            )
        encoded_texts = texts.cast(pa.large_binary()).to_pylist()
        # Pad the buffer so that the last word can be read in full 8-byte chunks.
        data = b" ".join([b"", *encoded_texts, b" " * 8])
        self.data = data.translate(PUNCTUATION_TO_SPACE) if folded else data
        byte_values = np.frombuffer(self.data, np.uint8)
        is_space = (byte_values == 32) | ((byte_values >= 9) & (byte_values <= 13))
        boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.text_starts = np.cumsum(
            [1, *(len(encoded) + 1 for encoded in encoded_texts)]
        )
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each word."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = lengths.astype(np.uint64) * np.uint64(KARP_RABIN_BASE)
        pending = np.arange(len(lengths))
        for offset in range(0, LONG_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            excess_bits = (8 * np.maximum(8 - remaining_bytes, 0)).astype(np.uint64)
            chunk = uint64_view[self.starts[pending] + offset] << excess_bits
            hashes[pending] = splitmix64(hashes[pending] ^ chunk)
            pending = pending[remaining_bytes > 8]
        for word_idx in pending:
            hashes[word_idx] = xxh64_intdigest(
                self.data[self.starts[word_idx] : self.ends[word_idx]]
            )
        return hashes

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each `length`-word window within a text."""
        counts = np.maximum(self.counts - length + 1, 0)
        text_idx = np.repeat(np.arange(len(counts)), counts)
        return text_idx, self.offsets[text_idx] + positions_within_lists(counts)

    def character_spans(self, text: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of one text's words, in code points."""
        start, end = self.text_starts[text : text + 2]
        byte_values = np.frombuffer(self.data[start:end], np.uint8)
        char_offsets = np.cumsum((byte_values & 0xC0) != 0x80) - 1
        word_slice = slice(*self.offsets[text : text + 2])
        return (
            char_offsets[self.starts[word_slice] - start],
            char_offsets[self.ends[word_slice] - start],
        )


def compute_rolling_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Return the polynomial hash of each `length`-value window, in time independent of `length`."""
    n_windows = len(hashes) - length + 1
    if n_windows <= 0:
        return np.empty(0, np.uint64)
    inverse = pow(KARP_RABIN_BASE, -1, 1 << 64)
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    powers = np.cumprod(np.full(len(hashes), KARP_RABIN_BASE, np.uint64))
    np.cumsum(hashes * powers, out=prefix_sums[1:])
    return (prefix_sums[length:] - prefix_sums[:n_windows]) * np.cumprod(
        np.full(n_windows, inverse, np.uint64)
    )
