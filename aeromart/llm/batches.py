"""NumPy utilities for Arrow record batches: slicing, raw text bytes, word tokenization and hashing."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into about ``slice_bytes`` of non-null ``text`` each, to limit memory use."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).to_numpy()
        starts = np.flatnonzero(
            np.diff((np.cumsum(lengths) - lengths) // slice_bytes, prepend=-1)
        )
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def concat_text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Concatenate texts into a UTF-8 buffer and return it with their boundary offsets.

    Each text is preceded by a space, and the buffer is padded with eight trailing spaces.
    """
    encoded = texts.cast(pa.large_binary()).to_pylist()
    return b" ".join([b"", *encoded, b" " * 7]), lengths_to_offsets(
        [len(text) + 1 for text in encoded]
    )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def build_list_array(
    values: np.ndarray, lengths: Sequence[int] | np.ndarray
) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _HASH_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _HASH_MULTIPLIERS[1]
    return values ^ (values >> 31)


class Words:
    """The words in an array of texts, in order, split on the bytes in ``separators``, which must include the space."""

    def __init__(self, texts: pa.Array, separators: bytes):
        self._data, text_offsets = concat_text_bytes(texts)
        is_word_byte = np.frombuffer(
            self._data.translate(bytes(byte not in separators for byte in range(256))),
            bool,
        )
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        self._eight_bytes_at = np.ndarray(
            len(self._data) - 7, "<u8", self._data, strides=1
        )
        self._starts = boundaries[::2] + 1
        self.lengths = boundaries[1::2] - boundaries[::2]
        self.per_text = np.diff(np.searchsorted(self._starts, text_offsets))
        self._heads = self._read(self._starts, self.lengths)

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.per_text)), self.per_text)

    def spellings(self, indices: np.ndarray) -> list[bytes]:
        """Return the bytes of the words at the given indices."""
        spans = zip(self._starts[indices].tolist(), self.lengths[indices].tolist())
        return [self._data[start : start + length] for start, length in spans]

    def beginnings(self, length: int) -> np.ndarray:
        """Return each word's prefix of ``length`` bytes (at most eight), packed into an integer."""
        return self._heads & _LOW_BYTE_MASKS[length]

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, processing it in eight-byte chunks."""
        hashes = mix_hash64(
            self._heads + self.lengths.view(np.uint64) * GOLDEN_RATIO_64
        )
        long_word_idx = np.flatnonzero(self.lengths > 8)
        chunk_counts = (self.lengths[long_word_idx] - 1) // 8
        chunk_starts = lengths_to_offsets(chunk_counts)[:-1]
        word_idx = np.repeat(long_word_idx, chunk_counts)
        byte_offsets = 8 * (
            np.arange(1, len(word_idx) + 1) - np.repeat(chunk_starts, chunk_counts)
        )
        tail_chunks = self._read(
            self._starts[word_idx] + byte_offsets, self.lengths[word_idx] - byte_offsets
        )
        hashes[long_word_idx] = np.add.reduceat(
            mix_hash64(
                tail_chunks
                ^ mix_hash64(hashes[word_idx] + byte_offsets.view(np.uint64))
            ),
            chunk_starts,
        )
        return hashes

    def _read(self, offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        return (
            self._eight_bytes_at[offsets]
            & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
