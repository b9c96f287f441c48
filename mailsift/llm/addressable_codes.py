"""Directly addressable codes (DACs): variable-length integer encoding with random access.

Level 0 holds the lowest bits of every value, level 1 the next bits of the values that need more,
and so on. Every level but the last has a continuation bitmap, and a value's index in the next
level is its rank: the number of set bits before its own. A rank directory stores the rank of
every 512th value. See Brisaboa, Ladra and Navarro, "DACs: bringing direct access to
variable-length codes" (2013).

The encoding is an array of 64-bit words: the number of levels; each level's chunk width and
count; then each level's chunks, bitmap and directory. Chunks and continuation flags are packed
least significant bit first, and no chunk crosses a word boundary.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from mailsift.llm.arrays import sizes_to_offsets

WORD = np.dtype("<u8")

# Returns the encoded words in the range [start, stop).
FetchWords = Callable[[int, int], np.ndarray]

_WORDS_PER_RANK_BLOCK = 8
_BITS_PER_FLAG = 1 + 1 / _WORDS_PER_RANK_BLOCK
_WORDS_PER_BATCH = 1 << 12


def optimal_chunk_widths(values: np.ndarray) -> list[int]:
    """Return the chunk widths that minimise the encoded size, lowest level first."""
    max_bits = max(int(values.max(initial=0)).bit_length(), 1)
    best: dict[int, tuple[float, list[int]]] = {max_bits: (0, [])}
    for low in reversed(range(max_bits)):
        num_values = np.count_nonzero(values >= 1 << low) if low else len(values)
        candidates = []
        for high in range(low + 1, max_bits + 1):
            bits = 64 / (64 // (high - low)) + _BITS_PER_FLAG * (high < max_bits)
            candidates.append(
                (num_values * bits + best[high][0], [high - low, *best[high][1]])
            )
        best[low] = min(candidates)
    return best[0][1]


def encode(values: np.ndarray, widths: Sequence[int] | None = None) -> np.ndarray:
    """Encode unsigned 32-bit values, using the optimal chunk widths by default."""
    widths = widths or optimal_chunk_widths(values)
    if int(values.max(initial=0)) >> sum(widths):
        raise ValueError(f"chunks of {widths} bits cannot hold {values.max()}")
    header, sections = [len(widths)], []
    for level, width in enumerate(widths, start=1):
        header += [width, len(values)]
        sections.append(_pack_bits(values, width))
        if level < len(widths):
            has_more_bits = values >= 1 << width
            flags = np.packbits(has_more_bits, bitorder="little")
            bitmap = np.pad(
                flags, (0, 8 * _bitmap_word_count(len(values)) - len(flags))
            ).view(WORD)
            sections += [
                bitmap,
                sizes_to_offsets(np.bitwise_count(bitmap))[:-1:_WORDS_PER_RANK_BLOCK],
            ]
            values = values.compress(has_more_bits) >> width
    return np.concatenate([header, *sections], dtype=WORD, casting="unsafe")


@dataclass(frozen=True)
class _Level:
    """A level's chunk width and the word offsets of its three sections."""

    width: int
    chunks: int
    bitmap: int
    directory: int


class DirectlyAddressableCodes:
    """Random-access DAC reader that loads only the words it needs through ``fetch``."""

    def __init__(self, fetch: FetchWords):
        self._fetch, self._levels = fetch, []
        offset = 1 + 2 * int(fetch(0, 1)[0])
        level_headers = fetch(1, offset).reshape(-1, 2).tolist()
        self._count = level_headers[0][1]
        for width, count in level_headers:
            bitmap_offset = offset + -(-count // (64 // width))
            directory_offset = bitmap_offset + _bitmap_word_count(count)
            self._levels.append(_Level(width, offset, bitmap_offset, directory_offset))
            offset = directory_offset + -(
                -_bitmap_word_count(count) // _WORDS_PER_RANK_BLOCK
            )

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, index: int) -> int:
        return int(self.read(index, index + 1)[0])

    def read(self, start: int, stop: int) -> np.ndarray:
        """Decode the values in ``[start, stop)`` using one rank query per level."""
        if not 0 <= start <= stop <= len(self):
            raise IndexError(f"{start} to {stop} is not within {len(self)} values")
        return self._read(0, int(start), int(stop))

    def _read(self, depth: int, start: int, stop: int) -> np.ndarray:
        level = self._levels[depth]
        per_word = 64 // level.width
        words = self._fetch(
            level.chunks + start // per_word, level.chunks + -(-stop // per_word)
        )
        values = _unpack_bits(words, level.width)[start % per_word :][: stop - start]
        if depth + 1 == len(self._levels):
            return values
        block, bit_offset = divmod(start, 64 * _WORDS_PER_RANK_BLOCK)
        words = self._fetch(
            level.bitmap + block * _WORDS_PER_RANK_BLOCK, level.bitmap + stop // 64 + 1
        )
        flags = np.unpackbits(words.view(np.uint8), bitorder="little").view(bool)
        continuing = np.flatnonzero(flags[bit_offset:][: stop - start])
        if len(continuing):
            rank = int(
                self._fetch(level.directory + block, level.directory + block + 1)[0]
            )
            rank += int(np.count_nonzero(flags[:bit_offset]))
            values[continuing] |= (
                self._read(depth + 1, rank, rank + len(continuing)) << level.width
            )
        return values


def _bitmap_word_count(count: int) -> int:
    return count // 64 + 1


def _pack_bits(values: np.ndarray, width: int) -> np.ndarray:
    per_word = 64 // width
    words = np.zeros(-(-len(values) // per_word), WORD)
    for start in range(0, len(words), _WORDS_PER_BATCH):
        chunks = values[start * per_word :][: _WORDS_PER_BATCH * per_word].astype(WORD)
        chunks &= (1 << width) - 1
        for lane in range(per_word):
            lane_chunks = chunks[lane::per_word]
            words[start : start + len(lane_chunks)] |= lane_chunks << lane * width
    return words


def _unpack_bits(words: np.ndarray, width: int) -> np.ndarray:
    chunks = np.empty((len(words), 64 // width), np.uint32)
    for lane in range(chunks.shape[1]):
        chunks[:, lane] = words >> lane * width
    chunks &= (1 << width) - 1
    return chunks.ravel()
