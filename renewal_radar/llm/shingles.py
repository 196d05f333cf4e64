"""Sets of word shingles as sorted 64-bit hashes, one set per text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from renewal_radar.llm.text_arrays import TextSlice, mix, text_slices, word_hashes, word_spans

# Words are runs of anything but ASCII white space.
WORD_BYTE = np.ones(256, dtype=bool)
WORD_BYTE[[0x20, *range(0x09, 0x0E)]] = False

# A-Z to a-z; every other byte stays.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Odd multipliers that set the places in a shingle apart.
PLACE = np.uint64(0xD6E8FEB86659FD93)


def shingle_sets(texts: TextSlice, width: int) -> list[np.ndarray]:
    """For each text the sorted hashes of its distinct ``width``-word shingles.

    A text of fewer words has its whole word sequence as its one shingle; a text
    without words has an empty set.
    """
    data = LOWER[texts.data]
    starts, ends, first = word_spans(texts, WORD_BYTE)
    words = word_hashes(data, starts, ends)
    n = len(words) - width + 1
    grams = np.zeros(max(n, 0), dtype=np.uint64)
    for k in range(width if n > 0 else 0):
        grams = grams * PLACE + words[k : k + n]
    grams = mix(grams)
    sets = []
    for low, high in zip(first[:-1].tolist(), first[1:].tolist()):
        if high - low >= width:
            found = np.sort(grams[low : high - width + 1])
            keep = np.empty(len(found), dtype=bool)
            keep[0] = True
            np.not_equal(found[1:], found[:-1], out=keep[1:])
            sets.append(found[keep])
        elif high > low:
            whole = np.zeros(1, dtype=np.uint64)
            for word in words[low:high]:
                whole = whole * PLACE + word
            sets.append(mix(whole + np.uint64(high - low)))
        else:
            sets.append(np.empty(0, dtype=np.uint64))
    return sets


def shingle_sets_of(column: pa.Array, width: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """The shingle sets of a string column, slice by slice, each with the row where it begins."""
    for texts in text_slices(column):
        yield texts.first, shingle_sets(texts, width)
