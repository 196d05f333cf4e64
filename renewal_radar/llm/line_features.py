"""What a line of text looks like: a few measures per line, each cut into numbered bands."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from renewal_radar.llm.text_arrays import TextSlice, word_hashes, word_spans


def _bytes_of(chars: str) -> np.ndarray:
    table = np.zeros(256, dtype=np.uint8)
    table[list(chars.encode())] = 1
    return table


UPPER = _bytes_of("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
LETTER = UPPER + _bytes_of("abcdefghijklmnopqrstuvwxyz")
DIGIT = _bytes_of("0123456789")
PROSE_MARK = _bytes_of(".,;:?'\"()-")
SYMBOL = _bytes_of("!#$%&*+/<=>@[\\]^_`{|}~")
WIDE = np.zeros(256, dtype=np.uint8)
WIDE[128:] = 1
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

SHARES = (0.002, 0.01, 0.03, 0.08, 0.2, 0.5, 0.9)
#: Upper limits of the bands of each measure.
BANDS = {
    "upper-case share of letters": SHARES,
    "symbols per byte": SHARES,
    "prose marks per word": SHARES,
    "digits per byte": SHARES,
    "words without a letter": SHARES,
    "symbols after symbols per byte": SHARES,
    "bytes per word": (2.5, 3.5, 4.5, 5.5, 7.0, 9.0, 12.0),
    "words equal to the word before": SHARES,
    "words in the line": (1.5, 3.5, 7.5, 15.5, 31.5, 63.5, 127.5),
    "bytes beyond ASCII per byte": SHARES,
    "ends without a prose mark": (0.5,),
    "line seen before in the text": (0.5,),
}
WIDTH = 8


@dataclass
class Lines:
    """The lines with at least one word: their text's index, length in bytes and band per measure."""

    text: np.ndarray
    size: np.ndarray
    bands: np.ndarray


def lines_of(texts: TextSlice) -> Lines:
    """Measure every line of the texts that has a word."""
    data = texts.data
    none = Lines(np.empty(0, np.int64), np.empty(0, np.int64), np.empty((0, len(BANDS)), np.uint8))
    if not len(data):
        return none
    starts, ends, _ = word_spans(texts, NOT_SPACE)
    if not len(starts):
        return none
    begins = np.unique(np.concatenate([texts.bounds[:-1], np.flatnonzero(data == 10) + 1]))
    begins = begins[begins < len(data)]
    line_of_word = np.searchsorted(begins, starts, side="right") - 1
    used, first, words = np.unique(line_of_word, return_index=True, return_counts=True)
    low, high = starts[first], ends[first + words - 1]
    size = high - low

    def total(table: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(data) + 1, dtype=np.int32 if len(data) < 2**31 else np.int64)
        np.cumsum(table[data], out=sums[1:], dtype=sums.dtype)
        return sums[high] - sums[low], sums

    upper, _ = total(UPPER)
    letters, letter_sums = total(LETTER + WIDE)
    symbols, symbol_sums = total(SYMBOL)
    symbol = SYMBOL[data]
    run_sums = np.zeros(len(data) + 1, dtype=symbol_sums.dtype)
    np.cumsum(symbol[1:] & symbol[:-1], out=run_sums[2:], dtype=run_sums.dtype)
    hashes = word_hashes(data, starts, ends)
    again = np.zeros(len(starts), dtype=np.int64)
    again[1:] = (hashes[1:] == hashes[:-1]) & (line_of_word[1:] == line_of_word[:-1])
    bare = letter_sums[ends] == letter_sums[starts]
    text = np.searchsorted(texts.bounds, low, side="right") - 1
    place = np.arange(len(starts), dtype=np.uint64) - np.repeat(first, words).astype(np.uint64)
    line_hash = np.add.reduceat(hashes * (2 * place + np.uint64(1)), first)
    order = np.lexsort((line_hash, text))
    seen = np.zeros(len(used), dtype=bool)
    seen[order[1:]] = (line_hash[order[1:]] == line_hash[order[:-1]]) & (text[order[1:]] == text[order[:-1]])
    measures = (
        upper / np.maximum(letters, 1),
        symbols / size,
        total(PROSE_MARK)[0] / words,
        total(DIGIT)[0] / size,
        np.add.reduceat(bare.astype(np.int64), first) / words,
        (run_sums[high] - run_sums[low]) / size,
        size / words,
        np.add.reduceat(again, first) / words,
        words,
        total(WIDE)[0] / size,
        1 - PROSE_MARK[data[high - 1]],
        seen,
    )
    bands = np.stack([np.searchsorted(limits, m, side="right") for limits, m in zip(BANDS.values(), measures)], axis=1)
    return Lines(text, size, bands.astype(np.uint8))
