"""Token ids of whole texts from a tokenizer that never looks across white space.

Most words of a corpus repeat, so each distinct word is encoded once and texts are put
together from the ids of their words. The result is the same as encoding whole texts.
"""

from __future__ import annotations

import functools
import os
import re
from array import array
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa

from renewal_radar.llm.shingles import LOWER
from renewal_radar.llm.text_arrays import SLICE_BYTES, TextSlice, text_slices, word_hashes, word_spans

#: Words whose ids a worker remembers; beyond that, those not met again for as many new words are forgotten.
MOST_WORDS = 300_000

#: A worker remembers the number of ids of up to 2**SIZE_BITS words, each at the place that its hash names.
SIZE_BITS = 20

#: Bytes of text that are worked on at once.
SLICE = 2 << 20
#: How special tokens begin.
SPECIAL = b"<|"

# Words are runs of anything but spaces and line feeds.
WORD_BYTE = np.ones(256, dtype=bool)
WORD_BYTE[[0x20, 0x0A]] = False

# ASCII marks that a word can end with. An apostrophe may belong to the letters after it, so it isn't one.
END_MARKS = bytes(c for c in range(33, 127) if not chr(c).isalnum() and c != ord("'"))
PLAIN = re.compile(b"([a-z]+)([" + re.escape(END_MARKS) + b"]*)").fullmatch
END_MARK = np.isin(np.arange(256), list(END_MARKS))
LETTER_OR_DIGIT = np.isin(np.arange(256), list(b"abcdefghijklmnopqrstuvwxyz0123456789"))


def stem_ends(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where the marks at the end of each word begin, if they follow a letter a-z or a digit, else the word's end."""
    last = np.arange(len(data), dtype=np.int32 if len(data) < 2**31 else np.int64)
    last[END_MARK[data]] = 0
    np.maximum.accumulate(last, out=last)
    last = last[ends - 1]
    return np.where((last >= starts) & LETTER_OR_DIGIT[data[last]], last + 1, ends)


class PreparedLetters(dict):
    """How a tokenizer writes each letter for its model, by the letter's code; a space if it splits words there."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer

    def __missing__(self, code: int) -> str:
        word = self.tokenizer.normalizer.normalize_str(f"a{chr(code)}a")
        pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(word)
        self[code] = pieces[0][0][1:-1] if len(pieces) == 1 else " "
        return self[code]


@functools.cache
def word_encoder(path: str) -> WordEncoder:
    """The encoder for a tokenizer file, one per worker process."""
    return WordEncoder(path)


class WordEncoder:
    """Encodes texts with a tokenizers file that lower-cases and splits at white space and at changes between letters and marks."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.letters = PreparedLetters(self.tokenizer)
        self.words: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        self.hashes = np.zeros(1 << SIZE_BITS, dtype=np.uint64)
        self.sizes = np.zeros(1 << SIZE_BITS, dtype=np.int32)

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _letters(self, words: list[str]) -> list[bytes]:
        """Words of letters only are one piece each for the tokenizer's model; plain a-z needs no preparation."""
        split, prepared = self.tokenizer.model.tokenize, [w if w.isascii() else self._prepared(w) for w in words]
        return [array("I", [t.id for t in split(p)]).tobytes() if p else self._whole([w])[0] for w, p in zip(words, prepared)]

    def _prepared(self, word: str) -> str:
        """A word of letters as the tokenizer's model gets it; empty if it isn't one piece of letters for the tokenizer."""
        piece = word.translate(self.letters) if is_normalized("NFC", word) else " "
        return "" if " " in piece else piece

    def _ends(self, marks: bytes) -> bytes:
        """The ids of marks at the end of a word."""
        if marks not in self.words:
            self.words[marks] = self._whole([marks.decode()])[0]
        return self.words[marks]

    def _learn(self, new: set[bytes]) -> None:
        """Put the ids of new words into ``words``."""
        words, older, split = self.words, self.older, self.tokenizer.model.tokenize
        rest = set()
        for word in new:
            ids = older.get(word)
            if ids is None and (parts := PLAIN(word)):
                stem, marks = parts.groups()
                ids = words.get(stem) or older.get(stem)
                if ids is None:
                    ids = words[stem] = array("I", [t.id for t in split(stem.decode())]).tobytes()
                if marks:
                    ids += self._ends(marks)
            if ids is None:
                rest.add(word)
            else:
                words[word] = ids
        if rest:
            words.update(self._others({w for w in rest if w not in words}))

    def _others(self, new: set[bytes]) -> dict[bytes, bytes]:
        """The ids of words with letters outside a-z, digits, or marks before letters, and of their parts."""
        stems, ends = {}, {}
        for word in new:
            stem = word.rstrip(END_MARKS)
            if len(stem) < len(word) and stem and stem.decode()[-1].isalnum():
                stems[word], ends[word] = stem, word[len(stem) :]
        simple = {w for w in new if w not in stems} | {*stems.values(), *ends.values()}
        words = {w: ids for w in simple if (ids := self.words.get(w) or self.older.get(w))}
        simple = {w: w.decode() for w in simple if w not in words}
        letters = [w for w, text in simple.items() if text.isalpha()]
        other = [w for w, text in simple.items() if not text.isalpha()]
        words.update(zip(letters, self._letters([simple[w] for w in letters])))
        words.update(zip(other, self._whole([simple[w] for w in other]) if other else ()))
        words.update((w, words[stem] + words[ends[w]]) for w, stem in stems.items())
        return words

    def _slices(self, column: pa.Array, size: int = SLICE) -> Iterator[TextSlice]:
        """The texts in slices; a long text comes in several slices with the same ``first``, cut at spaces."""
        for texts in text_slices(column, size):
            if len(texts.data) <= 2 * size or len(texts) > 1 or SPECIAL in texts.data.tobytes():
                yield texts
                continue
            cuts = [0]
            while cuts[-1] < len(texts.data):
                gaps = np.flatnonzero(~WORD_BYTE[texts.data[cuts[-1] + size : cuts[-1] + 2 * size]])
                cuts.append(cuts[-1] + size + int(gaps[0]) if len(gaps) else len(texts.data))
            for low, high in zip(cuts, cuts[1:]):
                yield TextSlice(texts.first, texts.data[low:high], np.array([0, high - low]))

    def _numbered(self, texts: TextSlice) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """The ids of each different word of a slice, the number of the word at each place, and where each text begins."""
        data = LOWER[texts.data]
        starts, ends, first = word_spans(texts, WORD_BYTE)
        _, place, number = np.unique(word_hashes(data, starts, ends), return_index=True, return_inverse=True)
        raw = data.tobytes()
        different = [raw[a:b] for a, b in zip(starts[place].tolist(), ends[place].tolist())]
        if len(self.words) > MOST_WORDS:
            self.older, self.words = self.words, {}
        self._learn({w for w in different if w not in self.words})
        return list(map(self.words.__getitem__, different)), number, first

    def _special(self, texts: TextSlice) -> Iterator[tuple[int, bytes]]:
        """Texts that may hold a special token, which is found in the text as it is, with their ids."""
        data = texts.data.tobytes()
        if SPECIAL in data:
            for k, (low, high) in enumerate(zip(texts.bounds[:-1].tolist(), texts.bounds[1:].tolist())):
                if SPECIAL in data[low:high]:
                    yield k, self._whole([data[low:high].decode()])[0]

    def _sizes(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The number of ids of each word; only words that aren't remembered are encoded."""
        hashes = word_hashes(data, starts, ends)
        slots = (hashes >> np.uint64(64 - SIZE_BITS)).astype(np.int64)
        sizes = self.sizes[slots]
        new = np.flatnonzero(self.hashes[slots] != hashes)
        if len(new):
            different, place, number = np.unique(hashes[new], return_index=True, return_inverse=True)
            raw, place = data.tobytes(), new[place]
            words = [raw[a:b] for a, b in zip(starts[place].tolist(), ends[place].tolist())]
            others, split = self._others({w for w in words if not w.isalpha()}), self.tokenizer.model.tokenize
            counts = np.array([len(split(w.decode())) if w.isalpha() else len(others[w]) // 4 for w in words], dtype=np.int32)
            sizes[new] = counts[number]
            self.hashes[slots[place]], self.sizes[slots[place]] = different, counts
        return sizes

    def lengths(self, column: pa.Array) -> np.ndarray:
        """The number of ids of each text; null has none."""
        found = np.zeros(len(column), dtype=np.int64)
        for texts in self._slices(column, SLICE_BYTES):
            data = LOWER[texts.data]
            starts, ends, first = word_spans(texts, WORD_BYTE)
            stems = stem_ends(data, starts, ends)
            marked = np.flatnonzero(stems < ends)
            sizes = self._sizes(data, np.r_[starts, stems[marked]], np.r_[stems, ends[marked]])
            sizes[marked] += sizes[len(starts) :]
            counts = np.diff(np.r_[0, np.cumsum(sizes[: len(starts)], dtype=np.int64)][first])
            for k, whole in self._special(texts):
                counts[k] = len(whole) // 4
            found[texts.first : texts.first + len(texts)] += counts
        return found

    def encode(self, column: pa.Array) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; null is empty."""
        found = [b""] * len(column)
        for texts in self._slices(column):
            ids, number, first = self._numbered(texts)
            sizes = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids)) // 4
            begins, counts = (np.cumsum(sizes) - sizes)[number], sizes[number]
            ends = np.cumsum(counts)
            places = np.arange(counts.sum()) + np.repeat(begins - ends + counts, counts)
            every = np.frombuffer(b"".join(ids), dtype=np.uint32)[places].tobytes()
            cuts = (4 * np.r_[0, ends][first]).tolist()
            encoded = [every[a:b] for a, b in zip(cuts, cuts[1:])]
            for k, whole in self._special(texts):
                encoded[k] = whole
            for k, part in enumerate(encoded, texts.first):
                found[k] = found[k] + part if found[k] else part
        return found
