"""Token ids of whole texts, looked up word by word.

Both kinds of vocabulary used here split a text before white space that follows
a word, and between a letter or digit and the punctuation after it. A text's ids
are therefore those of its words (with the white space before them) and
punctuation in a row. Words are cut and hashed in numpy, many texts at a time,
and each Python worker remembers the ids of the words it has met.
"""

from __future__ import annotations

import os
import re

import numpy as np

from tarmac.llm.text import SPACE, mix, powers

# Spark runs a worker per core already.
os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

from tokenizers import Tokenizer

SLOTS = 1 << 21
REMEMBERED_IDS = 1 << 23
HASHED_AT_ONCE = 2_000_000
# White space beyond ASCII's, which a vocabulary may join to the white space around it.
SPACES = [*range(0x1C, 0x20), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
OTHER_SPACE = re.compile(f"[{''.join(map(chr, SPACES))}]")
# Classes of the characters below 2**16; those above count as neither.
PLANE = 1 << 16
IS_SPACE = np.zeros(PLANE, dtype=bool)
IS_SPACE[:256] = SPACE
IS_ALNUM = np.array([chr(c).isalnum() for c in range(PLANE)])
# An apostrophe stays with its word, since vocabularies join it to the letters after it.
IS_MARK = np.array([33 <= c < 127 and c != ord("'") and not chr(c).isalnum() for c in range(PLANE)])
CODES = mix(np.arange(1, PLANE + 1, dtype=np.uint64))
LOWER_CODES = CODES[[ord(low) if len(low := chr(c).lower()) == 1 else c for c in range(PLANE)]]
_open: dict[str, WordTokenizer] = {}


def cut_words(chars: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word in texts of code points, ``offsets`` saying where each text starts.

    A word is a run without white space; letters and digits at its start are a
    word of their own if punctuation follows them.
    """
    low = np.minimum(chars, PLANE - 1)
    solid = ~IS_SPACE[low]
    edge = np.zeros(len(chars) + 1, dtype=bool)
    edge[offsets] = True
    edge[1:-1] |= solid[1:] != solid[:-1]
    edges = np.flatnonzero(edge)
    kept = solid[edges[:-1]]
    starts, ends = edges[:-1][kept], edges[1:][kept]
    others = np.append(np.flatnonzero(~IS_ALNUM[low]), len(chars))
    stop = others[np.searchsorted(others, starts)]
    cut = np.flatnonzero((stop > starts) & (stop < ends) & IS_MARK[low[np.minimum(stop, len(chars) - 1)]])
    return np.insert(starts, cut + 1, stop[cut]), np.insert(ends, cut, stop[cut])


class WordTokenizer:
    """Ids as little-endian unsigned 32-bit integers, the same as the vocabulary's tokenizer gives for the whole text."""

    def __init__(self, path: str):
        self.model = Tokenizer.from_file(path)
        self.special = [t.content for t in self.model.get_added_tokens_decoder().values()]
        plain, varied = self.model.encode_batch_fast(["a b", "\nA  B "], add_special_tokens=False)
        self.is_folding = plain.ids == varied.ids
        self._forget()

    def _forget(self) -> None:
        """Each word has a choice of two slots, which hold its hash and where its ids lie in ``ids``."""
        self.hashes = np.zeros(SLOTS, dtype=np.uint64)
        self.first, self.count = np.zeros(SLOTS, dtype=np.int64), np.zeros(SLOTS, dtype=np.int64)
        self.ids, self.used = np.zeros(1 << 16, dtype="<u4"), 0

    @staticmethod
    def _slots(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (hashes % np.uint64(SLOTS)).astype(np.int64), (hashes >> np.uint64(64 - SLOTS.bit_length() + 1)).astype(np.int64)

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The slot of each word, and whether the word is there."""
        slots, others = self._slots(hashes)
        known = self.hashes[slots] == hashes
        away = np.flatnonzero(~known)
        slots[away] = others[away]
        known[away] = self.hashes[slots[away]] == hashes[away]
        return slots, known

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        for at in range(0, len(words), 20_000):
            found = [x.ids for x in self.model.encode_batch_fast(words[at : at + 20_000], add_special_tokens=False)]
            counts = np.array([len(x) for x in found])
            new = np.array([i for x in found for i in x], dtype="<u4")
            if self.used + len(new) > len(self.ids):
                self.ids = np.concatenate([self.ids[: self.used], np.zeros(self.used + len(new), dtype="<u4")])
            self.ids[self.used : self.used + len(new)] = new
            part = hashes[at : at + 20_000]
            slots, others = self._slots(part)
            slots = np.where(self.hashes[slots] == 0, slots, others)
            self.hashes[slots] = part
            self.first[slots] = self.used + np.cumsum(counts) - counts
            self.count[slots] = counts
            self.used += len(new)

    def _look_up(self, hashes: np.ndarray, text: str, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of these words in a row, and how many each word has."""
        if self.used > REMEMBERED_IDS:
            self._forget()
        slots, known = self._find(hashes)
        first, count = self.first[slots], self.count[slots]
        todo = np.flatnonzero(~known)
        while len(todo):
            one = todo[np.unique(hashes[todo], return_index=True)[1]]
            self._learn(hashes[one], [text[a:b] for a, b in zip(starts[one].tolist(), ends[one].tolist())])
            # New words that met in a slot have pushed each other out; they are learned again.
            slots, known = self._find(hashes[todo])
            first[todo], count[todo] = self.first[slots], self.count[slots]
            todo = todo[~known]
        ahead = np.cumsum(count) - count
        return self.ids[np.arange(count.sum()) + np.repeat(first - ahead, count)], count

    def encode(self, texts: list[str | None]) -> list[bytes]:
        texts = [t or "" for t in texts]
        odd = {i: t for i, t in enumerate(texts) if OTHER_SPACE.search(t) or any(s in t for s in self.special)}
        texts = ["" if i in odd else t for i, t in enumerate(texts)]
        text = "".join(texts)
        offsets = np.append(0, np.cumsum([len(t) for t in texts], dtype=np.int64))
        chars = np.frombuffer(text.encode("utf-32-le"), dtype="<u4")
        starts, ends = cut_words(chars, offsets)
        if not self.is_folding:
            starts, ends = self._with_space(starts, ends, offsets)
        ids, counts, begun = [], [], 0
        while begun < len(starts):
            until = max(begun + 1, int(np.searchsorted(ends, starts[begun] + HASHED_AT_ONCE, side="right")))
            a, b = starts[begun:until], ends[begun:until]
            found = self._look_up(self._hash(chars[a[0] : b[-1]], a - a[0], b - a[0]), text, a, b)
            ids.append(found[0])
            counts.append(found[1])
            begun = until
        data = np.concatenate([*ids, np.zeros(0, "<u4")]).astype("<u4").tobytes()
        total = np.append(0, np.cumsum(np.concatenate([*counts, np.zeros(0, np.int64)])))
        bounds = (4 * total[np.searchsorted(starts, offsets)]).astype(np.int64).tolist()
        out = [data[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        for i, found in zip(odd, self.model.encode_batch_fast(list(odd.values()), add_special_tokens=False)):
            out[i] = np.array(found.ids, dtype="<u4").tobytes()
        return out

    @staticmethod
    def _with_space(starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Words with the white space before them; white space that ends a text is a word too."""
        edge = np.zeros(offsets[-1] + 1, dtype=bool)
        edge[ends] = True
        edge[offsets] = True
        edge[0] = False
        ends = np.flatnonzero(edge)
        return np.append(0, ends[:-1])[: len(ends)], ends

    def _hash(self, chars: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of words, equal for those that a vocabulary blind to case takes for the same."""
        up, down = powers(len(chars) + 1)
        codes = (LOWER_CODES if self.is_folding else CODES)[chars % PLANE]
        if len(chars) and chars.max() >= PLANE:
            codes += mix(chars.astype(np.uint64) // PLANE)
        sums = np.zeros(len(chars) + 1, dtype=np.uint64)
        np.cumsum(codes * up[: len(chars)], dtype=np.uint64, out=sums[1:])
        return mix((sums[ends] - sums[starts]) * down[starts]) | np.uint64(1)


def tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this file, opened once per Python worker."""
    if path not in _open:
        _open[path] = WordTokenizer(path)
    return _open[path]
