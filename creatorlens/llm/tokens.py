"""Token ids of whole texts under a public byte-level BPE vocabulary.

Texts repeat most of their words, so each task keeps the ids of words that it
has met and runs the tokenizer on new words only. A text may be cut before
any single white-space character without changing its ids; texts where white
space is doubled, leads, trails or is unusual are tokenized whole.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from creatorlens.llm.words import split_words

#: How the vocabulary's tokenizer splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
#: Texts with one of these are tokenized whole.
_UNUSUAL = (r"<\|endoftext\|>|"
            "[\t\\x0b\\x0c\r\\x1c-\\x1f\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}"
                  "\\x{202f}\\x{205f}\\x{3000}]|[ \n][ \n]|^[ \n]|[ \n]$")
_NEWLINE = 198
#: Slots of the table of known words (20 bytes each), and ids that it may hold before it starts anew.
SLOTS, POOL = 1 << 20, 8_000_000


@lru_cache(maxsize=1)
def encoding(folder: str) -> tiktoken.Encoding:
    """The tokenizer of byte_bpe_50k in ``folder``; its special token is recognized in texts."""
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def _spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes start, start + 1, ... of every range, one range after the other."""
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


class Tokenizer:
    """Tokenizes slices of texts, remembering the ids of words between calls."""

    def __init__(self, folder: str):
        self.encoding = encoding(folder)
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(SLOTS, np.uint64)
        self.at = np.zeros(SLOTS, np.int64)
        self.length = np.zeros(SLOTS, np.int32)
        self.pool = np.zeros(POOL, np.uint16)
        self.used = 0

    def _encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, and the number of ids of each; a word may begin with a space or a newline."""
        parts, lengths = [], np.zeros(len(words), np.int64)
        spaced = np.array([w[:1] == b" " for w in words], bool)
        newline = np.array([w[:1] == b"\n" for w in words], bool)
        for chosen in (spaced, ~spaced):
            rows = np.flatnonzero(chosen)
            if not len(rows):
                continue
            joined = b"\n".join(words[r][1:] if newline[r] else words[r] for r in rows.tolist())
            ids = np.array(self.encoding.encode_ordinary(joined.decode()), np.uint16)
            breaks = np.concatenate([[-1], np.flatnonzero(ids == _NEWLINE), [len(ids)]])
            parts.append((rows, ids, breaks))
            lengths[rows] = np.diff(breaks) - 1 + newline[rows]
        starts = np.cumsum(lengths) - lengths
        out = np.full(lengths.sum(), _NEWLINE, np.uint16)
        for rows, ids, breaks in parts:
            out[_spread(starts[rows] + newline[rows], np.diff(breaks) - 1)] = ids[ids != _NEWLINE]
        return out, lengths

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and each text's offset in them; null texts are empty."""
        column = pc.fill_null(column, "")
        whole = pc.match_substring_regex(column, _UNUSUAL).to_numpy(zero_copy_only=False)
        if whole.any():
            simple = pc.if_else(pa.array(whole), "", column)
        else:
            simple = column
        words = split_words(simple, fold=False, with_gap=True)
        slot = (words.hashes & np.uint64(SLOTS - 1)).astype(np.int64)
        new = np.flatnonzero(self.known[slot] != words.hashes)
        starts, lengths, pool = self.at[slot], self.length[slot].astype(np.int64), self.pool
        if len(new):
            fresh, first, inverse = np.unique(words.hashes[new], return_index=True, return_inverse=True)
            data = words.data.tobytes()
            rows = new[first]
            ids, sizes = self._encode_words([data[a:b] for a, b in zip(words.starts[rows].tolist(),
                                                                      words.ends[rows].tolist())])
            begin = np.cumsum(sizes) - sizes
            if self.used + len(ids) > POOL:
                pool = np.concatenate([self.pool[:self.used], ids])
                starts[new], lengths[new] = self.used + begin[inverse], sizes[inverse]
                self._forget()
            else:
                self.pool[self.used: self.used + len(ids)] = ids
                starts[new], lengths[new] = self.used + begin[inverse], sizes[inverse]
                # A slot serves one word; others that fall on it are tokenized again in each slice.
                places, free = np.unique(slot[rows], return_index=True)
                open_slots = self.known[places] == 0
                places, free = places[open_slots], free[open_slots]
                self.at[places], self.length[places] = self.used + begin[free], sizes[free]
                self.known[places] = fresh[free]
                self.used += len(ids)
        ids = pool[_spread(starts, lengths)]
        reached = np.concatenate([[0], np.cumsum(lengths)])[words.first]
        if not whole.any():
            return ids, reached
        parts, sizes = [], np.diff(reached)
        for row, text in enumerate(column):
            if whole[row]:
                part = np.array(self.encoding.encode(text.as_py(), allowed_special="all"), np.uint16)
                sizes[row] = len(part)
            else:
                part = ids[reached[row]: reached[row + 1]]
            parts.append(part)
        return np.concatenate(parts), np.concatenate([[0], np.cumsum(sizes)])
