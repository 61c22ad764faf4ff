"""Byte-level BPE: whole texts to token ids and back, as a public tokenizer file defines it.

A text is split into words, and each different word is merged once per task.
A word is one contiguous row of parts with one of the ranks of neighbouring
parts: the lowest rank is sought, the boundary there is deleted, and the ranks
beside it are refreshed, until no neighbours merge. Words of one length go
through these steps together, as rows of one array. Words above ``LONGEST``
bytes keep their ranks in a heap, so that their time stays nearly linear.
"""

from __future__ import annotations

import heapq
import json
import os
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StringType, StructField, StructType
from tokenizers import Tokenizer

from creatorlens.llm.words import slices
from creatorlens.session import configure

#: How byte-level tokenizers split a text into words.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Characters outside these ranges may be letters in one version of Unicode only; the tokenizer's own splitter decides.
UNSETTLED = regex.compile(r"[^\x00-\u0557\u2000-\u206f\u3000-\u3096\u30a0-\u30fe\u4e00-\u9fa5\uac00-\ud7a3\uff01-\uff5e"
                          r"\U0001f300-\U0001f64f]")
#: Bytes of a word that is merged by scanning, at most.
LONGEST = 48
#: Words whose ids a task remembers, at most; then it starts anew.
REMEMBERED = 500_000
#: Bytes of text that are encoded at once.
TOGETHER = 2_000_000
_NONE = np.int32(np.iinfo(np.int32).max)


def _byte_letters() -> dict[str, int]:
    """The character that stands for each byte in tokenizer files: printable bytes for themselves, others from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class Vocabulary:
    """The tables of a byte-level BPE file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model, letters = content["model"], _byte_letters()
        ids = model["vocab"]
        self.bytes = [b""] * (1 + max([*ids.values(), *(t["id"] for t in content["added_tokens"])]))
        for token, number in ids.items():
            self.bytes[number] = bytes(letters[c] for c in token)
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        for token, number in self.special.items():
            self.bytes[number] = token.encode()
        names = sorted(self.special, key=len, reverse=True)
        self.specials = regex.compile("|".join(map(regex.escape, names))) if names else None
        self.of_byte = np.zeros(256, np.int32)
        for letter, byte in letters.items():
            self.of_byte[byte] = ids[letter]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = np.append(keys[order], np.iinfo(np.int64).max), np.append(order.astype(np.int32), _NONE)
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int32)
        self.splitter = Tokenizer.from_file(path).pre_tokenizer

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of merging each pair of parts; the largest number if they don't merge."""
        keys = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.keys, keys)
        return np.where(self.keys[at] == keys, self.ranks[at], _NONE)

    def split(self, text: str) -> list[str]:
        if UNSETTLED.search(text):
            return [text[a:b] for _, (a, b) in self.splitter.pre_tokenize_str(text)]
        return SPLIT.findall(text)


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def merge_words(words: np.ndarray, vocab: Vocabulary) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows and ids of words of one length, given as rows of bytes, in groups with equally many ids."""
    rows, parts = np.arange(len(words)), vocab.of_byte[words]
    ranks = vocab.rank(parts[:, :-1], parts[:, 1:])
    while ranks.shape[1]:
        at = ranks.argmin(axis=1)
        least = ranks[np.arange(len(at)), at]
        done = least == _NONE
        if done.any():
            yield rows[done], parts[done]
            rows, parts, ranks, at, least = (x[~done] for x in (rows, parts, ranks, at, least))
            if not len(rows):
                return
        # Every row loses one boundary, so the rows stay equally long.
        line = np.arange(len(rows))
        parts[line, at] = vocab.merged[least]
        keep = np.ones(parts.shape, bool)
        keep[line, at + 1] = False
        parts = parts[keep].reshape(len(rows), -1)
        keep = np.ones(ranks.shape, bool)
        keep[line, at] = False
        ranks = ranks[keep].reshape(len(rows), -1)
        for rank, has in ((at - 1, at > 0), (at, at < ranks.shape[1])):
            line, place = np.flatnonzero(has), rank[has]
            ranks[line, place] = vocab.rank(parts[line, place], parts[line, place + 1])
    yield rows, parts


def merge_long(word: bytes, vocab: Vocabulary) -> np.ndarray:
    """The ids of one word of any length, its ranks in a heap."""
    parts = vocab.of_byte[np.frombuffer(word, np.uint8)]
    first = vocab.rank(parts[:-1], parts[1:])
    heap = [(int(first[k]), k) for k in np.flatnonzero(first != _NONE).tolist()]
    heapq.heapify(heap)
    ids, after, before = parts.tolist(), list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
    known: dict[tuple[int, int], int] = {}
    current = {k: rank for rank, k in heap}

    def refresh(left: int) -> None:
        if after[left] >= len(ids):
            current.pop(left, None)
            return
        pair = ids[left], ids[after[left]]
        if pair not in known:
            known[pair] = int(vocab.rank(np.array(pair[:1]), np.array(pair[1:]))[0])
        current[left] = known[pair]
        if known[pair] != _NONE:
            heapq.heappush(heap, (known[pair], left))

    while heap:
        rank, left = heapq.heappop(heap)
        if current.get(left) != rank:
            continue
        gone = after[left]
        ids[left], ids[gone] = int(vocab.merged[rank]), -1
        current.pop(gone, None)
        after[left] = after[gone]
        if after[gone] < len(ids):
            before[after[gone]] = left
        refresh(left)
        if before[left] >= 0:
            refresh(before[left])
    found = np.array(ids, np.int64)
    return found[found >= 0]


class Encoder:
    """Encodes texts, remembering the ids of words between calls."""

    def __init__(self, vocab: Vocabulary):
        self.vocab = vocab
        self.known: dict[str, bytes] = {}

    def _learn(self, words: Iterable[str]) -> None:
        by_length = defaultdict(list)
        for word in words:
            data = word.encode()
            if len(data) > LONGEST:
                self.known[word] = merge_long(data, self.vocab).astype("<u4").tobytes()
            else:
                by_length[len(data)].append((word, data))
        for length, group in by_length.items():
            names = [word for word, _ in group]
            table = np.frombuffer(b"".join(data for _, data in group), np.uint8).reshape(-1, length)
            for rows, ids in merge_words(table, self.vocab):
                data, size = ids.astype("<u4").tobytes(), 4 * ids.shape[1]
                for k, row in enumerate(rows.tolist()):
                    self.known[names[row]] = data[k * size: (k + 1) * size]

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        if len(self.known) > REMEMBERED:
            self.known = {}
        split, specials, parts = self.vocab.split, self.vocab.specials, []
        for text in texts:
            text = text or ""
            if specials and specials.search(text):
                own, at = [], 0
                for found in specials.finditer(text):
                    own += [*split(text[at: found.start()]), found.group()]
                    at = found.end()
                parts.append(own + split(text[at:]))
            else:
                parts.append(split(text))
        self.known |= {name: number.to_bytes(4, "little") for name, number in self.vocab.special.items()}
        self._learn(set().union(*parts).difference(self.known))
        return [b"".join(map(self.known.__getitem__, own)) for own in parts]


def decode_ids(ids: bytes | None, vocab: Vocabulary) -> str:
    """The text of little-endian unsigned 32-bit ids; unknown ids count for nothing, broken characters become U+FFFD."""
    numbers = np.frombuffer(ids or b"", "<u4")
    return b"".join(map(vocab.bytes.__getitem__, numbers[numbers < len(vocab.bytes)].tolist())).decode(errors="replace")


def _replace_column(rows: DataFrame, old: str, new: StructField, start: Callable, size: int) -> DataFrame:
    """``rows`` with column ``new``, made from ``old`` by the function that ``start`` returns in each task, instead of ``old``."""
    rest = [c for c in rows.columns if c not in (old, new.name)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        convert = start()
        for batch in slices(batches, old, size):
            made = pa.array(convert(batch[old].to_pylist()), pa.binary() if new.dataType == BinaryType() else pa.string())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in rest), made], [*rest, new.name])

    return rows.select(*rest, old).mapInArrow(run, StructType([*(rows.schema[c] for c in rest), new]))


def _path(tokenizer: str | None) -> str:
    return tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode_texts(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``docs`` with ``token_ids`` in place of ``text``: little-endian unsigned 32-bit ids.

    ``tokenizer`` is the path of a byte-level BPE file on every executor, by
    default byte_bpe_50k.json in the folder that TOKENIZER_DIR names there.
    Its special tokens are recognized in texts, and none are added. Null and
    empty texts have no ids. All other columns and repeated rows stay; an
    older ``token_ids`` column gives way.
    """
    configure(docs.sparkSession)
    return _replace_column(docs, "text", StructField("token_ids", BinaryType()),
                           lambda: Encoder(vocabulary(_path(tokenizer))), TOGETHER)


def decode_texts(rows: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``rows`` with ``text`` in place of ``token_ids``, special tokens included; null ids give an empty text."""
    configure(rows.sparkSession)

    def start():
        vocab = vocabulary(_path(tokenizer))
        return lambda column: [decode_ids(ids, vocab) for ids in column]

    return _replace_column(rows, "token_ids", StructField("text", StringType()), start, TOGETHER)
