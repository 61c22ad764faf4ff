import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer as Reference

from creatorlens.llm import packing, tokens
from tests.llm.corpus import ODD_TEXTS, made_up_words, near_copies

FOLDER = os.environ["TOKENIZER_DIR"]
SPACED = ["a  b", " a", "a ", "a\n\nb", "a\n b", "a\tb", "a  b", "x y", "It's <|endoftext|> 12 34!", "<|endoftext|>", "a<|endoftext|><|endoftext|>b <|endoftext", "a   b\n",
          "café 你好\nÜber, 3.5"]


def expected_ids(texts):
    reference = Reference.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    return [reference.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_ids_equal_those_of_the_public_tokenizer(monkeypatch):
    texts = near_copies(3) + ODD_TEXTS + SPACED
    for slots, pool in ((1 << 20, 8_000_000), (64, 3_000)):
        monkeypatch.setattr(tokens, "SLOTS", slots)
        monkeypatch.setattr(tokens, "POOL", pool)
        tokenize = tokens.Tokenizer(FOLDER)
        for part in (texts, texts[::-1], texts[:5], SPACED):
            ids, offsets = tokenize(pa.array(part, pa.string()))
            assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == expected_ids(part)


def test_differencing_gives_near_equal_windows():
    rng = random.Random(1)
    sizes = [rng.randint(1, 256) for _ in range(300)]
    windows = packing.difference(sizes, 40)
    sums = [sum(sizes[i] for i in w) for w in windows]
    assert sorted(i for w in windows for i in w) == list(range(300))
    assert max(sums) - min(sums) <= 8
    assert len(packing.spread([5, 5, 5], 8)) == 3


def test_every_id_lies_in_one_piece_and_little_is_padded(spark):
    rng = random.Random(2)
    texts = near_copies(4) + ODD_TEXTS + SPACED + [" ".join(made_up_words(rng, 4000))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    rows = packing.pack_documents(docs, capacity=256, end_id=0).collect()
    whole, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        whole[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist(), r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, len(r.ids) // 4))
    for doc, ids in enumerate(expected_ids(texts)):
        joined = []
        for start, part, total in sorted(whole[doc]):
            assert start == len(joined) and total == len(ids) + 1 and part
            joined += part
        assert joined == [*ids, 0]
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256
    tokens_held = sum(len(r.ids) // 4 for r in rows)
    assert tokens_held >= 0.97 * 256 * len(sequences)


def test_no_documents(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
