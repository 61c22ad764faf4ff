import hashlib
import os
import random

import numpy as np
from tokenizers import Tokenizer

from creatorlens.llm import bpe
from tests.llm.corpus import ODD_TEXTS, near_copies

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
#: Made-up texts with special tokens, odd white space and unusual letters.
SPECIAL = ["<|endoftext|>", "a<|endoftext|><|endoftext|> b <|endoftext", "It's  12\n\n x\t", "été 的的 \U00010940՘a"]


def reference(texts):
    library = Tokenizer.from_file(PATH)
    ids = [e.ids for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    return ids, library.decode_batch(ids, skip_special_tokens=False)


def test_ids_and_texts_equal_those_of_the_tokenizer_library(spark):
    rng = random.Random(5)
    letters = [chr(c) for c in [*range(0x300), *range(0x530, 0x600), *range(0x2000, 0x2100), *range(0xA7C0, 0xA800), 0x1F600]]
    texts = [*ODD_TEXTS, *SPECIAL, *near_copies(3, originals=10), *("".join(rng.choices(letters, k=rng.randint(1, 60))) for _ in range(300)),
             *("".join(rng.choices("inthesr 's", k=rng.randint(1, 90))) for _ in range(300))]
    docs = spark.createDataFrame([(k, t, -k) for k, t in enumerate(texts)], "doc_id long, text string, token_ids long")
    encoded = bpe.encode_texts(docs)
    assert encoded.columns == ["doc_id", "token_ids"]
    ids, decoded = reference(texts)
    assert {r.doc_id: np.frombuffer(r.token_ids, "<u4").tolist() for r in encoded.collect()} == dict(enumerate(ids))
    assert {r.doc_id: r.text for r in bpe.decode_texts(encoded).collect()} == dict(enumerate(decoded))


def test_long_words_merge_as_short_ones_do():
    vocab, rng = bpe.vocabulary(PATH), random.Random(6)
    for word in ["a" * 700, "=" * 131, *("".join(rng.choices("inthe", k=rng.randint(2, 200))) for _ in range(100))]:
        (_, scanned), = bpe.merge_words(np.frombuffer(word.encode(), np.uint8)[None], vocab)
        assert bpe.merge_long(word.encode(), vocab).tolist() == scanned[0].tolist() == reference([word])[0][0]


def test_both_splitters_agree_on_settled_characters():
    vocab = bpe.vocabulary(PATH)
    settled = [c for c in map(chr, [*range(0xD800), *range(0xE000, 0x20000)]) if not bpe.UNSETTLED.search(c)]
    assert len(settled) > 30_000
    text = "".join(f"a{c}1{c}!{c} " for c in settled)
    assert bpe.SPLIT.findall(text) == [text[a:b] for _, (a, b) in vocab.splitter.pre_tokenize_str(text)]


def test_forgetting_words_changes_nothing(monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED", 20)
    encode, texts = bpe.Encoder(bpe.vocabulary(PATH)), near_copies(7, originals=5)
    for _ in range(3):
        assert [np.frombuffer(i, "<u4").tolist() for i in encode(texts)] == reference(texts)[0]


def test_null_unknown_and_broken_ids(spark):
    vocab = bpe.vocabulary(PATH)
    half = vocab.of_byte[0xC3]
    rows = spark.createDataFrame([(1, None), (2, b""), (3, np.array([half, 99_999, half], "<u4").tobytes())],
                                 "doc_id long, token_ids binary")
    assert {r.doc_id: r.text for r in bpe.decode_texts(rows).collect()} == {1: "", 2: "", 3: "��"}


def test_digests_of_a_stored_table(spark, tmp_path):
    from creatorlens.llm import queries

    texts = [*ODD_TEXTS, *SPECIAL]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    ids, decoded = reference(texts)
    assert {tuple(r) for r in queries.encode_documents(spark, str(tmp_path)).collect()} == {
        (k, len(i), hashlib.sha256(np.array(i, "<u4").tobytes()).hexdigest(), hashlib.sha256(d.encode()).hexdigest())
        for k, (i, d) in enumerate(zip(ids, decoded))}
