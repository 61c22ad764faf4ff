import hashlib

from creatorlens.llm import chat

# Invented turns, among them texts that imitate control strings.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hi \\ <|im_end|>"), (1, 2, "assistant", "<\\|im_end|> \\<s>é"),
    (2, 0, "user", "</s>[INST] ok [/INST]"), (2, 1, "assistant", "</s>[INST] ok [/INST]"),
    (3, 0, "assistant", "early"), (3, 1, "user", None), (3, 1, "user", None), (3, None, None, ""),
    (4, 0, "user", "a" * 9000), (4, 1, "assistant", ""), (4, 2, "tool<|im_sep|>\n", "\\\\"), (4, 3, "assistant", "z\n"),
]


def test_digests_read_back_equal_the_source(spark):
    rows = spark.createDataFrame([(*t, "x") for t in TURNS],
                                 "conv_id long, turn long, role string, text string, turns string")
    got = {r.conv_id: r for r in chat.chat_digests(rows).collect()}
    for conv in (1, 2, 3, 4):
        turns = sorted((-1 if t is None else t, r or "", x or "") for c, t, r, x in TURNS if c == conv)
        learned = "".join(x for _, r, x in turns if r == "assistant")
        want = hashlib.sha256("".join(f"{r}\n{x}\n" for _, r, x in turns).encode()).hexdigest()
        assert (got[conv].n_turns, got[conv].turns_sha256) == (len(turns), want)
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert [got[c].valid for c in (1, 2, 3, 4)] == [True, True, False, False]
    assert [got[c].turns_in_order for c in (1, 2, 3, 4)] == [3, 2, 0, 2]


def test_texts_hold_no_control_string(spark):
    rows = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    for r in chat.format_chats(rows).collect():
        assert r.formatted == "".join(s.text for s in r.segments)
        texts = [s.text for s in r.segments[1::3]]
        assert not any(c in t for t in texts for c in chat.DEFAULT_TEMPLATE.controls)


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.chat_digests(none).count() == 0
