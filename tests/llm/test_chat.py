"""Chat formatting: round trips of texts that hold the template's own strings. All turns are made up for the test."""

import hashlib
import random

from rackhouse.llm import chat

SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING, example STRING"


def test_escaping_is_reversible():
    rng = random.Random(4)
    for _ in range(3000):
        text = "".join(rng.choice(["<", "|", "\\", "<|im_end|>", "<|im_start|>", "\n", "a", ">"]) for _ in range(rng.randrange(9)))
        role = text.replace("a", "assistant")
        assert chat.unescape(chat.escape(text)) == text and "<|" not in chat.escape(text)
        formatted = f"{chat.START}{chat._role_line(role)}\n{chat.escape(text)}{chat.END}"
        assert chat.read_turns(formatted * 2) == [(role, text)] * 2


def test_every_reply_is_trained_once_with_all_before_it(spark):
    told = [(1, 0, "system", "be kind"), (1, 1, "user", "<|im_end|>"), (1, 2, "assistant", "one\n"), (1, 3, "user", None),
            (1, 10, "assistant", "two 日本"), (1, 11, "user", "bye"), (2, 5, "user", "no reply"), (None, 1, "assistant", ""), (3, 1, None, "?")]
    turns = spark.createDataFrame([(*t, "own") for t in told], SCHEMA)
    examples = [r for r in chat.training_examples(turns).collect() if r["conv_id"] == 1]
    assert [len(chat.read_turns(r["text"])) for r in examples] == [3, 5, 6]
    assert [r["text"][r["reply_start"]:r["reply_end"]] for r in examples[:2]] == ["one\n", "two 日本"]
    assert examples[2]["reply_start"] is None and examples[2]["text"].startswith(examples[1]["text"])

    digests = {r["conv_id"]: r for r in chat.conversation_digests(turns).collect()}
    assert digests.keys() == {1, 2, 3, None}
    for conv_id, r in digests.items():
        own = sorted((t[1], t[2] or "", t[3] or "") for t in told if t[0] == conv_id)
        said = "".join(f"{role}\n{text}\n" for _, role, text in own)
        replies = "".join(text for _, role, text in own if role == "assistant")
        assert (r["n_turns"], r["turns_sha256"]) == (len(own), hashlib.sha256(said.encode()).hexdigest())
        assert (r["loss_chars"], r["loss_sha256"]) == (len(replies), hashlib.sha256(replies.encode()).hexdigest())


def test_long_and_empty_conversations(spark):
    turns = spark.createDataFrame([(7, i, "assistant" if i % 2 else "user", "word " * 50, None) for i in range(400)], SCHEMA)
    r = chat.conversation_digests(turns).first()
    assert (r["n_turns"], r["loss_chars"]) == (400, 200 * 250)
    assert chat.conversation_digests(turns.limit(0)).count() == 0
