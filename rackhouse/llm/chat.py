"""Chat conversations as training examples, one for each assistant reply.

An example holds the conversation up to and including one reply, and only that reply is trained on. Turns are marked
as ``<|im_start|>role``, a line break, the text, ``<|im_end|>`` and a line break. The same control strings inside a
text get a backslash between ``<`` and ``|``, which reading takes away again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRAINED_ROLE = "assistant"
START, END = "<|im_start|>", "<|im_end|>\n"

_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)
_EXAMPLES_SCHEMA = "conv_id BIGINT, example INT, text STRING, reply_start INT, reply_end INT"
_DIGESTS_SCHEMA = ("conv_id BIGINT, n_turns BIGINT, turns_sha256 STRING, loss_chars BIGINT, loss_sha256 STRING, "
                   "formatted_chars BIGINT")
# Characters of examples handed on at a time.
_BATCH_CHARS = 4_000_000


def escape(text: str) -> str:
    """The text with one more backslash in whatever looks like the start of a control string."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def _role_line(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _role(line: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(line))


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a formatted conversation."""
    return [(_role(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for chunk in range(0, batch.num_rows, 1000):
            yield from batch.slice(chunk, 1000).to_pylist()


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)


_EXAMPLES = pa.schema([("conv_id", pa.int64()), ("example", pa.int32()), ("text", pa.string()),
                       ("reply_start", pa.int32()), ("reply_end", pa.int32())])
_DIGESTS = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                      ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def _expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Examples of conversations whose turns arrive in order; of each only the text so far is kept."""
    ready, size = [], 0
    for conv_id, turns in groupby(_rows(batches), key=lambda r: r["conv_id"]):
        context, example, open_turns = "", 0, False
        for turn in turns:
            context += f"{START}{_role_line(turn['role'])}\n"
            start = len(context)
            context += escape(turn["text"])
            end = len(context)
            context += END
            open_turns = turn["role"] != TRAINED_ROLE
            if not open_turns:
                ready.append((conv_id, example, context, start, end))
                example, size = example + 1, size + len(context)
            if size > _BATCH_CHARS:
                yield _batch(ready, _EXAMPLES)
                ready, size = [], 0
        if open_turns:
            ready.append((conv_id, example, context, None, None))
            size += len(context)
    if ready:
        yield _batch(ready, _EXAMPLES)


def training_examples(turns: DataFrame) -> DataFrame:
    """One row per assistant reply of ``turns`` (conv_id, turn, role, text): the text up to it, and its place there.

    Places are in characters. A conversation that doesn't end with a reply has a last example that holds all of it
    and trains on nothing. Examples of a conversation stand together and in order. Null roles and texts read as
    empty, a null conv_id is a conversation of its own, and turns with one number are ordered by role and text.
    Other columns play no part.
    """
    told = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = told.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(_expand, _EXAMPLES_SCHEMA)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    done = []
    for conv_id, examples in groupby(_rows(batches), key=lambda r: r["conv_id"]):
        loss, loss_chars, chars, text = hashlib.sha256(), 0, 0, ""
        for example in examples:
            text = example["text"]
            chars += len(text)
            if example["reply_start"] is not None:
                reply = unescape(text[example["reply_start"]:example["reply_end"]])
                loss.update(reply.encode())
                loss_chars += len(reply)
        turns = read_turns(text)
        whole = hashlib.sha256("".join(f"{role}\n{said}\n" for role, said in turns).encode())
        done.append((conv_id, len(turns), whole.hexdigest(), loss_chars, loss.hexdigest(), chars))
        if len(done) == 1000:
            yield _batch(done, _DIGESTS)
            done = []
    if done:
        yield _batch(done, _DIGESTS)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What the formatted examples say when read back, per conversation: turns, trained text, and characters written."""
    return training_examples(turns).mapInArrow(_digest, _DIGESTS_SCHEMA)
