"""Chat formatting at token level.

Role and text of a turn are encoded on their own and joined with reserved ids, so
no text can ever produce a control id. The loss mask of a whole batch is one prefix
sum over +1 and -1 marks at the edges of the assistant texts. Control strings inside
a text are escaped reversibly, so the formatted text is unambiguous too:

    <|im_start|>role
    text<|im_end|>

A conversation stays a series of turns and is never gathered into one row.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabgap.llm.tokenizer import default_folder, encoder

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
TURN_START_ID, TURN_END_ID = 50257, 50258


def escape(text: str) -> str:
    """Adds a backslash inside every ``<|``, also where some are there already."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _role_line(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n")) + "\n"


def _role_of(line: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(line))


def assemble(roles: list[str | None], texts: list[str | None], folder: str,
             learn_from: str = "assistant") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of all turns in a row, their loss mask, and where each turn starts."""
    code = encoder(folder)
    newline = code.encode("\n")
    ids, starts, edges = [], [0], []
    for role, text in zip(roles, texts):
        ids.append(TURN_START_ID)
        ids += code.encode(_role_line(role or ""))
        begin = len(ids)
        ids += code.encode(escape(text or ""))
        if role == learn_from:
            edges.append((begin, len(ids)))
        ids.append(TURN_END_ID)
        ids += newline
        starts.append(len(ids))
    marks = np.zeros(len(ids) + 1, np.int8)
    for begin, end in edges:
        marks[begin] += 1
        marks[end] -= 1
    return np.array(ids, np.int32), np.cumsum(marks[:-1], dtype=np.int8), np.array(starts, np.int32)


def format_turns(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Adds ``tokens`` (ids, and loss 0 or 1 per id) to each turn.

    ``turns`` has conv_id, turn, role and text. A null role or text counts as empty;
    repeated turns are formatted like any others; an empty table gives an empty one.
    An input column named ``tokens`` is replaced, other columns are kept.
    """
    folder = tokenizer_dir or default_folder()

    @F.arrow_udf("struct<ids: array<int>, loss: array<tinyint>>")
    def tokens(role: pa.Array, text: pa.Array) -> pa.Array:
        ids, loss, starts = assemble(role.to_pylist(), text.to_pylist(), folder)
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(starts, ids), pa.ListArray.from_arrays(starts, loss)], ["ids", "loss"])

    return turns.withColumn("tokens", tokens("role", "text"))


DIGESTS = ("conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
           "loss_sha256 string, formatted_chars bigint, n_tokens bigint, loss_tokens bigint")


def conversation_digests(formatted: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """One row per conversation, read back from the ids and masks alone.

    Turns are read in order of turn (nulls first), then role and text. They pass in
    a stream, so a conversation of any length needs constant memory.
    """
    folder = tokenizer_dir or default_folder()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, rows, current = encoder(folder), [], None
        for batch in batches:
            columns = [batch.column(n).to_pylist() for n in ("conv_id", "ids", "loss")]
            for conv, ids, loss in zip(*columns):
                if current is None or current[0] != conv:
                    if current:
                        rows.append(_finish(current))
                    current = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0, 0, 0]
                inner = code.decode(ids[1:ids.index(TURN_END_ID)])
                role, _, text = inner.partition("\n")
                learned = unescape(code.decode([i for i, on in zip(ids, loss) if on]))
                current[1] += 1
                current[2].update(f"{_role_of(role)}\n{unescape(text)}\n".encode())
                current[3] += len(learned)
                current[4].update(learned.encode())
                current[5] += len(TURN_START) + len(inner) + len(TURN_END) + 1
                current[6] += len(ids)
                current[7] += sum(loss)
            if len(rows) >= 10_000:
                yield _batch(rows)
                rows = []
        if current:
            rows.append(_finish(current))
        yield _batch(rows)

    return (formatted.select("conv_id", "turn", "role", "text", "tokens.ids", "tokens.loss")
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .select("conv_id", "ids", "loss").mapInArrow(digest, DIGESTS))


def _finish(state: list) -> tuple:
    conv, turns, all_text, chars, learned, formatted, tokens, loss = state
    return conv, turns, all_text.hexdigest(), chars, learned.hexdigest(), formatted, tokens, loss


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [c.split()[0] for c in DIGESTS.split(", ")]
    kinds = [pa.string() if "sha256" in n else pa.int64() for n in names]
    columns = zip(*rows) if rows else [[] for _ in names]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)
