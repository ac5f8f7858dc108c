"""Conversations formatted as training text, with the spans that carry loss.

The text of a conversation is a run of turns::

    <|im_start|>ROLE
    TEXT<|im_end|>

Whole batches are assembled at once: the bytes of all turn headers and texts are
copied by one scatter into one preallocated buffer, which becomes the column of
formatted texts without another copy.

Control strings inside roles and texts get a backslash after their first
character (one more, where backslashes stand there already), so no text can
open or close a turn, other texts stay as they are, and reading back is exact.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import slices

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
#: Markers of this template and of other common ones, which a tokenizer may also treat as special.
#: Each without its first character; none holds the start of another, so every one is escaped by itself.
CONTROL = r"\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\]|</?SYS>>"
ESCAPE = rf"([<\[])(\\*)({CONTROL})"
UNESCAPE = re.compile(rf"([<\[])\\(\\*(?:{CONTROL}))")
TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.S)

FORMATTED = "conv_id long, part int, formatted string, loss array<struct<start:long,stop:long>>"
DIGESTS = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
           "formatted_chars long")


def escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, ESCAPE, r"\1\\\2\3")


def unescape(text: str) -> str:
    return UNESCAPE.sub(r"\1\2", text)


def _escape_role(roles: pa.Array) -> pa.Array:
    roles = pc.replace_substring(pc.replace_substring(roles, "%", "%25"), "\n", "%0A")
    return escape(roles)


def unescape_role(role: str) -> str:
    return unescape(role).replace("%0A", "\n").replace("%25", "%")


def _bytes_and_offsets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int32)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, dtype=np.uint8) if data else np.empty(0, np.uint8), offsets.astype(np.int64)


def assemble(columns: list[pa.Array]) -> tuple[np.ndarray, np.ndarray]:
    """The columns' strings interleaved row by row in one buffer, and where each
    string starts in it (with the end as the last entry)."""
    sources = [_bytes_and_offsets(c) for c in columns]
    lengths = np.stack([np.diff(offsets) for _, offsets in sources], axis=1)
    starts = np.concatenate([[0], np.cumsum(lengths.ravel())])
    out = np.empty(starts[-1], dtype=np.uint8)
    for k, (data, offsets) in enumerate(sources):
        shift = starts[k:-1:len(sources)] - offsets[:-1]
        source = np.arange(offsets[0], offsets[-1])
        out[source + np.repeat(shift, lengths[:, k])] = data[offsets[0]:offsets[-1]]
    return out, starts


def format_chats(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text", loss_role: str = "assistant") -> DataFrame:
    """Formatted text per conversation, with the byte spans of ``loss_role`` texts.

    Turns are ordered by turn, then role, then text, so ties and repeated rows
    have one defined order; a null turn comes first.  Null roles and texts count
    as empty.  Turns without a conversation id form one conversation with a null
    id.  A conversation is usually one row; one that crosses a slice of some
    megabytes continues in rows with the next ``part``, in order and in the same
    partition, so its length is unbounded and memory is not.
    """
    ordered = (turns.select(F.col(conv_col).cast("long").alias("conv_id"), F.col(turn_col).alias("turn"),
                            F.coalesce(role_col, F.lit("")).alias("role"),
                            F.coalesce(text_col, F.lit("")).alias("text"))
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, part = object(), 0
        for batch in slices(batches):
            conv = batch.column("conv_id").to_pylist()
            first = np.array([i for i, c in enumerate(conv) if i == 0 or c != conv[i - 1]])
            n = len(conv)
            head = pc.binary_join_element_wise(pa.array([OPEN] * n), _escape_role(batch.column("role")),
                                               pa.array(["\n"] * n), "")
            out, starts = assemble([head, escape(batch.column("text")), pa.array([CLOSE] * n)])
            edges = np.append(starts[3 * first], starts[-1])
            formatted = pa.StringArray.from_buffers(len(first), pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(out))
            parts = np.zeros(len(first), dtype=np.int32)
            if conv[0] == last:
                parts[0] = part + 1
            last, part = conv[-1], int(parts[-1])
            mask = np.array([r == loss_role for r in batch.column("role").to_pylist()])
            owner = np.searchsorted(first, np.arange(n), "right") - 1
            base = edges[owner]
            spans = pa.StructArray.from_arrays([pa.array((starts[1:-1:3] - base)[mask]),
                                                pa.array((starts[2:-1:3] - base)[mask])], ["start", "stop"])
            per_row = np.concatenate([[0], np.cumsum(np.bincount(owner[mask], minlength=len(first)))])
            loss = pa.ListArray.from_arrays(pa.array(per_row, pa.int32()), spans)
            yield pa.RecordBatch.from_arrays([pa.array([conv[i] for i in first], pa.int64()), pa.array(parts),
                                              formatted, loss], ["conv_id", "part", "formatted", "loss"])

    return ordered.mapInArrow(run, FORMATTED)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The ``(role, text)`` turns of a formatted text, unescaped."""
    return [(unescape_role(r), unescape(t)) for r, t in TURN.findall(formatted)]


def chat_digests(formatted: DataFrame) -> DataFrame:
    """Per conversation, digests of what its formatted text says when read back.

    Takes ``format_chats``' result as it comes, part after part, and feeds the
    hashes as it goes.  ``turns_sha256`` covers role, line feed, text, line feed
    for every turn; ``loss_sha256`` and ``loss_chars`` cover the texts under the
    loss spans, one after the other.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in DIGESTS.split(", ")]
        kinds = [pa.string() if "sha256" in n else pa.int64() for n in names]
        open_conv, done = None, []

        def close(c: dict) -> tuple:
            return (c["id"], c["turns"], c["all"].hexdigest(), c["loss_chars"], c["loss"].hexdigest(), c["chars"])

        def flush() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(zip(*done), kinds)], names)

        for batch in batches:
            for conv_id, part, text, loss in zip(*(c.to_pylist() for c in batch.columns)):
                if part == 0:
                    if open_conv:
                        done.append(close(open_conv))
                    open_conv = {"id": conv_id, "turns": 0, "chars": 0, "loss_chars": 0,
                                 "all": hashlib.sha256(), "loss": hashlib.sha256()}
                open_conv["chars"] += len(text)
                for role, said in read_turns(text):
                    open_conv["turns"] += 1
                    open_conv["all"].update(f"{role}\n{said}\n".encode())
                raw = text.encode()
                for span in loss:
                    said = unescape(raw[span["start"]:span["stop"]].decode())
                    open_conv["loss_chars"] += len(said)
                    open_conv["loss"].update(said.encode())
            if done:
                yield flush()
                done = []
        if open_conv:
            done = [close(open_conv)]
            yield flush()

    return formatted.mapInArrow(run, DIGESTS)
