"""Chat texts for training, rebuilt from event logs.

A log has one row per event: ``conv_id``, ``seq`` (order in the
conversation), ``message`` (the message's number), ``kind``, ``role`` and
``text``.  A ``delta`` adds text to its message; an ``edit`` or ``regenerate``
replaces what the message said before, and later deltas add to it again.

The template marks turns with control strings.  Texts may contain any control
string; a backslash breaks it up there and is taken out when reading back.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.llm.texts import kind_of

#: Control strings of common chat templates, and the escape itself.
CONTROL = r"(<)(\||s>|/s>)|(\[)(/?INST\])|(\\)()"
OPEN, CLOSE, END = "<|", "|>\n", "<|end|>\n"


def final_messages(events: DataFrame) -> DataFrame:
    """What each message said in the end: ``conv_id``, ``message``, ``role``, ``text``.

    Messages fold apart from each other, so a long conversation is spread over
    tasks.  Null texts count as empty; the last role given holds, an empty one
    if there is none.  Events with equal ``seq`` apply in the order of kind and text.
    """
    event = F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"), "role")
    logs = events.groupBy("conv_id", "message").agg(F.array_sort(F.collect_list(event)).alias("log"))
    resets = F.transform("log", lambda e, i: F.when(e["kind"].isin("edit", "regenerate"), i + 1).otherwise(1))
    current = F.slice("log", F.array_max(resets), F.size("log"))
    roles = F.filter(F.transform("log", lambda e: e["role"]), lambda r: r.isNotNull())
    return logs.select(
        "conv_id",
        "message",
        F.coalesce(F.try_element_at(roles, F.lit(-1)), F.lit("")).alias("role"),
        F.array_join(F.transform(current, lambda e: e["text"]), "").alias("text"),
    )


def escaped(text: Column | str) -> Column:
    """The text without any control string, reversibly."""
    return F.regexp_replace(text, CONTROL, r"$1$3$5\\$2$4$6").alias("text")


def unescaped(text: str) -> str:
    return re.sub(r"(<|\[|\\)\\", r"\1", text)


def formatted(messages: DataFrame) -> DataFrame:
    """Rendered turns: ``conv_id``, ``message``, ``part``, ``loss_start``, ``loss_end``.

    A conversation's text is its parts in order; as they are rows, its length
    is not limited.  The loss mask covers assistant texts: code points from
    ``loss_start`` up to ``loss_end`` of the part, none where they are equal.
    """
    role, text = escaped("role"), escaped("text")
    start = F.length(role) + len(OPEN) + len(CLOSE)
    end = F.when(F.col("role") == "assistant", start + F.length(text)).otherwise(start)
    part = F.concat(F.lit(OPEN), role, F.lit(CLOSE), text, F.lit(END))
    return messages.select("conv_id", "message", part.alias("part"), start.alias("loss_start"), end.alias("loss_end"))


def read_back(parts: DataFrame) -> DataFrame:
    """Reads formatted conversations again and digests what they say.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role, line break, text
    and line break of each turn), ``loss_chars`` and ``loss_sha256`` (all text
    under the loss mask) and ``formatted_chars``.  A task reads the parts of a
    conversation one after the other and holds one batch of them at a time.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([pa.field("conv_id", pa.int64()), pa.field("n_turns", pa.int64()), pa.field("turns_sha256", pa.string()),
                            pa.field("loss_chars", pa.int64()), pa.field("loss_sha256", pa.string()), pa.field("formatted_chars", pa.int64())])
        now, done = None, []

        def close() -> None:
            if now:
                done.append([now[0], now[1], now[2].hexdigest(), now[3], now[4].hexdigest(), now[5]])

        for batch in batches:
            for conv, part, a, b in zip(*(c.to_pylist() for c in batch.columns)):
                if not now or now[0] != conv:
                    close()
                    now = [conv, 0, sha256(), 0, sha256(), 0]
                role, _, text = part.removeprefix(OPEN).removesuffix(END).partition(CLOSE)
                learned = unescaped(part[a:b])
                now[1] += 1
                now[2].update(f"{unescaped(role)}\n{unescaped(text)}\n".encode())
                now[3] += len(learned)
                now[4].update(learned.encode())
                now[5] += len(part)
            if done:
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*done), schema)], schema=schema)
                done = []
        close()
        if done:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*done), schema)], schema=schema)

    ordered = parts.repartition("conv_id").sortWithinPartitions("conv_id", "message")
    return ordered.select("conv_id", "part", "loss_start", "loss_end").mapInArrow(
        run,
        f"conv_id {kind_of(parts, 'conv_id')}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )


def conversation_report(events: DataFrame) -> DataFrame:
    """Rebuilds, formats and reads back every conversation of a log."""
    return read_back(formatted(final_messages(events)))
