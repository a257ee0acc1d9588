r"""Chat turns as training text, from content parts of several types.

A turn is a role and a list of parts. Each part is visited by its type: text is written out,
and an image, a sound or a document leaves a numbered placeholder such as ``<image 2>``. The
attachment's reference and the number of tokens it will expand to are recorded beside the text.

One turn becomes ``### role: content</turn>`` and a line feed. Every ``\``, ``#``, ``<`` and ``:`` of a
role or text gets a ``\`` before it, so none can open or close a turn or pose as a placeholder, and
dropping those again gives the text back. The loss mask is a list of spans, in code points of
the turn, that cover just the text of the assistant's turns.

Each turn is formatted by itself; a conversation is its turns one after the other, so no
conversation is ever held in one place. A null role, text or list of parts counts as empty, and
parts of an unknown type are treated as documents. Repeated rows are repeated turns.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Fields of a part: what it is, its text, where its file is, and the size its tokens depend on.
PART = "struct<type:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>"
PATCH_PIXELS, TOKENS_PER_SECOND, TOKENS_PER_PAGE = 28, 25, 600
_TURN = re.compile(r"### ((?:[^\\:]++|\\.)*+): ((?:[^\\<]++|\\.|<(?!/turn>))*+)</turn>\n", re.DOTALL)
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


def escape(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"([\\#<:])", r"\\$1")


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def text_parts(text: Column) -> Column:
    """The parts of a turn that is plain text."""
    rest = [F.lit(None)] * 5
    return F.array(F.struct(F.lit("text"), text, *rest).cast(PART))


def expanded_tokens(part: Column) -> Column:
    """Tokens that an attachment takes in the model's input; 0 where its size is not known."""
    image = F.ceil(part["width"] / PATCH_PIXELS) * F.ceil(part["height"] / PATCH_PIXELS)
    sound = F.ceil(part["seconds"] * TOKENS_PER_SECOND)
    size = F.when(part["type"] == "image", image).when(part["type"] == "audio", sound)
    return F.coalesce(size.otherwise(part["pages"] * TOKENS_PER_PAGE), F.lit(0)).cast("long")


def format_turns(df: DataFrame, role: str = "role", parts: str = "parts", trained_role: str = "assistant") -> DataFrame:
    """``df`` with each turn's ``formatted`` text, its ``loss_spans`` (start and end, end exclusive) and its
    ``attachments`` (type, reference, expanded tokens, in order). Columns of these names are replaced."""
    kept = df.drop("formatted", "loss_spans", "attachments")
    listed = F.coalesce(F.col(parts), F.array().cast(f"array<{PART}>"))
    is_text = lambda part: F.coalesce(part["type"], F.lit("text")) == "text"
    head = F.concat(F.lit("### "), escape(F.col(role)), F.lit(": "))

    def written(part: Column, place: Column) -> Column:
        number = F.size(F.filter(F.slice(listed, 1, place + 1), lambda p: ~is_text(p)))
        return F.when(is_text(part), escape(part["text"])).otherwise(
            F.concat(F.lit("<"), escape(part["type"]), F.lit(" "), number.cast("string"), F.lit(">")))

    content = kept.withColumn("_head", head).withColumn("_written", F.transform(listed, written))

    def span(text: Column, place: Column) -> Column:
        start = F.aggregate(F.slice("_written", 1, place), F.char_length("_head"), lambda at, part: at + F.char_length(part))
        return F.struct(start.alias("start"), (start + F.char_length(text)).alias("end"), is_text(F.get(listed, place)).alias("text"))

    spans = F.filter(F.transform("_written", span), lambda s: s["text"] & (s["end"] > s["start"]))
    plain = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))
    attached = F.transform(F.filter(listed, lambda p: ~is_text(p)), lambda p: F.struct(
        p["type"].alias("type"), p["uri"].alias("uri"), expanded_tokens(p).alias("tokens")))
    return content.select(
        *kept.columns,
        F.concat("_head", F.array_join("_written", ""), F.lit("</turn>\n")).alias("formatted"),
        F.when(F.col(role) == trained_role, plain).otherwise(F.slice(plain, 1, 0)).alias("loss_spans"),
        attached.alias("attachments"),
    )


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and contents of the turns in formatted text, without the escapes."""
    return [(unescape(role), unescape(content)) for role, content in _TURN.findall(formatted)]


def digest_conversations(turns: DataFrame, key: str = "conv_id", order: str = "turn") -> DataFrame:
    """Per conversation, what can be read back from its formatted turns: their number and the SHA-256 of
    roles and texts, the size and SHA-256 of the text under the loss mask, and the formatted size.

    Turns are sorted within the tasks and read as a stream, so a conversation of any length takes
    no more memory than its longest turn. Turns of equal order follow their formatted text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        done: list[tuple] = []

        def close() -> None:
            if state:
                done.append((current, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]))

        def flush() -> pa.RecordBatch:
            columns = list(zip(*done)) or [[]] * 6
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            done.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

        for batch in batches:
            for conversation, formatted, spans in zip(*(column.to_pylist() for column in batch.columns)):
                if state is None or conversation != current:
                    close()
                    current, state = conversation, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in read_turns(formatted):
                    state[0] += 1
                    state[1].update(f"{role}\n{text}\n".encode("utf-8", "replace"))
                for span in spans:
                    text = unescape(formatted[span["start"] : span["end"]])
                    state[2] += len(text)
                    state[3].update(text.encode("utf-8", "replace"))
                state[4] += len(formatted)
            yield flush()
        close()
        yield flush()

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    rows = turns.repartition(key).sortWithinPartitions(key, order, "formatted").select(F.col(key).cast("long"), "formatted", "loss_spans")
    return rows.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
