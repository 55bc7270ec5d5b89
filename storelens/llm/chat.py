"""Format conversations with typed content parts for training, and read them back.

A turn has a role and a list of parts: text, image, audio or document. A visitor turns
each part into a piece of the output: text is escaped, any other part becomes a
placeholder and an entry in the list of attachments with its reference and the number
of tokens it will expand to. A formatted turn looks like this::

    <|turn|>user<|content|>What is this?<|image|><|end|>

Text can't look like a control string: ``\\`` is written ``\\\\``, and ``|`` after ``<`` or
at the start of a text is written ``\\|``.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Tokens for each image tile, second of audio and page of a document.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 800}

_TURN = re.compile(r"<\|turn\|>(.*?)<\|content\|>(.*?)<\|end\|>", re.DOTALL)
_PLACEHOLDER = re.compile(r"<\|(?:" + "|".join(TOKENS_PER_UNIT) + r")\|>")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


def escape(text: Column) -> Column:
    """``text`` without anything that could be read as a control string."""
    doubled = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(doubled, r"(\A|<)\|", r"$1\\|")


def _visit(part: Column, visitors: dict[str, Callable[[Column], Column]]) -> Column:
    """Apply the visitor for the part's type; an unknown type counts as text."""
    visited = visitors["text"](part)
    for kind, visitor in visitors.items():
        if kind != "text":
            visited = F.when(part["type"] == kind, visitor(part)).otherwise(visited)
    return visited


def format_conversations(turns: DataFrame) -> DataFrame:
    """One formatted string for each conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``parts``, an array of structs with
    ``type``, ``text``, ``ref`` and ``units`` (tiles, seconds or pages; at least one).
    Returns ``conv_id``, ``formatted``, ``loss_spans`` (characters of assistant content),
    ``attachments`` (``turn``, ``type``, ``ref``, ``tokens``) and ``attachment_tokens``.

    Turns follow ``turn``; equal ones follow role, then content, and repeated rows are
    repeated turns. NULL text, role or parts count as empty. Rows without ``conv_id``
    form one conversation.
    """
    placeholder = {kind: lambda part, kind=kind: F.lit(f"<|{kind}|>") for kind in TOKENS_PER_UNIT}
    pieces = F.transform("parts", lambda part: _visit(part, {"text": lambda p: escape(p["text"]), **placeholder}))
    tokens = {kind: lambda part, n=n: F.greatest(part["units"], F.lit(1)).cast("long") * n for kind, n in TOKENS_PER_UNIT.items()}
    attached = F.transform(F.filter("parts", lambda p: p["type"].isin(*TOKENS_PER_UNIT)), lambda part: F.struct(
        F.col("turn").alias("turn"), part["type"].alias("type"), part["ref"].alias("ref"),
        _visit(part, {"text": lambda p: F.lit(0).cast("long"), **tokens}).alias("tokens")))
    empty = F.array().cast("array<struct<turn: bigint, type: string, ref: string, tokens: bigint>>")
    rendered = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), "role", "parts").select(
        "conv_id", "turn", "role", F.concat(F.lit("<|turn|>"), escape(F.col("role")), F.lit("<|content|>")).alias("head"),
        F.coalesce(F.array_join(pieces, ""), F.lit("")).alias("body"), F.coalesce(attached, empty).alias("attached"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "body")
    before = F.sum(F.length("head") + F.length("body") + len("<|end|>")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    start = F.coalesce(before, F.lit(0)) + F.length("head")
    placed = rendered.withColumn("place", F.row_number().over(order)).withColumn("start", start)
    span = F.struct(F.col("start"), (F.col("start") + F.length("body")).alias("end"))
    whole = placed.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("place", F.concat("head", "body", F.lit("<|end|>")).alias("text"), "attached"))).alias("turns"),
        F.sort_array(F.collect_list(F.when(F.col("role") == "assistant", span))).alias("loss_spans"))
    attachments = F.flatten("turns.attached")
    return whole.select(
        "conv_id", F.array_join("turns.text", "").alias("formatted"), "loss_spans", attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("long"), lambda total, a: total + a["tokens"]).alias("attachment_tokens"))


def _plain(content: str) -> str:
    return _ESCAPED.sub(r"\1", _PLACEHOLDER.sub("", content))


def _parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        turns = [[{"role": _plain(role), "text": _plain(content)} for role, content in _TURN.findall(text)]
                 for text in batch["formatted"]]
        loss = ["".join(_plain(text[s["start"]:s["end"]]) for s in spans)
                for text, spans in zip(batch["formatted"], batch["loss_spans"])]
        yield pd.DataFrame({"conv_id": batch["conv_id"], "turns": turns, "loss_text": loss,
                            "formatted_chars": batch["formatted"].str.len()})


def read_back(formatted: DataFrame) -> DataFrame:
    """The turns (``role``, ``text``) and the text under the loss mask (``loss_text``) of
    formatted conversations, unescaped, without placeholders."""
    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.select("conv_id", "formatted", "loss_spans").mapInPandas(
        _parse, f"conv_id {kind}, turns array<struct<role: string, text: string>>, loss_text string, formatted_chars long")
