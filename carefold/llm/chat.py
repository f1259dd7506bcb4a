"""Chat formatting with a template that is a black box.

The template is any function from a list of turns to a string.  Rendering
successive prefixes of a conversation and comparing consecutive outputs shows
which characters each turn added.  A template that changes what it wrote for
earlier turns is detected, and its conversations get no loss mask.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carefold.llm.groups import each_group

Turns = list[tuple[str, str]]
SEGMENT = 32  # turns rendered together where the template allows it


def escape(text: str) -> str:
    """``text`` without control strings: every ``<|`` gets a second bar."""
    return text.replace("<|", "<||")


def unescape(text: str) -> str:
    return text.replace("<||", "<|")


def marked_turns(turns: Turns) -> str:
    """The default template: each turn between start and end marks, its role on the first line."""
    return "".join(f"<|im_start|>{escape(role).replace('\n', '<|n|>')}\n{escape(text)}<|im_end|>\n" for role, text in turns)


def read_turns(formatted: str) -> Turns:
    """The turns of a string that ``marked_turns`` made."""
    found = re.findall(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", formatted, re.S)
    return [(unescape(role.replace("<|n|>", "\n")), unescape(text)) for role, text in found]


def turn_spans(render: Callable[[Turns], str], turns: Turns) -> list[tuple[int, int]] | None:
    """Where each turn lies in ``render(turns)``; None if a later turn changes the output for earlier ones."""
    spans, before = [], render([])
    for k in range(1, len(turns) + 1):
        now = render(turns[:k])
        if not now.startswith(before):
            return None
        spans.append((len(before), len(now)))
        before = now
    return spans


def spans_by_segment(render: Callable[[Turns], str], turns: Turns, whole: str) -> list[tuple[int, int]] | None:
    """Like ``turn_spans``, in time proportional to the conversation where segments render as they do within the whole."""
    if len(turns) > SEGMENT:
        parts = [turns[i:i + SEGMENT] for i in range(0, len(turns), SEGMENT)]
        texts = [render(p) for p in parts]
        inner = [turn_spans(render, p) for p in parts]
        if "".join(texts) == whole and all(s is not None for s in inner):
            out, at = [], 0
            for text, spans in zip(texts, inner):
                out += [(at + a, at + b) for a, b in spans]
                at += len(text)
            return out
    return turn_spans(render, turns)


def text_span(render: Callable[[Turns], str], turn: tuple[str, str], shown: str) -> tuple[int, int] | None:
    """Where the turn's own text lies in ``shown``: taking it out leaves the turn as rendered without text."""
    text, empty = escape(turn[1]), render([(turn[0], "")])
    at = shown.find(text)
    while at >= 0:
        if shown[:at] + shown[at + len(text):] == empty or not empty.startswith(shown[:1]):
            return at, at + len(text)
        at = shown.find(text, at + 1)
    return None


def formatted_chats(conversations: DataFrame, render: Callable[[Turns], str] = marked_turns, learn: str = "assistant") -> DataFrame:
    """``conv_id, formatted, stable, loss``: one row per conversation.

    Turns go by ``turn``, then role and text; null roles and texts are empty
    strings, and rows without a ``conv_id`` form one conversation.  ``loss`` lists
    the start and end of each text of the role ``learn``, in characters.
    ``stable`` is false, and ``loss`` empty, where the template rewrites history.
    """
    rows = conversations.select(
        "conv_id", F.coalesce("conv_id", F.lit(-2**63)).alias("g"), "turn",
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in each_group(batches, "g"):
            turns = list(zip(group["role"], group["text"]))
            whole = render(turns)
            spans, loss = spans_by_segment(render, turns, whole), []
            for turn, (a, b) in zip(turns, spans or []):
                if turn[0] == learn and (own := text_span(render, turn, whole[a:b])):
                    loss.append({"start": a + own[0], "end": a + own[1]})
            yield pd.DataFrame({"conv_id": [group["conv_id"].iloc[0]], "formatted": [whole], "stable": [spans is not None], "loss": [loss]})

    return rows.repartition("g").sortWithinPartitions("g", "turn", "role", "text").mapInPandas(
        write, "conv_id long, formatted string, stable boolean, loss array<struct<start: long, end: long>>")


def chat_digests(conversations: DataFrame) -> DataFrame:
    """What can be read back from each formatted conversation: its turns and the text under the loss mask, as digests."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in batches:
            turns = [read_turns(f) for f in batch["formatted"]]
            loss = ["".join(unescape(f[x["start"]:x["end"]]) for x in spans) for f, spans in zip(batch["formatted"], batch["loss"])]
            yield pd.DataFrame({
                "conv_id": batch["conv_id"], "n_turns": [len(t) for t in turns],
                "turns_sha256": [digest("".join(f"{role}\n{text}\n" for role, text in t)) for t in turns],
                "loss_chars": [len(x) for x in loss], "loss_sha256": [digest(x) for x in loss],
                "formatted_chars": [len(f) for f in batch["formatted"]]})

    return formatted_chats(conversations).mapInPandas(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
