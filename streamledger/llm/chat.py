r"""Chat transcripts as training text, with a loss mask over tokens.

A conversation becomes one text.  Each turn is written as

    <|turn|>role<|text|>what was said<|end|>

A ``<|`` inside a role or a text gets a backslash between its two characters, and one
that has backslashes there already gets one more, so the markers stay unambiguous and
reading back restores every text.

The whole text is encoded once, with the offsets of all tokens.  The spans of the turns
to learn from are sorted, as the tokens are, so a binary search for each span's ends
gives the tokens under the mask.  The markers are tokens of their own; no token crosses
from one turn's text into anything else.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer, processors

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
TEXTS_PER_CALL = 200


def escaped(text: Column) -> Column:
    """The text with its control strings disarmed; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def turns_of(formatted: Column) -> Column:
    """Read a formatted conversation back: an array of (role, text)."""
    turns = F.slice(F.split(formatted, re.escape(TURN)), 2, 1 << 30)

    def parts(turn: Column) -> Column:
        halves = F.split(turn, re.escape(TEXT))
        said = F.regexp_replace(halves[1], re.escape(END) + "$", "")
        return F.struct(unescaped(halves[0]).alias("role"), unescaped(said).alias("text"))

    return F.transform(turns, parts)


def learned_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, as it was said, with nothing between the turns."""
    return F.array_join(F.transform(spans, lambda s: unescaped(
        F.substring(formatted, s["begin"] + 1, s["end"] - s["begin"]))), "")


@lru_cache(maxsize=2)
def tokenizer(description: str) -> Tokenizer:
    """The tokenizer with the markers as tokens and offsets that keep leading blanks."""
    found = Tokenizer.from_str(description)
    found.post_processor = processors.ByteLevel(trim_offsets=False)
    found.add_special_tokens([AddedToken(t, normalized=False, special=True) for t in (TURN, TEXT, END)])
    return found


def mask_tokens(offsets: np.ndarray, spans: np.ndarray) -> tuple[np.ndarray, list[dict[str, int]]]:
    """Which tokens lie in one of the sorted spans, and the text ranges that they cover."""
    loss = np.zeros(len(offsets), bool)
    first = np.searchsorted(offsets[:, 0], spans[:, 0])
    last = np.searchsorted(offsets[:, 0], spans[:, 1])
    covered = []
    for a, b in zip(first, last, strict=True):
        if a < b:
            loss[a:b] = True
            covered.append({"begin": int(offsets[a, 0]), "end": int(offsets[b - 1, 1])})
    return loss, covered


def format_chats(turns: DataFrame, vocabulary: str, learn_from: str = "assistant") -> DataFrame:
    """One row per conv_id: n_turns, formatted, ids, loss (a flag per token) and loss_spans.

    Rows are taken in the order of ``turn`` (null first), ties by role and text; repeated
    rows are repeated turns.  Null texts and roles are empty ones, and rows without a
    conv_id form one conversation.  ``loss`` marks the texts of the role ``learn_from``.
    ``vocabulary`` is the path of a byte-level tokenizer's JSON file on the driver.  A
    conversation is one value of the result, so a task holds it whole.
    """
    with open(vocabulary, encoding="utf-8") as file:
        shared = turns.sparkSession.sparkContext.broadcast(file.read())
    spoken = re.compile(re.escape(TURN + learn_from + TEXT) + "(.*?)" + re.escape(END), re.DOTALL)
    span = pa.struct([("begin", pa.int32()), ("end", pa.int32())])
    result = pa.struct([("ids", pa.list_(pa.int32())), ("loss", pa.list_(pa.bool_())),
                        ("loss_spans", pa.list_(span))])

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = tokenizer(shared.value)
        for batch in batches:
            rows = []
            for start in range(0, len(batch), TEXTS_PER_CALL):
                texts = batch[start:start + TEXTS_PER_CALL].to_pylist()
                for text, found in zip(texts, tokens.encode_batch(texts, add_special_tokens=False),
                                       strict=True):
                    spans = np.array([m.span(1) for m in spoken.finditer(text)], np.int64).reshape(-1, 2)
                    offsets = np.array(found.offsets, np.int64).reshape(-1, 2)
                    loss, covered = mask_tokens(offsets, spans)
                    rows.append({"ids": found.ids, "loss": loss, "loss_spans": covered})
            yield pa.array(rows, result)

    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    written = F.transform("said", lambda t: F.concat(
        F.lit(TURN), escaped(t["role"]), F.lit(TEXT), escaped(t["text"]), F.lit(END)))
    encoded = F.arrow_udf(encode, "ids array<int>, loss array<boolean>, "
                                  "loss_spans array<struct<begin int, end int>>")
    return (turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("said"))
            .select("conv_id", F.size("said").cast("long").alias("n_turns"),
                    F.array_join(written, "").alias("formatted"))
            .withColumn("_encoded", encoded("formatted"))
            .select("conv_id", "n_turns", "formatted", "_encoded.*"))
