"""BPE encoding and decoding with an automaton compiled from the merge list.

The automaton reads tokens.  It accepts exactly the token sequences that the merges
produce, so a word has one accepted path that spells it, and so has each prefix.  It
starts with one state in which every single symbol may follow, and takes up the merges
in order.  The gadget of a merge ``a b -> ab``

* removes the arc ``b`` behind every ``a``, since the pair no longer stays apart;
* adds the token ``ab``, which leads to where ``b`` led at that moment and may be
  entered from wherever ``a`` could be entered at that moment.

A state is thus named by the last token, and whether an arc exists follows from the order
of the gadgets.  The full table would hold the square of the vocabulary, so its cells are
worked out when a text first needs them.  Encoding follows the arcs that spell a word;
decoding emits the labels of the arcs.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamledger.llm.common import Memo, whole_text

# What the vocabulary's own normaliser takes for white space.
BLANKS = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
# Characters at which str.split() also breaks although they are not white space here.
ODD_BLANKS = re.compile("[\x1c-\x1f]")
NEVER = 1 << 40
ROWS_PER_BATCH = 500


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte: itself, or the next free one from 256 on."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in own else next(others)) for b in range(256)]


class TokenAutomaton:
    """Encoder and decoder for one tokenizer description (JSON text with vocabulary and merges).

    Supports what word-level BPE vocabularies use: a split pattern, lower-casing, bytes
    written as characters, a mark at word ends, and added tokens found in the raw text.
    """

    def __init__(self, description: str):
        spec = json.loads(description)
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.labels = {i: t for t, i in [*self.ids.items(), *self.added.items()]}
        self.end = model["end_of_word_suffix"] or ""
        split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(split)
        self.specials = re.compile("|".join(map(re.escape, self.added))) if self.added else None
        self.alphabet = byte_alphabet()
        self.longest = max(map(len, self.ids))
        # The gadgets, by the token that each one adds: its parts and its place in the order.
        self.parts: dict[int, tuple[int, int]] = {}
        self.order: dict[int, int] = {}
        self.removed: dict[tuple[int, int], int] = {}
        for place, merge in enumerate(model["merges"]):
            a, b = merge if isinstance(merge, list) else merge.split(" ")
            token = self.ids[a + b]
            self.parts[token] = self.ids[a], self.ids[b]
            self.order[token] = place
            self.removed[self.ids[a], self.ids[b]] = place
        self.arcs = Memo(self._arc)
        self.paths = Memo(self._walk)
        self.chunks = Memo(self._encode_chunk)

    def _arc(self, pair: tuple[int, int]) -> bool:
        """Whether the second token may follow the first.

        Goes back through the gadgets that made the two tokens, latest first, and looks
        for one that removed the arc while both parts stood next to each other.  Equal
        pairs merge from the left, hence the two bounds.
        """
        state, token = pair
        before = NEVER
        while True:
            if self.removed.get((state, token), NEVER) < before:
                return False
            made, entered = self.order.get(state, -1), self.order.get(token, -1)
            if made < 0 and entered < 0:
                return True
            if made > entered:
                before, state = made, self.parts[state][1]
            else:
                before, token = entered + 1, self.parts[token][0]

    def _walk(self, word: str) -> bytes:
        """The accepted path that spells a word, as the bytes of its 32-bit token ids.

        Tries long tokens first.  A prefix has only one accepted path, so a place from
        which the word cannot be finished is never entered again.
        """
        text = "".join([self.alphabet[b] for b in word.encode("utf-8", "surrogatepass")])
        length, ids, arcs = len(text), self.ids, self.arcs
        path: list[int] = []
        begins: list[int] = []
        dead: set[int] = set()
        at, stop = 0, length
        while at < length:
            while stop > at:
                token = ids.get(text[at:stop] if stop < length else text[at:] + self.end)
                if (token is not None and stop not in dead
                        and (not path or arcs[path[-1], token])):
                    break
                stop -= 1
            if stop > at:
                path.append(token)
                begins.append(at)
                at, stop = stop, min(length, stop + self.longest)
            elif path:
                dead.add(at)
                path.pop()
                stop, at = at - 1, begins.pop()
            else:
                raise ValueError(f"the vocabulary lacks a symbol of {word!r}")
        return array("i", path).tobytes()

    def _encode_chunk(self, chunk: str) -> bytes:
        """Token ids of a text without blanks and added tokens."""
        text = unicodedata.normalize("NFC", chunk).replace("Σ", "σ").lower()
        words = [text] if text.isalpha() else self.words.findall(text)
        return b"".join(map(self.paths.__getitem__, words))

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text."""
        pieces = [text]
        if self.specials is not None and self.specials.search(text):
            pieces = re.split(f"({self.specials.pattern})", text)
        found: list[bytes] = []
        for piece in pieces:
            if piece in self.added:
                found.append(array("i", [self.added[piece]]).tobytes())
            else:
                blanks = ODD_BLANKS.search(piece)
                chunks = filter(None, BLANKS.split(piece)) if blanks else piece.split()
                found += map(self.chunks.__getitem__, chunks)
        return np.frombuffer(b"".join(found), np.int32)

    def forget(self) -> None:
        """Drop what was worked out for the texts so far; the gadgets stay."""
        for memo in (self.arcs, self.paths, self.chunks):
            memo.clear()

    def decode(self, ids: np.ndarray) -> str:
        """The labels of the path's arcs, separated by blanks."""
        return " ".join(map(self.labels.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def automaton(description: str) -> TokenAutomaton:
    """One automaton for each Python process and vocabulary."""
    return TokenAutomaton(description)


def encode_and_decode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``ids`` (array of int) and ``decoded`` (the text that these ids stand for).

    ``vocabulary`` is the path of a tokenizer's JSON file on the driver; tasks receive its
    content, whose size does not depend on the data.  A null or blank text gives no ids
    and an empty decoded text.  Every row is kept, repeated ones too.
    """
    with open(vocabulary, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    result = pa.struct([("ids", pa.list_(pa.int32())), ("decoded", pa.string())])

    def code(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = automaton(shared.value)
        for texts in batches:
            for start in range(0, len(texts), ROWS_PER_BATCH):
                ids = [tokens.encode(t) for t in texts[start:start + ROWS_PER_BATCH].to_pylist()]
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                decoded = pa.array(map(tokens.decode, ids), pa.string())
                yield pa.StructArray.from_arrays([lists, decoded], fields=list(result))
        # The Python process goes on to other tasks, which need the memory.
        tokens.forget()

    coded = F.arrow_udf(code, "ids array<int>, decoded string")(whole_text())
    return (docs.withColumn("_coded", coded)
            .withColumns({"ids": F.col("_coded.ids"), "decoded": F.col("_coded.decoded")})
            .drop("_coded"))
