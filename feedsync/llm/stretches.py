"""Encode texts with the tokenizers library, looking each distinct stretch of text up once.

A byte-level BPE splits a text by a pattern before it merges bytes, and no match of that
pattern runs from a visible character into the white space behind it, nor from a letter into
a punctuation mark. Texts can therefore be cut there: the tokens of the stretches, put
together, are the tokens of the text. Most stretches are common words, so few of them ever
reach the library.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from feedsync.llm.hashing import joined_texts

# A word of Latin letters, with the space before it: the split pattern leaves it whole.
WORD = re.compile("[ ]?[A-Za-zÀ-ÖØ-öø-ɏ]+")

# Known stretches are forgotten beyond this many bytes, which bounds a worker's memory.
KNOWN_BYTES = 5_000_000

IS_BLANK = np.isin(np.arange(256), [0x20, 0x09, 0x0A])
IS_VISIBLE = (np.arange(256) > 0x20) & (np.arange(256) < 0x7F)
IS_LETTER = np.array([b < 0x80 and chr(b).isalpha() for b in range(256)])
IS_MARK = IS_VISIBLE & ~np.array([b < 0x80 and chr(b).isalnum() for b in range(256)])


def default_tokenizer() -> str:
    """The tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def byte_characters() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Visible characters of Latin-1 stand for themselves; the other bytes take the code points
    from 256 on, in order.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + k) for k, b in enumerate(others)}


def cuts(data: np.ndarray) -> np.ndarray:
    """For each byte, whether a stretch may begin there.

    Only what is sure counts: behind the bytes C3 to DF stand two-byte characters, none of
    which is white space; after other characters beyond ASCII no stretch ends.
    """
    begins = np.zeros(len(data), bool)
    if len(data) < 3:
        return begins
    before, own = data[:-1], data[1:]
    two_bytes = np.zeros(len(before), bool)
    two_bytes[1:] = (before[1:] >= 0x80) & (data[:-2] >= 0xC3) & (data[:-2] < 0xE0)
    begins[1:] = IS_BLANK[own] & (IS_VISIBLE[before] | two_bytes)
    begins[1:] |= IS_MARK[own] & IS_LETTER[before]
    # A single line break parts from the visible character after it.
    begins[1:] |= IS_VISIBLE[own] & (before == 0x0A) & begins[:-1]
    return begins


def runs_of(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size, back to back."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


class StretchEncoder:
    """Token ids of texts; strings that look like special tokens are ordinary text.

    A tokenizer of another kind takes its own ``cuts`` and ``encode_stretches``.
    """

    cuts = staticmethod(cuts)

    def __init__(self, tokenizer: bytes):
        self.tokenizer = Tokenizer.from_buffer(tokenizer)
        self.tokenizer.encode_special_tokens = True
        self.characters = byte_characters()
        self.known: dict[bytes, bytes] = {}
        self.known_bytes = 0

    def encode_stretches(self, stretches: list[bytes]) -> Iterator[tuple[bytes, list[int]]]:
        """Each stretch with its ids, in any order."""
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks share the cores already
        model, rest = self.tokenizer.model, []
        for own in stretches:
            if WORD.fullmatch(own.decode()):
                tokens = model.tokenize(own.decode("latin-1").translate(self.characters))
                yield own, [token.id for token in tokens]
            else:
                rest.append(own)
        found = self.tokenizer.encode_batch_fast([own.decode() for own in rest], add_special_tokens=False)
        yield from zip(rest, (tokens.ids for tokens in found))

    def _learn(self, stretches: list[bytes]) -> None:
        if self.known_bytes > KNOWN_BYTES:
            self.known, self.known_bytes = {}, 0
        known = self.known
        fresh = [own for own in stretches if own not in known]
        self.known_bytes += sum(map(len, fresh))
        known.update((own, array("I", ids).tobytes()) for own, ids in self.encode_stretches(fresh))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts back to back, and the n + 1 places where the texts' ids begin."""
        data, offsets = joined_texts(texts)
        begins = self.cuts(data)
        begins[offsets[:-1][offsets[:-1] < len(data)]] = True
        starts = np.flatnonzero(begins)
        edges = np.append(starts, len(data))
        buffers = [None, pa.py_buffer(edges), pa.py_buffer(np.ascontiguousarray(data))]
        parts = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).dictionary_encode()
        distinct = parts.dictionary.to_pylist()
        self._learn(distinct)
        ids = [self.known[own] for own in distinct]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat = np.frombuffer(b"".join(ids), np.uint32)
        which = parts.indices.to_numpy()
        ends = np.append(0, np.cumsum(sizes[which]))
        source = runs_of((np.cumsum(sizes) - sizes)[which], sizes[which])
        return flat[source], ends[np.searchsorted(starts, offsets)]


def share_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """A tokenizer file's content for all tasks, read where the job starts."""
    with open(path or default_tokenizer(), "rb") as file:
        return spark.sparkContext.broadcast({"tokenizer": file.read()})


def encoder_of(shared: Broadcast) -> StretchEncoder:
    """The encoder of a shared tokenizer.

    A worker process keeps a broadcast value from one task to the next, and so the stretches
    that the encoder in it knows.
    """
    own = shared.value
    if "encoder" not in own:
        own["encoder"] = StretchEncoder(own["tokenizer"])
    return own["encoder"]


def vocabulary_size(shared: Broadcast) -> int:
    return Tokenizer.from_buffer(shared.value["tokenizer"]).get_vocab_size()
