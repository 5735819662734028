"""Encode texts as byte-level BPE token ids, and decode them, with the tiktoken library."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsync.llm.tables import prepare_session, read_table, texts_of

# The pattern that the rank file's vocabulary was made with.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# No match of the pattern crosses from a letter or digit to a space or newline, so a text
# may be cut there without changing its tokens.
SAFE_BOUNDARY = re.compile(r"(?<=[^\W_])(?=[ \n])")
PIECE_CHARS = 1 << 16

# The pattern tries a run of white space from its end, which takes too much memory for very long
# ones. The whole run is one match, but for its last character if a visible one follows.
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{65536,}")

RESULT = "doc_id long, token_ids binary, decoded binary, n_tokens long"
RESULT_ARROW = pa.schema(
    [("doc_id", pa.int64()), ("token_ids", pa.binary()), ("decoded", pa.binary()), ("n_tokens", pa.int64())]
)


def default_ranks() -> str:
    """The rank file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def load_encoding(ranks: bytes) -> tiktoken.Encoding:
    """An encoding without special tokens from the content of a rank file."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    table = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Cut a long text at safe boundaries into pieces of about ``size`` characters."""
    start = 0
    while len(text) - start > size:
        found = SAFE_BOUNDARY.search(text, start + size)
        if not found:
            break
        yield text[start : found.start()]
        start = found.start()
    yield text[start:]


def encode(encoding: tiktoken.Encoding, text: str, size: int = PIECE_CHARS) -> np.ndarray:
    """Token ids of a whole text as unsigned 32-bit integers."""

    def split(part: str) -> list[np.ndarray]:
        return [encoding.encode_to_numpy(piece, disallowed_special=()) for piece in pieces(part, size)]

    parts, at = [], 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        parts += split(text[at : run.start()])
        parts.append(np.array(encoding._encode_single_piece(text[run.start() : end]) if end > run.start() else [], "<u4"))
        at = end
    return np.concatenate(parts + split(text[at:])).astype("<u4", copy=False)


def _round_trip(ranks) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks.value)
        for batch in batches:
            ids = [encode(encoding, text or "") for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([own.tobytes() for own in ids], pa.binary()),
                    pa.array([encoding.decode_bytes(own.tolist()) for own in ids], pa.binary()),
                    pa.array(list(map(len, ids)), pa.int64()),
                ],
                schema=RESULT_ARROW,
            )

    return run


def encoded(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """``token_ids`` (little-endian unsigned 32-bit integers), ``decoded`` bytes and ``n_tokens``.

    Strings that look like special tokens are ordinary text. Null and empty texts have no
    tokens. The rank file is read once, where the job starts, and sent to the executors.
    Rows without an id are left out, and so are columns other than ``doc_id`` and ``text``.
    """
    prepare_session(docs.sparkSession)
    with open(ranks_path or default_ranks(), "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    return texts_of(docs).mapInArrow(_round_trip(ranks), RESULT)


def token_digests_job(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of each document, and digests of its token ids and of the decoded bytes."""
    return encoded(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
