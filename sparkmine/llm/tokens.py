"""Exact token counts of whole texts, huge ones included.

Texts longer than a chunk are encoded as overlapping chunks with token offsets.
Neighbouring chunks are spliced at a boundary that both encodings share inside
their overlap and that no text around it can move; where the overlap holds none,
it is widened. Memory stays bounded by the chunk, not by the document.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 256

# The split rule of byte-level BPE vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# No piece of SPLIT_PATTERN goes on after a letter with a non-letter, or after a
# visible character with white space, so a piece ends at each such place.
_PIECE_END = re.compile(r"(?<=[^\W\d_])(?=[^\w]|\d)|(?<=\S)(?=\s)")

# Characters whose classes do not differ between Unicode versions or libraries.
_RARE = re.compile("[^\\t\\n\\r -~¡-ɏ‐-‧€]")


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteLevelEncoder:
    """Token ids of a byte-level BPE vocabulary file (``tokenizers`` JSON).

    Common text takes the faster tiktoken with ranks from the same file; text with
    rarer characters goes through the tokenizers library itself.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        alphabet = byte_alphabet()
        ranks = {bytes(alphabet[c] for c in token): i for token, i in spec["model"]["vocab"].items() if not self._added(spec, token)}
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._tokenizer = Tokenizer.from_file(path)
        self._fast = tiktoken.Encoding("file", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=self._special)
        self.byte_lengths = np.zeros(1 + max([*ranks.values(), *self._special.values()]), np.int64)
        for token, i in [*ranks.items(), *((s.encode(), i) for s, i in self._special.items())]:
            self.byte_lengths[i] = len(token)

    @staticmethod
    def _added(spec: dict, token: str) -> bool:
        return any(t["content"] == token for t in spec["added_tokens"])

    def ids(self, text: str) -> list[int]:
        if _RARE.search(text):
            return self._tokenizer.encode(text, add_special_tokens=False).ids
        return self._fast.encode(text, allowed_special="all")


def _splice(encoder: ByteLevelEncoder, text: str, start: int, middle: int, end: int, left: np.ndarray) -> int | None:
    """A position in text[middle:end] where the chunk from ``start`` and the one from
    ``middle`` both end a token and a piece always ends; None if there is none."""
    overlap = text[middle:end]
    lead = len(text[start:middle].encode())
    left_ends = set((left - lead).tolist())
    right_ends = set(np.cumsum(encoder.byte_lengths[encoder.ids(text[middle : end + len(overlap)])]).tolist())
    for match in _PIECE_END.finditer(overlap, len(overlap) // 4, len(overlap) - 1):
        at = len(overlap[: match.start()].encode())
        if at in left_ends and at in right_ends:
            return middle + match.start()
    return None


def count_tokens(encoder: ByteLevelEncoder, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """The number of tokens of ``text``, encoded in chunks of about ``chunk`` characters."""
    total, start, size, shared = 0, 0, chunk, overlap
    while start + size < len(text):
        end = start + size
        ids = encoder.ids(text[start:end])
        ends = np.cumsum(encoder.byte_lengths[ids])
        cut = None
        while cut is None and shared < size:
            cut = _splice(encoder, text, start, end - shared, end, ends)
            if cut is None:
                shared *= 2
        if cut is None:  # nothing to align by in the whole chunk: a longer one is needed
            size *= 2
        else:
            total += int(np.searchsorted(ends, len(text[start:cut].encode()), "right"))
            start, size = cut, chunk
        shared = overlap
    return total + len(encoder.ids(text[start:]))


@lru_cache(maxsize=4)
def _encoder(path: str) -> ByteLevelEncoder:
    return ByteLevelEncoder(path)


def token_counts(documents: DataFrame, vocabulary: str, limit: int = 512, chunk: int = CHUNK_CHARS) -> DataFrame:
    """Bytes and tokens of each whole text, and whether the tokens exceed ``limit``.

    ``vocabulary`` is a file every executor can open. Special strings inside a
    text count as the library's default has them: one token each. Null and empty
    texts have 0 bytes and 0 tokens. Only doc_id and text are read; each input row
    gives one output row, repeated rows too.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary)
        for batch in batches:
            sizes, counts = [], []
            for value in batch["text"]:
                text = value.as_py() or ""
                sizes.append(len(text.encode()))
                counts.append(count_tokens(encoder, text, chunk))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(counts, pa.int64()), pa.array([n > limit for n in counts], pa.bool_())],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    return documents.select("doc_id", "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
