"""Token ids of word-based BPE vocabularies, cached by word.

With such a vocabulary white space only separates words, so a text's ids are the
joined ids of its words. Corpora repeat most words; each worker remembers the ids
of the words it has met, up to a bound.
"""

from __future__ import annotations

import json
import re

import numpy as np

from sparkmine.llm.tokens import byte_alphabet

WORD_END = "</w>"
REMEMBERED_WORDS = 1_000_000

_END_BYTE = b"\xff"  # never part of UTF-8
# Latin letters and signs that lower-casing maps one by one and normalisation keeps,
# without the superscript and fraction digits.
_LATIN = re.compile("[!-~¡-±´-¸º»¿-ɏ]*")
_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\w]|_)+")
_ODD_SPACE = re.compile("[\x1c-\x1f\x85᠎​]")


class WordEncoder(dict):
    """Maps a word to its ids as little-endian 32-bit bytes.

    Words of Latin letters go straight to a byte-pair encoder built from the
    vocabulary file; others go through the tokenizers library.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        super().__init__()
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        alphabet = byte_alphabet()

        def spelled(token: str) -> bytes:
            ends = token.endswith(WORD_END) and token != WORD_END
            return bytes(alphabet[c] for c in (token[: -len(WORD_END)] if ends else token)) + _END_BYTE * ends

        # Joining a letter with the word end comes first, then the merges in their order.
        single = [bytes([b]) for b in range(256)]
        order = single + [b + _END_BYTE for b in single if b != _END_BYTE]
        order += [spelled("".join(m if isinstance(m, list) else m.split(" "))) for m in model["merges"]]
        ids = {spelled(t): i for t, i in model["vocab"].items() if all(c in alphabet for c in t.removesuffix(WORD_END))}
        ranks = {token: rank for rank, token in enumerate(dict.fromkeys(order))}
        self._ids = [ids.get(token, 0).to_bytes(4, "little") for token in ranks]
        self._merge = tiktoken.Encoding("words", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})._core_bpe.encode_single_piece
        self._tokenizer = Tokenizer.from_file(path)

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        if _LATIN.fullmatch(word) and "<|" not in word:
            lowered = word.lower()
            pieces = [lowered] if lowered.isalpha() else _PIECES.findall(lowered)
            found = b"".join([self._ids[rank] for piece in pieces for rank in self._merge(piece.encode() + _END_BYTE)])
        else:
            found = self._library_ids(word)
        self[word] = found
        return found

    def _library_ids(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian 32-bit bytes."""
        if _ODD_SPACE.search(text):  # white space to some libraries only
            return self._library_ids(text)
        return b"".join(map(self.__getitem__, text.split()))
