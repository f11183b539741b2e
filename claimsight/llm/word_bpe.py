"""Fast, exact encoding with byte-level BPE vocabularies that mark word ends.

White space only parts words under these vocabularies, so a text's ids are those of its
words in a row, and each distinct word is encoded once per worker. The vocabulary's ids
follow its merge order, which lets tiktoken do the merging, some ten times faster than the
tokenizers library. Anything unusual (rare scripts, control characters, special tokens)
goes through the tokenizers library itself; the ids are the same either way.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array

import regex
import tiktoken
from tokenizers import Tokenizer

from claimsight.llm.batches import WordCache

WORD_END = "</w>"
PARTS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
FIND_PARTS = regex.compile(PARTS).findall
ASCII = re.compile(rb"[!-~]+")
LATIN = re.compile(r"[!-~¡-ɏ]+")


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


class WordEncoder:
    """Texts to ids, as unsigned 32-bit integers in the machine's (little-endian) order.

    ``tokenizer_json`` is the content of a tokenizers file.
    """

    def __init__(self, tokenizer_json: bytes):
        self.tokenizer = Tokenizer.from_str(tokenizer_json.decode())
        spec = json.loads(tokenizer_json)
        self.special = [t["content"].encode().lower() for t in spec["added_tokens"]]
        self.merger = self._merger(spec)
        self.cache = WordCache(self._word, limit=1_000_000)

    @staticmethod
    def _merger(spec: dict) -> tiktoken.Encoding | None:
        model, vocab = spec["model"], spec["model"]["vocab"]
        parts = [s.get("pattern", {}).get("Regex") for s in
                 (spec["pre_tokenizer"] or {}).get("pretokenizers", [])]
        joined = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
        first = len(vocab) - len(joined)
        if (model.get("end_of_word_suffix") != WORD_END or PARTS not in parts
                or any(vocab[m] != first + i for i, m in enumerate(joined))):
            return None
        symbols, ranks = byte_symbols(), {b"\0": len(vocab)}
        for token, rank in vocab.items():
            ends = token.endswith(WORD_END)
            raw = bytes(symbols[c] for c in (token[:-len(WORD_END)] if ends else token))
            if 0 not in raw:  # byte 0 marks the end of a word here
                ranks[raw + b"\0" * ends] = rank
        return tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks,
                                 special_tokens={})

    def _word(self, word: bytes) -> bytes:
        if self.merger is None:
            return self._exact(word.decode("utf-8", "replace"))
        if ASCII.fullmatch(word):  # in lower case already
            text = word.decode()
            parts = [text] if text.isalpha() else FIND_PARTS(text)
        else:
            text = word.decode("utf-8", "replace")
            lower = text.lower()
            if not (LATIN.fullmatch(text) and LATIN.fullmatch(lower)
                    and unicodedata.is_normalized("NFC", text)):
                return self._exact(text)
            parts = [lower] if lower.isalpha() else FIND_PARTS(lower)
        return array("I", self.merger.encode_ordinary("\0".join(parts) + "\0")).tobytes()

    def _exact(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, text: bytes) -> bytes:
        lower = text.lower()
        if any(s in lower for s in self.special):
            return self._exact(text.decode("utf-8", "replace"))
        return b"".join([self.cache[word] for word in lower.split()])
