"""Token ids of whole texts, with each distinct chunk of text encoded once per worker.

Byte-pair tokenizers that split at white space never join what stands on both sides of a
gap. A text is therefore cut before each gap of spaces and line feeds, and chunks seen
before are looked up. Texts whose gaps are single spaces and line breaks are cut by a plain split.
Texts with any other white space are encoded whole, as are those where a cut could matter.

Tokenizers that lower-case texts and split them by a word pattern encode each word by itself.
For these, plain texts are split by the same pattern, so that "Word", "word," and "word." share
one encoding.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from itertools import compress, count, repeat
from operator import is_

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

_CHUNK = re.compile(r"[ \n]*[^ \n]+|[ \n]+$")
_OTHER_SPACE = re.compile("[\t\x0b\x0c\r\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
_LONG_GAPS = ("  ", " \n", "\n\n\n", "\n\n ", "\n\n<")
_CACHE_CHUNKS = 1_000_000
_END = "<|endoftext|>"
_LETTERS = "a-z\xdf-\xf6\xf8-\u024f\u0430-\u045f"
"""Small Latin and Cyrillic letters that stay as they are in normal form C."""
_PLAIN = re.compile(f"[\t\n\r -~\xa1-\xa9\xab-\xb1\xb4\xb6-\xb8\xbb\xbf\xd7\xf7\u2010-\u2027{_LETTERS}]*")
_LOADED: dict[int, CachedEncoder] = {}


def tokenizer_text(name: str, folder: str | None = None) -> str:
    """Contents of a tokenizer file; the folder defaults to the setting TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _cut(text: str) -> list[str] | None:
    """The text's chunks, as keys: a space before a chunk is left out, and the first one has a mark."""
    if _OTHER_SPACE.search(text):
        return None
    if text[-1:] not in (" ", "\n") and not any(gap in text for gap in _LONG_GAPS):
        return f"\r{text}".replace("\n", " \n").split(" ")
    return [f"\r{chunk}" for chunk in _CHUNK.findall(text)]


def _chunk(key: str) -> str:
    return key[1:] if key[:1] == "\r" else key if key[:1] == "\n" else f" {key}"


def _word_pattern(tokenizer: str) -> re.Pattern | None:
    """What splits a plain lower-case text into words, if the tokenizer does no more before it merges."""
    match json.loads(tokenizer):
        case {
            "normalizer": {"normalizers": [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]},
            "pre_tokenizer": {
                "pretokenizers": [
                    {"type": "Split", "pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
                    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
                ]
            },
            "model": {"type": "BPE", "end_of_word_suffix": str(suffix)},
        } if suffix:
            pattern = pattern.replace(r"\p{L}", _LETTERS).replace(r"\p{N}", "0-9")
            return None if r"\p" in pattern else re.compile(pattern)
    return None


class CachedEncoder:
    """Encodes texts as little-endian unsigned 32-bit ids."""

    def __init__(self, text: str):
        self.tokenizer = Tokenizer.from_str(text)
        self.end = self.tokenizer.token_to_id(_END)
        self.known: dict[str, bytes] = {}
        self.sizes = None
        if isinstance(self.tokenizer.pre_tokenizer, ByteLevel):
            vocabulary = self.tokenizer.get_vocab()
            self.sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
            for token, i in vocabulary.items():
                self.sizes[i] = len(token)
        self.pattern = _word_pattern(text)
        self.words: dict[str, bytes] = {}
        if self.pattern:
            vocabulary, suffix = self.tokenizer.get_vocab(), self.tokenizer.model.end_of_word_suffix
            self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
            self.ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
            self.marks = [t.content.lower() for t in self.tokenizer.get_added_tokens_decoder().values()]

    def _whole(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def _joined(self, words: list[str]) -> list[bytes] | None:
        """Ids of words with a space before each, encoded as one text; cut where their bytes end."""
        ids = np.array(self.tokenizer.encode_batch_fast([f" {' '.join(words)}"], add_special_tokens=False)[0].ids, "<u4")
        ends = np.cumsum(self.sizes[ids])
        stops = np.cumsum([len(w.encode()) + 1 for w in words])
        cuts = np.searchsorted(ends, stops)
        if len(ids) <= cuts[-1] or (ends[cuts] != stops).any():
            return None
        data, cuts = ids.tobytes(), ((cuts + 1) * 4).tolist()
        return [data[i:j] for i, j in zip([0, *cuts], cuts, strict=False)]

    def _separated(self, chunks: list[str]) -> list[bytes]:
        """Ids of chunks, encoded as one text with the end-of-text token between them."""
        ids = np.array(self.tokenizer.encode_batch_fast([_END.join(chunks)], add_special_tokens=False)[0].ids, "<u4")
        data, cuts = ids.tobytes(), (np.flatnonzero(ids == self.end) * 4).tolist()
        return [data[i:j] for i, j in zip([0, *(k + 4 for k in cuts)], [*cuts, len(data)], strict=True)]

    def _learn(self, keys: list[str]) -> None:
        """Encode many chunks in few calls."""
        words = [k for k in keys if k[:1] > "\r" and _END not in k] if self.sizes is not None else []
        for at in range(0, len(words), 4096):
            some = words[at : at + 4096]
            self.known.update(zip(some, self._joined(some) or self._separated([_chunk(k) for k in some]), strict=True))
        rest = [k for k in keys if k not in self.known]
        plain, marked = [k for k in rest if _END not in k], [k for k in rest if _END in k]
        for at in range(0, len(plain), 4096):
            some = plain[at : at + 4096]
            self.known.update(zip(some, self._separated([_chunk(k) for k in some]), strict=True))
        self.known.update(zip(marked, self._whole([_chunk(k) for k in marked]), strict=True))

    def _encode_by_chunks(self, texts: list[str]) -> list[bytes]:
        parts = [_cut(t) for t in texts]
        if len(self.known) > _CACHE_CHUNKS:
            self.known = {}
        found = [list(map(self.known.get, p or ())) for p in parts]
        missing = [(ids, chunks, list(compress(count(), map(is_, ids, repeat(None))))) for ids, chunks in zip(found, parts, strict=True) if None in ids]
        self._learn(list({chunks[i] for _, chunks, places in missing for i in places}))
        for ids, chunks, places in missing:
            for i in places:
                ids[i] = self.known[chunks[i]]
        return [self._whole([t])[0] if p is None else b"".join(ids) for t, p, ids in zip(texts, parts, found, strict=True)]

    def _learn_words(self, words: list[str]) -> None:
        """Give ASCII words to the merges alone; encode others as one text, cut after each id that ends a word."""
        merge = self.tokenizer.model.tokenize
        self.words.update((w, array("I", [t.id for t in merge(w)]).tobytes()) for w in words if w.isascii())
        others = [w for w in words if not w.isascii()]
        for at in range(0, len(others), 256):
            some = others[at : at + 256]
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids, "<u4")
            data, cuts = ids.tobytes(), ((np.flatnonzero(self.ends_word[ids]) + 1) * 4).tolist()
            self.words.update(zip(some, [data[i:j] for i, j in zip([0, *cuts], cuts, strict=False)], strict=True))

    def _encode_by_words(self, texts: list[str]) -> list[bytes]:
        """Ids of plain lower-case texts."""
        parts = [t.split() for t in texts]
        distinct = set().union(*parts)
        if len(self.words) > _CACHE_CHUNKS:
            self.words = {}
        new = [(chunk, self.pattern.findall(chunk)) for chunk in distinct if chunk not in self.words]
        self._learn_words(list({w for _, words in new for w in words if w not in self.words}))
        self.words.update((chunk, b"".join([self.words[w] for w in words])) for chunk, words in new if len(words) > 1)
        ids = {w: self.words[w] for w in distinct}.__getitem__  # small, so it stays in the processor's cache
        return [b"".join(map(ids, p)) for p in parts]

    def encode(self, texts: list[str]) -> list[bytes]:
        if not self.pattern:
            return self._encode_by_chunks(texts)
        small = [t.lower() for t in texts]
        plain = [_PLAIN.fullmatch(t) is not None and not any(m in t for m in self.marks) for t in small]
        by_word = iter(self._encode_by_words(list(compress(small, plain))))
        by_chunk = iter(self._encode_by_chunks([t for t, p in zip(texts, plain, strict=True) if not p]))
        return [next(by_word if p else by_chunk) for p in plain]


def encoder(text: str) -> CachedEncoder:
    """The worker's encoder for a tokenizer file's contents, kept between tasks."""
    key = hash(text)
    if key not in _LOADED:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _LOADED[key] = CachedEncoder(text)
    return _LOADED[key]
