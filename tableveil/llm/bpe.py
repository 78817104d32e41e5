"""Byte-pair encoding and decoding of text columns.

``encode_text`` gives exactly the ids that applying a vocabulary's merges in
order of rank gives, but walks each word once, from left to right: an
Aho-Corasick automaton proposes the longest vocabulary entry at a position, a
table of pair compatibility says whether merging could have produced that
entry next to the one before it, and a rejected entry is replaced by its next
shorter prefix or, when there is none, by backtracking.  Positions found to be
dead ends are never tried again, so the work stays linear in the text.

``decode_ids`` looks ids up in an offset table: one buffer with every entry's
text and an array of where each begins.

The vocabulary is a ``tokenizers`` JSON file of a BPE model with word ends,
whose words are split off by white space first.  The file is read from a local
path once per Python worker.

Nulls encode like empty text (no ids) and a null list decodes to empty text;
ids outside the vocabulary are left out when decoding.
"""

from __future__ import annotations

import json
import os
import zlib
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

WORD_BPE = "word_bpe_49k.json"
# Words remembered per Python worker before the memory is emptied.
REMEMBERED = 400_000
# Documents whose ids are expanded at once, to bound a worker's memory.
SLICE = 256
# Characters Python counts as white space and Unicode's White_Space does not.
_SEPARATORS = regex.compile("[\x1c-\x1f]")
_SPACE = regex.compile(r"\s+")
# Added to a word's last symbol, so that word ends are symbols of their own.
_END = 256
# Below this character, text is in composed form and every release of Unicode agrees on its letters.
_PLAIN = "\u0250"


def default_tokenizer() -> str:
    """The word BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], WORD_BPE)


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class BpeEncoder:
    """Encodes text with one vocabulary file; keeps a bounded memory of words seen."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        suffix = model["end_of_word_suffix"]
        self._bytes = bytes_of = byte_alphabet()

        def symbols(token: str) -> str:
            ends = token.endswith(suffix) and token != suffix
            s = "".join(chr(bytes_of[c]) for c in (token[: -len(suffix)] if ends else token))
            return s[:-1] + chr(ord(s[-1]) + _END) if ends else s

        vocab = model["vocab"]
        self._id = {symbols(t): i for t, i in vocab.items()}
        self._text = {i: s for s, i in self._id.items()}
        self._merged: dict[tuple[int, int], int] = {}
        self._parts: dict[int, tuple[int, int, int]] = {}
        for rank, (a, b) in enumerate(model["merges"]):
            pair = (vocab[a], vocab[b])
            self._merged[pair] = rank
            self._parts[vocab[a + b]] = (rank, *pair)
        self._longest = ahocorasick.Automaton()
        for s, i in self._id.items():
            self._longest.add_word(s, i)
        self._longest.make_automaton()
        self._shorter: dict[int, int] = {}
        self._compatible: dict[tuple[int, int], bool] = {}

        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._added = {t: np.array([i], "<u4").tobytes() for t, i in added.items()}
        self._split_added = regex.compile("(" + "|".join(map(regex.escape, added)) + ")") if added else None
        self._rules = Tokenizer.from_file(path)
        self._words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self._pieces: dict[str, bytes] = {}
        self._chunks = _Remembered(self._encode_chunk)

        table = {i: t for t, i in (vocab | added).items()}
        self.entries = pa.array([table.get(i, "") for i in range(max(table) + 1)])

    def _prefix(self, token: int) -> int:
        """The next shorter entry that the token starts with; -1 if there is none."""
        if token not in self._shorter:
            s = self._text[token][:-1]
            while s and s not in self._id:
                s = s[:-1]
            self._shorter[token] = self._id[s] if s else -1
        return self._shorter[token]

    def _fit(self, first: int, second: int) -> bool:
        """Whether merging by rank can leave these two tokens side by side.

        Both tokens are taken apart again, latest merge first.  If at some
        point the pieces that touch would have merged with each other before
        the next merge inside either token, the two never stand side by side.
        """
        a, b = first, second
        until_a = until_b = len(self._merged)
        while True:
            rank = self._merged.get((a, b))
            if rank is not None and rank < until_a and rank <= until_b:
                return False
            made_a = self._parts[a][0] if a in self._parts else -1
            made_b = self._parts[b][0] if b in self._parts else -1
            if made_a < 0 and made_b < 0:
                return True
            if made_a > made_b:
                until_a, _, a = self._parts[a]
            else:
                until_b, b, _ = self._parts[b]

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word, given as its symbols (a character for each byte, the last one marked)."""
        tokens: list[int] = []
        ends = [0]
        dead = set()
        size = len(word)
        candidate = next(self._longest.iter_long(word, 0))[1]
        while True:
            at = ends[-1]
            end = at + len(self._text[candidate])
            fits = end not in dead
            if fits and tokens:
                pair = (tokens[-1], candidate)
                fits = self._compatible.get(pair)
                if fits is None:
                    if len(self._compatible) > 4 * REMEMBERED:
                        self._compatible.clear()
                    fits = self._compatible[pair] = self._fit(*pair)
            if fits:
                tokens.append(candidate)
                ends.append(end)
                if end == size:
                    return tokens
                candidate = next(self._longest.iter_long(word, end))[1]
                continue
            candidate = self._prefix(candidate)
            while candidate < 0:
                dead.add(ends.pop())
                candidate = self._prefix(tokens.pop())

    def _encode_piece(self, piece: str) -> bytes:
        found = self._pieces.get(piece)
        if found is None:
            if len(self._pieces) >= REMEMBERED:
                self._pieces.clear()
            s = piece.encode("utf-8").decode("latin-1")
            ids = self.encode_word(s[:-1] + chr(ord(s[-1]) + _END))
            found = self._pieces[piece] = np.array(ids, "<u4").tobytes()
        return found

    def _encode_chunk(self, chunk: str) -> bytes:
        """Ids of a run of characters between white space."""
        if chunk.isascii() or max(chunk) < _PLAIN:
            text = chunk.lower()
            if text.isalpha():
                return self._encode_piece(text)
            if text[:-1].isalpha():
                return self._encode_piece(text[:-1]) + self._encode_piece(text[-1])
            pieces = self._words.findall(text)
        else:
            # The file's own rules decide how rarer characters are composed, lower-cased and split.
            split = self._rules.pre_tokenizer.pre_tokenize_str(self._rules.normalizer.normalize_str(chunk))
            pieces = [bytes(self._bytes[c] for c in p).decode("utf-8") for p, _ in split]
        return b"".join(map(self._encode_piece, pieces))

    def encode(self, text: str | None) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        if self._split_added and "<" in text:
            parts = self._split_added.split(text)
            if len(parts) > 1:
                return b"".join(self._added.get(p) or self._encode_plain(p) for p in parts)
        return self._encode_plain(text)

    def _encode_plain(self, text: str) -> bytes:
        chunks = filter(None, _SPACE.split(text)) if _SEPARATORS.search(text) else text.split()
        return b"".join(map(self._chunks.__getitem__, chunks))


class _Remembered(dict):
    """A dictionary that computes missing values and starts afresh when full."""

    def __init__(self, compute) -> None:
        super().__init__()
        self._compute = compute

    def __missing__(self, key: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        value = self._compute(key)
        if len(key) <= 40:
            self[key] = value
        return value


@lru_cache(maxsize=2)
def encoder(path: str) -> BpeEncoder:
    """The encoder of a vocabulary file, built once per Python process."""
    return BpeEncoder(path)


def encode_text(text: Column, tokenizer: str) -> Column:
    """Token ids (array of int) of a text column."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        bpe = encoder(tokenizer)
        parts = []
        for at in range(0, len(texts), SLICE):
            ids = [bpe.encode(t) for t in texts.slice(at, SLICE).to_pylist()]
            offsets = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype=np.int32)
            values = np.frombuffer(b"".join(ids), "<i4")
            parts.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(values)))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return encode(text)


def decode_ids(ids: Column, tokenizer: str) -> Column:
    """Text of a column of token ids: the entries with a space between them."""

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        entries = encoder(tokenizer).entries
        parts = []
        for at in range(0, len(lists), SLICE):
            part = lists.slice(at, SLICE)
            values, sizes = part.flatten(), pc.fill_null(pc.list_value_length(part), 0)
            numbers = pc.fill_null(values, -1).to_numpy(zero_copy_only=False)
            known = (numbers >= 0) & (numbers < len(entries))
            ends = np.cumsum(sizes.to_numpy(zero_copy_only=False))
            kept = np.concatenate([[0], np.cumsum(known)])[np.concatenate([[0], ends]).astype(np.int64)]
            texts = pa.ListArray.from_arrays(
                pa.array(kept.astype(np.int32)), entries.take(pa.array(numbers[known]))
            )
            parts.append(pc.binary_join(texts, " "))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    return decode(ids)


def crc32_of(ids: bytes, start: int, length: int) -> int:
    """CRC-32 of ``length`` ids from ``start`` on, in their little-endian form."""
    return zlib.crc32(memoryview(ids)[4 * start : 4 * (start + length)])
