"""Byte-level BPE on whole blocks of text, exactly as the tokenizers library does it.

The library first cuts a text into pre-tokens and merges each one on its own.  So a
block's distinct pre-tokens are all that needs encoding.  Vocabulary strings are proven
once, on the driver, to encode alone as one token; they are looked up.  Only the rest
is merged, and a worker remembers the outcome in arrays of fixed size.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from editpulse.llm.words import mix, powers, text_bytes

#: Places for encoded pre-tokens in a worker's memory (24 bytes each), and ids kept for them (4 bytes each).
SLOTS = 1 << 21
POOL_IDS = 6_000_000

LETTER, NUMBER, OTHER, SPACE, UNKNOWN = range(5)
APOSTROPHE = 39
#: What the split pattern keeps together with an apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_BYTES = np.random.default_rng(20240305).integers(1, 2**63, (2, 256), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE tokenizer file and its strings that encode alone as one token, to be sent to the executors."""

    spec: str
    pieces: pa.Array = field(compare=False)
    ids: np.ndarray = field(compare=False)


@lru_cache(maxsize=4)
def read_vocabulary(path: str, special: bool = True) -> Vocabulary:
    """Read and prove the vocabulary of a tokenizer file; it must be plain byte-level BPE.

    Without ``special``, the strings of special tokens inside a text are ordinary text.
    """
    with open(path, encoding="utf-8") as file:
        config = json.load(file)
    split = config["pre_tokenizer"] or {}
    plain = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split["add_prefix_space"]
    if config["model"]["type"] != "BPE" or config["normalizer"] or not plain:
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    if any(config["model"]["vocab"][a + b] != 256 + i for i, (a, b) in enumerate(_merges(config))):
        raise ValueError(f"{path} does not number its tokens in the order of its merges")
    if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in config["added_tokens"]):
        raise ValueError(f"{path} has added tokens that take in neighbouring characters")
    if not special:
        config |= {"added_tokens": [], "post_processor": None}
    spec = json.dumps(config)
    pieces, ids = _whole_tokens(_library(spec))
    return Vocabulary(spec, pieces, ids)


def _library(spec: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_str(spec)


def _merges(config: dict) -> list[list[str]]:
    return [pair.split(" ") if isinstance(pair, str) else pair for pair in config["model"]["merges"]]


def _byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    A character that is itself in Latin-1 stands for its own byte, those from 256 on for the rest.
    """
    from tokenizers import pre_tokenizers

    alphabet = pre_tokenizers.ByteLevel.alphabet()
    own = {c: ord(c) for c in alphabet if ord(c) < 256}
    return own | dict(zip(sorted(set(alphabet) - set(own)), sorted(set(range(256)) - set(own.values())), strict=True))


def token_bytes(vocabulary: Vocabulary) -> pa.Array:
    """The bytes of each token, by id; special tokens have none."""
    model, byte = json.loads(vocabulary.spec)["model"], _byte_alphabet()
    out = [b""] * (max(model["vocab"].values()) + 1)
    for piece, i in model["vocab"].items():
        if i < 256 + len(model["merges"]):
            out[i] = bytes(map(byte.get, piece))
    return pa.array(out, pa.large_binary())


def _merger(vocabulary: Vocabulary):
    """Merges one pre-token by the order of the ids, several times faster than the library that cuts the text."""
    import tiktoken

    ranks = {piece: i for i, piece in enumerate(token_bytes(vocabulary).to_pylist()) if piece}
    return tiktoken.Encoding("merges", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})


def _whole_tokens(library) -> tuple[pa.Array, np.ndarray]:
    """The vocabulary's strings that the library encodes as one token, and the ids they get."""
    from tokenizers import decoders

    decode = decoders.ByteLevel()
    strings = sorted({decode.decode([piece]) for piece in library.get_vocab(with_added_tokens=False)})
    strings = [s for s in strings if s and "�" not in s]
    found = [e.ids for e in library.encode_batch_fast(strings, add_special_tokens=False)]
    whole = [(s.encode(), ids[0]) for s, ids in zip(strings, found, strict=True) if len(ids) == 1]
    return pa.array([s for s, _ in whole], pa.large_binary()), np.array([i for _, i in whole], np.uint32)


@lru_cache(maxsize=2)
def encoder(vocabulary: Vocabulary) -> "Encoder":
    """One encoder for each worker process and tokenizer."""
    return Encoder(vocabulary)


def _hashes(data: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit hashes of the pieces that begin at ``start`` and together make up ``data``."""
    length = np.diff(start, append=len(data))
    factor = powers(int(length.max()))[np.arange(len(data)) - np.repeat(start, length)]
    first, second = (mix(np.add.reduceat(table[data] * factor, start)) for table in _BYTES)
    return first, second ^ length.astype(np.uint64)


class Memory:
    """Ids of encoded pieces.  A piece has one place, found by its hash; a newer piece may take it over."""

    def __init__(self, pieces: pa.Array, ids: np.ndarray):
        self.slots = np.zeros((2, SLOTS), np.uint64)
        self.first, self.size = np.zeros(SLOTS, np.int32), np.zeros(SLOTS, np.int32)
        self.pool = np.zeros(POOL_IDS, np.uint32)
        self.used = 0
        self.lasting = np.zeros(SLOTS, bool)
        data, offsets = text_bytes(pieces)
        if len(ids):
            self.keep(_hashes(data, offsets[:-1]), ids, np.ones(len(ids), np.int64))
        self.lasting = self.size > 0
        self.lasting_ids = self.used

    def find(self, hashes: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which pieces are known, and where their ids are in the pool."""
        place = (hashes[0] & np.uint64(SLOTS - 1)).astype(np.int64)
        size = self.size[place]
        known = (self.slots[0][place] == hashes[0]) & (self.slots[1][place] == hashes[1]) & (size > 0)
        return known, self.first[place], size

    def keep(self, hashes: tuple[np.ndarray, np.ndarray], ids: np.ndarray, size: np.ndarray) -> None:
        """Remember new pieces; when the pool is full, all but the whole tokens are forgotten first."""
        if self.used + len(ids) > POOL_IDS:
            self.size[~self.lasting] = 0
            self.used = self.lasting_ids
        if self.used + len(ids) > POOL_IDS:
            return
        self.pool[self.used:self.used + len(ids)] = ids
        place = (hashes[0] & np.uint64(SLOTS - 1)).astype(np.int64)
        # of several new pieces with one place, the last gets it
        free = np.flatnonzero(~self.lasting[place])
        _, last = np.unique(place[free][::-1], return_index=True)
        chosen = free[len(free) - 1 - last]
        place = place[chosen]
        self.slots[0][place], self.slots[1][place] = hashes[0][chosen], hashes[1][chosen]
        self.first[place], self.size[place] = (self.used + np.cumsum(size) - size)[chosen], size[chosen]
        self.used += len(ids)


class Encoder:
    """Encodes blocks of texts without begin, end or added special tokens."""

    def __init__(self, vocabulary: Vocabulary):
        self.library = _library(vocabulary.spec)
        self.added = [token["content"] for token in json.loads(vocabulary.spec)["added_tokens"]]
        self.kind = np.full(0x110000, UNKNOWN, np.uint8)
        self.memory = Memory(vocabulary.pieces, vocabulary.ids)
        self.merger = _merger(vocabulary)

    def _merge(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces, one after another, and the number of ids of each."""
        ids = [self.merger.encode_ordinary(piece) for piece in pieces]
        size = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter(chain.from_iterable(ids), np.uint32, int(size.sum())), size

    def _kinds(self, chars: np.ndarray) -> np.ndarray:
        """Letter, number, white space or other; the library itself is asked about each new character."""
        kinds = self.kind[chars]
        if (kinds == UNKNOWN).any():
            split = self.library.pre_tokenizer.pre_tokenize_str
            for c in np.unique(chars[kinds == UNKNOWN]).tolist():
                joins = [k for k, before in ((LETTER, "a"), (NUMBER, "1"), (OTHER, "!"))
                         if len(split(before + chr(c))) == 1]
                self.kind[c] = joins[0] if joins else SPACE
            kinds = self.kind[chars]
        return kinds

    def _piece_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Byte positions at which a pre-token begins."""
        at = np.flatnonzero(data & 0xC0 != 0x80)
        chars = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        n, kinds = len(chars), self._kinds(chars)
        text = np.zeros(n + 1, bool)
        text[np.searchsorted(at, offsets)] = True
        begins = text[:n].copy()
        begins[1:] |= kinds[1:] != kinds[:-1]
        space = kinds == SPACE
        # the last white space before a word stands alone, or joins the word if it is a blank
        last = np.flatnonzero(space[:-1] & ~space[1:] & ~text[1:n])
        begins[last] = True
        begins[last[chars[last] == 32] + 1] = False
        quote = np.flatnonzero((chars[:-1] == APOSTROPHE) & begins[:-1] & ~text[1:n])
        for ending in CONTRACTIONS:
            hit = quote[quote + len(ending) < n]
            for k, letter in enumerate(ending, 1):
                hit = hit[(chars[hit + k] == ord(letter)) & ~text[hit + k]]
            begins[hit + 1] = False
            after = hit + len(ending) + 1
            begins[after[after < n]] = True
        return at[begins]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, one after another, and the number of tokens of each; null is empty."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        special = np.zeros(len(texts), bool)
        for content in self.added:
            special |= pc.match_substring(texts, content).to_numpy(zero_copy_only=False)
        plain = pc.if_else(pa.array(special), "", texts) if special.any() else texts
        data, offsets = text_bytes(plain)
        if len(data):
            start = self._piece_starts(data, offsets)
            ids, size = self._look_up(data, start)
            total = np.concatenate(([0], np.cumsum(size)))
            counts = np.diff(total[np.searchsorted(start, offsets)])
        else:
            ids, counts = np.empty(0, np.uint32), np.zeros(len(texts), np.int64)
        if special.any():
            parts = np.split(ids, np.cumsum(counts)[:-1])
            for row in np.flatnonzero(special):
                parts[row] = np.array(self.library.encode(texts[row].as_py(), add_special_tokens=False).ids, np.uint32)
            ids, counts = np.concatenate(parts), np.array([len(p) for p in parts], np.int64)
        return ids, counts

    def _look_up(self, data: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces, one after another, and the number of ids of each."""
        hashes = _hashes(data, start)
        known, first, size = self.memory.find(hashes)
        pool = self.memory.pool
        new = np.flatnonzero(~known)
        if len(new):
            _, one, which = np.unique(hashes[0][new] ^ mix(hashes[1][new]), return_index=True, return_inverse=True)
            one = new[one]
            end = np.append(start, len(data))[one + 1]
            raw = data.tobytes()
            fresh, lengths = self._merge([raw[a:b].decode() for a, b in zip(start[one].tolist(), end.tolist(), strict=True)])
            first[new] = (len(pool) + np.cumsum(lengths) - lengths)[which]
            size[new] = lengths[which]
            pool = np.concatenate([pool, fresh])
        shift = first - (np.cumsum(size, dtype=np.int64) - size)
        ids = pool[np.arange(size.sum(dtype=np.int64)) + np.repeat(shift, size)]
        if len(new):
            self.memory.keep((hashes[0][one], hashes[1][one]), fresh, lengths)
        return ids, size
