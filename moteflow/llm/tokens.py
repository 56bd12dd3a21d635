"""Byte-pair encoding by a deterministic token automaton.

The merge list is compiled, merge by merge, into an automaton over tokens that
accepts exactly the token sequences that byte-pair encoding produces.  Each
merge ``u v -> w`` adds a gadget: the state after ``u`` loses its arc ``v``, an
arc ``w`` appears wherever ``u`` was allowed, and the state after ``w`` copies
the one after ``v``.  Tokens whose states allow the same arcs share one state.

A word is encoded by running the automaton over its letters: exactly one
accepted path spells it, and its arcs are the tokens.  Decoding writes the
labels of the arcs.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from moteflow.llm.batches import add_from_text, read_table

WORD_END = "</w>"
# Words whose tokens a task keeps at hand, up to a length; when full, the store starts anew.
KNOWN_WORDS = 500_000
LONGEST_KNOWN = 40
NEVER = 1 << 30
# Byte-level vocabularies write printable bytes as themselves and the others as letters from 256 on.
_PRINTED = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_LETTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTED)}


class MergeAutomaton:
    """States and arcs for a vocabulary and its merges, in which each token comes from one merge.

    ``after`` gives the state after each token, ``kind`` the class of tokens
    that the same states allow, and ``arcs`` one bit for each state and class.
    """

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]]):
        size = max(vocab.values()) + 1
        born = np.full(size, -1, np.int32)
        left, right, level = (np.zeros(size, np.int32) for _ in range(3))
        lost: dict[int, list[tuple[int, int]]] = {}
        for rank, (a, b) in enumerate(merges):
            u, v, w = vocab[a], vocab[b], vocab[a + b]
            if born[w] >= 0:
                raise ValueError(f"two merges make the token {a + b!r}")
            born[w], left[w], right[w], level[w] = rank, u, v, level[u] + 1
            lost.setdefault(u, []).append((v, rank))
        order = np.argsort(born, kind="stable")
        by_level = [(t, born[t], left[t]) for k in range(1, level.max() + 1) for t in [order[level[order] == k]]]
        letters = sorted((i for t, i in vocab.items() if not t.endswith(WORD_END)), key=lambda i: born[i])
        # Arcs after each token when it was made, and the arcs of each distinct state in the end.
        row_of = {t: i for i, t in enumerate(letters)}
        fresh = np.zeros((len(letters), (size + 7) // 8), np.uint8)
        states = np.full((len(letters) + 1, (size + 7) // 8), 255, np.uint8)
        known = {hashlib.blake2b(np.packbits(np.ones(size, bool)).tobytes()).digest(): 0}
        after = np.zeros(size, np.int32)
        gone = np.full(size, NEVER, np.int32)  # when the state at hand loses each arc
        for t in letters:
            if born[t] < 0:
                arcs = np.ones(size, bool)
            else:
                arcs = np.unpackbits(fresh[row_of[int(right[t])]], count=size).view(bool)
                for v, rank in lost.get(int(right[t]), ()):
                    if rank < born[t]:
                        arcs[v] = False
            taken = lost.get(t, ())
            for v, rank in taken:
                gone[v] = rank
            for tokens, rank, first in by_level:
                at = np.searchsorted(rank, born[t])
                arcs[tokens[at:]] = arcs[first[at:]] & (gone[first[at:]] > rank[at:])
            fresh[row_of[t]] = np.packbits(arcs)
            for v, _ in taken:
                arcs[v], gone[v] = False, NEVER
            packed = np.packbits(arcs)
            after[t] = known.setdefault(hashlib.blake2b(packed.tobytes()).digest(), len(known))
            states[after[t]] = packed
        self._pack(vocab, after, states[:len(known)], size)

    def _pack(self, vocab: dict[str, int], after: np.ndarray, states: np.ndarray, size: int) -> None:
        """Keep one column for all tokens that the same states allow."""
        names = np.random.default_rng(7).integers(0, 1 << 63, len(states), np.uint64)
        column = np.zeros(size, np.uint64)
        for name, packed in zip(names, states):
            column += np.unpackbits(packed, count=size) * name
        _, chosen, kind = np.unique(column, return_index=True, return_inverse=True)
        self.arcs = [np.packbits(np.unpackbits(s, count=size)[chosen]).tobytes()
                     for s in states]
        self.pieces: dict[str, tuple | None] = {}  # beginnings of tokens: the arcs inside and at the end of a word
        for text in sorted({t.removesuffix(WORD_END) for t in vocab}):
            for k in range(1, len(text)):
                self.pieces.setdefault(text[:k], (None, None))
            self.pieces[text] = tuple(
                None if i is None else (i, int(kind[i]) >> 3, 128 >> (int(kind[i]) & 7), int(after[i]))
                for i in (vocab.get(text), vocab.get(text + WORD_END)))

    def _leaving(self, word: str, at: int, state: int) -> list[tuple[int, int, int]]:
        """Arcs from ``state`` that spell the word from ``at``: end, token and next state, longest last."""
        found, row, piece_of, n = [], self.arcs[state], self.pieces.get, len(word)
        for end in range(at + 1, n + 1):
            arcs = piece_of(word[at:end])
            if arcs is None:
                break
            arc = arcs[end == n]
            if arc is not None and row[arc[1]] & arc[2]:
                found.append((end, arc[0], arc[3]))
        return found

    def finish(self, state: int, rest: str, known: dict) -> tuple[int, ...] | None:
        """Tokens that spell the end of a short word from ``state``; None if no path does.

        ``known`` keeps the answers, since many words end alike.
        """
        found = known.get((state, rest), 0)
        if found == 0:
            found = None
            for end, token, after in reversed(self._leaving(rest, 0, state)):
                tail = self.finish(after, rest[end:], known) if end < len(rest) else ()
                if tail is not None:
                    found = (token, *tail)
                    break
            known[state, rest] = found
        return found

    def encode(self, word: str) -> list[int]:
        """Token ids of one word, already in the vocabulary's letters.

        Long arcs are tried first.  The accepted path to a letter is unique,
        so a letter that led nowhere is not visited again.
        """
        seen: set[int] = set()
        open_arcs, taken = [self._leaving(word, 0, 0)], []
        while True:
            if not open_arcs[-1]:
                open_arcs.pop()
                if not taken:
                    raise ValueError(f"the vocabulary lacks a letter of {word!r}")
                taken.pop()
                continue
            end, token, state = open_arcs[-1].pop()
            if end in seen:
                continue
            taken.append(token)
            if end == len(word):
                return taken
            seen.add(end)
            open_arcs.append(self._leaving(word, end, state))


class WordTokenizer:
    """Encode and decode whole texts as the tokenizer file ``path`` describes.

    The file's own normalizer and splitter cut a text into words; the
    automaton encodes the words.  Special tokens written in a text are
    tokens of their own.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            self.spec = f.read()
        spec = json.loads(self.spec)
        model = spec["model"]
        if model["type"] != "BPE" or model.get("end_of_word_suffix") != WORD_END:
            raise ValueError("expected byte-pair encoding with word ends")
        pairs = [tuple(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
        self.automaton = MergeAutomaton(model["vocab"], pairs)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.labels = {i: t for t, i in [*model["vocab"].items(), *self.special.items()]}
        self._ready()

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k not in ("splitter", "pattern", "known", "endings", "marks")}

    def __setstate__(self, state):
        self.__dict__.update(state)
        self._ready()

    def _ready(self) -> None:
        self.splitter = Tokenizer.from_str(self.spec)
        spec = json.loads(self.spec)
        steps = [n["type"] for n in spec["normalizer"].get("normalizers", [])]
        split = spec["pre_tokenizer"].get("pretokenizers", [{}])[0].get("pattern", {}).get("Regex")
        self.pattern = regex.compile(split) if split and steps == ["NFC", "Replace", "Lowercase"] else None
        self.marks = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")
        self.known: dict[str, bytes] = {}
        self.endings: dict[tuple[int, str], tuple[int, ...] | None] = {}

    def _word(self, word: str) -> tuple[int, ...] | list[int]:
        if len(word) > LONGEST_KNOWN:
            return self.automaton.encode(word)
        if len(self.endings) >= KNOWN_WORDS:
            self.endings.clear()
        ids = self.automaton.finish(0, word, self.endings)
        if ids is None:
            raise ValueError(f"the vocabulary lacks a letter of {word!r}")
        return ids

    def _words(self, plain: str) -> list[str]:
        """Words of a text without white space, in the vocabulary's letters.

        The tokenizer file's own steps cost more than the encoding, so they are
        kept for scripts where they do more than lower-case and split.
        """
        if self.pattern and plain.isprintable() and max(plain, default="") < "\u0250":
            lower = plain.lower()
            return [w if w.isascii() else w.encode().decode("latin-1").translate(_BYTE_LETTERS)
                    for w in self.pattern.findall(lower)]
        plain = self.splitter.normalizer.normalize_str(plain)
        return [w for w, _ in self.splitter.pre_tokenizer.pre_tokenize_str(plain)]

    def _chunk(self, chunk: str) -> bytes:
        """Ids of a text without white space."""
        if self.pattern and chunk.isascii() and chunk.isalpha():
            return array("I", self._word(chunk.lower())).tobytes()
        ids, at = [], 0
        for mark in [*self.marks.finditer(chunk), None]:
            for word in self._words(chunk[at:mark.start() if mark else len(chunk)]):
                ids += self._word(word)
            if mark:
                ids.append(self.special[mark[0]])
                at = mark.end()
        return array("I", ids).tobytes()

    def encode(self, text: str) -> bytes:
        """Token ids of a whole text as little-endian unsigned 32-bit integers."""
        known, out = self.known, []
        for chunk in _SPACE.split(text):
            ids = known.get(chunk)
            if ids is None:
                if len(known) >= KNOWN_WORDS:
                    known.clear()
                ids = self._chunk(chunk)
                if len(chunk) <= LONGEST_KNOWN:
                    known[chunk] = ids
            out.append(ids)
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """Labels of the tokens, special ones included, joined by single blanks."""
        return " ".join(map(self.labels.__getitem__, np.frombuffer(ids, "<u4").tolist()))


_SPACE = re.compile(r"[\x20\x09-\x0D]+")


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def encode_texts(docs: DataFrame, tokenizer_file: str, text: str = "text", decoded: str | None = None) -> DataFrame:
    """Add ``ids``, the tokens of each whole text, and with ``decoded`` a column of what they decode to.

    ``ids`` holds little-endian unsigned 32-bit integers; :func:`decode_ids`
    reads them.  Null and empty texts have no tokens.  Repeated rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(load_tokenizer(tokenizer_file))
    fields = "ids binary" + (f", `{decoded}` string" if decoded else "")

    def convert(texts: pa.Array) -> list[pa.Array]:
        tokenizer = shared.value
        ids = [tokenizer.encode(t) for t in texts.to_pylist()]
        out = [pa.array(ids, pa.binary())]
        return [*out, pa.array(map(tokenizer.decode, ids), pa.string())] if decoded else out

    return add_from_text(docs, text, fields, convert)


def decode_ids(encoded: DataFrame, tokenizer_file: str, ids: str = "ids", out: str = "decoded") -> DataFrame:
    """Add ``out``, the text that each row's token ids decode to (null for null ids)."""
    shared = encoded.sparkSession.sparkContext.broadcast(load_tokenizer(tokenizer_file))

    @F.arrow_udf("string")
    def decode(values: pa.Array) -> pa.Array:
        return pa.array([None if v is None else shared.value.decode(v) for v in values.to_pylist()], pa.string())

    return encoded.withColumn(out, decode(F.col(ids)))


def tokenized_documents(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the decoded text."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return encode_texts(docs, path, decoded="decoded").select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
