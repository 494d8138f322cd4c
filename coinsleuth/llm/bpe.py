"""Byte-pair encoding with word ends, and its decoding.

A word's symbols form a doubly linked list. Every adjacent pair that has a merge rank
waits in a priority queue; the lowest rank merges first, and entries whose symbols have
changed since are skipped when they surface. The merges of a word therefore cost
O(n log n) however long the word is. Decoding joins the vocabulary's strings.
"""

from __future__ import annotations

import heapq
import json
import re
import struct
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Regex, normalizers, pre_tokenizers

from coinsleuth.llm.columns import with_python_columns

WORD_END = "</w>"
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+"
WORD_PATTERN = regex.compile(WORDS)
# Characters that Unicode gained after Python's tables: the public library knows how to fold and cut them.
NEWER = frozenset("".join(regex.findall(r"\P{Cn}", "".join(
    c for c in map(chr, range(0x110000)) if unicodedata.category(c) == "Cn"))))
FOLDED = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
CUT = pre_tokenizers.Split(Regex(WORDS), "removed", invert=True)
WHITE_SPACE = regex.compile(r"\p{White_Space}+")
LONGEST_CACHED = 64
ID_BITS, POSITION_BITS, GONE = 20, 32, -1
POSITION_MASK = (1 << POSITION_BITS) - 1
# str.split() also splits at these, which are not white space in Unicode.
SEPARATORS = re.compile("[\x1c-\x1f]")


def byte_alphabet() -> list[str]:
    """One printable character for each byte: itself where printable, else from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


def split_words(chunk: str) -> list[str]:
    """Lower-case runs of letters, single numbers and runs of other characters of ``chunk``."""
    if not chunk.isascii() and not NEWER.isdisjoint(chunk):
        return [word for word, _ in CUT.pre_tokenize_str(FOLDED.normalize_str(chunk))]
    text = unicodedata.normalize("NFC", chunk)
    # Letter by letter: lower() alone picks another sigma at the end of a word.
    text = text.lower() if "Σ" not in text else "".join(c.lower() for c in text)
    return [text] if text.isalpha() else WORD_PATTERN.findall(text)


class WordTokenizer:
    """Encoder and decoder of one vocabulary file in the JSON format of public tokenizers.

    ``cached_words`` bounds the memory of words already encoded; it never changes results.
    """

    def __init__(self, model: dict, cached_words: int = 100_000):
        ids: dict[str, int] = model["model"]["vocab"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["model"]["merges"]]
        # A pair of ids is one integer key; its rank also finds the id of the merged symbol.
        self.ranks = {ids[a] << ID_BITS | ids[b]: rank for rank, (a, b) in enumerate(pairs)}
        self.merged = [ids[a + b] for a, b in pairs]
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.strings = {i: s for s, i in (ids | self.special).items()}
        alphabet = byte_alphabet()
        self.inner = [ids[c] for c in alphabet]
        self.last = [ids[c + WORD_END] for c in alphabet]
        self.splitter = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.chunks: dict[str, bytes] = {}
        self.words: dict[str, list[int]] = {}
        self.cached_words = cached_words

    def merge(self, word: bytes) -> list[int]:
        """Token ids of one word."""
        inner, rank_of = self.inner, self.ranks.get
        symbols = [inner[b] for b in word]
        symbols[-1] = self.last[word[-1]]
        end = len(symbols)
        queue = [rank << POSITION_BITS | i for i in range(end - 1)
                 if (rank := rank_of(symbols[i] << ID_BITS | symbols[i + 1])) is not None]
        if not queue:
            return symbols
        left, right = list(range(-1, end - 1)), list(range(1, end + 1))
        heapq.heapify(queue)
        while queue:
            entry = heapq.heappop(queue)
            rank, i = entry >> POSITION_BITS, entry & POSITION_MASK
            j = right[i]
            if j >= end or rank_of(symbols[i] << ID_BITS | symbols[j]) != rank:
                continue  # stale: one of the two symbols has merged since
            merged = self.merged[rank]
            symbols[i], symbols[j] = merged, GONE
            right[i] = after = right[j]
            if after < end:
                left[after] = i
                if (rank := rank_of(merged << ID_BITS | symbols[after])) is not None:
                    heapq.heappush(queue, rank << POSITION_BITS | i)
            before = left[i]
            if before >= 0 and (rank := rank_of(symbols[before] << ID_BITS | merged)) is not None:
                heapq.heappush(queue, rank << POSITION_BITS | before)
        return [s for s in symbols if s != GONE]

    def encode_word(self, word: str) -> list[int]:
        if (known := self.words.get(word)) is None:
            known = self.merge(word.encode())
            if len(word) <= LONGEST_CACHED:
                if len(self.words) >= self.cached_words:
                    self.words.clear()
                self.words[word] = known
        return known

    def encode_chunk(self, chunk: str) -> bytes:
        """Packed token ids of text without white space."""
        if (known := self.chunks.get(chunk)) is not None:
            return known
        ids = [i for word in split_words(chunk) for i in self.encode_word(word)]
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(chunk) <= LONGEST_CACHED:
            if len(self.chunks) >= self.cached_words:
                self.chunks.clear()
            self.chunks[chunk] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """Token ids of a whole text as little-endian unsigned 32-bit integers."""
        parts = self.splitter.split(text) if "<|" in text else [text]
        packed = []
        for part in parts:
            if part in self.special:
                packed.append(struct.pack("<I", self.special[part]))
            else:
                chunks = WHITE_SPACE.split(part) if SEPARATORS.search(part) else part.split()
                packed.extend(map(self.encode_chunk, chunks))
        return b"".join(packed)

    def decode(self, packed: bytes) -> str:
        """The vocabulary's strings of packed ids, joined by spaces."""
        return " ".join(map(self.strings.__getitem__, np.frombuffer(packed, "<u4").tolist()))


@lru_cache(maxsize=1)
def load_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a vocabulary file; the tasks of one worker process share it and its cache."""
    with open(path, encoding="utf-8") as file:
        return WordTokenizer(json.load(file))


def encode_texts(df: DataFrame, tokenizer_file: str, text: str = "text",
                 decoded: bool = False) -> DataFrame:
    """``df`` plus ``token_ids``: each whole text's ids, packed as little-endian uint32.

    With ``decoded`` a column ``decoded_text`` holds what the ids decode to. A null or
    empty text has no tokens. Columns of these names are replaced, all others are kept.
    The vocabulary file travels to the executors with the job.
    """
    df.sparkSession.sparkContext.addFile(tokenizer_file)
    name = tokenizer_file.rstrip("/").rpartition("/")[2]

    def make():
        tokenizer = load_tokenizer(SparkFiles.get(name))

        def compute(texts):
            ids = [tokenizer.encode(t or "") for t in texts]
            made = [pa.array(ids, pa.binary())]
            return made + [pa.array(map(tokenizer.decode, ids), pa.string())] * decoded
        return compute

    fields = [T.StructField("token_ids", T.BinaryType())]
    if decoded:
        fields.append(T.StructField("decoded_text", T.StringType()))
    return with_python_columns(df, text, fields, make)
