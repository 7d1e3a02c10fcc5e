"""Byte-level BPE encoding and decoding with a tokenizer file's vocabulary.

Short words are merged on a contiguous array that holds, for every remaining
part boundary, the merge rank of the two parts beside it: scan for the lowest
rank, delete that boundary, refresh the two neighbouring ranks, repeat. Words
beyond ``SHORT`` bytes, where scanning again and again would cost the square
of the length, find the same merges with a heap.

The results equal those of the ``tokenizers`` library with
``add_special_tokens=False`` and no truncation or padding, and its
``decode(ids, skip_special_tokens=False)``. A null text is encoded as the empty
text, which has no tokens; a null list of ids decodes to the empty text.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlab.llm.corpus import read_documents, whole_text

TOKENIZER_FILE = "word_bpe_49k.json"
SHORT = 64
#: Words in each half of a worker's memory. Bounds memory, not results.
REMEMBERED = 350_000
#: Bytes of text encoded at a time.
PORTION = 1 << 24
NO_MERGE = 1 << 60
LOW_BITS = (1 << 20) - 1

WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
#: Characters at which str.split() parts a text though they aren't white space in Unicode.
SEPARATORS = re.compile("[\x1c-\x1f]")
SPACE = regex.compile(r"[\s--[\x1c-\x1f]]+", regex.V1)


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)]


def id_lists(ends: np.ndarray, ids: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))


class Memory(dict):
    """Remembers what ``compute`` returned, in a newer and an older half.

    When the newer half is full, it becomes the older one, whose entries are
    given up; those in use have moved to the newer half by then.
    """

    def __init__(self, compute: Callable[[str], bytes], half: int):
        super().__init__()
        self.compute, self.half, self.older = compute, half, {}

    def __missing__(self, key: str) -> bytes:
        found = self.older.get(key)
        if found is None:
            found = self.compute(key)
        if len(self) >= self.half:
            self.older = dict(self)
            self.clear()
        self[key] = found
        return found


class Bpe:
    """Encodes texts to token ids as int32 bytes, and decodes ids."""

    def __init__(self, definition: str, remembered: int = REMEMBERED):
        spec = json.loads(definition)
        model = spec["model"]
        vocab, end = model["vocab"], model["end_of_word_suffix"] or ""
        #: For a mergeable pair of ids: its rank above the low 20 bits, the merged id in them.
        self.merges: dict[tuple[int, int], int] = {}
        for rank, pair in enumerate(model["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            self.merges[vocab[a], vocab[b]] = rank << 20 | vocab[a + b]
        letters = byte_characters()
        self.inner = [vocab[c] for c in letters]
        self.final = [vocab[c + end] for c in letters]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in vocab.items()} | {i: t for t, i in self.special.items()}
        self.token_ids = pa.array(self.tokens, pa.int32())
        self.token_texts = pa.array(self.tokens.values(), pa.string())
        self.special_text = re.compile("|".join(map(re.escape, self.special)) or "(?!)")
        self.words = Memory(self.encode_word, remembered)

    def encode_piece(self, piece: str) -> bytes:
        """Ids of a piece of text without white space."""
        if piece.isascii():
            text = piece.lower()
            if text.isalpha():
                return self.words[text]
        else:
            text = unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
        return b"".join([self.words[word] for word in WORD.findall(text)])

    def encode_word(self, word: str) -> bytes:
        raw = word.encode()
        parts = [self.inner[b] for b in raw[:-1]] + [self.final[raw[-1]]]
        return np.array(self.merge_short(parts) if len(parts) <= SHORT else self.merge_long(parts), np.int32).tobytes()

    def merge_short(self, parts: list[int]) -> list[int]:
        get = self.merges.get
        ranks = [get(pair, NO_MERGE) for pair in zip(parts, parts[1:])]
        while ranks and (lowest := min(ranks)) != NO_MERGE:
            at = ranks.index(lowest)
            parts[at] = lowest & LOW_BITS
            del parts[at + 1], ranks[at]
            if at:
                ranks[at - 1] = get((parts[at - 1], parts[at]), NO_MERGE)
            if at < len(ranks):
                ranks[at] = get((parts[at], parts[at + 1]), NO_MERGE)
        return parts

    def merge_long(self, parts: list[int]) -> list[int]:
        n, get = len(parts), self.merges.get
        after, before = [*range(1, n + 1)], [*range(-1, n - 1)]
        heap = [(r, i) for i, pair in enumerate(zip(parts, parts[1:]))
                if (r := get(pair, NO_MERGE)) != NO_MERGE]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i]
            if j >= n or get((parts[i], parts[j])) != rank:
                continue
            parts[i] = rank & LOW_BITS
            parts[j] = -1
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n and (r := get((parts[a], parts[b]), NO_MERGE)) != NO_MERGE:
                    heapq.heappush(heap, (r, a))
        return [p for p in parts if p >= 0]

    def encode(self, text: str) -> bytes:
        """Token ids of a whole text."""
        if not self.special_text.search(text):
            return self.encode_plain(text)
        out, at = [], 0
        for m in self.special_text.finditer(text):
            out += [self.encode_plain(text[at:m.start()]),
                    np.int32(self.special[m.group()]).tobytes()]
            at = m.end()
        return b"".join([*out, self.encode_plain(text[at:])])

    def encode_plain(self, text: str) -> bytes:
        pieces = SPACE.split(text) if SEPARATORS.search(text) else text.split()
        return b"".join(map(self.encode_piece, pieces))

    def encode_all(self, texts: pa.Array) -> pa.Array:
        """Lists of token ids, of texts without nulls. Each distinct piece is encoded once."""
        special = "|".join([SEPARATORS.pattern, *map(re.escape, self.special)])
        alone = pc.match_substring_regex(texts, special)
        split = pc.utf8_split_whitespace(pc.if_else(alone, "", texts))
        pieces = split.flatten().dictionary_encode()
        known = list(map(self.encode_piece, pieces.dictionary.to_pylist()))
        size = np.fromiter(map(len, known), np.int64, len(known)) // 4
        start, at = np.cumsum(size) - size, pieces.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(size[at])])
        place = np.repeat(start[at] - ends[:-1], size[at]) + np.arange(ends[-1])
        ids = np.frombuffer(b"".join(known), np.int32)[place]
        found = id_lists(ends[split.offsets.to_numpy() - split.offsets[0].as_py()], ids)
        if not pc.any(alone).as_py():
            return found
        others = [self.encode(t) for t in texts.filter(alone).to_pylist()]
        others = id_lists(np.cumsum([0, *map(len, others)]) // 4, np.frombuffer(b"".join(others), np.int32))
        alone = alone.to_numpy(zero_copy_only=False)
        rows = np.where(alone, len(texts) + np.cumsum(alone) - 1, np.arange(len(texts)))
        return pa.concat_arrays([found, others]).take(pa.array(rows))

    def decode(self, ids: list[int]) -> str:
        """The text of a list of ids; unknown ids have none."""
        return " ".join([t for t in map(self.tokens.get, ids) if t is not None])

    def decode_all(self, ids: pa.Array) -> pa.Array:
        """The texts of lists of ids; a null list has the empty text."""
        flat = ids.flatten()
        known = pc.index_in(flat, self.token_ids)
        if ids.null_count or known.null_count:
            return pa.array([self.decode(x or []) for x in ids.to_pylist()], pa.string())
        offsets = pc.subtract(ids.offsets, ids.offsets[0])
        return pc.binary_join(pa.ListArray.from_arrays(offsets, self.token_texts.take(known)), " ")


@lru_cache(maxsize=4)
def _bpe(definition: str) -> Bpe:
    return Bpe(definition)


def portions(texts: pa.Array) -> Iterator[pa.Array]:
    """Consecutive slices of about ``PORTION`` bytes; a longer text is a slice of its own."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        until = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + PORTION, side="right")))
        yield texts.slice(at, until - at)
        at = until


def _shared_definition(spark: SparkSession, tokenizer_file: str):
    """The tokenizer file's text for all workers; it is a few MB, whatever the corpus."""
    with open(tokenizer_file, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def encoder(spark: SparkSession, tokenizer_file: str):
    """A column function from text to its array of token ids."""
    shared = _shared_definition(spark, tokenizer_file)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        bpe, texts = _bpe(shared.value), texts.fill_null("")
        parts = [bpe.encode_all(part) for part in portions(texts)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return encode


def decoder(spark: SparkSession, tokenizer_file: str):
    """A column function from an array of token ids to the decoded text."""
    shared = _shared_definition(spark, tokenizer_file)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return _bpe(shared.value).decode_all(ids)

    return decode


def tokenize(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``docs`` with two more columns: ``ids`` and the text they decode to, ``decoded``."""
    spark = docs.sparkSession
    encoded = docs.withColumn("ids", encoder(spark, tokenizer_file)(whole_text()))
    return encoded.withColumn("decoded", decoder(spark, tokenizer_file)("ids"))


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def token_digests(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Per document: number of tokens and digests of its ids and of the decoded text."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return tokenize(docs.select("doc_id", "text"), path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        _sha256(F.array_join(F.col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
        _sha256(F.col("decoded")).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token digests of every document with the tokenizer in ``TOKENIZER_DIR``."""
    return token_digests(read_documents(spark, base_dir))
