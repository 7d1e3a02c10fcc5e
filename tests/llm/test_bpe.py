import hashlib
import os
import random
import unicodedata

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from matchlab.llm.bpe import TOKENIZER_FILE, Bpe, Memory, portions, token_digests

PATH = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
# Made-up texts: contractions, special strings, separators, long words, combining marks.
TEXTS = ["", "Hello  World's\tend, it'll do: 12345 ½ x²", "a<|endoftext|>b <|startoftext|", "É é ΑΣ İ",
         "ab" * 3000, "\x1ca\x1fb\x85c\xa0d​e", "日本語テスト " * 50, "🙂🙂 !!??'s 'T", "th" * 40 + " in" * 9]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


@pytest.fixture(scope="module")
def bpe():
    with open(PATH, encoding="utf-8") as f:
        return Bpe(f.read())


def ids(bpe, text):
    return np.frombuffer(bpe.encode(text), np.int32).tolist()


def test_ids_and_decoded_text_equal_the_library(library, bpe):
    rng = random.Random(1)
    letters = "aAbtheinéßΣ0½ \n\t'!.-_日́\x1d"
    for text in TEXTS + ["".join(rng.choices(letters, k=rng.randint(1, 200))) for _ in range(2000)]:
        want = library.encode(text, add_special_tokens=False).ids
        assert ids(bpe, text) == want, repr(text)
        assert bpe.decode(want) == library.decode(want, skip_special_tokens=False)


def test_every_assigned_character_below_the_ideographs(library, bpe):
    wrong = [hex(c) for c in range(0x3000) if unicodedata.category(chr(c)) != "Cn" and ids(bpe, f"a{chr(c)}b") !=
             library.encode(f"a{chr(c)}b", add_special_tokens=False).ids]
    assert not wrong


def test_whole_columns_equal_single_texts(library, bpe):
    characters = [f"a{chr(c)}b {chr(c)}" for c in range(0x3000) if unicodedata.category(chr(c)) not in ("Cn", "Cs")]
    texts = pa.array([*TEXTS, "", *characters, *TEXTS])
    for column in (texts, texts.slice(3, 500)):
        found = bpe.encode_all(column)
        want = [e.ids for e in library.encode_batch(column.to_pylist(), add_special_tokens=False)]
        assert found.to_pylist() == want
        assert bpe.decode_all(found).to_pylist() == library.decode_batch(want, skip_special_tokens=False)
    odd = pa.array([[want[0][0], 10 ** 6], None, []], pa.list_(pa.int32()))
    assert bpe.decode_all(odd).to_pylist() == [bpe.decode([want[0][0]]), "", ""]


def test_a_full_memory_keeps_what_is_in_use():
    computed = []
    memory = Memory(lambda key: computed.append(key) or key.encode(), 3)
    for n in range(20):
        assert memory["often"] == b"often" and memory[str(n)] == str(n).encode()
        assert len(memory) <= 3 and len(memory.older) <= 3
    assert computed.count("often") == 1


def test_portions_cover_every_text():
    texts = pa.array(["x" * n for n in (5, 0, 1 << 25, 3, 1 << 23, 1 << 23, 1)])
    parts = list(portions(texts))
    assert pa.concat_arrays(parts).equals(texts) and len(parts) > 2 and all(len(p) for p in parts)


def test_table_with_nulls_and_clashing_columns(spark, library):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*TEXTS, None])],
                                 "doc_id long, text string, ids string")
    rows = {r.doc_id: r for r in token_digests(docs, PATH).collect()}
    for i, text in enumerate([*TEXTS, ""]):
        want = library.encode(text, add_special_tokens=False).ids
        assert rows[i].n_tokens == len(want)
        assert rows[i].ids_sha256 == hashlib.sha256(" ".join(map(str, want)).encode()).hexdigest()
        decoded = library.decode(want, skip_special_tokens=False)
        assert rows[i].decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()
    assert token_digests(docs.limit(0), PATH).count() == 0
