import hashlib
import random
import re

import numpy as np
import pytest

from matchlab.llm.substring_dedup import FullTextIndex, document_repeated_words, remove_repeated_words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(docs, window=13):
    """Brute force over all windows: (words, removed words, digest of the rest) by id."""
    texts, first = [(i, WORD.findall(t or "")) for i, t in docs], {}
    for i, words in texts:
        for p in range(len(words) - window + 1):
            w = tuple(words[p:p + window])
            first[w] = min(i, first.get(w, i))
    out = []
    for i, words in texts:
        gone = [False] * len(words)
        for p in range(len(words) - window + 1):
            if first[tuple(words[p:p + window])] < i:
                gone[p:p + window] = [True] * window
        kept = " ".join(w for w, g in zip(words, gone) if not g)
        out.append((i, len(words), sum(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out)


def sample(seed):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcé\xa0", k=rng.randint(1, 4))) for _ in range(50)]
    passages = [rng.choices(words, k=rng.randint(8, 60)) for _ in range(12)]
    docs = []
    for i in rng.sample(range(1000), 120):
        parts = [rng.choice(passages) if rng.random() < 0.5 else rng.choices(words, k=15) for _ in range(rng.randint(0, 6))]
        docs.append((i, rng.choice([" ", "\n", " \t"]).join(sum(parts, [])[rng.randint(0, 3):])))
    docs += [(2000, None), (2001, " "), (2002, "a " * 300), (2003, "a " * 12), (2004, "a " * 20), (2005, "a b " * 40)]
    return docs + [(2007, docs[0][1]), (2007, docs[0][1]), (2008, (docs[1][1] + " ") * 3)]


@pytest.mark.parametrize("wide_pieces", [5000, 20, 0])
def test_removed_words_match_brute_force(spark, monkeypatch, wide_pieces):
    monkeypatch.setattr("matchlab.llm.repeats.BLOCK_BYTES", 5000)
    docs = sample(1)
    rows = remove_repeated_words(spark.createDataFrame(docs, "doc_id long, text string"), wide_pieces=wide_pieces).collect()
    assert sorted((r.doc_id, r.n_words, r.n_removed, hashlib.sha256(r.kept.encode()).hexdigest()) for r in rows) == plain(docs)


def test_backward_search_finds_all_occurrences():
    rng = random.Random(3)
    text = np.array([*(rng.randint(1, 5) for _ in range(500)), 0])
    index = FullTextIndex(text, 6)
    for _ in range(200):
        pattern = [rng.randint(1, 5) for _ in range(rng.randint(1, 6))]
        low, high = np.array([0]), np.array([len(text)])
        for symbol in reversed(pattern):
            low, high = index.extend(np.array([symbol]), low, high)
        places = [p for p in range(len(text) - len(pattern) + 1) if text[p:p + len(pattern)].tolist() == pattern]
        assert sorted(index.places[low[0]:high[0]].tolist()) == places


def test_whole_table_and_empty_table(spark, small_dir):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    assert sorted(tuple(r) for r in document_repeated_words(spark, small_dir).collect()) == plain(docs)
    assert remove_repeated_words(spark.createDataFrame([], "doc_id long, text string")).count() == 0
