import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from matchlab.llm.repeats import EARLIER, WIDE, Repeats, deal_to_blocks, read_bytes
from matchlab.llm.suffix_dedup import Suffixes, document_repeated_bytes, match_suffixes, remove_repeated_bytes


def plain(docs, window=50):
    """Brute force over all windows: (bytes, removed bytes, spans, digest of the rest) by id."""
    first = {}
    for i, text in docs:
        data = (text or "").encode()
        for p in range(len(data) - window + 1):
            w = data[p:p + window]
            first[w] = min(i, first.get(w, i))
    out = []
    for i, text in docs:
        data = (text or "").encode()
        gone = [False] * len(data)
        for p in range(len(data) - window + 1):
            if first[data[p:p + window]] < i:
                gone[p:p + window] = [True] * window
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out.append((i, len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def sample(seed):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcé", k=rng.randint(1, 6))) for _ in range(60)]
    passages = [" ".join(rng.choices(words, k=rng.randint(5, 40))) for _ in range(12)]
    docs = []
    for i in rng.sample(range(1000), 120):
        parts = [rng.choice(passages) if rng.random() < 0.5 else " ".join(rng.choices(words, k=20)) for _ in range(rng.randint(0, 6))]
        text = rng.choice(["\n", ""]).join(parts)
        docs.append((i, text[rng.randint(0, 9):]))
    docs += [(2000, None), (2001, ""), (2002, "a" * 700), (2003, "a" * 49), (2004, "a" * 60), (2005, "ab" * 90), (2006, "b" + "ab" * 40)]
    docs += [(2007, docs[0][1]), (2007, docs[0][1]), (2008, docs[1][1] * 3)]
    return docs


def digest(rows):
    return sorted((r.doc_id, r.n_bytes, r.n_bytes - len(r.kept), len(r.removed), hashlib.sha256(r.kept).hexdigest()) for r in rows)


@pytest.mark.parametrize("wide_pieces", [5000, 20, 0])
def test_removed_bytes_match_brute_force(spark, monkeypatch, wide_pieces):
    monkeypatch.setattr("matchlab.llm.repeats.BLOCK_BYTES", 5000)
    for seed in (1, 2):
        docs = sample(seed)
        found = remove_repeated_bytes(spark.createDataFrame(docs, "doc_id long, text string"), wide_pieces=wide_pieces)
        assert digest(found.collect()) == plain(docs)


def test_a_block_sends_common_windows_once_or_twice():
    rng = random.Random(6)
    passage = "".join(rng.choices("abcdefgh ", k=120))
    around = ["".join(rng.choices("abcdefgh ", k=60)) for _ in range(600)]
    docs = pa.table({"doc_id": range(300), "doc": range(300), "block": pa.array([0] * 300, pa.int32()), "row": range(-300, 0),
                     "text": [a + passage + b for a, b in zip(around[::2], around[1::2])]})
    how = Repeats(read_bytes, match_suffixes, 50, 16)
    anchors = how.anchors(docs, pa.table({"row": pa.array([], pa.int64())})).to_pylist()
    common = [a["key"] for a in anchors if a["several"]]
    assert max(a["pieces"] for a in anchors) > 100
    sent = how.send(docs, pa.table({"key": common, "kind": [WIDE] * len(common)}))
    assert max(c["counts"] for c in sent.column("key").value_counts().to_pylist()) == 2
    assert {p[:50].decode() for p in sent.column("piece").to_pylist()} >= {passage[k:k + 50] for k in range(71)}


def test_windows_that_very_many_blocks_have_are_answered_in_portions():
    window, n = b"w" * 50, 60_000
    rows = pa.table({"key": [-5] * n, "content": [7] * n, "doc": range(n), "piece": [window] * n,
                     "latest": [False] * n, "block": pa.array(range(n), pa.int32())})
    answers = pa.Table.from_batches(Repeats(read_bytes, match_suffixes, 50, 16).answer(iter(rows.to_batches(10_000))))
    assert sorted(answers.column("block").to_pylist()) == list(range(1, n))
    assert set(answers.column("begin").to_pylist()) == {EARLIER}


def test_rows_without_an_id_spread_over_blocks_and_keep_their_own_repeats(spark, monkeypatch):
    monkeypatch.setattr("matchlab.llm.repeats.BLOCK_BYTES", 2000)
    rng = random.Random(8)
    passage = "".join(rng.choices("abcdefgh ", k=80))
    rows = [(None, "".join(rng.choices("abcdefgh ", k=90)) + passage) for _ in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert deal_to_blocks(docs, 6).select("block").distinct().count() == 6
    assert {len(r.kept) for r in remove_repeated_bytes(docs).collect()} == {170}
    known = docs.unionByName(spark.createDataFrame([(3, passage)], docs.schema))
    assert sorted(len(r.kept) for r in remove_repeated_bytes(known).collect()) == [80] + [90] * 60


def test_suffixes_are_sorted_within_groups():
    rng = random.Random(4)
    data = np.array([rng.choice([97, 98]) for _ in range(400)], np.uint8)
    group = np.sort([rng.randint(0, 9) for _ in range(300)])
    suffix = np.array([rng.randint(0, 370) for _ in range(300)])
    found = Suffixes(data, 20).sort(suffix, group)
    text = data.tobytes()
    for g in set(group):
        assert [text[s:s + 20] for s in found[group == g]] == sorted(text[s:s + 20] for s in suffix[group == g])


def test_whole_table_and_empty_table(spark, small_dir):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    assert sorted(tuple(r) for r in document_repeated_bytes(spark, small_dir).collect()) == plain(docs)
    assert remove_repeated_bytes(spark.createDataFrame([], "doc_id long, text string")).count() == 0
