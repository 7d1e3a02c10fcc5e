import random
import re

import numpy as np
import pyarrow as pa

from matchlab.llm.decontamination import align, find_leaks, word_hashes


def plain_alignment(a, b):
    best, rows = 0, [[0] * (len(b) + 1)]
    for x in a:
        row = [0]
        for j, y in enumerate(b):
            row.append(max(0, rows[-1][j] + (2 if x == y else -1), rows[-1][j + 1] - 1, row[-1] - 1))
        best = max(best, *row)
        rows.append(row)
    return best / (2 * len(a))


def test_alignment_matches_the_full_table():
    rng = random.Random(1)
    for _ in range(300):
        a, b = (np.array([rng.randint(0, 4) for _ in range(rng.randint(1, 15))]) for _ in range(2))
        score, start, end = align(a, b)
        assert score == plain_alignment(a, b)
        assert not score or plain_alignment(a, b[start:end]) == score


def test_words_are_cut_at_marks_and_rows():
    texts = ["Ab, c1 é", "", "Ab", "x" * 10 + "!", "ab C1", " "]
    (first, rows, hashes), = word_hashes(pa.array(texts))
    words = [(i, w.lower()) for i, t in enumerate(texts) for w in re.findall(r"\w+", t)]
    assert first == 0 and rows.tolist() == [i for i, _ in words]
    assert len(set(zip(hashes.tolist(), [w for _, w in words]))) == len({w for _, w in words})


def test_exact_and_edited_copies_are_found_and_clean_documents_left(spark):
    rng = random.Random(2)
    vocabulary = ["".join(rng.choices("aeiklmnorst", k=rng.randint(1, 8))) for _ in range(3000)] + ["the", "of"] * 400
    text = lambda n: rng.choices(vocabulary, k=n)
    items = {i: text(rng.randint(16, 60)) for i in range(30)}
    docs, expected = [], set()
    for d in range(300):
        words = text(rng.randint(1, 400))
        if d % 3 == 0:
            item = rng.randrange(30)
            copy = list(items[item])
            for at in rng.sample(range(len(copy)), len(copy) // 8 if d % 2 else 0):
                copy[at] = "changed"
            place = rng.randint(0, len(words))
            words[place:place] = copy
            expected.add((d, item))
        docs.append((d, rng.choice([" ", ",\n"]).join(words).capitalize(), "x"))
    docs += [(900, None, "x"), (901, "", "x")]
    documents = spark.createDataFrame(docs, "doc_id long, text string, item_id string")
    rows = [(i, " ".join(w)) for i, w in items.items()] + [(50, None), (51, "the of"), (None, "a b c d")]
    benchmark = spark.createDataFrame(rows, "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(documents, benchmark).collect()} == expected
    assert find_leaks(documents, benchmark.limit(0)).count() == find_leaks(documents.limit(0), benchmark).count() == 0


def test_heavily_edited_copies_against_aligning_everything(spark):
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("aeiklmnorst", k=rng.randint(2, 8))) for _ in range(2000)]
    items = [rng.choices(vocabulary, k=30) for _ in range(120)]
    docs = []
    for k, item in enumerate(items):
        copy = list(item)
        # 10 to 35 percent of the words are replaced, which is made up for the test.
        for at in rng.sample(range(30), round(30 * (0.1 + 0.25 * k / 119))):
            copy[at] = rng.choice(vocabulary)
        docs.append(rng.choices(vocabulary, k=20) + copy + rng.choices(vocabulary, k=20))
    numbers = {w: n for n, w in enumerate(vocabulary)}
    coded = [np.array([numbers[w] for w in words]) for words in (*items, *docs)]
    near = {(d, i) for i in range(120) for d in range(120) if align(coded[i], coded[120 + d])[0] >= 0.5}
    documents = spark.createDataFrame([(d, " ".join(w)) for d, w in enumerate(docs)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_leaks(documents, benchmark).collect()}
    assert found <= near and len(near) > 60 and len(found) >= 0.9 * len(near), (len(found), len(near))
