import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from matchlab.llm.simhash_dedup import fingerprint, near_copies, near_links


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c < "\x80" else c for c in text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def groups(marks, distance=3):
    least = {i: i for i in marks}
    changed = True
    while changed:
        changed = False
        for i in marks:
            for j in marks:
                if (marks[i] ^ marks[j]).bit_count() <= distance and least[j] < least[i]:
                    least[i], changed = least[j], True
    return least


def test_fingerprints_match_plain_code():
    rng = random.Random(2)
    for n in [0, 1, 2, 3, 4, 300, 900]:
        text = "".join(rng.choice(["Aa", "b", "É", "c\x1c", "d!"]) + rng.choice([" ", "\n", "\xa0", "  "]) for _ in range(n))
        assert fingerprint(text) == plain_fingerprint(text)


def test_links_match_brute_force(spark):
    rng = random.Random(3)
    marks = []
    for _ in range(60):
        mark = rng.getrandbits(64)
        for _ in range(rng.choice([1, 2, 12])):
            marks.append(mark)
            mark ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4)))
    centre = rng.getrandbits(64)
    marks += [centre ^ (x & 0xFF) for x in range(200)]
    marks = sorted({np.uint64(m).astype(np.int64).item() for m in marks})
    links = near_links(spark.createDataFrame([(m,) for m in marks], "mark long")).collect()
    unsigned = {i: m % (1 << 64) for i, m in enumerate(marks)}
    place = {m: i for i, m in enumerate(marks)}
    least = {i: i for i in unsigned}
    for _ in range(len(marks)):
        for r in links:
            a, b = place[r.a], place[r.b]
            least[a] = least[b] = min(least[a], least[b])
    assert least == groups(unsigned)
    assert all((r.a != r.b) for r in links)


def test_documents_with_odd_rows(spark):
    rng = random.Random(4)
    base = [rng.choice("abcdefghij") * rng.randint(1, 5) for _ in range(400)]
    texts = [" ".join(base), " ".join(base[:-1]), " ".join(base) + " end", None, "", " \n", "one", "ONE", "two words",
             " ".join(base).upper()]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = {r.doc_id: r for r in near_copies(docs.withColumn("mark", F.lit(1))).collect()}
    marks = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    least = groups(marks)
    for i in marks:
        assert (rows[i].fingerprint, rows[i].component_id) == (f"{marks[i]:016x}", least[i])
    assert near_copies(docs.limit(0)).count() == 0
