import random
import re

from matchlab.llm.license_scan import LEAST_SHARE, TEMPLATES, LicenseIndex, scan_licenses, words_of

# Made-up rows: mentions, split phrases, repeated mentions, other scripts, a notice without its name.
TEXTS = ["Released under the MIT License.", "mit, LICENSE mit license\nApache--License", "mitlicense mit x license",
         "GNU General Public License, version 3", None, "", "größe mit license é", "license " * 5000 + "mit license",
         "Licensed under CC BY-NC 4.0.", "prefix words " + TEMPLATES[0][1] + " (the Software)", "the use of this and",
         "general public license general public license"]
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PHRASES = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}


def base(text):
    words = WORD.findall("".join(c.lower() if c < "\x80" else c for c in text or ""))
    hits = [(i, label) for p, label in PHRASES.items() for i in range(len(words)) if tuple(words[i:i + len(p)]) == p]
    at = [i for i, _ in hits]
    return (len(words), len(hits), min(at, default=None), max(at, default=None),
            ",".join(sorted({label for _, label in hits})))


def test_mentions_match_brute_force_and_notices_are_added(spark):
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(TEXTS)], "doc_id long, text string, score double")
    rows = {r.doc_id: r for r in scan_licenses(docs).collect()}
    for i, text in enumerate(TEXTS):
        assert tuple(rows[i])[1:6] == base(text), text
        assert set(filter(None, rows[i].base_labels.split(","))) <= set(rows[i].labels.split(","))
        assert 0 <= rows[i].score <= 1
    assert rows[8].labels == "cc-by-nc" and rows[9].labels == "mit"
    assert rows[10].labels == "" and rows[10].score == 0


def test_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_intersected_postings_find_what_a_comparison_at_every_place_finds():
    # Made-up documents: notices with changed, lost and doubled words between other words.
    rng = random.Random(7)
    common = ["the", "of", "license", "software", "use", "game", "team", "public", "copyright"]
    index = LicenseIndex({word.encode(): 1000 - k for k, word in enumerate(common)})
    changed = 0
    for _ in range(400):
        words = rng.choices(common, k=rng.randint(0, 30))
        for _, text, _ in rng.sample(TEMPLATES, rng.randint(0, 3)):
            notice = [rng.choice(common) if rng.random() < 0.15 else w for w in text.split()]
            words += notice[rng.choice([0, 0, 0, 2]):rng.choice([None, None, -2])] + rng.choices(common, k=rng.randint(0, 9))
        words = words_of(" ".join(words))
        every = {(label, start, same / len(template))
                 for label, template, phrase in [(label, words_of(t), words_of(p)) for label, t, p in TEMPLATES]
                 for start in range(-len(template), len(words))
                 for here in [words[max(0, start):max(0, start + len(template))]]
                 for same in [sum(a == b for a, b in zip(here, template[max(0, -start):]))]
                 if same >= LEAST_SHARE * len(template) and b" ".join([b"", *phrase, b""]) in b" ".join([b"", *here, b""])}
        assert sorted(index.notices_in(words)) == sorted((label, share) for label, _, share in every)
        changed += any(share < 1 for *_, share in every)
    assert changed > 50


def test_the_rarest_words_that_a_document_holds_are_looked_up():
    index = LicenseIndex({b"free": 9, b"of": 900, b"to": 800, b"any": 700})
    words = words_of(TEMPLATES[0][1].replace("hereby", "now"))
    assert not index.postings(words)[1]
    found, needed = index.postings(words_of(TEMPLATES[0][1].replace("documentation", "other")))
    assert needed == {0: 2} and b"documentation" not in found and b"associated" in found and b"of" not in found
