import hashlib
import random
import re
import time

from matchlab.llm.pii import ADDED_KINDS as KINDS_ADDED
from matchlab.llm.pii import base_spans, names, passes_luhn, personal_data_digests, proposals

KINDS = ["email", "ip", "card", "phone"]
PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
# Made-up personal data; the card number is a well-known test number.
TEXT = ('é Mail jo.doe@mail.example.com, +1 (202) 555-0143 or 10.0.0.255, card 4111 1111 1111 1111. '
        'token = "a94a8fe5ccb19ba61c4c0873d391e987982fbbd3"')


def plain(text):
    out = []
    for k, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            if (k == 0 or k == 1 and all(int(x) <= 255 for x in m.group().split("."))
                    or k == 2 and 14 <= len(digits) <= 19 and passes_luhn(digits) or k == 3 and 10 <= len(digits) <= 15):
                out.append((m.start(), k, m.end()))
    return sorted(out)


def test_fixed_patterns_match_plain_search():
    rng = random.Random(5)
    pieces = ["@", ".", "a", "b-c", "1", "12.3.4.5", "+1", "(", ") ", " ", "-", "4111111111111111", "300", "é", "x@y.z"]
    for _ in range(5000):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 25)))
        assert base_spans(text) == plain(text), text


def test_digests_and_added_spans(spark):
    rows = [(i, t, "x") for i, t in enumerate([TEXT, None, "", "9" * 200_000, "a" * 200_000 + "@", TEXT])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, base string")
    found = {r.doc_id: r for r in personal_data_digests(docs).collect()}
    for i, text, _ in rows:
        spans = ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in plain(text or "")) if len(text or "") < 1000 else ""
        assert found[i].base_sha256 == hashlib.sha256(spans.encode()).hexdigest()
        assert set(filter(None, spans.split(","))) <= set(found[i].spans.split(","))
    assert tuple(found[0])[1:5] == (1, 1, 1, 1)
    assert f"secret:{TEXT.index('a94a')}:{len(TEXT) - 1}" in found[0].spans
    assert personal_data_digests(docs.limit(0)).count() == 0


def test_names_without_a_title(spark):
    # Made-up people.
    texts = ["Yesterday Maria Lopez won.", "For tickets, contact: John Smith.", "Contact Olga O'Hara-Young or Dr Anna Berg now.",
             "The Red Team met Blue Team.", "contact: Zorblax Quimby", "X" * 200_000]
    wanted = [["Maria Lopez"], ["John Smith"], ["Olga O'Hara-Young", "Dr Anna Berg"], [], ["Zorblax Quimby"], []]
    assert [sorted(t[a:b] for a, b in names(t)) for t in texts] == [sorted(w) for w in wanted]
    found = personal_data_digests(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    spans = {r.doc_id: r.spans for r in found}
    for i in (0, 1, 2):
        for name in wanted[i]:
            at = texts[i].index(name)
            assert f"name:{at}:{at + len(name)}" in spans[i].split(",")


def test_many_secrets_do_not_decide_about_phone_numbers(spark):
    # Made-up identifiers and numbers: three documents in four hold things that look like secrets, few are.
    rng = random.Random(3)
    word = lambda n: "".join(rng.choices("abcdefgh", k=n))
    rows = [(i, f"see {word(30)} and {word(25)}_x") for i in range(600)]
    rows += [(1000, "Ring (826) 555-4081 today."), (1001, "It was 843-555-7672."), (1002, "Sum 000-000-0000 of nothing.")]
    found = {r.doc_id: r.spans for r in personal_data_digests(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1000] == "local_phone:5:19" and found[1001] == "local_phone:7:19" and found[1002] == ""


def test_proposals_leave_out_what_fixed_patterns_took_in_linear_time():
    text = "Maria Lopez a.maria-lopez-0123456789@example.com +1 202-555-0143, 202-555-0199; " * 4000
    started = time.process_time()
    fixed = base_spans(text)
    found = list(proposals(text, fixed))
    assert time.process_time() - started < 10
    assert [KINDS_ADDED[k - 4] for _, k, _, _ in found].count("local_phone") == 4000 and len(found) == 8000
    assert not any(a < end and start < b for start, _, end, _ in found[:50] for a, _, b in fixed[:200])
