"""Personal data in documents: fixed patterns, and more spans by weak supervision.

E-mail and IP addresses, payment cards and phone numbers in international form
are found by their patterns and always reported. Looser patterns propose
further spans: names after a title, pairs of capitalised words that start with
a known first name or follow a word such as "contact", local phone numbers, bank
accounts and secrets such as access tokens. Labelers vote on each proposal (for, against or
no opinion) by its exact shape, by word lists around it and by its direct
context. Votes and the rough form of the spans are counted over the whole corpus
as a table of distinct patterns, which is small whatever the corpus size. For
each kind, expectation-maximisation estimates from it how reliable each labeler
is there, and a logistic classifier of votes and form is trained on the
resulting soft labels; proposals that it accepts are added.

Offsets count code points, ends are exclusive. A null text counts as empty.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlab.llm.corpus import read_documents, whole_text

BASE_KINDS = ["email", "ip", "card", "phone"]
ADDED_KINDS = ["name", "local_phone", "account", "secret"]
KINDS = BASE_KINDS + ADDED_KINDS

LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

PROPOSALS = {
    "name": re.compile(r"\b(?:Mrs?|Ms|Dr|Prof|Herr|Frau|Mme|Señora?)\.? [A-Z]\w+(?: [A-Z]\w+)?"),
    "local_phone": re.compile(r"(?<![0-9+.(-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])"),
    "account": re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}\b"),
    "secret": re.compile(r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}"),
}
#: Words that name a kind when they stand shortly before a span.
HINTS = {
    "name": {"dear", "contact", "name", "by", "from", "attn"},
    "local_phone": {"phone", "tel", "call", "fax", "mobile", "telefon", "teléfono", "téléphone"},
    "account": {"iban", "account", "bank", "konto", "cuenta", "compte"},
    "secret": {"token", "key", "secret", "password", "apikey", "api_key", "auth", "bearer"},
}
FIRST_NAMES = frozenset("""james mary john anna peter maria michael sarah david laura thomas julia robert emma paul marie
    josé carmen juan lucía hans ursula klaus petra pierre claire jean sophie
    william patricia richard jennifer joseph linda charles elizabeth christopher barbara daniel susan matthew jessica
    anthony karen mark lisa donald nancy steven betty andrew margaret joshua sandra kenneth ashley kevin kimberly brian
    emily george donna timothy michelle ronald carol edward amanda jason melissa jeffrey deborah ryan stephanie jacob
    rebecca gary sharon nicholas cynthia eric kathleen jonathan amy stephen angela larry shirley justin brenda scott
    pamela brandon nicole benjamin samantha samuel katherine gregory christine alexander helen patrick debra frank rachel
    raymond carolyn jack janet dennis heather jerry diane tyler olivia aaron julie henry joyce douglas victoria adam kelly
    nathan christina zachary joan walter evelyn kyle lauren harold judith carl megan arthur alice roger hannah lucas noah
    liam oliver ethan sophia isabella mia charlotte amelia tom jane kate ben sam alex max leo oscar simon martin
    antonio manuel francisco jesús javier carlos miguel rafael pedro ángel luis jorge alberto fernando pablo sergio diego
    andrés ricardo eduardo raúl ana isabel dolores pilar teresa rosa cristina elena marta paula beatriz sofía jose lucia
    sofia andres raul wolfgang heinz jürgen dieter manfred uwe günter horst bernd frank stefan andreas matthias jens
    markus sabine monika karin brigitte renate andrea claudia susanne gabriele heike katrin anja greta lena jonas felix
    michel alain philippe bernard jacques françois christophe nicolas laurent olivier antoine julien louis nathalie
    isabelle sylvie catherine françoise valérie monique céline camille chloé léa manon giulia marco luca giovanni paolo
    francesca piotr krzysztof agnieszka katarzyna ivan olga natalia dmitri elif mehmet ahmed mohammed muhammad ali omar
    fatima aisha priya raj amit wei yuki hiroshi kenji""".split())
WORDS = re.compile(r"\w+")
_CAPITAL = r"(?:[OD]['’])?[A-ZÀ-ÖØ-Þ]\w++(?:-[A-ZÀ-ÖØ-Þ]\w++)*+"
#: Two capitalised words, maybe with an initial between them; the second is only looked at, as it may start the next pair.
PAIR = re.compile(rf"(?<!\w)({_CAPITAL})(?=((?: [A-Z]\.)? {_CAPITAL}))")
WORD_BEFORE = re.compile(r"(\w+)[:,]?\s*\Z")
VOTERS = 4
#: Limits between classes of a span's length and of its share of digits, in percent.
LENGTHS, DIGITS = (12, 20, 32), (1, 40, 80)
ROUNDS, TRAIN_STEPS, ACCEPT = 50, 400, 0.5


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses, found from their @ so that long words cost nothing."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and LOCAL_PART.match(text[start - 1]):
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        done = domain.end() if domain else at + 1
        if domain:
            yield start, done
        at = text.find("@", done)


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, index of the kind, end) of the fixed patterns, in order."""
    out = [(a, 0, b) for a, b in emails(text)]
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m.group().split(".")):
            out.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = m.group().replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                out.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text):
        if 10 <= sum(c in "0123456789" for c in m.group()) <= 15:
            out.append((m.start(), 3, m.end()))
    return sorted(out)


def names(text: str) -> Iterator[tuple[int, int]]:
    """Words that may be a person's name: after a title, from a known first name on, or after a word that announces one."""
    titled = [m.span() for m in PROPOSALS["name"].finditer(text)]
    yield from titled
    done = at = 0
    for m in PAIR.finditer(text):
        start, end = m.start(), m.end(2)
        while at < len(titled) and titled[at][1] <= start:
            at += 1
        if start < done or at < len(titled) and titled[at][0] < end:
            continue
        before = WORD_BEFORE.search(text[max(0, start - 12):start])
        if m[1].lower() in FIRST_NAMES or before and before[1].lower() in HINTS["name"]:
            yield start, end
            done = end


def vote(kind: str, text: str, start: int, end: int) -> tuple[int, ...]:
    """Votes of the labelers (1 for, -1 against, 0 no opinion): shape, word list, context, variety."""
    span = text[start:end]
    near = {w.lower() for w in WORDS.findall(text[max(0, start - 30):start])}
    before, after = text[max(0, start - 3):start].rstrip(), text[end:end + 1]
    letters, digits = sum(map(str.isalpha, span)), sum(map(str.isdigit, span))
    if kind == "secret":
        shape = 1 if letters >= 4 and digits >= 4 else -1
    elif kind == "account":
        plain = span.replace(" ", "")
        shape = 1 if int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1 else -1
    elif kind == "local_phone":
        shape = 1 if span.strip("(")[0] not in "01" else -1
    elif PROPOSALS["name"].match(span):
        shape = 1 if len(span.split()) == 3 else 0
    else:
        shape = 1 if span.split()[0].lower() in FIRST_NAMES else -1
    listed = 1 if near & HINTS[kind] or kind == "name" and FIRST_NAMES & {w.lower() for w in span.split()} else 0
    context = 1 if before[-1:] in tuple("=:\"'") else -1 if after in tuple("/=_@") and after else 0
    variety = 1 if len(set(span)) >= 6 else -1
    return shape, listed, context, variety


def form(text: str, start: int, end: int) -> tuple[int, int]:
    """Classes of a span's length and of its share of digits."""
    size = end - start
    digits = 100 * sum(map(str.isdigit, text[start:end])) // size
    return bisect_right(LENGTHS, size), bisect_right(DIGITS, digits)


def proposals(text: str, taken: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int, tuple[int, ...]]]:
    """(start, index of the kind, end, votes and form) of spans that no fixed pattern has taken."""
    starts = [a for a, _, _ in taken]
    reach = [-1, *accumulate((b for _, _, b in taken), max)]
    for kind, pattern in PROPOSALS.items():
        for start, end in names(text) if kind == "name" else (m.span() for m in pattern.finditer(text)):
            if reach[bisect_left(starts, end)] <= start:
                yield start, KINDS.index(kind), end, vote(kind, text, start, end) + form(text, start, end)


def count_votes(docs: DataFrame) -> dict[tuple[int, ...], int]:
    """How often each pattern (kind, votes, form) occurs in the corpus: at most 4 x 3^4 x 4^2 rows."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                found.update((kind, *seen) for _, kind, _, seen in proposals(text, base_spans(text)))
        yield pa.RecordBatch.from_pydict({
            "pattern": pa.array([",".join(map(str, p)) for p in found], pa.string()),
            "n": pa.array(list(found.values()), pa.int64())})

    rows = (docs.select(whole_text().alias("text")).mapInArrow(count, "pattern string, n long")
            .groupBy("pattern").agg(F.sum("n").alias("n")).collect())
    return {tuple(map(int, r.pattern.split(","))): r.n for r in rows}


def estimate_truth(votes: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Probability that a proposal with each row of votes is right, by expectation-maximisation.

    Each labeler has its own chance of each vote given the truth; the start is
    the majority of votes. A few imagined votes keep chances off 0 and, while there
    are few proposals, hold labelers for somewhat better than chance.
    """
    truth = 1 / (1 + np.exp(-votes.sum(1)))
    for _ in range(ROUNDS):
        log_odds = np.full(len(n), np.log((n @ truth + 1) / (n @ (1 - truth) + 1)))
        for k in range(votes.shape[1]):
            chance = []
            for weight, imagined in ((n * truth, (1, 1, 2)), (n * (1 - truth), (2, 1, 1))):
                seen = np.array([weight[votes[:, k] == v].sum() for v in (-1, 0, 1)]) + imagined
                chance.append(np.log(seen / seen.sum()))
            log_odds += (chance[0] - chance[1])[votes[:, k] + 1]
        truth = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
    return truth


def features(seen: np.ndarray) -> np.ndarray:
    """A constant, one column for each vote of each labeler and one for each class of form."""
    votes = [seen[:, k:k + 1] == np.array([-1, 0, 1]) for k in range(VOTERS)]
    forms = [seen[:, k:k + 1] == np.arange(4) for k in (VOTERS, VOTERS + 1)]
    return np.hstack([np.ones((len(seen), 1)), *votes, *forms]).astype(float)


def train_classifiers(counts: dict[tuple[int, ...], int]) -> dict[int, np.ndarray]:
    """For each kind the weights of a logistic classifier, trained on the soft labels of all its proposals."""
    weights = {}
    for kind in sorted({pattern[0] for pattern in counts}):
        own = {pattern[1:]: n for pattern, n in sorted(counts.items()) if pattern[0] == kind}
        seen, n = np.array(list(own)), np.array(list(own.values()), float)
        soft, x, share = estimate_truth(seen[:, :VOTERS], n), features(seen), n / n.sum()
        w = np.zeros(x.shape[1])
        for _ in range(TRAIN_STEPS):
            error = 1 / (1 + np.exp(-x @ w)) - soft
            w -= x.T @ (share * error) + 1e-4 * w
        weights[kind] = w
    return weights


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, base and all, each an array of (kind, start, end) in text order."""
    weights = train_classifiers(count_votes(docs))
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def accepted(kind: int, seen: tuple[int, ...]) -> bool:
        return 1 / (1 + np.exp(-features(np.array([seen]))[0] @ weights[kind])) >= ACCEPT

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[tuple, bool] = {}
        shown = lambda spans: [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans]
        for batch in batches:
            base, every = [], []
            for text in batch.column(1).to_pylist():
                fixed = base_spans(text)
                more = []
                for start, kind, end, seen in proposals(text, fixed):
                    if (kind, seen) not in known:
                        known[kind, seen] = accepted(kind, seen)
                    if known[kind, seen]:
                        more.append((start, kind, end))
                base.append(shown(fixed))
                every.append(shown(sorted(fixed + more)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(base, pa.list_(span)),
                                              pa.array(every, pa.list_(span))], ["doc_id", "base", "spans"])

    kind = "array<struct<kind:string,start:int,end:int>>"
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
            .mapInArrow(find, f"doc_id long, base {kind}, spans {kind}"))


def personal_data_digests(docs: DataFrame) -> DataFrame:
    """Per document: counts of the fixed kinds, their digest, and all spans as text."""
    def text(column: str):
        return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str):
        return F.size(F.filter("base", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return find_personal_data(docs).select(
        "doc_id", *map(count, BASE_KINDS), F.sha2(text("base").cast("binary"), 256).alias("base_sha256"), text("spans").alias("spans"))


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data_digests(read_documents(spark, base_dir))
