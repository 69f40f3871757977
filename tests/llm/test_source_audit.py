"""The audit of sources against plain loops. All texts are made up."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tally.llm import source_audit
from tally.llm.vocabulary import Transducer

COLUMNS = "lang string, source string, text string, ordinal int, doc_id long"


def _rows():
    rng = random.Random(2)
    words = ["a", "ab", "abc", "b", "éa", "é", "жук", "漢字", "Zebra", "zebra's", "x1y", *("w" + chr(97 + i % 26) * (i % 5) for i in range(40))]
    rows = [(rng.choice(["en", "en", "de", None]), rng.choice(["web", "books", "wiki", None]),
             " ".join(rng.choices(words, [1 / (k + 1) for k in range(len(words))], k=rng.choice([0, 3, 30])))) for _ in range(200)]
    return rows + [("fr", "web", "seul"), ("fr", "wiki", None), ("it", "web", ""), ("en", "Empty", "... 123"), rows[0], ("en", "web", "long " * 40_000)]


def _expected(rows, least=3, most=200):
    docs, counts, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        docs[lang].update(set(terms))
        counts[lang, source].update(terms)
        groups[lang].add(source)
    out = []
    for lang, sources in groups.items():
        kept = [t for t, n in docs[lang].items() if n >= least]
        whole = sum((counts[lang, s] for s in sources), Counter())

        def share(count):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10 ** 9 * (count[t] + 1) // total for t in kept}

        for s in sources:
            p, q = share(counts[lang, s]), share(whole)
            pairs = [(sum((p[t] - r[t]) ** 2 // r[t] for t in kept), o) for o in sources - {s} for r in [share(counts[lang, o])]]
            terms = [((p[t] - q[t]) ** 2 // q[t], t) for t in kept if counts[lang, s][t] and p[t] > q[t]]
            for part, found in (("pair", pairs), ("term", terms)):
                found = sorted(found, key=lambda x: (-x[0], x[1].encode()))
                out += [(lang, s, part, item, value, k) for k, (value, item) in enumerate(found, 1) if part == "pair" or k <= most]
    return sorted(out)


@pytest.mark.parametrize("terms, size", [(10 ** 6, 1 << 28), (15, 1)])
def test_audit_matches_plain_loops(spark, monkeypatch, terms, size):
    # small limits give several transducers, sent one by one
    monkeypatch.setattr(source_audit, "TRANSDUCER_TERMS", terms)
    monkeypatch.setattr(source_audit, "BROADCAST_BYTES", size)
    monkeypatch.setattr(source_audit, "BLOCK_BYTES", terms)
    rows = _rows()
    df = spark.createDataFrame([(*r, 1, i) for i, r in enumerate(rows)], COLUMNS)
    assert sorted(map(tuple, source_audit.audit_sources(df, most_terms=7).collect())) == _expected(rows, most=7)


def test_no_documents(spark):
    assert source_audit.audit_sources(spark.createDataFrame([], COLUMNS)).count() == 0


def test_transducer_is_minimal_and_ordered():
    rng = random.Random(1)
    terms = sorted({bytes(rng.choices(b"abc\xc3\xff", k=rng.randint(1, 6))) for _ in range(3000)})
    own = Transducer.of_terms(terms)
    words = terms + [t + b"a" for t in terms] + [b"zz", b"a" * 50]
    data = np.frombuffer(b"".join(words), np.uint8)
    ends = np.cumsum([len(w) for w in words])
    place = {t: i for i, t in enumerate(terms)}
    assert own.ordinals(data, ends - [len(w) for w in words], ends).tolist() == [place.get(w, -1) for w in words]
    assert [own.term(i) for i in range(len(terms))] == terms
    endings = {frozenset(t[len(p):] for t in terms if t.startswith(p)) for p in {t[:k] for t in terms for k in range(len(t) + 1)}}
    assert len(own.final) == len(endings)


def test_shares_are_exact():
    rng = random.Random(5)
    for _ in range(2000):
        total = rng.randint(1, 10 ** rng.randint(1, 15))
        count = rng.randint(0, total - 1)
        assert source_audit.shares(np.array([count]), total)[0] == 1 + 10 ** 9 * (count + 1) // total
