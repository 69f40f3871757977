"""Reordered texts against a plain version by regular expressions. All texts are made up."""

import hashlib
import re

import numpy as np
import pytest

from tally.llm import fill_in_middle as fim
from pyspark.sql import functions as F

ROWS = [(1, None), (2, ""), (3, "\n"), (4, "one line"), (5, "a\nb\nc\n"), (6, "é\n\n漢字 and 𝄞\r\nlast"), (7, "has <P> inside\nx"),
        (8, "<S"), (9, "".join(f"line {i} ж\n" * (i % 3) for i in range(4000)) + "end"), (10, "x" * 20_000 + "\ny"),
        (None, "without id\nbut text"), (5, "a\nb\nc\n"), *((i, "P>\n<M\n>S\n<\n" * (i % 4) + "z" * (i % 2)) for i in range(20, 60))]


def _expected(doc_id, text, percent=100, suffix_first=50):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[k:k + 8], 16) for k in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return doc_id, len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < suffix_first:
        return doc_id, len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return doc_id, len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


@pytest.mark.parametrize("percent", [100, 40])
def test_reordered_texts_and_back(documents, percent):
    got = fim.fill_in_middle(documents(ROWS), percent=percent).withColumn("text", fim.restored(F.col("output"), F.col("form"))).collect()
    assert sorted((tuple(r)[:6] for r in got), key=repr) == sorted((_expected(i, t, percent) for i, t in ROWS), key=repr)
    assert sorted(((r.doc_id, r.text) for r in got), key=repr) == sorted(((i, t or "") for i, t in ROWS), key=repr)


def test_cuts_of_a_text_of_many_blocks(monkeypatch):
    monkeypatch.setattr(fim, "BLOCK_BYTES", 7)
    text = ROWS[8][1][:3000]
    tree = fim.CountTree(np.frombuffer(text.encode(), np.uint8))
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    assert tree.units == len(units)
    for k in range(len(units) + 1):
        before = "".join(units[:k])
        assert tree.cut(k) == (len(before.encode()), len(before))


def test_no_documents(documents):
    assert fim.fill_in_middle(documents([])).count() == 0


@pytest.mark.parametrize("own", [("", "<S>", "<M>"), ("<P>", "<P>", "<M>"), ("ab", "bc", "x"), ("aa", "b", "c"), ("a<b", "<", "c")])
def test_markers_that_could_be_mistaken(own):
    with pytest.raises(ValueError):
        fim.Markers(*own)
