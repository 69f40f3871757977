"""Joins and removals against plain comparisons of all rows. All texts are made up."""

import hashlib
import random
import re

import numpy as np
import pytest

from tally.llm import components, jaccard_join, line_dedup, near_copies, repeated_passages, set_links


def _texts(seed=3):
    """Unrelated texts, edited copies, exact copies, and odd rows."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeéßж") for _ in range(rng.randint(2, 6)))
    passage = " ".join(word() for _ in range(20))
    rows = []
    for i in range(25):
        words = [word() for _ in range(rng.choice([1, 3, 5, 9, 40, 90]))]
        for _ in range(3):
            own = list(words)
            for _ in range(rng.choice([0, 0, 1, 2, 6])):
                own[rng.randrange(len(own))] = word()
            lines = [" ".join(own[k:k + 12]) for k in range(0, len(own), 12)]
            if rng.random() < 0.4:
                lines.insert(rng.randint(0, len(lines)), passage)
            rows.append((len(rows) * 3, "\n".join(lines)))
    rng.shuffle(rows)
    rows += [(1000, None), (1001, ""), (1002, " \t\n "), (1003, "One\tTWO three"), (1004, "one two THREE"), (None, rows[0][1]),
             (1005, "word " * 5000), (1006, "word " * 5000), rows[3], (rows[4][0], "another text under a used id")]
    return rows


def _components(rows, size=5, percent=75):
    sets = []
    for i, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append((i, {tuple(w[k:k + size]) for k in range(len(w) - size + 1)} or ({tuple(w)} if w else set())))
    root = {i: i for i, _ in rows if i is not None}
    changed = True
    while changed:
        changed = False
        for i, x in sets:
            for j, y in sets:
                if None not in (i, j) and root[i] != root[j] and x and 100 * len(x & y) >= percent * len(x | y):
                    root[i] = root[j] = min(root[i], root[j])
                    changed = True
    return [(i, len(x), root.get(i)) for i, x in sets]


def test_similar_documents_match_all_pairs(documents):
    rows = _texts()
    got = [tuple(r) for r in jaccard_join.similar_documents(documents(rows)).collect()]
    assert sorted(got, key=repr) == sorted(_components(rows), key=repr)


def test_near_copies_match_all_pairs(documents):
    rows = _texts(11)
    got = [tuple(r) for r in near_copies.near_copies(documents(rows)).collect()]
    expected = [(i, n, c, i is None or i == c) for i, n, c in _components(rows, 3, 85)]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


@pytest.fixture
def families():
    """Two large groups of edited copies that have most words in common, but too few to be linked."""
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    common, rows = [word() for _ in range(60)], []
    for own in ([word() for _ in range(60)], [word() for _ in range(60)]):
        for _ in range(150):
            words = common + own
            words[rng.randrange(60, 120)] = word()
            rows.append((len(rows), " ".join(words)))
    long = [word() for _ in range(9000)]
    return rows + [(1000, " ".join(long)), (1001, " ".join(long[:8500] + [word() for _ in range(500)])),
                   (1002, " ".join(long[:5000] + [word() for _ in range(4000)]))]


@pytest.mark.parametrize("find, size, percent", [(jaccard_join.similar_documents, 5, 75), (near_copies.near_copies, 3, 85)])
def test_large_groups_make_few_pairs(documents, families, monkeypatch, find, size, percent):
    inner, pairs = set_links.confirmed, []

    def counted(found, *more):
        pairs.append(found.count())
        return inner(found, *more)

    monkeypatch.setattr(jaccard_join, "confirmed", counted)
    monkeypatch.setattr(near_copies, "confirmed", counted)
    monkeypatch.setattr(near_copies, "REGION_DOCUMENTS", 40)
    got = {r.doc_id: r.component_id for r in find(documents(families)).collect()}
    assert got == {i: 0 if i < 150 else 150 if i < 1000 else 1000 if i < 1002 else 1002 for i, _ in families}
    assert sum(pairs) < 20 * len(families)


@pytest.mark.parametrize("percent", [75, 90])
def test_similar_sets_share_a_key(percent):
    rng = np.random.default_rng(1)
    tried = 0
    for n in [*range(1, 70)] * 15 + [300, 1000] * 20:
        pool = rng.integers(1, 1 << 63, 2 * n, np.uint64)
        out, more = rng.integers(0, n // 5 + 2), rng.integers(0, n // 5 + 2)
        a, b = np.sort(pool[:n]), np.sort(pool[out:n + more])
        if len(b) and 100 * (n - out) >= percent * (n + more):
            tried += 1
            frequent = np.sort(rng.choice(pool, n // 2, replace=False))
            assert len(np.intersect1d(jaccard_join.set_keys(a, percent, frequent), jaccard_join.set_keys(b, percent, frequent)))
    assert tried > 100


@pytest.mark.parametrize("n", [6, 40, 300, 1900, 2100, 4000, 4200, 30_000])
def test_sketches_tell_far_sets_and_close_ones_apart(n):
    rng = np.random.default_rng(n)
    pool = rng.integers(1, 1 << 63, 3 * n, np.uint64)
    shifts = [0, n // 20, n // 2, n]
    sets = [pool[:n], *(pool[k:k + n] for k in shifts)]
    sketch = np.frombuffer(b"".join(map(set_links.set_sketch, sets)), np.uint64).reshape(len(sets), 2, -1)
    maybe, surely = set_links._compared(np.full(len(sets), n), sketch, np.zeros(4, int), np.arange(1, 5), 75)
    assert maybe.tolist() == [True, True, False, False] and surely.tolist()[:2] == [True, True]


def test_regions_cover_neighbours_and_stay_small():
    rng = np.random.default_rng(3)
    keys = np.sort(rng.choice([*range(40), *[7] * 200], 2000))
    digits = np.stack([keys // 16, keys // 4 % 4, keys % 4], axis=1)
    common = np.concatenate([[0], np.logical_and.accumulate(digits[1:] == digits[:-1], axis=1).sum(axis=1)])
    rows, region = near_copies.regions(common, 1, 3, 50)
    assert np.bincount(region).max() <= 51
    together = {(a, a + 1) for a in range(len(common) - 1) if set(region[rows == a]) & set(region[rows == a + 1])}
    assert {(a, a + 1) for a in range(len(common) - 1) if common[a + 1] == 3} <= together


def test_crowded_regions_lose_no_link(documents, monkeypatch):
    """Documents that have most words in common, and pairs among them that are near copies."""
    rng = random.Random(12)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(6))
    common, rows = [word() for _ in range(60)], []
    for _ in range(40):
        own = common + [word() for _ in range(40)]
        edited = list(own)
        for at in range(5, 100, 16):
            edited[at] = word()
        rows += [(len(rows), " ".join(own)), (len(rows) + 1, " ".join(edited))]
    rng.shuffle(rows)
    monkeypatch.setattr(near_copies, "REGION_DOCUMENTS", 4)
    monkeypatch.setattr(near_copies, "LEAST_DEPTH", 0)  # all documents are in one region
    got = [(r.doc_id, r.n_shingles, r.component_id) for r in near_copies.near_copies(documents(rows), percent=60, orders=2).collect()]
    expected = _components(rows, 3, 60)
    assert sorted(got) == sorted(expected)
    assert len({c for _, _, c in expected}) == 40


def test_components_of_a_long_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(100, 160)]
    star = [(5, i) for i in range(200, 260)]
    got = dict(map(tuple, components.connected_components(spark.createDataFrame(path + star + [(7, 7)], "a long, b long")).collect()))
    assert got == {i: 100 for i in range(100, 161)} | {5: 5} | {i: 5 for i in range(200, 260)}


def _removed(rows, least):
    first = {}
    for i, text in sorted((i, t or "") for i, t in rows if i is not None):
        raw = text.encode()
        for k in range(len(raw) - least + 1):
            first.setdefault(raw[k:k + least], i)
    for i, text in rows:
        raw = (text or "").encode()
        gone = np.zeros(len(raw) + 1, bool)
        for k in range(len(raw) - least + 1):
            if i is not None and first[raw[k:k + least]] < i:
                gone[k:k + least] = True
        rest = bytes(b for b, g in zip(raw, gone) if not g)
        yield i, len(raw), int(gone.sum()), int((gone[:-1] > np.concatenate([[False], gone[:-2]])).sum()) if len(raw) else 0, rest


@pytest.mark.parametrize("least", [20, 50])
def test_repeated_passages_match_all_strings(documents, least):
    rows = _texts(5)
    got = repeated_passages.remove_repeated(documents(rows), least).collect()
    digest = lambda x: hashlib.sha256(bytes(x)).hexdigest()
    assert (sorted([(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, digest(r.kept)) for r in got], key=repr)
            == sorted([(*x[:4], digest(x[4])) for x in _removed(rows, least)], key=repr))


def test_only_texts_with_a_repeated_string_are_sorted():
    rng = random.Random(6)
    texts = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(50, 90))).encode() for _ in range(300)]
    texts += [b"12" + texts[7][:50] + b"34", b"1" + texts[9][-49:] + b"2", b"a" * 51]
    assert repeated_passages.with_repeats(texts, 50).tolist() == [7, 300, 302]
    assert repeated_passages.with_repeats(texts[:300], 50).tolist() == []


def test_keys_of_several_documents_over_batches(spark):
    rows = [(i, k) for k in range(300) for i in range(k % 4)] + [(i, -1) for i in range(500)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = repeated_passages._of_several(spark.createDataFrame(rows, "doc_id long, key long")).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(map(tuple, got)) == sorted((i, k) for i, k in rows if k == -1 or k % 4 > 1)


def test_a_line_in_very_many_surroundings(documents, monkeypatch):
    rng = random.Random(4)
    other = lambda: "".join(rng.choice("abcdefgh ") for _ in range(30))
    line = "this line stands in every document, between other lines"
    rows = [(i, f"{other()}\n{line}\n{other()}") for i in range(3000)]
    sort, groups = repeated_passages._first_by_string, []

    def recorded(different, least):
        groups.append(different.groupBy("key").count().agg({"count": "max"}).first()[0])
        return sort(different, least)

    monkeypatch.setattr(repeated_passages, "_first_by_string", recorded)
    got = repeated_passages.remove_repeated(documents(rows)).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == sorted(_removed(rows, 50))
    assert (groups[0] or 0) < 2500  # no task sorts the surroundings of all documents


@pytest.mark.parametrize("most", [1, 3])
def test_passages_of_large_groups_match_all_strings(documents, monkeypatch, most):
    monkeypatch.setattr(repeated_passages, "GROUP_SNIPPETS", most)
    test_repeated_passages_match_all_strings(documents, 50)


def _word_edits(a, b):
    """Fewest words to change, add or leave out, by the usual table."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_removed_lines_match_all_pairs(documents):
    rows = _texts(7)
    seven = "the earlier line has just seven words"
    rows = [*rows[:-1], (1100, seven), (1101, seven + " more"), (1102, "an " + seven), (1103, "other " + seven[4:]), rows[-1]]
    lines = {(i, k): re.sub("[A-Z]", lambda m: m[0].lower(), line).split() for i, t in rows if i is not None for k, line in enumerate((t or "").split("\n"))
             if (i, t) != rows[-1]}
    gone = {at for at, w in lines.items() if len(w) >= 4 for before, v in lines.items()
            if before < at and (v == w or len(w) >= 8 and abs(len(v) - len(w)) < 2 and _word_edits(v, w) < 2)}
    assert {(1101, 0), (1102, 0)} <= gone and (1103, 0) not in gone
    got = line_dedup.remove_repeated_lines(documents(rows)).collect()
    assert len(got) == len(rows)
    by_text = dict(rows[:-1])
    for r in got:
        if r.doc_id is not None and r.text != rows[-1][1]:
            text = by_text[r.doc_id]
            kept = None if text is None else "\n".join(x for k, x in enumerate(text.split("\n")) if (r.doc_id, k) not in gone)
            assert (r.text, r.version) == (kept, "key")


def test_a_text_of_very_many_equal_lines(documents):
    line = "one line of eight words that stands everywhere"
    got = line_dedup.remove_repeated_lines(documents([(1, "\n".join([line] * 100_000))])).first()
    assert (got.text, got.n_removed) == (line, 99_999)


def test_no_line_variant_is_empty():
    words = np.arange(1, 200, dtype=np.uint64)
    lines = line_dedup._Lines(words, np.array([0, 0, 7, 15, 40, 199]))
    nothing = line_dedup._Lines(words[:0], np.array([0, 0])).whole()
    assert not np.isin(nothing, line_dedup._phrase_variants(lines, 7)[1]).any()


def test_empty_tables(documents):
    assert jaccard_join.similar_documents(documents([])).count() == 0
    assert near_copies.near_copies(documents([])).count() == 0
    assert line_dedup.remove_repeated_lines(documents([])).count() == 0
    assert repeated_passages.remove_repeated(documents([])).count() == 0
