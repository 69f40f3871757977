"""Operators on single texts, pages and vectors. All texts are made up."""

import os
import random
import zlib

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tally.llm import decontamination, html_text, language, neighbours, packing, token_counts, toxicity

ODD = [(1, None), (2, ""), (3, "  two  spaces\t\n"), (4, "Ünïcode 漢字 🙂 it's <|endoftext|> ▁x </s>"), (4, "Ünïcode 漢字 🙂 it's <|endoftext|> ▁x </s>"),
       (5, "a long text, with words. " * 3000), (6, "x" * 20000), (7, "\x1cA B　C é DON'T ʼn ß ﬁ Ⅷ²")]


def test_token_counts_are_the_librarys(documents, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    sp = sentencepiece.SentencePieceProcessor(model_file=path)
    got = sorted(tuple(r) for r in token_counts.count_tokens(documents(ODD), path).collect())
    assert got == sorted((i, len((t or "").encode()), len(sp.encode(t or ""))) for i, t in ODD)


def test_packing_keeps_all_ids(documents, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    known = Tokenizer.from_file(path)
    rows = packing.pack_documents(documents(ODD), path, capacity=256, with_ids=True).collect()
    whole = {i: [*known.encode(t or "", add_special_tokens=False).ids, 0] for i, t in ODD}
    seen = {}
    for r in rows:
        assert r.ids == whole[r.doc_id][r.start:r.start + r.length] and len(r.ids) == r.length
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        seen.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sum(r.length for r in rows) == sum(len(whole[i]) for i, _ in ODD)
    for places in seen.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    assert packing.pack_documents(documents([]), path).count() == 0


def test_plans_use_all_pieces_and_few_sequences():
    rng = random.Random(1)
    for _ in range(20):
        counts = {rng.randint(1, 100): rng.randint(1, 50) for _ in range(60)}
        plan = packing.plan_sequences(counts, 100)
        used = {}
        for bin_, n in plan:
            assert sum(k * v for k, v in bin_.items()) <= 100
            for k, v in bin_.items():
                used[k] = used.get(k, 0) + n * v
        assert used == counts
        # no more than the usual rule needs: the longest piece first, where it fits best
        gaps = []
        for length in sorted((k for k, v in counts.items() for _ in range(v)), reverse=True):
            best = min((g for g in gaps if g >= length), default=None)
            if best is not None:
                gaps.remove(best)
            gaps.append((100 if best is None else best) - length)
        assert sum(n for _, n in plan) <= len(gaps) + 1


def test_benchmark_passages_match_a_plain_search(spark, documents):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(12)]
    items = [(i, " ".join(rng.choice(words) for _ in range(rng.choice([0, 3, 10, 14])))) for i in range(30)] + [(5, None), (None, "w1")]
    texts = [(100 + i, ", ".join(rng.choice(words).upper() for _ in range(200)) + ". " + (items[i][1] or "") + "!") for i in range(20)] + ODD
    got = decontamination.find_benchmark_passages(documents(texts), spark.createDataFrame(items, "item_id long, text string")).collect()
    expected = []
    for i, text in texts:
        own, hit, found = decontamination.normal_words(text), set(), set()
        for item, t in items:
            for w in decontamination.item_windows(decontamination.normal_words(t), 10) if item is not None else []:
                w = w.split()
                for k in range(len(own) - len(w) + 1):
                    if own[k:k + len(w)] == w:
                        hit.update(range(k, k + len(w)))
                        found.add(str(item))
        expected.append((i, len(own), len(hit), sorted(found)))
    assert sorted((r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in got) == sorted(expected)
    for r in got:
        text = dict(texts)[r.doc_id]
        assert sum(len(decontamination.normal_words(text[a:b])) for a, b in r.spans) == r.n_hit


def _corpus(n, seed=0):
    rng = random.Random(seed)
    syllables = {"aa": "ka to mi re su".split(), "bb": "strö dö lü gran pfe".split(), "cc": "ques ción lla ñor rra".split()}
    return [(i, " ".join("".join(rng.choices(syllables[lang], k=rng.randint(1, 3))) for _ in range(rng.randint(5, 60))), lang)
            for i in range(n) for lang in [rng.choice(list(syllables))]]


def test_language_of_new_texts(spark):
    rows = _corpus(300) + [(900, None, "aa"), (901, "12 ... !", None), (902, "ka to", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn(
        "out", language.held_out(F.col("doc_id"), 4, 2))
    profiles = language.learn_profiles(docs.where("NOT out"))
    got = {r.doc_id: r for r in language.identify_language(docs, profiles).collect()}
    new = [r for r in got.values() if r.out and r.lang and r.text]
    assert len(new) > 40 and sum(r.lang == r.lang_pred for r in new) >= 0.97 * len(new)
    assert (got[900].lang_pred, got[901].lang_pred, got[901].score) == ("und", "und", 0.0)
    assert all(0 <= r.score <= 1 for r in got.values())
    assert language.learn_profiles(docs.limit(0)) == {}
    assert {r.lang_pred for r in language.identify_language(docs, {}).collect()} == {"und"}


def test_languages_without_letters_and_rare_letters(spark):
    # 902 is in Adlam, 903 in rare Chinese characters
    rows = _corpus(40) + [(900, "12 ... !", "zz"), (901, "", "zy"), (902, "\U0001E900\U0001E923\U0001E924 \U0001E922\U0001E925", "ff"),
                          (903, "\U00020000\U00020001\U00020002", None), (904, "\U0001F642", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    profiles = language.learn_profiles(docs)
    assert set(profiles) == {lang for *_, lang in _corpus(40)} | {"ff"}
    got = {r.doc_id: r for r in language.identify_language(docs, profiles).collect()}
    assert got[902].lang_pred == "ff" and got[902].score > 0.99
    assert [got[i].lang_pred == "und" for i in (900, 901, 903, 904)] == [True, True, False, True]
    assert all(0 <= r.score <= 1 for r in got.values())


def test_toxicity_of_new_texts(spark):
    # the insults are invented words
    rng = random.Random(2)
    rows, labels = [], []
    for i, text, _ in _corpus(900, 1):
        toxic = rng.random() < 0.25
        words = text.split()
        for _ in range(3 * toxic):
            words.insert(rng.randint(0, len(words)), rng.choice(["zorgel", "ZORGELTY", "bl1xer", "blixer"]))
        rows.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame(rows + [(5000, None)], "doc_id long, text string")
    marks = spark.createDataFrame(labels + [(None, 1), (3, None)], "doc_id long, toxic int")
    out = language.held_out(F.col("doc_id"), 5, 0)
    got = toxicity.learn_toxicity(docs, marks.where(~out)).score(docs).withColumn("out", out).collect()
    new = [(r.score >= 0.5) == dict(labels)[r.doc_id] for r in got if r.out and r.doc_id < 5000]
    assert len(new) > 100 and sum(new) >= 0.95 * len(new)
    assert len(got) == 901 and all(0 <= r.score <= 1 for r in got)
    assert {r.score for r in toxicity.learn_toxicity(docs, marks.limit(0)).score(docs).collect()} == {0.0}


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("just text &amp; more", "just text & more"),
    ("<body><nav>Menu</nav><header>Top</header><article><header><h1>A  title</h1></header><p>One<br>two <b>three</b>.<p>Four &lt;4&gt;"
     "<aside>Side</aside><form>Name <input></form><section id='comments'><p>Nice read</p></section></article><footer>End</footer>",
     "A title\n\nOne two three.\n\nFour <4>"),
    ("<div class='has-sidebar'><div class='cookie-notice'>We use cookies</div><div><h2>News</h2><p>" + "Some long text. " * 30 + "</p><p>Short.</p><p>"
     + "More of it. " * 30 + "</p></div><div class='ad'>Buy</div><script>var a='<p>x</p>'</script></div>",
     "News\n\n" + ("Some long text. " * 30).strip() + "\n\nShort.\n\n" + ("More of it. " * 30).strip()),
    ("<body><div><a>Home</a></div><div><div><p>Hi.</p><p>Hello.</p><p>" + "</p><p>".join(["Some long text. " * 30] * 4)
     + "</p><ul><li>One</li></ul><p>Bye.</p></div></div><div>Imprint</div></body>",
     "\n\n".join(["Hi.", "Hello.", *[("Some long text. " * 30).strip()] * 4, "One", "Bye."])),
    ("<main><article class='post category-social'><p>" + "Some long text. " * 30 + "</p><p>End.</p><article class='comment'><p>"
     + "I disagree. " * 30 + "</p></article></article></main>", ("Some long text. " * 30).strip() + "\n\nEnd."),
    ("<article id='tag-notice'><p>" + "Some long text. " * 30 + "</p></article><p>a</p><p>b</p><p>c</p><p>d</p><article class='related'>More</article>",
     ("Some long text. " * 30).strip()),
])
def test_main_text(html, text):
    assert html_text.main_text(html) == text


def test_nearest_vectors(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(20, 16))
    table = centres[rng.integers(0, 20, 3000)] + 0.4 * rng.normal(size=(3000, 16))
    table[100:400] = table[100]
    rows = [(i, v.tolist()) for i, v in enumerate(table)]
    odd = [(5000, None), (5050, [0.0] * 16), (5100, [float("nan")] * 16), (5150, [None] * 16), (None, [1.0] * 16)]
    df = spark.createDataFrame(rows + odd + rows[:3], "vec_id long, embedding array<double>")
    got = {}
    for r in neighbours.nearest_neighbours(df, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    unit = table / np.linalg.norm(table, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 3000, 50):
        score = (unit * unit[q]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(3000), -score.round(12))) if i != q][:5]
        hits += len({i for i, _ in got[q]} & set(best))
        assert np.allclose([s for _, s in got[q]], score[[i for i, _ in got[q]]])
    assert set(got) == set(range(0, 3000, 50)) and hits >= 0.9 * 5 * 60
    assert [i for i, _ in got[150]] == [100, 101, 102, 103, 104]
    assert neighbours.nearest_neighbours(df.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_a_vector_alone_on_its_list_has_neighbours(spark, monkeypatch):
    rng = np.random.default_rng(4)
    table = np.eye(8)[0] + 0.1 * rng.normal(size=(400, 8))
    table[0] = -np.eye(8)[0]
    monkeypatch.setattr(neighbours, "learn_centroids", lambda vectors, lists: np.eye(8)[[0, 0]] * [[1], [-1]])
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(table)], "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(df, F.col("vec_id") == 0).orderBy("rank").collect()
    score = table @ table[0] / np.linalg.norm(table, axis=1)
    assert [r.vec_id for r in got] == [i for i in np.argsort(-score) if i][:5]


DENSE = "This long paragraph of the article has enough words to be dense text by any measure. " * 3


@pytest.mark.parametrize("page, expected", [
    (f"<body><form><div><p>{DENSE}</p><p>{DENSE}</p></div><input><button>Go</button></form></body>", [DENSE, DENSE]),
    (f"<body><nav><a>Home</a></nav><div class='elementor-widget'><p>{DENSE}</p><p>{DENSE}</p></div></body>", [DENSE, DENSE]),
    (f"<article><section id='history'><p>{DENSE}</p></section><section id='social-history'><p>{DENSE}</p></section></article>", [DENSE, DENSE]),
    (f"<article><p>{DENSE}</p><ul><li class='ad'>Buy<li>Second item</ul></article>", [DENSE, "Second item"]),
    (f"<article><p>{DENSE}</p><p class='advert'>Buy<div>{DENSE}</div></article>", [DENSE, DENSE]),
    (f"<article><p>{DENSE}</p><section class='comments'><p>{DENSE}</p></section></article>", [DENSE]),
    (f"<article><p>{DENSE}</p></article><form><label>Your name</label></form>", [DENSE]),
])
def test_names_and_missing_end_tags_lose_no_text(page, expected):
    assert html_text.main_text(page).split("\n\n") == [" ".join(x.split()) for x in expected]


def test_words_of_many_scripts_have_the_ids_of_the_tokenizer(tokenizer_dir):
    rng = random.Random(6)
    known = packing.WordIds(f"{tokenizer_dir}/word_bpe_49k.json")
    ranges = [(0x41, 0x7A), (0xC0, 0x17F), (0x300, 0x36F), (0x400, 0x45F), (0x5D0, 0x5EA), (0x915, 0x95F), (0xAC00, 0xAD00), (0x4E00, 0x4F00), (0xFB00, 0xFB06)]
    for _ in range(20_000):
        low, high = rng.choice(ranges)
        word = "".join(chr(rng.randint(low, high)) for _ in range(rng.randint(1, 5))) + rng.choice(["", ",", ".", "?!", "'s"])
        assert np.frombuffer(known[word], "<u4").tolist() == known.tokenizer.encode(word, add_special_tokens=False).ids, ascii(word)
