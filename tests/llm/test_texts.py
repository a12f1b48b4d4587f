"""Text operators against brute force, round trips and held-out rows.

All texts here are made up for the tests.
"""

from __future__ import annotations

import itertools
import math
import os
import random
import re
import string
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tripworks.llm import bpe, chat, components, decontaminate, html, jaccard, language, ppm, quality, texts, toxicity, urls

ODD_TEXTS = [None, "", "   ", "a", "the cat sat on the mat", "the cat sat on the mat", "ñandú 🙂 日本", "x" * 50_000, "word " * 9_000]


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts with a repeated id, a null id and columns whose names clash."""
    rows = [(i if i != 3 else None, t, "mine", 7) for i, t in enumerate(ODD_TEXTS)] + [(4, ODD_TEXTS[4], "mine", 7)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, path int")


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_tokens_equal_the_tokenizers_library_and_decode_back(vocabulary):
    from tokenizers import Tokenizer

    ours, theirs, rng = bpe.Tokenizer(vocabulary), Tokenizer.from_file(vocabulary), random.Random(5)
    parts = ["a", "aa", "the", "th", "e", " ", "in", "ing", "1", "é", "\n", "'s", ".", "er", "<|endoftext|>", "🙂"]
    made = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(2000)]
    for text in [*made, *(t or "" for t in ODD_TEXTS)]:
        ids = theirs.encode(text, add_special_tokens=False).ids
        assert ours.encode(text) == ids
        assert ours.decode(ids).decode() == text


def test_token_columns(spark, odd, vocabulary):
    coded = bpe.with_tokens(odd, vocabulary)
    name = bpe.ship_vocabulary(spark, vocabulary)
    rows = coded.withColumn("back", bpe.decode(F.col("token_ids"), name)).collect()
    assert len(rows) == len(ODD_TEXTS) + 1
    assert all(r.back == (r.text or "") and r.n_tokens == len(r.token_ids) and r.score == "mine" for r in rows)
    assert bpe.with_tokens(odd.limit(0), vocabulary).collect() == []


def test_workers_keep_no_words_after_encoding(vocabulary):
    tokenizer = bpe.Tokenizer(vocabulary)
    batch = pa.array([f"some {i} words{i}" for i in range(500)])
    first = list(bpe.encode_batches(iter([batch]), tokenizer))
    assert not tokenizer.known and len(tokenizer.automaton.parts) == 1
    assert list(bpe.encode_batches(iter([batch]), tokenizer)) == first


def test_longest_url_rule_wins(spark):
    rules = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/a"), ("block", "com/")]
    cases = {
        "http://x.com/": ("block", "com/"),
        "https://a.EXAMPLE.com/en/1?q#f": ("block", "example.com/en/"),
        "http://www.example.com/en/": ("allow", "www.example.com/en/"),
        "http://notexample.com/en/": ("block", "com/"),
        "http://b.net/abc/d": ("block", "net/a"),
        "http://b.net/b": ("allow", None),
        "http://x.com?no=path": ("allow", None),
        "no scheme": ("allow", None),
        None: ("allow", None),
    }
    pages = spark.createDataFrame([(u, "clash") for u in cases], "url string, verdict string")
    got = {r.url: (r.verdict, r.rule) for r in urls.with_verdicts(pages, rules).collect()}
    assert got == cases


def test_large_rule_lists_give_the_same_verdicts(spark, monkeypatch):
    rng = random.Random(6)
    names = [".".join(rng.choices(["a", "b", "com", "org", "X"], k=rng.randint(1, 4))) for _ in range(60)]
    paths = ["".join(rng.choices(["/", "/en", "/en/", "a", "b/"], k=rng.randint(0, 4))) for _ in range(60)]
    paths = [p if p.startswith("/") or not p else f"/{p}" for p in paths]
    rules = [(rng.choice(["allow", "block"]), rng.choice(names) + rng.choice(paths)) for _ in range(80)]
    made = [f"http://{rng.choice(names)}{rng.choice(paths)}{rng.choice(['', '?q', '#f/a'])}" for _ in range(400)] + [None, "", "no scheme", "http://a." + "/x" * 20_000]

    def expected(url):
        host, path = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url).groups() if url and "://" in url else ("", "")
        host, best = host.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase)), None
        for verdict, pattern in rules:
            name, slash, rest = pattern.partition("/")
            name = name.lower()
            if (host == name or host.endswith("." + name)) and path.startswith(slash + rest):
                best = max(best or (0,), (name.count(".") + 1, len(slash + rest), verdict == "block"))
        return best

    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(made)], "page_id long, url string, host string")
    table = spark.createDataFrame(rules, "verdict string, pattern string")
    for most in (urls.MAX_RULE_CHARS, 10):
        monkeypatch.setattr(urls, "MAX_RULE_CHARS", most)
        got = urls.with_verdicts(pages, table).collect()
        assert sorted(r.page_id for r in got) == list(range(len(made)))
        for row in got:
            best = expected(row.url)
            assert row.verdict == ("block" if best and best[2] else "allow")
            assert (row.rule is None) == (best is None)
            if best:
                assert len(row.rule.partition("/")[1] + row.rule.partition("/")[2]) == best[1]
        assert urls.with_verdicts(pages.limit(0), table).collect() == []


def test_model_probabilities_add_up_to_one():
    block = next(texts.blocks(pa.array([b"the cat sat", b"the dog sat on a cat", b""], pa.binary())))
    _, _, runs, _, outside = ppm._prepare(block)
    inside = np.ones(len(runs), bool)
    inside[outside] = False
    levels = []
    for length in range(ppm.CONTEXT_BYTES + 1):
        found, counts = np.unique(runs[inside] >> np.uint64(8 * (ppm.CONTEXT_BYTES - length)), return_counts=True)
        kept = counts >= (2 if length > 2 else 1)
        levels.append((found[kept], counts[kept]))
    scorer = ppm.Scorer(ppm.build(levels))
    for context in (b"\xff" * 5, b"e cat", b"zzzzz", b"\xff\xffthe"):
        following = [int.from_bytes(context + bytes([b]), "little") for b in range(256)]
        assert math.isclose((10 ** scorer.log10(np.array(following, np.uint64))).sum(), 1.0, rel_tol=1e-9)


def test_baseline_scores_equal_word_counts(odd):
    got = ppm.with_scores(odd, ppm.train(odd)).collect()
    rows = [(t or "").encode().lower().split() for t in [*ODD_TEXTS, ODD_TEXTS[4]]]
    counts = Counter(itertools.chain.from_iterable(rows))
    total, distinct = sum(counts.values()) + len(rows), len(counts) + 1
    base = math.log10(total + distinct + 1)
    want = sorted(sum(math.log10(counts[w] + 1) for w in r) + math.log10(len(rows) + 1) - (len(r) + 1) * base for r in rows)
    assert np.allclose(sorted(r.base_score for r in got), want)
    assert all(r.score < 0 and r.n_known == r.n_tokens for r in got)


@pytest.mark.parametrize("shipped", [20, 1 << 20])
def test_contexts_seen_once_in_a_large_corpus_count(spark, monkeypatch, shipped):
    monkeypatch.setattr(ppm, "MAX_SHIPPED_RUNS", shipped)
    filler, once = "the cat sat on the mat " * 5_000, "Quick zebras jump over my lazy dog"
    trained = [filler] * 60 + [once]
    runs = [np.zeros(0, np.uint64)]
    for text, times in ((filler, 60), (once, 1)):
        _, _, found, _, outside = ppm._prepare(next(texts.blocks(pa.array([text.encode()], pa.binary()))))
        runs += [np.delete(found, outside)] * times
    found, counts = np.unique(np.concatenate(runs), return_counts=True)
    scorer = ppm.Scorer(ppm.build([ppm._suffix_counts(found, counts, i) for i in range(ppm.CONTEXT_BYTES + 1)]))
    asked, want = [once, "quick cats jump over zebras", "ññññ ññññ", "the cat"], {}
    for text in asked:
        _, _, found, _, outside = ppm._prepare(next(texts.blocks(pa.array([text.encode()], pa.binary()))))
        want[text] = scorer.log10(np.delete(found, outside)).sum()
    model = ppm.train(spark.createDataFrame([(t,) for t in trained], "text string"))
    got = ppm.with_scores(spark.createDataFrame([(t,) for t in asked], "text string"), model).collect()
    assert {r.text: r.score for r in got} == pytest.approx(want)


def test_language_of_unseen_texts(spark, odd):
    rng = random.Random(2)
    words = {"en": "the of and to in that was with house river".split(), "de": "der die und nicht ein haus ist über fluss".split()}
    make = lambda lang, i: (i, " ".join(rng.choices(words[lang], k=30)), lang)
    train = spark.createDataFrame([make(lang, i) for i in range(40) for lang in words], "doc_id long, text string, lang string")
    model = language.train(train)
    test = spark.createDataFrame([make(lang, i) for i in range(20) for lang in words], train.schema)
    assert language.predict(test, model).where("lang != lang_pred").count() == 0
    got = {r.text: (r.lang_pred, r.score) for r in language.predict(odd, model).collect()}
    assert got[None] == got["   "] == ("und", 0.0) and all(0 <= s <= 1 for _, s in got.values())
    assert language.predict(odd, language.train(train.limit(0))).where("lang_pred != 'und'").count() == 0


def test_rare_grams_count_the_same_in_a_larger_corpus(spark):
    common = [(i, "the river and the house and the garden", "en") for i in range(20_000)]
    rare = [(-i, f"zyxwvut {i}", "en") for i in range(1, 6)] + [(-9, "der fluss und das haus", "de")]
    asked = spark.createDataFrame([("zyxwvut",)], "text string")
    scores = []
    for size in (20, 20_000):
        model = language.train(spark.createDataFrame(common[:size] + rare, "doc_id long, text string, lang string"))
        scores.append(language.predict(asked, model).first().score)
    assert min(scores) > 0.5


def test_main_text_without_boilerplate(spark):
    page = (
        '<html><head><title>t</title><script>x="</p>"</script></head><body><nav>menu</nav><div class="ad">buy</div>'
        "<article><h1>Head &amp; line</h1><p><b>One</b>two\n three<br>four<p>five <!-- no --></p>"
        '<div class="comments">me too</div><p class="notice">cookies</p></article><footer>&copy;</footer>'
    )
    rows = [(1, "http://a.org/1", page), (2, "http://a.org/2", page[:250]), (3, None, None), (4, "http://b.org", "")]
    pages = spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, text string")
    got = {r.page_id: r.text for r in html.with_main_text(pages).collect()}
    assert got[1] == "Head & line Onetwo three four five"
    assert got[2].startswith("Head & line") and got[3] == got[4] == ""


def test_main_text_around_the_largest_container(spark):
    long, short = "many words of running text " * 20, "fewer words of it " * 14
    links = '<div class="more"><a href="/1">another story</a> <a href="/2">one more story</a></div>'
    pages = {
        "http://a.org": (f'<nav>menu</nav><article><h1>Head</h1><p>intro</p><div class="body"><p>{long}</div></article>{links}', f"Head intro {long}"),
        "http://b.org": (f'<nav>menu</nav><main><div class="first">{short}</div><div class="second">{long}</div></main>{links}', f"{short}{long}"),
        "http://d.org": (f'<div class="content has-sidebar"><p>{long}</p><div class="sidebar">{short}</div></div>', long),
        "http://e.org": (f'<div class="entry no-comments"><p>{long}</p></div><div class="comments">{short}</div>', long),
        "http://f.org": (f'<header>site</header><article><header><h1>Head</h1></header><p>{long}</p><footer>x</footer></article>', f"Head {long}"),
        "http://c.org": (f'<body><nav>menu</nav><div class="first">{short}</div><div class="second">{long}</div><footer>end</footer>', f"{short}{long}"),
    }
    rows = spark.createDataFrame([(url, page) for url, (page, _) in pages.items()], "url string, html string")
    got = {r.url: r.text for r in html.with_main_text(rows).collect()}
    assert got == {url: text.strip() for url, (_, text) in pages.items()}


def test_gram_documents_equal_plain_counts(spark):
    rows = [("Abcdefg abcdefg", 1), ("abcdefg", 0), ("abcdefg", 0), ("", 1), (None, 0), ("é" * 9, 1), ("abc", None)]
    counted = toxicity.gram_documents(spark.createDataFrame(rows, "text string, toxic int"), "text", "toxic")
    expected = Counter()
    for text, toxic in rows:
        framed = f" {text or ''} ".lower().encode()
        for size in toxicity.GRAM_BYTES:
            for gram in {framed[i : i + size] for i in range(len(framed) - size + 1)}:
                expected[gram, toxic] += toxic is not None
    grams = {gram for gram, toxic in expected if toxic is not None}
    wanted = Counter((expected[gram, 1], expected[gram, 0]) for gram in grams)
    assert Counter((row.toxic, row.other) for row in counted.collect()) == wanted


def test_counting_grams_takes_little_memory():
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(500)]
    lines = [" ".join(rng.choices(words, k=150)).encode() for _ in range(900)]
    block = next(texts.blocks(pa.array(lines, pa.binary()), 1 << 20))
    tracemalloc.start()
    try:
        for _ in toxicity._counted(block, np.zeros(len(lines), np.int32)):
            pass
        assert tracemalloc.get_traced_memory()[1] < 46 * len(block.data)
    finally:
        tracemalloc.stop()


def test_toxicity_of_unseen_texts(spark, odd):
    rng = random.Random(4)
    words = [a + b for a in ("lo", "mi", "ter", "san") for b in ("na", "rek", "vo", "lin")]

    def text(toxic):
        found = rng.choices(words, k=40)
        return " ".join(found + ["grumbol" + rng.choice(["a", "en", "is"])] * toxic)

    rows = [(text(i % 3 == 0), int(i % 3 == 0)) for i in range(300)]
    train, test = (spark.createDataFrame(r, "text string, toxic int") for r in (rows[:200], rows[200:]))
    model = toxicity.train(train)
    scored = test.withColumn("score", toxicity.score("text", model, test))
    assert scored.where("(score >= 0.5) != (toxic = 1)").count() == 0
    assert toxicity.keep_civil(odd, model).count() == odd.count()
    for labels in (train.limit(0), train.withColumn("toxic", F.lit(None).cast("int")), train.where("toxic = 1")):
        kept = toxicity.keep_civil(odd, toxicity.train(labels))
        assert kept.columns == odd.columns and kept.count() == odd.count()


def _groups(rows, words, percent):
    sets, root = {}, {}
    for doc_id, text in rows:
        found = (text or "").lower().split()
        runs = {tuple(found[i : i + words]) for i in range(len(found) - words + 1)}
        sets[doc_id], root[doc_id] = runs or ({tuple(found)} if found else set()), doc_id

    def top(doc_id):
        while root[doc_id] != doc_id:
            doc_id = root[doc_id]
        return doc_id

    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((top(a), top(b)))
            root[high] = low
    return {d: (len(sets[d]), top(d)) for d in sets}


@pytest.mark.parametrize(("words", "percent", "block"), [(3, 90, 2000), (5, 80, 3)])
def test_similar_documents_equal_brute_force(spark, monkeypatch, words, percent, block):
    monkeypatch.setattr(jaccard, "BLOCK_DOCUMENTS", block)
    rng, made = random.Random(words), [None, "", " ", "One two", "one TWO"]
    for _ in range(50):
        base = [f"w{rng.randrange(2000)}" for _ in range(rng.choice([1, 3, 9, 25, 60, 200]))]
        for _ in range(rng.choice([1, 1, 3, 8])):
            edited = list(base)
            for _ in range(rng.randint(0, len(base) // 25 + 1)):
                edited[rng.randrange(len(base))] = f"w{rng.randrange(2000)}"
            made.append(" ".join(edited))
    rows = [(i * 7 % 1009, t) for i, t in enumerate(made)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_documents(documents, words=words, percent=percent).collect()}
    assert got == _groups(rows, words, percent)


def test_common_shingles_are_counted_over_all_documents(spark):
    shared, each = 100, 9
    text = F.when(F.col("id") < shared * each, F.format_string("a%1$d b%1$d c%1$d %2$d", F.expr(f"id div {each}"), F.col("id")))
    documents = spark.range(40_000).select(F.coalesce(text, F.format_string("x%1$d y%1$d z%1$d", F.col("id"))).alias("text"))
    passages = pa.array([f"a{i} b{i} c{i}".encode() for i in range(shared)])
    expected = {int(s[0]) for block in texts.blocks(passages) for s in jaccard.shingle_sets(block, 3)}
    assert set(jaccard._common_shingles(documents, "text", 3).tolist()) == expected


def test_a_task_holds_a_bounded_number_of_shingles(monkeypatch):
    monkeypatch.setattr(jaccard, "_HELD", 1000)
    monkeypatch.setattr(texts.blocks, "__defaults__", (1 << 10,))
    made = pa.array([" ".join(f"w{i}-{j}" for j in range(50)).encode() for i in range(200)])
    portions = list(jaccard._distinct_sets(iter([pa.record_batch([made], ["text"])]), 3, len))
    assert sum(len(p) for p in portions) == 200
    assert all(sum(map(len, p.values())) < 1300 for p in portions)


def test_similar_documents_of_odd_rows(spark, odd):
    rows = jaccard.similar_documents(odd).orderBy("doc_id").collect()
    assert [(r.doc_id, r.n_shingles, r.component_id) for r in rows] == [
        *((0, 0, 0), (1, 0, 1), (2, 0, 2)),
        *((4, 4, 4), (5, 4, 4), (6, 1, 6), (7, 1, 7), (8, 1, 8)),
    ]
    assert jaccard.similar_documents(odd.limit(0)).collect() == []


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)] + [(200, 200)]
    got = dict(components.components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 120)}


def test_components_equal_a_search_from_each_node(spark):
    """A made-up graph of paths, rings and a hub, with repeated, reversed and null links."""
    draw = random.Random(5)
    links = [(draw.randrange(-400, 400), draw.randrange(-400, 400)) for _ in range(330)]
    links += [(b, a) for a, b in links[:50]] + links[:20] + [(900, i) for i in range(901, 1300)] + [(1000, 7), (None, 3), (4, None)]
    near = defaultdict(set)
    for a, b in links:
        if a is not None and b is not None and a != b:
            near[a].add(b)
            near[b].add(a)
    expected = {}
    for start in sorted(near):
        waiting = [] if start in expected else [start]
        while waiting:
            node = waiting.pop()
            if node not in expected:
                expected[node] = start
                waiting.extend(near[node])
    rows = spark.createDataFrame(links, "a long, b long").repartition(7)
    got = components.components(rows).collect()
    assert len(got) == len({r.node for r in got})
    assert dict(got) == {node: least for node, least in expected.items() if node != least}
    assert components.components(rows.limit(0)).collect() == []


def test_chat_reads_back_and_masks_only_the_assistant(spark):
    tricky = "\\### <|end|> | \\"
    image = {"type": "image", "uri": "a.png", "width": 500, "height": 10}
    messages = [{"role": "us|er<", "parts": [{"type": "text", "text": tricky}, image]}, {"role": "assistant", "parts": [{"type": "text", "text": tricky}]}]
    found = chat.format_messages(messages)
    assert chat.read(found["text"]) == [("us|er<", tricky + "<|image:0|>"), ("assistant", tricky)]
    (span,) = found["loss_spans"]
    assert chat.unescape(found["text"][span["start"] : span["stop"]]) == tricky
    assert found["attachments"] == [{"type": "image", "uri": "a.png", "turn": 0, "tokens": 512}]
    rows = [(1, 2, "assistant", tricky), (1, 1, None, None), (None, None, "user", "b"), (1, None, "user", "last")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = chat.format_conversations(table.withColumn("parts", chat.text_part("text")))
    got = {r.conv_id: chat.read(r.formatted.text) for r in got.collect()}
    assert got == {1: [("", ""), ("assistant", tricky), ("user", "last")], None: [("user", "b")]}


def test_quality_statistics_and_bands(odd, spark):
    rng = random.Random(9)
    prose = " ".join("".join(rng.choices(["ta", "re", "lin", "os", "me"], k=rng.randint(1, 4))) for _ in range(900))
    noise = " ".join("".join(rng.choices(string.ascii_letters + string.digits, k=9)) for _ in range(900))
    rows = [("prose", prose), ("loop", "one two three four " * 300), ("noise", noise), ("lines", "a b #\n\na b #\n \na b #\nc\n")]
    got = {r.name: r for r in quality.with_quality(spark.createDataFrame(rows, "name string, text string")).collect()}
    assert got["prose"].kept and not got["loop"].kept and not got["noise"].kept and not got["noise"].base_failed
    lines = got["lines"]
    assert (lines.n_words, lines.word_chars, lines.n_symbols, lines.n_dup_lines, lines.n_repeat_words) == (10, 10, 3, 2, 9)
    assert quality.with_quality(odd).where("kept").count() == 0 and quality.keep_good(odd).columns == odd.columns


def test_all_of_a_long_text_is_judged_in_chunks():
    rng, compressor = random.Random(8), quality.zstandard.ZstdCompressor(level=quality.LEVEL)
    prose = "".join(rng.choices(["ta", "re ", "lin", "os ", "me"], k=4000)).encode()
    size = quality.CHUNK_BYTES
    for text, bad in ((prose[:size] + b"again " * 660, 0.5), (prose[:size], 0), (prose[: 2 * size], 0), (b"again " * 660, 0)):
        assert quality.in_bands(memoryview(text), compressor)[1] == bad


def test_texts_that_compress_better_than_others_of_their_length_fail(spark):
    rng = random.Random(12)
    words = ["".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9))) for _ in range(3000)]
    rows = [("prose", " ".join(rng.choices(words, k=400))) for _ in range(80)]
    rows += [("table", " ".join(f"{rng.choice(words[:40])} {i}" for i in range(250))) for _ in range(8)]
    judged = quality.with_quality(spark.createDataFrame(rows, "name string, text string")).collect()
    assert all(r.kept == (r.name == "prose") and not r.base_failed for r in judged)


def test_rare_lengths_have_the_limits_of_their_neighbours(spark):
    rng = random.Random(13)
    words = ["".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9))) for _ in range(3000)]
    rows = [(" ".join(rng.choices(words, k=400)),) for _ in range(60)] + [(" ".join(rng.choices(words, k=900)),)]
    limits = quality.upper_limits(spark.createDataFrame(rows, "text string"))
    assert len(limits) >= 2 and max(limits.values()) < 3


def _edits(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        before, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (a != b)))
    return min(row)


def test_edit_distance_equals_the_full_table():
    rng = random.Random(3)
    for _ in range(400):
        item, text = ("".join(rng.choices("abc", k=rng.randint(1, n))) for n in (12, 30))
        assert decontaminate.distance(item, text, 99) == _edits(item, text)


def test_edited_benchmark_items_are_found(spark, odd, monkeypatch):
    item = "what is the name of the long river that flows past the old town hall"
    edited = item.replace("long", "lang").replace("flows", "flow")
    rows = [(1, f"intro {item.upper()}  end"), (2, f"x {edited} y"), (3, item[:30]), (4, "Tiny  one"), (5, "tiny one more"), (6, None)]
    rows += [(7, "He asked: what is two\nplus two? Nobody knew."), (8, "somewhat is two plus two?"), (9, "what is two plus two?x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(10, item), (11, "tiny one"), (12, None), (13, ""), (10, item), (14, "What is two plus two?")], "item_id long, text string")
    for chars in (decontaminate.BLOCK_CHARS, 60):
        monkeypatch.setattr(decontaminate, "BLOCK_CHARS", chars)
        got = sorted(map(tuple, decontaminate.contaminated(documents, items).collect()))
        assert got == [(1, 10, 0), (2, 10, 2), (4, 11, 0), (7, 14, 0), (9, 14, 0)]
        assert [r.doc_id for r in decontaminate.keep_clean(documents, items).orderBy("doc_id").collect()] == [3, 5, 6, 8]
    assert decontaminate.keep_clean(odd, items.limit(0)).count() == odd.count()
