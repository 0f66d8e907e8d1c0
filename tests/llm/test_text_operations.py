"""Text operations against plain-Python versions on small made-up rows.

All texts, labels and pages here are made up for the tests.
"""

import base64
import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from natalis.llm import (bpe_encoding, decontamination, hash_ring, jaccard_join, language_id, page_text, source_quality,
                         toxicity_crf, url_filter, warc_archive)
from natalis.llm.components import connected_components
from natalis.llm.storage import shared_folder

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = [None, "", " ", "\n\n", "one", "a b", "x " * 60, "same words here " * 30, "same words here " * 30,
             "é漢字😀 mixed ### text\nline\nline\n\nlast", "long " * 30_000]


def documents(spark, texts, **more):
    """Documents with an extra column and repeated rows."""
    rows = [(i, t, "en", f"src{i % 2}" if i % 5 else None, -1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, node int")


def by_id(df, key="doc_id"):
    rows = df.collect()
    out = {r[key]: r for r in rows}
    assert len(out) == len(rows)
    return out


def lower(word):
    return re.sub("[A-Z]", lambda m: m[0].lower(), word)


@pytest.mark.parametrize("width,percent", [(3, 90), (5, 80)])
def test_similar_documents_equal_brute_force(spark, width, percent):
    rng = random.Random(width)
    texts = list(ODD_TEXTS)
    for size in [0, 2, 5, 9, 12, 30, 60, 200] * 8:
        base = [rng.choice("abcdefgh") + rng.choice("abcdefgh") for _ in range(size)]
        for _ in range(rng.randint(1, 5)):
            copy = list(base)
            for _ in range(rng.randint(0, 2)):
                if copy:
                    copy[rng.randrange(len(copy))] = "new"
            texts.append(" ".join(copy))
    sets = []
    for t in texts:
        words = [lower(w) for w in WORD.findall(t or "")]
        n = min(width, len(words))
        sets.append({tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if n else set())
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and root[i] != root[j]:
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    got = by_id(jaccard_join.similar_documents(documents(spark, texts), width, percent))
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == {
        i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_blocks_of_a_large_group_find_every_link(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", 4)
    base = [f"w{i}" for i in range(100)]
    texts = [" ".join(base[:k] + ["other"] + base[k + 1:]) for k in range(0, 100, 4)]
    got = jaccard_join.similar_documents(documents(spark, texts), 1, 90).select("component_id").distinct().collect()
    assert [r[0] for r in got] == [0]


def test_common_ngrams_are_counted_over_all_documents(spark):
    texts = [f"one passage that all share {i} {i}a {i}b" for i in range(40)] + ["copy of one text"] * 40 + ["", None]
    common = jaccard_join.common_shingles(documents(spark, texts).coalesce(1), 5)
    assert common.tolist() == jaccard_join.shingle_sets(["one passage that all share"], 5)[0].tolist()


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a bigint, b bigint")
    got = {r.node: r.root for r in connected_components(edges).collect()}
    assert got == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def test_passages_equal_brute_force(spark):
    rng = random.Random(3)
    items = [(i, " ".join(rng.choice("ab") for _ in range(rng.randint(0, 9)))) for i in range(8)] + [(8, None), (None, "a b c d")]
    texts = ODD_TEXTS[:-1] + [" ".join(rng.choice("aabbc") for _ in range(rng.randint(0, 25))) for _ in range(60)]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    got = by_id(decontamination.find_passages(documents(spark, texts), benchmark, 5))
    word = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
    for i, t in enumerate(texts):
        words, hit, named = [lower(w) for w in word.findall(t or "")], set(), set()
        for name, text in items:
            own = word.findall(text or "")
            n = min(5, len(own))
            windows = {tuple(own[k:k + n]) for k in range(len(own) - n + 1)} if n else set()
            for k in range(len(words) - n + 1):
                if tuple(words[k:k + n]) in windows:
                    hit |= set(range(k, k + n))
                    named |= {str(name)} - {"None"}
        assert (got[i].n_words, got[i].n_hit, got[i]["items"]) == (len(words), len(hit), sorted(named))


def test_benchmark_in_blocks_gives_the_same_passages(spark, monkeypatch):
    texts = ["zero one two three four five six", "one two three nine", None]
    benchmark = spark.createDataFrame([(1, "one two three"), (2, "three four five"), (3, "six")], "item_id bigint, text string")
    whole = by_id(decontamination.find_passages(documents(spark, texts), benchmark, 3))
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 8)
    assert by_id(decontamination.find_passages(documents(spark, texts), benchmark, 3)) == whole


def test_decontamination_cuts_passages_and_keeps_the_rest(spark):
    docs = documents(spark, ["keep this, One two three! and this part too", "one two three", "clean", None])
    benchmark = spark.createDataFrame([(1, "one two three")], "item_id bigint, text string")
    got = by_id(decontamination.decontaminate(docs, benchmark, 3))
    assert {i: r.text for i, r in got.items()} == {0: "keep this, ! and this part too", 2: "clean", 3: None}
    assert decontamination.decontaminate(docs, benchmark, 3).columns == docs.columns


def test_rows_with_repeated_or_null_ids_are_decided_one_by_one(spark):
    long = " ".join(f"w{i}" for i in range(30))
    rows = [(None, "clean text of its own"), (None, "another clean text here"), (7, long), (7, long), (None, long), (9, long),
            (8, "keep this, one two three! and this part too"), (8, "also keep it, one two three! and all of that"), (None, "one two three")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    one = jaccard_join.keep_one_of_each(docs)
    assert Counter(map(tuple, one.collect())) == Counter([*rows[:3], *rows[6:]])
    benchmark = spark.createDataFrame([(1, "one two three")], "item_id bigint, text string")
    assert Counter(map(tuple, decontamination.decontaminate(one, benchmark, 3).collect())) == Counter([
        *rows[:3], (8, "keep this, ! and this part too"), (8, "also keep it, ! and all of that")])


def test_encoding_equals_the_sentencepiece_library(spark):
    import sentencepiece
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    rng = random.Random(1)
    texts = ODD_TEXTS + ["".join(rng.choice("aehinrst  \n▁é😀漢\x00") for _ in range(80)) for _ in range(300)] + [" " * 300, "a" * 999]
    got = by_id(bpe_encoding.encode_documents(documents(spark, texts), model, keep_ids=True))
    for i, t in enumerate(texts):
        ids = library.encode(t or "", add_bos=True, add_eos=True)
        assert (got[i].token_ids, got[i].decoded, got[i].n_tokens) == (ids, library.decode(ids), len(ids))


def test_archives_return_every_payload(spark, monkeypatch):
    htmls = [None, "", "<p>a</p>", "<p>a</p>", "WARC/1.1\r\n\r\nWARC/1.1\r\n", "\r\n\r\n", "é😀" * 700_000, "é😀" * 700_000, "x" * 3_000_000]
    pages = spark.createDataFrame([(i, f"http://h/{i}\r\n", h, 1) for i, h in enumerate(htmls)], "page_id bigint, url string, html string, digest int")
    folder = shared_folder(spark)
    warc_archive.write_archives(pages, folder)
    first = {}
    got = by_id(warc_archive.read_records(spark, folder), "page_id")
    for i, h in enumerate(htmls):
        raw = (h or "").encode()
        own = first.setdefault(raw, i)
        assert tuple(got[i]) == (i, len(raw), base64.b32encode(hashlib.sha1(raw).digest()).decode(),
                                 "response" if own == i else "revisit", None if own == i else own)
    chunks = warc_archive.read_chunks(spark, folder)
    assert chunks.where("page_id = 8").count() > 2
    assert "".join(r.data for r in chunks.where("page_id = 6").orderBy("chunk").collect()) == htmls[6]


@pytest.mark.parametrize("min_revisit_bytes,responses", [(0, 3), (10_000_000, 5)])
def test_repeated_pages_have_a_record_each(spark, min_revisit_bytes, responses):
    rows = [(1, "u", "é😀" * 700_000), (1, "u", "é😀" * 700_000), (1, "u", "other " * 200_000), (2, None, "a"), (2, None, "a"), (None, "u", "b")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    folder = shared_folder(spark)
    warc_archive.write_archives(pages, folder, min_revisit_bytes=min_revisit_bytes)
    got = warc_archive.read_records(spark, folder).collect()
    assert sorted((r.page_id, r.payload_bytes) for r in got) == sorted((p, len(h.encode())) for p, _, h in rows if p)
    assert sum(r.record_type == "response" for r in got) == responses
    assert all(r.refers_to == r.page_id for r in got if r.record_type == "revisit")


def test_page_text_is_the_article():
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
      <nav><ul><li>Menu</li></ul></nav><div class="ad">Buy<div>now</div></div><header>Site</header>
      <article><h1>Head &amp; line</h1><p><b>One<br><p>Two   words&nbsp;here</p><!-- no --><form><input>Send</form>
      <div id="comments"><p>Nice!</p></div><p>1 &lt; 2 and a < b</p></article><footer>&copy; x</footer></body></html>"""
    assert page_text.page_blocks(page) == (True, ["Head & line", "One", "Two words here", "1 < 2 and a < b"])
    assert page_text.page_blocks(None) == (False, []) == page_text.page_blocks("")


@pytest.mark.parametrize("page", [
    '<article class="post comments-open">{}</article>',
    '<main class="no-sidebar">{}</main>',
    '<div class="site has-sidebar"><article>{}</article></div>',
    '<div class="header"><nav>Menu</nav>Site<article>{}</article></div>',
    '<form id="search"><main><div class="article-header">{}</div></main></form>',
    '<div class="sidebar"><article>{}</article></div>',
    '<article>{}<div class="comments"><article>Nice!</article></div></article>',
    '<main><article>{}</article><div id="comments" class="comments-area"><article>Nice!</article></div></main>',
])
def test_names_of_asides_do_not_drop_the_article(page):
    assert page_text.page_blocks("<body>" + page.format("<h1>Head</h1><p>Text") + "</body>") == (True, ["Head", "Text"])


@pytest.mark.parametrize("page", [
    '<p class="notice">Note<p>Text<p>More',
    '<div><p class="notice">Note</div><p>Text</p><p>More</p>',
    '<ul><li class="menu">Menu<ul><li>Sub</ul><li>Text<li>More</ul>',
    '<dl><dt class="ad">Buy<dd>Text<dt>More</dl>',
    '<table><tr class="ad"><td>Buy<td>now<tr><td>Text<tr><td class="ad">Buy<td>More</table>',
    '<p><span class="ad">Buy<p>Text<div>More</div>',
])
def test_asides_without_end_tag_end_where_html_ends_them(page):
    assert page_text.page_blocks(page) == (False, ["Text", "More"])
    assert page_text.page_blocks(f"<article>{page}</article>") == (True, ["Text", "More"])
    before = page_text.page_blocks(f'<ul><li class="menu">Menu</ul><p class="notice">Note<article>{page}</article>')
    assert before == (True, ["Text", "More"])


def test_articles_among_comments_do_not_replace_the_text():
    page = '<div class="post">Text</div><div class="comments"><article>Nice!</article></div>'
    assert page_text.page_blocks(page) == (False, ["Text"])


@pytest.mark.parametrize("name", ["user-comments", "site-notice", "cookie-notice-bar", "ad-slot-top", "sidebar_left"])
def test_names_put_together_from_words_for_asides(name):
    page = f'<article><p>Text</p><div class="{name}">Other</div><p class="notice-of-death">More</p></article>'
    assert page_text.page_blocks(page) == (True, ["Text", "More"])


def test_script_without_end_tag_is_no_text():
    assert page_text.page_blocks("<article><p>Text</p><script>var a = 1;") == (True, ["Text"])
    assert page_text.page_blocks("<article><script>a<b</script><p>Text") == (True, ["Text"])


def test_suffix_array_equals_sorted_suffixes():
    rng = random.Random(1)
    for size, width in [(0, 8), (1, 8), (5, 8), (60, 1), (200, 3), (200, 8), (300, 10)]:
        codes = [rng.randrange(2) for _ in range(size)]
        places, _ = page_text.suffix_array(np.array(codes, np.uint64), width)
        assert places.tolist() == sorted(range(size), key=lambda i: codes[i:i + width])


@pytest.mark.parametrize("block_chars", [page_text.BLOCK_CHARS, 300])
def test_repeated_passages_equal_brute_force(spark, monkeypatch, block_chars):
    monkeypatch.setattr(page_text, "BLOCK_CHARS", block_chars)
    rng = random.Random(2)
    width = page_text.RUN_WORDS
    passages = [[f"{c}{i}" for i in range(n)] for c, n in zip("pqrstu", (7, 8, 9, 20, 30, 12))]
    pages = []
    for k in range(24):
        words = [f"own{k}x{i}" for i in range(rng.randrange(12))]
        for passage, share in zip(passages, (1, 0.9, 0.6, 0.5, 0.4, 0.1)):
            if rng.random() < share:
                at = rng.randint(0, len(words))
                words[at:at] = passage
        pages.append((k % 2, words))
    rows = [(k, f"http://h{h}.com/{k}", "<div>" + " ".join(w)) for k, (h, w) in enumerate(pages)]
    got = by_id(page_text.extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")), "page_id")
    for h in (0, 1):
        different = {tuple(w) for g, w in pages if g == h and w}
        times = Counter(run for w in different for run in {w[i:i + width] for i in range(len(w) - width + 1)})
        for k, (g, w) in enumerate(pages):
            if g == h:
                gone = {j for i in range(len(w) - width + 1) if times[tuple(w[i:i + width])] >= max(3, len(different) / 2)
                        for j in range(i, i + width)}
                assert got[k].text == " ".join(x for j, x in enumerate(w) if j not in gone)


def test_text_that_a_host_repeats_goes(spark):
    same = "Welcome to the best site of all the world today"
    story = [" ".join(f"{w}{i}" for w in "this is a story of its own told only once".split()) for i in range(3)]
    rows = [(i, f"http://h.com/{i}", f"<body><div>{same}</div><p>{story[i]}</p></body>") for i in range(3)]
    rows += [(3, "http://other.com/", f"<body><div>{same}</div></body>"), (4, None, None)]
    got = by_id(page_text.extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")), "page_id")
    assert [got[i].text for i in range(3)] == story
    assert (got[3].text, got[4].text, got[4].n_chars) == (same, "", 0)


@pytest.mark.parametrize("block_chars", [page_text.BLOCK_CHARS, 400])
def test_text_that_articles_of_a_host_repeat_goes(spark, monkeypatch, block_chars):
    monkeypatch.setattr(page_text, "BLOCK_CHARS", block_chars)
    same = "Read more of our stories every day on this site"
    story = [" ".join(f"{w}{i}" for w in "this is a story of its own told only once".split()) for i in range(6)]
    rows = [(i, f"http://h.com/{i}", f"<article><p>{s}</p><p>{same}</p></article>") for i, s in enumerate(story)]
    # Versions of one article share most of their text, which is no boilerplate.
    versions = [f"{' '.join(story[:3])} version{i}" for i in range(4)]
    rows += [(10 + i, f"http://two.com/{i}", f"<article><p>{v}</p></article>") for i, v in enumerate(versions)]
    got = by_id(page_text.extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")), "page_id")
    assert [got[i].text for i in range(6)] == story
    assert [got[10 + i].text for i in range(4)] == versions


def test_copies_and_quotations_on_a_host_stay(spark):
    quote = "to be or not to be that is the question here"
    menu = "all the news and the weather of the whole wide world"
    own = [" ".join(f"{w}{i}" for w in "a story of its own that is told only once".split()) for i in range(6)]
    story = [f"{t}\n{quote}" if i < 2 else t for i, t in enumerate(own)]
    urls = [("http://h.com/0", 0), ("https://h.com/0", 0), ("http://h.com/0?from=mail", 0), ("http://h.com/0", 0)] + [
        (f"http://h.com/{i}", i) for i in range(1, 6)]
    rows = [(k, u, f"<div>{menu}</div><p>" + story[i].replace("\n", "<p>")) for k, (u, i) in enumerate(urls)]
    rows += [(100 + k, f"http://two.com/?{k}", f"<p>{own[0]}") for k in range(5)]
    got = by_id(page_text.extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")), "page_id")
    assert [got[k].text for k in range(len(urls))] == [story[i] for _, i in urls]
    assert {got[100 + k].text for k in range(5)} == {own[0]}


def test_shards_differ_by_one_row_and_move_little(spark):
    docs = documents(spark, ODD_TEXTS[:-1] + [f"text {i}" for i in range(4000)])
    rows = hash_ring.shard_documents(docs).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(slots) == 16 and len(rows) == docs.count() and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    one = next(r for r in rows if r.doc_id == 9)
    raw = ODD_TEXTS[9].encode()
    assert (one["size"], one.text_crc32) == (len(raw) + 1, zlib.crc32(raw))
    before, after = ({r.doc_id: r.shard for r in x} for x in (rows, hash_ring.shard_documents(docs, 17).collect()))
    assert sum(before[i] != after[i] for i in before) < 0.35 * len(before)
    assert hash_ring.shard_documents(docs.limit(0)).count() == 0


def test_quality_measures_equal_brute_force(spark):
    got = by_id(source_quality.judge_documents(documents(spark, ODD_TEXTS)))
    for i, t in enumerate(ODD_TEXTS):
        words = WORD.findall(t or "")
        times, covered = Counter(zip(words, words[1:], words[2:])), set()
        for k in range(len(words) - 2):
            if times[tuple(words[k:k + 3])] > 1:
                covered |= {k, k + 1, k + 2}
        lines = [x for x in (t or "").split("\n") if WORD.search(x)]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in t or ""), len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))


def test_source_with_many_failures_loses_its_good_documents(spark):
    good = " ".join(f"w{i}" for i in range(80))
    rows = [(i, good if i % 10 == 0 else "short", "bad") for i in range(100)] + [(i, good, f"s{i % 9}") for i in range(100, 300)] + [(300, good, None)]
    got = by_id(source_quality.judge_documents(spark.createDataFrame(rows, "doc_id bigint, text string, source string")))
    assert not any(got[i].kept for i in range(100)) and all(got[i].kept for i in range(100, 301))


def test_chance_failures_of_small_sources_do_not_condemn_them(spark):
    rng = random.Random(5)
    good = " ".join(f"w{i}" for i in range(80))
    rows = [(i, "short" if rng.random() < 0.3 else good, f"s{i // 3}") for i in range(900)]
    rows += [(900 + i, good if i % 10 == 0 else "short", "bad") for i in range(100)]
    got = by_id(source_quality.judge_documents(spark.createDataFrame(rows, "doc_id bigint, text string, source string")))
    assert {i for i, r in got.items() if r.kept} == {i for i, text, source in rows if text == good and source != "bad"}


def test_cascade_is_exact_over_the_corpus(spark):
    keys = spark.range(5000).selectExpr("concat('key', id) as key")
    listed = keys.where("hash(key) % 50 = 0").union(spark.createDataFrame([(None,), ("absent",)], "key string"))
    cascade = url_filter.FilterCascade.build(listed, keys)
    wrong = keys.where(cascade.has(F.col("key")) != (F.expr("hash(key) % 50 = 0")))
    assert wrong.count() == 0 and len(cascade.levels) > 1


def test_longest_rule_decides(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow")],
                                  "host string, path string, verdict string")
    urls = {"http://a.Example.com/en/1?x": ("example.com/en/", "block"), "http://www.example.com/en/": ("www.example.com/en/", "allow"),
            "http://notexample.com/en/": ("com/", "allow"), "http://example.com": (None, "allow"), "example.com/en/": (None, "allow"),
            "http://example.com#/en/": (None, "allow"), None: (None, "allow"), "": (None, "allow")}
    pages = spark.createDataFrame([(i, u, 1) for i, u in enumerate(urls)], "page_id bigint, url string, rule int")
    got = by_id(url_filter.judge_urls(pages, rules), "page_id")
    assert [(got[i].rule, got[i].verdict) for i in range(len(urls))] == list(urls.values())
    assert got[0].host == "a.example.com" and got[0].path == "/en/1" and got[4].host == got[4].path == ""


def test_languages_of_unseen_texts(spark):
    words = {"en": "the house and this water with that other thing".split(), "de": "das haus und dieses wasser mit jenem ding".split()}
    rng = random.Random(4)
    rows = [(i, k, " ".join(rng.choices(words[k], k=20))) for i in range(60) for k in words]
    filters = language_id.fit_languages(spark.createDataFrame(rows + [(0, None, "x"), (0, "en", None)], "doc_id bigint, lang string, text string"))
    texts = ["water and house", "DAS WASSER!", "a", "123 ###", None, "", "\n"]
    got = by_id(language_id.identify(documents(spark, texts), filters))
    assert [got[i].lang_pred for i in (0, 1, 3, 4, 5, 6)] == ["en", "de", *["und"] * 4]
    assert got[2].lang_pred in words and all(0 <= r.score <= 1 for r in got.values())


def test_rare_languages_and_copies_in_a_large_sample(spark):
    often = spark.range(20_000).selectExpr("'en' as lang", "concat('the house and water ', translate(id, '0123456789', 'abcdefghij')) as text")
    copies = spark.range(20_000).selectExpr("'de' as lang", "repeat('immer derselbe satz ', 50) as text")
    few = spark.createDataFrame([("fi", "talo ja vesi"), ("de", "ein haus am fluss")], "lang string, text string")
    filters = language_id.fit_languages(often.union(copies).union(few), 200)
    assert filters.decide(["talo ja vesi", "ein haus am fluss", "the water"])[0] == ["fi", "de", "en"]
    assert filters.decide(["ein haus am fluss"])[1][0] > 0.9


def test_clean_text_of_a_language_with_many_characters_stays(spark):
    rng = random.Random(6)
    signs = [chr(0x4e00 + i) for i in range(1500)]
    often = [1 / (i + 1) for i in range(1500)]
    rows = [(i, "zh", "".join(rng.choices(signs, often, k=200))) for i in range(400)]
    rows += [(1000 + i, "en", " ".join(rng.choices("the house and this water with that other thing".split(), k=20))) for i in range(100)]
    rows += [(2000, None, "xqzj vkpw qqxz jjkv zzwq"), (2001, None, "123")]
    docs = spark.createDataFrame(rows, "doc_id bigint, lang string, text string")
    filters = language_id.fit_languages(docs)
    assert filters.usual["zh"] < 0.3 < 0.9 < filters.usual["en"]
    kept = {r.doc_id for r in corpus_pipeline.drop_unknown_language(spark, docs, "").collect()}
    assert kept == {r[0] for r in rows[:-2]}


def test_more_than_64_languages():
    import numpy as np
    codes = {f"l{i:02}": language_id.trigrams([chr(0x4e00 + i) * 3])[0] for i in range(70)}
    filters = language_id.LanguageFilters.build({k: np.unique(v) for k, v in codes.items()})
    assert filters.decide([chr(0x4e00 + i) * 3 for i in range(70)])[0] == sorted(codes)


def test_toxic_words_are_found_in_unseen_texts(spark):
    rng = random.Random(5)
    plain = [f"word{i}" for i in range(300)]
    rows = []
    for i in range(400):
        words = rng.choices(plain, k=30)
        if i % 4 == 0:
            words[rng.randrange(30)] = rng.choice(["badness", "nasty"])
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity_crf.fit_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    texts = ["word1 word2 Nasty, word3", "word1 word2 word3", None, "", "word1 " * 30_000 + "badness"]
    got = by_id(toxicity_crf.score_toxicity(documents(spark, texts), model))
    assert [got[i].predicted for i in range(5)] == [1, 0, 0, 0, 1]
    assert [(s.start, s.end) for s in got[0].toxic_spans] == [(12, 17)]
    nothing = toxicity_crf.fit_toxicity(docs.limit(0), docs.select("doc_id", "toxic").limit(0))
    assert all(r.predicted == 0 for r in toxicity_crf.score_toxicity(documents(spark, texts), nothing).collect())


def test_operations_on_an_empty_table(spark):
    docs = documents(spark, ["x"]).limit(0)
    assert jaccard_join.similar_documents(docs).count() == 0
    assert source_quality.judge_documents(docs).count() == 0
    assert language_id.identify(docs, language_id.fit_languages(docs)).count() == 0
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    assert page_text.extract_text(pages).count() == 0
    folder = shared_folder(spark)
    warc_archive.write_archives(pages, folder)
    assert warc_archive.read_records(spark, folder).count() == 0
    rules = spark.createDataFrame([("com", "/", "allow")], "host string, path string, verdict string")
    assert url_filter.judge_urls(pages, rules).count() == 0
