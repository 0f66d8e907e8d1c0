"""Token files, token alignment and collocations against plain-Python versions.

All texts here are made up for the tests.
"""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from natalis.llm import bpe_encoding, collocations, token_alignment, token_files
from natalis.llm.queries import byte_tokenizer, tokenizer_model
from natalis.llm.storage import shared_folder

ODD_TEXTS = [None, "", " ", "\n\n", "one", "a  b\t c ", "é漢字😀 mixed ### text\nline\n\nlast", "don't <|endoftext|> stop.  12345 ²x",
             "<s> a▁b </s>", "same words here " * 30, "same words here " * 30, "x\x1c!y \x1c", "long  wordy " * 20_000]


def documents(spark, texts, langs=("en",)):
    rows = [(i, t, langs[i % len(langs)], -1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, chunk int")


def byte_ids(text, plain=False):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(byte_tokenizer())
    tokenizer.encode_special_tokens = plain
    return tokenizer.encode(text, add_special_tokens=False).ids


def test_token_files_give_back_every_document(spark):
    folder = shared_folder(spark)
    docs = documents(spark, ODD_TEXTS)
    token_files.write_token_files(docs.union(docs.where("doc_id = 4").selectExpr("cast(null as bigint)", "text", "lang", "chunk")).union(
        docs.where("doc_id = 5")).repartition(3), byte_tokenizer(), folder)
    rows = token_files.read_token_files(spark, folder).orderBy("start").collect()
    want = sorted([*enumerate(ODD_TEXTS), (5, ODD_TEXTS[5]), (-1, ODD_TEXTS[4])], key=lambda x: x[0])
    start = 0
    for row, (doc, text) in zip(rows, want, strict=True):
        ids = [*byte_ids(text or ""), 0]
        assert (row.doc_id, row.start, row.n_tokens, row.token_ids) == (None if doc < 0 else doc, start, len(ids), ids)
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    some = token_files.read_token_files(spark, folder, doc_ids=[3, 6, 99]).collect()
    assert {r.doc_id: r.start for r in some} == {r.doc_id: r.start for r in rows if r.doc_id in (3, 6)}


def test_token_files_are_plain_zstandard(spark):
    import zstandard

    folder = shared_folder(spark)
    token_files.write_token_files(documents(spark, ["one two", "three"]).coalesce(1), byte_tokenizer(), folder)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).orderBy("path").collect()
    ids = b"".join(zstandard.ZstdDecompressor().stream_reader(bytes(f.content), read_across_frames=True).read() for f in files)
    assert np.frombuffer(ids, "<u2").tolist() == [*byte_ids("one two"), 0, *byte_ids("three"), 0]


def test_damaged_token_files_are_noticed(spark):
    from zstandard import ZstdError

    folder = shared_folder(spark)
    token_files.write_token_files(documents(spark, ["one two three four"]).coalesce(1), byte_tokenizer(), folder)
    [path] = [os.path.join(folder.removeprefix("file:"), f) for f in os.listdir(folder.removeprefix("file:")) if f.startswith("part-")][:1]
    with open(path, "rb") as f:
        content = f.read()
    table, _ = token_files.seek_table(content)
    assert table["tokens"].tolist() == [5]
    with pytest.raises(ValueError):
        token_files.seek_table(content[:-20])
    import zstandard
    with pytest.raises(ZstdError):
        zstandard.ZstdDecompressor().decompress(content[:8] + b"\x07" + content[9:int(table["size"][0])])


def aligned_by_hand(text, aligner):
    """Groups and links by comparing every pair of tokens."""
    if not text or "▁" in text:
        return [], []
    a, b = byte_ids(" " + text, plain=True), aligner.b.processor.encode(text)
    ends = [np.cumsum([len(names[i]) for i in ids]).tolist() for ids, names in ((a, aligner.a_bytes), (b, aligner.b_bytes))]
    groups, at = [], (0, 0)
    for end in sorted(set(ends[0]) & set(ends[1])):
        to = ends[0].index(end) + 1, ends[1].index(end) + 1
        groups.append((a[at[0]:to[0]], b[at[1]:to[1]]))
        at = to
    links = [(x, y) for i, x in enumerate(a) for j, y in enumerate(b)
             if max(([0] + ends[0])[i], ([0] + ends[1])[j]) < min(ends[0][i], ends[1][j])]
    return groups, links


def test_alignment_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "CHUNK_CHARS", 100)
    texts = [t for t in ODD_TEXTS if len(t or "") < 10_000] + ["naïve façade, unbelievably tokenised!", "Straßenbahnhaltestelle 2024"]
    with open(byte_tokenizer(), encoding="utf-8") as f, open(tokenizer_model(), "rb") as g:
        aligner = token_alignment.TokenAligner(f.read(), g.read())
    found = [aligned_by_hand(t, aligner) for t in texts]
    counts = Counter(link for _, links in found for link in links)
    highest = {b: max(n for (_, y), n in counts.items() if y == b) for _, b in counts}
    rows = {r.doc_id: r for r in token_alignment.align_tokens(documents(spark, texts).repartition(3), byte_tokenizer(), tokenizer_model()).collect()}
    assert len(rows) == len(texts)
    for i, (groups, links) in enumerate(found):
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        assert rows[i][1:] == (
            sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(links),
            sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links),
            hashlib.sha256(text.encode()).hexdigest() if groups else ""), texts[i]


def collocations_by_hand(rows, least, top):
    counts, words = Counter(), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            w = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(w)
            counts.update((lang or "und", tuple(w[i:i + n])) for n in range(1, 5) for i in range(len(w) - n + 1))
    common = {k: n for k, n in counts.items() if n >= least and len(k[1]) > 1}
    out = {}
    for (lang, w), a in common.items():
        inside = any(x == lang and len(v) > len(w) and 100 * n >= 80 * a and any(v[i:i + len(w)] == w for i in range(len(v)))
                     for (x, v), n in common.items())
        if not inside:
            score, k = min((2_000_000 * a // (counts[lang, w[:k]] + counts[lang, w[k:]]), k) for k in range(1, len(w)))
            out.setdefault(lang, []).append((-score, -a, " ".join(w).encode(), counts[lang, w[:k]], counts[lang, w[k:]]))
    return {(lang, i, p.decode(), -a, left, right, words[lang], -s)
            for lang, own in out.items() for i, (s, a, p, left, right) in enumerate(sorted(own)[:top], 1)}


@pytest.mark.parametrize("top", [7, 2000])
def test_collocations_equal_brute_force(spark, monkeypatch, top):
    # Small summaries, so that counters are taken off and capacities grow.
    monkeypatch.setattr(collocations, "CAPACITY", 16)
    monkeypatch.setattr(collocations, "PARTITION_CHARS", 5_000)
    monkeypatch.setattr(collocations, "HELD_CHARS", 2_000)
    rng = random.Random(1)
    texts = [" ".join(rng.choice(["New York", "the", "of  the", "état\tmajor", "A", "b.", "c,\n", f"w{rng.randint(0, 40)}"]) for _ in range(60))
             for _ in range(80)] + [t for t in ODD_TEXTS if len(t or "") < 10_000]
    docs = documents(spark, texts, ("en", "fr", None))
    got = collocations.mine_collocations(docs.repartition(3), 5, top).collect()
    assert {tuple(r) for r in got} == collocations_by_hand([(r.lang, r.text) for r in docs.collect()], 5, top)


def test_summary_keeps_every_frequent_code():
    rng = np.random.default_rng(0)
    codes = np.concatenate([np.repeat(np.arange(40), 30), rng.integers(1000, 10**9, 20_000)])
    rng.shuffle(codes)
    summary = collocations.Summary(30, 800)
    for part in np.array_split(codes, 50):
        summary.add(*(x.astype(t) for x, t in zip(np.unique(part, return_counts=True), (np.uint32, np.int64))))
    assert set(range(40)) <= set(summary.survivors().tolist())
    assert 0 < summary.taken < 30 and summary.codes.size <= summary.capacity


def test_empty_tables(spark):
    empty = documents(spark, ["x"]).where("doc_id < 0")
    folder = shared_folder(spark)
    token_files.write_token_files(empty, byte_tokenizer(), folder)
    assert token_files.read_token_files(spark, folder).count() == 0
    assert token_alignment.align_tokens(empty, byte_tokenizer(), tokenizer_model()).count() == 0
    assert collocations.mine_collocations(empty).count() == 0


def test_a_worker_keeps_a_bounded_number_of_words():
    with open(tokenizer_model(), "rb") as f:
        codec = bpe_encoding.BpeCodec(f.read())
    texts = [" ".join(f"w{k}x{i}" for i in range(30_000)) for k in range(8)]
    first = [codec.encode([t])[0].tolist() for t in texts]
    assert len(codec.known) <= 150_000
    assert [codec.encode([t])[0].tolist() for t in texts] == first
