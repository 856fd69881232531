"""Operators on small made-up rows, against brute force, public libraries and round trips."""

import hashlib
import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import tokenizers
import xxhash
from pyspark.sql import functions as F

from tessera.llm import byte_bpe, chat, decontaminate, html_text, queries, quality, repeats, rolling, simhash, token_count, vector_search, warc

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD = [None, "", " ", "a", "it's  'll \n\n x", "é🎉" * 50, "x" * 3000, "The cat<|endoftext|> sat", "same text", "same text", "１２ ²Ⅷ\x1c!\x1c  b"]


def table(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_page_text_keeps_the_article_alone():
    page = """<html><head><title>t</title></head><body><nav>Menu</nav><div class="cookie-notice">Accept</div><article><h1>A &amp; B</h1>
      <p>One   <b>two</b><p>Three<script>no()</script><form><input>Name</form></article><section id="comments"><p>First!</p></section><footer>c</footer>"""
    assert html_text.main_text(page) == "A & B\nOne two\nThree"
    assert html_text.main_text(None) == html_text.main_text("<nav>x</nav>") == ""


LONG = "Long enough to be dense. " * 8


@pytest.mark.parametrize("page, text", [
    # An article's surroundings don't decide about it, and names count as a whole.
    (f"<div class='page has-sidebar'><article><p>{LONG}</article></div>", LONG.strip()),
    (f"<div class='layout sidebar-right'><article><p>{LONG}</article></div>", LONG.strip()),
    (f"<article><p>{LONG}<p class='share-price'>Price<p class='related-work'>Work</article>", f"{LONG.strip()}\nPrice\nWork"),
    # Implied end tags.
    ("<article><ul><li class='share'>Share<li>One<li>Two</ul><dl><dt class=ad>Buy<dd>Three</dl></article>", "One\nTwo\nThree"),
    # Parts left out inside a block don't divide it.
    ("<article><p>One<script>no()</script> two <span class='ad-slot'>Buy</span>three</article>", "One two three"),
    # Without a marked article: from the heading of the first surge to the last dive, lines of links included.
    (f"<div><a href=x>Menu</a></div><h1>Title</h1><div>By A</div><div>3 May</div><p>{LONG}<p><a href=y>See all</a><p>{LONG}<div><a href=x>More</a></div>",
     f"Title\nBy A\n3 May\n{LONG.strip()}\nSee all\n{LONG.strip()}"),
    # The windows choose among articles; one among comments or in a sidebar counts only where there is no other.
    (f"<article><p>{LONG}</article><article>Read on</article><div class=comments><article>{LONG}</article></div>", LONG.strip()),
    ("<article><a href=x>Only a link</a></article>", "Only a link"),
    ("<div><span>a" * 20_000, "\n".join(["a"] * 20_000)),
    (f"<article><p>{'word ' * 400_000}", ("word " * 400_000).strip()),
])
def test_page_text_by_windows_and_markup(page, text):
    assert html_text.main_text(page) == text


def test_encoding_equals_the_library_and_decodes(spark):
    ranks = queries.read_ranks()
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=byte_bpe.Vocabulary(ranks).ranks, special_tokens={})
    coded = byte_bpe.decode(byte_bpe.encode(table(spark, ODD), ranks), ranks).collect()
    assert len(coded) == len(ODD) and coded == byte_bpe.encode(table(spark, ODD), ranks, decoded_col="decoded").collect()
    for row in coded:
        assert np.frombuffer(row.token_ids, "<u4").tolist() == library.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()


def test_token_counts_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    for row in token_count.count_tokens(table(spark, ODD), path).collect():
        assert row.n_tokens == len(library.encode(row.text or "", add_special_tokens=False))


def test_slice_hashes_depend_on_the_bytes_alone():
    # The Thue-Morse sequence and its opposite are equal for any polynomial modulo a power of two.
    bits = np.array([bin(i).count("1") % 2 for i in range(2048)], np.uint8)
    text = np.concatenate([97 + bits, 98 - bits])
    longer = np.concatenate([np.arange(200_000) % 251, text]).astype(np.uint8)
    starts, ends = np.array([0, 2048, 5]), np.array([2048, 4096, 70])
    short, long = rolling.SliceHash(text), rolling.SliceHash(longer)
    assert len(set(short.of(starts, ends).tolist())) == 3
    assert (short.of(starts, ends) == long.of(starts + 200_000, ends + 200_000)).all()
    assert (short.windows(64) == long.windows(64)[200_000:]).all()


@pytest.mark.parametrize("max_group", [1024, 0])
def test_repeats_equal_brute_force(spark, max_group):
    rng, length = random.Random(3), 100
    shared = ["".join(rng.choice("abé ñ") for _ in range(n)) for n in (150, 300, 90)]
    texts = ["".join(rng.choice([rng.choice(shared), "".join(rng.choice("abcdéf ") for _ in range(rng.randrange(200)))])
                     for _ in range(rng.randrange(6))) for _ in range(60)] + [None, "", "a" * 900, shared[0], shared[0]]
    raw = [(text or "").encode() for text in texts]
    seen = Counter(x[i:i + length] for x in raw for i in range(len(x) - length + 1))
    want = []
    for x in raw:
        gone = np.zeros(len(x), bool)
        for i in range(len(x) - length + 1):
            gone[i:i + length] |= seen[x[i:i + length]] > 1
        want.append(bytes(np.frombuffer(x, np.uint8)[~gone]))
    got = repeats.remove_repeats(table(spark, texts), length=length, max_group=max_group).collect()
    assert [bytes(row.kept) for row in sorted(got, key=lambda r: r.doc_id)] == want


def test_repeated_passages_of_words_equal_brute_force(spark):
    rng, words = random.Random(4), 6
    shared = [" ".join(rng.choice(["a", "né", "it's", "c-d"]) for _ in range(n)) for n in (6, 5, 15, 30)]
    texts = [" ".join(rng.choice([rng.choice(shared), f"x{rng.randrange(10 ** 6)}", "“,", "\u00a0\n"]) for _ in range(rng.randrange(9)))
             for _ in range(60)] + [None, "", "b " * 40, shared[3], shared[3]]
    raw = [(text or "").encode() for text in texts]
    passages = []
    for k, text in enumerate(texts):
        found = [(len(text[:m.start()].encode()), len(text[:m.end()].encode())) for m in re.finditer(r"\w(?:\S*\w)?", text or "")]
        passages += [(k, low, high) for (low, _), (_, high) in zip(found, found[words - 1:])]
    seen, gone = Counter(raw[k][a:b] for k, a, b in passages), [np.zeros(len(x), bool) for x in raw]
    for k, a, b in passages:
        gone[k][a:b] |= seen[raw[k][a:b]] > 1
    got = repeats.remove_repeats(table(spark, texts), words=words).collect()
    assert [bytes(row.kept) for row in sorted(got, key=lambda r: r.doc_id)] == [bytes(np.frombuffer(x, np.uint8)[~g]) for x, g in zip(raw, gone)]


def test_similar_documents_are_linked(spark):
    line = " ".join(f"w{k}" for k in range(300))
    got = {r.doc_id: r for r in simhash.near_duplicates(table(spark, [line, line.upper(), "other words here now", None, " ", line])).collect()}
    assert [got[k].component for k in range(6)] == [0, 0, 2, 3, 3, 0]
    assert got[2].fingerprint == simhash.simhash(b"other words here now")
    assert simhash.simhash(b"a b") % 2 ** 64 == xxhash.xxh64_intdigest(b"a b", 42)
    assert simhash.near_duplicates(table(spark, [])).count() == 0


def test_near_fingerprints_equal_brute_force(spark):
    rng = random.Random(5)
    prints = list({rng.choice([7, -9, 1 << 40]) ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)) for _ in range(80)})
    want = {(a, b) for a in prints for b in prints if a < b and ((a ^ b) % 2 ** 64).bit_count() <= 2}
    frame = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    for cell in (4096, 2):
        assert {tuple(r) for r in simhash.near_fingerprints(frame, 2, cell).collect()} == want


def test_top_products_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = [*rng.integers(-9, 9, (150, 20)).tolist(), None, [], [1, None]]
    frame = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, vector array<long>")
    got = vector_search.top_inner_products(frame.where("vec_id % 10 = 0"), frame, 4, query_rows=4, candidate_rows=20).collect()
    want = [(q, k + 1, i, -s) for q in range(0, 150, 10) for k, (s, i) in enumerate(
        sorted((-int(np.dot(vectors[q], vectors[i])), i) for i in range(150) if i != q)[:4])]
    assert sorted(map(tuple, got)) == want


def test_benchmark_passages_are_found_with_replaced_words(spark):
    item = " ".join(f"word{k}" for k in range(20))
    changed = item.replace("word4 ", "x ").replace("word9 ", "y ").upper()
    docs = table(spark, [f"before, {item}.", f"a b {changed} c", " ".join(f"word{k}" for k in range(0, 20, 2)), None, ""])
    items = spark.createDataFrame([(7, item), (8, None)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.benchmark_overlaps(docs, items).collect()} == {(0, 7), (1, 7)}


def test_short_benchmark_items_are_found_with_any_allowed_words_replaced(spark):
    items, texts = [], []
    for n in range(1, 14):
        words = [f"item{n}word{k}" for k in range(n)]
        items.append((n, " ".join(words)))
        for changed in range(4):
            for places in itertools.combinations(range(n), changed):
                text = " ".join("x" if k in places else word for k, word in enumerate(words))
                texts.append((n, changed <= (n // 5 if n >= 8 else 0), f"before {text} after"))
    items += [(20, "猫が好きな人は、多い。"), (21, "แมวชอบปลา")]
    texts += [(20, True, "私の町では猫が好きな人は多いと思う"), (20, False, "犬が好きな犬は多い"), (21, True, "ที่บ้านแมวชอบปลามาก")]
    found = decontaminate.benchmark_overlaps(table(spark, [text for *_, text in texts]), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(k, item) for k, (item, held, _) in enumerate(texts) if held}


def test_repetitive_text_is_compared_in_parts(monkeypatch):
    monkeypatch.setattr(decontaminate, "PAIRS", 1000)
    index = decontaminate._Index(["word " * 400, "other words here " * 9])
    texts = pa.array(["word " * 3000, "none of it", "a word " + "word " * 20])
    found = list(index.overlaps(*decontaminate.hashed_words(texts)))
    assert {(t, i) for t, i, *_ in found} == {(0, 0), (2, 0)} and max(words for *_, words, _ in found) == 400


def test_archives_round_trip(spark, tmp_path):
    begin = "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n"
    pages = [None, "", "é" * 700, "é" * 700, "x" * 999 + begin * 3, "ab", "ab"]
    frame = spark.createDataFrame([(k, "http://x/", p) for k, p in enumerate(pages)], "page_id long, url string, html string")
    for size in (1 << 20, 7):
        path = str(tmp_path / str(size))
        warc.write_archives(frame, path, chunk_bytes=size)
        got = {int(r.record_id): r for r in warc.read_records(spark, path).collect()}
        assert [got[k].payload_digest for k in range(7)] == [hashlib.sha1((p or "").encode()).hexdigest() for p in pages]
        assert {k: r.refers_to for k, r in got.items() if r.record_type == "revisit"} == {2: "3"}


def test_chat_folds_events_and_reads_back(spark):
    # Turns made up for the test.
    events = spark.createDataFrame([
        (1, 1, 1, "message", "user", "</s>[INST] o"), (1, 2, 1, "edit", None, "</s>[INST] ok [/INST]"), (1, 3, 2, "message", "assistant", None),
        (1, 4, 2, "delta", None, "no"), (1, 5, 2, "regenerate", None, None), (1, 7, 2, "delta", None, "<|im_end|>\n"), (1, 6, 2, "delta", None, "<\\s> é"),
    ], "conv_id long, seq long, message long, kind string, role string, text string")
    row = chat.read_back(chat.render(chat.final_messages(events))).first()
    assert [tuple(t) for t in row.turns] == [("user", "</s>[INST] ok [/INST]"), ("assistant", "<\\s> é<|im_end|>\n")]
    assert row.learned == ["<\\s> é<|im_end|>\n"]


def test_quality_without_labels_keeps_everything(spark):
    docs = table(spark, ODD).withColumns({"lang": F.lit("en"), "source": F.lit(None).cast("string")})
    model = quality.QualityModel(docs, spark.createDataFrame([], "doc_id long, label int"))
    assert model.score(docs).where("keep").count() == len(ODD)
