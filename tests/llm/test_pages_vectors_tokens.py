"""Operators on pages, vectors and token ids."""

import os
from zlib import crc32

import numpy as np
import pytest

from aerocast.llm import derivatives, learned_search, main_text, packing, token_blocks
from aerocast.llm.tokenizer import WordTokenizer, tokenizer_file

TEXTS = [None, "", "It's 5 o'clock.", "two  spaces\n\nand lines", " lead", "trail ", "tab\there   b", "ÜBER İstanbul é", "<|endoftext|> x",
         "word " * 3000, "same text", "same text"]


def test_words_encode_as_the_library_does():
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        words = WordTokenizer(tokenizer_file(name))
        for text in filter(None, TEXTS):
            ids = words.tokenizer.encode(text, add_special_tokens=False).ids
            assert np.frombuffer(words.encode(text), "<u4").tolist() == ids, text


@pytest.mark.parametrize("bits", [1, 5, 8, 13, 16, 17, 31])
def test_packed_ids_come_back(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 500).astype("<u4")
    data = token_blocks.pack(ids, bits)
    assert len(data) == -(-500 * bits // 8)
    assert (token_blocks.unpack(data, bits, 0, 500) == ids).all()
    assert (token_blocks.unpack(data, bits, 77, 100) == ids[77:177]).all()


def documents(spark, tmp_path):
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    return str(tmp_path)


def expected(name: str) -> list[np.ndarray]:
    library = WordTokenizer(tokenizer_file(name)).tokenizer
    return [np.array([*library.encode(t or "", add_special_tokens=False).ids, 1], "<u4") for t in TEXTS]


def test_token_blocks_round_trip(spark, tmp_path):
    got = token_blocks.packed_documents(spark, documents(spark, tmp_path)).orderBy("doc_id").collect()
    want = expected("word_bpe_49k.json")
    starts = np.cumsum([0] + [len(w) for w in want])
    assert [(r["start"], r["n_tokens"], r["ids_crc32"]) for r in got] == [
        (s, len(w), crc32(w.tobytes())) for s, w in zip(starts, want)]


def test_every_id_is_packed_once(spark, tmp_path):
    got = packing.packed_sequences(spark, documents(spark, tmp_path)).collect()
    want = expected("byte_bpe_50k.json")
    filled = {}
    for r in got:
        assert crc32(want[r["doc_id"]][r["start"]:r["start"] + r["length"]].tobytes()) == r["ids_crc32"]
        filled.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert sum(r["length"] for r in got) == sum(map(len, want))
    for pieces in filled.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at & (at - 1) == 0 and at <= 2048


def test_sequences_hold_the_ids_of_their_documents(spark, tmp_path):
    docs = spark.read.parquet(documents(spark, tmp_path) + "/documents.parquet")
    got = packing.pack_corpus(spark, docs, "").collect()
    want = expected("byte_bpe_50k.json")
    found = {}
    for r in sorted(got, key=lambda r: (r["doc_id"], r["start"])):
        assert len(r["ids"]) == 4 * r["length"]
        found[r["doc_id"]] = found.get(r["doc_id"], b"") + r["ids"]
    assert found == {i: w.tobytes() for i, w in enumerate(want)}


def test_fill_leaves_the_least_space():
    counts = [0] * 101
    for length in (60, 33, 33, 21, 5):
        counts[length] += 1
    assert packing.fill(counts, 60, 100) == {60: 1, 33: 1, 5: 1}


def test_nearest_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(1)
    x = rng.standard_normal((300, 8)).astype(np.float32)
    x[10:20] = x[10]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 8), (902, [1.0] * 7 + [None]), (903, [float("nan")] * 8), (904, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = learned_search.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=12).collect()
    for q in range(0, 300, 20):
        score = (x.astype(float) * x[q].astype(float)).sum(axis=1)
        want = sorted((i for i in range(300) if i != q), key=lambda i: (-score[i], i))[:12]
        assert [r["vec_id"] for r in sorted((r for r in got if r["query_id"] == q), key=lambda r: r["rank"])] == want
    assert learned_search.nearest_neighbours(vectors.limit(0), vectors, k=3).count() == 0


def test_router_finds_most_neighbours():
    rng = np.random.default_rng(0)
    x = (rng.standard_normal((60, 16))[rng.integers(0, 60, 4000)] + 0.3 * rng.standard_normal((4000, 16))).astype(np.float32)
    router = learned_search.fit_router(x, parts=8)
    assert router.visits < 8


def test_site_template_is_cut_and_article_kept(spark):
    """The pages are made up for this test."""
    page = lambda i: (i, f"http://site.example/{i}", f"""<title>T{i}</title><body><div class=x9>Made by us</div><nav>menu {i}</nav>
        <div><h1>Head {i}</h1><p>Same line.<p>Own &amp; text<br>{i} &lt;b&gt;</div><form>Mail?</form><script>var a="</p>"</script></body>""")
    rows = [page(i) for i in range(8)] + [(50, None, "<p>alone"), (51, "http://site.example/", None), (52, "x", "")]
    got = {r["page_id"]: r["text"] for r in main_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == "Head 3\nSame line.\nOwn & text 3 <b>"
    assert (got[50], got[51], got[52]) == ("alone", "", "")


def test_template_of_a_small_section_is_cut(spark):
    rows = [(i, f"http://site.example/{i}", f"<title>T{i}</title><div class=x{i % 8}>Section {i % 8}</div><div><h1>Head {i}</h1></div>")
            for i in range(48)]
    rows += [(99, "http://site.example/99", "<title>T99</title><div class=own>Own part</div><div><h1>Head 99</h1></div>")]
    got = main_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in got} == {i: f"Head {i}" for i in range(48)} | {99: "Own part\nHead 99"}


def test_lists_shared_by_a_few_articles_are_kept(spark):
    """Five of 100 articles share a list of ingredients. A notice within the main part of all of them goes."""
    page = lambda i: (i, f"http://food.example/{i}", f"""<title>T{i}</title><main><h1>Dish {i}</h1><div class="share-price"><p>Costs {i}</p></div>
        {"<ul><li>flour<li>salt</ul>" if i < 5 else ""}<div class=x7>Rate us</div><div class="share-box">Send</div></main>""")
    got = main_text.extract(spark.createDataFrame([page(i) for i in range(100)], "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in got} == {
        i: f"Dish {i}\nCosts {i}" + ("\nflour\nsalt" if i < 5 else "") for i in range(100)}


def test_marked_article_without_other_parts():
    html = ("<header>Site</header><article><h1>A</h1><p>One</p><aside>Also</aside><div class='ad top'>Buy</div><p>Two"
            "<section id=comments><p>Nice!</p></section></article><p>Outside</p><footer>F</footer>")
    assert main_text.main_text(html) == "A\nOne\nTwo"


@pytest.mark.parametrize("wrapper", ["div class='content no-sidebar'", "form id=aspnetForm", "div class='post comments-open'"])
@pytest.mark.parametrize("part", ["<article><h1>A</h1><p>One</article>", "<main><p>A<p>One</main>", "<h1>A</h1><p>One"])
def test_wrappers_of_the_main_part_are_kept(wrapper, part):
    html = (f"<body><{wrapper}>{part}<div class=sidebar>Side</div><form>Mail?</form></{wrapper.split()[0]}>"
            "<section id=comments><article><p>Nice!</article></section></body>")
    assert main_text.main_text(html) == "A\nOne"


def test_archive_records_are_linked(spark, tmp_path):
    header = "HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nX-Long: a\r\n b\r\n"
    rows = [("<urn:uuid:1>", "http://a.example/", "2024-01-01T00:00:00Z", header, "<p>Hello &amp; bye</p>"),
            ("<urn:uuid:2>", None, None, "HTTP/1.1 200 OK\r\nContent-Type: image/png", "raw"), (None, None, None, None, None)]
    records = derivatives.derivatives(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in derivatives.RESPONSE_COLUMNS)))
    got = records.collect()
    about, text = [r for r in got if r["refers_to"] == "<urn:uuid:1>"]
    assert (about["warc_type"], text["warc_type"], text["block"]) == ("metadata", "conversion", "Hello & bye")
    assert f"conversion: {text['record_id']}" in about["block"] and "source-x-long: a b" in about["block"]
    assert [r["warc_type"] for r in got if r["refers_to"] == "<urn:uuid:2>"] == ["metadata"]
    derivatives.save_records(records, str(tmp_path / "warc"))
    data = b"".join((tmp_path / "warc" / f).read_bytes() for f in sorted(os.listdir(tmp_path / "warc")) if f.startswith("part"))
    assert data.count(b"WARC/1.1\r\n") == len(got)


def test_responses_without_an_id_get_different_records():
    blank = dict.fromkeys(derivatives.RESPONSE_COLUMNS) | {"target_uri": "http://a.example/", "warc_date": "2024-01-01T00:00:00Z"}
    sources = [blank | {"body": "<p>one"}, blank | {"body": "<p>two"}, blank | {"body": "<p>one", "warc_date": "2024-01-02T00:00:00Z"}]
    ids = [r["record_id"] for source in sources for r in derivatives.derive(source)]
    assert len(ids) == len(set(ids)) == 6
    assert ids[:2] == [r["record_id"] for r in derivatives.derive(sources[0])]
