"""The corpus operators against brute force, exact round trips and held-out accuracy.

All texts, pages and vectors here are made up for the tests.
"""

from __future__ import annotations

import math
import os
import re
import time
import zlib

import numpy as np
import pytest

from carbonlens.llm import html_text, language_id, minhash_dedup, quality_classifier
from carbonlens.llm.components import connected_components
from carbonlens.llm.minhash_dedup import MINIMA, estimate_floor, near_duplicates
from carbonlens.llm.mixing import mix_sources, route, weighted_targets
from carbonlens.llm.packing import pack
from carbonlens.llm.quality_rules import apply_quality_rules
from carbonlens.llm.token_counts import count_tokens
from carbonlens.llm.tokens import PieceEncoder, tokenizer_path
from carbonlens.llm.url_filter import judge_urls
from carbonlens.llm.vector_dedup import near_vectors
from pyspark.sql import functions as F
from tests.llm.plain_mix import plain_flow

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_words(seed: int, count: int) -> list[str]:
    random = np.random.default_rng(seed)
    return ["".join(random.choice(list("aeioklmnrst"), 6)) for _ in range(count)]


@pytest.fixture(scope="module")
def documents(spark):
    """Plain, repeated, near-equal, empty, null and long texts; repeated rows; null ids."""
    base = made_up_words(1, 120)
    near = [*base[:60], "changed", *base[61:]]
    rows = [(1, " ".join(base)), (2, " ".join(near)), (3, " ".join(base).upper()), (3, " ".join(base).upper()), (4, ""), (5, None),
            (6, "two words"), (7, "two  words\n"), (8, " ".join(made_up_words(2, 30_000))), (None, " ".join(made_up_words(3, 80))),
            (9, "é́ Σίσυφος <|endoftext|> it's\t\n\n  x y　z 123"), (10, " \n ")]
    return spark.createDataFrame([(i, t, "en", "a" if n % 3 else None, None) for n, (i, t) in enumerate(rows)], DOCUMENTS)


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 200)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)}


def plain_shingles(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def edited_texts(seed: int, count: int, most_edits: int) -> list[str]:
    """Copies of one text with words replaced."""
    random, base = np.random.default_rng(seed), made_up_words(5, 60)
    texts = []
    for _ in range(count):
        words = list(base)
        for place in random.integers(0, 60, random.integers(most_edits // 2, most_edits)):
            words[place] = f"W{random.integers(1000)}"
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("block_bytes", [16_000_000, 20_000])
def test_near_duplicates_match_brute_force(spark, monkeypatch, block_bytes):
    """Also with so small blocks that each bucket is compared in many cells."""
    monkeypatch.setattr(minhash_dedup, "BLOCK_BYTES", block_bytes)
    texts = [None, "", "one two", "ONE two", "Ä b", "ä b", "a\u00a0b c", *edited_texts(4, 80, 5), *edited_texts(6, 60, 3)]
    sets, roots = list(map(plain_shingles, texts)), list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= 75 * len(a | b):
                    roots[i] = roots[j] = min(roots[i], roots[j])
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r["component_id"] for r in found] == roots
    assert [r["n_shingles"] for r in found] == [len(s) for s in sets]


def test_work_on_texts_below_the_threshold_grows_with_their_number(spark, monkeypatch):
    """Documents that are alike but not near duplicates make rows in proportion, not in pairs."""
    written, stored = [], minhash_dedup.stored

    def counted(df, name):
        out = stored(df, name)
        written.append(out.count())
        return out

    monkeypatch.setattr(minhash_dedup, "stored", counted)
    most = []
    for count in (250, 1000):
        written.clear()
        texts = spark.createDataFrame(list(enumerate(edited_texts(9, count, 6))), "doc_id long, text string")
        assert near_duplicates(texts).count() == count
        most.append(max(written))
    assert most[1] < 6 * most[0]


def test_hardly_any_pair_at_the_threshold_misses_the_estimate():
    agree, most_unequal = 0.75 + 0.25 / 4, int((1 - estimate_floor(0.75)) * MINIMA * 0.75)
    missed = sum(math.comb(MINIMA, n) * (1 - agree) ** n * agree ** (MINIMA - n) for n in range(most_unequal + 1, MINIMA + 1))
    assert missed < 1e-5


def test_near_duplicates_of_odd_rows(documents):
    found = near_duplicates(documents).collect()
    assert len(found) == documents.count()
    component = {r["doc_id"]: r["component_id"] for r in found}
    assert component[2] == component[3] == component[1] == 1 and component[7] == 6
    assert all(r["kept"] for r in found if r["doc_id"] in (None, 1, 4, 5, 6, 8, 9, 10))


def library_ids(name: str, texts: list[str]) -> list[bytes]:
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer_path(name))
    return [np.array(plain.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]


def mixed_texts(count: int) -> list[str]:
    """White space, special strings and several scripts in random order."""
    random = np.random.default_rng(12)
    bits = ["a", "The", " ", "  ", "\n", "\n\n", "\t", "<|endoftext|>", "<|startoftext|>", "<|end", "é", "日本", "'s", "12", ".", "\u3000", "\u00a0", "😀"]
    return ["".join(random.choice(bits, random.integers(0, 14))) for _ in range(count)]


def test_pieces_give_the_tokens_of_the_library(documents):
    texts = [r["text"] or "" for r in documents.collect()] + mixed_texts(3000)
    for name, keeps_space in (("word_bpe_49k.json", False), ("byte_bpe_50k.json", True)):
        assert PieceEncoder(tokenizer_path(name), keeps_space).encode(texts) == library_ids(name, texts)


def test_latin_words_are_merged_together(monkeypatch):
    """Words of Latin letters, digits and marks get the library's ids without a call of its encoder for each."""
    random = np.random.default_rng(5)
    letters = [*"etaoinshrdlucmETAOIN0123456789.,;:-_%&#<>|()\"", "ß", "É", "ÿ", "ing", "tion", " ", "\n"]
    texts = ["".join(random.choice(letters, random.integers(0, 60))) for _ in range(2000)]
    encoder, left = PieceEncoder(tokenizer_path("word_bpe_49k.json"), keeps_space=False), []
    library = encoder.tokenizer

    class Watched:
        def encode_batch_fast(self, words, **options):
            left.extend(words)
            return library.encode_batch_fast(words, **options)

    monkeypatch.setattr(encoder, "tokenizer", Watched())
    assert encoder.encode(texts) == library_ids("word_bpe_49k.json", texts)
    assert not any(left)


def test_token_counts_are_those_of_the_library(spark, tmp_path):
    texts = [None, *mixed_texts(300), "One story ends here.\n\n<|endoftext|>Next story."]
    rows = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens long")
    found = count_tokens(rows, tokenizer_path("byte_bpe_50k.json"), str(tmp_path / "cache")).orderBy("doc_id").collect()
    assert [r["n_tokens"] for r in found] == [len(ids) // 4 for ids in library_ids("byte_bpe_50k.json", [t or "" for t in texts])]
    assert [r["n_bytes"] for r in found] == [len((t or "").encode()) for t in texts]


def test_packing_is_an_exact_round_trip(documents):
    pieces = [r.asDict() for r in pack(documents, tokenizer_path("word_bpe_49k.json"), 2, 64).collect()]
    pieces.sort(key=lambda p: (p["sequence_id"], p["offset"]))
    stream = b"".join(p["ids"] for p in pieces)
    texts = [r["text"] or "" for r in documents.collect()]
    expected = [ids + (2).to_bytes(4, "little") for ids in PieceEncoder(tokenizer_path("word_bpe_49k.json"), False).encode(texts)]
    assert len(stream) == sum(map(len, expected)) and all(ids in stream for ids in expected)
    at = 0
    for piece in pieces:
        assert (piece["sequence_id"], piece["offset"]) == divmod(at, 64) and len(piece["ids"]) == 4 * piece["length"]
        at += piece["length"]


def test_counted_contents_are_not_encoded_again(spark, documents, tmp_path):
    cache, path = str(tmp_path / "cache"), tokenizer_path("byte_bpe_50k.json")
    first = count_tokens(documents, path, cache).collect()
    stored = spark.read.parquet(f"{cache}/*").count()
    assert stored == documents.select(F.coalesce("text", F.lit(""))).distinct().count()
    assert sorted(map(str, count_tokens(documents, path, cache).collect())) == sorted(map(str, first))
    assert spark.read.parquet(f"{cache}/*").count() == stored


def test_url_rules(spark):
    rules = spark.createDataFrame([("net", "/", "block"), ("a.net", "/en/", "allow"), ("a.net", "/en/x", "block")], "host string, path string, verdict string")
    urls = {"http://A.net/en/1": "allow", "https://b.a.net/en/xy?q": "block", "http://a.net/de": "block", "http://anet/": "allow",
            "http://x.net": "allow", "a.net/en/": "allow", None: "allow", "http://q.net/?/en/": "block"}
    pages = spark.createDataFrame([(u, "old") for u in urls], "url string, host string")
    assert {r["url"]: r["verdict"] for r in judge_urls(pages, rules).collect()} == urls


def test_quality_rules_match_plain_python(spark):
    good, junk = " ".join(made_up_words(6, 90)), "buy ### now $$$ " * 3 + " ".join(w + "###" for w in made_up_words(7, 90))
    texts = [good, junk, "a b c " * 30, "x\nx\n y \n\nx", "", None, "one two one two one two"]
    rows = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, ratio long")
    found = apply_quality_rules(rows, spark.createDataFrame([(0,)], "doc_id long")).orderBy("doc_id").collect()
    assert [r["n_repeat_words"] for r in found] == [0, 12, 90, 0, 0, 0, 6]  # 1: four words, three times over
    assert [r["n_dup_lines"] for r in found] == [0, 0, 0, 2, 0, 0, 0]
    assert found[1]["n_symbols"] == junk.count("#") + junk.count("$")
    assert [(r["n_words"], r["word_chars"]) for r in found] == [(len(t.split()), len("".join(t.split()))) for t in (t or "" for t in texts)]
    assert [r["kept"] for r in found] == [True, False, False, False, False, False, False]
    assert [r["base_failed"] for r in found] == [False, False, True, True, True, True, True]


def test_the_order_of_words_counts_in_the_quality_ratio(spark):
    """Texts made up for this test: the second has the trusted text's words in another order."""
    words = made_up_words(21, 400)
    rows = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(sorted(words)))], "doc_id long, text string")
    ratio = {r["doc_id"]: r["ratio"] for r in apply_quality_rules(rows, rows.where("doc_id = 1")).collect()}
    assert ratio[1] > ratio[2] + 0.05


def test_targets_and_flow(spark):
    sources = spark.createDataFrame([("a", 10, 5.0), ("b", 100, 2.0), ("c", 100, 1.0)], "source string, size long, weight double")
    found = {r["source"]: r["target"] for r in weighted_targets(sources, 1.0, 2).collect()}
    assert found == pytest.approx({"a": 20, "b": 380 / 3, "c": 190 / 3})
    # The shared group must serve a, which has nothing else, although b is asked first.
    assert route([(("a", "b"), 10), (("b",), 10)], {"a": 20.0, "b": 20.0}, 2) == [20, 20]
    assert route([(("b", "a"), 10), (("b",), 10)], {"a": 10.0, "b": 10.0}, 2) == [10, 10]


def test_the_flow_is_as_large_and_cheap_as_a_plain_one():
    random = np.random.default_rng(3)
    for _ in range(150):
        groups = [(tuple(s for s in "abcd" if random.random() < 0.5) or ("a",), int(random.integers(0, 6))) for _ in range(random.integers(1, 8))]
        demand = {s: int(random.integers(0, 12)) for s in "abcd"}
        taken = route(groups, demand, 2)
        cost = sum(t + max(t - size, 0) for t, (_, size) in zip(taken, groups))
        assert (sum(taken), cost) == plain_flow(groups, demand, 2) and all(t <= 2 * size for t, (_, size) in zip(taken, groups))


def test_mix_of_very_many_sources_some_of_which_share_documents(spark):
    """More sources than a driver should route: most stand alone, some pairs share documents."""
    rows = spark.range(120_000).selectExpr(
        "id as doc_id", "repeat('w ', cast(id % 7 as int)) as text", "'mine' as _mix", "'mine' as __key",
        "case when id % 1000 = 0 then array(concat('h', id), concat('h', id + 1)) when id % 5000 = 7 then array() else array(concat('h', id)) end as hosts")
    found = mix_sources(rows, F.col("hosts")).toPandas()
    assert len(found) == 120_000 and set(found["_mix"]) == set(found["__key"]) == {"mine"}
    size, hosts = {}, dict(zip(found["doc_id"], found["hosts"]))
    for doc, words in zip(found["doc_id"], found["size"]):
        for host in hosts[doc]:
            size[host] = size.get(host, 0) + words
    weights = {host: (5, 2, 1)[i % 3] for i, host in enumerate(sorted(size))}
    level = (found["target"] / found["hosts"].map(lambda h: sum(weights[s] for s in h) or np.inf)).max()
    alone = found[(found["hosts"].map(len) == 1) & (found["doc_id"] % 1000 > 1)]
    wanted = [min(2 * size[h[0]], level * weights[h[0]]) for h in alone["hosts"]]
    assert np.allclose(alone["target"], wanted) and (abs(alone["taken"] - alone["target"]) <= 0.5).all()
    total = sum(min(2 * n, level * weights[h]) for h, n in size.items())
    assert total == pytest.approx(1.5 * sum(size.values())) and (found["taken"] <= 2 * found["size"]).all()
    assert (found["taken"][found["hosts"].map(len) == 0] == 0).all()


def test_mix_meets_its_targets(documents):
    rows = mix_sources(documents, F.array("source")).collect()
    assert len(rows) == documents.count() and all(0 <= r["taken"] <= 2 * r["size"] for r in rows)
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 1 + len(own)


def test_near_vectors_match_brute_force(spark):
    random = np.random.default_rng(8)
    centres = random.normal(size=(6, 20))
    vectors = [*(centres[i % 6] + random.normal(size=20) * random.uniform(0, 0.45) for i in range(150)), *random.normal(size=(40, 20))]
    vectors = [v.astype(np.float32).astype(float).tolist() for v in vectors] + [[0.0] * 20, [float("nan")] * 20, None, [1.0, None]]
    vectors.append(vectors[0])
    unit = np.array([v if v and None not in v and np.linalg.norm(v) > 0 else [np.nan] * 20 for v in vectors], float)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    found = near_vectors(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")).orderBy("vec_id").collect()
    counts = np.array([r["n_links"] for r in found])
    assert counts.sum() >= 0.97 * linked.sum() and (counts <= linked.sum(axis=1)).all()
    roots = np.arange(len(vectors))
    for _ in vectors:
        roots = np.array([min([roots[i], *roots[linked[i]]]) for i in range(len(roots))])
    assert np.mean([r["component_id"] == root for r, root in zip(found, roots)]) > 0.98


@pytest.fixture(scope="module")
def field():
    return html_text.fit_field()


def test_extraction_on_held_out_layouts(field):
    random, right, blocks = np.random.default_rng(77), 0, 0
    for _ in range(100):
        page, labels = html_text.labelled_page(random)
        found = field.decode(html_text.features(html_text.leaf_blocks(page)))
        right, blocks = right + sum(map(int.__eq__, found, labels)), blocks + len(labels)
    assert right / blocks > 0.97
    page = "<head><title>t</title></head><nav><a href=x>Home</a></nav><article><h1>Top &amp; more</h1><p>One\n  <b>two</b>.<p>Three<script>'</p>'</script> four.</article>"
    assert html_text.main_text(page, field) == "Top & more\nOne two.\nThree four."
    assert html_text.main_text(None, field) == html_text.main_text("<p", html_text.BlockField()) == ""


def test_slightly_broken_pages_keep_their_text(field):
    """Pages made up for this test: each form stands before or inside the article."""
    whole = "One it's here.\nTwo is there.\nThree ends it."
    paragraphs = ["<p>One it's here.</p>", "<p>Two is there.</p>", "<p>Three ends it.</p>"]
    page = lambda parts: f"<nav><a href=/>Home</a></nav><article>{''.join(parts)}</article><footer>Imprint</footer>"
    for form in ("<p title=it's>", '<p data-a=5" class=x>', '<p "x>', "<p a = 'x > y' b>", '<p a="x > y">'):
        assert html_text.main_text(page([paragraphs[0], form + "Two is there.</p>", paragraphs[2]]), field) == whole, form
    for form in ("<!-->", "<!--->", "<!-- a > b -->", "<object data=x>", "<object><param name=a></object>", "<!-- x --!>"):
        assert html_text.main_text(page([paragraphs[0], form, *paragraphs[1:]]), field) == whole, form
    unclosed = html_text.leaf_blocks(page([*paragraphs, '<p class="open>Last.</p>']))
    assert [text for text, _, _ in unclosed][:4] == ["Home", *whole.split("\n")] and "Last." in [text for text, _, _ in unclosed]


@pytest.mark.parametrize("form", ['<a "', '<a ="', "<a b='", "<!--", "<p <", "<svg", "="])
def test_a_long_broken_page_takes_seconds(field, form):
    before = time.monotonic()
    html_text.main_text("<p>One.</p>" + form * (1_000_000 // len(form)), field)
    assert time.monotonic() - before < 20


def test_layout_and_generated_class_names_keep_the_article(field):
    article = "<h1>Top</h1><p>One is a longer sentence of the text.</p><p>Short one.</p><p>The last of them ends here.</p>"
    for around in ("with-sidebar", "page has-sidebar no-ads", "css-1q2w3e", "sc-bdVaJa kZtQfR", "layout"):
        for inner in ("content", "css-9xk2 e1f0", "post"):
            page = (f'<body><header class="site-header">Site</header><div class="{around}"><div class="{inner}">{article}</div>'
                    f'<aside class="sidebar"><p>Read this too.</p></aside></div><footer>Imprint</footer></body>')
            assert html_text.main_text(page, field).count("\n") == 3, (around, inner, html_text.main_text(page, field))


def test_columns_of_pages_stay(spark, field):
    pages = spark.createDataFrame([("<p>a</p>", "x", 1, "old"), (None, None, None, None)], "html string, _html string, `a b` int, text string")
    found = html_text.extract_text(pages, field)
    assert found.columns == ["_html", "a b", "text"] and found.first()[:2] == ("x", 1)


def test_text_after_an_open_head_or_drawing_stays():
    """Pages made up for this test."""
    article = "<article><h1>Top</h1><p>One <b>two</b>.</article>"
    wanted = html_text.leaf_blocks(article)
    head = "<head><meta charset=utf-8><title>a < b</title><style>p > a {}</style><script>'<p>no</p>'</script>"
    for before in (head, head + "</head>", '<svg width="1"/>', "<svg/>", "<svg><path d='M0'/>", "<svg><text>no</text></svg>",
                   "<svg><foreignObject><p>no</p></foreignObject><text>no</text></svg>", "<svg><path/><text>no</text>"):
        assert html_text.leaf_blocks(before + article + "<svg></svg>") == wanted, before


def test_classifiers_on_held_out_documents(spark, root):
    """Both classifiers learn from four fifths of the documents and are judged on the rest."""
    documents = spark.read.parquet(os.path.join(root, "sf0.1", "documents.parquet"))
    labels = spark.read.parquet(os.path.join(root, "sf0.1", "labels.parquet"))
    held = lambda i: zlib.crc32(str(i).encode()) % 5 == 0
    learn = F.crc32(F.col("doc_id").cast("string")) % 5 != 0
    network = language_id.fit_network(documents.where(learn))
    rows = [r for r in language_id.identify_language(documents, network).select("doc_id", "lang", "lang_pred", "n_chars").collect()
            if held(r["doc_id"]) and r["lang"] and r["lang_pred"] != "und"]
    assert np.mean([r["lang"] == r["lang_pred"] for r in rows]) > 0.97
    model = quality_classifier.fit_classifier(documents, labels.where(learn))
    truth = {r["doc_id"]: r["quality"] for r in labels.collect()}
    scores = [(r["score"], truth[r["doc_id"]]) for r in quality_classifier.score_quality(documents, model).collect() if held(r["doc_id"]) and r["doc_id"] in truth]
    good, bad = (np.array([s for s, label in scores if label == wanted]) for wanted in (1, 0))
    assert (good[:, None] > bad[None]).mean() > 0.93 and (good >= 0.3).mean() > 0.97


def test_empty_tables(spark, tmp_path):
    """Every operator gives an empty result for an empty table."""
    none, path = spark.createDataFrame([], DOCUMENTS), tokenizer_path("word_bpe_49k.json")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    results = [near_duplicates(none), pack(none, path, 2), apply_quality_rules(none, labels), mix_sources(none, F.array("source")),
               language_id.identify_language(none, language_id.fit_network(none)),
               quality_classifier.score_quality(none, quality_classifier.fit_classifier(none, labels)),
               near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")),
               count_tokens(none, tokenizer_path("byte_bpe_50k.json"), str(tmp_path / "cache")),
               judge_urls(spark.createDataFrame([], "url string"), spark.createDataFrame([("a.net", "/", "block")], "host string, path string, verdict string")),
               html_text.extract_text(spark.createDataFrame([], "html string, url string"), html_text.BlockField())]
    assert [r.count() for r in results] == [0] * len(results)


def test_a_filter_on_the_quality_verdict_stays_above_the_counts(spark):
    rows = spark.createDataFrame([(1, " ".join(made_up_words(1, 80))), (2, None)], "doc_id long, text string")
    kept = apply_quality_rules(rows, rows.select("doc_id")).where("kept").select("doc_id")
    plan = kept._jdf.queryExecution().optimizedPlan().toString().splitlines()
    filters = [line for line in plan if line.lstrip(" +-:").startswith("Filter")]
    assert filters and not any("zip_with" in line or "aggregate(" in line for line in filters)
    assert [r["doc_id"] for r in kept.collect()] == [1]
