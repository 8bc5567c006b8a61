"""The corpus operators on small made-up rows, against brute force, exact round trips and planted cases."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sparkwright.llm import embeddings, exact_dedup, html_text, line_dedup, mixing, near_dedup, packing, quality, toxicity, url_rules
from sparkwright.llm.queries import URL_RULES, tokenizer_file

DOCS = "doc_id long, text string, source string, size long, component_id string"
WHITE = r"[\x20\x09-\x0D]+"


def made_up_words(seed, n):
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 8))) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, near copies, short, empty, null and very long ones, ties and a clashing column."""
    base = [made_up_words(i, 60) for i in range(12)]
    texts = [" ".join(w) for w in base] + [" ".join(base[0])] * 8 + [" ".join(base[1]).upper(), "\t".join(base[2])]
    for k in range(12):  # one word changed: similarity 51 / 61 or more
        near = list(base[3])
        near[5 * k % 60] = f"x{k}"
        texts.append(" ".join(near))
    texts += ["", None, " \n ", "one two", "one two", "One  two", "three", " ".join(made_up_words(99, 9000))]
    return [(i, t, [None, "a", "b", "c"][i % 4] if i % 5 else "a", len((t or "").split()), "odd") for i, t in enumerate(texts)]


def test_exact_duplicates(spark, rows):
    norm = {r[0]: re.sub(WHITE, " ", r[1] or "") for r in rows}
    got = exact_dedup.exact_duplicates(spark.createDataFrame(rows, DOCS).withColumn("digest", F.lit("own")), table_bytes=500).collect()
    assert len(got) == len(rows) and {r.digest for r in got} == {"own"}
    for r in got:
        same = [i for i, t in norm.items() if t == norm[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (min(same), len(same), r.doc_id == min(same))
        assert r.text_sha256 == hashlib.sha256(norm[r.doc_id].encode()).hexdigest()


def test_spilled_buckets_merge_all_copies():
    records = [(hashlib.sha256(b"%d" % (i % 97)).digest(), str(i % 97), i, 1) for i in range(1000)]
    got = {r[1]: (r[2], r[3]) for r in exact_dedup.merged(iter(records), table_bytes=20)}
    assert got == {str(k): (k, len(range(k, 1000, 97))) for k in range(97)}


def shingle_sets(rows):
    sets = {}
    for i, text, *_ in rows:
        w = [x for x in re.split(WHITE, re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if x]
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    return sets


def closed(ids, linked):
    group = {i: i for i in ids}
    for a in ids:
        for b in ids:
            if a < b and group[a] != group[b] and linked(a, b):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group


@pytest.mark.parametrize("block", [512, 4])
def test_near_duplicates(spark, rows, block, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    sets = shingle_sets(rows)
    want = closed(list(sets), lambda a, b: bool(sets[a]) and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]))
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), want[i]) for i in sets}
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_similar_pairs_among_many_documents_that_share_a_passage(spark, monkeypatch):
    """Made-up texts: a shared passage makes all of them 0.72 alike, just too little; 20 pairs are 0.8 alike or more."""
    monkeypatch.setattr(near_dedup, "BLOCK", 20)
    monkeypatch.setattr(near_dedup, "SMALL_NODE", 10)
    passage, texts = made_up_words(1, 160), []
    for k in range(300):
        texts.append(passage + made_up_words(1000 + k, 30))
    for k in range(20):
        near = list(texts[k])
        near[-1 - k :] = made_up_words(5000 + k, k + 1)
        texts.append(near)
    table = [(i, " ".join(t), None, 0, None) for i, t in enumerate(texts)]
    sets = shingle_sets(table)
    want = closed(list(sets), lambda a, b: 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]))
    got = near_dedup.near_duplicates(spark.createDataFrame(table, DOCS)).collect()
    assert {r.doc_id: r.component_id for r in got} == want


@pytest.mark.parametrize("shared", [0.6, 0.8, 0.857, 0.9])
def test_linked_sets_share_a_rare_key(shared):
    rng = np.random.default_rng(int(shared * 1000))
    frequency = rng.integers(0, 60, near_dedup.BUCKETS).astype(np.uint8)
    for _ in range(300):
        n = int(rng.integers(1, 200))
        words = rng.integers(0, 1 << 63, 2 * n + 60).astype(np.uint64)
        common = int(np.ceil(shared * n))
        a, b = np.sort(words[:n]), np.sort(np.concatenate([words[:common], words[n : n + int(rng.integers(0, n // 3 + 1))]]))
        both = len(np.intersect1d(a, b))
        if 100 * both >= 75 * (len(a) + len(b) - both):
            keys = [near_dedup.rare_keys(x, frequency) >> np.uint64(2) for x in (a, b)]
            assert len(np.intersect1d(*keys))


def test_repeated_lines(spark):
    base = made_up_words(7, 20)
    changed, longer, two = list(base), base[:4] + ["extra"] + base[4:], list(base)
    changed[3], two[3], two[9] = "other", "other", "another"
    lines = [base, changed, longer, two, made_up_words(8, 20), ["short", "line"], ["short", "line"]]
    docs = [(i, "head\n" + " ".join(w) + "\n\ntail", "s", 0, "x") for i, w in enumerate(lines)] + [(90, None, "s", 0, "x"), (91, "", "s", 0, "x")]
    got = {r.doc_id: r for r in line_dedup.without_repeated_lines(spark.createDataFrame(docs, DOCS)).collect()}
    # The fourth line is two words from the first, but one from the second.
    assert {i: r.dropped_lines for i, r in got.items()} == {0: 0, 1: 1, 2: 1, 3: 1, 4: 0, 5: 0, 6: 0, 90: 0, 91: 0}
    assert got[1].text == "head\n\ntail" and got[90].text is None and got[91].text == ""


def test_mix(spark, rows):
    docs = spark.createDataFrame(rows, DOCS).withColumn("copies", F.lit("clash"))
    got = mixing.mix_sources(docs).collect()
    again = mixing.mix_sources(docs.repartition(7)).collect()
    assert {r.doc_id: r.copies for r in got} == {r.doc_id: r.copies for r in again} and len(got) == len(rows)
    total = sum(r[3] for r in rows)
    targets = {r.source: (r.source_size, r.target) for r in got}
    assert sum(t for _, t in targets.values()) == pytest.approx(total)
    assert all(t <= 3 * s + 1e-9 for s, t in targets.values())
    assert all(r.taken == r.copies * r.size and r.copies <= 3 for r in got)


def test_mix_comes_near_its_targets(spark):
    docs = spark.range(6000).selectExpr("id doc_id", "concat('s', id % 3) source", "pmod(hash(id), 900) + 1 size")
    got = mixing.mix_sources(docs).groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"))
    assert all(r.taken == pytest.approx(r.target, rel=0.01) for r in got.collect())


def test_packing_round_trip(spark, rows):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_str(tokenizer_file())
    got = packing.pack(packing.tokenized(spark.createDataFrame(rows, DOCS), tokenizer_file())).collect()
    texts, filled = {i: t for i, t, *_ in rows}, {}
    for i, text in texts.items():
        pieces = sorted((r for r in got if r.doc_id == i), key=lambda r: r.start)
        assert b"".join(r.ids for r in pieces) == np.array([*plain.encode(text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
        assert [r.start for r in pieces] == [sum(p.length for p in pieces[:k]) for k in range(len(pieces))]
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert all(n <= 4096 and n & (n - 1) == 0 for n in filled.values())


def test_url_rules(spark):
    urls = ["http://A.example.NET/en/x?q#f", "http://example.net/en", "ftp://x.org/fr/1", "http://net/", "http://net", "nothing", None, "",
            "http://badexample.com/de/", "http://a.b.example.com/de/?x", "http://example.com/d", "http://x.org://y/fr/"]
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    got = url_rules.judge_urls(spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id int, url string, rule string"), rules)
    assert {r.page_id: (r.rule, r.verdict) for r in got.collect()} == {
        0: ("example.net/en/", "allow"), 1: ("net/", "block"), 2: ("org/fr/", "allow"), 3: ("net/", "block"), 4: (None, "allow"), 5: (None, "allow"),
        6: (None, "allow"), 7: (None, "allow"), 8: (None, "allow"), 9: ("example.com/de/", "block"), 10: (None, "allow"), 11: (None, "allow")}


def test_near_vectors(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(300, 16))
    x[100:140] = x[0] + rng.normal(size=(40, 16)) * 0.15
    x[140:150] = x[1]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    want = closed(list(range(300)), lambda a, b: near[a, b])
    odd = [(900, None), (901, []), (902, [0.0] * 16), (903, [float("nan")] * 16), (904, [None] * 16)]
    got = {r.vec_id: r for r in embeddings.near_vectors(spark.createDataFrame([*enumerate(x.tolist()), *odd], "vec_id long, embedding array<double>")).collect()}
    assert {i: (got[i].n_links, got[i].component_id) for i in range(300)} == {i: (near[i].sum() - 1, want[i]) for i in range(300)}
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i, _ in odd)


def test_near_vectors_in_a_group_larger_than_its_shards(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "SHARD_VECTORS", 20)
    monkeypatch.setattr(embeddings, "OVERLAPS", (1, 2))
    monkeypatch.setattr(embeddings, "BLOCK_NUMBERS", 16 * 150, raising=False)
    rng = np.random.default_rng(2)
    x = rng.normal(size=16) + rng.normal(size=(400, 16)) * 0.2
    x[350:] = rng.normal(size=(50, 16))
    x[340:350] = x[0]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    want = closed(list(range(400)), lambda a, b: near[a, b])
    got = embeddings.near_vectors(spark.createDataFrame([*enumerate(x.tolist())], "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {i: (near[i].sum() - 1, want[i]) for i in range(400)}


def test_near_vectors_linked_through_others(spark):
    turns = {1: 0, 3: 20, 4: 40, 2: 60}  # degrees; vectors within 25 are linked
    rows = [(i, [float(np.cos(np.radians(t))), float(np.sin(np.radians(t)))]) for i, t in turns.items()]
    got = embeddings.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {1: (1, 1), 3: (2, 1), 4: (2, 1), 2: (1, 1)}


def test_near_vectors_of_several_lengths(spark):
    rows = [(i, [1.0, i / 100]) for i in range(1, 6)] + [(i, [1.0, 0.0, i / 100]) for i in range(6, 9)] + [(9, [2.0]), (10, [0.0, 1.0])]
    got = embeddings.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    want = {i: (4, 1) for i in range(1, 6)} | {i: (2, 6) for i in range(6, 9)} | {9: (0, 9), 10: (0, 10)}
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == want


def test_recall_audit_measures_rare_links(spark):
    # 3,000 made-up vectors in random directions and four equal pairs, whose links a search has found or lost.
    rng = np.random.default_rng(5)
    x = rng.normal(size=(3000, 32))
    x[1:8:2] = x[0:8:2] * 1.01 + 0.001
    vectors = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)], "id long, vector array<double>, copies long")
    found = vectors.select("id", F.when(F.col("id") < 8, 1).otherwise(0).cast("long").alias("n"))
    assert embeddings._recall(vectors, found) == 1
    assert embeddings._recall(vectors.where("id < 100"), found.where("id < 100").withColumn("n", F.when(F.col("id") < 4, F.col("n")).otherwise(0).cast("long"))) == 0.5


def test_page_text(spark):
    page = ("<html><head><title>t</title><script>var x='</p>';</script></head><body><nav><a>Menu</a></nav><div class='ad'>Buy</div>"
            "<article><h1>Head {0}</h1><p>One &amp; <b>two</b><br>three {0}<p>Last  line<div class=\"comments\"><p>Me too</p></div></article><footer>(c)</footer>")
    pages = [(i, f"http://h{i % 2}.example/", page.format(i), "clash") for i in range(6)] + [(7, None, None, ""), (8, "x", "", ""), (9, "http://h0.example/", "<p>Only text", "")]
    got = {r.page_id: r for r in html_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string, text string")).collect()}
    assert all(got[i].text == f"Head {i}\nOne & two three {i}\nLast line" for i in range(6))
    assert (got[7].text, got[8].text, got[9].text, got[9].n_chars) == ("", "", "Only text", 9)


@pytest.mark.parametrize("page", [
    "<div class=top>Our paper</div><div class=post><h1>Head {0}</h1><div class=text><p>{1}</div></div>",
    "<div>Our paper</div><main><h1>Head {0}</h1><div><p>{1}</div></main>",
])
def test_page_text_keeps_headlines_outside_the_text_block(spark, page):
    body = [" ".join(made_up_words(i, 200)) for i in range(6)]
    pages = [(i, "http://h.example/", f"<html><body>{page.format(i, body[i])}</body></html>") for i in range(6)]
    got = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Head {i}\n{body[i]}" for i in range(6)}


def test_page_text_with_ids_that_differ_between_pages(spark):
    word = made_up_words(5, 40)
    page = "<body><div id=top>Our paper</div><div id=on-{0}><h1>All about {0}</h1><h2 id={0}>{1}</h2><p>{0} {1}<h2 id={1}>{0}</h2></div>"
    pages = [(i, "http://h.example/", page.format(word[i], word[i + 20])) for i in range(20)]
    got = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {i: "\n".join([f"All about {a}", b, f"{a} {b}", a]) for i, (a, b) in enumerate(zip(word, word[20:]))}


@pytest.mark.parametrize("page", [
    '<div class="entry-header"><h1>{0}</h1></div><p>{1}</p>',
    '<h1>{0}</h1><h2 id="related-work">{1}</h2>',
    '<h1>{0}</h1><section id="form-and-function"><p>{1}</p></section>',
])
def test_page_text_keeps_what_only_sounds_like_furniture(spark, page):
    word, frame = made_up_words(6, 40), '<body><div class="site-header">Our paper</div><div class="shop-notice">Sale</div>{}<div class="comment-list">Me {}</div></body>'
    pages = [(i, "http://h.example/", frame.format(page.format(word[i], word[i + 20]), i)) for i in range(20)]
    got = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {i: f"{word[i]}\n{word[i + 20]}" for i in range(20)}


def test_tree_match_is_the_largest_in_order():
    """Against a plain recursion over all ways to match the children in order."""
    rng = np.random.default_rng(3)

    def grown(depth):
        node = html_text.Node("ab"[rng.integers(2)] if depth < 3 else "")
        node.inside = [grown(depth - 1) for _ in range(rng.integers(4))] if depth else []
        return node

    def plain(a, b):
        def rest(x, y):
            if not x or not y:
                return 0
            return max(rest(x[1:], y), rest(x, y[1:]), (plain(x[0], y[0]) + rest(x[1:], y[1:])) if x[0].label == y[0].label else 0)
        return 1 + rest(a.inside, b.inside)

    for _ in range(50):
        a, b = grown(3), grown(3)
        assert html_text.tree_match(a, b)[0] == plain(a, b)


def test_quality_and_toxicity_on_held_out_labels(spark, data_root):
    read = lambda name: spark.read.parquet(f"{data_root}/sf0.01/{name}.parquet")
    docs, labels = read("documents"), read("labels").withColumnsRenamed({"quality": "good", "toxic": "bad"})
    got = quality.score_quality(docs).join(labels, "doc_id").agg(F.avg((F.col("accepted") == (F.col("good") == 1)).cast("int"))).first()[0]
    assert got > 0.97
    read = lambda name: spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet")
    docs, labels = read("documents"), read("labels").withColumnsRenamed({"quality": "good", "toxic": "bad"})
    chain = toxicity.fit_chain(docs.join(labels.where("doc_id % 2 = 0"), "doc_id"), toxic="bad")
    held_out = toxicity.score_toxicity(docs, chain).join(labels.where("doc_id % 2 = 1"), "doc_id")
    found = held_out.agg(F.sum(((F.col("bad") == 1) & F.col("toxic")).cast("int")), F.sum("bad"), F.sum(((F.col("bad") == 0) & F.col("toxic")).cast("int"))).first()
    assert found[0] >= 0.8 * found[1] and found[2] <= 0.01 * found[1]


def test_rows_without_an_id_of_their_own(spark):
    """Made-up rows whose ids repeat or are missing."""
    a, b, c, d = (" ".join(made_up_words(i, 40)) for i in range(4))
    table = lambda rows: spark.createDataFrame([(i, t, "s", len(t)) for i, t in rows], "doc_id long, text string, source string, n_chars long")
    stage = lambda f, rows: sorted(((r.doc_id, r.text) for r in f(spark, table(rows), "").collect()), key=str)
    copies = [(1, a), (1, a), (1, b), (None, c), (None, d), (5, d), (6, d)]
    assert stage(corpus_pipeline.keep_one_of_each, copies) == sorted([(1, a), (1, b), (5, d), (None, c)], key=str)
    rows = [(1, a), (1, b), (1, c), (None, d)]
    assert stage(corpus_pipeline.mix, rows) == sorted(rows, key=str)
    assert stage(corpus_pipeline.drop_repeated_lines, [(1, a), (2, f"{a}\n{b}"), (2, f"{c}\n{d}")]) == sorted([(1, a), (2, b), (2, f"{c}\n{d}")], key=str)
    found = near_dedup.near_duplicates(table([(None, a), (1, a), (2, a)])).collect()
    assert {r.doc_id: r.kept for r in found} == {None: False, 1: True, 2: False}


def test_empty_tables(spark, rows):
    none = spark.createDataFrame(rows, DOCS).where("doc_id < 0")
    for result in (
        exact_dedup.exact_duplicates(none), near_dedup.near_duplicates(none), line_dedup.without_repeated_lines(none), mixing.mix_sources(none),
        packing.pack(packing.tokenized(none, tokenizer_file())), quality.score_quality(none), toxicity.score_toxicity(none, None),
        embeddings.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")),
        html_text.extract_text(spark.createDataFrame([], "page_id long, url string, html string")),
    ):
        assert result.count() == 0


def test_pipeline_keeps_columns_of_any_name(spark, tmp_path):
    """Made-up documents with columns that the stages use themselves."""
    clash = {"copies": 7, "dropped_lines": 8, "accepted": "x", "quality_score": "y", "digest": "z", "row": 9}
    good = [" ".join(made_up_words(i, 80)) for i in range(30)]
    rows = [(i, t, "en", f"s{i % 3}", len(t), *clash.values()) for i, t in enumerate([*good, good[3], good[4] + " more"])]
    kinds = "doc_id long, text string, lang string, source string, n_chars long, copies int, dropped_lines int, accepted string, quality_score string, digest string, row int"
    docs = spark.createDataFrame(rows, kinds)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == [c.split()[0] for c in kinds.split(", ")]
    left = docs.collect()
    assert left and all(tuple(r)[5:] == tuple(clash.values()) for r in left)
    assert {r.doc_id for r in left} <= set(range(30))
    spark.createDataFrame(rows, kinds).write.parquet(f"{tmp_path}/documents.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).orderBy("sequence_id", "offset").collect()
    assert {r.doc_id for r in pieces} <= set(range(30)) and sum(r.length for r in pieces if r.start == 0) > 0


def test_packing_sends_few_texts_at_a_time(spark):
    def batch_sizes(batches):
        for b in batches:
            size = np.array([len(b)], "<u4").tobytes()
            yield pa.RecordBatch.from_arrays([b["id"], b["id"], pa.array([1] * len(b)), pa.array([size] * len(b))], ["_row", "doc_id", "doc_tokens", "ids"])

    usual = spark.conf.get(packing.BATCH_CONF)
    tokens = spark.range(0, 3000, 1, 1).mapInArrow(batch_sizes, "_row long, doc_id long, doc_tokens long, ids binary")
    sizes = [int.from_bytes(r["ids"], "little") for r in packing.pack(tokens).collect()]
    assert len(sizes) == 3000 and max(sizes) <= packing.TEXTS_AT_ONCE
    assert spark.conf.get(packing.BATCH_CONF) == usual
