"""The text jobs on small made-up rows, compared with plain Python, round trips or known answers."""

from __future__ import annotations

import hashlib
import math
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skyledger.llm import decontamination, substring_dedup, suffix_tree_lm
from skyledger.llm.components import connected_components
from skyledger.llm.decontamination import contaminated_documents
from skyledger.llm.html_text import main_text, page_blocks
from skyledger.llm.jaccard_join import near_duplicates
from skyledger.llm.packing import complete_bins, packed_sequences
from skyledger.llm.sharding import interleaved_shards
from skyledger.llm.substring_dedup import without_repeated_passages
from skyledger.llm.suffix_tree_lm import suffix_tree_scores
from skyledger.llm.token_store import EncodedIds, encode_ids, read_token_store, write_token_store
from skyledger.llm.tokens import WordTokenizer, tokenizer_path
from skyledger.llm.toxicity import fit, toxicity_scores, word_features
from skyledger.llm.vector_search import nearest_vectors
from skyledger.llm.words import split_words

SCHEMA = "doc_id long, text string, source string, start string, size string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, n: int) -> str:
    words = np.random.default_rng(seed).integers(4000, size=n)
    return " ".join(f"w{w}" for w in words)


# Made-up texts: copies, a near copy, a shared passage, odd white space, accents, nulls and an empty text.
PASSAGE = prose(1, 60)
TEXTS = {
    0: prose(2, 300), 1: prose(2, 300), 2: prose(2, 290) + " changed end of it", 3: None, 4: "", 5: " \n\t ",
    6: prose(3, 40) + "\n" + PASSAGE, 7: PASSAGE.replace(" ", "  ") + " " + prose(4, 50), 8: "Only four words here",
    9: "Únïcode, ÉCOLE don't <|endoftext|> 漢字 it's.", 10: prose(5, 6000), 11: "a " * 200, 12: None,
}


@pytest.fixture(scope="module")
def docs(spark):
    """The texts with columns whose names the jobs use themselves."""
    rows = [(i, t, None if i == 5 else f"s{i % 2}", "x", "y") for i, t in TEXTS.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_shards_hold_each_source_in_its_share(spark):
    rows = [(i, f"t{i % 50}", "big" if i % 3 else f"s{i % 5}", "", "") for i in range(1000)] + [(None, None, None, "", "")]
    out = interleaved_shards(spark.createDataFrame(rows, SCHEMA), shards=7).toPandas()
    counts = out.groupby("shard").size()
    assert len(out) == 1001 and counts.max() - counts.min() <= 1
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in out.groupby("shard"))
    share = out[out.source == "big"].groupby("shard").size()
    assert share.max() - share.min() <= 7
    assert out[out.doc_id.isna()]["size"].tolist() == [1] and out[out.doc_id.isna()].text_crc32.tolist() == [0]


def test_repeated_passages_match_brute_force(docs):
    words = {i: WORD.findall(t or "") for i, t in TEXTS.items()}
    first: dict[tuple, int] = {}
    for i, w in words.items():
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k:k + 13]), i)
    got = {r.doc_id: r for r in without_repeated_passages(docs).collect()}
    for i, w in words.items():
        gone = {j for k in range(len(w) - 12) if first[tuple(w[k:k + 13])] < i for j in range(k, k + 13)}
        assert (got[i].n_words, got[i].n_removed) == (len(w), len(gone))
        assert got[i].kept_text == " ".join(x for j, x in enumerate(w) if j not in gone)


def test_suffix_tree_scores_held_out_text_better_than_counts_alone(spark):
    # Two made-up languages: a word says which words may follow.
    random = np.random.default_rng(3)
    texts = [" ".join(f"{'ab'[i % 2]}{w}" for w in random.integers(9, size=200)) for i in range(300)]
    rows = [*enumerate(texts), (300, None), (301, "Never seen")]
    out = suffix_tree_scores(spark.createDataFrame(rows, "doc_id long, text string")).toPandas().set_index("doc_id")
    tokens = {i: [w.lower() for w in WORD.findall(t or "")] + ["\n"] for i, t in rows}
    counts = Counter(w for i, t in tokens.items() if not out.held_out[i] for w in t)
    total = sum(counts.values())
    for i, t in tokens.items():
        assert out.held_out[i] == (zlib.crc32(str(i).encode()) % 7 == 2)
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in t)
        assert out.base_score[i] == pytest.approx(base) and out.train_tokens[i] == total
        assert (out.n_tokens[i], out.n_known[i]) == (len(t), sum(w in counts for w in t))
    held = out[out.held_out & (out.n_tokens > 100)]
    assert (held.score > held.base_score + 0.2 * held.n_tokens).all()


def test_rare_contexts_are_states_of_a_large_corpus_as_in_brute_force(spark, monkeypatch):
    monkeypatch.setattr(suffix_tree_lm, "CHUNK_BYTES", 300_000)
    # Made-up texts: four that occur twice and one that occurs once, among 900,000 other words. Only two words together tell the next.
    rare = [" ".join(f"r{k}x{w} and" for w in range(50)) for k in range(5)]
    rows = [*enumerate(rare + rare[:4]), *((100 + i, prose(500 + i, 9000)) for i in range(100))]
    out = suffix_tree_scores(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).toPandas().set_index("doc_id")
    tokens = {i: (None, *t.split(), "\n") for i, t in rows}
    after = defaultdict(Counter)
    for i, t in tokens.items():
        for at in range(1, 0 if out.held_out[i] else len(t)):
            for n in range(min(at, 3) + 1):
                after[t[at - n:at]][t[at]] += 1
    places = sum(after[()].values()) + len(after[()]) + 1

    @cache
    def is_state(context):
        total = sum(after[context].values())
        if total < 2 or len(context) > 1 and not is_state(context[1:]):
            return False
        gain = sum(n * math.log((n - 0.5) / total / chance(context[1:], w)) for w, n in after[context].items() if n > 1)
        return gain > len(after[context]) * math.log(total) / 2

    def chance(context, word):
        if not context:
            return (after[()][word] + 1) / places
        shorter, seen = chance(context[1:], word), after[context]
        return (max(seen[word] - 0.5, 0) + 0.5 * len(seen) * shorter) / sum(seen.values()) if is_state(context) else shorter

    assert is_state(("r0x1", "and")) or is_state(("r1x1", "and"))
    for i in (*range(9), 100):
        t = tokens[i]
        assert out.score[i] == pytest.approx(sum(math.log10(chance(t[max(at - 3, 0):at], t[at])) for at in range(1, len(t))), rel=1e-4)


def test_bins_use_each_piece_once_and_reach_the_bound():
    counts = np.bincount([60, 40, 50, 50, 70, 20, 10, 30, 30, 40], minlength=101)
    bins = complete_bins(counts, 100)
    used = Counter()
    for filling, n in bins:
        assert sum(filling) <= 100
        for length in filling:
            used[length] += n
    assert used == Counter(dict(enumerate(counts.tolist()))) and sum(n for _, n in bins) == 4
    assert complete_bins(np.zeros(101, int), 100) == []


def test_packed_pieces_fill_sequences_without_gaps(docs):
    out = packed_sequences(docs, size=512).toPandas().sort_values(["sequence_id", "offset"])
    end = out.groupby("sequence_id").length.cumsum()
    assert (end - out.length == out.offset).all() and end.max() <= 512
    whole = out.groupby("doc_id").length.sum()
    tokenizer = WordTokenizer.load(tokenizer_path()).tokenizer
    for i, text in TEXTS.items():
        assert whole[i] == len(tokenizer.encode(text or "", add_special_tokens=False).ids) + 1


def test_token_store_round_trip(docs):
    ids = np.random.default_rng(1).integers(1 << 32, size=5000, dtype=np.uint64).astype(np.uint32) >> np.arange(5000) % 32
    codes = EncodedIds(encode_ids(ids))
    assert (codes.all() == ids).all() and [codes[i] for i in range(0, 5000, 7)] == ids[::7].tolist()
    assert len(EncodedIds(encode_ids(np.zeros(0))).all()) == 0
    start, tokenizer = 0, WordTokenizer.load(tokenizer_path()).tokenizer
    for row in read_token_store(write_token_store(docs)).orderBy("doc_id").collect():
        want = [*tokenizer.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids, 1]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(want), zlib.crc32(np.array(want, "<u4").tobytes()))
        start += len(want)


def test_toxicity_on_held_out_documents(spark):
    # Made-up insults stand for those of real labels.
    bad = [f"insult{k}" for k in range(5)]
    rows = [(i, prose(100 + i, 80) + (f" {bad[i % 5]}, {bad[(i + 1) % 5]}." if i % 4 == 0 else "")) for i in range(600)]
    docs = spark.createDataFrame([*rows, (600, None), (601, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0), int(i % 8 == 0)) for i in range(400)], "doc_id long, toxic int, mild int")
    out = toxicity_scores(docs, labels, {"mild": "mild = 1", "toxic": "toxic = 1"}).toPandas().set_index("doc_id")
    assert (out.toxic == [i < 600 and i % 4 == 0 for i in out.index]).mean() > 0.98
    assert not out.toxic[600] and not out.toxic[601]
    none = toxicity_scores(docs, labels.limit(0), {"toxic": "toxic = 1"})
    assert none.where("toxic").count() == 0


def test_toxicity_model_is_fitted_in_little_memory():
    # Made-up training data: 400 words, each of which stands in more marked texts than others.
    random = np.random.default_rng(4)
    truth = (np.arange(12_000) % 2).astype(float)
    texts, codes = np.nonzero(random.random((12_000, 400)) < 0.02 + 0.02 * truth[:, None])
    tracemalloc.start()
    model = fit(texts, codes, np.arange(400, dtype=np.uint64), np.zeros((12_000, 0)), truth)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 25e6
    assert len(model.features) > 350 and (model.weights > 0).mean() > 0.9


def test_toxicity_words_lose_all_outer_signs():
    # Made-up spellings of a made-up insult.
    same = split_words(pa.array(["insult Insult### ***insult*** $insult$_ “insult” ¡insult… insult\u2757\ufe0f"]))
    assert len(set(word_features(same).tolist())) == 1
    other = split_words(pa.array(["c c++x école ecole e\u0301 e है ह ### *** 漢字"]))
    assert len(set(word_features(other).tolist())) == len(other.vocabulary)


def test_nearest_vectors_recall_and_order(spark):
    vectors = np.random.default_rng(4).standard_normal((1500, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1500, None), (1501, [0.0] * 16), (1502, [float("nan")] * 16), (1503, vectors[0].tolist())]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    out = nearest_vectors(frame, F.col("vec_id") % 100 == 0, k=10).toPandas()
    exact = np.array([r[1] for r in rows[:1500]], np.float32).astype(float)
    hits = 0
    for query, found in out.groupby("query_id"):
        scores = exact @ exact[query]
        scores[query] = -np.inf
        hits += len(set(np.argsort(-scores)[:10]) & set(found.vec_id))
        assert found["rank"].tolist() == list(range(1, 11)) and found.score.is_monotonic_decreasing
    assert out.query_id.nunique() == 15 and hits >= 0.9 * 149
    assert nearest_vectors(frame.limit(0), F.lit(True)).count() == 0


def test_nearest_vectors_of_a_large_table_match_brute_force(spark):
    # Made-up vectors: evenly spread ones, copies of one, near copies of another, and one that is five times as long.
    random = np.random.default_rng(6)
    vectors = random.standard_normal((20_000, 64))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    vectors[9000:13000] = vectors[1]
    vectors[13000:17000] = vectors[2] + 0.01 * random.standard_normal((4000, 64))
    vectors[7] *= 5
    frame = spark.createDataFrame(pa.table({"vec_id": np.arange(len(vectors)), "embedding": list(vectors)})).repartition(4)
    out = nearest_vectors(frame, F.col("vec_id") % 500 == 0).toPandas()
    assert out.query_id.nunique() == 40
    for query, found in out.groupby("query_id"):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        assert found.sort_values("rank").score.to_numpy() == pytest.approx(np.sort(scores)[:-21:-1])
        assert scores[found.sort_values("rank").vec_id] == pytest.approx(np.sort(scores)[:-21:-1])


def test_near_duplicates_share_a_class(docs):
    out = {r.doc_id: r for r in near_duplicates(docs).collect()}
    assert [out[i].class_id for i in (0, 1, 2)] == [0, 0, 0] and [out[i].n_links for i in (0, 1, 2)] == [1, 1, 1]
    assert all(out[i].class_id == i and out[i].n_links == 0 for i in TEXTS if i > 2)


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([*((i, i + 1) for i in range(50, 90)), (3, 7), (7, 3), (9, 9), (None, 4)], "a long, b long")
    found = {r.id: r.component for r in connected_components(edges).collect()}
    assert found == {i: 50 for i in range(50, 91)} | {3: 3, 7: 3}


def test_benchmark_items_are_found_in_long_texts(spark, docs):
    items = [(1, PASSAGE), (2, prose(9, 30)), (3, None), (4, "too short"), (5, prose(5, 6000).split(" ", 5000)[5000][:200])]
    found = contaminated_documents(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(6, 1), (7, 1), (10, 5)}
    assert contaminated_documents(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_near_copies_of_repeated_items_are_found(spark, monkeypatch):
    item = prose(20, 59).split()
    near = " ".join([*item[:29], "changed", *item[30:]])
    frame = spark.createDataFrame([(1, prose(21, 100) + " " + near + " " + prose(22, 100))], "doc_id long, text string")
    for copies, block in ((1, 20_000), (2, 20_000), (10, 20_000), (10, 3)):
        monkeypatch.setattr(decontamination, "BLOCK_ITEMS", block)
        items = spark.createDataFrame([(k, " ".join(item)) for k in range(copies)], "item_id long, text string")
        found = contaminated_documents(frame, items).collect()
        assert sorted(r.item_id for r in found) == list(range(copies))
        assert all(r.similarity == pytest.approx(50 / 60) and r.first_word == 100 for r in found)


def test_main_text_of_marked_and_unmarked_pages(spark):
    # Made-up pages of one host; the notice has no label and is known by its repetition alone.
    notice = "<div>This site keeps your settings for thirty days after each visit</div>"
    rows = [(i, "http://a.example/x", f"<body><nav>Menu</nav>{notice}<p>Story <b>n{i}</b>&amp; more</p><div class='ad'>Buy</div></body>") for i in range(4)]
    rows += [(4, "http://a.example/y", "<script>a<b</script><article><h1>T</h1><p>One\n two<br>three<form>no</form></article><footer>f</footer>"),
             (5, None, None), (6, None, "")]
    out = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert out == {**{i: f"Story n{i}& more" for i in range(4)}, 4: "T One two three", 5: "", 6: ""}


def test_only_an_element_that_holds_the_main_text_is_the_article():
    # Made-up pages.
    story = "<div><p>The whole story of the day stands here</p></div>"
    for other in ("<script>'<article>'</script>", "<!-- <main> -->", "<main-menu></main-menu>", "<article class='comment'>I liked this story more than all others</article>"):
        assert page_blocks(story + other) == (["The whole story of the day stands here"], False)
    assert page_blocks(story + "<article>More</article>") == (["The whole story of the day stands here", "More"], False)
    assert page_blocks("<div>Notice</div><article class='post has-comments'>" + story + "</article>") == (["The whole story of the day stands here"], True)


def test_labels_of_the_layout_do_not_hide_the_story():
    # Made-up pages.
    story = "<p>The whole story of the day stands here</p>"
    aside = "<div class='sidebar'>Other news</div>"
    for label in ("layout with-sidebar", "no-sidebar", "page has_banner", "sidebar-layout"):
        assert page_blocks(f"<div class='{label}'>{story}{aside}</div>") == (["The whole story of the day stands here"], False)
    for label in ("sidebar", "main-menu", "site-footer", "cookie-banner"):
        assert page_blocks(f"<div class='{label}'>{story}</div><p>Rest</p>") == (["Rest"], False)
        wrapped = f"<div class='{label}'><main>{story}{aside}</main></div>"
        assert page_blocks(wrapped) == (["The whole story of the day stands here"], True)
    teasers = "<div class='sidebar'><article>Read more</article></div>"
    assert page_blocks(f"<article>{story}</article>{teasers}") == (["The whole story of the day stands here"], True)
    assert page_blocks(story + teasers) == (["The whole story of the day stands here"], False)


def test_copied_articles_stay_and_common_notices_go(spark):
    # Made-up pages: one story on three pages, another within three of twenty different pages, and a notice on all.
    notice = "<div>This site keeps your settings for thirty days after each visit</div>"
    copied, quoted = prose(30, 40), prose(31, 40)
    bodies = [copied] * 3 + [f"{quoted}</p><p>{prose(40 + k, 20)}" for k in range(3)] + [prose(50 + k, 30) for k in range(17)]
    rows = [(k, "http://b.example/", f"{notice}<p>{b}</p>") for k, b in enumerate(bodies)]
    out = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert out == {k: b.replace("</p><p>", " ") for k, b in enumerate(bodies)}
    assert main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_notices_without_labels_go_from_marked_articles(spark):
    # Made-up pages: a notice within all ten articles, a passage that three of them quote, and one article that stands on four pages.
    notice = "This site keeps your settings for thirty days after each visit"
    quoted, copied = prose(70, 20), prose(71, 40)
    bodies = [f"{prose(80 + k, 30)} {quoted}" for k in range(3)] + [prose(90 + k, 30) for k in range(6)] + [copied] * 4
    rows = [(k, "http://c.example/", f"<article><p>{b}</p><div>{notice}</div></article>") for k, b in enumerate(bodies)]
    out = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert out == dict(enumerate(bodies))


def test_kept_text_hash_is_stable(docs):
    row = without_repeated_passages(docs).where("doc_id = 8").select(F.sha2("kept_text", 256)).first()
    assert row[0] == hashlib.sha256(b"Only four words here").hexdigest()


def test_passages_repeated_very_often_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "BUCKET_BYTES", 20_000)
    # Made-up texts over few words, so that windows repeat within and across documents, in several pieces of texts.
    random = np.random.default_rng(8)
    blocks = [prose(200 + k, 20) for k in range(30)]
    rows = [(i // 2 if i < 20 else i, " ".join(blocks[k] for k in random.integers(30, size=random.integers(1, 9)))) for i in range(400)]
    rows += [(1000, "again " * 500), (1001, "again " * 40), (None, blocks[0]), (1002, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    first: dict[tuple, int] = {}
    for i, t in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        w = (t or "").split()
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k:k + 13]), i)
    want = []
    for i, t in rows:
        w = (t or "").split()
        gone = {j for k in range(len(w) - 12) if i is not None and first[tuple(w[k:k + 13])] < i for j in range(k, k + 13)}
        want.append((i if i is not None else -1, len(w), " ".join(x for j, x in enumerate(w) if j not in gone)))
    got = [(-1 if r.doc_id is None else r.doc_id, r.n_words, r.kept_text) for r in without_repeated_passages(docs).collect()]
    assert sorted(got) == sorted(want)
    assert without_repeated_passages(docs.limit(0)).count() == 0
