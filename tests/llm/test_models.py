"""Classifiers on held-out documents, main text of pages, and the pipeline."""

import numpy as np
import pytest

import corpus_pipeline
from estatemill.llm import language, main_text, quality, toxicity

ODD = [(1, None, "en", "a", None, "s"), (2, "", "en", "a", 0, "s"), (3, "12 !?", "en", "a", 5, "s")]
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, score string"


def held_out(spark, folder, query, label):
    truth = {r["doc_id"]: r[label] for r in spark.read.parquet(f"{folder}/{'documents' if label == 'lang' else 'labels'}.parquet").collect()}
    return [(r, truth[r["doc_id"]]) for r in query(spark, folder).collect() if r["held_out"] and truth.get(r["doc_id"]) is not None]


def test_languages_of_held_out_documents(spark, sf01):
    rows = held_out(spark, sf01, language.document_languages, "lang")
    assert sum(r["lang_pred"] == truth for r, truth in rows) >= 0.98 * len(rows) > 200


def test_texts_without_letters_have_no_language(spark, sf01):
    model = language.fit_languages(spark.read.parquet(f"{sf01}/documents.parquet"))
    found = language.identify_languages(spark.createDataFrame(ODD, COLUMNS), model).collect()
    assert [(r["lang_pred"], r["score"], r["rejected"], r["source"]) for r in found] == [("und", 0.0, True, "a")] * 3
    nothing = language.fit_languages(spark.createDataFrame([], COLUMNS))
    assert nothing.predict("some words") == ("und", 0.0)


@pytest.mark.parametrize("query, label, least", [(quality.document_quality, "quality", 0.95), (toxicity.document_toxicity, "toxic", 0.85)])
def test_scores_of_held_out_documents(spark, sf01, query, label, least):
    rows = held_out(spark, sf01, query, label)
    assert sum(r["predicted"] == truth for r, truth in rows) >= least * len(rows) > 50
    ones, zeros = ([r["score"] for r, truth in rows if truth == t] for t in (1, 0))
    assert sum((a > b) + (a == b) / 2 for a in ones for b in zeros) >= 0.8 * len(ones) * len(zeros)


def test_scores_without_any_label_are_defined(spark):
    docs, labels = spark.createDataFrame(ODD, COLUMNS), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for fit, score in ((quality.fit_quality, quality.score_quality), (toxicity.fit_toxicity, toxicity.score_toxicity)):
        assert [r["score"] for r in score(docs, fit(docs, labels)).collect()] == [pytest.approx(0.5)] * 3


def test_quality_takes_no_notice_of_bad_labels(spark, sf01):
    docs, labels = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("documents", "labels"))
    all_labels, good_only = (quality.fit_quality(docs, known) for known in (labels, labels.filter("quality = 1")))
    assert all(np.array_equal(a, b) for a, b in zip(vars(all_labels).values(), vars(good_only).values(), strict=True))


@pytest.mark.parametrize("share", [0.2, 0.5, 0.9])
def test_share_of_good_texts_among_unlabelled_ones(share):
    rng = np.random.default_rng(1)
    web = np.r_[rng.normal(2, 1, int(4000 * share)), rng.normal(-2, 1, int(4000 * (1 - share)))]
    assert quality.share_of_good(rng.normal(2, 1, 2000), web) == pytest.approx(share, abs=0.05)


def test_toxicity_settings_are_judged_by_rows_left_out_of_the_fit():
    rng = np.random.default_rng(2)
    y = rng.integers(0, 2, 400).astype(float)
    telling, noise = y[:, None] + rng.normal(0, 0.3, (400, 1)), rng.normal(0, 1, (400, 1))
    losses = [toxicity.cross_validated_loss(x, y, np.ones(400)) for x in (telling, noise)]
    assert losses[0] < 0.4 < 0.69 < losses[1]
    assert toxicity.without_overlaps([(" idio", 0.5), (" idiot", 0.4), (" sel", 0.03)], 0.05) == [" idio"]


def test_article_without_what_stands_around_it():
    page = """<html><head><title>T</title></head><body><header><a>Home</a></header><nav>menu</nav><div class="cookie-notice">We</div><main>
    <article><header><h1>Big &amp; title</h1><span>by Bo</span></header><p>One  two<br>three <b>bold</b>.<aside>side</aside><div class="ad">buy</div>
    <ul><li>a<li>b</ul><form>mail</form><p>Last<script>var a="</p>"</script> words</article><section id="comments">nice</section></main><footer>f"""
    assert [text for place, text in main_text.page_blocks(page) if place == "main"] == ["Big & title", "One two three bold.", "a", "b", "Last words"]


def test_pages_without_an_article_lose_what_their_host_repeats(spark):
    menu = " ".join(f"<div>item{i}</div>" for i in range(12))
    rows = [(i, f"http://h.example/{i}", f"<div>{menu}</div><div>Story {i} " + " ".join(f"w{i}_{j}" for j in range(20)) + "</div>") for i in range(4)]
    rows += [(9, None, None), (10, "http://x/", ""), (11, "http://y/", "<p>alone"), (11, "http://y/", "<p>alone")]
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"), ["page_id"])
    want = [(i, f"Story {i} " + " ".join(f"w{i}_{j}" for j in range(20))) for i in range(4)] + [(9, ""), (10, ""), (11, "alone"), (11, "alone")]
    assert sorted(map(tuple, found.collect())) == want


@pytest.mark.parametrize(
    "page",
    [
        "<form id=whole><nav>Menu</nav><article><p>Text</p></article></form>",
        "<form id=whole><nav>Menu</nav><div>Text</div></form>",
        "<div>Text</div><form><p>Your address</p></form>",
        "<div class=content-sidebar-wrap><main><p>Text</p></main><aside>Aside</aside></div>",
        "<main class='site-main has-sidebar'><p>Text</p></main>",
        "<main><section id=login-systems><p>Text</p></section><div class=share-buttons>Share</div></main>",
        "<main><ul><li class=share>Share<li>Text</ul></main>",
        "<article><p>Text</p></article><div id=comments><article class=comment>First!</article><article>Second</article></div>",
    ],
)
def test_layout_around_an_article_does_not_hide_it(page):
    assert [text for place, text in main_text.page_blocks(page) if place != "around"] == ["Text"]


def test_a_page_under_two_urls_keeps_its_text(spark):
    menu = " ".join(f"<div>item{i}</div>" for i in range(12))
    story = [f"Story {i} " + " ".join(f"w{i}_{j}" for j in range(20)) for i in range(3)]
    rows = [(i, f"http://h.example/{i}", f"<div>{menu}</div><div>{story[i]}</div>") for i in range(3)]
    rows += [(3, "http://h.example/0?from=mail", rows[0][2]), (4, "http://h.example/print/0", f"<nav>Back</nav>{rows[0][2]}")]
    rows += [(5, "http://i.example/0", f"<div>{story[0]}</div>"), (6, "http://i.example/1", f"<div>{story[0]} corrected</div>")]
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"), ["page_id"])
    assert dict(map(tuple, found.collect())) == {0: story[0], 1: story[1], 2: story[2], 3: story[0], 4: story[0], 5: story[0], 6: f"{story[0]} corrected"}


def test_articles_lose_what_other_articles_of_their_host_repeat(spark):
    notice = "Sign up now to get all our stories by mail each morning"
    story = [" ".join(f"w{i}_{j}" for j in range(60)) for i in range(3)]
    rows = [(i, f"http://h.example/{i}", f"<article><h1>News</h1><p>{story[i]}</p><div>{notice}</div></article>") for i in range(3)]
    rows += [(3, "http://h.example/0/new", f"<article><h1>News</h1><p>{story[0]} corrected</p></article>")]
    rows += [(4, "http://other.example/", f"<article><p>{notice}</p></article>")]
    found = dict(map(tuple, main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"), ["page_id"]).collect()))
    assert [found[1], found[2]] == [f"News\n\n{story[1]}", f"News\n\n{story[2]}"]
    assert story[0] in found[0] and found[3] == f"News\n\n{story[0]} corrected" and found[4] == notice


def test_every_run_of_an_article_counts(spark):
    def words(name, n):
        return " ".join(f"{name}_{j}" for j in range(n))

    # Two articles of each site share most of a block, and a smaller part of another one.
    rows = [
        (2 * h + i, f"http://h{h}.example/{i}", f"<article><p>{words(f'story{h}{i}', 90)}</p><p>{words(f'notice{h}', 30)} {words(f'more{h}{i}', 12)}</p>"
         f"<p>{words(f'quote{h}', 12)} {words(f'own{h}{i}', 12)}</p></article>")
        for h in range(20) for i in range(2)
    ]
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"), ["page_id"])
    want = {2 * h + i: f"{words(f'story{h}{i}', 90)}\n\n{words(f'quote{h}', 12)} {words(f'own{h}{i}', 12)}" for h in range(20) for i in range(2)}
    assert dict(map(tuple, found.collect())) == want


def test_short_hashes_of_runs_take_less_than_two_bytes():
    values = np.sort(np.random.default_rng(1).integers(0, 1 << 21, 1800))
    packed = main_text.pack_sorted(values, 21)
    assert len(packed) < 2 * len(values)
    assert main_text.unpack_sorted(packed, len(values), 21).tolist() == values.tolist()
    assert main_text.unpack_sorted(main_text.pack_sorted(values[:0], 11), 0, 11).tolist() == []


def test_copies_of_an_article_are_compared_once_and_cut_alike(spark):
    def words(name, n):
        return " ".join(f"{name}_{j}" for j in range(n))

    pages = [f"<article><p>{words(f'story{i}', 60)}</p><p>{words('notice', 20)}</p></article>" for i in range(2)]
    rows = [(i, f"http://h.example/{i}", pages[i % 2] if i < 40 else f"<article><p>{words('alone', 80)}</p></article>") for i in range(60)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(6)
    found = dict(map(tuple, main_text.extract_main_text(pages, ["page_id"]).collect()))
    assert found == {i: words(f"story{i % 2}", 60) if i < 40 else words("alone", 80) for i in range(60)}

    shape = "_row long, _host long, _page long, settled boolean, texts array<string>, stream array<long>"
    copies = [(i, 1, 7, True, [words("alone", 80)], []) for i in range(20)] + [(20, 1, 8, True, [words("other", 80)], [])]
    compared = main_text._compared_once(spark.createDataFrame(copies, shape).repartition(4))
    assert sorted(r["_row"] for r in compared.collect() if r["article"]) == [0, 20]
    assert main_text._possible_repeats(compared).count() == 0


def test_every_stage_takes_odd_rows_and_empty_tables(spark, sf01):
    word = "the and of thing with hello world"
    rows = [*ODD, (None, word, "en", "a", 3, "s"), (None, word, "en", "a", 3, "s"), (7, "le la de que du pas une autre chose", "fr", "a", 3, "t")]
    for made, kept in ((rows, 2), ([], 0)):
        docs = spark.createDataFrame(made, COLUMNS)
        for name, stage in corpus_pipeline.STAGES[:-1]:
            docs = corpus_pipeline.stored(stage(spark, docs, sf01), name)
            assert docs.columns == spark.createDataFrame([], COLUMNS).columns
        assert docs.count() == kept
        assert corpus_pipeline.pack(spark, docs, sf01).count() == kept


def test_documents_without_any_stated_language_are_kept(spark, sf01):
    rows = [(1, "some words", None, "a", 10, "s"), (2, "12 !?", None, "a", 5, "s"), (3, None, None, "a", None, "s")]
    kept = corpus_pipeline.identify_language(spark, spark.createDataFrame(rows, COLUMNS), sf01)
    assert [r["doc_id"] for r in kept.collect()] == [1]


def test_pipeline_keeps_most_documents(spark, sf01):
    packed = corpus_pipeline.run(spark, sf01)
    assert 800 <= packed.select("doc_id").distinct().count() < 1000
