"""Trained operators: held-out accuracy, odd rows, and the pipeline as a whole."""

from __future__ import annotations

import random

import numpy as np
import pytest

import corpus_pipeline
from rosterflow.llm import block_labeller, language_id, latent_search, passage_quality, toxic_spans
from rosterflow.llm.html_blocks import text_blocks_of
from tests.llm.samples import no_documents, odd_documents, prose


@pytest.fixture(scope="module")
def large_dir(data_root):
    return f"{data_root}/sf0.1"


def test_languages_of_held_out_documents(spark, small_dir):
    found = language_id.document_languages(spark, small_dir).where("held_out")
    both = found.join(spark.read.parquet(f"{small_dir}/documents.parquet"), "doc_id")
    assert both.where("lang = lang_pred").count() >= 0.98 * both.count() > 0


def test_language_of_odd_rows(spark):
    model = language_id.train_language_model(odd_documents(spark))
    rows = language_id.identify_languages(odd_documents(spark), model).collect()
    assert {r.doc_id: r.lang_pred for r in rows if r.doc_id in (0, 1, 2, 3, 6)} == {0: "und", 1: "und", 2: "und", 3: "und", 6: "en"}
    empty = language_id.train_language_model(no_documents(spark))
    assert {r.lang_pred for r in language_id.identify_languages(odd_documents(spark), empty).collect()} == {"und"}


@pytest.mark.parametrize("job, label", [(passage_quality.document_quality, "quality"), (toxic_spans.document_toxicity, "toxic")])
def test_labels_of_held_out_documents(spark, large_dir, job, label):
    both = job(spark, large_dir).where("held_out").join(spark.read.parquet(f"{large_dir}/labels.parquet"), "doc_id")
    rows = both.select("predicted", label).collect()
    assert sum(p == y for p, y in rows) >= 0.95 * len(rows)
    for value in (0, 1):
        own = [p for p, y in rows if y == value]
        assert sum(p == value for p in own) >= 0.75 * len(own)


def test_scores_of_odd_rows(spark):
    for source in (odd_documents(spark), no_documents(spark)):
        sample = source.where("label IS NOT NULL").selectExpr("text", "int(doc_id % 2) AS label")
        quality = passage_quality.score_passages(source, passage_quality.train_passage_model(sample))
        toxic = toxic_spans.tag_toxic_spans(source, toxic_spans.train_token_field(sample))
        for rows in (quality.collect(), toxic.collect()):
            assert len(rows) == source.count() and all(0 <= r.score <= 1 for r in rows)


def test_marginals_are_those_of_one_chain_over_the_whole_text():
    draw = np.random.RandomState(4)
    field = toxic_spans.TokenField()
    field.unary = draw.normal(size=toxic_spans.BUCKETS).astype(np.float32)
    field.bias, field.step = 0.3, draw.normal(size=(2, 2)) * 2
    sizes = [0, 1, 64, 65, 1000, 0, 128, 300, 63]
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    features = draw.randint(0, toxic_spans.BUCKETS, (bounds[-1], toxic_spans.FEATURES))
    found, move = field.token_marginals(features, bounds), np.exp(field.step)
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        state = np.stack([np.ones(b - a), np.exp(field.potentials(features[a:b]))], axis=1)
        ahead, back = state.copy(), np.ones_like(state)
        for t in range(1, b - a):
            ahead[t] *= ahead[t - 1] @ move
            ahead[t] /= ahead[t].sum()
        for t in range(b - a - 2, -1, -1):
            back[t] = move @ (state[t + 1] * back[t + 1])
            back[t] /= back[t].sum()
        both = ahead * back
        assert np.allclose(found[a:b], both[:, 1] / both.sum(axis=1), atol=1e-9)


def test_toxic_spans_are_character_offsets(spark):
    # invented words stand for the offending ones
    draw = random.Random(1)
    texts = [(i, "é " + prose(draw, 60) + (" zorgak " + prose(draw, 20) if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    documents = spark.createDataFrame(texts, "doc_id long, text string, label int")
    tagged = toxic_spans.tag_toxic_spans(documents, toxic_spans.train_token_field(documents)).collect()
    for r in tagged:
        text = texts[r.doc_id][1]
        assert [text[s.start:s.end] for s in r.spans] == ["zorgak"] * (r.doc_id % 4 == 0)
        assert (r.score >= 0.3) == (r.doc_id % 4 == 0)


def test_benchmark_passages_are_found_reworded(spark):
    draw = random.Random(2)
    items = [prose(draw, draw.randint(12, 120), 20_000) for _ in range(60)]
    reworded = [" ".join(w if draw.random() > 0.12 else "other" for w in item.split()) for item in items]
    hosts = [prose(draw, 200, 20_000) for _ in range(200)]
    texts = [f"{hosts[i]}, {passage.upper()}. {hosts[-i]}" for i, passage in enumerate(reworded)] + hosts
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)) + [(99, None), (98, "too short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in latent_search.find_benchmark_passages(documents, benchmark).collect()}
    assert len(found & {(i, i) for i in range(60)}) >= 54  # nine in ten
    assert not {pair for pair in found if pair[0] != pair[1]}
    kept = latent_search.without_benchmark_passages(documents, benchmark)
    assert {r.doc_id for r in kept.collect()} == set(range(len(texts))) - {d for d, _ in found}


def item_and_hosts(draw):
    """An item with ten words that no text has, and texts to hide it in."""
    item = prose(draw, 40, 20_000).split()
    item[::4] = [f"unseen{i}" for i in range(10)]
    return item, [prose(draw, 200, 20_000) for _ in range(200)]


def test_benchmark_passage_is_found_without_its_rarest_words(spark):
    item, hosts = item_and_hosts(random.Random(4))
    reworded = ["other" if word in {f"unseen{i}" for i in (0, 2, 4, 5, 7, 9)} else word for word in item]
    documents = spark.createDataFrame(list(enumerate([f"{hosts[0]} {' '.join(reworded)} {hosts[1]}", *hosts])), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = latent_search.find_benchmark_passages(documents, benchmark).collect()
    assert [(r.doc_id, r.item_id, r.overlap) for r in found] == [(0, 1, 34 / 40)]


def test_only_reworded_passages_need_the_answer(spark):
    item, hosts = item_and_hosts(random.Random(5))
    reworded = " ".join("other" if i % 5 == 1 else word for i, word in enumerate(item))
    texts = [f"{hosts[0]} {passage} {hosts[1]}" for passage in (" ".join(item), reworded, f"{reworded} fortytwo")]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item), "fortytwo")], "item_id long, text string, answer string")
    found = latent_search.find_benchmark_passages(documents, benchmark).collect()
    assert sorted((r.doc_id, r.overlap) for r in found) == [(0, 1.0), (2, 0.8)]


def test_short_items_are_found_as_they_stand(spark):
    items = [(1, "Who runs?"), (2, "他在图书馆读书"), (3, "who runs?"), (4, "cat"), (5, " ")]
    texts = ["so: WHO RUNS? me", "昨天他在图书馆读书了", "他在图书馆不读书", "concatenate", "the cat.", None, ""]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = latent_search.find_benchmark_passages(documents, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 1), (0, 3), (1, 2), (4, 4)]
    kept = latent_search.without_benchmark_passages(documents, benchmark)
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 5, 6]


def test_benchmark_search_takes_odd_and_no_rows(spark):
    benchmark = spark.createDataFrame([(1, "five words make an item")], "item_id long, text string")
    assert latent_search.find_benchmark_passages(odd_documents(spark), benchmark).count() == 0
    assert latent_search.find_benchmark_passages(no_documents(spark), benchmark).count() == 0
    assert latent_search.find_benchmark_passages(odd_documents(spark), benchmark.limit(0)).count() == 0


def test_main_text_of_unknown_layouts(spark, large_dir):
    pages = spark.read.parquet(f"{large_dir}/pages.parquet")
    labeller = block_labeller.train_block_labeller(pages.orderBy("page_id").limit(400))
    draw = random.Random(3)
    body = [prose(draw, 40).capitalize() + "." for _ in range(6)]
    layout = ('<head><title>no</title></head><body><ul class="menu"><li><a href="/">Home</a><li><a>News</a></ul>'
              '<div class="cookie-notice">We use cookies.</div><main>{}</main>'
              '<div id="comments"><div class="comment"><p>{}</p></div></div><footer>&copy; us</footer></body>')
    html = layout.format("".join(f"<p>{p}</p>" for p in body), prose(draw, 12))
    rows = [(1, "u", html), (2, "u", None), (3, "u", ""), (4, None, "<"), (1, "u", html), (5, "u", "<p>" * 3000)]
    found = block_labeller.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"), labeller)
    texts = [(r.page_id, r.text) for r in found.collect()]
    assert texts.count((1, " ".join(body))) == 2
    assert {(2, ""), (3, ""), (5, "")} <= set(texts)


def test_blocks_of_broken_markup():
    blocks = text_blocks_of('<p>a&amp;<b>b\n c<p title="x>y">d<!-- no --><br/>e<script>if (a<b) "</p>"</script></div>f &lt;g')
    assert [b.text for b in blocks] == ["a&b c", "d", "e", "f <g"]
    assert text_blocks_of('<div class="Side-Bar"><a>x</a></div>')[0] == ("x", ("div", "side", "bar"), 1.0)


def test_an_unclosed_head_hides_only_its_own():
    page = "<html><head><title>T</title><meta name=x><style>p{}</style><body><p>Shown.</p><script>no</script></body></html>"
    assert [b.text for b in text_blocks_of(page)] == ["Shown."]
    assert [b.text for b in text_blocks_of("<p>a</p><object><p>b</p><style>p {} <p>c</p>")] == ["a", "b"]


def test_pipeline_keeps_clean_documents(spark, small_dir):
    assert [name for name, _ in corpus_pipeline.STAGES] == [
        "quality classifier", "near duplicates", "benchmark decontamination", "secret scan", "packing"]
    packed = corpus_pipeline.run(spark, small_dir)
    ids = [r.doc_id for r in packed.select("doc_id").collect()]
    assert 0.6 * 1000 < len(ids) == len(set(ids)) < 1000


def test_stages_take_odd_and_no_rows(spark, small_dir):
    for source in (odd_documents(spark), no_documents(spark)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, source, small_dir).columns == source.columns
            stage(spark, source, small_dir).count()
