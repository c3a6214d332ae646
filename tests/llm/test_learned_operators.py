"""Operators that learn: held-out accuracy, odd rows, and the pipeline that joins them."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stowage.llm import page_text, toxicity, url_rules


def test_toxicity_on_held_out_labels(spark, sf):
    scored = toxicity.document_toxicity(spark, sf("sf0.1"))
    labels = spark.read.parquet(f"{sf('sf0.1')}/labels.parquet")
    rows = scored.filter("held_out").join(labels, "doc_id").select("predicted", "toxic").collect()
    toxic = [r.predicted for r in rows if r.toxic == 1]
    clean = [r.predicted for r in rows if r.toxic == 0]
    assert sum(toxic) / len(toxic) > 0.75 and sum(clean) / len(clean) < 0.03


def test_toxicity_from_toxic_labels_alone(spark, sf):
    docs = spark.read.parquet(f"{sf('sf0.1')}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf('sf0.1')}/labels.parquet").select("doc_id", "toxic")
    learn = toxicity.learning_fold(F.col("doc_id"))
    model = toxicity.train(docs, labels.filter("toxic = 1"), learn)
    rows = toxicity.score(docs.filter(~learn), model).join(labels, "doc_id").select("predicted", "toxic").collect()
    toxic = [r.predicted for r in rows if r.toxic == 1]
    clean = [r.predicted for r in rows if r.toxic == 0]
    assert sum(toxic) / len(toxic) > 0.7 and sum(clean) / len(clean) < 0.05


def test_words_are_read_to_their_end():
    assert "^toxin$"[1:] in toxicity._features(["x" * 5000 + "toxin"])


def test_toxicity_without_labels_or_texts(spark, texts):
    docs = texts([None, "", "some words"]).withColumn("score", F.lit("old"))
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    assert [r.predicted for r in toxicity.score(docs, model).collect()] == [0, 0, 0]
    assert toxicity.score(docs.limit(0), model).count() == 0


def test_main_text_of_marked_up_pages(spark, sf):
    table = spark.read.parquet(f"{sf('sf0.01')}/pages.parquet")
    labeller = page_text.train_labeller(table)
    unseen = """<body><div class="top-menu"><a href=x>Home</a></div><div class='content'><h2>Title &amp; more</h2>
      <p>First   words<br>of a text that goes on.</p><script>var p = "<p>no</p>"</script></div>
      <div class="cookie-notice"><p>We store things.</p></div><div id=footer>Bye</div>"""
    odd = [(1, "u", unseen), (2, None, None), (3, "", ""), (4, "x", "<p"), (5, "x", "<nav>Menu</nav>")]
    odd_pages = spark.createDataFrame(odd, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in page_text.extract_main_text(odd_pages, labeller).collect()}
    assert got[1] == "Title & more\nFirst words of a text that goes on." and got[2] == got[3] == got[4] == got[5] == ""
    truth = {r.page_id: "\n".join(b.text for b in page_text.read_blocks(r.html) if ("article",) in b.path) for r in table.collect()}
    found = {r.page_id: r.text for r in page_text.extract_main_text(table, labeller).collect()}
    assert sum(found[k] == truth[k] for k in truth) >= 0.99 * len(truth)
    assert page_text.train_labeller(odd_pages.limit(0)) is None


@pytest.mark.parametrize("names", [("", "", ""), (" class=hdr", " class=txt", " class=btm")])
def test_main_text_without_telling_names(spark, sf, names):
    labeller = page_text.train_labeller(spark.read.parquet(f"{sf('sf0.1')}/pages.parquet"))
    words = "the river rose again on monday after heavy rain in the hills and the lower road was closed while people waited".split()
    # Made-up paragraphs of 23 to 53 words.
    paragraphs = [" ".join(words[(k * j) % len(words)] for j in range(20 + 3 * k)) + "." for k in range(1, 12)]
    top, main, bottom = names
    page = f"<body><div{top}><a href=/>Home</a> <a href=/n>News</a></div><div{main}><div>A flood in the valley</div>"
    page += "".join(f"<div>{p}</div>" for p in paragraphs) + f"</div><div{bottom}>Copyright 2025 Valley Times</div></body>"
    rows = spark.createDataFrame([(1, "u", page)], "page_id long, url string, html string")
    found = page_text.extract_main_text(rows, labeller).first().text.split("\n")
    assert set(paragraphs) <= set(found) and not any("Home" in line or "Copyright" in line for line in found)


def test_every_word_of_a_block_is_seen():
    long = "word " * 100_000
    vectors = page_text.BlockVectors().page([page_text.Block((("p",),), long + last) for last in ("", "cookies " * 100_000)])
    assert abs(vectors[0] - vectors[1])[page_text._PATH_SIZE :].max() > 0.4


def test_training_takes_whole_pages_within_its_bounds(spark, monkeypatch):
    monkeypatch.setattr(page_text, "TRAINING_PAGES", 4)
    monkeypatch.setattr(page_text, "TRAINING_CHARS", 400)
    htmls = ["a" * 5000, "b" * 90, "c" * 80, None, "", "b" * 90]
    rows = spark.createDataFrame([(k % 5, html) for k, html in enumerate(htmls)], "page_id long, html string")
    assert sorted(page_text._training_sample(rows)) == ["b" * 90, "b" * 90, "c" * 80]
    assert page_text._training_sample(rows.limit(1)) == ["a" * 5000]  # one page at least


def test_addresses(spark):
    urls = [
        "http://A.Example.org/en/1?x", "http://example.org/es/a", "https://b.com/fr/", "https://b.com/de/9#a", "http://x.org",
        "http://b.com?/de/", None, "no address", "http://b.net/de/7",
    ]
    urls += [f"http://s{k}.com/de/{k}" for k in range(30)] + [f"http://s{k}.com/fr/{k}" for k in range(30)]
    urls += [f"http://s{k}.org/about" for k in range(30)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_addresses(pages).collect()}
    assert got[0] == ("a.example.org", "/en/1", "example.org/en/1", "block")
    assert got[1][2:] == ("example.org/es/", "block") and got[2][2:] == ("com/fr/", "allow") and got[3][2:] == ("com/de/", "block")
    assert got[4] == ("x.org", "", None, "allow") and got[5][:3] == ("b.com", "", None)
    assert got[6] == got[7] == ("", "", None, "allow")
    assert got[8] == ("b.net", "/de/7", None, "block")  # learned from the .com addresses
    assert url_rules.judge_addresses(pages.limit(0)).count() == 0


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_pipeline_keeps_columns_and_packs_what_is_left(spark, sf, table):
    docs = spark.read.parquet(f"{sf(table)}/documents.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = kept.count()
        kept = stage(spark, kept, sf(table)).cache()
        assert kept.columns == docs.columns and 0.5 * before < kept.count() <= before, name
    packed = corpus_pipeline.STAGES[-1][1](spark, kept, sf(table))
    assert packed.select("doc_id").distinct().count() == kept.select("doc_id").distinct().count()


def test_near_duplicates_keep_documents_without_an_id(spark):
    rows = [(1, "one two three four five six"), (2, "one two three four five six"), (None, "a text of its own"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[0], *rows[2:]], key=str)
