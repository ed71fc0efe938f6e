"""Quality rules, language identification, the quality classifier, archives and the URL filter."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from optionledger.llm import language, quality_model, quality_rules, queries, url_filter, warc

# Made-up texts with repeated windows, lines and symbols.
TEXTS = [None, "", " \n\t", "a b c", "a b c a b c", "x x x x x", "one two three\none two three\n\n \none two three",
         "a#b $1 <p>&|% *", "é ü " * 40, "w " * 60, " ".join(f"v{i}" for i in range(70)), "a b\x0bc\x0cd\x1ce"]


def _statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = list(zip(words, words[1:], words[2:]))
    counts, covered = Counter(windows), set()
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered |= {i, i + 1, i + 2}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
            len(covered))


def test_text_statistics_equal_plain_counts(spark):
    rng = random.Random(9)
    texts = TEXTS + [" ".join(rng.choice("abcd") for _ in range(rng.randint(0, 80))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for row in quality_rules.text_statistics(docs).collect():
        found = (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words)
        assert found == _statistics(texts[row.doc_id]), texts[row.doc_id]


def test_repeated_windows_are_found_among_others_with_the_same_leading_bits(spark, monkeypatch):
    monkeypatch.setattr(quality_rules, "PLACE_BITS", 60)  # leaves 4 bits of a hash
    rng = random.Random(11)
    texts = [" ".join(rng.choice("abcdefgh") for _ in range(150)) for _ in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for row in quality_rules.text_statistics(docs).collect():
        assert row.n_repeat_words == _statistics(texts[row.doc_id])[-1]


def test_quality_rules_reject_unlike_trusted_text(spark):
    rng = random.Random(10)
    common = [f"common{i}" for i in range(40)]

    def text(mark):
        return " ".join(rng.choice(common) + mark + (str(rng.random()) if i % 3 == 0 else "") for i in range(120))

    rows = [(i, text("" if i % 5 else "&&&"), "x") for i in range(200)] + [(None, text(""), "x"), (900, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    trusted = spark.createDataFrame([(i,) for i in range(100) if i % 5] + [(None,), (3,)], "doc_id long")
    judged = quality_rules.judge_quality(docs, docs, trusted)
    kept = {r.doc_id for r in judged.where("kept").collect()}
    assert kept == {i for i in range(200) if i % 5} | {None}
    assert quality_rules.judge_quality(docs.limit(0), docs.limit(0), trusted).count() == 0


def test_quality_rules_keep_clean_text_with_many_unlabelled_copies(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = queries.table(spark, folder, "documents").select("doc_id", "text")
    good = queries.table(spark, folder, "labels").where("quality = 1").select("doc_id")
    chosen = docs.join(good, "doc_id").where(F.size(F.split("text", " ")).between(150, 300)).orderBy("doc_id").limit(3)
    texts = [r.text for r in chosen.collect()]
    # Whole copies, and the same texts as passages between made-up words of their own.
    copies = [(-1 - i, texts[i % 3] if i % 2 else f"first{i} {texts[i % 3]} last{i}") for i in range(120)]
    corpus = docs.where(~F.col("text").isin(texts)).union(spark.createDataFrame(copies, docs.schema))
    judged = quality_rules.judge_quality(corpus, corpus, good)
    assert judged.where("doc_id < 0 and kept").count() == len(copies)


def test_languages_of_held_out_documents(spark, data_root):
    found = queries.document_languages(spark, os.path.join(data_root, "sf0.01"))
    truth = queries.table(spark, os.path.join(data_root, "sf0.01"), "documents").select("doc_id", "lang")
    held_out = found.where("held_out").join(truth, "doc_id")
    assert held_out.where("lang = lang_pred").count() >= 0.95 * held_out.count()
    assert found.where("score < 0 or score > 1").count() == 0


def test_languages_of_odd_texts():
    model = language.train_model([("der und die das nicht " * 5, "de"), ("the and of with that " * 5, "en")])
    names, values = language.predict(model, [None, "", "12 !!", "the and that " * 2000, "nicht das und die", "x"])
    assert names[:5] == ["und", "und", "und", "en", "de"] and values[:3] == [0, 0, 0]
    assert language.predict(None, ["text"]) == (["und"], [0.0])
    assert language.train_model([]) is None


def test_texts_in_several_languages_are_recognised(spark):
    model = language.train_model([(words * 5, name) for words, name in (
        ("der und die das nicht ", "de"), ("the and of with that ", "en"), ("que los una para ", "es"))])
    mixed = "der und die das nicht " * 30 + "the and of with that " * 30 + "que los una para " * 36
    assert language.predict(model, [mixed])[1][0] < 0.5
    docs = spark.createDataFrame([(1, mixed, 5), (2, None, 5), (3, "12 !!", 5), (None, "the and that " * 9, None)],
                                 "doc_id long, text string, score int")
    kept = language.keep_identified(docs, model)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, None}
    assert language.keep_identified(docs, None).count() == 0


def test_unknown_languages_and_random_letters_are_rejected(spark, data_root):
    docs = queries.table(spark, os.path.join(data_root, "sf0.01"), "documents")
    model = language.learn_languages(docs)
    known = [r.text for r in docs.where("length(text) > 400").orderBy("doc_id").limit(60).collect()]
    rng = random.Random(3)
    # Made-up texts: random letters, and repeated words of Finnish and Russian.
    noise = [" ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 9))) for _ in range(60))
             for _ in range(20)]
    foreign = ["kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan " * 7,
               "все люди рождаются свободными и равными в своем достоинстве и правах " * 6]
    assert not any(language.recognised(model, noise + foreign))
    several = ["\n".join(rng.sample(known, 4)) for _ in range(20)]
    assert all(language.recognised(model, known + several + ["\n\n12 345 " * 50 + text for text in known]))


def test_copies_of_a_text_are_learned_once(spark, monkeypatch):
    rows = [("one text in many rows", "en")] * 40 + [("ein anderer Text", "de"), (None, "de"), ("no language", None)]
    monkeypatch.setattr(language, "train_model", lambda examples: examples)
    labelled = spark.createDataFrame(rows, "text string, lang string")
    assert language.learn_languages(labelled) == [("ein anderer Text", "de"), ("one text in many rows", "en")]


def test_quality_stage_keeps_columns_named_like_statistics(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = queries.table(spark, folder, "documents")
    extra = ["word_hashes", "pair_hashes", "n_words", "ratio", "kept", "_words", "_text", "trusted"]
    more = docs.withColumns({name: F.concat(F.lit(name), F.col("doc_id")) for name in extra})
    kept = corpus_pipeline.keep_good_quality(spark, more, folder)
    assert kept.columns == more.columns
    rows = kept.collect()
    assert all(r[name] == f"{name}{r.doc_id}" for r in rows for name in extra)
    assert {r.doc_id for r in rows} == {r.doc_id for r in corpus_pipeline.keep_good_quality(spark, docs, folder).collect()}


def test_gradients_of_the_recurrent_network():
    model = language.new_model(["a", "b"], seed=3)
    for name in ("embedding", "output", "output_bias"):
        setattr(model, name, getattr(model, name).astype(float))
    rng = np.random.default_rng(4)
    texts, labels = rng.integers(0, 256, (5, 3)).astype(np.uint8), np.array([0, 1, 1])

    def loss():
        scores = language.position_scores(model, texts)
        return -np.log(scores[:, labels, np.arange(3)]).mean()

    for weights, gradient in zip(model.parameters(), language._gradients(model, texts, labels)):
        place = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        before = weights[place]
        weights[place] = before + 1e-2
        above = loss()
        weights[place] = before - 1e-2
        slope = (above - loss()) / 2e-2
        weights[place] = before
        assert abs(slope - gradient[place]) < 0.05 * abs(slope) + 1e-3


def test_quality_scores_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    found = queries.document_quality_scores(spark, folder)
    held_out = found.where("held_out").join(queries.table(spark, folder, "labels"), "doc_id")
    assert held_out.where("quality = predicted").count() >= 0.85 * held_out.count()
    assert found.where("score < 0 or score > 1 or score is null").count() == 0


def test_long_and_empty_texts_get_a_quality_score():
    rng = random.Random(11)
    good = [" ".join(rng.choice(["plain", "words", "only"]) for _ in range(60)) for _ in range(40)]
    model = quality_model.train_model([(t, 1) for t in good] + [(t.replace(" ", "$$$ "), 0) for t in good])
    plain, marked, empty, null = quality_model.scores(model, [good[0] * 500, good[0].replace(" ", "$$$ ") * 500, "", None])
    assert plain > 0.5 > marked and empty == null and 0 <= empty <= 1
    assert quality_model.scores(quality_model.train_model([]), ["x"])[0] == 0.5


def test_archives_return_every_page(spark, workdir):
    # A payload that holds a whole record of its own, copies on both sides of the size limit, and odd rows.
    inner = "WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    pages = [(i, f"http://a/{i}", h) for i, h in enumerate(
        [inner * 3, "x" * 999, "x" * 999, "é" * 500, "é" * 500, "é" * 500, "", None, "y" * 9000 + inner, "\r\n\r\n"])]
    pages += [(20, None, "null url"), (21, "http://a/\r\nb", "line break")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_pages(frame.repartition(2), f"{workdir}/archive")
    for block_bytes in (300, 4096, 8 << 20):
        found = {r.page_id: r for r in warc.read_records(spark, f"{workdir}/archive", block_bytes).collect()}
        assert len(found) == len(pages)
        for page, _, html in pages:
            payload, row = (html or "").encode(), found[page]
            refers = 5 if page in (3, 4) else None
            assert (row.payload_bytes, row.payload_digest, row.refers_to) == \
                (len(payload), hashlib.sha1(payload).hexdigest(), refers)
            assert row.record_type == ("revisit" if refers else "response")
            assert row.payload == (None if refers else payload)
    warc.write_pages(frame.limit(0), f"{workdir}/empty")
    assert warc.read_records(spark, f"{workdir}/empty").count() == 0


def test_archives_return_pages_with_very_long_urls(spark, workdir):
    # Made-up data: URLs, longer than what is read beyond a block at first; the file starts with one.
    pages = [(i, "data:text/plain," + "x" * (200_000 + i) if i % 3 == 0 else f"http://a/{i}", f"page {i}") for i in range(8)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_pages(frame.coalesce(1), f"{workdir}/archive")
    for block_bytes in (5000, 150_000, 8 << 20):
        found = warc.read_records(spark, f"{workdir}/archive", block_bytes).collect()
        assert sorted((r.page_id, r.url, r.payload.decode()) for r in found) == pages


def test_url_parts_and_rules(spark):
    rows = [("http://A.Example.ORG/es/1?x#y", "a.example.org", "/es/1", "example.org/es/"),
            ("https://example.org", "example.org", "", None), ("http://notexample.org/es/", "notexample.org", "/es/", "org/"),
            ("x://b.com/fr/a://c", "b.com", "/fr/a://c", "com/fr/"), ("b.com/de/", "", "", None), (None, "", "", None),
            ("http://b.com/de/?q=1&r=2", "b.com", "/de/", "com/de/"), ("http://b.com?/de/", "b.com", "", None)]
    pages = spark.createDataFrame([(i, r[0], "x") for i, r in enumerate(rows)], "page_id long, url string, host string")
    found = url_filter.filter_urls(pages, queries.URL_RULES).collect()
    for row in found:
        assert (row.host, row.path, row.rule) == rows[row.page_id][1:], rows[row.page_id]
        assert row.verdict in ("allow", "block") and row.verdict == queries.URL_RULES.get(row.rule, row.verdict)
    assert len(found) == len(rows)
    assert url_filter.filter_urls(pages.limit(0), queries.URL_RULES).count() == 0


def test_trees_learn_how_blocked_urls_are_written(spark):
    rng = random.Random(12)

    def url(host, bad):
        return f"http://{host}/" + ("a-1/" + "9" * rng.randint(8, 20) + "?a=1&b=2&c=3" if bad else "en/page")

    rows = [(i, url("good.net" if i % 2 else "bad.net", i % 2 == 0)) for i in range(200)]
    rows += [(1000 + i, url("new.info", i % 2 == 0)) for i in range(50)]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    found = url_filter.filter_urls(pages, {"good.net/": "allow", "bad.net/": "block"})
    assert {r.page_id % 2 == 0 for r in found.where("page_id >= 1000 and verdict = 'block'").collect()} == {True}
    assert found.where("page_id >= 1000 and verdict = 'block'").count() == 25


def test_pipeline_keeps_clean_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = queries.table(spark, folder, "documents")
    pieces = corpus_pipeline.run(spark, folder)
    kept = {r.doc_id for r in pieces.select("doc_id").distinct().collect()}
    judged = quality_rules.judge_quality(docs, docs, queries.table(spark, folder, "labels").where("quality = 1"))
    assert kept <= {r.doc_id for r in judged.where("kept").collect()}
    assert len(kept) > 0.6 * docs.count()
    assert pieces.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 1024").count() == 0
