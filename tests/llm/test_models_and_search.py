"""Held-out accuracy of the learned models, passage search against brute force, and tool calls."""

import re
import string

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from errorscope.llm import decontamination, language_id, quality
from errorscope.llm.tool_calls import link_tool_calls
from errorscope.sources.tables import read_table
from tests.llm.helpers import BASE, LONG, TEXTS, documents


def test_language_on_held_out_documents(spark, data_dir):
    truth = read_table(spark, data_dir, "documents").select("doc_id", "lang")
    rows = language_id.language_report(spark, data_dir).join(truth, "doc_id").where("held_out AND lang IS NOT NULL").collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in rows]) > 0.97


def test_language_of_odd_texts(spark):
    trees = language_id.ContextTrees({"de": [b"ein satz auf deutsch"], "en": [b"a sentence in english"]})
    found = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language_id.identify(documents(spark), trees).collect()}
    assert [found[i] for i in (0, 1, 2, 14)] == [("und", 0.0)] * 4
    assert found[10][0] == "de" and all(0 <= score <= 1 for _, score in found.values())
    none = language_id.fit(documents(spark).limit(0))
    assert {r["lang_pred"] for r in language_id.identify(documents(spark), none).collect()} == {"und"}


def test_corpus_without_language_labels_is_kept(spark, data_dir):
    docs = documents(spark).withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.known_language(spark, docs, data_dir)
    assert {r["doc_id"] for r in kept.collect()} == set(range(len(TEXTS))) - {0, 1, 2, 14}
    assert kept.columns == docs.columns


def test_languages_are_learned_from_whole_texts(spark):
    same = "1 " * 15_000
    rows = [(1, same + "ein satz auf deutsch", "de"), (2, same + "a sentence in english", "en")]
    trees = language_id.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    found = language_id.identify(documents(spark, ["ein satz", "a sentence"]), trees)
    assert {r["doc_id"]: r["lang_pred"] for r in found.collect()} == {0: "de", 1: "en"}


def test_code_lengths_sum_to_one_byte_distribution():
    trees = language_id.ContextTrees({"x": [b"abab abba"]})
    seen = trees.word_bits([b"ab", b"ba", b"zz"])[:, 0]
    assert seen[0] < seen[2] and seen[1] < seen[2]


def test_quality_on_held_out_documents(spark, data_dir):
    truth = read_table(spark, data_dir, "labels").select("doc_id", "quality")
    rows = quality.quality_report(spark, data_dir).join(truth, "doc_id").where("held_out").collect()
    assert np.mean([r["quality"] == r["predicted"] for r in rows]) > 0.95


def test_quality_gradients():
    rng = np.random.default_rng(0)
    passages = [quality.encode_passages(t.encode()) for t in ("a b c", LONG[:2000], "!!! ###")]
    model = quality.fit(passages, [1, 1, 0])
    x, doc, labels = np.concatenate(passages), np.repeat([0, 1, 2], [len(p) for p in passages]), np.array([0, 1, 1])

    def loss():
        y = model.forward(x, doc, 3)["y"]
        return -np.mean(labels * np.log(y) + (1 - labels) * np.log(1 - y))

    for name, grad in model.gradients(x, doc, labels).items():
        at = tuple(rng.integers(0, n) for n in model.params[name].shape)
        low = loss()
        model.params[name][at] += 1e-6
        assert (loss() - low) / 1e-6 == pytest.approx(grad[at], abs=1e-4)
        model.params[name][at] -= 1e-6


def test_quality_is_learned_from_whole_texts(spark):
    same = "plain words of a text " * 1_200
    docs = documents(spark, [same + "and its end " * 100, same + "#!{} " * 250]).select("doc_id", "text")
    model = quality.fit_on_sample(docs, spark.createDataFrame([(0, 1), (1, 0)], "doc_id long, quality int"))
    score = {r["doc_id"]: r["score"] for r in quality.score_quality(docs, model).collect()}
    assert score[0] > 0.9 and score[1] < 0.1


def test_quality_tells_words_apart():
    """Texts made up of the same marks and lengths of words, but of other words."""
    rng = np.random.default_rng(0)
    words = {1: b"night green apple river stone".split(), 0: b"table paper apple river stone".split()}
    texts = [(b" ".join(rng.choice(words[i % 2], 60)), i % 2) for i in range(300)]
    model = quality.fit([quality.training_passages(t) for t, _ in texts[:200]], [label for _, label in texts[:200]])
    assert all((model.score(t) >= 0.5) == label for t, label in texts[200:])


def test_quality_of_a_text_in_blocks(monkeypatch):
    model = quality.fit([quality.training_passages(t.encode()) for t in (BASE, "!!! ###")], [1, 0])
    whole = model.score(LONG.encode())
    monkeypatch.setattr(quality, "BLOCK", 2)
    assert model.score(LONG.encode()) == pytest.approx(whole, abs=0.01)
    assert 0 <= model.score(b"") <= 1


def test_scores_without_labels(spark):
    model = quality.fit_on_sample(documents(spark).select("doc_id", "text"), spark.createDataFrame([], "doc_id long, quality int"))
    assert {r["score"] for r in quality.score_quality(documents(spark), model).collect()} == {0.5}


@pytest.mark.parametrize("item_words", [decontamination.ITEM_WORDS, 20])
def test_passages(spark, monkeypatch, item_words):
    monkeypatch.setattr(decontamination, "ITEM_WORDS", item_words)
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase)))
    items = [("1", BASE[100:300]), ("2", "short TEXT"), ("3", None), ("4", " ?!"), ("5", LONG[5000:5200]), ("10", BASE[150:260])]
    texts = [*TEXTS, "x short text short text", BASE + BASE]
    found = decontamination.find_passages(documents(spark, texts), spark.createDataFrame(items, "item_id string, text string"))
    for row in found.collect():
        text, hit, ids = words(texts[row["doc_id"]]), set(), set()
        for item, passage in items:
            passage = words(passage)
            for i in range(max(len(passage) - 10, 0) + 1 if passage else 0):
                window = passage[i:i + 10]
                for j in range(len(text) - len(window) + 1):
                    if text[j] == window[0] and text[j:j + len(window)] == window:
                        hit.update(range(j, j + len(window)))
                        ids.add(item)
        assert {w for s in row["spans"] for w in range(s["first"], s["past"])} == hit
        assert (row["n_words"], row["items"]) == (len(text), sorted(ids))


def test_tool_calls(spark):
    # Chat turns made up for this test.
    calls = spark.createDataFrame([
        (1, 5, "c", "sum", '{"b":2,"a":1}', ["b"]), (1, 3, "b", "sum", '{"a":1}', ["a"]), (1, 4, "a", "sum", '{"a":"x"}', []),
        (1, 6, "d", "sum", "{", []), (1, 7, "e", "sum", '{"a":1}', ["f"]), (1, 8, "f", "sum", '{"a":1}', ["e"]), (1, 9, "g", "no", "{}", None),
        (2, 1, "a", "sum", '{"a":1}', []), (None, 1, "a", "sum", "{}", [])],
        "conv_id long, turn int, call_id string, name string, arguments string, uses array<string>")
    results = spark.createDataFrame([(1, x, f"r{x}") for x in "abcdefgz"], "conv_id long, call_id string, content string")
    schema = {"type": "object", "required": ["a"], "properties": {"a": {"type": "integer"}}}
    rows = {(r["conv_id"], r["call_id"]): r for r in link_tool_calls(calls, results, {"sum": schema}).collect()}
    assert {k: (r["level"], r["problem"]) for k, r in rows.items()} == {
        (1, "a"): (0, "$.a is not of type integer"), (1, "b"): (1, None), (1, "c"): (2, None), (1, "d"): (0, "arguments are not JSON"),
        (1, "e"): (None, "uses a call that never ends"), (1, "f"): (None, "uses a call that never ends"), (1, "g"): (0, "unknown tool"),
        (1, "z"): (None, "a result without a call"), (2, "a"): (0, "no result")}
    assert rows[1, "c"]["message"] == '{"arguments":{"a":1,"b":2},"id":"c","name":"sum","result":"rc"}'


def test_empty_tables(spark):
    none = documents(spark).limit(0)
    assert language_id.identify(none, language_id.ContextTrees({"x": [b"a"]})).count() == 0
    assert quality.score_quality(none, None).count() == 0
    assert decontamination.find_passages(none, spark.createDataFrame([], "item_id string, text string")).count() == 0
