"""The whole corpus pipeline on documents made up for the test."""

import random

import corpus_pipeline
from errorscope.llm import byte_bpe

WORDS = {"en": "the of and house river to walk green with some water stone from hill".split(),
         "de": "der und die haus fluss zu gehen grün mit etwas wasser stein von hügel".split()}
LINE = "this very line stands in many documents"


def made_up_documents():
    draw = random.Random(8)
    say = lambda lang, n: " ".join(draw.choice(WORDS[lang]) + str(draw.randrange(30)) for _ in range(n))
    rows = [(i, say(("en", "de")[i % 2], 80), ("en", "de")[i % 2]) for i in range(60)]
    rows += [(60 + i, say("en", 70) + "\n" + LINE, None) for i in range(5)]
    rows += [(70, rows[0][1], "en"), (71, rows[2][1] + " end", "en"), (72, None, "en"), (73, "", "de"), (74, "12 34 !!", None)]
    passage = say("en", 30)
    return rows + [(75, say("en", 40) + " " + passage + " " + say("en", 40), "en")], passage


def test_stages_one_after_another(spark, tmp_path):
    rows, passage = made_up_documents()
    docs = spark.createDataFrame([(i, t, lang, "made up", len(t or "")) for i, t, lang in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("item", passage)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    english = corpus_pipeline.known_language(spark, docs, str(tmp_path), ["en"])
    assert english.columns == docs.columns and {r["lang"] for r in english.collect()} == {"en"}
    assert {r["doc_id"] for r in english.collect()} == {i for i, t, lang in rows if t and (i in range(60, 65) or lang == "en")}
    encoded = corpus_pipeline.run(spark, str(tmp_path))
    texts = {r["doc_id"]: bytes(r["content"]).decode() for r in byte_bpe.decode(encoded).collect()}
    assert set(texts) == {*range(65)}  # neither copies nor the leaked passage nor texts in no language
    assert [i for i, t in texts.items() if LINE in t] == [64]
    assert all(texts[i] == rows[i][1] for i in range(60))


def test_without_documents(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
