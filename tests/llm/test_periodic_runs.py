"""Repeated passages against a search of every period and every place."""

import hashlib
import random

from errorscope.llm.periodic_runs import collapse_repeats, repetition_report
from tests.llm.helpers import TEXTS, documents


def all_runs(words, min_length=6, min_repeats=4):
    found = []
    for q in range(1, len(words) // min_repeats + 1):
        i = 0
        while i + q < len(words):
            end = i
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end > i and end + q - i >= max(min_length, min_repeats * q):
                stretch = words[i:end + q]
                if not any(stretch[p:] == stretch[:-p] for p in range(1, q)):
                    found.append((i, len(stretch), q))
            i = max(end, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up_texts():
    draw = random.Random(3)
    texts = []
    for k in range(400):
        words = [draw.choice("abcdefgh"[:draw.randrange(1, 9)]) for _ in range(draw.randrange(60))]
        for _ in range(draw.randrange(3)):
            period = [draw.choice("abcxyz") for _ in range(draw.randrange(1, 9))]
            repeated = period * draw.randrange(3, 7) + period[:draw.randrange(len(period))]
            at = draw.randrange(len(words) + 1)
            words[at:at] = repeated
        texts.append(draw.choice(" \n\t").join(words))
    return texts


def test_runs_equal_an_exhaustive_search(spark):
    texts = TEXTS + made_up_texts() + ["a " * 5, "a " * 6, " b" * 5000, "a b " * 4, "x x " * 9, "a b a b a b a"]
    rows = {r["doc_id"]: r for r in collapse_repeats(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = all_runs(words) if len(words) < 5000 else [(0, len(words), len(set(words)))]  # the long ones repeat throughout
        assert [tuple(r) for r in rows[i]["runs"]] == runs, text
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert rows[i]["n_words"] == len(words)
        assert rows[i]["collapsed"] == " ".join(w for k, w in enumerate(words) if k not in gone)


def test_report_names_the_longest_run(spark):
    rows = {r["doc_id"]: r for r in repetition_report(documents(spark, ["z " + "a b " * 5 + "c " * 10, "one two", None])).collect()}
    first = rows[0]
    assert (first["n_runs"], first["start"], first["length"], first["period"], first["exponent_milli"]) == (2, 1, 10, 2, 5000)
    assert first["runs_sha256"] == hashlib.sha256(b"1,10,2\n11,10,1\n").hexdigest()
    assert first["collapsed_sha256"] == hashlib.sha256(b"z a b c").hexdigest()
    for i, text in (1, b"one two"), (2, b""):
        assert (rows[i]["n_runs"], rows[i]["start"], rows[i]["exponent_milli"]) == (0, None, None)
        assert rows[i]["collapsed_sha256"] == hashlib.sha256(text).hexdigest()


def test_empty_table(spark):
    assert repetition_report(documents(spark).limit(0)).count() == 0
