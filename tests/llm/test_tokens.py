"""Token ids and counts against the public libraries."""

import os
import random

import pytest
import sentencepiece
import tiktoken

from errorscope.llm import byte_bpe, token_counts
from tests.llm.helpers import TEXTS, documents

FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(1)
    odd = ["▁a▁ ▁b", "<s> a </s>", "a\x00b\x1c\x85", "ab" * 3000, "a" * 999, "<|endoftext|>", " ", "x" + " " * 40 + "y", "\r\n\n a"]
    return TEXTS + odd + ["".join(draw.choice(" ab▁\n\t'sé1　 日😀½²") for _ in range(draw.randrange(60))) for _ in range(500)]


def test_ids_and_round_trip(spark, texts):
    with open(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = byte_bpe.read_ranks(f.read())
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = byte_bpe.decode(byte_bpe.encode(documents(spark, texts))).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r["doc_id"]] or ""
        assert r["ids"] == library.encode_ordinary(text)
        assert bytes(r["content"]) == text.encode()


def test_counts(spark, texts):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    rows = token_counts.count_tokens(documents(spark, texts)).collect()
    assert {r["doc_id"]: (r["n_tokens"], r["n_bytes"]) for r in rows} == {
        i: (len(library.encode(t or "")), len((t or "").encode())) for i, t in enumerate(texts)}


def test_empty_table(spark):
    none = documents(spark).limit(0)
    assert byte_bpe.decode(byte_bpe.encode(none)).count() == token_counts.count_tokens(none).count() == 0
