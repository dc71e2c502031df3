"""Aligned tokens against the public libraries and a plain walk along both sides."""

import os
import random
from collections import Counter

import pytest
import sentencepiece
import tokenizers

from errorscope.llm.token_alignment import align_tokens, link_support
from tests.llm.helpers import TEXTS, documents

FOLDER = os.environ["TOKENIZER_DIR"]


def libraries():
    first = tokenizers.Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    return first, second


def spelled_pieces(ids, model):
    return [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode() for i in ids]


def byte_values():
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def walked_groups(a, b, bytes_a, bytes_b):
    groups, i, j = [], 0, 0
    while i < len(a):
        start_i, start_j, left, right = i, j, len(bytes_a[i]), len(bytes_b[j])
        while left != right:
            if left < right:
                i += 1
                left += len(bytes_a[i])
            else:
                j += 1
                right += len(bytes_b[j])
        i, j = i + 1, j + 1
        groups.append((a[start_i:i], b[start_j:j]))
    return groups


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(4)
    odd = ["▁a▁ b", "<s> a </s> <|endoftext|> <0x41>", "a\x00b\x1c\x85c d", "ab" * 700, "x" + " " * 40 + "y", " lead", "trail ", "\r\n\n a", "  ", "日本語のテキスト 😀😀"]
    return TEXTS + odd + ["".join(draw.choice(" ab\n\t'sé1　 日😀½²the ") for _ in range(draw.randrange(60))) for _ in range(300)]


@pytest.mark.parametrize("limit", [0, 40, 1 << 20])
def test_groups_links_and_counts(spark, texts, limit):
    first, second = libraries()
    byte_of, expected, in_docs = byte_values(), [], Counter()
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False)
        bytes_a = [bytes(map(byte_of.__getitem__, t)) for t in a.tokens]
        b = second.encode(text or "")
        bytes_b = spelled_pieces(b, second)
        whole = text and b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode()
        groups = walked_groups(a.ids, b, bytes_a, bytes_b) if whole else []
        links = Counter((x, y) for g in groups for x in g[0] for y in g[1])
        in_docs.update(links.keys())
        expected.append((groups, links))
    most = Counter()
    for (x, _), n in in_docs.items():
        most[x] = max(most[x], n)
    rows = link_support(align_tokens(documents(spark, texts)), limit).collect()
    assert len(rows) == len(texts)
    for r in rows:
        groups, links = expected[r["doc_id"]]
        assert r["groups"] == ";".join(",".join(map(str, g[0])) + "|" + ",".join(map(str, g[1])) for g in groups), texts[r["doc_id"]]
        assert (r["n_a"], r["n_b"], r["n_groups"]) == (sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups))
        assert r["n_links"] == sum(links.values())
        assert r["n_best"] == sum(n for (x, y), n in links.items() if in_docs[x, y] == most[x])
        assert r["count_sum"] == sum(n * in_docs[k] for k, n in links.items())


def test_without_tokens(spark):
    assert link_support(align_tokens(documents(spark).limit(0))).count() == 0
    rows = link_support(align_tokens(documents(spark, [None, ""]))).collect()
    assert [(r["n_a"], r["n_links"], r["n_best"], r["count_sum"], r["groups"]) for r in rows] == [(0, 0, 0, 0, "")] * 2
