"""Alignment of two tokenisations against a plain version that compares every pair of tokens."""

import collections
import hashlib
import os
import random

import pytest
import sentencepiece
from tokenizers import Tokenizer

from harmpulse.llm.alignment import Aligner, align_and_weigh, align_texts, read_vocabularies

# Made-up texts, among them special tokens as plain text and characters that one vocabulary changes or spells in bytes.
TEXTS = [
    None, "", " ", "one", "The theatres  were\n\nunderstaffed, weren't they? 12345 <|endoftext|> <s> </s> <0x0A>",
    "café 一二\U0001f600\U0001f600 ﬁne", "▁ marks", "one", "word " * 3000, "a\x00b\t\tc  ", "theatre theatres The theatre",
]


@pytest.fixture(scope="module")
def expected():
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")

    def groups(text):
        if not text:
            return []
        b_ids = b.encode(text)
        b_bytes = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b_ids, map(b.id_to_piece, b_ids))]
        a_ids = a.encode(" " + text, add_special_tokens=False)
        a_bytes = [len(t) for t in a_ids.tokens]  # a byte-level token has one character for each byte
        if b"".join(b_bytes) != (" " + text).encode():
            return []
        found, x, y, i, j = [([], [])], 0, 0, 0, 0
        while i < len(a_bytes) or j < len(b_bytes):
            if x <= y and i < len(a_bytes):
                found[-1][0].append(a_ids.ids[i])
                x, i = x + a_bytes[i], i + 1
            else:
                found[-1][1].append(b_ids[j])
                y, j = y + len(b_bytes[j]), j + 1
            if x == y and found[-1][0] and found[-1][1]:
                found.append(([], []))
        return found[:-1]

    own = [groups(t) for t in TEXTS]
    links = [[(p, q) for x, y in g for p in x for q in y] for g in own]
    docs = collections.Counter(pair for pairs in links for pair in set(pairs))
    most = collections.defaultdict(int)
    for (p, _), n in docs.items():
        most[p] = max(most[p], n)
    rows = {}
    for i, (g, pairs) in enumerate(zip(own, links)):
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in g)
        digest = hashlib.sha256(text.encode()).hexdigest() if g else ""
        rows[i] = (sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g), len(pairs), sum(docs[p] == most[p[0]] for p in pairs), sum(docs[p] for p in pairs), digest)
    return rows


@pytest.mark.parametrize("pairs_sent", [1 << 20, 10, 0])
def test_links_equal_a_plain_walk_over_the_tokens(spark, expected, pairs_sent):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, pairs string").repartition(3)
    found = align_and_weigh(docs, *read_vocabularies(os.environ["TOKENIZER_DIR"]), pairs_sent=pairs_sent)
    columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert {r["doc_id"]: tuple(r[c] for c in columns) for r in found.collect()} == expected
    assert expected[4][0] > 20 and expected[6] == (0, 0, 0, 0, 0, 0, "")


def test_repeated_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "one two"), (None, "one two"), (1, None)], "doc_id long, text string")
    vocabularies = read_vocabularies(os.environ["TOKENIZER_DIR"])
    assert sorted(r["count_sum"] for r in align_and_weigh(docs, *vocabularies).collect()) == [0, 4, 4]
    assert align_and_weigh(docs.where("false"), *vocabularies).count() == 0
    shown = {r["groups"] for r in align_texts(docs, *vocabularies, groups=True).collect()}
    assert len(shown) == 2 and max(shown).count(";") == 1


def test_known_words_are_not_tokenised_again():
    aligner, rng = Aligner(*read_vocabularies(os.environ["TOKENIZER_DIR"])), random.Random(4)
    parts = [" ", "  ", "\n", "\t", "\xa0", "\x1c", "a", "weren't", "é", "\u0301", "一", "12", "!", "\U0001f600"]
    for text in ("".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(2000)):  # made-up texts
        groups = [g.split("|") for g in aligner.align(text)[3].split(";")]
        ids = [[int(i) for g in groups for i in g[side].split(",")] for side in (0, 1)]
        assert ids == [aligner.a.encode_ordinary(" " + text), aligner.b.encode(text)]
    aligner.align("one two")
    aligner.a = aligner.b = None
    assert aligner.align("two one two")[2] == 3
