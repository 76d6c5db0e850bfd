import base64
import hashlib
import os
import random

import pytest
import tiktoken

from millrace.llm.byte_pairs import PATTERN, decode, encode, encoder, read_ranks, round_trip


@pytest.fixture(scope="module")
def library():
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, read_ranks().splitlines())}
    return tiktoken.Encoding("own", pat_str=PATTERN.pattern, mergeable_ranks=ranks, special_tokens={})


def odd_texts():
    rng = random.Random(3)
    signs = "abcdeE  \n\t'sreté漢字🙂\x1c\x85　 ß09²,.!|#́"
    texts = [None, "", " ", "   \n", "it's  we'll they'RE", "<|endoftext|>", "a" * 3000, "ab c" * 50, "-=" * 700]
    texts += ["".join(rng.choice(signs) for _ in range(rng.randrange(200))) for _ in range(400)]
    texts += ["".join(rng.choice("etaoinshrdlu") for _ in range(n)) for n in (15, 16, 17, 31, 64, 65, 5000)]
    return texts + [texts[4]] * 2


def test_equals_the_library(spark, library):
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, tokens int")
    for row in round_trip(docs).collect():
        text = texts[row.doc_id] or ""
        ids = library.encode_ordinary(text)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_stored_ids_decode(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(odd_texts())], "doc_id long, text string")
    decoded = decode(encode(docs)).join(docs, "doc_id")
    assert decoded.filter("decoded <> cast(coalesce(text, '') as binary)").count() == 0


def test_both_ways_to_merge_agree():
    own = encoder(read_ranks())
    rng = random.Random(8)
    pieces = ["".join(rng.choice("thequickéß ") for _ in range(rng.randrange(1, 30))).encode() for _ in range(300)]
    tokens, lengths = own.merge_rows(pieces, 64)
    assert tokens.tolist() == [t for p in pieces for t in own.merge_long(p)]
    assert lengths.sum() == len(tokens)


def test_empty_table(spark):
    assert round_trip(spark.createDataFrame([], "doc_id string, text string")).count() == 0
