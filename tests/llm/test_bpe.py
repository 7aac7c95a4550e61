import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from homeground.llm import jobs
from homeground.llm.bpe import decode, encode
from homeground.llm.pair_merging import MergeTable, merge_pairs
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    sort_rows,
    generate_words,
    with_clashing_columns,
)

EDGE_CASE_BPE_TEXTS = [
    "It's WE'LL don’t 'sam ''s 3.14½ a\u00a0b\u0085c\u2003d\x1fe",
    "x<|endoftext|>y !<|startoftext|>! <|ENDOFTEXT|> a</w>",
    "aaaaaaaaaaaaa !!!!!!!!!!! hahahahaha e\u0301 \u0301 한국어 \u1112\u1161\u11ab 日本語 ǅ ſ",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY_FILE))
    )


@pytest.fixture(scope="module")
def vocabulary():
    return jobs.load_vocabulary()


def test_dataframe_encode_and_decode_match_reference_tokenizer(
    spark, library, vocabulary
):
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_BPE_TEXTS,
                " ".join(generate_words(0, 30_000)),
            ]
        ),
        (None, "one"),
        (3, "one"),
    ]
    docs = with_clashing_columns(
        spark.createDataFrame(rows, DOCS_SCHEMA).coalesce(2), "ids", "decoded"
    )
    actual = (
        decode(encode(docs, vocabulary), vocabulary)
        .select("doc_id", "ids", "decoded")
        .collect()
    )
    expected_ids = [
        (doc_id, library.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, ids, library.decode(ids, False)) for doc_id, ids in expected_ids
    )
    assert encode(docs.limit(0), vocabulary).collect() == []


def test_random_unicode_encoding_matches_reference_tokenizer(library, vocabulary):
    rng = random.Random(0)
    alphabets = [
        "ab ",
        "etaoinshr'dlu 1.",
        [*map(chr, range(0x250))],
        [*map(chr, range(0x80, 0xD800)), *" " * 9000],
    ]
    texts = [
        "".join(rng.choices(alphabet, k=60))
        for alphabet in alphabets
        for _ in range(300)
    ]
    expected = [
        encoding.ids
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == expected
    assert vocabulary.encode(pa.array(["", " "])).to_pylist() == [[], []]


def test_decode_as_text_skips_invalid_token_ids(vocabulary):
    ids = vocabulary.encode(pa.array(["Größer,  als 😀<|endoftext|>"]))[0].as_py()
    id_lists = pa.array([[-1, *ids, None, 10**6], None], pa.list_(pa.int32()))
    assert vocabulary.decode(id_lists, as_text=True).to_pylist() == [
        "größer , als 😀 <|endoftext|>",
        "",
    ]


def test_merges_lowest_rank_then_leftmost_pair_first():
    merges = MergeTable([(1, 2, 3), (0, 0, 4), (0, 1, 5), (4, 4, 6)])
    ids, offsets = merge_pairs(
        np.array([0, 1, 2, 0, 0, 0, 0, 0, 0]), np.array([0, 3, 3, 8, 9]), merges
    )
    assert (ids.tolist(), offsets.tolist()) == ([0, 3, 6, 0, 0], [0, 2, 2, 4, 5])


def test_rejects_unsupported_vocabulary_type():
    with pytest.raises(ValueError, match="word ends"):
        jobs.load_vocabulary(
            os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        )
