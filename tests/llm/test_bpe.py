import base64
import os
import random
from collections import Counter
from itertools import product
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_intact,
    get_physical_plan,
    random_text,
    sha256,
)
from tests.support import rows_of, read_table_rows
from tiffin.llm import queries
from tiffin.llm.bpe import Codec, Vocabulary, decode_documents, encode_documents


def make_reference_encoder(vocabulary: Vocabulary):
    """An encoder that replays the merges."""
    ranks = vocabulary.ranks()
    return tiktoken.Encoding(
        "merging", pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.read(Path(os.environ["TOKENIZER_DIR"], queries.RANK_FILE))


@pytest.fixture(scope="module")
def codec(vocabulary) -> Codec:
    return Codec(vocabulary)


@pytest.fixture(scope="module")
def expected(vocabulary):
    return make_reference_encoder(vocabulary)


@settings(max_examples=400, deadline=None, database=None)
@given(text=st.text() | st.text("ab' \n\t\x1c\x85 sé1٣\0🍜"))
def test_any_text_is_encoded_as_by_merging_and_comes_back(codec, expected, text):
    texts = [text.encode(), b"", text[::-1].encode()]
    id_lists = codec.encode(texts)
    assert id_lists.to_pylist() == [expected(text), [], expected(text[::-1])]
    assert codec.decode(id_lists).to_pylist() == texts


def test_letters_of_every_script_are_split_alike(codec, expected):
    codes = [*range(0xD800), *range(0xE000, 0x40000, 7)]
    text = "".join(f"{chr(code)}'s " for code in codes)
    assert codec.encode([text.encode()]).to_pylist() == [expected(text)]


@pytest.mark.parametrize("seed", range(20))
def test_vocabularies_with_unreachable_tokens_and_shuffled_ranks(seed):
    draw = random.Random(seed)
    runs = [
        bytes(run) for length in range(2, 6) for run in product(b"ab", repeat=length)
    ]
    tokens = [bytes([byte]) for byte in range(256)] + draw.sample(runs, 30)
    lines = (
        b"%s %d" % (base64.b64encode(token), rank) for rank, token in enumerate(tokens)
    )
    vocabulary = Vocabulary(b"\n".join(lines))
    codec = Codec(vocabulary)
    expected = make_reference_encoder(vocabulary)
    for _ in range(200):
        text = "".join(draw.choices("ab", k=draw.randrange(30)))
        assert codec.encode([text.encode()]).to_pylist() == [expected(text)]


@pytest.mark.parametrize("unit", ["a", "ab", " ", "-=", "1", "thethereth"])
def test_work_on_one_endless_piece_grows_with_its_length(codec, expected, unit):
    def checks(repeats: int) -> int:
        before = sum(codec._compatible.cache_info()[:2])
        assert codec.encode([unit.encode() * repeats]).to_pylist() == [
            expected(unit * repeats)
        ]
        return sum(codec._compatible.cache_info()[:2]) - before

    assert checks(8000) < 9 * checks(1000)


def test_forgetting_pieces_and_splitting_in_parts_change_nothing(
    codec, expected, monkeypatch
):
    for limit in (
        "_REMEMBERED_PIECE_BYTES",
        "_TEXT_BYTES_PER_BATCH",
        "_PIECES_PER_ARRAY",
    ):
        monkeypatch.setattr(f"tiffin.llm.bpe.{limit}", 7)
    for text in random_text(1, 40), random_text(2, 40), "", random_text(1, 60):
        assert codec.encode([text.encode()]).to_pylist() == [expected(text)]


def test_bytes_that_are_not_utf8_come_back(codec):
    # Deliberately corrupted text.
    text = b"caf\xe9 \xff\xfe\xed\xa0\x80 end\xc3"
    assert codec.decode(codec.encode([text])).to_pylist() == [text]


def test_the_corpus(spark, corpus, expected):
    wanted = []
    for row in read_table_rows(corpus, "documents"):
        ids = expected(row["text"])
        digests = sha256(",".join(map(str, ids))), sha256(row["text"])
        wanted.append((row["doc_id"], len(ids), *digests))
    assert sorted(queries.token_round_trip(spark, corpus).collect()) == sorted(wanted)


def test_odd_rows_make_the_round_trip_without_a_shuffle(odd_documents, vocabulary):
    stale = odd_documents.withColumns({"token_ids": lit("stale"), "decoded": lit(0)})
    decoded = decode_documents(encode_documents(stale, vocabulary), vocabulary)
    rows = rows_of(decoded)
    assert Counter((row["doc_id"], row["decoded"].decode()) for row in rows) == Counter(
        (doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS
    )
    assert_conflicting_columns_intact(rows)
    assert "Exchange" not in get_physical_plan(decoded)


def test_unknown_ids_decode_to_null(spark, vocabulary):
    lists = [[0, 1], [], None, [0, None], [-1], [10**6]]
    encoded = spark.createDataFrame([(ids,) for ids in lists], "token_ids array<int>")
    decoded = [row.decoded for row in decode_documents(encoded, vocabulary).collect()]
    assert decoded == [b'!"', b"", None, None, None, None]


def test_no_documents_give_no_tokens(no_documents, vocabulary):
    assert encode_documents(no_documents, vocabulary, also_decode=True).isEmpty()
