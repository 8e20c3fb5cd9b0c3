"""Test that token files round-trip exactly and match full-text encoding by the tokenizers library."""

import os
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from slopewise.llm import direct_codes
from slopewise.llm.direct_codes import DirectCodes
from slopewise.llm.jobs import TOKENIZER_FILE, token_files
from slopewise.llm.token_store import write_tokens
from slopewise.llm.tokenizing import BatchTokenizer
from tests.llm.texts import EDGE_CASE_ROWS, sort_rows, read_document_rows

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,'!a1é😀\x00\x1c\x85\xa0\u2003\u3000<",
    "  ",
    "\n\n",
    "'s",
    "'ll",
    "Word",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def encode_with_eos(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_batch_encoding_matches_full_text_encoding(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    reference_tokenizer = Tokenizer.from_file(path)
    batch_tokenizer = BatchTokenizer(Tokenizer.from_file(path))

    @settings(max_examples=400, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=40).map("".join)
            | st.text(),
            min_size=1,
            max_size=6,
        )
    )
    def assert_matches_reference(texts):
        ids, counts = batch_tokenizer.encode(pa.array(["skipped", *texts])[1:], 2)
        actual = [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])]
        assert actual == [encode_with_eos(reference_tokenizer, text) for text in texts]

    assert_matches_reference()


@pytest.mark.parametrize("chunk_bits", [(8, 4), (1,), (2, 8), (8,)])
@pytest.mark.parametrize("count", [0, 1, 512, 513, 200_000])
def test_random_access_reads_bounded_number_of_bytes(chunk_bits, count):
    ids = (np.random.default_rng(count).zipf(1.05, count) % 300_000).astype(np.uint32)
    data = direct_codes.encode(ids, chunk_bits)
    read_sizes = []
    codes = DirectCodes(
        lambda offset, length: read_sizes.append(length)
        or data[offset : offset + length]
    )
    assert len(codes) == count and codes.decode().tolist() == ids.tolist()
    for position in range(count - 1, -1, -(count // 300 + 1)):
        read_sizes.clear()
        assert codes[position] == ids[position]
        assert (
            max(read_sizes) <= 64 and len(read_sizes) <= 3 * 17 // min(chunk_bits) + 3
        )
    with pytest.raises(IndexError):
        codes[count]


def test_sample_token_files_contain_all_documents_in_order(
    spark, sample_dir, tokenizer_file, tmp_path
):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    rows = sorted(read_document_rows(sample_dir))
    ids = [np.array(encode_with_eos(tokenizer, text), "<u4") for _, text, _ in rows]
    offsets = [0, *accumulate(map(len, ids))]
    expected = [
        (row[0], offset, len(tokens), zlib.crc32(tokens))
        for row, offset, tokens in zip(rows, offsets, ids)
    ]
    assert sort_rows(token_files(spark, sample_dir, f"{tmp_path}/out")) == sort_rows(
        expected
    )
    assert (
        sum(file.stat().st_size for file in tmp_path.glob("out/tokens/*.dac"))
        < 1.5 * offsets[-1]
    )


def test_edge_case_rows_round_trip_and_support_random_access(
    odd_documents, tokenizer_file, as_if_large, tmp_path
):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    store = write_tokens(
        odd_documents, f"{tmp_path}/with space", tokenizer_file, 2, segment_bytes=1000
    )
    # Simulate a partial file left by a task attempt on a lost executor.
    (tmp_path / "with space/tokens/part-000000-0.dac").write_bytes(b"cut off")
    rows = store.documents().orderBy("start").collect()
    ids = [np.frombuffer(row.ids, "<u4").tolist() for row in rows]
    expected = [
        (doc_id, encode_with_eos(tokenizer, text)) for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert sort_rows(zip((row.doc_id for row in rows), ids)) == sort_rows(expected)
    assert [row.doc_id for row in rows] == [None] * 3 + sorted(
        row[0] for row in EDGE_CASE_ROWS if row[0] is not None
    )
    assert [row.start for row in rows] == [0, *accumulate(map(len, ids[:-1]))]

    stream = [token for tokens in ids for token in tokens]
    positions = [*range(0, len(stream), 997), len(stream) - 1]
    assert store.tokens_at(positions) == [stream[position] for position in positions]
    with pytest.raises(IndexError):
        store.tokens_at([len(stream)])


def test_empty_input_writes_empty_store_that_cannot_be_overwritten(
    no_documents, tokenizer_file, tmp_path
):
    assert (
        write_tokens(no_documents, f"{tmp_path}/out", tokenizer_file, 2)
        .documents()
        .count()
        == 0
    )
    with pytest.raises(FileExistsError):
        write_tokens(no_documents, f"{tmp_path}/out", tokenizer_file, 2)
