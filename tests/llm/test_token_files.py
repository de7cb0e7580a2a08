"""Token IDs round-trip losslessly through the Simple-8b codec and token files."""

from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from closebook.llm.queries import token_file_checksums
from closebook.llm.simple8b import BLOCK_IDS, SLOTS, WIDTHS, PackedIds
from closebook.llm.token_files import parse_segment, read_token_files, write_token_files
from closebook.llm.tokenizing import vocabulary_path
from tests.comparison import sort_rows, collect_rows
from tests.llm.samples import EDGE_CASE_ROWS, make_documents_df

# Runs of token IDs, each described by a (length, bit width) pair.
SEGMENTS = st.lists(
    st.tuples(st.integers(0, 900) | st.integers(0, 3), st.integers(0, 32)), max_size=9
)


def encoded(rows) -> list[tuple]:
    tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    offset = 0
    result = []
    for doc_id, text in sort_rows(rows):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        result.append((doc_id, offset, len(ids), np.array(ids, "<u4").tobytes()))
        offset += len(ids)
    return result


@given(SEGMENTS, st.integers(0, 4000), st.integers(0, 4000))
@settings(deadline=None, max_examples=200)
def test_codec_round_trips_full_sequence_and_slices(segments, start, end):
    rng = np.random.default_rng(0)
    parts = [rng.integers(0, 1 << bit_width, length) for length, bit_width in segments]
    ids = np.concatenate([[], *parts, [2**32 - 1] * (start % 2)]).astype(np.uint32)
    packed = PackedIds.from_bytes(PackedIds.encode(ids).to_bytes())
    assert np.array_equal(packed.decode(), ids)
    assert np.array_equal(packed.decode(start, end), ids[start:end])


@pytest.mark.parametrize("selector", [0, *range(3, 16)])
def test_packs_maximum_ids_per_word_for_bit_width(selector):
    max_id = max(2 ** min(int(WIDTHS[selector]), 32) - 2, 0)
    packed = PackedIds.encode(np.full(BLOCK_IDS, max_id, np.uint32))
    if selector < 15:
        assert packed.words[0] >> 60 == selector
    assert len(packed.words) <= -(-BLOCK_IDS // SLOTS[selector])


def test_outlier_id_is_escaped_without_increasing_bit_width():
    packed = PackedIds.encode(np.array([9] * 7 + [50_000] + [9] * 7, np.uint32))
    assert packed.words.tolist() == [0x5_9999999_F_9999999]
    assert packed.escapes.tolist() == [50_000]


def test_edge_cases_round_trip_in_order_and_orphan_files_are_ignored(spark, tmp_path):
    output_dir = tmp_path / "with space"
    write_token_files(
        make_documents_df(spark, EDGE_CASE_ROWS),
        str(output_dir),
        vocabulary_path("byte_bpe_50k.json"),
        2,
    )
    files = sorted(output_dir.glob("*.s8b"))
    doc_index = np.concatenate([parse_segment(file.read_bytes())[0] for file in files])
    assert len(files) > 1
    assert doc_index["doc_id"][1:].tolist() == sorted(
        i for i, _ in EDGE_CASE_ROWS if i is not None
    )

    # Simulate the truncated file a task leaves behind when its executor is lost mid-write.
    (output_dir / "part-000000-lost.s8b").write_bytes(files[0].read_bytes()[:-8])
    with pytest.raises(ValueError, match="Not a whole segment"):
        parse_segment((output_dir / "part-000000-lost.s8b").read_bytes())
    assert collect_rows(read_token_files(spark, str(output_dir))) == encoded(
        EDGE_CASE_ROWS
    )


def test_empty_input_writes_empty_index(spark, tmp_path):
    write_token_files(
        make_documents_df(spark, []),
        str(tmp_path),
        vocabulary_path("byte_bpe_50k.json"),
        2,
    )
    assert read_token_files(spark, str(tmp_path)).isEmpty()


def test_sample_corpus_checksums_match_reference_tokenizer(spark, sample_data):
    rows = collect_rows(
        pq.read_table(sample_data / "sf0.01/documents.parquet"), "doc_id", "text"
    )
    expected = [(*row[:3], crc32(row[3])) for row in encoded(rows)]
    assert (
        collect_rows(token_file_checksums(spark, str(sample_data / "sf0.01")))
        == expected
    )
