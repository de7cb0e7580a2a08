"""Test that results survive the loss of executor-local shuffle files and cached blocks."""

import pytest

from closebook.llm import queries
from closebook.llm.corpus import read_table
from tests.comparison import assert_same_rows
from tests.test_executor_loss import lose_shuffle_files_and_cached_blocks


def chats(spark, folder):
    return queries.chat_checksums(read_table(spark, folder, "conversations"))


@pytest.mark.parametrize(
    "query",
    [
        queries.packed_sequences,
        queries.token_file_checksums,
        queries.benchmark_overlap,
        chats,
    ],
)
def test_result_is_unchanged_after_executor_storage_loss(spark, sample_data, query):
    result_df = query(spark, str(sample_data / "sf0.001"))
    expected = result_df.toArrow()
    lose_shuffle_files_and_cached_blocks(spark)
    assert_same_rows(result_df, expected)
