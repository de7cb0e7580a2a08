"""Batch word splitting and cached tokenization match slower reference implementations."""

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from closebook.llm.corpus import drop_documents, select_texts
from closebook.llm.tokenizing import TextEncoder, Tokens, WordEncoder, vocabulary_path
from closebook.llm.words import LOWER_ALPHANUMERIC, LOWER_NON_SPACE, NON_SPACE, Words
from closebook.llm.worker_memory import get_or_create_cached, task_memory
from closebook.llm.workers import BATCH_BYTES, map_batches, slice_text_batches
from tests.comparison import sort_rows, collect_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    split_words,
)

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　aZsé字1.,'-!<́￿",
    "  ",
    "'s",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(), max_size=6
)


def as_lists(tokens: Tokens) -> list[list[int]]:
    return [
        tokens.ids[start:end].tolist()
        for start, end in zip(tokens.bounds, tokens.bounds[1:])
    ]


@given(TEXTS)
@settings(deadline=None)
def test_word_splitting_matches_regex(texts):
    for alphabet, options in [
        (NON_SPACE, {"lower": False}),
        (LOWER_NON_SPACE, {}),
        (LOWER_ALPHANUMERIC, {"pattern": r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"}),
    ]:
        words = Words.split(pa.array(["cut off", *texts])[1:], alphabet)
        indices, dictionary = words.encoded()
        decoded = dictionary.take(indices).to_pylist()
        actual = [
            decoded[start:end] for start, end in zip(words.bounds, words.bounds[1:])
        ]
        assert actual == [split_words(text, **options) for text in texts]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_ids_match_tokenizer_with_small_cache(name):
    encoder = TextEncoder(vocabulary_path(name), remembered_words=31)
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    assert encoder.cuts_texts

    def assert_matches_tokenizer(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert as_lists(encoder.encode(pa.array(texts, pa.string()))) == expected

    assert_matches_tokenizer(EDGE_CASE_TEXTS[1:])
    settings(deadline=None, max_examples=400)(given(TEXTS)(assert_matches_tokenizer))()


def test_encodes_whole_texts_when_tokenizer_does_not_support_splitting(tmp_path):
    tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "prefixing.json"))
    encoder = TextEncoder(str(tmp_path / "prefixing.json"))
    text = "one, two\nthree"
    assert not encoder.cuts_texts
    assert as_lists(encoder.encode(pa.array([text]))) == [tokenizer.encode(text).ids]


def test_byte_fallback_applies_only_to_out_of_vocabulary_characters():
    words = ["plain", "𓀀𓀁"]
    path = vocabulary_path("piece_bpe_32k.model")
    expected = sentencepiece.SentencePieceProcessor(model_file=path).encode(words)
    assert as_lists(WordEncoder(path).encode(pa.array(words))) == expected
    for name in ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken"):
        encoder = WordEncoder(vocabulary_path(name))
        known_ids, oov_ids = as_lists(encoder.encode(pa.array(words)))
        assert (
            not encoder.is_fallback[known_ids].any()
            and encoder.is_fallback[oov_ids[1:]].all()
        )


def test_batch_slicing_preserves_texts_and_order():
    batch = pa.record_batch({"text": ["", "a" * 7, "b" * 30, "", "c", "d" * 9, ""]})
    slices = list(slice_text_batches([batch, batch[:0]], limit=10))
    assert len(slices) > 2 and pa.Table.from_batches(slices).equals(pa.table(batch))


def test_map_batches_limits_batch_size_in_bytes(spark):
    def get_batch_sizes(batches):
        yield {"bytes": [batch.nbytes for batch in batches]}

    texts_df = (
        spark.newSession()
        .range(0, 2000, numPartitions=1)
        .select(F.repeat(F.lit("x"), 10_000))
    )
    assert (
        max(collect_rows(map_batches(texts_df, get_batch_sizes, "bytes bigint")))[0]
        < 1.1 * BATCH_BYTES
    )


def test_worker_cache_evicts_entries_unused_by_a_task():
    def run_task(uses_cache: bool) -> object:
        with task_memory():
            return get_or_create_cached(object) if uses_cache else None

    first, second, _, after_eviction = map(run_task, [True, True, False, True])
    assert first is second and after_eviction is not first


def test_drop_documents_matches_on_both_id_and_text(spark, spark_without_broadcasts):
    for session in (spark, spark_without_broadcasts):
        docs = make_documents_df(session, [*EDGE_CASE_ROWS, (0, EDGE_CASE_ROWS[-6][1])])
        to_drop_df = select_texts(docs).filter(
            F.col("doc_id").isNull() | (F.col("text") == EDGE_CASE_ROWS[-3][1])
        )
        remaining_df = drop_documents(docs, to_drop_df)
        expected = [
            *EDGE_CASE_ROWS[:-6],
            *EDGE_CASE_ROWS[-5:-3],
            *EDGE_CASE_ROWS[-2:],
            (0, EDGE_CASE_ROWS[-6][1]),
        ]
        assert remaining_df.columns == docs.columns
        assert collect_rows(remaining_df, "doc_id", "text") == sort_rows(expected)
