"""Queries that run each operator on its full table with the production corpus settings.

A query takes a session and an input directory. Where an operator's output is large, the query
returns checksums instead, so that two runs can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.llm.chat import format_conversations
from closebook.llm.chat_digests import digest_conversations
from closebook.llm.corpus import read_table
from closebook.llm.decontamination import find_contamination
from closebook.llm.html_extraction import bootstrap_extractor, extract_main_text
from closebook.llm.language_model import LanguageModel
from closebook.llm.packing import tokenize_and_chunk, pack_pieces
from closebook.llm.quality import evaluate_quality
from closebook.llm.reply_trees import turns_to_messages
from closebook.llm.sharding import assign_shards
from closebook.llm.simhash import group_near_duplicates
from closebook.llm.token_files import read_token_files, write_token_files
from closebook.llm.tokenizing import vocabulary_path
from closebook.llm.toxicity import score_toxicity, train_toxicity
from closebook.llm.window_classifier import WindowClassifier
from closebook.operators.scratch import new_scratch_path

SEQUENCE_TOKENS = 2048
SHARDS = 40
TOXICITY_THRESHOLD = 0.3


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return packing_plan(read_table(spark, data_dir, "documents"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, with shards of near-equal byte size."""
    docs = read_table(spark, data_dir, "documents")
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    return assign_shards(docs.withColumn("text_crc32", checksum), SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a model trained on 90% of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_in_fold(0, of=10)
    model = LanguageModel.train(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_table(spark, data_dir, "pages")
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    extracted = extract_main_text(pages, bootstrap_extractor(pages))
    return extracted.select("page_id", "url", "text", n_chars, "confidence")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document passes the quality rules, with the supporting metrics."""
    results = evaluate_quality(read_table(spark, data_dir, "documents"))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    reasons = F.array_join("out_of_band", ",").alias("out_of_band")
    return results.select(
        "doc_id", *count_columns, "base_failed", "kept", "script", reasons
    )


def token_file_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files, read them back, and return a checksum of each document's token ids."""
    token_dir = new_scratch_path(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    write_token_files(docs, token_dir, vocabulary_path("byte_bpe_50k.json"), end_id=2)
    stored_tokens = read_token_files(spark, token_dir)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and near-duplicate group."""
    groups = group_near_duplicates(read_table(spark, data_dir, "documents"))
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap, with a count and checksum of the matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    scores = score_toxicity(
        read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scores.select(
        "doc_id", _is_in_fold(2, of=4).alias("held_out"), "score", predicted
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> WindowClassifier:
    """Train a toxicity classifier on the labelled documents, holding out 25% of them."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_in_fold(2, of=4))
    return train_toxicity(read_table(spark, data_dir, "documents"), labels)


def packing_plan(docs: DataFrame) -> DataFrame:
    """Pack document chunks into sequences, replacing each chunk's token ids with a checksum."""
    chunks = tokenize_and_chunk(
        docs, vocabulary_path("word_bpe_49k.json"), SEQUENCE_TOKENS, end_id=0
    )
    return pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def chat_checksums(turns: DataFrame) -> DataFrame:
    """Checksum the turns and loss-masked text recovered from each formatted conversation."""
    return digest_conversations(format_conversations(turns_to_messages(turns))).select(
        F.col("tree_id").alias("conv_id"),
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "formatted_chars",
    )


def _is_in_fold(fold: int, of: int) -> Column:
    """Check fold membership by `doc_id` hash. Null ids match every fold, so are never trained on."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % of == fold, F.lit(True)
    )
