"""Reports of the corpus operators over a folder of tables.

Each function takes (spark, folder) and reads ``<folder>/<table>.parquet``:
documents (doc_id, text, lang), labels (doc_id, quality, toxic), pages
(page_id, url, html), conversations (conv_id, turn, role, text) and benchmark
(item_id, text).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexirank.llm import (
    chat_formatting,
    decontamination,
    html_extraction,
    language_id,
    near_duplicates,
    piece_encoding,
    quality_model,
    quality_rules,
    sharding,
    token_alignment,
    token_counts,
)
from lexirank.llm.text_statistics import text_statistics, with_features
from lexirank.session import stable

#: Curated decisions about whole sites and parts of them; the longest that fits a URL decides.
URL_RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)
MIN_WORDS = 50
MIN_QUALITY = 0.3
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
MAX_TOKENS = 2048


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(parts: int) -> Column:
    """A document's fold, from its id alone, so that it is the same in every run."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts))


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the base rules on length and repetition and the rules learned from labels, and why."""
    measured = stable(with_features(text_statistics(table(spark, folder, "documents"))))
    labels = table(spark, folder, "labels").select("doc_id", "quality")
    rules = quality_rules.learn_rules(measured.join(labels, "doc_id"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rule = quality_rules.matched_rule(rules)
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & rule.isNull()).alias("kept"), rule.alias("rule"),
    )


def encoded_documents(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Every document as piece ids, with a check that decoding gives its text back."""
    return encode_and_verify(table(spark, folder, "documents"), model_file)


def encode_and_verify(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """doc_id, pieces, n_pieces and restored: whether the decoded pieces equal the text."""
    pieces = piece_encoding.read_pieces(model_file or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    encoded = piece_encoding.encode_documents(docs, pieces)
    return encoded.select("doc_id", "pieces", F.size("pieces").alias("n_pieces"), "restored")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model that never saw a quarter of them."""
    docs = table(spark, folder, "documents")
    held_out = fold(4) == 2
    network = language_id.learn_languages(docs.filter(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language_id.language_of(network).alias("_l")).select(
        "doc_id", "held_out", F.col("_l.lang").alias("lang_pred"), F.col("_l.score").alias("score")
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    model = html_extraction.train()
    return table(spark, folder, "pages").select("page_id", "url", html_extraction.main_text(model).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, copied or paraphrased."""
    return decontamination.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, by a model that never saw the labels of a fifth of them."""
    measured = stable(with_features(text_statistics(table(spark, folder, "documents"))))
    labels = table(spark, folder, "labels").select("doc_id", "quality")
    held_out = fold(5) == 0
    model = quality_model.learn_quality(measured.filter(~held_out).join(labels, "doc_id"))
    scored = measured.select("doc_id", held_out.alias("held_out"), quality_model.quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def document_shards(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """The shard and the place in it of every document; shards have nearly equal numbers of bytes."""
    placed = sharding.assign_shards(table(spark, folder, "documents"), shards)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def formatted_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation that is no snapshot of a longer one, rendered for training."""
    return chat_formatting.format_chats(table(spark, folder, "conversations"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document, by pairs of neighbouring words."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"), words=2)


def document_token_alignments(
    spark: SparkSession, folder: str, byte_level_file: str | None = None, piece_file: str | None = None
) -> DataFrame:
    """How the tokens of a byte-level tokenizer and of a SentencePiece model line up in every document."""
    vocabularies = token_alignment.read_vocabularies(
        byte_level_file or tokenizer_file(BYTE_TOKENIZER), piece_file or tokenizer_file(PIECE_MODEL)
    )
    aligned = token_alignment.align_tokens(table(spark, folder, "documents"), vocabularies)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    # The digest stands in for the groups, so that only the links are stored for the second pass.
    kept = stable(aligned.select("doc_id", "n_a", "n_b", digest.alias("groups_sha256"), "links"))
    scored = token_alignment.score_links(kept, token_alignment.count_links(kept))
    return scored.select(
        "doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256"
    )


def document_token_counts(spark: SparkSession, folder: str, word_tokenizer: str | None = None) -> DataFrame:
    """The number of tokens of every document, and whether it exceeds a context of MAX_TOKENS."""
    counted = token_counts.count_tokens(table(spark, folder, "documents"), word_tokenizer or tokenizer_file(WORD_TOKENIZER))
    return counted.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)
