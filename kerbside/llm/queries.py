"""Queries that run each operator on its full table, given a SparkSession and a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, md5

from kerbside.llm.decontamination import flag_contamination
from kerbside.llm.language import LanguageLearner
from kerbside.llm.line_rules import clean_lines
from kerbside.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from kerbside.llm.packing import tokenize_and_chunk, pack_pieces
from kerbside.llm.quality import QualityLearner
from kerbside.llm.samples import held_out
from kerbside.llm.tables import read_documents, read_table
from kerbside.llm.token_store import read_token_store, write_token_store
from kerbside.llm.tokens import Vocabulary
from kerbside.llm.toxicity import ToxicityLearner
from kerbside.llm.warc import read_warc, write_warc
from kerbside.runtime import scratch_folder

SEQUENCE_TOKENS = 1024


def token_store_offsets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to a token store, then read back each one's offset and checksum."""
    output_dir = scratch_folder(spark, "token-store")
    vocabulary = Vocabulary.load("word_bpe_49k.json", end_id=1)
    write_token_store(read_table(spark, sf_dir, "documents"), output_dir, vocabulary)
    stored_docs = read_token_store(spark, output_dir)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, allowing a few word substitutions."""
    docs = read_documents(spark, sf_dir).select("doc_id", "text")
    return flag_contamination(docs, read_table(spark, sf_dir, "benchmark")).drop("text")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and a Jaccard threshold of 0.8."""
    return group_near_duplicates(
        read_documents(spark, sf_dir), SimilarityConfig(words=4, percent=80)
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit on the training split, then predict each document's toxicity and toxic spans."""
    docs = read_table(spark, sf_dir, "documents")
    labels = read_table(spark, sf_dir, "labels")
    model = ToxicityLearner().fit(docs, labels.filter(~held_out()))
    return model.transform(_read_texts_with_holdout_flag(spark, sf_dir)).drop("text")


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and checksum."""
    vocabulary = Vocabulary.load("byte_bpe_50k.json", end_id=2)
    pieces = tokenize_and_chunk(
        read_documents(spark, sf_dir), vocabulary, SEQUENCE_TOKENS
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def line_rule_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return line-cleaning statistics and filter flags for each document."""
    return clean_lines(read_documents(spark, sf_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "n_navigation_lines", "n_boilerplate_lines"),
        *(
            "n_punctuation_lines",
            "removed_chars",
            md5("clean_text").alias("clean_text_md5"),
        ),
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages as WARC, then read back each record's metadata."""
    output_dir = scratch_folder(spark, "warc")
    write_warc(read_table(spark, sf_dir, "pages"), output_dir)
    records = read_warc(spark, output_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit on the training split, then predict each document's language."""
    model = LanguageLearner().fit(
        read_table(spark, sf_dir, "documents").filter(~held_out())
    )
    return model.transform(_read_texts_with_holdout_flag(spark, sf_dir)).drop("text")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit on the training split, then score each document's quality."""
    docs = read_table(spark, sf_dir, "documents")
    labels = read_table(spark, sf_dir, "labels")
    model = QualityLearner().fit(docs, labels.filter(~held_out()))
    return model.transform(_read_texts_with_holdout_flag(spark, sf_dir)).drop("text")


def _read_texts_with_holdout_flag(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_documents(spark, sf_dir).select(
        "doc_id", held_out().alias("held_out"), "text"
    )
