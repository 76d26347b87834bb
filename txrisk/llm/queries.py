"""Predefined queries over a directory containing the documents, labels, benchmark, embeddings and pages tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length, sha2, size

from txrisk.llm.decontamination import find_overlaps
from txrisk.llm.embedding_dedup import embedding_groups
from txrisk.llm.minhash_dedup import MinHashSettings, near_duplicate_groups
from txrisk.llm.packing import pack_sequences, tokenize_and_chunk
from txrisk.llm.page_differencing import extract_main_text
from txrisk.llm.quality_rules import fit_quality_rules, score_quality
from txrisk.llm.tokens import get_tokenizer_path
from txrisk.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    fit_toxicity,
    score_toxicity,
)
from txrisk.sources.tables import read_table

PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1

QUALITY_THRESHOLD = 0.7

# Holdout split for each classifier, as a (modulus, remainder) pair applied to the CRC-32 of the document id.
_QUALITY_HOLDOUT = (4, 2)
_TOXICITY_HOLDOUT = (5, 0)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _is_held_out(modulus: int, remainder: int) -> Column:
    return crc32(col("doc_id").cast("string")) % modulus == remainder


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, holdout: tuple[int, int]
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels")
    return labels.filter(~_is_held_out(*holdout)).select(
        "doc_id", col(label_col).alias("label")
    )


def _select_predictions(
    scored: DataFrame, holdout: tuple[int, int], threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out(*holdout).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    texts = extract_main_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return texts.select(
        "page_id",
        "url",
        "text",
        length("text").cast("bigint").alias("n_chars"),
        "n_template_lines",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and connected component at a cosine similarity threshold of 0.9."""
    return embedding_groups(read_table(spark, data_dir, "embeddings"))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.85 over three-word shingles."""
    return near_duplicate_groups(
        _read_texts(spark, data_dir), MinHashSettings(shingle_words=3, threshold=0.85)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using rules trained with a 25% holdout."""
    docs = _read_texts(spark, data_dir)
    rules = fit_quality_rules(
        docs, _read_training_labels(spark, data_dir, "quality", _QUALITY_HOLDOUT)
    )
    return _select_predictions(
        score_quality(docs, rules), _QUALITY_HOLDOUT, QUALITY_THRESHOLD
    )


def chunk_documents(docs: DataFrame) -> DataFrame:
    """Tokenize each document, append the end-of-document id and split into chunks of at most 4,096 tokens."""
    return tokenize_and_chunk(
        docs.select("doc_id", "text"),
        get_tokenizer_path(PACKING_TOKENIZER),
        END_OF_DOCUMENT_ID,
    )


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Assign document chunks to 4,096-token sequences, with a checksum of each chunk's token ids."""
    return pack_sequences(
        chunk_documents(docs).withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packing plan for all documents."""
    return build_packing_plan(_read_texts(spark, data_dir))


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap, a count and hash of the matched items, and a contamination flag."""
    return find_overlaps(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labelled documents, excluding the 20% holdout."""
    return fit_toxicity(
        _read_texts(spark, data_dir),
        _read_training_labels(spark, data_dir, "toxic", _TOXICITY_HOLDOUT),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's calibrated toxicity probability."""
    scored = score_toxicity(
        _read_texts(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    return _select_predictions(scored, _TOXICITY_HOLDOUT, TOXICITY_THRESHOLD)
