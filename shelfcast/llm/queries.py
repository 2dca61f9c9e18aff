"""Queries that run each corpus operator on the full tables of a dataset with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.exact_dedup import find_exact_duplicates
from shelfcast.llm.frames import materialize
from shelfcast.llm.jaccard import SimilarityConfig, find_near_duplicates
from shelfcast.llm.language import LanguageProfiles
from shelfcast.llm.packing import pack_documents
from shelfcast.llm.quality import QualityModel, measure
from shelfcast.llm.search import VectorIndex
from shelfcast.llm.sentence_pieces import encode_pieces
from shelfcast.llm.token_counts import count_tokens
from shelfcast.llm.token_files import read_token_files, write_token_files
from shelfcast.llm.tokenizing import resolve_tokenizer_path
from shelfcast.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from shelfcast.runtime import filesystem
from shelfcast.runtime.scratch import new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``pages`` or ``embeddings`` from a data directory."""
    path = f"{data_dir}/{table_name}.parquet"
    filesystem.require_path(spark, path, f"the {table_name} table")
    return spark.read.parquet(path)


def fold(n_folds: int) -> Column:
    """Assign each document to a fold: the CRC-32 of its id as a string, modulo ``n_folds``."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def is_quality_holdout() -> Column:
    """The fifth of the documents whose labels are never learned from, and those without an id."""
    return F.coalesce(fold(5) == 0, F.lit(True))


def is_language_holdout() -> Column:
    """The third of the documents whose language is never learned from, and those without an id."""
    return F.coalesce(fold(3) == 1, F.lit(True))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained without the holdout labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~is_quality_holdout()
    )
    features = materialize(measure(docs).select("doc_id", "statistics"), "statistics")
    scored = QualityModel.fit(features, train_labels).predict(features, threshold=0.3)
    return scored.select(
        "doc_id", is_quality_holdout().alias("held_out"), "score", "predicted"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity >= 0.9 on three-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicates(docs, SimilarityConfig(width=3, threshold=0.9))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and return each one's offset, token count and checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    output_dir = new_scratch_path(spark, "corpus")
    write_token_files(
        docs, output_dir, resolve_tokenizer_path(WORD_TOKENIZER), end_id=2
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def dropout_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with 10% BPE dropout and flag whether it round-trips losslessly."""
    docs = read_corpus_table(spark, data_dir, "documents")
    encoded = encode_pieces(
        docs, resolve_tokenizer_path(PIECE_MODEL), dropout=0.1, seed=0
    )
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_pieces"), "lossless", "ids"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical one among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents over 512 tokens."""
    docs = read_corpus_table(spark, data_dir, "documents")
    counts = count_tokens(docs, resolve_tokenizer_path(BYTE_TOKENIZER), limit=512)
    return counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL using :data:`URL_RULES`. Pages that match no rule are allowed."""
    classified = classify_urls(
        read_corpus_table(spark, data_dir, "pages"), URL_RULES, default=ALLOW
    )
    return classified.select("page_id", "host", "path", "rule", "verdict")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbors of every 20th vector by inner product, quantized to 1/64 steps."""

    def quantize(component: Column) -> Column:
        # Compute the floor as a double, because Spark's built-in floor would turn NaN into 0.
        scaled = 64 * component.cast("double")
        return F.rint(scaled) - (F.rint(scaled) > scaled).cast("double")

    vectors = read_corpus_table(spark, data_dir, "embeddings")
    vectors = vectors.withColumn("embedding", F.transform("embedding", quantize))
    neighbors = VectorIndex.build(vectors).search(
        vectors.filter("vec_id % 20 = 0"), k=20
    )
    return neighbors.withColumn("score", F.col("score").try_cast("long"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained without the holdout documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions = LanguageProfiles.fit(docs.filter(~is_language_holdout())).predict(
        docs
    )
    return predictions.select(
        "doc_id", is_language_holdout().alias("held_out"), "lang_pred", "score"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk after packing into 1,024-token sequences."""
    return pack_corpus(read_corpus_table(spark, data_dir, "documents")).drop("ids")


def pack_corpus(docs: DataFrame) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk with its checksum and ids."""
    chunks = pack_documents(
        docs, resolve_tokenizer_path(BYTE_TOKENIZER), end_id=0, window=1024
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    placement_cols = ["doc_tokens", "sequence_id", "offset"]
    return chunks.select("doc_id", "start", "length", checksum, *placement_cols, "ids")
