"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the data directory. All stages
except the last are filters that preserve the input schema. Every stage accepts an empty table,
and the third stage collapses duplicate rows into one.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.llm import queries
from shelfcast.llm.exact_dedup import drop_exact_duplicates
from shelfcast.llm.frames import materialize, writing_table
from shelfcast.llm.jaccard import SimilarityConfig, drop_near_duplicates
from shelfcast.llm.language import LanguageProfiles
from shelfcast.llm.quality import QualityModel, measure
from shelfcast.runtime import filesystem
from shelfcast.sources.snapshots import SnapshotTable


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, or match no language profile fit on ``lang``."""
    return LanguageProfiles.fit(docs.filter(~queries.is_language_holdout())).keep(docs)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the ``labels`` table and drop documents scoring below 0.3."""
    labels = queries.read_corpus_table(spark, sf_dir, "labels").filter(
        ~queries.is_quality_holdout()
    )
    return QualityModel.fit(measure(docs), labels).keep(docs, threshold=0.3)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace. Keep the longest, breaking ties by smallest id."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (5-word shingles, Jaccard threshold 0.8)."""
    return drop_near_duplicates(docs, SimilarityConfig(width=5, threshold=0.8))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks, with their ids and positions in 1,024-token sequences."""
    return queries.pack_corpus(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", drop_copies),
    ("jaccard_join", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        docs = materialize(stage_fn(spark, docs, sf_dir), stage_name)
    return docs


def run_resumable(spark: SparkSession, sf_dir: str, work_dir: str) -> DataFrame:
    """Like :func:`run`, but checkpoint each stage as a versioned table under ``work_dir``.

    A rerun resumes from the first incomplete stage. If the documents or labels have changed, all
    stages run again and write new table versions.
    """
    lineage = {}
    for path in (f"{sf_dir}/documents.parquet", f"{sf_dir}/labels.parquet"):
        filesystem.require_path(spark, path, "an input of the pipeline")
        lineage[path] = filesystem.get_path_fingerprint(spark, path)
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        table = SnapshotTable(spark, f"{work_dir}/{stage_name}")
        if not table.exists() or table.details() != lineage:
            with writing_table(spark):
                table.write(stage_fn(spark, docs, sf_dir), lineage)
        docs, lineage[stage_name] = table.read(), table.require_folder()
    return docs
