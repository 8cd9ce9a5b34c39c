"""Corpus pipeline: quality filtering, near-duplicate removal, secret redaction and sequence packing.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages except the last
preserve the input columns, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from holdshort.llm.queries import build_packing_layout, read_corpus_table
from holdshort.llm.resampling import ImportanceResampler
from holdshort.llm.secret_scan import SecretScanner
from holdshort.llm.simhash import SimHash
from holdshort.sources.store import OutputStore


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by importance resampling, targeting the documents labelled as good. Drop null or blank texts."""
    return ImportanceResampler().filter(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per SimHash cluster."""
    return SimHash(shingle_words=3, max_distance=3).deduplicate(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders. No rows are dropped, and null or secret-free texts are unchanged."""
    return SecretScanner().redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each document, treating null text as empty, and assign each chunk a position in a sequence."""
    return build_packing_layout(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, materialising each output as Parquet, and return the final output.

    Rerunning with the same ``out_dir`` resumes after the last completed stage.
    """
    store = OutputStore(spark, out_dir)
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = (
            store.read(name)
            if store.is_finished(name)
            else store.materialize(name, stage(spark, docs, sf_dir))
        )
    return docs
