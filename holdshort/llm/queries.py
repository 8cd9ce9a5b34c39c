"""Queries that run each operator on a full table in a data directory, returning digests in place of large outputs."""

import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdshort.llm import bpe
from holdshort.llm.html_text import extract_main_text
from holdshort.llm.neighbours import find_nearest_neighbours
from holdshort.llm.packing import tokenize_and_split_documents, pack_pieces
from holdshort.llm.resampling import ImportanceResampler
from holdshort.llm.secret_scan import SECRET_PATTERNS, SecretScanner
from holdshort.llm.sharding import assign_shards, build_uniform_layout, shard_for_key
from holdshort.llm.simhash import SimHash
from holdshort.llm.slabs import encode_utf8
from holdshort.llm.token_store import TokenStore
from holdshort.llm.tokenizing import ID_BYTES, resolve_tokenizer_path
from holdshort.session import checkpointed, new_scratch_path

TOKENIZER = "byte_bpe_50k.json"
RANKS = "byte_bpe_50k.tiktoken"
SEQUENCE_TOKENS = 1_024
PACKING_END_ID = 0
STORE_END_ID = 2

# Brute-force DuckDB reference query for ``embedding_neighbours``.
EMBEDDING_NEIGHBOURS_SQL = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector) AS score
    FROM usable q JOIN usable c ON len(q.vector) = len(c.vector) AND q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 20
"""


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` table, including any extra columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def embedding_neighbours(
    spark: SparkSession, data_dir: str, k: int = 20, query_step: int = 20
) -> DataFrame:
    """Find the top ``k`` neighbours by inner product for each embedding whose id is a multiple of ``query_step``."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings.filter(F.col("vec_id") % query_step == 0), embeddings, k
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    texts = read_corpus_table(spark, data_dir, "pages").select(
        "page_id", "url", extract_main_text("html").alias("text")
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def build_packing_layout(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequence and offset of each piece of ``docs``, with a checksum of its token ids."""
    pieces = tokenize_and_split_documents(
        docs,
        resolve_tokenizer_path(TOKENIZER, tokenizer_dir),
        SEQUENCE_TOKENS,
        PACKING_END_ID,
    )
    digests = pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_pieces(digests, SEQUENCE_TOKENS)


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the packing layout for all documents."""
    return build_packing_layout(read_corpus_table(spark, data_dir), tokenizer_dir)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight and whether resampling towards high-quality documents selects it."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return ImportanceResampler().resample(read_corpus_table(spark, data_dir), labels)


def _crc32_of_ids(lists: pa.Array) -> pa.Array:
    return pa.array(
        [zlib.crc32(ids.values.to_numpy().astype("<u4")) for ids in lists], pa.int64()
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to a token store, then read back each one's start offset, token count and checksum."""
    store = TokenStore(spark, out_dir or new_scratch_path(spark, "tokens"))
    store.write(
        read_corpus_table(spark, data_dir),
        resolve_tokenizer_path(TOKENIZER, tokenizer_dir),
        STORE_END_ID,
    )
    digests = store.read().withColumn(
        "ids_crc32", F.arrow_udf(_crc32_of_ids, "long")("ids")
    )
    return digests.join(store.starts(), "place").select(
        "doc_id", "start", "n_tokens", "ids_crc32"
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Return each document's shard and slot, plus its shard after one more is added to the layout."""
    sizes = read_corpus_table(spark, data_dir).select(
        "doc_id",
        (F.length(encode_utf8("text")).cast("long") + 1).alias("size"),
        F.crc32(encode_utf8("text")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    assignments = assign_shards(checkpointed(sizes), build_uniform_layout(shards))
    return assignments.withColumn(
        "grown_shard", shard_for_key("doc_id", build_uniform_layout(shards + 1))
    )


def _format_spans(spans: Column) -> Column:
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per secret pattern, a digest of those matches and all secret spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    pattern_kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    scanner = SecretScanner(whole_matches=True)
    scanned = read_corpus_table(spark, data_dir).select(
        "doc_id", scanner.spans("text").alias("spans")
    )
    return scanned.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        F.sha2(_format_spans(filter_spans(*pattern_kinds)), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded bytes."""
    vocabulary = bpe.Vocabulary.read(resolve_tokenizer_path(RANKS, tokenizer_dir))
    encoded = read_corpus_table(spark, data_dir).select(
        "doc_id", bpe.encode("text", vocabulary).alias("ids")
    )
    return encoded.select(
        "doc_id",
        F.expr(f"length(ids) DIV {ID_BYTES} AS n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(bpe.decode("ids", vocabulary), 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest document id in its connected component."""
    components = SimHash().components(read_corpus_table(spark, data_dir))
    return components.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )
