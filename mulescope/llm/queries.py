"""Queries that run each operator with production settings on the full tables in a directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mulescope.llm import web_pages
from mulescope.llm.exact_search import exact_top_k, quantize
from mulescope.llm.jaccard_join import cluster_similar_documents
from mulescope.llm.language_id import LanguageModel, identify_languages
from mulescope.llm.licenses import scan_licenses
from mulescope.llm.mixing import DomainClassifier, compute_mixing_rates
from mulescope.llm.packing import tokenize_and_split, pack_pieces
from mulescope.llm.pii import detect_pii, fit_pii_model
from mulescope.llm.pii_candidates import CARD, EMAIL, IP, PHONE
from mulescope.llm.pii_examples import generate_synthetic_examples
from mulescope.llm.posting_lists import PostingIndex
from mulescope.llm.quality import QualityModel, score_quality
from mulescope.llm.token_files import read_token_files, write_token_files
from mulescope.llm.tokenizing import Vocabulary
from mulescope.llm.whitening import Whitening
from mulescope.plans.scratch import materialize, new_scratch_path

# Domain column of the labelled documents, and each domain's target weight in the mix.
MIX_DOMAIN = "lang"
MIX_WEIGHTS = {"en": 0.45, "de": 0.2, "fr": 0.2, "es": 0.15}

NUM_NEIGHBOURS = 20
NUM_WHITENED_COMPONENTS = 8

_QUERY_FILTER_SQL = "vec_id % 20 = 0"
_TEXT_KEYS = ("doc_id", "page_id")

# DuckDB equivalent of ``exact_neighbours``. Assumes all vectors have the same dimension.
EXACT_NEIGHBOURS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS whole
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.whole, v.whole)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 20
"""


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<table_name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the posting lists for every 20th vector's top 20 neighbours by inner product."""
    embeddings = read_table(spark, data_dir, "embeddings")
    index = PostingIndex.build(embeddings)
    queries = embeddings.filter(_QUERY_FILTER_SQL)
    return index.search(
        queries, NUM_NEIGHBOURS, index.calibrate(queries, NUM_NEIGHBOURS).ratio
    )


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every 20th vector's exact top 20 neighbours by quantized inner product."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"))
    return exact_top_k(vectors.filter(_QUERY_FILTER_SQL), vectors, NUM_NEIGHBOURS)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document and web page, training on the document labels."""
    model = LanguageModel.fit(read_table(spark, data_dir, "documents"))
    return identify_languages(
        _read_all_texts(spark, data_dir), model, _TEXT_KEYS, "host", "declared"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of each document and web page, training on the labelled documents."""
    model = train_quality_classifier(spark, data_dir)
    return score_quality(
        _read_all_texts(spark, data_dir), model, _TEXT_KEYS, "host", "path"
    )


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the licences it names or quotes."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def domain_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's sampling rate and copy count for a mix the size of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    return compute_mixing_rates(
        docs, DomainClassifier.fit(docs, MIX_DOMAIN), MIX_WEIGHTS
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return cluster_similar_documents(read_table(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in packed sequences of at most 4,096 tokens."""
    pieces = build_training_pieces(read_table(spark, data_dir, "documents"))
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")), carry=["ids_crc32"]
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and read back each one's location, length and checksum."""
    path = new_scratch_path(spark, "tokens")
    vocabulary = Vocabulary.load("byte_bpe_50k.json", end_id=0)
    write_token_files(read_table(spark, data_dir, "documents"), vocabulary, path)
    return (
        read_token_files(spark, path)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def whitened_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's leading whitened components, along with fit diagnostics.

    ``deviation`` is null if it overflows 64 bits; ``Whitening.transform`` returns it as a decimal.
    """
    embeddings = read_table(spark, data_dir, "embeddings")
    model = Whitening.fit(embeddings, NUM_WHITENED_COMPONENTS)
    whitened = materialize(model.transform(embeddings))
    return whitened.selectExpr("*", "posexplode(whitened) AS (place, value)").select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.count).cast("long").alias("n"),
        F.col("deviation").try_cast("long"),
        F.col("value").alias("whitened"),
        F.lit(model.explained).cast("array<double>")[F.col("place")].alias("explained"),
        F.lit(model.identity_error(whitened)).alias("identity_error"),
    )


def pii_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize PII per document: counts and a digest of base spans, and all spans as a string."""
    docs = read_table(spark, data_dir, "documents")
    detections = detect_pii(docs, fit_pii_model(generate_synthetic_examples(docs)))
    spans_sql = (
        "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    )
    return detections.selectExpr(
        "*", "filter(spans, s -> s.is_base) AS base"
    ).selectExpr(
        "doc_id",
        *[
            f"bigint(size(filter(base, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in (EMAIL, IP, CARD, PHONE)
        ],
        f"sha2({spans_sql.format('base')}, 256) AS base_sha256",
        f"{spans_sql.format('spans')} AS spans",
    )


def train_quality_classifier(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labelled documents in ``data_dir``."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return QualityModel.fit(docs, labels)


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize the documents and split them into pieces no longer than a training sequence."""
    return tokenize_and_split(docs, Vocabulary.load("word_bpe_49k.json", end_id=1))


def _read_all_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union documents (with ``source`` as host) and pages, which add path and declared language."""
    docs = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id", "text", "source AS host"
    )
    pages = read_table(spark, data_dir, "pages").select(
        "page_id",
        web_pages.extract_visible_text("html").alias("text"),
        web_pages.extract_host("url").alias("host"),
        web_pages.extract_path_section("url").alias("path"),
        web_pages.extract_declared_language("html").alias("declared"),
    )
    return docs.unionByName(pages, allowMissingColumns=True)
