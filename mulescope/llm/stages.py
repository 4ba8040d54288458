"""Pipeline stages that run an operator on documents and apply its results to them.

Each stage takes the session, the documents, and the directory of labelled tables used to train its
model. All stages except ``pack`` preserve the input columns, regardless of their names. Predictions
are joined on a composite key of id, text and source, so rows with null or duplicate ids each get
their own result. Only the texts that a stage drops or updates are shuffled for that join.

Every stage reads each text in full, without truncation, and returns empty output for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mulescope.llm import queries
from mulescope.llm.jaccard_join import cluster_similar_documents
from mulescope.llm.language_id import LanguageModel, identify_languages
from mulescope.llm.mixing import DomainClassifier, compute_mixing_rates, resample
from mulescope.llm.packing import assemble_sequences, pack_pieces
from mulescope.llm.quality import score_quality
from mulescope.plans.scratch import materialize, materialize_counted
from mulescope.plans.skew import sparse_match_join


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents in languages unknown to the model, and set ``lang`` on the rest.

    Null or empty texts have no language and are dropped. A null source contributes no evidence,
    ties are broken alphabetically by language, and duplicate rows are kept or dropped together.
    """
    model = LanguageModel.fit(queries.read_table(spark, data_dir, "documents"))
    keyed_docs = _to_keyed_rows(docs)
    labelled = keyed_docs.selectExpr(
        "key", "row.text", "row.source", "row.lang AS old_lang"
    )
    predictions = identify_languages(
        labelled, model, ["key", "old_lang"], host="source"
    )
    changes = predictions.filter("NOT accepted OR lang IS DISTINCT FROM old_lang")
    changes = materialize(
        changes.select("key", "lang", "accepted").dropDuplicates(["key"])
    )
    return (
        sparse_match_join(keyed_docs, changes, "key", "left")
        .filter("accepted IS NOT FALSE")
        .select(
            F.col("row").withField("lang", F.coalesce("lang", "row.lang")).alias("row")
        )
        .select("row.*")
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are more likely low quality than high, given their text and source.

    Null or blank texts are dropped. A null source falls back to the corpus prior, ties are kept,
    and duplicate rows are kept or dropped together.
    """
    keyed_docs = _to_keyed_rows(docs)
    model = queries.train_quality_classifier(spark, data_dir)
    scores = score_quality(
        keyed_docs.select("key", "row.text", "row.source"), model, ["key"], "source"
    )
    rejected_keys = materialize(scores.filter("NOT accepted").select("key"))
    return sparse_match_join(keyed_docs, rejected_keys, "key", "left_anti").select(
        "row.*"
    )


def keep_one_per_class(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id per near-duplicate cluster.

    Rows with a null id are always kept. Null or blank texts never count as near duplicates and are
    kept. The similarity threshold of 0.8 is inclusive.
    """
    ids_to_drop = (
        cluster_similar_documents(docs).filter("doc_id != class_id").select("doc_id")
    )
    keyed_docs = docs.select("doc_id", F.struct("*").alias("row"))
    deduped = sparse_match_join(
        keyed_docs, materialize(ids_to_drop), "doc_id", "left_anti"
    )
    duplicate_ids, n_duplicate_ids = materialize_counted(
        keyed_docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    if n_duplicate_ids:
        canonical_row = F.min_by("row", F.xxhash64("row.text")).alias("row")
        one_per_id = (
            deduped.join(duplicate_ids, "doc_id", "left_semi")
            .groupBy("doc_id")
            .agg(canonical_row)
        )
        deduped = deduped.join(duplicate_ids, "doc_id", "left_anti").unionByName(
            one_per_id
        )
    return deduped.select("row.*")


def mix_domains(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample the largest mix that matches the target weights without upsampling any document.

    Null or blank texts have no tokens and are dropped. Identical texts get the same sampling rate,
    and rows with the same id (including null) are kept or dropped together.
    """
    labelled = queries.read_table(spark, data_dir, "documents")
    classifier = DomainClassifier.fit(labelled, queries.MIX_DOMAIN)
    return resample(
        docs, compute_mixing_rates(docs, classifier, queries.MIX_WEIGHTS, max_rate=1.0)
    )


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize and pack the documents, returning one row of token ids per training sequence.

    A null or empty text yields only the end token, and a text longer than one sequence is split
    across several. Duplicate rows are each packed, and pieces of equal length are ordered by ids.
    """
    return assemble_sequences(pack_pieces(queries.build_training_pieces(docs)))


def _to_keyed_rows(docs: DataFrame) -> DataFrame:
    content_hash = F.xxhash64(F.coalesce("text", F.lit("")), "source").alias("content")
    return docs.select(
        F.struct("doc_id", content_hash).alias("key"), F.struct("*").alias("row")
    )
