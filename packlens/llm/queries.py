"""Queries that run each operator, with production settings, on a full table in a directory of ``<table>.parquet``.

The tables are ``documents`` (doc_id, text), ``labels`` (doc_id, quality, toxic), ``pages`` (page_id, url) and
``embeddings`` (vec_id, embedding, label). Large outputs are reported as digests, so that two runs are cheap to compare.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from packlens.llm import byte_bpe, packing, quality_rules
from packlens.llm.clustering import k_means
from packlens.llm.corpus import (
    assign_fold,
    read_corpus_table,
    read_documents,
    checkpoint_to_parquet,
    text_or_empty,
    tokenizer_path,
)
from packlens.llm.hard_negatives import mine_hard_negatives
from packlens.llm.quality import QualityModel, fit_quality_model, with_quality_score
from packlens.llm.repeated_spans import remove_repeated_spans
from packlens.llm.reputation import COMPOUND_SUFFIXES
from packlens.llm.simhash import find_near_duplicate_groups
from packlens.llm.token_counts import with_token_counts
from packlens.llm.top_k import top_k
from packlens.llm.toxicity import ToxicityModel, fit_toxicity, with_toxicity
from packlens.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    classify_urls,
    with_host_and_path,
)
from packlens.llm.vectors import HIGHEST, quantize
from packlens.operators.skew import salted_join

TOKEN_LIMIT = 4096
TOXIC_FROM = 0.7
GOOD_FROM = 0.3
SEQUENCE_LENGTH = 1024
END_OF_DOCUMENT = 2
URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def _n_bytes() -> Column:
    return F.octet_length(text_or_empty()).cast("long").alias("n_bytes")


def _build_score_report(
    scored_df: DataFrame, is_held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size in bytes and tokens, and whether it exceeds the context length."""
    counts_df = with_token_counts(
        read_documents(spark, data_dir), tokenizer_path("piece_bpe_32k.model")
    )
    return counts_df.select(
        "doc_id",
        _n_bytes(),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def _is_held_out_for_toxicity() -> Column:
    return assign_fold(3).eqNullSafe(1)


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents in ``data_dir``, holding out one third."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~_is_held_out_for_toxicity()
    )
    return fit_toxicity(read_corpus_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether it was held out from training."""
    scored_df = with_toxicity(
        read_documents(spark, data_dir), toxicity_model(spark, data_dir)
    )
    return _build_score_report(scored_df, _is_held_out_for_toxicity(), TOXIC_FROM)


def repeated_span_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates an earlier span of 100+ bytes, with a digest of the remainder."""
    return remove_repeated_spans(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        _n_bytes(),
        (_n_bytes() - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with the multilingual vocabulary, returning digests of the ids and bytes."""
    definition = byte_bpe.load_tokenizer_definition(
        tokenizer_path("byte_bpe_multi_50k.tiktoken")
    )
    return byte_bpe.encode_and_decode(
        read_documents(spark, data_dir), definition
    ).select(
        "doc_id",
        (F.octet_length("packed_ids") / byte_bpe.ID_BYTES)
        .cast("long")
        .alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded_bytes", 256).alias("decoded_sha256"),
    )


def _is_held_out_for_quality() -> Column:
    return assign_fold(5).eqNullSafe(0)


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality model on the labelled documents in ``data_dir``, holding out one fifth."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~_is_held_out_for_quality()
    )
    return fit_quality_model(read_documents(spark, data_dir), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it was held out from training."""
    scored_df = with_quality_score(
        read_documents(spark, data_dir), quality_model(spark, data_dir)
    )
    return _build_score_report(scored_df, _is_held_out_for_quality(), GOOD_FROM)


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


NEAREST_EMBEDDINGS_SQL = """
WITH usable AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM usable q JOIN usable c ON q.vec_id % 50 = 0 AND c.vec_id <> q.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of every 50th embedding, by inner product after quantisation."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(F.col("embedding"), 256).alias("vector")
    )
    return top_k(vectors.filter(F.col("vec_id") % 50 == 0), vectors, 5)


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    compound_suffixes: Sequence[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Classify each page by the URL rules, falling back to its host's rate of toxic and low-quality pages.

    A page counts as labelled if its last path segment is the id of a labelled document. For a real crawl, pass all
    multi-label public suffixes as ``compound_suffixes``.
    """
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    path_doc_id = F.regexp_extract("path", r"/(\d+)(\.\w+|/)?\z", 1).try_cast("long")
    host_documents = (
        with_host_and_path(pages)
        .groupBy("host", path_doc_id.alias("doc_id"))
        .agg(F.min("url").alias("url"))
    )
    is_bad = F.max(F.greatest(F.col("toxic") == 1, F.col("quality") == 0))
    outcomes = (
        read_corpus_table(spark, data_dir, "labels")
        .groupBy("doc_id")
        .agg(is_bad.alias("is_bad"))
    )
    labelled_pages = salted_join(
        host_documents, outcomes, ["doc_id"], "inner", ["host"]
    )
    classified_df = classify_urls(
        pages, labelled_pages, URL_RULES, compound_suffixes=compound_suffixes
    )
    return classified_df.select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        "labelled_pages",
        "bad_rate",
        "bad_rate_bound",
    )


def build_document_pieces(documents: DataFrame) -> DataFrame:
    """Tokenize documents and split them into pieces that fit a training sequence, with a checksum of the token ids."""
    definition = byte_bpe.load_tokenizer_definition(tokenizer_path("byte_bpe_50k.json"))
    encoded_df = byte_bpe.encode_packed(documents.select("doc_id", "text"), definition)
    pieces = packing.split_into_pieces(encoded_df, SEQUENCE_LENGTH, END_OF_DOCUMENT)
    return pieces.withColumn("ids_crc32", F.crc32("packed_ids"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all document pieces into as few training sequences as possible and return each piece's placement."""
    return packing.pack_pieces(
        build_document_pieces(read_documents(spark, data_dir)).drop("packed_ids"),
        SEQUENCE_LENGTH,
    )


def build_embedding_triples(embeddings: DataFrame) -> DataFrame:
    """Return every 100th embedding's five nearest same-label neighbours, each with up to ten hard negatives."""
    vectors = embeddings.select(
        "vec_id", "label", quantize(F.col("embedding"), 256).alias("vector")
    )
    return mine_hard_negatives(vectors.filter(F.col("vec_id") % 100 == 0), vectors)


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the base rules and those learned from 80% of the labels."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    counts_df = checkpoint_to_parquet(
        quality_rules.with_counts(documents).drop("text"), "counts"
    )
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~_is_held_out_for_quality()
    )
    evaluated_df = quality_rules.apply_quality_rules(
        counts_df, quality_rules.learn_rules(counts_df, labels)
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated_df.select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        "rule",
        _is_held_out_for_quality().alias("held_out"),
    )


def _clustering_round_sql(number: int) -> str:
    return f"""
members{number} AS MATERIALIZED (
    SELECT vec_id, vector, cluster,
        list_sum(list_transform(list_zip(vector, centroid), lambda x: (x[1] - x[2]) * (x[1] - x[2]))) AS distance
    FROM usable, centroids{number} QUALIFY row_number() OVER (PARTITION BY place ORDER BY distance, cluster) = 1
), centroids{number + 1} AS (
    SELECT cluster, coalesce(mean, centroid) AS centroid FROM centroids{number} LEFT JOIN (
        SELECT cluster, list(value ORDER BY dimension) AS mean FROM (
            SELECT cluster, dimension, floor(sum(vector[dimension]) / count(*))::BIGINT AS value
            FROM members{number}, generate_series(1, 64) AS dimensions(dimension) GROUP BY ALL
        ) GROUP BY cluster
    ) USING (cluster)
)"""


EMBEDDING_CLUSTERS_SQL = f"""
WITH usable AS MATERIALIZED (
    SELECT row_number() OVER () AS place, vec_id,
        list_transform(embedding, lambda x: floor(64 * x::DOUBLE)::BIGINT) AS vector
    FROM embeddings WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
), centroids0 AS (
    SELECT (row_number() OVER (ORDER BY sha256('1:' || vec_id), vector) - 1)::INTEGER AS cluster, vector AS centroid
    FROM usable QUALIFY cluster < 16
), {", ".join(map(_clustering_round_sql, range(4)))}
SELECT vec_id, cluster, distance::BIGINT AS distance,
    (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia, (sum(distance) OVER ())::BIGINT AS inertia,
    sha256(array_to_string(centroid, ',')) AS centroid_sha256
FROM members3 JOIN centroids3 USING (cluster)
"""


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each embedding to one of 16 clusters with three k-means iterations, with inertia and centroid digests."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(F.col("embedding"), 64).alias("vector")
    )
    assignments, clusters = k_means(vectors, k=16, dimensions=64, rounds=3)
    total_inertia = min(
        sum(cluster.inertia for cluster in clusters.select("inertia").collect()),
        HIGHEST,
    )
    cluster_stats = clusters.select(
        "cluster",
        F.col("inertia").alias("cluster_inertia"),
        F.lit(total_inertia).cast("long").alias("inertia"),
        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"),
    )
    return assignments.join(F.broadcast(cluster_stats), "cluster").select(
        *assignments.columns, *cluster_stats.columns[1:]
    )
