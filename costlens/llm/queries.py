"""Queries that run each operator with production settings on the tables in a directory.

The directory holds ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings`` as Parquet.
Where an operator returns texts or tokens, the query reports digests so that runs can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.llm import bpe, decontamination, lines, substrings, urls
from costlens.llm.jaccard import JaccardJoin
from costlens.llm.quality import QualityClassifier
from costlens.llm.top_k import BlockMaxIndex, quantize_embeddings
from costlens.llm.toxicity import ToxicityClassifier

TOKENIZER_FILE = "byte_bpe_50k.json"

URL_RULES = (
    urls.UrlRule("allow", "com"),
    urls.UrlRule("block", "example.com", "/en/"),
    urls.UrlRule("allow", "www.example.com", "/en/"),
    urls.UrlRule("block", "net", "/es/"),
    urls.UrlRule("block", "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the production tokenizer from ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    return bpe.Vocabulary.read(
        f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    )


def flag_contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain exact or fuzzy matches of benchmark items."""
    documents = read_table(spark, data_dir, "documents")
    leaks = decontamination.find_leaks(
        documents, read_table(spark, data_dir, "benchmark")
    )
    return decontamination.flag_contaminated(documents, leaks).select(
        "doc_id",
        "contaminated",
        F.size("item_ids").cast("long").alias("n_items"),
        F.array_join("item_ids", ",").alias("items"),
        "min_distance",
    )


def classify_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to the labels of its host's pages."""
    pages = read_table(spark, data_dir, "pages")
    return urls.judge_urls(pages, urls.label_bad_pages(pages), URL_RULES)


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document without the runs of lines that occur earlier in the corpus."""
    return lines.remove_repeated_lines(read_table(spark, data_dir, "documents"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out about 20% of the labels for evaluation."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    train_labels = read_table(spark, data_dir, "labels").filter(~is_held_out)
    scored = ToxicityClassifier.fit(documents, train_labels).score(documents)
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def deduplicate_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents and report per-document statistics."""
    removed_bytes = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return substrings.remove_repeated_substrings(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def cluster_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return JaccardJoin.of(read_table(spark, data_dir, "documents")).classes()


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a weakly supervised classifier trained on the same corpus."""
    documents = read_table(spark, data_dir, "documents")
    return QualityClassifier.fit(documents).score(documents)


def compute_token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning the token count and digests of both results."""
    documents = read_table(spark, data_dir, "documents")
    encoded = bpe.encode(
        documents, read_vocabulary(tokenizer_dir), packed=True, round_trip=True
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_vectors(
    spark: SparkSession, data_dir: str, k: int = 5, query_stride: int = 50
) -> DataFrame:
    """Find the top ``k`` matches for each embedding whose id is a multiple of ``query_stride``."""
    vectors = quantize_embeddings(read_table(spark, data_dir, "embeddings"))
    return BlockMaxIndex.of(vectors).search(
        vectors.filter(F.col("vec_id") % query_stride == 0), k
    )
