"""Predefined pipelines that run the corpus operators on a directory of tables with production settings."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.llm.columns import null_to_empty, word_count
from isotherm.llm.embedding_dedup import cluster_duplicate_embeddings
from isotherm.llm.html_extraction import extract_main_text
from isotherm.llm.jaccard_join import cluster_duplicate_documents
from isotherm.llm.mixing import MixConfig, sample_mixture
from isotherm.llm.packing import pack_sequences
from isotherm.llm.secret_scan import BASE_RULES, SecretLedger
from isotherm.llm.spans import summary
from isotherm.llm.tables import read_table
from isotherm.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from isotherm.llm.url_filter import (
    UrlRule,
    classify_urls,
    label_urls_by_rules,
    train_url_model,
)
from isotherm.operators.joins import lookup_join
from isotherm.workspace import generate_unique_path

URL_RULES = (
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)
TOXICITY_THRESHOLD = 0.3

# The curated sources of each domain. All other sources are general web text.
DOMAIN_SOURCES = {
    "reference": ("src1", "src2", "src3"),
    "news": ("src4", "src5", "src6", "src7"),
    "forums": ("src8", "src9", "src10"),
}
DEFAULT_DOMAIN = "web"
TRAINING_MIX_CONFIG = MixConfig(
    weights={
        "domain": {"web": 0.4, "reference": 0.25, "news": 0.25, "forums": 0.1},
        "lang": {"en": 0.5, "de": 0.175, "fr": 0.175, "es": 0.15},
        "source": {"src1": 0.1, "src4": 0.1},
    },
    default_weight=0.05,
    corpus_share=0.8,
    max_epochs=2,
)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page URL as allow or block. URLs matching no rule use a model trained on the rule-labelled ones."""
    pages = read_table(spark, data_dir, "pages")
    return classify_urls(
        pages, train_url_model(label_urls_by_rules(pages, URL_RULES)), URL_RULES
    )


# Rule-based classification only; the verdict is null for URLs that fall back to the model.
RULED_URLS_SQL = f"""
WITH parts AS (
    SELECT page_id, translate(part.host, '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS host, part.path
    FROM (SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['host', 'path']) AS part
          FROM pages)
), rules(verdict, suffix, prefix) AS (VALUES {", ".join(str(tuple(rule)) for rule in URL_RULES)})
SELECT page_id, host, path, suffix || prefix AS rule, verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || suffix) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels of the ``held_out`` quarter are reserved for evaluation."""
    scores = score_toxicity(
        read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scores.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def secret_findings(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Scan each document for secrets. Pass the ``ledger_dir`` of a previous run to scan incrementally."""
    scanned = SecretLedger(
        spark, ledger_dir or generate_unique_path(spark, "ledger")
    ).scan(read_table(spark, data_dir, "documents"))
    kinds = [rule.kind for rule in BASE_RULES]
    return scanned.select(
        "doc_id", *summary(F.col("secrets"), kinds, lambda span: span.kind.isin(kinds))
    )


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents sampled for the training mix, with their epochs and ordering."""
    sampled = mix_documents(read_table(spark, data_dir, "documents"))
    return sampled.select(
        "doc_id", "domain", "lang", "source", "n_tokens", "epoch", "draw"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity threshold of 0.8 on five-word shingles."""
    return cluster_duplicate_documents(read_table(spark, data_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings within each label at a cosine similarity threshold of 0.93."""
    return cluster_duplicate_embeddings(read_table(spark, data_dir, "embeddings"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the held-out quarter."""
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~_is_held_out())
        .select("doc_id", "toxic")
    )
    return train_toxicity_model(
        lookup_join(read_table(spark, data_dir, "documents"), labels, ["doc_id"])
    )


def mix_documents(docs: DataFrame) -> DataFrame:
    """Sample the production mix, counting words as tokens. Sets ``domain``, ``n_tokens``, ``epoch`` and ``draw``."""
    domain_cases = (
        F.when(F.col("source").isin(*sources), domain)
        for domain, sources in DOMAIN_SOURCES.items()
    )
    domain = F.coalesce(*domain_cases, F.lit(DEFAULT_DOMAIN))
    return sample_mixture(
        docs.withColumns({"domain": domain, "n_tokens": word_count("text")}),
        TRAINING_MIX_CONFIG,
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack documents with the default limits, counting words as tokens. Identical texts form a duplicate cluster."""
    text_hash = F.xxhash64(null_to_empty("text"))
    return pack_sequences(
        docs.select(
            "doc_id",
            "source",
            word_count("text").alias("n_tokens"),
            text_hash.alias("cluster"),
        )
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2
