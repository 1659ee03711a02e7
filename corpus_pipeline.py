"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the corpus tables and ``docs``
is the previous stage's output. All stages except the last return the ``documents`` schema; extra input columns are
ignored. Empty input produces empty output.

Run with ``spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER``. The same command resumes an interrupted run.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.filesystem import FileSystem
from isotherm.llm import plans
from isotherm.llm.jaccard_join import cluster_duplicate_documents
from isotherm.llm.secret_scan import SecretLedger
from isotherm.llm.spans import redact
from isotherm.llm.tables import read_table
from isotherm.operators.joins import lookup_join
from isotherm.session import get_or_create_session
from isotherm.sinks.folders import write_table
from isotherm.workspace import (
    checkpoint_and_reset_stats,
    generate_unique_path,
    resolve_output_folder,
)

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus labels. Only ``text`` is scored."""
    score = plans.toxicity_model(spark, sf_dir).score("text")
    return docs.select(*COLUMNS).filter(score < plans.TOXICITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID (nulls last) in each near-duplicate cluster.

    Null and blank texts are never treated as near duplicates. Identical rows are deduplicated, while rows that
    share only an ID are treated as distinct documents.
    """
    key_exprs = {
        "unnamed": F.isnull("doc_id"),
        "id": F.zeroifnull("doc_id"),
        "content": F.xxhash64(*COLUMNS),
    }
    keyed_docs = docs.select(*COLUMNS).withColumns(key_exprs)
    keys = list(key_exprs)
    clusters = cluster_duplicate_documents(
        keyed_docs.withColumn("rank", F.struct(*keys)), key="rank", count_links=False
    )
    key_counts = (
        clusters.selectExpr("rank.*", "rank = component_id AS stays")
        .groupBy(*keys, "stays")
        .count()
    )
    # Most rows pass through unchanged, so only look up the keys that need to be dropped or deduplicated.
    duplicate_keys = checkpoint_and_reset_stats(
        key_counts.filter("NOT stays OR count > 1")
    )
    deduplicated = lookup_join(
        keyed_docs, duplicate_keys.filter("stays"), keys, "left_semi"
    ).dropDuplicates(keys)
    return (
        lookup_join(keyed_docs, duplicate_keys, keys, "left_anti")
        .unionByName(deduplicated)
        .select(*COLUMNS)
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and update ``n_chars``. All rows are kept; clean rows are unchanged."""
    scanned = SecretLedger(spark, generate_unique_path(spark, "ledger")).scan(
        docs.select(*COLUMNS)
    )
    redacted = scanned.withColumn("text", redact(F.col("text"), F.col("secrets")))
    n_chars = F.when(F.size("secrets") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return redacted.withColumn("n_chars", n_chars).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents to match the target source weights, returning one row per sampled copy.

    Null and blank texts have no tokens and are dropped.
    """
    return plans.mix_documents(docs.select(*COLUMNS)).select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row's tokens into sequences, keeping copies of the same text apart. Blank texts get no sequence."""
    return plans.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the corpus. Each result is written as Parquet to ``<output>/<stage>`` and read back.

    ``output`` defaults to a new directory under the shared directory. A stage's table is visible only once fully
    written, so an interrupted run resumes from the first missing stage. Raises ``FileExistsError`` if ``output`` was
    initialised for a different ``sf_dir``.
    """
    output = resolve_output_folder(spark, output, "corpus")
    fs = FileSystem(spark, output)
    marker_path = f"{output}/_origin"
    if not fs.exists(marker_path):
        if any(fs.exists(f"{output}/{name}") for name, _ in STAGES):
            raise FileExistsError(
                f"{output} holds tables that this pipeline did not write"
            )
        fs.write_text(marker_path, str(sf_dir))
    elif (recorded_sf_dir := fs.read_text(marker_path)) != str(sf_dir):
        raise FileExistsError(f"{output} was begun for the corpus {recorded_sf_dir}")

    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{output}/{name}"
        docs = (
            spark.read.parquet(path)
            if fs.exists(path)
            else write_table(stage(spark, docs, sf_dir), path)
        )
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output",
        help="the folder for each stage's table; the packed pieces are in packing/",
    )
    options = parser.parse_args()
    run(get_or_create_session("isotherm corpus pipeline"), options.data, options.output)


if __name__ == "__main__":
    main()
