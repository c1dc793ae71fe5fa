"""Convert raw documents to token ids: filter by language, deduplicate, decontaminate, mask, encode.

Each stage takes the Spark session, the previous stage's output, and the input data directory.
All stages but the last preserve the input columns, including extra columns with any name. Every
stage accepts an empty DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from tradeassay.llm import decontamination, language, near_duplicates, pii, queries
from tradeassay.session import build_session, make_temp_path
from tradeassay.sources.files import is_write_complete


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has no language probability above 0.5.

    The model is trained on the documents' ``lang`` labels, but each row is scored on its text
    alone. If no row is labelled, only texts without letters are dropped.
    """
    return language.filter_by_language_score(docs, queries.train_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per group of exact or near duplicates. Rows without words are all kept."""
    return near_duplicates.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are at least 5% benchmark text. Rows with null text are kept."""
    return decontamination.drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` where the text changes."""
    masked_text = pii.masked_text()
    return docs.withColumns(
        {
            "text": coalesce(masked_text, "text"),
            "n_chars": coalesce(length(masked_text), "n_chars"),
        }
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return packed token ids per row (none for null text), with id and decoded-text digests."""
    return queries.tokenise_documents(docs)


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", mask_personal_data),
    ("bpe", tokenise),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume_from: str | None = None,
) -> DataFrame:
    """Run the pipeline on the ``documents`` table and return the final stage's output.

    Each stage's output is written as Parquet under the stage name and read back by the next stage.
    ``output_dir`` must not contain a previous run; it defaults to a new shared temporary path.
    If ``resume_from`` points to the output of an interrupted run, the pipeline resumes after that
    run's last completed stage. That directory is never modified.
    """
    run_dir = output_dir or make_temp_path(spark, "corpus")
    docs = queries.read_table(spark, sf_dir, "documents")
    remaining_stages = STAGES
    for stage_number, (stage_name, _) in enumerate(STAGES, start=1):
        if resume_from and is_write_complete(spark, f"{resume_from}/{stage_name}"):
            docs = spark.read.parquet(f"{resume_from}/{stage_name}")
            remaining_stages = STAGES[stage_number:]
    for stage_name, stage_fn in remaining_stages:
        stage_df = stage_fn(spark, docs, sf_dir)
        stage_df.write.parquet(f"{run_dir}/{stage_name}")
        docs = spark.read.schema(stage_df.schema).parquet(f"{run_dir}/{stage_name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder that holds the documents and the benchmark"
    )
    parser.add_argument("output", help="a new folder for the result of each stage")
    parser.add_argument("--resume-from", help="the output folder of a run that stopped")
    folders = parser.parse_args()
    run(
        build_session("corpus pipeline"),
        folders.data,
        folders.output,
        folders.resume_from,
    )
