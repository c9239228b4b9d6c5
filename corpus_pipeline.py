"""Turn raw documents into packed training sequences using the ``quotesieve.llm`` operators.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER

Each stage consumes the previous stage's output. All but the last preserve their input columns, including extra ones.
Every stage treats null text as empty, processes long texts without truncation, and returns no rows for empty input.
From the second stage on, rows with a null id are dropped and rows with the same id are treated as one document.
"""

import argparse
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotesieve.llm.exact_dedup import drop_exact_duplicates
from quotesieve.llm.jaccard_join import drop_near_duplicates
from quotesieve.llm.language_id import fit_language_identifier, has_letter
from quotesieve.llm.packing import pack_documents
from quotesieve.llm.queries import END_ID, WORD_TOKENIZER
from quotesieve.llm.steps import materialize_table, working_tables
from quotesieve.llm.substring_dedup import remove_repeated_spans
from quotesieve.llm.vocabularies import tokenizer_path
from quotesieve.session import build_session

# Texts scoring below this are too close to the decision boundary between two languages.
MIN_LANGUAGE_SCORE = 0.1


def identified_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language identifier on the labelled documents and drop texts with no letters or no confident match.

    Rows are classified by text alone, whether labelled or not. Without training data, any text with a letter is kept.
    """
    identifier = fit_language_identifier(docs)
    return (
        identifier.accepted(docs, MIN_LANGUAGE_SCORE)
        if identifier.n_blocks
        else docs.filter(has_letter())
    )


def one_of_each_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that are identical apart from whitespace, keeping the smallest id."""
    return drop_exact_duplicates(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each cluster of near duplicates. Texts without words are never clustered."""
    return drop_near_duplicates(docs)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every repeated span of at least 200 bytes and drop documents that end up blank.

    If the ``n_chars`` column exists, it is updated to the new length.
    """
    deduped_df = remove_repeated_spans(docs).filter(F.col("text").rlike(r"\S"))
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into 4096-token sequences, returning one row per chunk with its ids."""
    return pack_documents(docs, tokenizer_path(WORD_TOKENIZER), END_ID)


STAGES = [
    ("language_id", identified_language),
    ("exact_dedup", one_of_each_text),
    ("jaccard_join", one_of_each_group),
    ("suffix_array_dedup", without_repeated_passages),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    *cleaning_stages, (last_name, last_stage) = STAGES
    with ExitStack() as stack:
        for _, stage in cleaning_stages:
            # Each intermediate table is nearly as large as the corpus, so delete it once the next one is written.
            with stack.pop_all():
                materialize = stack.enter_context(working_tables(spark, "pipeline"))
                docs = materialize(stage(spark, docs, sf_dir))
        return materialize_table(last_stage(spark, docs, sf_dir), last_name)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("input", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.input).write.parquet(args.output, compression="zstd")


if __name__ == "__main__":
    main()
