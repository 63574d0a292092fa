"""Five-stage pipeline from raw documents to token ids, materialized as Parquet between stages.

Each stage takes a Spark session, the previous stage's output, and the input table directory.
All but the last return only the columns of `documents`. Only the first stage drops documents with
null or empty text, and only the second removes duplicate rows. Nulls in other columns pass
through, texts are never truncated on read, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from gridframe.llm.decontamination import with_contamination
from gridframe.llm.language import LanguageCodes
from gridframe.llm.minhash import MinHash
from gridframe.llm.near_duplicates import drop_near_duplicates
from gridframe.llm.pieces import PieceModel
from gridframe.llm.repeats import remove_repeats
from gridframe.llm.tables import read_table
from gridframe.runtime import as_table
from gridframe.sources.scratch import ScratchSpace

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or whose language is ambiguous."""
    return (
        LanguageCodes.fit(docs)
        .predict(docs)
        .filter("accepted")
        .select(DOCUMENT_COLUMNS)
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate group (5-word shingle similarity >= 80%)."""
    minhash = MinHash(threshold=0.8, shingle_words=5)
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS), minhash)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated substrings of at least 200 bytes, and drop documents this leaves blank."""
    deduped_df = remove_repeats(docs.select(DOCUMENT_COLUMNS), min_length=200)
    is_unchanged = size("removed") == 0
    updated_columns = {
        "text": when(is_unchanged, col("text")).otherwise(col("kept_text")),
        "n_chars": when(is_unchanged, col("n_chars")).otherwise(length("kept_text")),
    }
    filtered_df = deduped_df.filter(is_unchanged | col("kept_text").rlike(r"\S"))
    return filtered_df.withColumns(updated_columns).select(DOCUMENT_COLUMNS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a match for any item in the `benchmark` table."""
    flagged_df = with_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return flagged_df.filter("NOT contaminated").select(DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece `ids`, and flag whether the encoding round-trips."""
    encoded_df = PieceModel.load().encode(docs)
    return encoded_df.select(
        "doc_id", "lang", "source", "n_tokens", "ids", "round_trips"
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_substrings", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table. Only the final stage's output is retained."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with ScratchSpace(spark) as scratch:
        for _, stage in filter_stages:
            docs = scratch.table(stage(spark, docs, sf_dir))
            scratch.keep_only(docs)
        return as_table(final_stage(spark, docs, sf_dir))
