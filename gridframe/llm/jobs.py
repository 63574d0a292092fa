"""Job entry points that run each text operator on a table directory with production settings.

Jobs that train a model hold out a deterministic subset of the documents, based on the CRC-32 of
their IDs, and flag it in the output so that every run can also evaluate its own model.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit

from gridframe.llm import warc
from gridframe.llm.decontamination import with_contamination
from gridframe.llm.language import LanguageCodes
from gridframe.llm.language_model import LanguageModel
from gridframe.llm.minhash import MinHash
from gridframe.llm.near_duplicates import near_duplicate_groups
from gridframe.llm.pieces import PieceModel
from gridframe.llm.quality import LikelihoodRatio, with_quality_metrics
from gridframe.llm.repeats import remove_repeats
from gridframe.llm.tables import read_table
from gridframe.llm.toxicity import ToxicityModel
from gridframe.llm.url_rules import Rule, apply_url_rules
from gridframe.operators.groups import broadcast_if_small
from gridframe.runtime import resolve_output_folder

SITE_RULES = (
    Rule.site("org/", "allow"),
    Rule.site("example.org/es/", "block"),
    Rule.site("example.org/en/1", "block"),
    Rule.site("com/fr/", "allow"),
    Rule.site("com/de/", "block"),
)
# URLs that rarely point to prose: ads, gambling, login pages, shopping, sessions and downloads.
BLOCKED_PATTERNS = (
    "||ads.",
    "/adserver/",
    "^casino^",
    "/login^",
    "/wp-admin/",
    "/cart^",
    "/checkout^",
    "?*sessionid=",
    ".exe|",
    ".zip|",
)


def language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a language classifier on 75% of the documents and predict on all of them."""
    docs = _read_documents(spark, tables_dir).withColumn("held_out", _in_fold(2, of=4))
    predictions = LanguageCodes.fit(docs.filter("NOT held_out")).predict(docs)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "ambiguous")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster documents by 5-word shingle similarity (>= 0.85); flag the first of each as kept."""
    return near_duplicate_groups(
        _read_documents(spark, tables_dir), MinHash(threshold=0.85)
    )


def archive_pages(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write pages to deduplicated WARC files, then read them back and return record metadata."""
    archive_dir = f"{resolve_output_folder(spark, output_dir)}/archives"
    pages = read_table(spark, tables_dir, "pages").withColumnRenamed("html", "payload")
    records = warc.read_archives(
        warc.write_archives(pages, archive_dir), archive_dir, payloads=False
    )
    return warc.resolve_revisits(records).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag documents that contain a copy of a benchmark item and list the matching item IDs."""
    benchmark_items = read_table(spark, tables_dir, "benchmark")
    flagged_docs = with_contamination(
        _read_documents(spark, tables_dir), benchmark_items
    )
    return flagged_docs.select("doc_id", "contaminated", "item_ids", "similarity")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching site `rule`, falling back to a `pattern`."""
    rules = [
        *SITE_RULES,
        *(Rule.pattern(pattern, "block") for pattern in BLOCKED_PATTERNS),
    ]
    return apply_url_rules(read_table(spark, tables_dir, "pages"), rules).selectExpr(
        "page_id",
        "host",
        "path",
        "if(is_site_rule, rule, NULL) AS rule",
        "verdict",
        "if(is_site_rule, NULL, rule) AS pattern",
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluate documents against the base rules and a model of those labelled as high quality."""
    docs = _read_documents(spark, tables_dir)
    labels = read_table(spark, tables_dir, "labels")
    trusted_ids = (
        labels.filter("quality = 1").selectExpr("doc_id", "true AS trusted").distinct()
    )
    model = LikelihoodRatio.fit(
        docs.join(broadcast_if_small(trusted_ids), "doc_id", "left")
    )
    return with_quality_metrics(docs.select("doc_id", "text"), model).drop("text")


def piece_ids(
    spark: SparkSession, tables_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece IDs and check that they decode to the original text."""
    encoded = PieceModel.load(model_path).encode(_read_documents(spark, tables_dir))
    return encoded.select("doc_id", "n_tokens", "ids", "round_trips")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a toxicity classifier on two thirds of the labelled data and score all documents."""
    docs = _read_documents(spark, tables_dir).withColumn("held_out", _in_fold(1, of=3))
    labels = (
        read_table(spark, tables_dir, "labels").select("doc_id", "toxic").distinct()
    )
    model = ToxicityModel.fit(
        docs.filter("NOT held_out").join(broadcast_if_small(labels), "doc_id")
    )
    return model.predict(docs, threshold=0.7).select(
        "doc_id", "held_out", "score", "predicted"
    )


def repeated_substrings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 200 bytes and return per-document statistics."""
    return remove_repeats(
        _read_documents(spark, tables_dir), min_length=200
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "n_bytes - length(kept_bytes) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def text_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a language model on 80% of the documents and score all of them."""
    held_out = _in_fold(1, of=5).alias("held_out")
    docs = _read_documents(spark, tables_dir).select("doc_id", held_out, "text")
    model = LanguageModel.fit(docs.filter("NOT held_out"))
    train_tokens = lit(model.n_tokens).cast("bigint").alias("train_tokens")
    return model.score(docs).select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def _read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
