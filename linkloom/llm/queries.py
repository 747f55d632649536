"""Jobs that each apply one operator to a corpus directory and return per-document results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from linkloom.llm.corpus import read_corpus, get_tokenizer_path
from linkloom.llm.exact_dedup import find_exact_duplicate_groups
from linkloom.llm.html_text import extract_main_text
from linkloom.llm.jaccard import find_near_duplicate_groups
from linkloom.llm.line_dedup import drop_repeated_lines
from linkloom.llm.packing import pack_documents
from linkloom.llm.secrets import BASE_RULES, scan_secrets
from linkloom.llm.sentence_pieces import encode_pieces
from linkloom.llm.substring_dedup import drop_repeated_passages
from linkloom.llm.toxicity import TOXICITY_THRESHOLD, ToxicityModel, score_toxicity
from linkloom.sources.tables import ensure_min_parallelism

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"


def is_held_out() -> Column:
    """Return whether a row is in the holdout set (a quarter of the ids). Null ids never are."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the corpus, excluding the held-out labels."""
    labels = read_corpus(spark, data_dir, "labels").filter(~is_held_out())
    return ToxicityModel.fit(_read_texts(spark, data_dir), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. Rows marked ``held_out`` can be used for evaluation."""
    scored = score_toxicity(
        _read_texts(spark, data_dir), fit_toxicity_model(spark, data_dir)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def piece_encodings(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    encoded = encode_pieces(
        _read_texts(spark, data_dir),
        get_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir),
    )
    return encoded.select(
        "doc_id", size("ids").cast("long").alias("n_tokens"), "ids", "lossless"
    )


def repeated_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the boilerplate lines dropped from each document and hash the remaining text."""
    cleaned = drop_repeated_lines(_read_texts(spark, data_dir))
    return cleaned.select("doc_id", "n_lines", "n_dropped", _kept_text_digest())


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed as repeated passages and hash the remaining text."""
    cleaned = drop_repeated_passages(_read_texts(spark, data_dir))
    return cleaned.select("doc_id", "n_words", "n_removed", _kept_text_digest())


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the smallest id in its connected component of near-duplicates."""
    return find_near_duplicate_groups(_read_texts(spark, data_dir)).select(
        "doc_id", "n_shingles", "component_id"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, without the surrounding boilerplate."""
    pages = extract_main_text(
        ensure_min_parallelism(read_corpus(spark, data_dir, "pages"))
    )
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    tokenizer_path = get_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir)
    return pack_documents(_read_texts(spark, data_dir), tokenizer_path, with_ids=False)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept among its exact duplicates, after normalizing whitespace."""
    return find_exact_duplicate_groups(read_corpus(spark, data_dir))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts of live and example credentials.

    Spans are formatted as ``kind:start:end``. ``base_sha256`` is a digest of the spans matched by
    the base rules, which depend only on the document itself.
    """
    findings = col("findings")

    def count_findings(field: str, value: str) -> Column:
        matching = F.filter(findings, lambda finding: finding[field] == value)
        return size(matching).cast("long").alias(f"n_{value}")

    def format_spans(spans: Column) -> Column:
        labels = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(labels, ",")

    base_findings = F.filter(
        findings, lambda finding: finding["rule"] < len(BASE_RULES)
    )
    return scan_secrets(read_corpus(spark, data_dir)).select(
        "doc_id",
        *[count_findings("kind", rule.kind) for rule in BASE_RULES],
        sha2(format_spans(base_findings), 256).alias("base_sha256"),
        format_spans(findings).alias("spans"),
        count_findings("verdict", "live"),
        count_findings("verdict", "example"),
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_parallelism(read_corpus(spark, data_dir).select("doc_id", "text"))


def _kept_text_digest() -> Column:
    return sha2("text", 256).alias("kept_sha256")
