"""Five-stage pipeline that turns a raw corpus into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory. All but the
last return the ``documents`` table schema and drop any extra columns. Input may contain nulls or
duplicate rows, or be empty; each stage documents how it handles these cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from linkloom.llm.corpus import read_corpus, store, get_tokenizer_path
from linkloom.llm.jaccard import find_near_duplicate_groups
from linkloom.llm.line_dedup import drop_repeated_lines
from linkloom.llm.packing import pack_documents
from linkloom.llm.queries import WORD_TOKENIZER_FILE, fit_toxicity_model
from linkloom.llm.secrets import redact_secrets
from linkloom.llm.toxicity import drop_toxic_documents
from linkloom.runtime.workspace import release, scratch_scope
from linkloom.sources.tables import ensure_min_parallelism


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents flagged as toxic by a model fit on the corpus labels. Empty texts are kept."""
    return _select_document_columns(
        drop_toxic_documents(
            ensure_min_parallelism(docs), fit_toxicity_model(spark, sf_dir)
        )
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate boilerplate lines across documents. Keeps all rows; null texts become empty."""
    return _recompute_n_chars(drop_repeated_lines(_select_document_columns(docs)))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest id per near-duplicate group, plus all texts without words."""
    return _select_document_columns(
        find_near_duplicate_groups(_select_document_columns(docs)).filter("kept")
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials. Keeps all rows; texts without credentials are unchanged."""
    return _recompute_n_chars(redact_secrets(_select_document_columns(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all rows and pack their chunks into sequences. Empty text yields one EOS token."""
    return pack_documents(docs, get_tokenizer_path(WORD_TOKENIZER_FILE))


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard", remove_near_copies),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus in ``sf_dir``, materializing each result to shared storage.

    A stage's intermediate tables and input are released as soon as its output is written.
    """
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        with scratch_scope(spark) as retain:
            result = retain(store(stage(spark, docs, sf_dir)))
        release(docs)
        docs = result
    return docs


def _select_document_columns(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "text", "lang", "source", "n_chars")


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return _select_document_columns(
        docs.withColumn("n_chars", length("text").cast("long"))
    )
