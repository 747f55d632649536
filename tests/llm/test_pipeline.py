"""End-to-end tests for the corpus pipeline. The insults and the credential are synthetic."""

import pytest

import corpus_pipeline
from linkloom.llm.corpus import SCHEMAS
from linkloom.llm.secrets import MASK
from linkloom.runtime.files import list_file_names
from linkloom.runtime.workspace import (
    materialize,
    get_shared_folder,
    create_local_table,
)
from tests.llm.corpora import make_documents, edge_case_rows


def make_distinct_words(n_words, seed):
    """Return a space-separated string of distinct pronounceable words."""
    digit_to_syllable = str.maketrans(
        dict(zip("0123456789", "ba de fi go hu ka le mi no pu".split()))
    )
    return " ".join(
        str(1000 * seed + i).translate(digit_to_syllable) for i in range(n_words)
    )


def write_corpus(spark, corpus_dir, rows, labels):
    make_documents(spark, rows).write.parquet(f"{corpus_dir}/documents.parquet")
    create_local_table(spark, labels, SCHEMAS["labels"]).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_each_stage_produces_expected_output_on_edge_cases(spark, tmp_path):
    footer = make_distinct_words(10, 99)
    rows = [
        (n, make_distinct_words(30, n) + " you idiot" * (n % 4 == 0)) for n in range(40)
    ]
    labels = [(n, 1, int(n % 4 == 0)) for n in range(40)]
    rows += [
        (50, f"{make_distinct_words(30, 50)} y0u 1d10t"),
        (80, "use password=Zr5tq88w here"),
    ]
    rows += [(n, f"{make_distinct_words(30, n)}\n{footer}") for n in range(60, 66)]
    rows += [
        (70, make_distinct_words(100, 70)),
        (71, make_distinct_words(99, 70)),
        *edge_case_rows(),
    ]
    corpus_dir = write_corpus(spark, tmp_path, rows, labels)

    docs = make_documents(spark, rows)
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, corpus_dir))
        stage_outputs[name] = docs.collect()
    *cleaning_outputs, packed_rows = stage_outputs.values()
    assert all(
        list(output[0].asDict()) == make_documents(spark, []).columns[:5]
        for output in cleaning_outputs
    )
    non_toxic, line_deduped, doc_deduped, masked = (
        {row.doc_id: row for row in output} for output in cleaning_outputs
    )

    assert {doc_id for doc_id, _ in rows} - non_toxic.keys() == {*range(0, 40, 4), 50}
    assert [n for n in range(60, 66) if footer in line_deduped[n].text] == [65]
    assert line_deduped[60].n_chars == len(make_distinct_words(30, 60))
    assert line_deduped.keys() - doc_deduped.keys() == {71}
    assert len(stage_outputs["line_dedup"]) - len(stage_outputs["ngram_jaccard"]) == 4
    assert (masked[80].text, masked[80].n_chars) == (
        f"use {MASK} here",
        len(f"use {MASK} here"),
    )
    assert sum(row.piece == 0 for row in packed_rows) == len(
        stage_outputs["secret_scan"]
    )


@pytest.mark.parametrize("rows", [[], [(1, "one document")]], ids=["empty", "tiny"])
def test_run_cleans_up_intermediate_tables(spark, tmp_path, rows):
    def list_tables():
        return {
            name
            for name in list_file_names(spark, get_shared_folder(spark))
            if "table" in name
        }

    tables_before = list_tables()
    packed_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows, []))
    assert packed_df.count() == len(rows) and len(list_tables() - tables_before) == 1
