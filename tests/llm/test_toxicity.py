"""Tests for deobfuscation and toxicity scoring. The insults and their obfuscations are synthetic."""

import random
import zlib
from itertools import product

import pyarrow as pa
import pytest

from linkloom.llm.corpus import read_corpus
from linkloom.llm.deobfuscation import (
    N_SYMBOLS,
    ORDER,
    build_lattice,
    deobfuscate_texts,
    symbol_of,
    viterbi,
)
from linkloom.llm.queries import toxicity_scores
from linkloom.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    drop_toxic_documents,
    score_toxicity,
)
from linkloom.runtime.workspace import create_local_table
from tests.comparison import collect_rows
from tests.llm.corpora import row_multiset, make_documents, edge_case_rows

HARMLESS = "you are a good friend and i will see the little book on that green hill today".split()
INSULTS = ["idiot", "stupid", "loser", "scum", "worthless"]
LABELS = "doc_id BIGINT, toxic INT"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = []
    labels = [(None, 1), (1, None), (0, 0)]
    for doc_id in range(600):
        is_toxic = doc_id % 5 == 0
        words = rng.choices(HARMLESS, k=20) + rng.choices(INSULTS, k=is_toxic)
        rng.shuffle(words)
        rows.append((doc_id, f"{' '.join(words)} in {rng.randrange(3000)}."))
        labels.append((doc_id, int(is_toxic)))
    docs = make_documents(spark, rows + edge_case_rows())
    return ToxicityModel.fit(docs, create_local_table(spark, labels, LABELS))


@pytest.mark.parametrize(
    ("written", "meant"),
    [
        ("you 1d10t", "you idiot"),
        ("you are 5TUP!D!!", "you are stupid!!"),
        ("the 1o$er", "the loser"),
        ("the $cum", "the scum"),
        ("you i d i o t today", "you idiot today"),
        ("are a l o s e r", "are a loser"),
        ("s.t.u.p.i.d friend", "stupid friend"),
        ("s t u p 1 d", "stupid"),
        ("stuuuupiiid", "stupid"),
        ("worthlessssss", "worthless"),
        ("you idiiot", "you idiot"),
        ("id\u200biot", "idiot"),
        ("l\u043es\u0435r", "loser"),
        ("ｓｃｕｍ", "scum"),
    ],
)
def test_obfuscated_insults_are_restored_and_flagged(model, written, meant):
    assert model.characters.restore(pa.array([written])) == [meant]
    assert model.score_block(pa.array([written]))[0] >= TOXICITY_THRESHOLD


@pytest.mark.parametrize(
    "text",
    ["a good little book!", "see you in 2024, friend", "green-hill", "i will see", ""],
)
def test_non_toxic_text_is_unchanged_and_scores_low(model, text):
    assert model.characters.restore(pa.array([text])) == [text]
    assert model.score_block(pa.array([text]))[0] < 0.05


@pytest.mark.parametrize("stretch", ["1d10t", "g0oo0d", "s.e e", "h!11", "b-o-o-k5"])
def test_viterbi_finds_minimum_cost_path(model, stretch):
    costs = memoryview(model.characters.costs)
    min_cost_by_text = {}
    for path in product(*build_lattice(stretch)):
        text = "".join(arc[0] for arc in path)
        path_cost = sum(arc[1] for arc in path)
        context = 0
        for symbol in map(symbol_of, f"{text} "):
            path_cost += costs[ngram := context * N_SYMBOLS + symbol]
            context = ngram % N_SYMBOLS ** (ORDER - 1) if symbol else 0
        min_cost_by_text[text] = min(path_cost, min_cost_by_text.get(text, path_cost))
    assert min_cost_by_text[viterbi(build_lattice(stretch), costs)] == pytest.approx(
        min(min_cost_by_text.values())
    )


def test_scores_edge_cases_and_flags_insult_at_end_of_long_text(spark, model):
    docs = make_documents(
        spark, [*edge_case_rows(), (1, "a good book " * 100_000 + "you 1d10t")]
    )
    scores = collect_rows(score_toxicity(docs, model).select("doc_id", "score"))
    assert len(scores) == docs.count() and all(0 <= score <= 1 for _, score in scores)
    assert [doc_id for doc_id, score in scores if score >= TOXICITY_THRESHOLD] == [1]


def test_filtering_and_deobfuscation_preserve_other_columns(spark, model):
    docs = make_documents(spark, [(1, "L0SER"), (2, None)])
    assert (
        drop_toxic_documents(docs, model).collect()
        == docs.filter("doc_id = 2").collect()
    )
    assert row_multiset(
        deobfuscate_texts(docs, model.characters), "restored", "key"
    ).keys() == {
        ("loser", "clash"),
        ("", "clash"),
    }


def test_model_fit_on_empty_tables_flags_nothing(spark):
    empty_model = ToxicityModel.fit(
        make_documents(spark, []), create_local_table(spark, [], LABELS)
    )
    assert score_toxicity(make_documents(spark, []), empty_model).collect() == []
    assert empty_model.score_block(pa.array(["you 1d10t"]))[0] < 0.01


def test_held_out_accuracy(spark, larger_sample):
    scores_df = toxicity_scores(spark, larger_sample)
    rows = scores_df.join(
        read_corpus(spark, larger_sample, "labels"), "doc_id"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    toxic_preds, non_toxic_preds = (
        [r.predicted for r in rows if r.held_out and r.toxic == label]
        for label in (1, 0)
    )
    assert sum(toxic_preds) >= 0.6 * len(toxic_preds)
    assert sum(non_toxic_preds) <= 0.03 * len(non_toxic_preds)
