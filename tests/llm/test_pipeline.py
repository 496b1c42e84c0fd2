"""Tests that each pipeline stage takes effect and leaves clean documents unchanged.

The junk text and the password here are synthetic test data.
"""

import pytest

import corpus_pipeline
from tests.llm.support import documents, generate_words, sentence
from tests.support import make_df, records

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
BENCHMARK_ITEM = sentence("item", 25)
CLEAN_DOCS = {doc_id: sentence(doc_id, 60 + doc_id) for doc_id in range(60)}
LOW_QUALITY_DOCS = {
    doc_id: "### ".join(generate_words(doc_id, 80)) for doc_id in range(100, 120)
}
DUPLICATE_DOCS = {200: CLEAN_DOCS[0], 201: f"{CLEAN_DOCS[59]} again"}
CONTAMINATED_DOCS = {
    300: f"{sentence('before', 300)} {BENCHMARK_ITEM} {sentence('after', 300)}"
}
CREDENTIAL_DOCS = {400: f"{sentence('secret', 300)} password=madeup123 end"}


def write_tables(spark, output_dir, texts):
    rows = [
        (doc_id, text, None, f"s{len(text or '') % 3}", len(text or ""))
        for doc_id, text in texts
    ]
    labels = [
        (doc_id, int(doc_id in CLEAN_DOCS))
        for doc_id in (*CLEAN_DOCS, *LOW_QUALITY_DOCS)
    ]
    tables = {
        "documents": documents(spark, rows, SCHEMA),
        "labels": make_df(spark, "doc_id bigint, quality int", labels),
        "benchmark": make_df(
            spark, "item_id bigint, text string", [(1, BENCHMARK_ITEM)]
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    """Each stage's input rows keyed by stage name, plus the final output under `result`."""
    texts = [
        *(
            CLEAN_DOCS
            | LOW_QUALITY_DOCS
            | DUPLICATE_DOCS
            | CONTAMINATED_DOCS
            | CREDENTIAL_DOCS
        ).items(),
        (1, CLEAN_DOCS[1]),
    ]
    edge_cases = [(None, sentence("nameless", 90)), (500, None), (501, "")]
    stage_inputs = {}

    def spy_on_stage(name, stage):
        def wrapper(spark, docs, sf_dir):
            stage_inputs[name] = records(docs)
            return stage(spark, docs, sf_dir)

        return name, wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            corpus_pipeline,
            "STAGES",
            [spy_on_stage(*s) for s in corpus_pipeline.STAGES],
        )
        input_dir = write_tables(
            spark, tmp_path_factory.mktemp("corpus"), texts + edge_cases
        )
        result = records(corpus_pipeline.run(spark, input_dir))
    return stage_inputs | {"result": result}


@pytest.mark.parametrize(
    ("stage", "following", "removed"),
    [
        ("quality", "near_duplicates", LOW_QUALITY_DOCS),
        ("near_duplicates", "decontamination", DUPLICATE_DOCS),
        ("decontamination", "secrets", CONTAMINATED_DOCS),
        ("secrets", "mixing", {}),
    ],
)
def test_each_stage_removes_only_expected_documents(outputs, stage, following, removed):
    ids_before, ids_after = (
        {row.doc_id for row in outputs[n] if row.text} for n in (stage, following)
    )
    assert ids_before - ids_after == removed.keys() and ids_after <= ids_before
    assert vars(outputs[following][0]).keys() == vars(outputs[stage][0]).keys()


def test_mix_contains_redacted_texts_and_stays_within_budget(outputs):
    texts = {row.doc_id: row.text for row in outputs["mixing"]}
    assert (
        texts[400].endswith(" [REDACTED] end") and CLEAN_DOCS.items() <= texts.items()
    )
    assert len(texts) == len(outputs["mixing"])
    mixed_rows = outputs["result"]
    assert all(
        row.text == texts[row.doc_id] and row.n_chars == len(row.text)
        for row in mixed_rows
    )
    assert sorted(row.position for row in mixed_rows) == list(
        range(1, len(mixed_rows) + 1)
    )
    budget = 1.5 * sum(len((text or "").split()) for text in texts.values())
    assert budget - 310 < sum(len(row.text.split()) for row in mixed_rows) <= budget


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).count() == 0
