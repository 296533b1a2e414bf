"""Tests for the corpus plans and pipeline on the sample tables."""

import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from botwatch.llm import plans
from botwatch.storage.folders import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, table
from tests.support import make_arrow_table, collect_sorted

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def run_reference_sql(
    sql: str, data_dir: str, **overrides
) -> tuple[list[str], list[tuple]]:
    connection = duckdb.connect(config={"threads": 2})
    for name in ("documents", "benchmark", "labels"):
        path = f"{data_dir}/{name}.parquet"
        connection.register(
            name,
            overrides[name].toArrow() if name in overrides else pq.read_table(path),
        )
    result = connection.sql(sql)
    return result.columns, sorted(result.fetchall())


@pytest.mark.parametrize(
    ("plan", "sql"),
    [
        (plans.near_duplicate_documents, plans.NEAR_DUPLICATE_DOCUMENTS_SQL),
        (plans.benchmark_overlap, plans.BENCHMARK_OVERLAP_SQL),
    ],
    ids=["near duplicates", "benchmark overlap"],
)
def test_plan_matches_reference_sql(spark, sample_dir, plan, sql):
    columns, expected = run_reference_sql(sql, sample_dir)
    assert collect_sorted(plan(spark, sample_dir), *columns) == expected


@pytest.mark.parametrize(
    ("plan", "kind"),
    [(plans.quality_scores, "quality"), (plans.toxicity_scores, "toxic")],
)
def test_held_out_labels_are_predicted_and_excluded_from_training(
    spark, sample_dir, plan, kind
):
    labels = dict(
        run_reference_sql(f"SELECT doc_id, {kind} FROM labels", sample_dir)[1]
    )
    scored = collect_sorted(plan(spark, sample_dir), "doc_id", "held_out", "predicted")
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, held_out, _ in scored
    )
    predictions = {
        doc_id: predicted
        for doc_id, held_out, predicted in scored
        if held_out and doc_id in labels
    }
    confusion = Counter(
        (labels[doc_id], predicted) for doc_id, predicted in predictions.items()
    )
    assert confusion[0, 0] + confusion[1, 1] >= 0.9 * len(predictions)
    assert (
        confusion[0, 0] > 3 * confusion[0, 1] and confusion[1, 1] > 3 * confusion[1, 0]
    )
    assert predictions.keys().isdisjoint(
        dict(collect_sorted(plans.training_labels(spark, sample_dir, kind)))
    )


def test_token_checksums_match_reference_tokenizer(spark, sample_dir):
    tokenizer = Tokenizer.from_file(plans.tokenizer_path("word_bpe_49k.json"))
    expected, offset = [], 0
    for doc_id, text in run_reference_sql(
        "SELECT doc_id, text FROM documents", sample_dir
    )[1]:
        token_ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        packed = b"".join(token.to_bytes(4, "little") for token in token_ids)
        expected.append((doc_id, offset, len(token_ids), zlib.crc32(packed)))
        offset += len(token_ids)
    assert (
        collect_sorted(plans.token_file_contents(spark, sample_dir).drop("folder"))
        == expected
    )


def test_each_stage_correctly_transforms_previous_stage_output(spark, sample_dir):
    sample = run_reference_sql("SELECT * FROM documents", sample_dir)[1]
    edge_cases = [
        (-1 - i, text, None, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    docs = table(
        spark,
        [*sample, *sample[:9], *edge_cases, (None, *sample[0][1:])],
        DOCUMENTS_SCHEMA,
    )
    outputs = [docs]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], sample_dir), "stage"))
    _, high_quality, deduplicated, decontaminated, mixed, encoded = outputs

    def collect_ids(df):
        return [doc_id for (doc_id,) in collect_sorted(df, "doc_id")]

    for before, after in zip(outputs, outputs[1:-1]):
        assert after.dtypes == docs.dtypes and set(collect_sorted(after)) < set(
            collect_sorted(before)
        )
    labels = dict(
        run_reference_sql("SELECT doc_id, quality FROM labels", sample_dir)[1]
    )
    retained_ids = set(collect_ids(high_quality))
    assert sum(
        (doc_id in retained_ids) == label for doc_id, label in labels.items()
    ) > 0.95 * len(labels)

    docs_with_id = high_quality.dropna(subset="doc_id").distinct()
    _, components = run_reference_sql(
        plans.NEAR_DUPLICATE_DOCUMENTS_SQL, sample_dir, documents=docs_with_id
    )
    assert collect_ids(deduplicated) == sorted(
        {component_id for *_, component_id in components}
    )
    _, overlap = run_reference_sql(
        plans.BENCHMARK_OVERLAP_SQL, sample_dir, documents=deduplicated
    )
    assert collect_ids(decontaminated) == [
        doc_id for doc_id, *_, contaminated in overlap if not contaminated
    ]
    assert set(Counter(collect_ids(mixed)).values()) == {1, 2, 3}
    assert collect_ids(encoded) == collect_ids(mixed)


def test_pipeline_handles_empty_tables(spark, tmp_path):
    schemas = {
        "documents": DOCUMENTS_SCHEMA,
        "labels": "doc_id long, quality int, toxic int",
        "benchmark": "item_id long, text string",
    }
    for name, schema in schemas.items():
        pq.write_table(make_arrow_table([], schema), tmp_path / f"{name}.parquet")
    assert collect_sorted(corpus_pipeline.run(spark, str(tmp_path))) == []
