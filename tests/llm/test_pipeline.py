"""Test the corpus pipeline end to end and check the query plans of its stages."""

import re
from hashlib import sha256

import pytest

import corpus_pipeline
from deedflow.llm import queries
from deedflow.llm.corpus import read_table
from deedflow.llm.decontamination import drop_contaminated
from deedflow.llm.pii.detection import mask_personal_data
from deedflow.llm.simhash.dedup import drop_near_duplicates
from tests.brute_force.jobs import components
from tests.llm.corpora import QUESTION, make_documents, random_text
from tests.llm.test_decontamination import make_reference_matcher
from tests.llm.test_personal_data import expected_spans
from tests.llm.test_simhash import find_near_pairs, reference_simhash
from tests.support import collect_rows, count_shuffled_rows, stored_rows


def test_each_stage_processes_full_output_of_previous_stage(
    spark, corpus_dir, tokenizer, monkeypatch
):
    stage_inputs = []

    def capture_input(stage):
        return lambda spark, docs, folder: stage_inputs.append(docs) or stage(
            spark, docs, folder
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    encoded = collect_rows(corpus_pipeline.run(spark, corpus_dir))
    assert all(
        docs.dtypes == read_table(spark, corpus_dir, "documents").dtypes
        for docs in stage_inputs
    )
    raw, non_toxic, deduplicated, decontaminated, masked = (
        [(row["doc_id"], row["text"] or "") for row in collect_rows(df)]
        for df in stage_inputs
    )
    assert set(raw) >= set(non_toxic) >= set(deduplicated) >= set(decontaminated)

    labels = {row["doc_id"]: row["toxic"] for row in stored_rows(corpus_dir, "labels")}
    dropped_labels = [labels.get(doc_id) for doc_id, _ in set(raw) - set(non_toxic)]
    assert dropped_labels.count(0) <= 0.02 * len(labels)
    if len(labels) > 100:
        assert dropped_labels.count(1) >= 0.9 * sum(labels.values())

    group_by_fingerprint = components(
        find_near_pairs({reference_simhash(text) for _, text in non_toxic}, 3)
    )
    assert sorted(
        group_by_fingerprint[reference_simhash(text)] for _, text in deduplicated
    ) == sorted(set(group_by_fingerprint.values()))

    match_benchmark = make_reference_matcher(corpus_dir)
    assert set(decontaminated) == {
        row for row in deduplicated if not match_benchmark(row[1])
    }

    assert len(masked) == len(decontaminated) and not any(
        expected_spans(text) for _, text in masked
    )
    assert {row for row in decontaminated if not expected_spans(row[1])} <= set(masked)
    assert all(
        row["n_chars"] == (None if row["text"] is None else len(row["text"]))
        for row in collect_rows(stage_inputs[-1])
    )

    decoded = [
        (row["doc_id"], tokenizer.decode(row["ids"], skip_special_tokens=False))
        for row in encoded
    ]
    assert sorted(decoded, key=repr) == sorted(masked, key=repr)
    assert [row["decoded_sha256"] for row in encoded] == [
        sha256(text.encode()).hexdigest() for _, text in decoded
    ]


@pytest.mark.parametrize(
    "query",
    [queries.personal_data_spans, queries.license_labels, queries.benchmark_leaks],
)
def test_plans_have_no_python_udfs_or_cross_joins(
    spark, corpus_folders, plans_of, query
):
    plans = plans_of(query, corpus_folders["sample"])
    assert len(plans) > 1 and not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(plans)
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stage_preserves_columns_of_any_name_and_type(spark, corpus_folders, stage):
    docs = spark.range(2).selectExpr(
        "map(1, 2) AS `a.b``c`",
        "'x@y.example' AS given_2",
        "'plain words' AS text",
        "7L AS doc_id",
    )
    actual = collect_rows(stage(spark, docs, corpus_folders["empty"]))
    assert (
        actual
        == collect_rows(docs)[
            : 1 if stage is corpus_pipeline.remove_near_duplicates else 2
        ]
    )


def test_only_flagged_texts_are_shuffled_without_broadcast_joins(
    spark, as_on_a_cluster
):
    docs = make_documents(
        spark,
        [random_text(seed, 30) for seed in (0, *range(500))]
        + [QUESTION, "password: made-up"],
    )
    benchmark = make_documents(spark, [QUESTION]).withColumnRenamed("doc_id", "item_id")
    for result in (
        drop_near_duplicates(docs),
        drop_contaminated(docs, benchmark),
        mask_personal_data(docs),
    ):
        assert 0 < count_shuffled_rows(result) <= 3
