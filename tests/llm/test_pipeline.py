import pytest

import corpus_pipeline
from chronomart.llm import queries
from tests.llm.support import EDGE_CASE_ROWS, to_multiset, create_corpus
from tests.llm.test_decontamination import brute_force_contamination as contamination
from tests.llm.test_near_dedup import brute_force_dedup as duplicate_groups
from tests.llm.test_secret_scan import brute_force as secrets


def test_each_stage_processes_previous_stage_output(spark, medium_tables, monkeypatch):
    stage_inputs = []

    def capture_input(stage):
        def wrapper(spark, docs, data_dir):
            stage_inputs.append(docs)
            return stage(spark, docs, data_dir)

        return wrapper

    stages = [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    tokens_df = corpus_pipeline.run(spark, medium_tables)

    assert all(docs.dtypes == stage_inputs[0].dtypes for docs in stage_inputs)
    raw, non_toxic, deduplicated, decontaminated, redacted = (
        dict(df.select("doc_id", "text").collect()) for df in stage_inputs
    )
    labels = queries.read_table(spark, medium_tables, "labels").collect()
    assert (
        sum((row.doc_id in non_toxic) == row.toxic for row in labels)
        <= len(labels) / 50
    )
    assert non_toxic.items() < raw.items()
    assert deduplicated == {
        n: non_toxic[n]
        for n, *_, is_canonical in duplicate_groups(list(non_toxic.items()))
        if is_canonical
    }
    benchmark_items = queries.read_table(spark, medium_tables, "benchmark").collect()
    hits = contamination(deduplicated.items(), benchmark_items, 10)
    assert (
        decontaminated
        == {n: deduplicated[n] for n, _, n_hit, _ in hits if not n_hit}
        != deduplicated
    )
    assert {n for n in decontaminated if redacted[n] != decontaminated[n]} == {
        n for n in decontaminated if secrets(decontaminated[n])
    }
    assert redacted != decontaminated and not any(map(secrets, redacted.values()))
    assert stage_inputs[-1].filter("n_chars != length(text)").count() == 0
    assert sorted(
        row.doc_id for row in tokens_df.filter("n_tokens > 0").collect()
    ) == sorted(redacted)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_edge_case_and_empty_inputs_pass_through(spark, medium_tables, rows, tmp_path):
    docs = create_corpus(spark, rows)
    for name, stage in corpus_pipeline.STAGES:
        assert to_multiset(docs) == to_multiset(create_corpus(spark, rows))
        stage(spark, docs, medium_tables).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
    assert docs.count() == len(rows)
