"""End-to-end tests from raw documents to packed sequences, using sample data and injected rows."""

import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from hashmark.llm.inputs import read_table
from hashmark.storage import materialize


@pytest.fixture(scope="module")
def data(tmp_path_factory, medium_data):
    """Write the sample data with extra columns, synthetic edge cases and a contaminated document."""
    data_dir = tmp_path_factory.mktemp("corpus")
    for name in ("labels", "benchmark"):
        shutil.copyfile(f"{medium_data}/{name}.parquet", data_dir / f"{name}.parquet")
    rows = pq.read_table(f"{medium_data}/documents.parquet").to_pylist()
    item_words = (
        pq.read_table(data_dir / "benchmark.parquet")["text"][0].as_py().split()
    )
    rows += [{"doc_id": -1}, {"doc_id": -2, "text": ""}, {}, *rows[:50]]
    rows += [{"doc_id": -3, "text": " ".join(item_words[10:] + item_words[:10])}]
    rows = [row | {"row": 1, "variant": 2, "n_removed_lines": 3} for row in rows]
    pq.write_table(pa.Table.from_pylist(rows), data_dir / "documents.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def outputs(spark, data):
    docs = read_table(spark, data, "documents")
    tables = {"input": docs}
    for name, stage in corpus_pipeline.STAGES:
        tables[name] = docs = materialize(stage(spark, docs, data))
    return tables


def ids(df):
    return [row.doc_id for row in df.select("doc_id").collect()]


def test_each_stage_filters_documents_and_preserves_columns(outputs):
    *tables, packed = outputs.values()
    for before, after in zip(tables, tables[1:]):
        assert after.dtypes == before.dtypes and set(ids(after)) < set(ids(before))
        assert after.count() > 0.7 * before.count()
    assert set(ids(packed)) == set(ids(tables[-1]))
    extra_values = tables[-1].select("row", "variant", "n_removed_lines").distinct()
    assert extra_values.collect() == [(1, 2, 3)]


def test_each_quality_issue_is_removed_by_expected_stage(spark, data, outputs):
    accepted_ids = set(ids(outputs["quality_classifier"]))
    labels = read_table(spark, data, "labels")
    clean_ids, low_quality_ids, toxic_ids = (
        set(ids(labels.filter(condition)))
        for condition in ("quality > toxic", "quality = 0", "toxic = 1")
    )
    assert clean_ids <= accepted_ids and accepted_ids.isdisjoint(
        {*low_quality_ids, -1, -2, None}
    )
    # A few hundred labels include too few examples of the rarest language to learn its features.
    assert len(toxic_ids & accepted_ids) <= 0.08 * len(toxic_ids)

    line_deduped = outputs["line_dedup"].filter("doc_id >= 0")
    assert line_deduped.filter("n_chars != length(text) OR text = ''").isEmpty()
    deduped = outputs["simhash_near_dedup"]
    assert (
        deduped.count()
        == len(set(ids(deduped)))
        == deduped.select("text").distinct().count()
    )
    assert -3 in ids(deduped) and -3 not in ids(outputs["benchmark_decontamination"])


def test_empty_input_produces_no_sequences(spark, data, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        pq.write_table(
            pq.read_table(f"{data}/{name}.parquet")[:0], tmp_path / f"{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
