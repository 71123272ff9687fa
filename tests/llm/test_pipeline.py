"""Tests for the end-to-end corpus pipeline and for each job on edge-case and empty tables.

The documents, toxic terms and benchmark item are synthetic.
"""

import random

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from staylens.llm import jobs
from staylens.llm.mixing import DOCUMENTS_PER_BLOCK
from tests.llm.corpus import DOCUMENT_SCHEMA, generate_text
from tests.support import close, frame, values

LEARNING_JOBS = [jobs.toxicity_scores, jobs.quality_scores, jobs.document_languages]
JOBS = [
    jobs.benchmark_overlaps,
    jobs.exact_duplicates,
    jobs.near_duplicates,
    jobs.source_mixture,
    jobs.secret_spans,
    *LEARNING_JOBS,
]
CONFLICTING_COLUMNS = """
    row content range key place length payload words seed bits node label ticket lane pile rank
    block slot position selected kept score verdict held_out with.dot
""".split()


def write_data_folder(spark, data_dir, docs, labels, items) -> str:
    docs.write.parquet(f"{data_dir}/documents.parquet")
    labels = frame(spark, "doc_id long, quality int, toxic int", labels)
    labels.write.parquet(f"{data_dir}/labels.parquet")
    frame(spark, "item_id long, text string", items).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module", params=["odd", "empty"])
def difficult(request, spark, tmp_path_factory):
    """Return a data directory and its documents, covering nulls, duplicates and column conflicts."""
    rows = [(1, "Same text.", "aa", "web")] * 2 + [
        (2, None, None, None),
        (3, "", "", ""),
    ]
    rows += [(None, "No id here", "bb", "web"), (-4, "\x00😀 é", None, "web")]
    labels = [(1, 1, 0), (1, 1, 0), (2, 0, 1), (3, None, None), (None, 1, 1)]
    items = [(None, None)]
    if request.param == "empty":
        rows = labels = items = []
    docs = frame(spark, DOCUMENT_SCHEMA, rows).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("own"))
    )
    data_dir = write_data_folder(
        spark, tmp_path_factory.mktemp("corpus"), docs, labels, items
    )
    return data_dir, spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    rng = random.Random(17)
    texts = [generate_text(rng, 8) for _ in range(119)] + [generate_text(rng, 2_000)]
    item = generate_text(rng, 4)
    texts += [
        f"{generate_text(rng, 3)} Blorft. {generate_text(rng, 3)} Plonx."
        for _ in range(30)
    ]
    texts += [
        texts[0].replace(" ", ""),
        f"{texts[119]} Onemore",
        f"{generate_text(rng, 5)} {item}",
    ]
    rows = [
        (n, text, "aa", "books" if n % 5 == 0 else "web")
        for n, text in enumerate(texts)
    ]
    labels = [(n, 1, int(n >= 120)) for n in range(140)]
    data_dir = write_data_folder(
        spark, tmp_path, frame(spark, DOCUMENT_SCHEMA, rows), labels, [(0, item)]
    )

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    removed_ids = []
    for name, step in corpus_pipeline.STAGES[:-1]:
        step(spark, docs, data_dir).write.parquet(f"{tmp_path}/{name}")
        output_df = spark.read.parquet(f"{tmp_path}/{name}")
        removed_ids.append(values(docs.exceptAll(output_df), "doc_id"))
        docs = output_df
    assert removed_ids == [list(range(120, 150)), [150], [151], [152]]

    mixed = corpus_pipeline.run(spark, data_dir)
    assert set(values(mixed, "doc_id")) < set(range(120))
    counts = dict(values(mixed.groupBy("source").count()))
    assert counts["books"] == 24
    assert abs(counts["web"] - 2 / 3 * sum(counts.values())) < DOCUMENTS_PER_BLOCK


@pytest.mark.parametrize("name, step", corpus_pipeline.STAGES)
def test_stages_preserve_schema_and_row_values(spark, difficult, name, step):
    data_dir, docs = difficult
    output_df = step(spark, docs, data_dir).drop("mix_position")
    assert output_df.dtypes == docs.dtypes
    output_rows = values(output_df)
    input_rows = values(docs)
    assert set(output_rows) <= set(input_rows) and bool(output_rows) == bool(input_rows)


@pytest.mark.parametrize("job", JOBS)
def test_jobs_return_one_row_per_input_row(spark, difficult, job):
    data_dir, docs = difficult
    output_ids = [row.doc_id for row in job(spark, data_dir).collect()]
    assert sorted(output_ids, key=str) == sorted(values(docs, "doc_id"), key=str)


@pytest.mark.parametrize("job", LEARNING_JOBS)
def test_held_out_labels_and_metadata_do_not_leak_into_scores(spark, tmp_path, job):
    rng = random.Random(18)
    texts = [generate_text(rng, 3, ("aa", "bb")[n % 2]) for n in range(90)]

    def run_job(name: str, flipped_ids: set[int]) -> list[tuple]:
        classes = [(n + (n in flipped_ids)) % 2 for n in range(90)]
        rows = [
            (n, texts[n], ("aa", "bb")[label], name) for n, label in enumerate(classes)
        ]
        labels = [(n, label, label) for n, label in enumerate(classes)]
        data_dir = write_data_folder(
            spark, tmp_path / name, frame(spark, DOCUMENT_SCHEMA, rows), labels, []
        )
        return values(job(spark, data_dir), "doc_id", "held_out", "score")

    baseline = run_job("honest", set())
    held_out_ids = {doc_id for doc_id, is_held_out, _ in baseline if is_held_out}
    assert held_out_ids and close(run_job("tampered", held_out_ids), baseline)
