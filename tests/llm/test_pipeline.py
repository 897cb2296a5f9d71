import random
import subprocess
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tapeworks.llm import (
    fingerprints,
    html_text,
    near_dedup,
    pieces,
    queries,
    substring_dedup,
    toxicity,
)
from tapeworks.llm.__main__ import main
from tapeworks.llm.personal import detector, examples
from tapeworks.llm.rows import join_groups
from tapeworks.sources.workspace import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(13)
    clean = {doc_id: " ".join(generate_words(rng, 80)) for doc_id in range(100, 300)}
    # Synthetic toxic documents.
    toxic = {
        doc_id: " ".join([*generate_words(rng, 30), "vermin"])
        for doc_id in range(300, 340)
    }
    duplicates = {400: clean[100].replace(" ", "\n"), 401: clean[101]}
    near_duplicates = {500: clean[102] + " more", 501: "first " + clean[102]}
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *(clean | toxic | duplicates | near_duplicates).items(),
        (103, clean[103]),
        (None, "no id"),
    ]
    source = F.when(F.col("doc_id") % 3 == 0, "web")
    lang = F.when(F.col("doc_id") % 2 == 0, "en")
    docs_df = documents(spark, rows).withColumns({"source": source, "lang": lang})
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(doc_id, int(doc_id in toxic)) for doc_id in clean | toxic]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    input_columns, ids_by_stage = docs_df.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        ids_by_stage.append([row.doc_id for row in docs_df.select("doc_id").collect()])

    # Null, empty and whitespace-only texts are duplicates; deduplication keeps the longest.
    edge_case_ids = range(2, len(EDGE_CASE_TEXTS))
    assert set(ids_by_stage[0]) == {doc_id for doc_id, _ in rows} - toxic.keys()
    assert sorted(ids_by_stage[1]) == [
        *edge_case_ids,
        *clean,
        *near_duplicates,
    ] and sorted(ids_by_stage[2]) == [*edge_case_ids, *clean]
    assert set(ids_by_stage[3]) < set(ids_by_stage[2]) and len(
        ids_by_stage[3]
    ) == pytest.approx(len(ids_by_stage[2]) / 2, rel=0.25)
    assert sorted(ids_by_stage[4]) == sorted(ids_by_stage[3])
    tokenizer = SentencePieceProcessor(model_file=queries.get_tokenizer_model_path())
    assert all(
        tokenizer.decode(row.ids) == dict(rows)[row.doc_id] for row in docs_df.collect()
    )


def test_pipeline_handles_empty_tables(spark, sample_dir, tmp_path):
    for name in ("documents", "labels"):
        queries.read_table(spark, sample_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_cli_writes_parquet_output(spark, sample_dir, tmp_path):
    main(
        [
            "extract_main_text",
            "--data-dir",
            sample_dir,
            "--output",
            f"{tmp_path}/articles",
        ]
    )
    assert (
        spark.read.parquet(f"{tmp_path}/articles").count()
        == queries.read_table(spark, sample_dir, "pages").count()
    )


def test_join_groups_handles_broadcast_and_non_broadcast_groups(spark):
    df = spark.range(45_000).withColumn(
        "group", F.greatest(F.lit(0), F.col("id") - 15_000)
    )
    joined_df = join_groups(df, df.groupBy("group").count(), "group", "count")
    assert tuple(joined_df.select(F.count("*"), F.sum("count")).first()) == (
        45_000,
        15_001**2 + 29_999,
    )


def test_executor_code_unpickles_without_package_installed(tmp_path):
    tasks = [
        detector._detect_pii,
        detector._label_candidates,
        examples._annotate_batches,
        fingerprints.phrases,
    ]
    tasks += [
        html_text.LineBlockConfig,
        near_dedup.LSHForestConfig,
        pieces._ChunkTableSteps,
        substring_dedup._DuplicateSearch,
        toxicity._build_examples,
    ]
    script = "import pickle, sys; sys.modules['tapeworks'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(tasks),
        cwd=tmp_path,
        check=True,
        timeout=60,
    )
