"""End-to-end pipeline tests with known cases. All texts and addresses are synthetic."""

import random

import pytest

import corpus_pipeline
from tests.llm.corpus import DOCUMENT_SCHEMA, junk, prose, table
from vitalmatch.sources.scratch import materialize


def write_tables(spark, folder, documents=(), labels=(), benchmark=()):
    tables = {
        "documents": (documents, DOCUMENT_SCHEMA),
        "labels": (labels, "doc_id long, quality int"),
        "benchmark": (benchmark, "item_id long, text string"),
    }
    for name, (rows, schema) in tables.items():
        table(spark, rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_each_stage_affects_only_its_target_rows(spark, tmp_path):
    rng = random.Random(15)
    question = prose(rng, 30)
    langs = {n: "ka" if n % 4 else "lo" for n in range(260)}
    clean = {n: prose(rng, 100, langs[n]) for n in range(200)}
    low_quality = {n: junk(rng, 100) for n in range(200, 260)} | {260: None, 261: ""}
    duplicates = {300: clean[1], 301: clean[2] + " kiki"}
    contaminated_or_pii = {
        400: f"{prose(rng, 50)} {question}",
        500: f"{prose(rng, 90)} kiro@mail.example",
    }
    texts = (
        clean
        | low_quality
        | duplicates
        | contaminated_or_pii
        | {None: prose(rng, 3_000)}
    )
    rows = [
        (n, text, langs.get(n), None, len(text) if text else None)
        for n, text in texts.items()
    ]
    labels = [(n, int(n in clean)) for n in range(260) if n % 3]
    data_dir = write_tables(spark, tmp_path, rows + rows[:5], labels, [(1, question)])

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, data_dir))
        stage_outputs.append(docs.collect())
        docs = docs.selectExpr(
            *corpus_pipeline.DOCUMENT_COLUMNS, "0 AS contaminated", "0 AS rate"
        )
    filtered, deduplicated, decontaminated, redacted, mixed = stage_outputs

    def get_ids(rows):
        return {row.doc_id for row in rows}

    assert {tuple(rows[0].asDict()) for rows in stage_outputs[:-1]} == {
        corpus_pipeline.DOCUMENT_COLUMNS
    }
    assert get_ids(filtered) == texts.keys() - low_quality.keys()
    assert get_ids(deduplicated) == get_ids(filtered) - duplicates.keys() and len(
        deduplicated
    ) == len(get_ids(deduplicated))
    assert get_ids(decontaminated) == get_ids(deduplicated) - {400}
    (redacted_row,) = set(redacted) - set(decontaminated)
    assert redacted_row.text == contaminated_or_pii[500].replace(
        "kiro@mail.example", "[EMAIL]"
    )
    assert (redacted_row.n_chars, len(redacted)) == (
        len(redacted_row.text),
        len(decontaminated),
    )
    assert {row[:5] for row in mixed} <= set(redacted)
    total_tokens = sum(len(row.text.split()) for row in redacted)
    minority_domain_tokens = sum(row.n_tokens for row in mixed if row.domain == "lo")
    assert minority_domain_tokens == pytest.approx(total_tokens / 2, rel=0.1)


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    mixed = corpus_pipeline.run(spark, write_tables(spark, tmp_path))
    assert mixed.isEmpty()
    assert mixed.columns[5:] == ["domain", "n_tokens", "rate", "copy"]
