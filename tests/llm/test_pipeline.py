"""Test that each pipeline stage removes only the bad records injected for that stage."""

import hashlib
import random

import corpus_pipeline
from tests.comparing import assert_rows, to_sorted_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, generate_prose, table


def write_tables(spark, data_dir, rows, benchmark_text):
    make_documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = table(spark, [(1, benchmark_text)], item_id="int64", text="string")
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")


def test_each_stage_filters_previous_stage_output(spark, tmp_path):
    rng = random.Random(11)
    clean = {n: "\n".join(generate_prose(rng, 4) for _ in range(4)) for n in range(60)}
    clean |= {
        60: generate_prose(rng, 30),
        61: generate_prose(rng, 9000),
        None: generate_prose(rng, 8),
    }
    benchmark_text = generate_prose(rng, 3)
    unique_line = generate_prose(rng, 5)
    # Synthetic low-quality documents.
    junk = {
        100 + n: generate_prose(rng, 9).upper().replace(" ", "!! ") for n in range(10)
    }
    injected = {
        200: clean[0],
        201: f"{unique_line}\n{clean[1]}",
        202: f"{clean[60]} Fin.",
    }
    injected[203] = f"{generate_prose(rng, 6)} {benchmark_text}"
    rows = [*(clean | junk | injected).items(), (2, clean[2]), *EDGE_CASE_ROWS[:3]]
    write_tables(spark, tmp_path, rows, benchmark_text)

    docs_df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    remaining_ids = set(dict(rows))
    dropped_by_stage = [{*junk, 901, 902, 903}, {200}, {202}, {203}]
    for (name, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_by_stage):
        stage(spark, docs_df, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        output_df, remaining_ids = (
            spark.read.parquet(f"{tmp_path}/{name}"),
            remaining_ids - dropped_ids,
        )
        assert output_df.schema == docs_df.schema
        assert {
            doc_id for (doc_id,) in to_sorted_tuples(output_df, "doc_id")
        } == remaining_ids
        docs_df = output_df
    texts = clean | {201: unique_line}
    expected = [
        (key, hashlib.sha256(text.encode()).hexdigest()) for key, text in texts.items()
    ]
    tokens_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path))
    assert_rows(tokens_df, expected, "doc_id", "decoded_sha256")


def test_pipeline_completes_when_first_stage_drops_all_rows(spark, tmp_path):
    write_tables(spark, tmp_path, EDGE_CASE_ROWS[:3], "an item that nothing holds")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == ["doc_id", "n_tokens", "token_ids", "decoded_sha256"]
    assert result.count() == 0
