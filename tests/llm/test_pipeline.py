import pytest

import corpus_pipeline
from pulselake.llm import queries
from pulselake.llm.corpus import SCHEMAS
from pulselake.llm.tokenization import decode
from tests.llm.corpora import (
    collect_and_check_passthrough,
    make_df,
    make_edge_case_rows,
    prose,
    write_tables,
)

QUERIES = [
    queries.benchmark_overlap,
    queries.near_duplicate_groups,
    queries.secret_findings,
    queries.quality_scores,
    queries.page_main_text,
    queries.sampled_pieces,
    queries.balanced_shards,
    queries.quality_verdicts,
    queries.repeated_passages,
    corpus_pipeline.run,
]


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_yield_no_rows(spark, tmp_path, query):
    assert query(spark, write_tables(tmp_path)).collect() == []


def test_each_stage_takes_effect_and_preserves_unaffected_data(spark, tmp_path):
    question = prose(50, 30)
    # This is a fake password used only for testing.
    text_with_secret = f"{prose(4, 60)} password=0123456789abcdefgh {prose(5, 9)}"
    texts = [
        prose(1, 200),
        prose(1, 200) + " more",
        "buy now " * 30,
        f"{prose(3, 90)} {question}",
        text_with_secret,
    ]
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in [*enumerate(texts), *make_edge_case_rows()]
    ]
    data_dir = write_tables(tmp_path, benchmark=[(1, question)])
    docs_df = make_df(
        spark, rows, SCHEMAS["documents"], "kept", "contaminated", "secrets", "aside"
    )
    input_dtypes, ids_by_stage = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        ids_by_stage[name] = sorted(
            -1 if row["doc_id"] is None else row["doc_id"]
            for row in collect_and_check_passthrough(docs_df)
        )

    assert ids_by_stage["quality_rules"] == [-1, 0, 1, 3, 4, 9005, 9007, 9007, 9007]
    assert ids_by_stage["near_dedup"] == [-1, 0, 3, 4, 9005, 9007, 9007]
    assert (
        ids_by_stage["decontamination"]
        == ids_by_stage["secret_scan"]
        == ids_by_stage["sentencepiece"]
        == [-1, 0, 4, 9005, 9007, 9007]
    )
    decoded = {
        row["doc_id"]: (row["text"], row["n_chars"])
        for row in collect_and_check_passthrough(
            decode(docs_df, queries.default_piece_model())
        )
    }
    redacted = text_with_secret.replace("0123456789abcdefgh", "[REDACTED]")
    assert (decoded[0], decoded[4]) == ((texts[0], None), (redacted, len(redacted)))
