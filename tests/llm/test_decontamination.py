import pytest

from pulselake.llm import queries
from pulselake.llm.decontamination import mark_contamination
from pulselake.llm.phrase_index import PhraseIndex
from pulselake.operators import skew
from tests.llm.brute_force import find_benchmark_matches, sha256
from tests.llm.corpora import (
    collect_and_check_passthrough,
    documents,
    make_df,
    make_edge_case_rows,
    prose,
    read_rows,
)
from tests.task_metrics import measure_rows_per_task

ITEM_SCHEMA = "item_id bigint, text string"


@pytest.mark.parametrize("broadcast_limit", [skew.BROADCAST_LIMIT_BYTES, -1])
def test_hits_match_brute_force_on_edge_cases(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(skew, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    question = " ".join(f"w{i}" for i in range(20))
    items = [(10, question), (9, question), (9, "Short Émile"), (3, "x")]
    items += [(None, "no id"), (4, None), (5, "?!"), (6, "ha " * 15)]
    texts = [
        f"{prose(1, 40)} {question.upper().replace(' ', '_-')} {prose(2, 40)}",
        " ".join(question.split()[:12]),
        " ".join(question.split()[3:16]) + " pad" * 247,
        " ".join(question.split()[3:16]) + " pad" * 248,
        "SHORT Émile, short émile, no id",
        "ha " * 40,
    ]
    rows = [
        *enumerate(texts),
        (0, "clean text under a repeated id"),
        (None, question),
        *make_edge_case_rows(),
    ]
    actual = collect_and_check_passthrough(
        mark_contamination(
            documents(spark, rows, "n_hit", "matches"),
            make_df(spark, items, ITEM_SCHEMA),
        )
    )
    assert len(actual) == len(rows)
    assert [
        (row["n_words"], row["n_hit"], row["item_ids"]) for row in actual
    ] == find_benchmark_matches([row["text"] for row in actual], items)
    assert {row["text"] for row in actual if row["contaminated"]} == {
        texts[0],
        texts[2],
        *texts[4:],
        question,
        "x",
    }


def test_persisted_index_supports_proximity_search(spark, tmp_path):
    corpus_df = documents(
        spark,
        list(enumerate(["o a b c", "a o b o c", "a o o o b c", "c b a", "a b o"])),
    )
    index = PhraseIndex.build(corpus_df, f"{tmp_path}/index")
    assert index.postings.count() == 21
    actual = collect_and_check_passthrough(
        mark_contamination(
            corpus_df, make_df(spark, [(1, "a b c")], ITEM_SCHEMA), slop=2, index=index
        )
    )
    spans = {
        (row["doc_id"], match["start"], match["end"], match["gaps"])
        for row in actual
        for match in row["matches"]
    }
    assert spans == {(0, 1, 4, 0), (1, 0, 5, 2)}


def test_documents_pruned_by_index_are_not_shuffled(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    question = prose(1000, 13)
    corpus_df = documents(
        session,
        [*((doc_id, prose(doc_id, 50)) for doc_id in range(500)), (500, question)],
    )
    marked_df = mark_contamination(
        corpus_df, make_df(session, [(1, question)], ITEM_SCHEMA)
    )
    actual = []
    assert (
        0
        < sum(
            map(
                sum,
                measure_rows_per_task(
                    session,
                    lambda: actual.extend(collect_and_check_passthrough(marked_df)),
                ),
            )
        )
        < 10
    )
    assert len(actual) == 501 and [
        row["doc_id"] for row in actual if row["contaminated"]
    ] == [500]


def test_query_matches_brute_force_without_python_udfs(spark, small_data, capsys):
    result_df = queries.benchmark_overlap(spark, small_data)
    result_df.explain()
    plan = capsys.readouterr().out
    assert not any(name in plan for name in ("Python", "Arrow", "Pandas"))
    doc_ids, texts = zip(*read_rows(small_data, "documents", "doc_id", "text"))
    expected = {
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            sha256(",".join(sorted(map(str, item_ids)))),
            n_hit > 0 and 20 * n_hit >= n_words,
        )
        for doc_id, (n_words, n_hit, item_ids) in zip(
            doc_ids,
            find_benchmark_matches(
                texts, read_rows(small_data, "benchmark", "item_id", "text")
            ),
        )
    }
    assert set(map(tuple, result_df.collect())) == expected and any(
        row[-1] for row in expected
    )
