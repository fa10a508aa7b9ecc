"""Tests for source mixing: hand-computed targets, sampling accuracy, and edge cases."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerloom.llm.mixing import (
    assign_cyclic_weights,
    plan_mix,
    repeat_documents,
    compute_source_targets,
)
from ledgerloom.llm.queries import read_corpus_table, source_mix
from ledgerloom.sources.scratch import literal_table
from tests.llm.support import collect_by_key, make_documents_df, split_words
from tests.support import records


def create_weights_df(spark, rows):
    return literal_table(spark, rows, "source string, weight double")


@pytest.mark.parametrize(
    ("budget", "expected"),
    [
        # Initial targets are 400, 200, 100, 300. Both a and b are capped; c and d split the remaining 730.
        (1, {"a": 30, "b": 240, "c": 182.5, "d": 547.5, "e": 0}),
        (9, {"a": 30, "b": 240, "c": 1500, "d": 1200, "e": 0}),
    ],
)
def test_redistributes_excess_until_no_source_exceeds_cap(spark, budget, expected):
    rows = [
        ("a", 10, 4.0),
        ("b", 80, 2.0),
        ("c", 500, 1.0),
        ("d", 400, 3.0),
        ("e", 10, 0.0),
    ]
    targets_df = compute_source_targets(
        literal_table(spark, rows, "source string, source_size long, weight double"),
        budget,
        3,
    )
    assert {row.source: row.target for row in targets_df.collect()} == pytest.approx(
        expected
    )


def test_sampled_size_is_close_to_target_for_each_source(spark, sample_dir):
    rows = records(source_mix(spark, sample_dir))
    rows_by_source = defaultdict(list)
    documents = collect_by_key(read_corpus_table(spark, sample_dir, "documents"))
    assert {row["doc_id"]: row["size"] for row in rows} == {
        doc_id: len(split_words(row["text"])) for doc_id, row in documents.items()
    }
    for row in rows:
        rows_by_source[row["source"]].append(row)
    for group in rows_by_source.values():
        epochs = group[0]["target"] / group[0]["source_size"]
        assert all(
            row["copies"] in (int(epochs), int(epochs) + 1) and row["copies"] <= 3
            for row in group
        )
        assert sum(row["taken"] for row in group) == pytest.approx(
            group[0]["target"], rel=0.02
        )
    assert sum(
        group[0]["target"] for group in rows_by_source.values()
    ) == pytest.approx(sum(row["size"] for row in rows))


def test_sampling_depends_on_seed_but_not_partitioning(spark, spark_at_scale):
    def count_copies(session, seed):
        df = make_documents_df(
            session,
            [(n, "x", "ab"[n % 3 > 0], 1 + n % 9) for n in range(300)],
            "source string, tokens int",
        )
        plan_df = plan_mix(
            df,
            create_weights_df(session, [("a", 1.0), ("b", 1.0)]),
            size=F.col("tokens"),
            seed=seed,
        )
        return Counter(row.doc_id for row in repeat_documents(plan_df).collect())

    assert (
        count_copies(spark_at_scale, 1)
        == count_copies(spark, 1)
        != count_copies(spark, 2)
    )


def test_weights_cycle_by_code_point_with_null_last(spark):
    df = make_documents_df(
        spark,
        [(1, "", source) for source in ("b", None, "é", "B", "", "b")],
        "source string",
    )
    assert dict(assign_cyclic_weights(df).collect()) == {
        "": 1,
        "B": 2,
        "b": 3,
        "é": 1,
        None: 2,
    }


def test_handles_edge_case_rows(spark_at_scale):
    rows = [
        (1, None, "blank"),
        (2, "", "blank"),
        (None, "a b", None),
        (3, "c", "twice"),
        (3, "c", "twice"),
    ]
    rows += [(4, "w " * 500_000, "unweighted")]
    df = make_documents_df(
        spark_at_scale,
        [(*row, "mine", "mine") for row in rows],
        "source string, draw string, size string",
    )
    plan_df = plan_mix(
        df,
        create_weights_df(
            spark_at_scale,
            [("blank", 1.0), (None, 1.0), ("twice", 1.0), ("unweighted", None)],
        ),
    )
    assert Counter(
        plan_df.select(
            "doc_id", "draw", "size", "source_size", "target", "copies"
        ).collect()
    ) == {
        (1, "mine", 0, 0, 0, 0): 1,
        (2, "mine", 0, 0, 0, 0): 1,
        (None, "mine", 2, 2, 6, 3): 1,
        (3, "mine", 1, 2, 6, 3): 2,
        (4, "mine", 500_000, 500_000, 0, 0): 1,
    }


def test_empty_input_returns_no_rows(spark):
    empty_df = make_documents_df(spark, [], "source string")
    assert (
        repeat_documents(plan_mix(empty_df, assign_cyclic_weights(empty_df))).collect()
        == []
    )
