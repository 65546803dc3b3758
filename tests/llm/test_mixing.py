from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hazeline.llm.mixing import sources
from hazeline.llm.mixing.apportionment import (
    allocate_capped_budget,
    sainte_lague,
    shard_quotas,
)
from hazeline.llm.mixing.sources import MixConfig, mix_sources, plan_mix, source_mix
from tests.llm.corpus import EDGE_CASE_ROWS, Document, documents, split_words
from tests.rows import collect_sorted

VOTES = st.lists(st.integers(0, 60), min_size=1, max_size=8).filter(any)


def numbered(doc_id: int, num_words: int, source: str | None) -> Document:
    return Document(
        doc_id,
        " ".join(f"{doc_id}/{position}" for position in range(num_words)),
        source=source,
    )


ROWS = [
    numbered(i, 20 + i % 50, [None, "b", "Z", "é", "b", "b"][i % 6]) for i in range(240)
]


@settings(deadline=None, database=None, derandomize=True)
@given(VOTES, st.integers(0, 300))
def test_sainte_lague_matches_sequential_highest_quotient_allocation(votes, seats):
    allocation = [0] * len(votes)
    for _ in range(seats):
        allocation[
            max(
                range(len(votes)),
                key=lambda party: Fraction(votes[party], 2 * allocation[party] + 1),
            )
        ] += 1
    assert sainte_lague(np.array(votes), seats).tolist() == allocation


@settings(deadline=None, database=None, derandomize=True)
@given(VOTES, st.integers(1, 9))
def test_shard_quotas_are_balanced_and_cover_all_blocks(block_counts, num_shards):
    quotas = shard_quotas(np.array(block_counts), num_shards)
    assert quotas.min() >= 0
    assert quotas.sum(axis=0).tolist() == block_counts
    assert np.ptp(quotas.sum(axis=1)) <= 1


def test_excess_budget_is_redistributed_until_no_cap_is_exceeded():
    assert allocate_capped_budget(
        120, np.array([3.0, 1, 2, 0]), np.array([10, 500, 60, 9])
    ).tolist() == [10, 50, 60, 0]
    assert allocate_capped_budget(
        120, np.array([1.0, 1]), np.array([0, 20])
    ).tolist() == [0, 20]


def test_sources_are_weighted_in_code_point_order_and_sampled_close_to_target(spark):
    plan_pdf = (
        plan_mix(documents(spark, ROWS), MixConfig(budget=0.5))
        .toPandas()
        .fillna({"source": "none"})
    )
    totals = (
        plan_pdf.groupby("source")
        .agg({"target": "first", "taken": "sum"})
        .loc[["Z", "b", "é", "none"]]
    )
    assert list(totals.target) == pytest.approx(
        0.5 * plan_pdf["size"].sum() * np.array([3, 1, 2, 3]) / 9
    )
    assert (totals.taken - totals.target).abs().max() <= MixConfig.block_words


def test_mix_balances_shards_and_exhausts_source_before_repeating_words(spark):
    mixed_rows = mix_sources(
        documents(spark, ROWS), MixConfig({"b": 1, None: 1}, budget=1, shards=4)
    ).collect()
    shard_sizes = Counter(
        row.shard for row in mixed_rows for _ in split_words(row.text)
    )
    assert (
        len(shard_sizes) == 4
        and np.ptp(list(shard_sizes.values())) <= 2 * MixConfig.block_words
    )
    word_counts = Counter(word for row in mixed_rows for word in split_words(row.text))
    assert {
        word_counts[word]
        for row in ROWS
        if row.source == "b"
        for word in split_words(row.text)
    } == {1, 2}
    assert {row.source for row in mixed_rows} == {"b", None}
    assert max(word_counts.values()) == 2


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    def collect_sampled_spans(num_partitions: int, seed: int) -> list[tuple]:
        return collect_sorted(
            plan_mix(
                documents(spark, ROWS).repartition(num_partitions), MixConfig(seed=seed)
            ),
            "doc_id",
            "spans",
        )

    assert (
        collect_sampled_spans(1, 0)
        == collect_sampled_spans(5, 0)
        != collect_sampled_spans(5, 1)
    )


def test_edge_case_and_duplicate_rows_are_sized_and_sampled_independently(spark):
    plan_pdf = plan_mix(
        documents(
            spark, [*EDGE_CASE_ROWS, numbered(1, 3, "tiny"), (2, None, None, "void")]
        )
    ).toPandas()
    assert list(plan_pdf["size"]) == [len(split_words(text)) for text in plan_pdf.text]
    assert (plan_pdf.taken <= 2 * plan_pdf["size"]).all()
    assert dict(plan_pdf.groupby("source").taken.sum()[["tiny", "void"]]) == {
        "tiny": 6,
        "void": 0,
    }


@pytest.mark.parametrize("rows", [[*ROWS, *EDGE_CASE_ROWS], []], ids=["odd", "empty"])
def test_plan_without_text_column_samples_same_words(spark, rows):
    with_text_df, without_text_df = (
        plan_mix(documents(spark, rows), with_text=with_text)
        for with_text in (True, False)
    )
    assert without_text_df.columns == with_text_df.drop("text").columns
    assert Counter(map(repr, without_text_df.collect())) == Counter(
        map(repr, with_text_df.drop("text").collect())
    )


def test_source_mix_upsamples_corpus_by_half(spark, medium_dir):
    plan_pdf = source_mix(spark, medium_dir).toPandas()
    totals = plan_pdf.groupby("source").agg(
        {"size": "sum", "source_size": "first", "target": "first", "taken": "sum"}
    )
    assert totals.target.sum() == pytest.approx(1.5 * totals["size"].sum())
    assert (totals["size"] == totals.source_size).all() and (
        totals.target <= 2 * totals.source_size
    ).all()
    assert (totals.taken - totals.target).abs().max() <= MixConfig.block_words


def test_plan_mix_rejects_too_many_sources(spark, monkeypatch):
    monkeypatch.setattr(sources, "MAX_QUOTAS", 3 * MixConfig.shards)
    with pytest.raises(ValueError, match="3 sources at most"):
        plan_mix(documents(spark, ROWS))
