from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hazeline.llm.dedup.exact_copies import (
    exact_copy_groups,
    mark_exact_duplicates,
    find_duplicate_fingerprints,
)
from hazeline.llm.dedup.quotient_filter import QuotientFilter
from tests.llm.corpus import EDGE_CASE_ROWS, Document, documents

# Very small and very large values collide in the first and last slots, producing long, shifted runs.
FINGERPRINTS = (
    st.integers(0, 2**64 - 1) | st.integers(0, 20) | st.integers(2**64 - 20, 2**64 - 1)
)
MULTISETS = st.dictionaries(
    FINGERPRINTS, st.sampled_from([1, 1, 2, 3, 1000, 2**60 + 5]), max_size=60
)


def build_quotient_filter(counts: dict[int, int]) -> QuotientFilter:
    sorted_keys = sorted(counts)
    return QuotientFilter.of(
        np.array(sorted_keys, np.uint64),
        np.array([counts[key] for key in sorted_keys], np.int64),
    )


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(MULTISETS, min_size=1, max_size=4))
def test_quotient_filters_of_any_size_serialise_and_merge_losslessly(multisets):
    deserialised_filters = [
        QuotientFilter.from_bytes(build_quotient_filter(counts).to_bytes())
        for counts in multisets
    ]
    fingerprints, counts = QuotientFilter.merged(deserialised_filters).entries()
    assert list(zip(fingerprints.tolist(), counts.tolist())) == sorted(
        sum(map(Counter, multisets), Counter()).items()
    )


def test_reports_only_duplicate_fingerprints(spark):
    fingerprints_df = spark.range(0, 900, numPartitions=7).selectExpr(
        "if(id % 3 = 0, -1, if(id < 3, 1, id)) AS fingerprint"
    )
    assert dict(find_duplicate_fingerprints(fingerprints_df).collect()) == {
        -1: 300,
        1: 2,
    }


@pytest.mark.parametrize(
    "fingerprint",
    [F.xxhash64, lambda text: F.length(text) % 3],
    ids=["sound", "colliding"],
)
def test_keeps_one_row_with_max_id_per_distinct_text(spark, as_if_huge, fingerprint):
    rows = [
        *EDGE_CASE_ROWS,
        *(Document(i, "hot") for i in range(40)),
        Document(50, "Hot"),
        Document(51, "hot "),
    ]
    marked_rows = mark_exact_duplicates(
        documents(spark, rows).repartition(3), fingerprint
    ).collect()
    for row in marked_rows:
        group_ids = [doc.doc_id for doc in rows if (doc.text or "") == (row.text or "")]
        assert (row.keep_id, row.group_size) == (
            max(set(group_ids) - {None}, default=None),
            len(group_ids),
        )
        assert row.doc_id == row.keep_id or not row.kept
    assert sorted(row.text or "" for row in marked_rows if row.kept) == sorted(
        {row.text or "" for row in rows}
    )
