from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from hazeline.llm.dedup.order_minhash import (
    OrderMinHash,
    document_fingerprints,
    with_fingerprints,
)
from hazeline.sources.inputs import create_local_dataframe
from tests.comparing import get_physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, apply_random_edits, generate_text
from tests.rows import evaluate_expression

SKETCH = OrderMinHash()


def spark_xxhash64(*parts: bytes) -> np.uint64:
    """Reproduce Spark's ``xxhash64`` over multiple values."""
    state = 42
    for part in parts:
        state = xxh64_intdigest(part, state)
    return np.uint64(state)


def brute_force_sketch(text: str, sketch: OrderMinHash) -> str:
    """Compute the reference fingerprint by re-sorting all k-mers for each permutation."""
    tokens = text.encode().split()
    kmer_counts = Counter()
    hashed_kmers = []
    for position in range(max(len(tokens) - sketch.kmer_tokens, 0) + 1):
        kmer = spark_xxhash64(*tokens[position : position + sketch.kmer_tokens]).astype(
            np.int32
        )
        fields = np.int64(kmer), np.int32(kmer_counts[kmer]), np.int32(sketch.seed)
        hashed_kmers.append(
            (
                position,
                int(
                    spark_xxhash64(*(field.tobytes() for field in fields)).astype(
                        np.int32
                    )
                ),
            )
        )
        kmer_counts[kmer] += 1
    fingerprint = ""
    for offset in range(0, 2**32, 2**32 // sketch.tuples):
        sorted_kmers = (
            sorted(hashed_kmers, key=lambda entry: (entry[1] - offset) % 2**32)
            * sketch.tuple_size
        )
        min_hashes = (
            np.int64(value).tobytes()
            for _, value in sorted(sorted_kmers[: sketch.tuple_size])
        )
        fingerprint += f"{spark_xxhash64(*min_hashes) >> 32:08x}"
    return fingerprint


def compute_similarities(
    spark, pairs: list[tuple], sketch: OrderMinHash = SKETCH
) -> list[float]:
    fingerprints_df = with_fingerprints(
        create_local_dataframe(spark, pairs, "a string, b string"),
        {"a": "a", "b": "b"},
        sketch,
    )
    return [
        value
        for (value,) in fingerprints_df.select(
            sketch.likeness(F.col("a"), F.col("b"))
        ).collect()
    ]


def test_fingerprints_match_brute_force(spark):
    texts = [
        "",
        "one",
        "one two",
        "la " * 50,
        "a b a b c a b a b",
        generate_text(1, 7),
        generate_text(2, 64),
        generate_text(3, 500),
    ]
    for sketch in (
        SKETCH,
        OrderMinHash(kmer_tokens=3, tuple_size=3, tuples=16, seed=5),
    ):
        assert evaluate_expression(spark, sketch.fingerprint, "string", texts) == [
            brute_force_sketch(text, sketch) for text in texts
        ]


def test_identical_texts_have_similarity_one_and_null_is_treated_as_empty(spark):
    assert set(
        compute_similarities(
            spark, [*zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS), (None, ""), ("", " \n")]
        )
    ) == {1.0}


def test_similarity_decreases_with_edit_count(spark):
    text = generate_text(1, 2000)
    edited_texts = [
        apply_random_edits(text, num_edits, 0) for num_edits in (10, 200, 800)
    ]
    few_edits, some_edits, many_edits, unrelated = compute_similarities(
        spark, [(text, other) for other in (*edited_texts, generate_text(2, 2000))]
    )
    assert 0.9 < few_edits > some_edits > many_edits > unrelated == 0


def test_reordering_or_repeating_content_lowers_similarity(spark):
    blocks = [generate_text(seed, 400) for seed in range(10)]
    pairs = [
        (" ".join(blocks), " ".join(reversed(blocks))),
        (f"{blocks[0]} " * 2, f"{blocks[0]} " * 8),
    ]
    reordered, repeated = compute_similarities(spark, pairs, OrderMinHash(tuples=256))
    assert reordered < 0.45
    assert 0.1 < repeated < 0.4


def test_physical_plan_has_no_python_udf_or_shuffle(spark, small_dir):
    plan = get_physical_plan(document_fingerprints(spark, small_dir))
    assert "Python" not in plan and "Exchange" not in plan
