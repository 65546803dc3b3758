"""Mix sources to target weights, using fixed-size blocks of words apportioned by the Sainte-Laguë method.

Each source's documents are concatenated in seeded random order into a circular sequence, which is split into blocks.
The source's quota is read sequentially, shard by shard, from a seeded random starting block. A quota of less than one
epoch is therefore a random sample, and a larger one repeats nothing until the whole source has been used. Consecutive
blocks stay together, so smaller blocks give finer-grained quotas without splitting more documents.
"""

import math
import random
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazeline.llm.common.arrays import lengths_to_offsets
from hazeline.llm.common.documents import (
    read_corpus,
    words_with_whitespace,
    unwrap_rows,
    sanitized_text,
    word_count,
    wrap_rows,
)
from hazeline.llm.common.staging import stored
from hazeline.llm.mixing.apportionment import (
    allocate_capped_budget,
    sainte_lague,
    shard_quotas,
)
from hazeline.sources.inputs import create_local_dataframe

# The mix is planned on the driver, with one quota per source and shard. Plans with more quotas than this are rejected.
MAX_QUOTAS = 1_000_000

# Source names are prefixed to form a null-safe join key that sorts the null source last.
_NAMED, _UNNAMED = "+", "-"
_PLAN_SCHEMA = "source string, source_size bigint, target double, draws array<struct<shard:int,start:bigint,stop:bigint>>"


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix: sample ``budget`` times the corpus word count, using no word more than ``max_repeats`` times.

    ``weights`` maps sources to weights; unlisted sources get 0. If it is a sequence, the weights are assigned
    cyclically to the sources in code point order, with null last.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (3, 1, 2)
    budget: float = 1.5
    max_repeats: int = 2
    block_words: int = 32
    shards: int = 16
    seed: int = 0

    def weights_of(self, sources: Sequence[str | None]) -> np.ndarray:
        if isinstance(self.weights, Mapping):
            return np.array([self.weights.get(source, 0) for source in sources], float)
        return np.resize(np.array(self.weights, float), len(sources))


def plan_mix(
    docs: DataFrame, config: MixConfig = MixConfig(), with_text: bool = True
) -> DataFrame:
    """Add each document's ``size`` in words, its ``source_size`` and ``target``, and the spans sampled from it.

    ``spans`` lists each sampled span as a shard and a zero-based, half-open word range; ``taken`` is their total
    length. Each source ends up within about one block of its target, and any positive target gets at least one block.
    Null is treated as a regular source. Texts without words are never sampled, and duplicate rows are sampled
    separately. The result depends only on the rows and the seed. If ``with_text`` is false, ``text`` is omitted from
    the result, so it is read once and never shuffled.
    """
    source = F.coalesce(
        F.concat(F.lit(_NAMED), F.col("source").cast("string")), F.lit(_UNNAMED)
    )
    order = F.shiftrightunsigned(
        F.xxhash64(F.lit(config.seed), "doc_id", sanitized_text()), 1
    )
    # Compute each source's running sum in slices of the sort key, so that no task sees more than sqrt(row count) rows.
    slice_bits = 63 - math.isqrt(docs.count()).bit_length()
    rows = wrap_rows(
        docs, source=source, order=order, size=word_count(sanitized_text())
    )
    if not with_text:
        rows = stored(rows.withColumn("row", F.col("row").dropFields("text")))
    rows = rows.withColumn("slice", F.shiftright("order", slice_bits))

    slices = stored(
        rows.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    )
    slice_plans = slices.withColumn(
        "slice_start", _exclusive_running_sum("slice_size", ["source"], "slice")
    )
    slice_plans = slice_plans.join(
        F.broadcast(_build_source_plans(slices, config)), "source"
    )
    slice_plans = slice_plans.withColumn(
        "draws", _within(F.col("draws"), F.col("slice_start"), F.col("slice_size"))
    )

    rows = rows.withColumn(
        "start", _exclusive_running_sum("size", ["source", "slice"], "order")
    ).join(slice_plans, ["source", "slice"])
    rows = rows.withColumn(
        "spans", _within(F.col("draws"), F.col("start"), F.col("size"))
    )
    sampled_words = F.aggregate(
        "spans",
        F.lit(0).cast("bigint"),
        lambda total, span: total + span["stop"] - span["start"],
    )
    size_columns = {name: F.col(name) for name in ("size", "source_size", "target")}
    return unwrap_rows(rows, **size_columns, taken=sampled_words, spans=F.col("spans"))


def mix_sources(
    docs: DataFrame, config: MixConfig = MixConfig(), shard_column: str | None = "shard"
) -> DataFrame:
    """Return the mixed corpus: one row per span from :func:`plan_mix`, with its shard and its words as ``text``."""
    planned = plan_mix(
        wrap_rows(docs, **{name: F.col(name) for name in ("doc_id", "source", "text")}),
        config,
    )
    spans = planned.select("row", "size", F.inline("spans"))
    text = F.col("row.text")
    num_words = F.col("stop") - F.col("start")
    span_text = F.array_join(
        F.slice(
            words_with_whitespace(text),
            (F.col("start") + 1).cast("int"),
            num_words.cast("int"),
        ),
        "",
    )
    extra_columns = {shard_column: F.col("shard")} if shard_column else {}
    return unwrap_rows(
        spans,
        text=F.when(num_words == F.col("size"), text).otherwise(span_text),
        **extra_columns,
    )


def source_mix(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Plan a mix of 150% of the corpus word count, with cyclic source weights 3, 1, 2 and no word used over twice."""
    planned = plan_mix(
        read_corpus(spark, data_dir), MixConfig(seed=seed), with_text=False
    )
    return planned.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "spans"
    )


def _build_source_plans(slices: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per source with its size, its target and the word ranges assigned to each shard."""
    max_sources = MAX_QUOTAS // config.shards
    totals = sorted(
        slices.groupBy("source")
        .agg(F.sum("slice_size"))
        .limit(max_sources + 1)
        .collect()
    )
    if len(totals) > max_sources:
        raise ValueError(
            f"A mix of {config.shards} shards takes {max_sources} sources at most; use fewer shards."
        )
    sizes = np.array([size for _, size in totals], np.int64)
    weights = config.weights_of(
        [None if key == _UNNAMED else key.removeprefix(_NAMED) for key, _ in totals]
    )
    targets = allocate_capped_budget(
        config.budget * sizes.sum(), weights, config.max_repeats * sizes
    )
    block_counts = sainte_lague(
        targets, round(targets.sum() / config.block_words), at_least=1
    )
    plans = [
        (
            key,
            size,
            float(target),
            list(_select_block_ranges(key, size, quotas, config)),
        )
        for (key, size), target, quotas in zip(
            totals, targets, shard_quotas(block_counts, config.shards).T
        )
    ]
    return create_local_dataframe(slices.sparkSession, plans, _PLAN_SCHEMA)


def _select_block_ranges(
    source: str, size: int, quotas: np.ndarray, config: MixConfig
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(shard, start, stop)`` word ranges for each shard's blocks, split where they wrap around the source."""
    start_offset = random.Random(f"{config.seed}/{source}").randrange(
        0, max(size, 1), config.block_words
    )
    boundaries = (
        start_offset
        + np.minimum(
            lengths_to_offsets(quotas) * config.block_words, config.max_repeats * size
        )
    ).tolist()
    for shard, (start, stop) in enumerate(zip(boundaries, boundaries[1:])):
        while start < stop:
            num_words = min(stop - start, size - start % size)
            yield shard, start % size, start % size + num_words
            start += num_words


def _exclusive_running_sum(
    size: str, partition_keys: Sequence[str], order: str
) -> Column:
    window = (
        Window.partitionBy(*partition_keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(size).over(window) - F.col(size)


def _within(spans: Column, start: Column, size: Column) -> Column:
    """Clip ``spans`` to ``[start, start + size)``, make them relative to ``start`` and drop the empty ones."""

    def clip_span(span: Column) -> Column:
        clipped_start = F.greatest(span["start"] - start, F.lit(0))
        clipped_stop = F.least(span["stop"] - start, size)
        return F.struct(
            span["shard"].alias("shard"),
            clipped_start.alias("start"),
            clipped_stop.alias("stop"),
        )

    return F.filter(
        F.transform(spans, clip_span), lambda span: span["start"] < span["stop"]
    )
