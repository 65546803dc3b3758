"""Pseudonymisation: map each detected entity to a unique surrogate that is consistent across the corpus.

Only mentions are shuffled to assign surrogates, and only texts that contain mentions are rewritten. No Python code
runs on the executors.
"""

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.columns import optimization_barrier
from hazeline.llm.common.documents import (
    sha256_digest,
    document_id,
    bind_once,
    read_corpus,
    unwrap_rows,
    sanitized_text,
    wrap_rows,
)
from hazeline.llm.common.joins import split_by_match
from hazeline.llm.common.staging import Stage, staging
from hazeline.llm.privacy.entities import (
    NAME,
    normalize_mention,
    classify_mention,
    build_mention_pattern,
    extract_name_words,
)
from hazeline.llm.privacy.lookalikes import (
    build_given_name_mapping,
    interleave,
    generate_surrogate,
    match_mention_format,
)
from hazeline.operators.skew import salted_join
from hazeline.sources.inputs import create_local_dataframe

SECRET_KEY_CONF = "spark.hazeline.surrogateSecret"

_CANDIDATES_PER_ROUND = 3
# Entities still unassigned after this many rounds get progressively longer candidates, which guarantees termination.
_FORMAT_PRESERVING_ROUNDS = 3


def replace_personal_data(docs: DataFrame, key: bytes | None = None) -> DataFrame:
    """Replace PII in ``text`` with surrogates, listed in order in ``surrogates`` and counted in ``n_replaced``.

    Covers names, e-mail and IP addresses, phone, card and social security numbers, and secrets. A surrogate preserves
    the kind, script, format and casing of its mention, and a name's gender if a known given name or suffix indicates
    it. Known given names are permuted among themselves; no other surrogate matches a real entity in the corpus.

    With the same ``key``, an entity gets the same surrogate across corpora unless there is a collision. By default,
    the key is derived from the original texts, so reruns are deterministic but a changed corpus gets new surrogates.
    The key appears in query plans, so treat Spark logs as being as sensitive as the data. Texts without mentions,
    including nulls, are left unchanged.
    """
    with staging(docs.sparkSession) as stage:
        texts = stage(_extract_mentions(docs))
        mentions = texts.select(
            "digest", F.posexplode("mentions").alias("place", "mention")
        )
        mentions = mentions.withColumn("kind", classify_mention(F.col("mention")))
        mentions = stage(
            mentions.withColumn(
                "entity", normalize_mention(F.col("mention"), F.col("kind"))
            )
        )
        entities = stage(mentions.groupBy("kind", "entity").count())
        surrogates = _assign_surrogates(
            entities.drop("count"), key or _derive_key(texts), stage
        )

        assigned = salted_join(
            mentions,
            surrogates,
            ["kind", "entity"],
            spread_by="digest",
            counts=entities,
        )
        formatted = match_mention_format(
            F.col("mention"), F.col("kind"), F.col("surrogate")
        ).alias("surrogate")
        sorted_entries = F.sort_array(
            F.collect_list(
                F.struct("place", F.struct("kind", formatted).alias("entry"))
            )
        )["entry"]
        replacements = texts.drop("mentions").join(
            assigned.groupBy("digest").agg(sorted_entries.alias("surrogates")), "digest"
        )
        wrapped_docs = wrap_rows(
            docs, doc_id=document_id(), digest=sha256_digest(sanitized_text())
        )
        pii_docs, clean_docs = split_by_match(
            wrapped_docs, stage(replacements), "digest"
        )

    text = F.col("row.text")
    entries = F.col("surrogates")
    rewritten = interleave(
        F.split(text, build_mention_pattern(F.col("names"))), entries["surrogate"]
    )
    pii_docs = unwrap_rows(
        pii_docs, text=rewritten, n_replaced=F.size(entries), surrogates=entries
    )
    return pii_docs.union(
        unwrap_rows(clean_docs, text=text, n_replaced=F.lit(0), surrogates=F.array())
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII and secrets with realistic surrogates, using the key in ``spark.hazeline.surrogateSecret``."""
    key = spark.conf.get(SECRET_KEY_CONF, "").encode()
    return replace_personal_data(
        read_corpus(spark, data_dir).select("doc_id", "text"), key
    )


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Return ``digest``, ``names``, ordered ``mentions`` and row ``count`` for each distinct text with mentions."""
    text = F.col("text")
    matches = bind_once(
        extract_name_words(text),
        lambda names: F.struct(
            names.alias("names"),
            F.regexp_extract_all(text, build_mention_pattern(names), 0).alias(
                "mentions"
            ),
        ),
    )
    scanned = docs.select(sanitized_text().alias("text")).withColumn(
        "found", optimization_barrier(matches)
    )
    pii_texts = scanned.where(F.size("found.mentions") > 0).select(
        sha256_digest(text).alias("digest"), "found.*"
    )
    return pii_texts.groupBy("digest", "names", "mentions").count()


def _derive_key(texts: DataFrame) -> bytes:
    """Derive a key from the text digests, so that reproducing it requires all of the original texts."""
    parts = texts.agg(
        *[F.bit_xor(F.xxhash64(F.lit(seed), "digest")) for seed in range(4)]
    ).first()
    return repr(tuple(parts)).encode()


def _assign_surrogates(entities: DataFrame, key: bytes, stage: Stage) -> DataFrame:
    """Assign a unique ``surrogate`` to each ``kind`` and ``entity`` pair.

    Each round generates several candidates per pending entity and rejects those that are real entities or already
    assigned. Collisions are resolved by lowest attempt number, and each entity keeps its first remaining candidate.
    """
    given_name_rows = [(NAME, *pair) for pair in build_given_name_mapping(key).items()]
    assigned = create_local_dataframe(
        entities.sparkSession,
        given_name_rows,
        "kind string, entity string, surrogate string",
    )
    pending = entities.join(F.broadcast(assigned), ["kind", "entity"], "left_anti")
    for round_idx in count():
        attempts = F.explode(
            F.sequence(
                F.lit(round_idx * _CANDIDATES_PER_ROUND),
                F.lit((round_idx + 1) * _CANDIDATES_PER_ROUND - 1),
            )
        )
        candidate = generate_surrogate(
            F.col("kind"),
            F.col("entity"),
            key,
            F.col("attempt"),
            max(round_idx + 1 - _FORMAT_PRESERVING_ROUNDS, 0),
        )
        candidates = pending.withColumn("attempt", attempts).withColumn(
            "surrogate", optimization_barrier(candidate)
        )
        reserved = (
            assigned.select("kind", "surrogate")
            .union(entities)
            .withColumn("attempt", F.lit(-1))
        )
        by_surrogate = candidates.unionByName(
            reserved, allowMissingColumns=True
        ).groupBy("kind", "surrogate")
        winners = by_surrogate.agg(
            F.min(F.struct("attempt", "entity")).alias("first")
        ).select("kind", "surrogate", "first.*")
        by_entity = (
            winners.dropna(subset="entity")
            .unionByName(pending, allowMissingColumns=True)
            .groupBy("kind", "entity")
        )
        round_result = stage(
            by_entity.agg(F.min_by("surrogate", "attempt").alias("surrogate"))
        )
        assigned = assigned.union(round_result.dropna())
        pending = round_result.where(F.isnull("surrogate")).drop("surrogate")
        if pending.isEmpty():
            return assigned
