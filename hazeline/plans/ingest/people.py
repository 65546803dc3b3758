"""A filter-and-enrich pipeline on person records, for smoke testing a messaging setup before sending sensor data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.operators.reuse import cached, run_concurrently
from hazeline.sources.store import Store, TableSpec

PERSON_FIELDS = "name string, age int, city string"
ADULT_AGE = 18

ADULT_MESSAGES = TableSpec(
    "adult_messages", f"{PERSON_FIELDS}, message string", format="json"
)
ADULT_FILTER_COUNTS = TableSpec(
    "relay_counts",
    "input_count bigint, output_count bigint, filtered_count bigint",
    stamp="ran_at",
)


def publish_adult_messages(messages: DataFrame, store: Store) -> DataFrame:
    """Filter the JSON records in ``value`` to adults, publish them with a ``message``, and record the row counts.

    ``messages`` is the full input log, and the full output log is returned. Duplicate messages are preserved, but a
    rerun appends only those that have not been published yet.
    """
    is_adult = F.col("age") >= ADULT_AGE
    message_text = F.concat("name", F.lit(" from "), "city", F.lit(" is an adult"))
    input_count = F.count("*")
    output_count = F.count_if(is_adult)
    with cached(
        messages.select(F.inline(F.array(F.from_json("value", PERSON_FIELDS))))
    ) as people:
        counts = people.agg(
            input_count.alias("input_count"),
            output_count.alias("output_count"),
            (input_count - output_count).alias("filtered_count"),
        )
        adults = people.where(is_adult).withColumn("message", message_text)
        output_table = store[ADULT_MESSAGES]
        run_concurrently(
            store.spark,
            lambda: output_table.append(
                adults.exceptAll(output_table.read())
                if output_table.exists()
                else adults
            ),
            lambda: store[ADULT_FILTER_COUNTS].append(counts),
        )
    return store[ADULT_MESSAGES].read()


def filter_enrich_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the adult records from the ``person_messages`` log, a directory of JSON Lines files."""
    return publish_adult_messages(
        spark.read.text(f"{data_dir}/person_messages"), Store(spark, out_dir)
    )
