"""Corpus table schemas and the document column expressions shared by all operators."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.llm.common.arrays import text_slices

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
}

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"\S++"


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.schema(CORPUS_SCHEMAS[table]).parquet(
        f"{data_dir}/{table}.parquet"
    )


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 bytes by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def document_id() -> Column:
    return F.col("doc_id").cast("bigint")


def sha256_digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("bigint")


def words_with_whitespace(text: Column) -> Column:
    """Split into words, keeping trailing whitespace and any before the first, so concatenation restores the text."""
    return F.regexp_extract_all(text, F.lit(rf"(?:^\s++)?{WORD_PATTERN}\s*+"), 0)


def in_fold(num_folds: int, fold: int) -> Column:
    """Test whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` uses it inside a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def map_texts(
    func: Callable[[pa.Array], pa.Array], text: Column, result_type: str
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, one size-bounded slice at a time."""

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[chunk]) for chunk in text_slices(texts)])

    return F.arrow_udf(apply_to_slices, result_type)(text)


def wrap_rows(docs: DataFrame, **helper_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add ``helper_columns`` beside it, avoiding name collisions."""
    return docs.select(
        F.struct("*").alias("row"),
        *[value.alias(name) for name, value in helper_columns.items()],
    )


def unwrap_rows(rows: DataFrame, **results: Column) -> DataFrame:
    """Restore the columns nested by :func:`wrap_rows`. ``results`` replace same-named columns or are appended."""
    results = dict(results)
    inputs = {
        name: results.pop(name, F.col("row")[name])
        for name in rows.schema["row"].dataType.names
    }
    columns = {
        name: value for name, value in inputs.items() if name.lower() not in results
    } | results
    return rows.select(*[value.alias(name) for name, value in columns.items()])
