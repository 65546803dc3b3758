"""Compare the strict JSON parser with Python's ``json`` module. The malformed documents are synthetic."""

import json
import math
from random import Random

from pyspark.sql import functions as F

from hazeline.functions.documents import (
    json_integer,
    json_number,
    parse_json_object,
    parse_json_record,
)
from tests.rows import evaluate_expression

JSON_EDGE_CASES = [
    None,
    "",
    "null",
    "7",
    '"text"',
    '[{"a": 1}]',
    ' \n{"a": 1}\t',
    '{"a": 1} trailing',
    '{"a": 1}{"a": 2}',
    '{"a": 1},{"a": 2}',
    '{"a": 1}],"items":[{},{"a": 2}',
    '{"a": 1, "_seal": [1], "_corrupt": 2}',
    '{"a": 1,}',
    "{'a': 1}",
    '{"a": NaN}',
    '{"a": [NaN], "b": 1}',
    '{"a": [1 2], "b": 1}',
    '{"a": 01}',
    '{"a": 1, "a": "2"}',
    '{"a": "1", "a": 2}',
    '{"A": 1}',
    '{"\\u0061": 3}',
    '{"a": true}',
    '{"a": ""}',
    '{"a": "NaN"}',
    '{"a": 1, "a": null}',
    '{"a": 1, "b": "}',
    '{"a": 1e400}',
    '{"a": -1e400}',
    '{"a": 1.5E-3}',
    '{"a": 0.1234567890123456789012345678901234567890123}',
    '{"a": 123456789012345678901234567890}',
    '{"b": "tab\there"}',
    '\ufeff{"a": 1}',
]
NESTED_JSON = '{"b": {"c": [1, "x\\"y", null]}, "a": -8.25e1, "d": true}'
FLAT_JSON = '{"b": [1, "x\\"y", null], "a": -8.25e1, "d": true}'


def make_corrupted_documents(valid_json: str, count: int) -> list[str]:
    rng = Random(1)

    def corrupt() -> str:
        pos = rng.randrange(len(valid_json))
        return (
            valid_json[:pos]
            + rng.choice(["", *'{}[]",:\\ 0e.-a'])
            + valid_json[pos + rng.randrange(3) :]
        )

    return [corrupt() for _ in range(count)]


def parse_with_python(text: str | None) -> tuple[bool, float | None]:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        document = json.loads(text, parse_constant=reject_constant, parse_int=float)
    except (TypeError, ValueError):
        return False, None
    if not isinstance(document, dict):
        return False, None
    value = document.get("a")
    return True, value if isinstance(value, float) and math.isfinite(value) else None


def test_parse_json_object_matches_python_on_malformed_documents(spark):
    def parse(text):
        document = parse_json_object(text, "a variant")
        return F.struct(document.isNotNull(), json_number(document["a"]))

    texts = JSON_EDGE_CASES + make_corrupted_documents(NESTED_JSON, 1500)
    results = evaluate_expression(spark, parse, "string", texts)
    assert dict(zip(texts, map(tuple, results))) == {
        text: parse_with_python(text) for text in texts
    }


def test_flat_record_fast_path_matches_python_on_malformed_documents(spark):
    def parse(text):
        record = parse_json_record(text, ["b"], ["a"])
        return F.struct(record.isNotNull(), record["a"])

    texts = (
        JSON_EDGE_CASES
        + make_corrupted_documents(FLAT_JSON, 1500)
        + make_corrupted_documents(NESTED_JSON, 500)
    )
    results = evaluate_expression(spark, parse, "string", texts)
    assert dict(zip(texts, map(tuple, results))) == {
        text: parse_with_python(text) for text in texts
    }


def test_value_unsupported_by_variant_does_not_affect_other_fields(spark):
    unsupported = [
        '{"x": 1, "x": 2}',
        "[" * 1200 + "]" * 1200,
        '{"x":' * 50_000 + "1" + "}" * 50_000,
    ]
    texts = [
        f'{{"t": "now", "{key}": {value}, "b": 3, "c": "4"}}'
        for value in unsupported
        for key in ("a", "other")
    ]
    truncated = texts[0][:-1]
    records = evaluate_expression(
        spark,
        lambda text: parse_json_record(text, ["t"], ["a", "b", "c"]),
        "string",
        [*texts, truncated],
    )
    assert records == [("now", None, 3, None)] * len(texts) + [None]


def test_json_integer_rejects_fractions_exponents_and_quoted_values(spark):
    texts = [
        f'{{"a": {value}}}'
        for value in ("17", "-17", "17.0", "1e1", '"17"', "true", "null", 2**63)
    ]
    integers = evaluate_expression(
        spark,
        lambda text: json_integer(parse_json_object(text, "a variant")["a"]),
        "string",
        texts,
    )
    assert integers == [17, -17, None, None, None, None, None, None]
