"""Tests for request validation against Python's JSON parser, using edge-case and fuzzed bodies."""

import json
import math
import random

from seafret.operators import requests
from seafret.schemas import FEATURES
from tests.odd_tables import odd_tables
from tests.rows import make_dataframe, make_request_body


def refuse(constant: str):
    raise ValueError(f"{constant} is not JSON")


def parse_finite_float(value) -> float | None:
    if isinstance(value, str) and not set(value) <= set("0123456789+-.eE "):
        return None
    try:
        return float(value) if math.isfinite(float(value)) else None
    except (TypeError, ValueError):
        return None


def expected_validation_result(body: str | None) -> tuple:
    """Return the expected model name, features, error kind and failed field for a request body."""
    try:
        fields = json.loads(body or "", parse_constant=refuse, parse_int=float)
    except ValueError:
        fields = None
    if not isinstance(fields, dict):
        return None, None, "bad_body", None
    model = "random_forest" if fields.get("model") == "random_forest" else "logistic"
    for name in FEATURES:
        if parse_finite_float(fields.get(name)) is None:
            return model, None, "bad_value" if name in fields else "missing_field", name
    return model, [parse_finite_float(fields[name]) for name in FEATURES], None, None


def assert_validated_like_python(spark, bodies: list[str | None]) -> None:
    validated_df = requests.validate_requests(
        make_dataframe(spark, "score_requests", [{"body": b} for b in bodies])
    )
    actual = validated_df.select(
        "model_name", "features", "error_kind", "failed_field"
    ).collect()
    assert [
        (b, tuple(row))
        for b, row in zip(bodies, actual)
        if tuple(row) != expected_validation_result(b)
    ] == []


def test_validates_edge_case_bodies(spark):
    assert_validated_like_python(
        spark, [row["body"] for row in odd_tables()["score_requests"]]
    )


def test_validates_edge_case_values_in_feature_model_and_extra_fields(spark):
    values = [
        "NaN",
        "-Infinity",
        '"NaN"',
        '"Infinity"',
        "1e999",
        "9" * 400,
        "01",
        "+1",
        ".5",
        "1.",
    ]
    values += [
        '{"a": 1, "a": 2}',
        '[{"a": tru}]',
        '"\\u0031"',
        '"tab\t"',
        "0.1e-400",
        "1,",
        "1E2",
    ]
    values += [
        '"random\\u005fforest"',
        "12345678901234567890.123456789",
        "/* note */ 1",
    ]
    body_prefix = make_request_body().removesuffix("}")
    field_names = ("month", "model", "extra", "marker", "mismatch")
    assert_validated_like_python(
        spark, [f'{body_prefix}, "{n}": {v}}}' for n in field_names for v in values]
    )


def test_validates_fuzzed_bodies(spark):
    rng = random.Random(5)

    def mutate(body: str) -> str:
        position = rng.choice(
            (0, len(body) - 1, len(body), *rng.sample(range(len(body)), 6))
        )
        token = rng.choice(["", "null", "true", "}]", ",{}", *'{}[]",:\\ e-.0'])
        return body[:position] + token + body[position + rng.choice((0, 1, 3)) :]

    valid_body = make_request_body(model="random_forest", note={"tags": [1, "two"]})
    bodies = [mutate(valid_body) for _ in range(2000)] + [
        mutate(mutate(valid_body)) for _ in range(2000)
    ]
    assert_validated_like_python(spark, bodies)
