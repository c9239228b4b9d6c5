"""Validate a transformation during its write, using metrics observed on its input and output."""

from collections.abc import Callable, Mapping
from typing import Any, NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation

from quotesieve.session import write_table

# Aggregate expressions keyed by metric name.
MetricExpressions = Mapping[str, Column]


class InvariantViolationError(RuntimeError):
    """Raised when a transformation changes a metric it must preserve, such as the row count."""


class WriteResult(NamedTuple):
    """The written table, as read back from storage, and its metrics."""

    rows: DataFrame
    metrics: dict[str, Any]


def write_checked(
    source: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    path: str,
    invariants: MetricExpressions,
    metrics: MetricExpressions,
) -> WriteResult:
    """Write ``transform(source)`` to ``path``, and raise ``InvariantViolationError`` if any of ``invariants`` changed.

    The result includes both ``invariants`` and ``metrics``, observed on the output without an extra scan. Both tables
    are rescanned only if the observed invariants are missing or differ, because a task that is retried after executor
    loss may be counted twice.
    """
    input_obs = Observation()
    output_obs = Observation()
    all_metrics = {**invariants, **metrics}
    result_df = transform(
        source.observe(input_obs, *_alias_metrics(invariants))
    ).observe(output_obs, *_alias_metrics(all_metrics))
    written_df = write_table(result_df, path)
    before = _get_observed_metrics(input_obs)
    after = _get_observed_metrics(output_obs)
    if not before or _describe_mismatches(before, after):
        before = _measure(source, invariants)
        after = _measure(written_df, all_metrics)
    if mismatches := _describe_mismatches(before, after):
        raise InvariantViolationError(
            f"the table at {path} must not be used: {', '.join(mismatches)}"
        )
    return WriteResult(written_df, after)


def _alias_metrics(metrics: MetricExpressions) -> list[Column]:
    return [expr.alias(name) for name, expr in metrics.items()]


def _get_observed_metrics(observation: Observation) -> dict[str, Any]:
    """Return the observed metrics, or ``{}`` if Spark pruned the observed subplan as empty, which makes ``get`` fail."""
    try:
        return observation.get
    except Py4JJavaError:
        return {}


def _measure(rows: DataFrame, metrics: MetricExpressions) -> dict[str, Any]:
    return rows.agg(*_alias_metrics(metrics)).first().asDict()


def _describe_mismatches(before: dict[str, Any], after: dict[str, Any]) -> list[str]:
    return [
        f"{name} went from {old} to {after.get(name)}"
        for name, old in before.items()
        if after.get(name) != old
    ]
