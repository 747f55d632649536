"""Test spies that record a job's shuffle metrics and function inputs."""

from typing import NamedTuple

from pyspark.sql.classic.dataframe import DataFrame


class ShuffleStats(NamedTuple):
    n_rows: int
    n_bytes: int


def spy_on_shuffles(monkeypatch):
    """Return a list that collects stats for every shuffle upstream of a loop's checkpoint."""
    shuffles = []
    original_checkpoint = DataFrame.checkpoint

    def wrapper(df):
        checkpointed_df = original_checkpoint(df)
        stack = [df._jdf.queryExecution().executedPlan()]
        while stack:
            node = stack.pop()
            if node.nodeName() == "Exchange":
                metric_names = ("shuffleRecordsWritten", "shuffleBytesWritten")
                shuffles.append(
                    ShuffleStats(
                        *[node.metrics().apply(name).value() for name in metric_names]
                    )
                )
            children = node.children()
            stack += [children.apply(i) for i in range(children.size())]
        return checkpointed_df

    monkeypatch.setattr(DataFrame, "checkpoint", wrapper)
    return shuffles


def spy_on_inputs(monkeypatch, module, name, describe):
    """Return a list that collects ``describe(first_argument)`` for each call to a function."""
    recorded, original = [], getattr(module, name)

    def wrapper(table, *args, **kwargs):
        recorded.append(describe(table))
        return original(table, *args, **kwargs)

    monkeypatch.setattr(module, name, wrapper)
    return recorded


def plan_of(table):
    """Return the physical plan of a DataFrame as a string."""
    return table.select("*")._jdf.queryExecution().executedPlan().toString()


def spy_on_shuffle_bytes(monkeypatch):
    """Return a function that sums the bytes shuffled for all reliable and local checkpoints so far."""
    plans = []

    def wrap(original):
        def wrapper(df, **kwargs):
            plans.append(df._jdf.queryExecution().executedPlan())
            return original(df, **kwargs)

        return wrapper

    def sum_shuffle_bytes(node):
        children = node.children()
        child_bytes = sum(
            sum_shuffle_bytes(children.apply(i)) for i in range(children.size())
        )
        if node.nodeName() != "Exchange":
            return child_bytes
        return child_bytes + node.metrics().apply("shuffleBytesWritten").value()

    for name in ("checkpoint", "localCheckpoint"):
        monkeypatch.setattr(DataFrame, name, wrap(getattr(DataFrame, name)))
    return lambda: sum(map(sum_shuffle_bytes, plans))
