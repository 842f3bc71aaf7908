"""Named data-quality rules ("expectations") that drop failing rows.

Each rule is a SQL predicate. A row is kept when every rule's predicate is
true; a null predicate counts as a failure. Kept and dropped rows are
counted per rule with ``DataFrame.observe``, which works on batch and
streaming plans alike and adds no extra pass over the data.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Expectation:
    name: str
    predicate: str

    def holds(self) -> Column:
        """True exactly when the row passes; never null."""
        return F.coalesce(F.expr(self.predicate), F.lit(False))


# The parsed table keeps a record only when the parser found an order id.
VALID_JSON_PARSE = Expectation("valid_json_parse", "order_id IS NOT NULL")
# The wide table applies the same predicate again to the parsed rows.
VALID_ORDER_ID = Expectation("valid_order_id", "order_id IS NOT NULL")


def _metric_columns(rules: Sequence[Expectation]) -> list[Column]:
    cols: list[Column] = []
    for rule in rules:
        ok = rule.holds()
        cols.append(F.count_if(ok).alias(f"{rule.name}_kept"))
        cols.append(F.count_if(~ok).alias(f"{rule.name}_dropped"))
    return cols


def expect_or_drop(
    df: DataFrame,
    rules: Sequence[Expectation],
    observation: Observation | str | None = None,
) -> DataFrame:
    """Drop rows failing any rule, counting kept and dropped rows per rule.

    ``observation`` is a batch ``Observation`` or, for streams, the name
    under which the counts appear in the query's progress reports. The
    metrics are named ``<rule>_kept`` and ``<rule>_dropped``.
    """
    if observation is not None:
        df = df.observe(observation, *_metric_columns(rules))
    keep = F.lit(True)
    for rule in rules:
        keep = keep & rule.holds()
    return df.where(keep)


def rule_counts(df: DataFrame, rule: Expectation) -> DataFrame:
    """One row (rule, kept, dropped) counting how ``rule`` splits ``df``."""
    ok = rule.holds()
    return df.agg(
        F.count_if(ok).alias("kept"),
        F.count_if(~ok).alias("dropped"),
    ).select(F.lit(rule.name).alias("rule"), "kept", "dropped")

