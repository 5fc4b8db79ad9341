"""Helpers for detecting physical plan operators that do not scale."""

import re

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)
UNPARTITIONED_WINDOW = re.compile(
    r"Window \[.*\n(?:.*(?:Sort|Limit) .*\n)+.*SinglePartition"
)


def get_physical_plan(df):
    return df._jdf.queryExecution().simpleString()


def assert_scalable(plan):
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    assert not UNPARTITIONED_WINDOW.search(plan)
