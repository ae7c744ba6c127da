"""Evaluate calculation formulas stored as data, which cannot be compiled into the query plan.

Each account defines its own formulas. Python only converts them to postfix notation, once per
definition; the built-in ``aggregate`` function evaluates the steps for each record in the JVM.
"""

from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import udf
from pyspark.sql.types import ArrayType, DoubleType

from crmflow.functions import formula_syntax
from crmflow.schemas import STRING, build_schema

# Serialize the parser with the tasks so executors do not need this package installed.
cloudpickle.register_pickle_by_value(formula_syntax)

_STEPS_SCHEMA = ArrayType(
    build_schema(operation=STRING, number=DoubleType(), name=STRING)
)

# Maps each operation to its arity and result SQL. ``stack[0]`` is the top of the stack.
_OPERATIONS = {
    "number": (0, "step.number"),
    "negate": (1, "-stack[0]"),
    "abs": (1, "abs(stack[0])"),
    **{op: (2, f"stack[1] {op} stack[0]") for op in ("+", "-", "*")},
    "/": (2, "try_divide(stack[1], stack[0])"),
    "min": (2, "least(stack[1], stack[0])"),
    "max": (2, "greatest(stack[1], stack[0])"),
    **{
        op: (2, f"double(stack[1] {op} stack[0])")
        for op in ("<", "<=", ">", ">=", "=", "!=")
    },
    "if": (3, "if(stack[2] != 0, stack[1], stack[0])"),
}


def parse_formula_steps(formula: Column | str) -> Column:
    """Parse a non-null formula into postfix steps; return null if it is malformed."""
    return udf(formula_syntax.to_postfix, _STEPS_SCHEMA, useArrow=True)(formula)


def build_evaluation_sql(steps: str, lookup: str) -> str:
    """Build SQL to evaluate ``steps``, using the ``lookup`` SQL to resolve property ``step.name``.

    Nulls follow SQL semantics: they propagate through arithmetic, ``min`` and ``max`` ignore them,
    a null condition takes the ``else`` branch, and division by zero returns null.
    """
    operations = {"property": (0, lookup), **_OPERATIONS}
    cases = " ".join(
        f"WHEN '{name}' THEN concat(array({result_sql}), slice(stack, {arity + 1}, size(stack)))"
        for name, (arity, result_sql) in operations.items()
    )
    return f"""aggregate(
        {steps},
        CAST(array() AS array<double>),
        (stack, step) -> CASE step.operation {cases} END,
        stack -> stack[0]
    )"""
