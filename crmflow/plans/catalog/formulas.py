"""Dependency lineage and per-deal evaluation of calculated properties.

A formula can only reference properties in the same response, so each dependency graph fits in
one input row. Traversing it within that row avoids a join or shuffle per level.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    collect_list,
    expr,
    flatten,
    isnotnull,
    map_filter,
    posexplode,
    size,
    sort_array,
    struct,
    transform_values,
)

from crmflow.functions.coerce import coerce_number
from crmflow.functions.formulas import parse_formula_steps, build_evaluation_sql
from crmflow.operators.joins import lookup_join
from crmflow.sources.definitions import (
    OBJECT_KEY,
    deduplicate_definitions,
    read_latest_responses,
)
from crmflow.sources.feeds import read_current_records
from crmflow.sources.inputs import Inputs

# Breadth-first search from one formula; level n holds the properties n + 1 hops away. A path
# visits each formula at most once, so the formula count bounds the depth.
_DEPENDENCY_LEVELS = """aggregate(
    sequence(1, size(uses)),
    array(uses[property_name]),
    (levels, step) -> if(
        size(element_at(levels, -1)) = 0,
        levels,
        concat(levels, array(array_except(
            flatten(transform(element_at(levels, -1), name -> coalesce(uses[name], array()))),
            flatten(levels)
        )))
    )
)"""


def formula_lineage(spark: SparkSession, input_dir: Inputs) -> DataFrame:
    """List each calculated property's transitive dependencies with their minimum hop counts.

    A property that depends on itself is part of a cycle and cannot be evaluated.
    """
    return (
        _read_formulas(spark, input_dir)
        .select(
            *OBJECT_KEY, "property_name", posexplode("levels").alias("level", "names")
        )
        .selectExpr(
            *OBJECT_KEY,
            "property_name",
            "explode(names) AS depends_on",
            "level + 1 AS hops",
        )
    )


def evaluate_calculated_properties(spark: SparkSession, input_dir: Inputs) -> DataFrame:
    """Evaluate the calculated properties of each current deal using its account's formulas.

    Returns one row per deal and formula. ``status`` is ``ok``; ``no_value`` for a missing or
    non-numeric input or division by zero; ``circular`` if the formula is part of a cycle or depends
    on one; or ``malformed`` if the formula or one of its dependencies cannot be parsed.
    """
    numeric_values = transform_values(
        "properties", lambda _, text: coerce_number(text).cast("double")
    )
    deals = read_current_records(spark, input_dir, "deals").select(
        "account_id",
        "id",
        map_filter(numeric_values, lambda _, n: isnotnull(n)).alias("numbers"),
    )
    evaluation_sql = build_evaluation_sql(
        "formula.steps",
        lookup="if(step.slot > 0, get(done, step.slot - 1), numbers[step.name])",
    )
    values_sql = f"""aggregate(
        formulas, CAST(array() AS array<double>), (done, formula) -> concat(done, array({evaluation_sql}))
    )"""
    results_sql = f"arrays_zip(formulas.property_name, formulas.formula, {values_sql}, formulas.defect)"
    return (
        lookup_join(
            deals,
            _read_ordered_deal_formulas(spark, input_dir),
            ["account_id"],
            "inner",
        )
        .selectExpr("account_id", "id", f"inline({results_sql})")
        .toDF("account_id", "id", "property_name", "formula", "value", "defect")
        .withColumn("status", expr("coalesce(defect, nvl2(value, 'ok', 'no_value'))"))
        .drop("defect")
    )


def _read_formulas(
    spark: SparkSession, input_dir: Inputs, *object_types: str
) -> DataFrame:
    """Return one row per current ``formula``, with its dependencies by depth in ``levels``."""
    responses = read_latest_responses(
        spark, input_dir, *object_types, attributes=["name", "calculation_formula"]
    )
    calculated_properties = deduplicate_definitions(responses).selectExpr(
        *OBJECT_KEY,
        "results.name AS names",
        "filter(results, entry -> entry.calculation_formula IS NOT NULL) AS calculated",
    )
    dependency_map_sql = """map_from_arrays(calculated.name, transform(
        calculated.calculation_formula,
        formula -> array_intersect(regexp_extract_all(formula, '[A-Za-z0-9_]+', 0), names)
    ))"""
    return (
        calculated_properties.withColumn("uses", expr(dependency_map_sql))
        .selectExpr(
            *OBJECT_KEY, "uses", "inline(calculated) AS (property_name, formula)"
        )
        .withColumn("levels", expr(_DEPENDENCY_LEVELS))
        .drop("uses")
    )


def _read_ordered_deal_formulas(spark: SparkSession, input_dir: Inputs) -> DataFrame:
    """Return each account's deal ``formulas`` in topological order.

    A formula has more transitive dependencies than any formula it references, so that count is
    the sort key. A step that reads a calculated property stores its 1-based position as ``slot``.
    """
    dependencies = flatten("levels")
    formula = struct(
        size(dependencies).alias("need_count"),
        "property_name",
        "formula",
        dependencies.alias("needs"),
        parse_formula_steps("formula").alias("steps"),
    )
    # This only regroups the entries of one response, so each group is bounded by one input row.
    account_formulas = (
        _read_formulas(spark, input_dir, "deals")
        .select("account_id", formula.alias("entry"))
        .groupBy("account_id")
        .agg(sort_array(collect_list("entry")).alias("entries"))
    )
    defect_sql = """CASE
        WHEN arrays_overlap(entry.needs, circular) THEN 'circular'
        WHEN entry.steps IS NULL OR arrays_overlap(entry.needs, malformed) THEN 'malformed'
    END"""
    resolved_steps_sql = """transform(entry.steps, step -> struct(
        step.operation AS operation,
        step.number AS number,
        step.name AS name,
        int(array_position(entries.property_name, step.name)) AS slot
    ))"""
    return account_formulas.selectExpr(
        "*",
        "filter(entries, e -> array_contains(e.needs, e.property_name)).property_name AS circular",
        "filter(entries, e -> e.steps IS NULL).property_name AS malformed",
    ).selectExpr(
        "account_id",
        f"""transform(entries, entry -> struct(
            entry.property_name AS property_name,
            entry.formula AS formula,
            {defect_sql} AS defect,
            if({defect_sql} IS NULL, {resolved_steps_sql}, NULL) AS steps
        )) AS formulas""",
    )
