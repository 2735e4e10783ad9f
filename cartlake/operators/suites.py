"""Declarative data quality checks, batched into one scan per table.

Running the checks individually would scan the fact table repeatedly and shuffle for each check. Instead,
each check declares the values it needs counted. A single job computes all the counts, and each check's
failures are derived from them.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.functions.base import sql_literal
from cartlake.operators import checks
from cartlake.operators.joins import lookup
from cartlake.sources.tables import create_local_dataframe

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class CountSpec:
    """A count of the rows in ``model`` that match ``condition``, grouped by ``value``. Both are SQL expressions."""

    model: str
    condition: str
    value: str = "NULL"
    is_parent: bool = False


@dataclass(frozen=True)
class Check:
    """A data quality check. ``offenders`` returns its violations, for debugging failures.

    ``failures`` is a SQL expression that computes the failure count for each value counted by ``tallies``,
    using ``row_count`` and ``in_parent``. Without ``tallies``, each row of ``offenders`` is one failure.
    """

    model: str
    column: str
    check_type: str
    offenders: Callable[[Tables], DataFrame]
    tallies: tuple[CountSpec, ...] = ()
    failures: str = "row_count"
    severity: str = "error"


def not_null(model: str, column: str, severity: str = "error") -> Check:
    return Check(
        model,
        column,
        "not_null",
        lambda tables: checks.check_not_null(tables[model], column),
        (CountSpec(model, f"{column} IS NULL"),),
        severity=severity,
    )


def accepted_range(
    model: str, column: str, minimum: int, inclusive: bool = True
) -> Check:
    return Check(
        model,
        column,
        "accepted_range",
        lambda tables: checks.check_range(tables[model], column, minimum, inclusive),
        (CountSpec(model, f"{column} {'<' if inclusive else '<='} {minimum}"),),
    )


def accepted_values(model: str, column: str, values: Sequence[str]) -> Check:
    return Check(
        model,
        column,
        "accepted_values",
        lambda tables: checks.check_accepted_values(tables[model], column, values),
        (
            CountSpec(
                model,
                f"{column} NOT IN ({', '.join(map(sql_literal, values))})",
                column,
            ),
        ),
        "1",
    )


def unique(model: str, column: str) -> Check:
    return Check(
        model,
        column,
        "unique",
        lambda tables: checks.check_unique(tables[model], column),
        (CountSpec(model, f"{column} IS NOT NULL", column),),
        "int(row_count > 1)",
    )


def unique_combination(model: str, *columns: str) -> Check:
    return Check(
        model,
        ",".join(columns),
        "unique_combination",
        lambda tables: checks.check_unique_combination(tables[model], columns),
        (CountSpec(model, "true", f"to_json(struct({', '.join(columns)}))"),),
        "int(row_count > 1)",
    )


def relationship(model: str, column: str, parent: str) -> Check:
    """Build a referential integrity check.

    Every non-null value must exist in the parent's column of the same name and type.
    """
    is_not_null = f"{column} IS NOT NULL"
    return Check(
        model,
        column,
        "relationships",
        lambda tables: checks.check_relationship(
            tables[model], column, tables[parent], column
        ),
        (
            CountSpec(model, is_not_null, column),
            CountSpec(parent, is_not_null, column, is_parent=True),
        ),
        "if(in_parent, 0, row_count)",
    )


def primary_key(model: str, column: str) -> list[Check]:
    return [unique(model, column), not_null(model, column)]


def _count_check_failures(tables: Tables, suite: Sequence[Check]) -> DataFrame:
    exprs_by_model = defaultdict(list)
    check_ids_by_expr = defaultdict(list)
    for check_id, check in enumerate(suite):
        check_ids_by_expr[check.failures].append(str(check_id))
        for spec in check.tallies:
            exprs_by_model[spec.model].append(
                f"if({spec.condition}, {check_id}, NULL), string({spec.value}), {spec.is_parent}"
            )
    stacked_dfs = (
        tables[model].selectExpr(
            f"stack({len(exprs)}, {', '.join(exprs)}) AS (check_id, value, is_parent)"
        )
        for model, exprs in exprs_by_model.items()
    )
    cases = " ".join(
        f"WHEN check_id IN ({', '.join(ids)}) THEN {expr}"
        for expr, ids in check_ids_by_expr.items()
    )
    return (
        reduce(DataFrame.unionByName, stacked_dfs)
        .filter("check_id IS NOT NULL")
        .groupBy("check_id", "value")
        .agg(
            F.expr("count_if(NOT is_parent) AS row_count"),
            F.expr("bool_or(is_parent) AS in_parent"),
        )
        .selectExpr("check_id", f"bigint(CASE {cases} END) AS failures")
    )


def quality_report(tables: Tables, suite: Sequence[Check]) -> DataFrame:
    """Return one row per check with its failure count and status (pass, warn or error)."""
    check_metadata = create_local_dataframe(
        tables[suite[0].model].sparkSession,
        [
            (index, check.model, check.column, check.check_type, check.severity)
            for index, check in enumerate(suite)
        ],
        "check_id int, model_name string, column_name string, check_type string, severity string",
    )
    failure_dfs = [
        check.offenders(tables).selectExpr(f"{check_id} AS check_id", "1L AS failures")
        for check_id, check in enumerate(suite)
        if not check.tallies
    ]
    if any(check.tallies for check in suite):
        failure_dfs.append(_count_check_failures(tables, suite))
    failures = (
        reduce(DataFrame.unionByName, failure_dfs)
        .groupBy("check_id")
        .agg(F.sum("failures").alias("failures"))
    )
    return (
        check_metadata.join(failures, "check_id", "left")
        .fillna(0, "failures")
        .selectExpr(
            "model_name",
            "column_name",
            "check_type",
            "failures",
            "if(failures = 0, 'pass', severity) AS status",
        )
    )


def failing_rows(
    tables: Tables, suite: Sequence[Check], model: str, id_columns: Sequence[str]
) -> DataFrame:
    """Return one row per row-level check violation in ``model``, with ``id_columns`` identifying the source row."""
    df, check_exprs = tables[model], []
    for check_id, check in enumerate(suite):
        if check.model != model or check.check_type not in (
            "not_null",
            "accepted_range",
            "relationships",
        ):
            continue
        failure_condition = check.tallies[0].condition
        for parent_spec in check.tallies[1:]:
            parent_keys = (
                tables[parent_spec.model]
                .selectExpr(check.column, f"true AS _known_{check_id}")
                .distinct()
            )
            df = lookup(df, parent_keys, [check.column])
            failure_condition = f"{failure_condition} AND _known_{check_id} IS NULL"
        check_exprs.append(
            f"{failure_condition}, '{check.column}', '{check.check_type}', string({check.column}), '{check.severity}'"
        )
    fields = "failed, column_name, check_type, bad_value, severity"
    stacked = df.selectExpr(
        *id_columns,
        f"stack({len(check_exprs)}, {', '.join(check_exprs)}) AS ({fields})",
    )
    return stacked.filter("failed").drop("failed")
