"""Helpers for composing DuckDB SQL statements from common table expressions (CTEs).

The statements expect each input table to be registered as a view of the same name. They are
reference implementations for validating the Spark jobs, so they favor clarity and share no code
with those jobs.
"""

CteDefinitions = dict[str, str]


def part(name: str, query: str, *dependencies: CteDefinitions) -> CteDefinitions:
    """Define a named CTE, preceded by the CTEs it depends on."""
    return {
        cte_name: body for ctes in dependencies for cte_name, body in ctes.items()
    } | {name: query}


def build_statement(query: str, *dependencies: CteDefinitions) -> str:
    """Build a complete SQL statement, with the query's dependencies in a ``WITH`` clause."""
    ctes = {
        name: body for dependency in dependencies for name, body in dependency.items()
    }
    cte_sql = ",\n".join(f"{name} AS ({body})" for name, body in ctes.items())
    return f"WITH {cte_sql}\n{query}" if ctes else query


def histogram_sql(table: str, group_col: str) -> str:
    """Build an equal-width histogram query over a table with ``group_col``, ``bins`` and ``x``."""
    return f"""
    WITH ranges AS (
        SELECT {group_col}, bins, min(x) - if(min(x) = max(x), 0.5, 0) AS low,
               max(x) + if(min(x) = max(x), 0.5, 0) AS high
        FROM {table} GROUP BY ALL),
    counts AS (
        SELECT {group_col}, least(floor(round(bins * (x - low) / (high - low), 9)), bins - 1) AS bin,
               count(*) AS n
        FROM {table} JOIN ranges USING ({group_col}, bins) GROUP BY ALL)
    SELECT {group_col}, bin::INT AS bin, low + (high - low) * bin / bins AS lo,
           low + (high - low) * (bin + 1) / bins AS hi, coalesce(n, 0) AS n
    FROM (SELECT *, unnest(range(bins)) AS bin FROM ranges) LEFT JOIN counts USING ({group_col}, bin)
    """
