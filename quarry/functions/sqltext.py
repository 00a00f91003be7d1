"""SQL text fragments for the DuckDB reference queries that check the Spark
jobs.  DuckDB averages decimals as DOUBLE, so exact rounded means are written
in integer arithmetic here."""

from __future__ import annotations


def duck_exact_mean(expr: str, digits: int, scale: int) -> str:
    """Mean of ``expr`` rounded half away from zero to ``digits`` places,
    exact for inputs with at most ``scale`` decimals; NULL for no values."""
    unit = 10**scale
    total = f"sum(CAST(round(({expr}) * {unit}) AS HUGEINT))"
    n = f"count({expr})"
    num = f"(2 * abs({total}) * {10**digits} + {n} * {unit})"
    den = f"(2 * {n} * {unit})"
    sign = f"(CASE WHEN {total} < 0 THEN -1 ELSE 1 END)"
    return f"(CASE WHEN {n} = 0 THEN NULL ELSE CAST({sign} * ({num} // {den}) AS DOUBLE) / {10**digits} END)"


def duck_round(expr: str, digits: int) -> str:
    """Round a decimal-valued expression half away from zero, as DOUBLE."""
    return f"CAST(round(CAST({expr} AS DECIMAL(38,6)), {digits}) AS DOUBLE)"
