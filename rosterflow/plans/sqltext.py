"""SQL text helpers for the reference queries that state what each job returns.

Each job module keeps beside its code a SQL statement, over tables registered
under their own names, that computes the same result by a plain relational
route.  Tests run the statements in an embedded SQL engine and compare.
The helpers render the shared code tables into that SQL.
"""

from __future__ import annotations

from collections.abc import Sequence


def quote(text: str | None) -> str:
    """A SQL string literal (or NULL)."""
    if text is None:
        return "NULL"
    return "'" + text.replace("'", "''") + "'"


def case_sql(expr: str, pairs: Sequence[tuple[str | None, str]], default: str | None = None) -> str:
    """CASE over ``upper(rtrim(expr))`` mapping keys to labels."""
    whens = " ".join(f"WHEN {quote(k.upper())} THEN {quote(v)}" for k, v in pairs if k is not None)
    return f"(CASE upper(rtrim({expr}, ' ')) {whens} ELSE {quote(default)} END)"


def values_sql(rows: Sequence[Sequence[str | None]], names: Sequence[str]) -> str:
    """An inline VALUES table with named columns."""
    body = ", ".join("(" + ", ".join(quote(v) for v in row) + ")" for row in rows)
    return f"(VALUES {body}) AS t({', '.join(names)})"
