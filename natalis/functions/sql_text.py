"""Small SQL-text helpers for the DuckDB reference queries kept beside operators.

The reference queries restate, in plain SQL, what each operator returns; tests
run them in DuckDB over the same tables and compare results with Spark's.
"""


def rounded(num: str, den: str, scale: int) -> str:
    """SQL for ``num / den`` rounded half away from zero, exactly, as DOUBLE."""
    unit = 10 ** scale
    return (f"(CASE WHEN ({den}) <> 0 THEN sign({num}) * CAST((2 * abs(CAST({num} AS HUGEINT))"
            f" * {unit} + abs({den})) // (2 * abs(CAST({den} AS HUGEINT))) AS DOUBLE) / {unit} END)")


def rate(cond: str, scale: int = 2) -> str:
    """SQL for 100 * count(cond) / count(*), rounded half up."""
    return rounded(f"100 * count(*) FILTER (WHERE {cond})", "count(*)", scale)


def mean(col: str, scale: int) -> str:
    return rounded(f"sum({col})", f"count({col})", scale)


def with_layers(body: str, *ctes: tuple[str, str]) -> str:
    """Prefix a query with named CTEs (name, SQL) in order."""
    parts = ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in ctes)
    text = body.strip()
    if text[:4].upper() == "WITH":
        return f"WITH {parts},\n{text[4:].lstrip()}"
    return f"WITH {parts}\n{text}"
