"""Reference SQL for checking the Spark jobs with an independent engine (DuckDB).

Each file in ``sql/`` defines one relation over the raw exports registered as
views under their table names. A first-line comment ``-- uses: a, b`` names
the relations it reads; :func:`reference_query` prepends them as CTEs in
dependency order, so any relation can be run on its own.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def relation_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def _text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _uses(name: str) -> list[str]:
    for line in _text(name).splitlines():
        line = line.strip()
        if line.startswith("-- uses:"):
            return [n.strip() for n in line[len("-- uses:"):].split(",") if n.strip()]
    return []


def _body(name: str) -> str:
    lines = [ln for ln in _text(name).splitlines() if not ln.strip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def _ordered(name: str, seen: list[str]) -> list[str]:
    for dep in _uses(name):
        if dep not in seen:
            _ordered(dep, seen)
    if name not in seen:
        seen.append(name)
    return seen


def reference_query(name: str) -> str:
    """A self-contained query for relation ``name`` (its dependencies inlined as CTEs)."""
    order = _ordered(name, [])
    deps = order[:-1]
    if not deps:
        return _body(name)
    ctes = ",\n".join(f"{d} AS (\n{_body(d)}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{_body(name)}\n)"
