"""The jobs restated in DuckDB SQL, as a second definition that the tests compare them with.

``<job>.sql`` is a query over the input tables. Steps that several of them share are in ``steps/``;
a first line ``-- uses: a, b`` makes them available under their names.
"""

from pathlib import Path

_SQL_DIR = Path(__file__).parent
_USES_DIRECTIVE = "-- uses:"


def list_job_names() -> list[str]:
    """The jobs that have SQL."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def build_statement(job: str) -> str:
    """A job's query with the steps that it uses, as one statement."""
    return prepend_ctes((_SQL_DIR / f"{job}.sql").read_text())


def prepend_ctes(query: str) -> str:
    """Put the steps that a query uses, directly or through others, in front of it."""
    steps = _collect_ctes(query, {})
    if not steps:
        return query
    definitions = ",\n".join(f"{name} AS (\n{body})" for name, body in steps.items())
    return f"WITH {definitions}\nSELECT * FROM (\n{query})"


def _collect_ctes(query: str, found: dict[str, str]) -> dict[str, str]:
    first_line = query.partition("\n")[0]
    if first_line.startswith(_USES_DIRECTIVE):
        for name in map(str.strip, first_line.removeprefix(_USES_DIRECTIVE).split(",")):
            if name not in found:
                body = (_SQL_DIR / "steps" / f"{name}.sql").read_text()
                _collect_ctes(body, found)
                found[name] = body
    return found
