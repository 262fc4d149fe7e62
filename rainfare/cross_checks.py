"""Independent statements of the queries' results, in DuckDB SQL, which the tests compare them with.

Each statement lies in the `sql` folder beside its query. It expects the input tables as views
under their own names, and may use the relations of `plans/sql/cleaned_inputs.sql`.
"""

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def build_expected_sql(name: str) -> str:
    """The self-contained statement that `sql/<name>.sql` describes."""
    return with_cleaned_inputs(_read_sql_file(name))


def with_cleaned_inputs(statement: str) -> str:
    """A statement together with the shared relations that it may use."""
    return f"WITH RECURSIVE\n{_read_sql_file('cleaned_inputs')}\nSELECT * FROM (\n{statement})"


def _read_sql_file(name: str) -> str:
    (path,) = _PACKAGE_DIR.glob(f"*/sql/{name}.sql")
    return path.read_text(encoding="utf-8")
