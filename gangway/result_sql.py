"""Reference SQL that defines each job's expected result, for documentation and tests.

Each query uses the DuckDB dialect, reads the input tables by name and is stored next to its job
as ``<job>.sql``. The queries prioritize clarity and correctness over scalability.
"""

from pathlib import Path


def get_result_sql() -> dict[str, str]:
    """Return the reference SQL of every job that has it, keyed by job name."""
    files = sorted(Path(__file__).parent.rglob("*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}
