"""Reference SQL for each query, in the DuckDB dialect.

The library never runs this SQL. It is an independent implementation that the tests compare the
Spark results against. Each statement is a file in the `sql` folder next to its query. Its header
can declare dependencies on other statements and substitute one dependency for another:

    -- uses: full_frame, work_list
    -- swaps: chosen_units = all_units
"""

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def list_statement_names() -> set[str]:
    return {file.stem for file in _PACKAGE_DIR.rglob("*.sql")}


def build_statement(name: str, *extra_folders: Path) -> str:
    """Build a self-contained SQL statement over views named after the lab's tables."""
    sql_files = {
        file.stem: file
        for root in (_PACKAGE_DIR, *extra_folders)
        for file in root.rglob("*.sql")
    }
    substitutions = dict(
        pair.split(" = ") for pair in _parse_header(sql_files[name], "swaps")
    )
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name in ctes:
            return
        file = sql_files[substitutions.get(cte_name, cte_name)]
        if cte_name != name and _parse_header(file, "swaps"):
            # Nest this statement's dependencies so its substitutions do not affect other CTEs.
            body = build_statement(cte_name, *extra_folders)
        else:
            for dependency in _parse_header(file, "uses"):
                add_cte(dependency)
            body = file.read_text("utf-8")
        ctes[cte_name] = f"{cte_name} AS MATERIALIZED (\n{body})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"


def _parse_header(file: Path, directive: str) -> list[str]:
    prefix = f"-- {directive}:"
    lines = [
        line for line in file.read_text("utf-8").splitlines() if line.startswith(prefix)
    ]
    return [
        item.strip() for line in lines for item in line.removeprefix(prefix).split(",")
    ]
