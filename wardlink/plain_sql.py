"""Load the reference SQL for each job from the `.sql` files stored alongside the jobs.

The queries run on DuckDB against views named after the register tables. They assume the default
study and favour simplicity over scalability. Tests compare the Spark jobs against them as an
independent implementation. Three comment directives control how they are composed:

    -- uses: a, b            the file depends on statements a and b and reads them as tables
    -- replaces: a by b      dependencies that read a select FROM b instead
    -- reads: x as y         the text x is replaced with y in the dependencies
"""

from __future__ import annotations

import re
from pathlib import Path

_USES = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_REPLACES = re.compile(r"^-- replaces: (\w+) by (.+)$", re.MULTILINE)
_READS = re.compile(r"^-- reads: (.+) as (.+)$", re.MULTILINE)


def find_statement_files(*extra_dirs: Path) -> dict[str, Path]:
    """Map statement names to their `.sql` files in the package and in `extra_dirs`."""
    search_dirs = (Path(__file__).parent, *extra_dirs)
    return {
        path.stem: path
        for directory in search_dirs
        for path in sorted(directory.rglob("*.sql"))
    }


def plain_sql(name: str, *extra_dirs: Path) -> str:
    """Build an executable query for the statement `name`, with its dependencies as CTEs."""
    files = find_statement_files(*extra_dirs)
    main_sql = files[name].read_text("utf-8")
    replacements = dict(_REPLACES.findall(main_sql))
    ctes = {
        old: f"SELECT * FROM {new}"
        for old, new in replacements.items()
        if old not in files
    }

    def add_cte(cte_name: str) -> None:
        sql = files[cte_name].read_text("utf-8")
        if cte_name != name and _REPLACES.search(sql):
            sql = plain_sql(cte_name, *extra_dirs)
        else:
            for dependency in ", ".join(_USES.findall(sql)).split(", "):
                if dependency and dependency not in ctes:
                    add_cte(dependency)
        for old, new in _READS.findall(main_sql) if cte_name != name else ():
            sql = sql.replace(old, new)
        ctes[cte_name] = (
            f"SELECT * FROM {replacements[cte_name]}"
            if cte_name in replacements
            else sql
        )

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql}\n)" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
