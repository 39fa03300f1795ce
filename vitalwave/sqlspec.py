"""Reference SQL (DuckDB dialect) that states what each query returns.

Each ``<name>.sql`` file beside the operator modules defines one relation as
a SELECT over the stored tables (registered as views under their table
names) and over other named relations, listed on its ``-- depends:`` line.
:func:`statement` inlines the dependencies as common table expressions, in
dependency order, so one self-contained statement answers one query.

The tests run these statements in DuckDB and compare them with the Spark
jobs of the same name.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).resolve().parent
_FOLDERS = ["operators", "sources", "sinks", "plans", "streaming"]


def _files() -> dict[str, Path]:
    out: dict[str, Path] = {}
    for folder in _FOLDERS:
        for f in sorted((_PACKAGE / folder).glob("*.sql")):
            out[f.stem] = f
    return out


def available() -> list[str]:
    """Names of all relations with reference SQL."""
    return sorted(_files())


def _parse(path: Path) -> tuple[list[str], str]:
    deps: list[str] = []
    body: list[str] = []
    for line in path.read_text().splitlines():
        if line.startswith("-- depends:"):
            deps = [d.strip() for d in line.split(":", 1)[1].split(",") if d.strip()]
        elif not line.startswith("--"):
            body.append(line)
    return deps, "\n".join(body).strip().rstrip(";")


def statement(name: str) -> str:
    """One DuckDB statement computing relation ``name``."""
    files = _files()
    ordered: list[str] = []
    seen: set[str] = set()

    def visit(n: str) -> None:
        if n in seen:
            return
        seen.add(n)
        for d in _parse(files[n])[0]:
            visit(d)
        ordered.append(n)

    visit(name)
    ctes = [f"{n} AS (\n{_parse(files[n])[1]}\n)" for n in ordered[:-1]]
    final = _parse(files[name])[1]
    if not ctes:
        return final
    if final[:5].upper() == "WITH ":
        # The relation's own helper expressions follow the inlined ones.
        return "WITH " + ",\n".join(ctes) + ",\n" + final[5:]
    return "WITH " + ",\n".join(ctes) + "\n" + final
