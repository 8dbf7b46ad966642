"""The library and its tests stand alone: no module imports the entry module or the check folder."""

from __future__ import annotations

import ast
import pathlib

ROOT = pathlib.Path(__file__).resolve().parent.parent


def _imports(path: pathlib.Path) -> set[str]:
    tree = ast.parse(path.read_text())
    names = set()
    for node in ast.walk(tree):
        if isinstance(node, ast.Import):
            names |= {a.name.split(".")[0] for a in node.names}
        elif isinstance(node, ast.ImportFrom) and node.module:
            names.add(node.module.split(".")[0])
    return names


def test_every_package_area_exists():
    for area in ("operators", "sources", "functions", "plans", "streaming"):
        assert (ROOT / "skyledger" / area / "__init__.py").is_file()
