"""Reference implementations of many jobs in plain DuckDB SQL over the input tables.

The statements are in the ``sql`` directories next to the jobs. They favour clarity over speed, and
the tests compare job output against them. A ``${name}`` placeholder expands to the contents of
``name.sql`` or to one of the lists below.
"""

import re
from functools import cache
from importlib.resources import files

from seedsift.operators.features import FEATURES
from seedsift.schema import CLASSES, CSV_HEADER, MEASURES

_LISTS = {
    "measures": ", ".join(MEASURES),
    "features": ", ".join(FEATURES),
    "measure_names": str(list(MEASURES)),
    "feature_names": str(list(FEATURES)),
    "classes": str(list(CLASSES)),
    "csv_header": str(list(CSV_HEADER)),
}


@cache
def _load_templates() -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in ("plans", "streaming")
        for file in (files("seedsift") / package / "sql").iterdir()
    }


def names() -> list[str]:
    """Return the sorted names of all statements and shared SQL fragments."""
    return sorted(_load_templates())


def render_statement(name: str) -> str:
    """Render the named SQL template, expanding its placeholders recursively."""
    template = _load_templates()[name].strip()
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: _LISTS.get(match[1]) or render_statement(match[1]),
        template,
    )
