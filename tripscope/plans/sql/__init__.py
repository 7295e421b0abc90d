"""Reference SQL (DuckDB dialect) that states what some queries return.

The files are plain SQL over views named after the tables. ``{name}``
placeholders expand to other files of this folder, so shared steps such as
NaN cleaning are written once.
"""

from __future__ import annotations

import os
import re

_HERE = os.path.dirname(__file__)


def load(name: str, **params) -> str:
    """The SQL text of ``name``.sql with ``{file}`` includes and ``params`` filled in."""
    with open(os.path.join(_HERE, f"{name}.sql")) as fh:
        text = fh.read()

    def expand(m: re.Match) -> str:
        key = m.group(1)
        if key in params:
            return str(params[key])
        return load(key, **params)

    body = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))
    return re.sub(r"\{(\w+)\}", expand, body).strip()
