"""DuckDB SQL that states what some jobs return, with their default parameters.

Each ``NAME.sql`` file computes the result of the job ``NAME`` over the stored
tables registered as views under their own names.  The files document the
expected semantics in a second engine and are used by the test suite to check
the Spark jobs; they are not used by the jobs themselves.  ``{{NAME}}`` in a file
stands for the query of another one.
"""

from __future__ import annotations

import re
from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL text of ``NAME.sql``, with the queries it refers to put in."""
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text()
    return re.sub(r"\{\{(\w+)\}\}", lambda ref: reference_sql(ref[1]), text)


def available() -> list[str]:
    """Names of all jobs that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
