"""The jobs of the package, one module per subject area.

Some jobs ship a reference SQL statement next to their code (``<job>.sql``
files in this folder, or ``*_SQL`` constants in the job's module).  The
statement states the job's result over the same tables, registered as views
under their table names, and serves as an independent check in the tests.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent


_INCLUDE = re.compile(r"\{([a-z_]+)\}")


def sql_text(name: str) -> str:
    """The reference SQL stored as ``<name>.sql`` beside the jobs.

    ``{other}`` inside a statement stands for the statement ``other.sql``.
    """
    body = "\n".join(
        line for line in (_HERE / f"{name}.sql").read_text().splitlines() if not line.lstrip().startswith("--")
    )
    return _INCLUDE.sub(lambda m: sql_text(m.group(1)), body).strip().rstrip(";")
