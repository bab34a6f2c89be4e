"""Reference SQL of the queries whose result plain SQL can state.

Each ``<query>.sql`` file beside this one is DuckDB SQL over the landed
tables, registered as views under their table names.  The tests run each
against the Spark job of the same name and compare the rows.
"""

from __future__ import annotations

import os

HERE = os.path.dirname(__file__)


def statements() -> dict[str, str]:
    out = {}
    for name in sorted(os.listdir(HERE)):
        if name.endswith(".sql"):
            with open(os.path.join(HERE, name)) as fh:
                out[name[:-4]] = fh.read()
    return out
