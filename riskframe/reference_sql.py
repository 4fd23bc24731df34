"""Load the reference SQL kept beside each query's code.

Each ``.sql`` file states, in plain SQL over the stored tables registered as
views under their names, what one query returns. The test suite runs it in
an independent engine and compares the result with the Spark job's.
"""

from __future__ import annotations

from importlib import resources


def load_sql(package: str, name: str) -> str:
    return resources.files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")
