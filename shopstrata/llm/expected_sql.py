"""Brute-force DuckDB reference SQL for validating the exact queries against a second engine.

`expected/<name>.sql` computes the expected result of query `name` over views of the corpus tables.
"""

from importlib import resources


def load_statements() -> dict[str, str]:
    """Load the reference SQL, keyed by query name. Learned models and tokenizers have none."""
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in (resources.files(__package__) / "expected").iterdir()
    }
