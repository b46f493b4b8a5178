"""Reference SQL (DuckDB dialect) for some corpus queries. Tests validate the implementations against it."""

from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"

NEAR_DUPLICATE_DOCUMENTS = (_SQL_DIR / "near_duplicate_documents.sql").read_text(
    encoding="utf-8"
)
REPEATED_PASSAGE_REMOVAL = (_SQL_DIR / "repeated_passage_removal.sql").read_text(
    encoding="utf-8"
)
