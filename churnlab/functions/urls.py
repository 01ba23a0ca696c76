"""Repository identity cut out of a commit's API url.

Commit records carry no repository column; the repository is encoded in
``https://HOST/repos/OWNER/NAME/commits/SHA``.  Urls of any other shape
(for example without the ``/repos/OWNER/NAME`` part) have no repository.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COMMIT_URL_PATTERN = r"^https://([^/]+)/repos/([^/]+)/([^/]+)/commits/([^/]+)$"


FULL_NAME_PATTERN = r"^https://[^/]+/repos/([^/]+/[^/]+)/commits/[^/]+$"


def _piece(url: Column, pattern: str, group: int) -> Column:
    # Pieces are never empty, so empty text means that the url has another form.
    return F.nullif(F.regexp_extract(url, pattern, group), F.lit(""))


def repo_owner(url: Column) -> Column:
    """OWNER, or null when the url does not have the commit-url form."""
    return _piece(url, COMMIT_URL_PATTERN, 2)


def repo_short_name(url: Column) -> Column:
    """NAME alone; repositories of different owners with one name merge."""
    return _piece(url, COMMIT_URL_PATTERN, 3)


def repo_full_name(url: Column) -> Column:
    """OWNER/NAME, or null when the url does not have the commit-url form."""
    return _piece(url, FULL_NAME_PATTERN, 1)
