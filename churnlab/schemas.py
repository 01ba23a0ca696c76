"""Fixed schemas of the inputs, as Spark DDL.

Readers bind files to these schemas instead of inferring them, so every
run sees the same types and streams can start before any data exists.
"""

_ACCOUNT = "STRUCT<id: BIGINT, login: STRING, avatar_url: STRING, type: STRING, site_admin: BOOLEAN>"
_PERSON = "STRUCT<name: STRING, email: STRING, date: TIMESTAMP>"

COMMITS = (
    "sha STRING, node_id STRING, url STRING, "
    f"commit STRUCT<author: {_PERSON}, committer: {_PERSON}, message: STRING, tree: STRUCT<sha: STRING>, "
    "comment_count: BIGINT, verification: STRUCT<verified: BOOLEAN, reason: STRING, signature: STRING, "
    "payload: STRING>>, "
    f"author {_ACCOUNT}, committer {_ACCOUNT}, "
    "parents ARRAY<STRUCT<sha: STRING>>, "
    "stats STRUCT<total: BIGINT, additions: BIGINT, deletions: BIGINT>, "
    "files ARRAY<STRUCT<sha: STRING, filename: STRING, status: STRING, additions: BIGINT, deletions: BIGINT, "
    "changes: BIGINT, blob_url: STRING, raw_url: STRING, contents_url: STRING, patch: STRING>>, "
    "_id STRUCT<`$oid`: STRING>"
)

GEO = "sha STRING, createdAt TIMESTAMP, continent STRING"

PATRONS = (
    "id BIGINT, patron_type STRING, total_checkouts BIGINT, total_renewals BIGINT, age_range STRING, "
    "home_library STRING, active_month STRING, active_year STRING, notice_preference STRING, "
    "provided_email BOOLEAN, year_registered INT, outside_county BOOLEAN, supervisor_district STRING"
)

BADGES = "id BIGINT, uid BIGINT, name STRING, badge_date TIMESTAMP_NTZ, badge_class INT, tag_based BOOLEAN"
