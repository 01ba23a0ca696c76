"""Small made-up commit records for edge-case tests."""

from __future__ import annotations

import datetime as dt

from churnlab import schemas


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def commit(
    sha: str,
    when: str,
    *,
    repo: str = "own/app",
    committer: str | None = "dev",
    author: str | None = "dev",
    author_when: str | None = None,
    email: str | None = "dev@example.test",
    message: str = "change",
    files: list[tuple[str | None, str | None, int, int]] = (),
    stats: bool = True,
    parents: list[str] = (),
    url: str | None = None,
) -> dict:
    entries = [
        {"sha": None, "filename": f, "status": s, "additions": a, "deletions": d, "changes": a + d,
         "blob_url": None, "raw_url": None, "contents_url": None, "patch": None}
        for f, s, a, d in files
    ]
    total_a = sum(e["additions"] for e in entries)
    total_d = sum(e["deletions"] for e in entries)
    return {
        "sha": sha,
        "node_id": "n",
        "url": url if url is not None else f"https://api.example.test/repos/{repo}/commits/{sha}",
        "commit": {
            "author": {"name": author, "email": email, "date": ts(author_when or when)},
            "committer": {"name": committer, "email": email, "date": ts(when)},
            "message": message,
            "tree": {"sha": "t"},
            "comment_count": 0,
            "verification": None,
        },
        "author": None,
        "committer": None,
        "parents": [{"sha": p} for p in parents],
        "stats": {"total": total_a + total_d, "additions": total_a, "deletions": total_d} if stats else None,
        "files": entries,
        "_id": {"$oid": "oid-" + sha},
    }


def commits_df(spark, rows: list[dict]):
    return spark.createDataFrame(rows, schemas.COMMITS)
