"""What became of changes: reverts, renamed files, files that change together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlab.functions.files import file_entries
from churnlab.functions.urls import repo_full_name
from churnlab.operators.activity import distinct_commits
from churnlab.operators.links import chain_ends
from churnlab.operators.sequences import with_nearest_event
from churnlab.session import checkpointed, stored

REVERT = 'Revert "'
NAMED = "This reverts commit "


def _day(moment: str) -> Column:
    return F.to_date(moment).alias("day")


def reverted_commits(commits: DataFrame) -> DataFrame:
    """Every revert with the commit it undoes and the whole seconds that one stood.

    A revert's message starts with ``Revert "``.  It undoes the commit that it
    names, if the data holds it, otherwise the latest earlier commit of its
    repository whose first line is the quoted subject.
    """
    message = F.col("commit.message")
    rows = distinct_commits(commits, repo_full_name(F.col("url")).alias("repo"), F.col("commit.committer.date").alias("at"), message.alias("message"))
    first_line = F.substring_index("message", "\n", 1)
    named_at = F.instr("message", NAMED)
    reverts = checkpointed(rows.where(F.startswith("message", F.lit(REVERT))).select(
        "sha", "repo", "at",
        F.when(named_at > 0, F.substring("message", named_at + len(NAMED), F.lit(40))).alias("named"),
        F.when(first_line.rlike('(?s)".*"'), F.regexp_extract(first_line, '(?s)"(.*)"', 1)).alias("subject"),
    ))
    times = commits.select(F.col("sha").alias("named"), F.col("commit.committer.date").alias("named_at"))
    named = reverts.select("named").distinct().join(times, "named").dropDuplicates(["named"])

    quoted = reverts.where("repo is not null and subject is not null and at is not null").select("repo", "subject", "at", _day("at"), "sha")
    subjects = rows.where("repo is not null and at is not null").select("repo", first_line.alias("subject"), "at", _day("at"), F.col("sha").alias("undone"))
    subjects = subjects.join(quoted.select("repo", "subject"), ["repo", "subject"], "left_semi")
    # The moment of the undone commit comes along with its sha.
    undone = subjects.withColumn("undone", F.struct("undone", "at"))
    quoted = with_nearest_event(quoted, undone, ["repo", "subject"], "at", "day", "undone").select("sha", "undone")

    by_name = F.col("named_at_known")
    found = reverts.join(named.withColumn("named_at_known", F.lit(True)), "named", "left").join(quoted, "sha", "left")
    stood = F.unix_micros("at") - F.unix_micros(F.when(by_name, F.col("named_at")).otherwise(F.col("undone.at")))
    return found.select(
        "sha", "repo", F.when(by_name, F.col("named")).otherwise(F.col("undone.undone")).alias("reverted_sha"),
        F.floor(stood / 1_000_000).alias("seconds_stood"),
    )


def _led_by_moves(changes: DataFrame, last: DataFrame) -> DataFrame:
    """Changes with the path ``to`` where their ``move`` leads in the end, null for those without a move.

    Changes without a move are spread by their own place.  With null as their
    key, one task would get all of them, which are most.
    """
    key = lambda still, place: F.struct(still.alias("still"), place.alias("place")).alias("key")
    own = F.struct("repo", "path", "moment")
    keyed = changes.select("*", key(F.col("move").isNull(), F.coalesce("move", own)))
    return keyed.join(last.select(key(F.lit(False), F.col("move")), "to"), "key", "left")


def commit_file_renames(commits: DataFrame, renames: DataFrame) -> DataFrame:
    """Changed lines per file under its latest path, with the names it had before.

    ``renames`` has sha, filename and previous_filename.  From a change on, a
    file follows the first rename away from its path in a later commit of its
    repository (by committer date, then sha), and again from there.
    """
    repo, at = repo_full_name(F.col("url")).alias("repo"), F.col("commit.committer.date").alias("at")
    fields = ["filename", "additions", "deletions", "changes"]
    entries = F.arrays_zip(*[F.col(f"files.{field}").alias(field) for field in fields]).alias("files")
    placed = "repo is not null and at is not null"
    moment = F.struct("at", "sha").alias("moment")
    changes = file_entries(distinct_commits(commits, repo, at, entries).where(placed), fields, ["sha", "repo", "at"])
    changes = changes.where("filename is not null").select("repo", F.col("filename").alias("path"), moment, _day("at"), *fields[1:])

    moves = renames.select("sha", F.col("previous_filename").alias("path"), F.col("filename").alias("to")).where("path != to")
    moves = moves.join(distinct_commits(commits, repo, at).where(placed), "sha").groupBy("repo", "path", "at", "sha").agg(F.min("to").alias("to"))
    moves = checkpointed(moves.select("repo", "path", moment, _day("at"), "to"))

    # A move is known by its place; the file's next move starts at the new path.
    move = F.struct("repo", "path", "moment")
    events = moves.withColumn("move", move)
    arrived = moves.select("repo", F.col("to").alias("path"), "moment", "day", move.alias("node"))
    onward = with_nearest_event(arrived, events, ["repo", "path"], "moment", "day", "move", later=True)
    ends = chain_ends(onward.select("node", F.col("move").alias("next"), F.lit(1).alias("step")))
    last = ends.join(moves.select(move.alias("end"), "to"), "end").select(F.col("node").alias("move"), "to")

    followed = _led_by_moves(with_nearest_event(changes, events, ["repo", "path"], "moment", "day", "move", later=True), last)
    latest = F.coalesce("to", "path")
    return followed.groupBy("repo", latest.alias("filename")).agg(
        F.countDistinct("moment.sha").alias("n_commits"),
        *[F.coalesce(F.sum(field), F.lit(0)).cast("bigint").alias(field) for field in fields[1:]],
        F.sort_array(F.collect_set(F.when(F.col("path") != latest, F.col("path")))).alias("former_names"),
    )


def file_coupling(commits: DataFrame) -> DataFrame:
    """Pairs of files of a repository that change together: repo, file_a, file_b, n_both, n_a, n_b, coupling.

    coupling is the share of the commits changing either file that change both.
    Pairs are formed within one commit and counted before they are shuffled.
    """
    names = F.array_sort(F.array_distinct(F.filter("files.filename", lambda name: name.isNotNull())))
    rows = distinct_commits(commits, repo_full_name(F.col("url")).alias("repo"), names.alias("names")).where("repo is not null")
    first = rows.select("repo", "names", F.posexplode("names").alias("place", "file_a"))
    rest = F.slice("names", F.col("place") + 2, F.size("names"))
    pairs = first.select("repo", "file_a", F.explode(rest).alias("file_b")).groupBy("repo", "file_a", "file_b").agg(F.count(F.lit(1)).alias("n_both"))
    each = rows.select("repo", F.explode("names").alias("file")).groupBy("repo", "file").agg(F.count(F.lit(1)).alias("n"))
    counted = pairs.join(each.select("repo", F.col("file").alias("file_a"), F.col("n").alias("n_a")), ["repo", "file_a"])
    counted = counted.join(each.select("repo", F.col("file").alias("file_b"), F.col("n").alias("n_b")), ["repo", "file_b"])
    return counted.select("repo", "file_a", "file_b", "n_both", "n_a", "n_b", (F.col("n_both") / (F.col("n_a") + F.col("n_b") - F.col("n_both"))).alias("coupling"))


def repeated_changes(commits: DataFrame) -> DataFrame:
    """Commits that repeat an earlier one's change, such as cherry-picks: sha, original_sha, seconds_later.

    A change is the set of a commit's files with their patches, in any order and
    without the lines that say where a patch applies.  The original is the first
    commit with that change by commit time and sha.  Commits without a time, and
    those that lack files, file names or patches, are left out.
    """
    placeless = lambda patch: F.array_join(F.filter(F.split(patch, "\n", -1), lambda line: ~line.startswith("@@")), "\n")
    files = F.arrays_zip(F.col("files.filename").alias("filename"), F.col("files.patch").alias("patch"))
    whole = (F.size(files) > 0) & F.forall(files, lambda f: f["filename"].isNotNull() & f["patch"].isNotNull())
    parts = F.array_sort(F.transform(files, lambda f: F.sha2(F.to_json(F.struct(f["filename"].alias("f"), placeless(f["patch"]).alias("p"))).cast("binary"), 256)))
    rows = commits.where(whole & F.col("commit.committer.date").isNotNull())
    changes = stored(distinct_commits(rows, F.sha2(F.array_join(parts, ",").cast("binary"), 256).alias("change"), F.col("commit.committer.date").alias("at")))
    first = changes.groupBy("change").agg(F.min(F.struct("at", "sha")).alias("first"), F.count(F.lit(1)).alias("n"))
    repeated = stored(first.where("n > 1").select("change", "first"))
    later = F.floor((F.unix_micros("at") - F.unix_micros("first.at")) / 1_000_000)
    found = changes.join(repeated, "change").where(F.col("sha") != F.col("first.sha"))
    return found.select("sha", F.col("first.sha").alias("original_sha"), later.alias("seconds_later"))
