"""Jobs over the corpus, catalogue, patron, badge, list, player and exam tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlab.operators import catalogue, games, library, lists, text
from churnlab.sources.tables import read_table

# DuckDB form of the token list of a text column.
_TOKENS = (
    "list_filter(string_split_regex(lower(regexp_replace({col}, '[[:punct:]]', '', 'g')), '[ \\t\\n\\r\\f\\v]+'),"
    " lambda x: x <> '')"
)

# DuckDB form of the parsed catalogue (one CSV record of seven optionally quoted fields per line).
_FIELD = '("[^"]*"|[^,]*)'
_RECORD = "'^" + ",".join([_FIELD] * 7) + "$'"


def _field(i: int, typ: str | None = None) -> str:
    raw = f"nullif(regexp_replace(regexp_extract(line, {_RECORD}, {i}), '^\"(.*)\"$', '\\1'), '')"
    return f"TRY_CAST({raw} AS {typ})" if typ else raw


_PLANETS = f"""planets AS (
  SELECT line_no, {_field(1)} AS name, {_field(2)} AS host, {_field(3, 'INTEGER')} AS n_stars,
         {_field(4, 'INTEGER')} AS n_planets, {_field(5)} AS method, {_field(6, 'INTEGER')} AS disc_year,
         {_field(7)} AS facility
  FROM catalogue_lines WHERE NOT starts_with(line, '#')
)"""


def _planets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalogue.parse_catalogue(read_table(spark, tables_dir, "catalogue_lines"))


def load_catalogue_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _planets(spark, tables_dir)


LOAD_CATALOGUE_CSV_SQL = f"WITH {_PLANETS} SELECT * FROM planets"


def planets_by_method(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalogue.planets_by_method(_planets(spark, tables_dir))


PLANETS_BY_METHOD_SQL = f"WITH {_PLANETS} SELECT disc_year, name, facility FROM planets WHERE method = 'Pulsar Timing'"


def planets_in_year_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalogue.planets_in_year_range(_planets(spark, tables_dir))


PLANETS_IN_YEAR_RANGE_SQL = f"WITH {_PLANETS} SELECT count(*) FILTER (WHERE disc_year BETWEEN 1997 AND 2006) AS n FROM planets"


def top_discovery_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalogue.top_discovery_year(_planets(spark, tables_dir))


TOP_DISCOVERY_YEAR_SQL = f"""WITH {_PLANETS}
SELECT count(*) AS n, disc_year FROM planets WHERE disc_year IS NOT NULL
GROUP BY disc_year ORDER BY n DESC, disc_year DESC LIMIT 1"""


def top_planets_by_stars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalogue.top_planets_by_stars(_planets(spark, tables_dir))


TOP_PLANETS_BY_STARS_SQL = f"""WITH {_PLANETS}
SELECT name FROM planets WHERE n_stars IS NOT NULL ORDER BY n_stars DESC, name LIMIT 2"""


def grep_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalogue.grep_lines(read_table(spark, tables_dir, "catalogue_lines"))


GREP_LINES_SQL = "SELECT line_no, line FROM catalogue_lines WHERE contains(line, '#')"


def last_matching_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalogue.last_matching_lines(read_table(spark, tables_dir, "catalogue_lines"))


LAST_MATCHING_LINES_SQL = """
SELECT line_no, split_part(line, ',', 1) AS name FROM (
  SELECT * FROM catalogue_lines WHERE contains(line, '2001') ORDER BY line_no DESC LIMIT 5
) ORDER BY line_no
"""


def _books(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "book_texts").select("doc_id", "text")


def hapax_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.hapax_count(_books(spark, tables_dir))


_WORDS = f"words AS (SELECT doc_id, unnest({_TOKENS.format(col='text')}) AS word FROM book_texts)"

HAPAX_COUNT_SQL = f"""WITH {_WORDS}, c AS (SELECT word, count(*) AS n FROM words GROUP BY word)
SELECT count(*) FILTER (WHERE n = 1) AS n FROM c"""


def top_bigrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.top_bigrams(_books(spark, tables_dir))


TOP_BIGRAMS_SQL = f"""
WITH t AS (SELECT {_TOKENS.format(col='text')} AS t FROM book_texts),
p AS (SELECT unnest(list_zip(t[1:len(t) - 1], t[2:len(t)])) AS p FROM t WHERE len(t) > 1),
c AS (SELECT p[1] AS word_1, p[2] AS word_2, count(*) AS n FROM p GROUP BY 1, 2)
SELECT n, word_1, word_2 FROM c ORDER BY n DESC, word_1 DESC, word_2 DESC LIMIT 5
"""


def top_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.top_letters(_books(spark, tables_dir))


TOP_LETTERS_SQL = """
WITH l AS (SELECT unnest(string_split(lower(text), '')) AS ch FROM book_texts),
c AS (SELECT ch AS letter, count(*) AS n FROM l WHERE ch BETWEEN 'a' AND 'z' AND length(ch) = 1 GROUP BY ch)
SELECT n, letter FROM c ORDER BY n DESC, letter DESC LIMIT 10
"""


def word_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.word_frequencies(_books(spark, tables_dir))


WORD_FREQUENCIES_SQL = f"""WITH {_WORDS}
SELECT word, count(*) AS n, count(DISTINCT doc_id) AS docs FROM words GROUP BY word"""


def corpus_doc_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.corpus_doc_stats(_books(spark, tables_dir))


CORPUS_DOC_STATS_SQL = f"""
WITH t AS (SELECT doc_id, text, {_TOKENS.format(col='text')} AS t FROM book_texts)
SELECT doc_id, CAST(length(text) AS BIGINT) AS n_chars,
       CAST(CASE WHEN length(text) = 0 THEN 0 ELSE length(text) - length(replace(text, chr(10), '')) + 1 END AS BIGINT)
         AS n_lines,
       CAST(len(t) AS BIGINT) AS n_words, CAST(len(list_distinct(t)) AS BIGINT) AS n_distinct
FROM t
"""


def _patrons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "patrons")


def _badges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "badges")


def patron_ages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return library.patron_ages(_patrons(spark, tables_dir))


PATRON_AGES_SQL = "SELECT id, age_range FROM patrons"


def patrons_missing_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    return library.patrons_missing_age(_patrons(spark, tables_dir))


PATRONS_MISSING_AGE_SQL = "SELECT count(*) FILTER (WHERE age_range IS NULL OR age_range = '') AS n FROM patrons"


def patrons_missing_email(spark: SparkSession, tables_dir: str) -> DataFrame:
    return library.patrons_missing_email(_patrons(spark, tables_dir))


PATRONS_MISSING_EMAIL_SQL = """
WITH g AS (SELECT patron_type FROM patrons WHERE lower(notice_preference) = 'email' AND provided_email IS NOT TRUE)
SELECT DISTINCT g.patron_type, (SELECT count(*) FROM g g2 WHERE lower(g2.patron_type) = lower(g.patron_type)) AS n
FROM g
"""


def top_patron(spark: SparkSession, tables_dir: str) -> DataFrame:
    return library.top_patron(_patrons(spark, tables_dir))


TOP_PATRON_SQL = """
SELECT id, age_range, notice_preference FROM patrons ORDER BY total_checkouts DESC NULLS LAST, id LIMIT 1
"""


def library_patron_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return library.library_patron_report(_patrons(spark, tables_dir))


LIBRARY_PATRON_REPORT_SQL = """
SELECT home_library, count(*) AS patrons, CAST(sum(total_checkouts) AS BIGINT) AS checkouts,
       CAST(sum(total_renewals) AS BIGINT) AS renewals,
       count(*) FILTER (WHERE age_range IS NULL OR age_range = '') AS missing_age,
       count(*) FILTER (WHERE lower(notice_preference) = 'email' AND provided_email IS NOT TRUE) AS email_gap,
       count(*) FILTER (WHERE outside_county) AS outside,
       count(*) FILTER (WHERE active_year = 'None') AS never_active
FROM patrons GROUP BY home_library
"""


def top_badge(spark: SparkSession, tables_dir: str) -> DataFrame:
    return library.top_badge(_badges(spark, tables_dir))


TOP_BADGE_SQL = "SELECT name, count(*) AS n FROM badges GROUP BY name ORDER BY n DESC, name LIMIT 1"


def badge_year_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return library.badge_year_extremes(_badges(spark, tables_dir))


BADGE_YEAR_EXTREMES_SQL = """
WITH y AS (SELECT CAST(year(badge_date) AS INTEGER) AS year, count(*) AS n FROM badges GROUP BY 1),
lo AS (SELECT year, n FROM y ORDER BY n, year LIMIT 1),
hi AS (SELECT year, n FROM y ORDER BY n DESC, year LIMIT 1)
SELECT lo.year AS min_year, lo.n AS min_n, hi.year AS max_year, hi.n AS max_n FROM lo, hi
"""


def user_badge_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return library.user_badge_summary(_badges(spark, tables_dir))


USER_BADGE_SUMMARY_SQL = """
SELECT uid, count(*) FILTER (WHERE badge_class = 1) AS gold, count(*) FILTER (WHERE badge_class = 2) AS silver,
       count(*) FILTER (WHERE badge_class = 3) AS bronze, count(*) FILTER (WHERE tag_based) AS tag_badges,
       count(DISTINCT name) AS distinct_names, min(badge_date) AS first_badge, max(badge_date) AS last_badge
FROM badges GROUP BY uid
"""


def _lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "number_lists")


def value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lists.value_counts(_lists(spark, tables_dir))


VALUE_COUNTS_SQL = "SELECT value, count(*) AS n FROM number_lists GROUP BY value"


def sum_defined(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lists.sum_defined(_lists(spark, tables_dir))


SUM_DEFINED_SQL = "SELECT list_id, CAST(coalesce(sum(value), 0) AS BIGINT) AS total FROM number_lists GROUP BY list_id"


def group_forall(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lists.group_forall(_lists(spark, tables_dir))


GROUP_FORALL_SQL = "SELECT list_id, bool_and(coalesce(value >= 0, false)) AS holds FROM number_lists GROUP BY list_id"


def adjusted_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lists.adjusted_balance(_lists(spark, tables_dir))


ADJUSTED_BALANCE_SQL = """
SELECT list_id, coalesce(sum(CASE WHEN value < 0 THEN value + 1 ELSE value END), 0) = 0 AS balanced
FROM number_lists GROUP BY list_id
"""


def every_other_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lists.every_other_match(_lists(spark, tables_dir))


EVERY_OTHER_MATCH_SQL = """
SELECT list_id, pos, value FROM (
  SELECT *, row_number() OVER (PARTITION BY list_id ORDER BY pos) AS k FROM number_lists WHERE value > 0
) WHERE k % 2 = 1
"""


def second_largest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lists.second_largest(_lists(spark, tables_dir))


SECOND_LARGEST_SQL = """
WITH d AS (SELECT DISTINCT list_id, value FROM number_lists WHERE value IS NOT NULL),
r AS (SELECT list_id, value, row_number() OVER (PARTITION BY list_id ORDER BY value DESC) AS k FROM d)
SELECT l.list_id, max(r.value) AS second
FROM (SELECT DISTINCT list_id FROM number_lists) l LEFT JOIN r ON r.list_id = l.list_id AND r.k = 2
GROUP BY l.list_id
"""


def last_per_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lists.last_per_group(_lists(spark, tables_dir))


LAST_PER_GROUP_SQL = """
SELECT list_id, value AS last FROM (
  SELECT *, row_number() OVER (PARTITION BY list_id ORDER BY pos DESC) AS k FROM number_lists
) WHERE k = 1
"""


def dedupe_keep_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lists.dedupe_keep_first(_lists(spark, tables_dir))


DEDUPE_KEEP_FIRST_SQL = "SELECT list_id, min(pos) AS pos, value FROM number_lists GROUP BY list_id, value"


def range_expand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lists.range_expand(read_table(spark, tables_dir, "int_ranges"))


RANGE_EXPAND_SQL = """
SELECT range_id, lo, hi, unnest(range(lo, hi + 1)) AS n FROM int_ranges
WHERE lo IS NOT NULL AND hi IS NOT NULL AND lo <= hi
"""


def _players(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "players")


def good_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    return games.good_players(_players(spark, tables_dir))


_GOOD = "len(words) > 0 AND list_bool_and([w.word IS NOT NULL AND length(w.word) > 3 for w in words])"

GOOD_PLAYERS_SQL = f"SELECT name FROM players WHERE coalesce({_GOOD}, false)"


def good_players_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    return games.good_players_avg(_players(spark, tables_dir))


GOOD_PLAYERS_AVG_SQL = f"""
SELECT name, avg_score FROM (
  SELECT name, list_avg([w.score for w in words if w.score IS NOT NULL])::DOUBLE AS avg_score
  FROM players WHERE coalesce({_GOOD}, false)
) WHERE avg_score > 7.0
"""


def _results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "exam_results")


def _members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "course_members")


def passing_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    return games.passing_students(_results(spark, tables_dir), _members(spark, tables_dir))


_PASSING = """
SELECT student, avg(grade)::DOUBLE AS avg_grade FROM exam_results
WHERE student IN (SELECT student FROM course_members)
GROUP BY student HAVING count(grade) = 3 AND min(grade) >= 6
"""

PASSING_STUDENTS_SQL = f"SELECT student FROM ({_PASSING})"


def passing_students_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    return games.passing_students_avg(_results(spark, tables_dir), _members(spark, tables_dir))


PASSING_STUDENTS_AVG_SQL = _PASSING


def ordered_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    return games.ordered_union(_members(spark, tables_dir), _results(spark, tables_dir), "student")


ORDERED_UNION_SQL = """
SELECT 0 AS part, student FROM course_members UNION ALL SELECT 1 AS part, student FROM exam_results
"""
