"""Users-file queries and comment-to-profile joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feelstream.functions.profiles import age_band, age_in_years, canonical_id
from feelstream.operators import profiles as ops
from feelstream.operators.enrich import join_users
from feelstream.operators.profile_history import versions
from feelstream.plans import inputs
from feelstream.schemas import PROFILE_FIELDS
from feelstream.plans.reference_ctes import PARSED_COMMENTS_CTE, TYPED_PROFILES_CTE, profile_date_sql


def load_user_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """The users file, eight positional text columns, both dates typed."""
    return inputs.profiles(spark, folder)


def validate_user_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Profile rows that would join badly or carry unreadable dates, one row per problem."""
    return ops.profile_problems(inputs.raw_profiles(spark, folder))


def dedupe_user_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """One typed profile per distinct author id, with the number of rows it had."""
    return ops.dedupe_profiles(inputs.profiles(spark, folder))


def profile_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The profile change log as dated versions: exactly one of an id's holds at any time."""
    return versions(inputs.profile_changes(spark, folder))


def joined_comments(spark: SparkSession, folder: str) -> DataFrame:
    comments = inputs.comments(spark, folder, "user_id", "platform", "event_time", "text", "post_id", "topic")
    return join_users(inputs.profiles(spark, folder), comments, extra=("partition", "offset"))


def join_comments_to_users(spark: SparkSession, folder: str) -> DataFrame:
    """Each parsed comment attached to its author's profile rows by exact id text."""
    return joined_comments(spark, folder).select(
        "partition", "offset", "Name", "Email", "Gender", "Birthday", "Location", "Phone_number", "Registration_date",
        "comment_user_id", "platform", "event_time", "text", "post_id", "topic",
    )


def comments_per_author(spark: SparkSession, folder: str) -> DataFrame:
    """``_author`` and ``_n``, the number of comments: the most active authors are one row each
    before they meet the profiles."""
    comments = inputs.comments(spark, folder, "user_id").where(F.col("user_id").isNotNull())
    return comments.groupBy(F.col("user_id").alias("_author")).agg(F.count("*").alias("_n"))


def _profile_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct non-null profile ids, as ``_pid`` (names are case-insensitive, so the
    dimension's ``User_id`` is renamed before it meets a comment's ``user_id``)."""
    return inputs.raw_profiles(spark, folder).where(F.col("User_id").isNotNull()).select(F.col("User_id").alias("_pid")).distinct()


def comments_without_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Comments the enrichment join drops: null author id, or an id no profile carries."""
    comments = inputs.object_comments(spark, folder, "user_id")
    unmatched = comments.join(_profile_ids(spark, folder), F.col("user_id") == F.col("_pid"), "left_anti")
    return unmatched.select(
        "partition", "offset", "user_id",
        F.when(F.col("user_id").isNull(), F.lit("null_user")).otherwise(F.lit("unknown_user")).alias("reason"),
    )


def profiles_without_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Profile ids that no comment refers to, with how many profile rows carry each."""
    ids = inputs.raw_profiles(spark, folder).where(F.col("User_id").isNotNull()).groupBy("User_id").agg(
        F.count("*").alias("n_profile_rows")
    )
    authors = comments_per_author(spark, folder)
    return ids.join(authors, F.col("User_id") == F.col("_author"), "left_anti")


def join_fanout_report(spark: SparkSession, folder: str) -> DataFrame:
    """Comments the join repeats because their author id sits on several profile rows."""
    typed = inputs.profiles(spark, folder).where(F.col("User_id").isNotNull())
    repeated = (
        typed.groupBy(F.col("User_id").alias("_pid"))
        .agg(F.count("*").alias("n_matches"), F.count_distinct(F.struct(*PROFILE_FIELDS)).alias("n_distinct_profiles"))
        .where(F.col("n_matches") >= 2)
    )
    comments = inputs.comments(spark, folder, "user_id").where(F.col("user_id").isNotNull())
    return comments.join(repeated, F.col("user_id") == F.col("_pid")).select(
        "partition", "offset", "user_id", "n_matches", "n_distinct_profiles"
    )


def unmatched_id_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Unmatched comment ids that equal a profile id up to blanks or leading zeros."""
    unknown = comments_without_profile(spark, folder).where(F.col("reason") == "unknown_user")
    candidates = _profile_ids(spark, folder).select(F.col("_pid").alias("candidate"), canonical_id(F.col("_pid")).alias("_canon"))
    return unknown.join(candidates, canonical_id(F.col("user_id")) == F.col("_canon")).select(
        "partition", "offset", "user_id", "candidate"
    )


def activity_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Joined comments and distinct authors per profile location."""
    residents = inputs.profiles(spark, folder).groupBy("Location", "User_id").agg(F.count("*").alias("_rows"))
    return (
        residents.join(comments_per_author(spark, folder), F.col("User_id") == F.col("_author"))
        .groupBy("Location")
        .agg(F.sum(F.col("_rows") * F.col("_n")).alias("n_rows"), F.sum("_n").alias("n_comments"), F.count("*").alias("n_authors"))
    )


def activity_by_age_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Joined comments per author gender and age band at the time of the comment."""
    comments = inputs.comments(spark, folder, "user_id", "event_time").where(F.col("user_id").isNotNull())
    per_day = comments.groupBy(F.col("user_id").alias("_author"), inputs.utc_date(F.col("event_time")).alias("_day")).agg(
        F.count("*").alias("_n")
    )
    age = age_in_years(F.col("Birthday"), F.col("_day"))
    return (
        inputs.profiles(spark, folder)
        .join(per_day, F.col("User_id") == F.col("_author"))
        .groupBy("Gender", age_band(age).alias("age_band"))
        .agg(F.sum("_n").alias("n_rows"), F.count_distinct("_author").alias("n_authors"))
    )


def registration_cohort_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles, active profiles and joined comments per registration year."""
    per_author = comments_per_author(spark, folder)
    prof = inputs.profiles(spark, folder).withColumn("cohort", F.year("Registration_date"))
    rows = prof.join(per_author, F.col("User_id") == F.col("_author"), "left")
    return rows.groupBy("cohort").agg(
        F.count("*").alias("n_profiles"),
        F.count_distinct(F.when(F.col("_n").isNotNull(), F.col("User_id"))).alias("n_active"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_comments"),
    )


def author_first_last_comment(spark: SparkSession, folder: str) -> DataFrame:
    """Per known author: first and last comment time, comment count, days since registration."""
    comments = inputs.comments(spark, folder, "user_id", "event_time").where("user_id is not null and event_time is not null")
    per_author = comments.groupBy(F.col("user_id").alias("comment_user_id")).agg(
        F.min("event_time").alias("first_comment"), F.max("event_time").alias("last_comment"), F.count("*").alias("n_comments")
    )
    registered = inputs.profiles(spark, folder).groupBy("User_id").agg(
        F.min("Registration_date").alias("_rmin"),
        F.max("Registration_date").alias("_rmax"),
        F.max(F.col("Registration_date").isNull().cast("int")).alias("_rnull"),
    )
    reg = F.when((F.col("_rnull") == 0) & (F.col("_rmin") == F.col("_rmax")), F.col("_rmin"))
    return per_author.join(registered, F.col("User_id") == F.col("comment_user_id")).select(
        "comment_user_id", "first_comment", "last_comment", "n_comments",
        F.datediff(inputs.utc_date(F.col("first_comment")), reg).cast("int").alias("days_since_registration"),
    )


# Reference SQL (DuckDB) for the queries above.

TYPED_PROFILES_SQL = f"WITH {TYPED_PROFILES_CTE} SELECT * FROM typed_profiles"

PROFILE_VERSIONS_SQL = f"""
WITH changes AS (SELECT DISTINCT ON (change_id) * FROM profile_changes WHERE User_id IS NOT NULL),
last AS (SELECT * FROM changes c WHERE NOT EXISTS
  (SELECT 1 FROM changes d WHERE d.User_id = c.User_id AND d.changed_at = c.changed_at AND d.change_id > c.change_id))
SELECT User_id, change_id, changed_at AS valid_from,
  (SELECT min(n.changed_at) FROM last n WHERE n.User_id = last.User_id AND n.changed_at > last.changed_at) AS valid_to,
  Name, Email, Gender, {profile_date_sql("Birthday")} AS Birthday, Location, Phone_number,
  {profile_date_sql("Registration_date")} AS Registration_date
FROM last"""

PROFILE_PROBLEMS_SQL = f"""
WITH r AS (SELECT *, count(*) FILTER (WHERE User_id IS NOT NULL) OVER (PARTITION BY User_id) AS n FROM user_profiles),
bad AS (SELECT *,
  (Birthday IS NOT NULL AND Birthday <> '' AND {profile_date_sql("Birthday")} IS NULL) AS bad_b,
  (Registration_date IS NOT NULL AND Registration_date <> '' AND {profile_date_sql("Registration_date")} IS NULL) AS bad_r
  FROM r)
SELECT User_id, 'bad_id' AS problem FROM bad WHERE User_id IS NULL OR NOT regexp_full_match(User_id, '[0-9]+')
UNION ALL SELECT User_id, 'repeated_id' FROM bad WHERE User_id IS NOT NULL AND n >= 2
UNION ALL SELECT User_id, 'bad_birthday' FROM bad WHERE bad_b
UNION ALL SELECT User_id, 'bad_registration' FROM bad WHERE bad_r
UNION ALL SELECT User_id, 'missing_field' FROM bad
  WHERE coalesce(Name, '') = '' OR coalesce(Email, '') = '' OR coalesce(Gender, '') = '' OR coalesce(Birthday, '') = ''
     OR coalesce(Location, '') = '' OR coalesce(Phone_number, '') = '' OR coalesce(Registration_date, '') = ''"""

JOINED_COMMENTS_SQL = f"""WITH {PARSED_COMMENTS_CTE}, {TYPED_PROFILES_CTE}
SELECT c."partition", c."offset", p.Name, p.Email, p.Gender, p.Birthday, p.Location, p.Phone_number, p.Registration_date,
       c.user_id AS comment_user_id, c.platform, c.event_time, c.text, c.post_id, c.topic
FROM parsed c JOIN typed_profiles p ON p.User_id = c.user_id"""

COMMENTS_WITHOUT_PROFILE_SQL = f"""WITH {PARSED_COMMENTS_CTE}
SELECT "partition", "offset", user_id, CASE WHEN user_id IS NULL THEN 'null_user' ELSE 'unknown_user' END AS reason
FROM parsed c WHERE is_object AND NOT EXISTS (SELECT 1 FROM user_profiles p WHERE p.User_id = c.user_id)"""

PROFILES_WITHOUT_COMMENTS_SQL = f"""WITH {PARSED_COMMENTS_CTE}
SELECT User_id, count(*) AS n_profile_rows FROM user_profiles p
WHERE User_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM parsed c WHERE c.user_id = p.User_id)
GROUP BY User_id"""

JOIN_FANOUT_SQL = f"""WITH {PARSED_COMMENTS_CTE}, {TYPED_PROFILES_CTE},
ids AS (SELECT User_id, count(*) AS n_matches,
          count(DISTINCT (User_id, Name, Email, Gender, Birthday, Location, Phone_number, Registration_date)) AS n_distinct_profiles
        FROM typed_profiles WHERE User_id IS NOT NULL GROUP BY User_id HAVING count(*) >= 2)
SELECT c."partition", c."offset", c.user_id, n_matches, n_distinct_profiles FROM parsed c JOIN ids ON ids.User_id = c.user_id"""

ID_VARIANTS_SQL = f"""WITH {PARSED_COMMENTS_CTE},
unknown AS (SELECT * FROM parsed c WHERE is_object AND user_id IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM user_profiles p WHERE p.User_id = c.user_id)),
canon AS (SELECT DISTINCT User_id AS candidate FROM user_profiles WHERE User_id IS NOT NULL)
SELECT u."partition", u."offset", u.user_id, candidate FROM unknown u JOIN canon
  ON regexp_replace(regexp_replace(u.user_id, '^[ \\t]+|[ \\t]+$', '', 'g'), '^0+(.)', '\\1')
   = regexp_replace(regexp_replace(candidate, '^[ \\t]+|[ \\t]+$', '', 'g'), '^0+(.)', '\\1')"""

LOCATION_ACTIVITY_SQL = f"""WITH j AS ({JOINED_COMMENTS_SQL})
SELECT Location, count(*) AS n_rows, count(DISTINCT ("partition", "offset")) AS n_comments,
       count(DISTINCT comment_user_id) AS n_authors FROM j GROUP BY Location"""

AGE_GENDER_ACTIVITY_SQL = f"""WITH j AS ({JOINED_COMMENTS_SQL}),
a AS (SELECT *, CAST(event_time AS DATE) AS d FROM j),
b AS (SELECT *, year(d) - year(Birthday) - CASE WHEN (month(d), day(d)) >= (month(Birthday), day(Birthday)) THEN 0 ELSE 1 END AS age FROM a)
SELECT Gender, CASE WHEN age IS NULL OR age < 0 THEN NULL WHEN age < 18 THEN 'under_18' WHEN age < 25 THEN '18_24'
  WHEN age < 35 THEN '25_34' WHEN age < 45 THEN '35_44' WHEN age < 55 THEN '45_54' ELSE '55_plus' END AS age_band,
  count(*) AS n_rows, count(DISTINCT comment_user_id) AS n_authors
FROM b GROUP BY ALL"""

COHORT_ACTIVITY_SQL = f"""WITH {PARSED_COMMENTS_CTE}, {TYPED_PROFILES_CTE},
per AS (SELECT user_id, count(*) AS n FROM parsed WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT CAST(year(Registration_date) AS INT) AS cohort, count(*) AS n_profiles,
       count(DISTINCT CASE WHEN n IS NOT NULL THEN p.User_id END) AS n_active, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_comments
FROM typed_profiles p LEFT JOIN per ON per.user_id = p.User_id GROUP BY ALL"""

FIRST_LAST_COMMENT_SQL = f"""WITH j AS ({JOINED_COMMENTS_SQL})
SELECT comment_user_id, min(event_time) AS first_comment, max(event_time) AS last_comment,
  count(DISTINCT ("partition", "offset")) AS n_comments,
  CASE WHEN count(*) FILTER (WHERE Registration_date IS NULL) = 0 AND min(Registration_date) = max(Registration_date)
       THEN CAST(CAST(min(event_time) AS DATE) - min(Registration_date) AS INT) END AS days_since_registration
FROM j WHERE event_time IS NOT NULL GROUP BY comment_user_id"""
