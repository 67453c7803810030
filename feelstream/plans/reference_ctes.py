"""Reference SQL building blocks (DuckDB dialect) that state, independently of the Spark code,
what the parsed comment messages and typed profiles are. Tests run the reference SQL of a query
over the same tables (registered as views under their names) and compare results."""

# One row per comment message with its decoded payload fields and UTC event time.
PARSED_COMMENTS_CTE = r"""
msgs AS (
  SELECT DISTINCT ON ("partition", "offset") "partition", "offset", "timestamp" AS log_time, value
  FROM comment_log WHERE topic = 'social-comments'
),
dec AS (SELECT *, try(decode(value)) AS vt FROM msgs),
obj AS (
  SELECT *, CASE WHEN vt IS NOT NULL AND json_valid(vt) THEN
              CASE WHEN json_type(vt::JSON) = 'OBJECT' THEN vt::JSON END END AS o
  FROM dec
),
fields AS (
  SELECT "partition", "offset", log_time, o IS NOT NULL AS is_object,
         json_extract_string(o, '$.user_id') AS user_id,
         json_extract_string(o, '$.platform') AS platform,
         json_extract_string(o, '$.timestamp') AS "timestamp",
         json_extract_string(o, '$.text') AS text,
         json_extract_string(o, '$.post_id') AS post_id,
         json_extract_string(o, '$.topic') AS topic
  FROM obj
),
parsed AS (
  SELECT *, CASE WHEN regexp_full_match("timestamp",
      '\d{4}-\d{1,2}-\d{1,2}(?:[ T]\d{1,2}:\d{1,2}:\d{1,2}(?:\.\d{1,9})?(?:[Zz]|[+-]\d{2}:?\d{2})?)?')
    THEN try_cast("timestamp" AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS event_time
  FROM fields
)"""


def profile_date_sql(col: str) -> str:
    """DuckDB expression: trimmed yyyy[-M[-d]] (optionally followed by a blank or 'T' and more)
    as a date, missing parts taken as 1; anything else, or an impossible date, gives NULL."""
    head = f"regexp_extract(trim({col}), '^(\\d{{4}}(?:-\\d{{1,2}}){{0,2}})(?:[ T].*)?$', 1)"
    return (
        f"CASE WHEN regexp_full_match(trim({col}), '(?s)\\d{{4}}(?:-\\d{{1,2}}){{0,2}}(?:[ T].*)?') THEN "
        f"try(make_date(CAST(split_part({head}, '-', 1) AS INT), "
        f"coalesce(CAST(nullif(split_part({head}, '-', 2), '') AS INT), 1), "
        f"coalesce(CAST(nullif(split_part({head}, '-', 3), '') AS INT), 1))) END"
    )


# Profiles with both dates typed.
TYPED_PROFILES_CTE = f"""
typed_profiles AS (
  SELECT User_id, Name, Email, Gender, {profile_date_sql("Birthday")} AS Birthday,
    Location, Phone_number, {profile_date_sql("Registration_date")} AS Registration_date
  FROM user_profiles
)"""
