"""Users-file operators: typing, validation and one-profile-per-id reduction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feelstream.functions.profiles import is_ascii_digits, profile_date
from feelstream.schemas import PROFILE_FIELDS


def type_profiles(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Profiles with Birthday and Registration_date as dates; other fields and ``keep`` unchanged."""
    return raw.select(
        *[
            profile_date(F.col(c)).alias(c) if c in ("Birthday", "Registration_date") else F.col(c)
            for c in PROFILE_FIELDS
        ],
        *keep,
    )


def profile_problems(raw: DataFrame) -> DataFrame:
    """One row per profile row and problem: bad_id, repeated_id, bad_birthday, bad_registration,
    missing_field. The repeat count is a windowless aggregate joined back on the id."""
    id_counts = raw.where(F.col("User_id").isNotNull()).groupBy("User_id").agg(F.count("*").alias("_n"))
    rows = raw.join(id_counts, "User_id", "left")

    def unreadable(c: str):
        v = F.col(c)
        return v.isNotNull() & (v != "") & profile_date(v).isNull()

    others = [c for c in PROFILE_FIELDS if c != "User_id"]
    missing = F.lit(False)
    for c in others:
        missing = missing | F.col(c).isNull() | (F.col(c) == "")
    checks = [
        (F.col("User_id").isNull() | ~is_ascii_digits(F.col("User_id")), "bad_id"),
        (F.coalesce(F.col("_n") >= 2, F.lit(False)), "repeated_id"),
        (unreadable("Birthday"), "bad_birthday"),
        (unreadable("Registration_date"), "bad_registration"),
        (missing, "missing_field"),
    ]
    problems = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for cond, name in checks]), lambda p: p.isNotNull()
    )
    return rows.select("User_id", F.explode(problems).alias("problem"))


def dedupe_profiles(profiles: DataFrame) -> DataFrame:
    """One typed profile per distinct non-null User_id, with ``n_rows``.

    All fields of the output come from the same input row (the smallest by a total order of the
    fields), chosen with a partial aggregate so a heavily repeated id is reduced map-side.
    """
    others = [c for c in PROFILE_FIELDS if c != "User_id"]
    order = F.struct(*[F.struct(F.col(c).isNull(), F.col(c)) for c in others])
    return (
        profiles.where(F.col("User_id").isNotNull())
        .groupBy("User_id")
        .agg(F.min_by(F.struct(*others), order).alias("p"), F.count("*").alias("n_rows"))
        .select("User_id", *[F.col(f"p.{c}").alias(c) for c in others], "n_rows")
    )
