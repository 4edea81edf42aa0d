"""Reports over the strictly cleaned viewing tables.

Repeats are kept, so a viewer or title row present twice counts its sessions twice;
joins use exact text ids and a NULL id never matches.  Sessions are the largest and
most skewed table (one title holds about a tenth of all rows, and viewer activity is
heavily skewed), so each report first aggregates sessions by the join key -- partial
aggregation collapses hot keys before any shuffle -- and only then joins the small
per-key sums to the dimension.  Sums and counts pushed through a join stay exact
because a repeated dimension row multiplies both.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tallyspark.functions.exact import percent, round_money, round_ratio
from tallyspark.operators.dedupe import dedupe_keep_first
from tallyspark.plans import viewing_strict as vs
from tallyspark.plans.sqltext import ratio_sql
from tallyspark.sources.tables import read_table


def _sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return vs.clean_sessions_strict(read_table(spark, data_dir, "watch_sessions"))


def _viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    return vs.clean_viewers_strict(read_table(spark, data_dir, "viewers"))


def _titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return vs.clean_titles_strict(read_table(spark, data_dir, "titles"))


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return vs.clean_reviews_strict(read_table(spark, data_dir, "title_reviews"))


def _minutes_per(sessions: DataFrame, key: str) -> DataFrame:
    return (sessions.filter(F.col("watch_duration_minutes").isNotNull())
            .groupBy(key)
            .agg(F.sum("watch_duration_minutes").alias("m"),
                 F.count(F.lit(1)).alias("n")))


def watch_time_by_plan(sessions: DataFrame, viewers: DataFrame) -> DataFrame:
    """Total recorded minutes per subscription plan."""
    per_user = _minutes_per(sessions, "user_id")
    return (per_user.join(viewers.select("user_id", "subscription_plan"), "user_id")
            .groupBy("subscription_plan")
            .agg(round_money(F.sum("m")).alias("total_watch_time_minutes"))
            .orderBy(F.col("total_watch_time_minutes").desc()))


def avg_watch_time_by_genre(sessions: DataFrame, titles: DataFrame) -> DataFrame:
    """Exact mean of recorded minutes per primary genre (2 dp)."""
    per_title = _minutes_per(sessions, "movie_id")
    return (per_title.join(titles.select("movie_id", "genre_primary"), "movie_id")
            .groupBy("genre_primary")
            .agg(round_ratio(F.sum("m"), F.sum("n"), 2, 4, 12).alias("average_watch_time_minutes"))
            .orderBy(F.col("average_watch_time_minutes").desc()))


def users_by_country(viewers: DataFrame) -> DataFrame:
    """Viewer rows per cleaned country; the NULL country is its own group."""
    return (viewers.groupBy("country").agg(F.count(F.lit(1)).cast("bigint").alias("user_count"))
            .orderBy(F.col("user_count").desc()))


def avg_rating_by_device(reviews: DataFrame) -> DataFrame:
    """Exact mean review rating per device (2 dp); NULL ratings skipped."""
    r = reviews.filter(F.col("rating").isNotNull())
    return (r.groupBy("device_type")
            .agg(round_ratio(F.sum("rating"), F.count("rating"), 2, 4, 8).alias("average_rating"))
            .orderBy(F.col("average_rating").desc()))


def age_group_strict(c: str = "age") -> Column:
    """Closed bands 10-17 ... 45-54, then 55+; anything else (9, 17.5, 24.5) 'Unknown'."""
    a = F.col(c)
    return (F.when(a.between(10, 17), "10-17").when(a.between(18, 24), "18-24")
            .when(a.between(25, 34), "25-34").when(a.between(35, 44), "35-44")
            .when(a.between(45, 54), "45-54").when(a >= 55, "55+").otherwise("Unknown"))


def engagement_by_age_group(viewers: DataFrame, sessions: DataFrame) -> DataFrame:
    """Distinct sessions, mean minutes and mean progress per strict age band.

    Sessions are first reduced to one row per (user_id, session_id) with sums and
    counts of the two measures; joined to viewers with a known age, the bands then
    count distinct session ids and divide summed sums by summed counts.
    """
    per_session = (sessions.groupBy("user_id", "session_id")
                   .agg(F.sum("watch_duration_minutes").alias("m"),
                        F.count("watch_duration_minutes").alias("mn"),
                        F.sum("progress_percentage").alias("p"),
                        F.count("progress_percentage").alias("pn")))
    v = viewers.filter(F.col("age").isNotNull()).select("user_id", age_group_strict().alias("age_group"))
    joined = per_session.join(v, "user_id")
    return (joined.groupBy("age_group")
            .agg(F.count_distinct("session_id").cast("bigint").alias("total_sessions"),
                 round_ratio(F.sum("m"), F.sum("mn"), 2, 4, 12).alias("average_watch_time_minutes"),
                 round_ratio(F.sum("p"), F.sum("pn"), 2, 4, 12).alias("average_progress_percentage"))
            .orderBy(F.col("total_sessions").desc()))


def top_genres_by_watch_time(sessions: DataFrame, titles: DataFrame, n: int = 10) -> DataFrame:
    """The n genres with the most recorded minutes (ties by genre name)."""
    per_title = _minutes_per(sessions, "movie_id")
    return (per_title.join(titles.select("movie_id", "genre_primary"), "movie_id")
            .groupBy("genre_primary")
            .agg(round_money(F.sum("m")).alias("total_watch_time_minutes"))
            .orderBy(F.col("total_watch_time_minutes").desc(), F.col("genre_primary").asc_nulls_first())
            .limit(n))


def dedupe_viewers_by_email(viewers: DataFrame) -> DataFrame:
    """One viewer per lower-cased email: the earliest created account.

    Ties go to the smallest user_id, then age, country, plan, spend and the email as written (NULL last).
    Rows without an email are all kept.
    """
    cols = ["user_id", "email", "age", "country", "subscription_plan", "monthly_spend", "created_at"]
    order = ["created_at", "user_id", "age", "country", "subscription_plan", "monthly_spend", "email"]
    v = viewers.select(*cols)
    best = dedupe_keep_first(v.filter(F.col("email").isNotNull()), [F.lower("email")], order)
    return best.unionByName(v.filter(F.col("email").isNull()))


def engagement_by_period(sessions: DataFrame, viewers: DataFrame, from_date: dt.date = dt.date(2025, 1, 1),
                         to_date: dt.date = dt.date(2025, 12, 31)) -> DataFrame:
    """Sessions, viewers and watch minutes between two dates by month, plan and device,
    with every subtotal (NULL in a key column means all its values).

    Sessions are reduced to one row per viewer, month and device before the subtotals
    multiply them.  Identical sessions count once; a viewer whose rows disagree has the
    first plan in code point order, one without a row 'Unknown'.
    """
    keys = ["month", "subscription_plan", "device_type"]
    per_viewer = (sessions.filter(F.col("watch_date").between(F.lit(from_date), F.lit(to_date))).distinct()
                  .groupBy("user_id", F.trunc("watch_date", "month").alias("month"), "device_type")
                  .agg(F.count(F.lit(1)).alias("n"), F.sum("watch_duration_minutes").alias("minutes")))
    plans = viewers.groupBy("user_id").agg(F.min("subscription_plan").alias("plan"))
    rows = per_viewer.join(plans, "user_id", "left").select(
        "user_id", "month", F.coalesce("plan", F.lit("Unknown")).alias("subscription_plan"), "device_type",
        "n", "minutes")
    # A row that counts nothing keeps the grand total when there are no sessions.
    nothing = sessions.sparkSession.range(1).select(
        *[F.lit(None).cast(rows.schema[c].dataType).alias(c) if c != "n" else F.lit(0).cast("bigint").alias(c)
          for c in rows.columns])
    return (rows.unionByName(nothing).cube(*keys)
            .agg(F.sum("n").alias("sessions"), F.countDistinct("user_id").alias("viewers"),
                 round_money(F.coalesce(F.sum("minutes"), F.lit(0)), 1).alias("watch_minutes"),
                 F.grouping_id().alias("_level"))
            .filter((F.col("sessions") > 0) | (F.col("_level") == 2 ** len(keys) - 1)).drop("_level"))


def viewer_retention_cohorts(sessions: DataFrame) -> DataFrame:
    """Share of each month's new viewers who watch again in every later month, up to the
    latest month with sessions."""
    months = (sessions.filter("watch_date is not null and user_id is not null")
              .select("user_id", F.trunc("watch_date", "month").alias("month")).distinct())
    # A viewer has at most one entry a month here.
    per_viewer = months.groupBy("user_id").agg(F.min("month").alias("cohort_month"),
                                               F.collect_list("month").alias("months"))
    active = (per_viewer.select("cohort_month", F.explode("months").alias("month"))
              .groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("active")))
    # From here on there is one row per pair of months.  Everyone is active in month 0.
    sizes = active.filter("month = cohort_month").select("cohort_month", F.col("active").alias("cohort_size"))
    latest = active.agg(F.max("month").alias("latest")).scalar()
    number = F.months_between("month", "cohort_month").cast("int").alias("month_number")
    grid = (sizes.withColumn("latest", latest)
            .select("cohort_month", "cohort_size",
                    F.explode(F.sequence(F.lit(0), F.months_between("latest", "cohort_month").cast("int")))
                    .alias("month_number")))
    return (grid.join(active.select("cohort_month", number, "active"), ["cohort_month", "month_number"], "left")
            .select("cohort_month", "month_number", "cohort_size",
                    F.coalesce("active", F.lit(0)).cast("bigint").alias("active_viewers"),
                    percent(F.coalesce("active", F.lit(0)), "cohort_size", 2, 5, 0).alias("retention_pct")))


# ---------------------------------------------------------------------------
# Jobs over a folder of raw tables.

def watch_time_by_plan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return watch_time_by_plan(_sessions(spark, data_dir), _viewers(spark, data_dir))


def engagement_by_period_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement_by_period(_sessions(spark, data_dir), _viewers(spark, data_dir))


def viewer_retention_cohorts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return viewer_retention_cohorts(_sessions(spark, data_dir))


def avg_watch_time_by_genre_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return avg_watch_time_by_genre(_sessions(spark, data_dir), _titles(spark, data_dir))


def users_by_country_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return users_by_country(_viewers(spark, data_dir))


def avg_rating_by_device_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return avg_rating_by_device(_reviews(spark, data_dir))


def engagement_by_age_group_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement_by_age_group(_viewers(spark, data_dir), _sessions(spark, data_dir))


def top_genres_by_watch_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_genres_by_watch_time(_sessions(spark, data_dir), _titles(spark, data_dir))


def dedupe_viewers_by_email_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe_viewers_by_email(_viewers(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the strict cleaners and reports.

def _trimmed(c: str) -> str:
    return f"nullif(trim({c}, ' '), '')"


def _num(c: str, pattern: str, typ: str) -> str:
    return f"(CASE WHEN regexp_full_match({_trimmed(c)}, '{pattern}') THEN TRY_CAST({_trimmed(c)} AS {typ}) END)"


def _date(c: str) -> str:
    tok = f"split_part({_trimmed(c)}, ' ', 1)"
    parts = []
    for pat, fmt in (("[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", "%Y-%m-%d"),
                     ("[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "%m/%d/%Y"),
                     ("[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "%d/%m/%Y")):
        parts.append(f"CASE WHEN regexp_full_match({tok}, '{pat}') THEN try_strptime({tok}, '{fmt}')::DATE END")
    return "coalesce(" + ", ".join(parts) + ")"


STRICT_SESSIONS_SQL = f"""SELECT {_trimmed('session_id')} AS session_id, {_trimmed('user_id')} AS user_id,
  {_trimmed('movie_id')} AS movie_id, {_date('watch_date')} AS watch_date,
  coalesce({_trimmed('device_type')}, 'Unknown') AS device_type,
  {_num('watch_duration_minutes', '[0-9]+([.][0-9]+)?', 'DECIMAL(8,1)')} AS watch_duration_minutes,
  {_num('progress_percentage', '[0-9]+([.][0-9]+)?', 'DECIMAL(5,1)')} AS progress_percentage
FROM watch_sessions"""

STRICT_VIEWERS_SQL = f"""SELECT {_trimmed('user_id')} AS user_id,
  {_num('age', '-?[0-9]+([.][0-9]+)?', 'DECIMAL(5,1)')} AS age,
  CASE WHEN upper({_trimmed('country')}) IN ('USA', 'US', 'UNITED STATES') THEN 'USA'
       WHEN upper({_trimmed('country')}) = 'CANADA' THEN 'Canada'
       ELSE {_trimmed('country')} END AS country,
  CASE WHEN lower({_trimmed('subscription_plan')}) IN ('basic', 'standard', 'premium', 'premium+')
       THEN {_trimmed('subscription_plan')} ELSE 'Unknown' END AS subscription_plan
FROM viewers"""

STRICT_TITLES_SQL = f"""SELECT {_trimmed('movie_id')} AS movie_id,
  coalesce({_trimmed('genre_primary')}, 'Unknown') AS genre_primary FROM titles"""

STRICT_REVIEWS_SQL = f"""SELECT coalesce({_trimmed('device_type')}, 'Unknown') AS device_type,
  {_num('rating', '[0-9]+([.][0-9]+)?', 'DECIMAL(3,1)')} AS rating FROM title_reviews"""

WATCH_TIME_BY_PLAN_SQL = f"""
SELECT v.subscription_plan, CAST(round(sum(s.watch_duration_minutes), 2) AS DECIMAL(18,2)) AS total_watch_time_minutes
FROM ({STRICT_SESSIONS_SQL}) s JOIN ({STRICT_VIEWERS_SQL}) v ON s.user_id = v.user_id
WHERE s.watch_duration_minutes IS NOT NULL GROUP BY v.subscription_plan
"""

AVG_WATCH_TIME_BY_GENRE_SQL = f"""
SELECT t.genre_primary, {ratio_sql('sum(s.watch_duration_minutes)', 'count(*)', 2, 4, 12)} AS average_watch_time_minutes
FROM ({STRICT_SESSIONS_SQL}) s JOIN ({STRICT_TITLES_SQL}) t ON s.movie_id = t.movie_id
WHERE s.watch_duration_minutes IS NOT NULL GROUP BY t.genre_primary
"""

USERS_BY_COUNTRY_SQL = f"""
SELECT country, CAST(count(*) AS BIGINT) AS user_count FROM ({STRICT_VIEWERS_SQL}) v GROUP BY country
"""

AVG_RATING_BY_DEVICE_SQL = f"""
SELECT device_type, {ratio_sql('sum(rating)', 'count(rating)', 2, 4, 8)} AS average_rating
FROM ({STRICT_REVIEWS_SQL}) r WHERE rating IS NOT NULL GROUP BY device_type
"""

ENGAGEMENT_BY_AGE_GROUP_SQL = f"""
SELECT age_group, CAST(count(DISTINCT session_id) AS BIGINT) AS total_sessions,
  {ratio_sql('sum(watch_duration_minutes)', 'count(watch_duration_minutes)', 2, 4, 12)} AS average_watch_time_minutes,
  {ratio_sql('sum(progress_percentage)', 'count(progress_percentage)', 2, 4, 12)} AS average_progress_percentage
FROM (SELECT s.*, CASE WHEN v.age BETWEEN 10 AND 17 THEN '10-17' WHEN v.age BETWEEN 18 AND 24 THEN '18-24'
        WHEN v.age BETWEEN 25 AND 34 THEN '25-34' WHEN v.age BETWEEN 35 AND 44 THEN '35-44'
        WHEN v.age BETWEEN 45 AND 54 THEN '45-54' WHEN v.age >= 55 THEN '55+' ELSE 'Unknown' END AS age_group
      FROM ({STRICT_VIEWERS_SQL}) v JOIN ({STRICT_SESSIONS_SQL}) s ON s.user_id = v.user_id
      WHERE v.age IS NOT NULL) j
GROUP BY age_group
"""

TOP_GENRES_BY_WATCH_TIME_SQL = f"""
SELECT t.genre_primary, CAST(round(sum(s.watch_duration_minutes), 2) AS DECIMAL(18,2)) AS total_watch_time_minutes
FROM ({STRICT_SESSIONS_SQL}) s JOIN ({STRICT_TITLES_SQL}) t ON s.movie_id = t.movie_id
WHERE s.watch_duration_minutes IS NOT NULL GROUP BY t.genre_primary
ORDER BY total_watch_time_minutes DESC, t.genre_primary LIMIT 10
"""
