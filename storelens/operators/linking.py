"""Suggest which Google package and which Apple title are the same app.

A package such as ``com.quillmoss.wordgarden`` ends in the app's name, written
without spaces. It is looked up among all runs of words in the Apple titles, so
only apps that share a name are compared. A pair's confidence is the share of
the title that the name covers, and how alike both apps' countries are. An app
is suggested at most once: a pair has to be the best one for both its apps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A run of words in a title that is compared with a package's name.
MOST_WORDS = 4
#: A shorter name says too little.
LEAST_LETTERS = 4
#: A name that more apps of a store have than this doesn't tell them apart.
MOST_NAMESAKES = 50
NAME_WEIGHT = 0.7


def _letters(text: Column) -> Column:
    """Lower-case letters of any script."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}]", "")


def country_shares(rows: DataFrame) -> DataFrame:
    """For each app, every country's share of its report lines, scaled so that the squares add up to 1."""
    country = F.upper(F.trim("country_code"))
    lines = rows.where(F.col("app_id").isNotNull()).groupBy("source_system", "app_id", country.alias("country")).agg(F.count("*").alias("lines"))
    length = F.sqrt(F.sum(F.col("lines").cast("double") * F.col("lines")).over(Window.partitionBy("source_system", "app_id")))
    return lines.select("source_system", "app_id", "country", (F.col("lines") / length).alias("share"))


def _identifying(names: DataFrame) -> DataFrame:
    """Names that few enough apps have."""
    common = names.groupBy("name").agg(F.count("*").alias("apps")).where(F.col("apps") > MOST_NAMESAKES)
    return names.join(common, "name", "left_anti")


def suggest_app_links(rows: DataFrame, aliases: DataFrame) -> DataFrame:
    """Google and Apple apps without a link between stores that seem to be one: google_app_id, apple_app_id, name, confidence.

    ``rows`` needs source_system, app_id and country_code. ``aliases`` are known links; apps in them aren't suggested.
    """
    shares = country_shares(rows)
    linked = aliases.where("kind = 'app'").select(F.explode(F.array(F.struct("source_system", F.col("from_id").alias("app_id")), F.struct(F.col("target_source_system").alias("source_system"), F.col("to_id").alias("app_id")))).alias("app"))
    apps = shares.select("source_system", "app_id").distinct().join(linked.select("app.*").distinct(), ["source_system", "app_id"], "left_anti")

    google = apps.where("source_system = 'google'").select(F.col("app_id").alias("google_app_id"), _letters(F.substring_index("app_id", ".", -1)).alias("name"))
    google = _identifying(google.where(F.length("name") >= LEAST_LETTERS))
    words = F.filter(F.transform(F.split("app_id", r"[^\p{L}\p{N}]+"), _letters), lambda w: w != "")
    titles = apps.where("source_system = 'apple'").select(F.col("app_id").alias("apple_app_id"), words.alias("words"))
    runs = F.flatten(F.transform(F.sequence(F.lit(1), F.size("words")), lambda i: F.transform(F.sequence(F.lit(1), F.lit(MOST_WORDS)), lambda n: F.array_join(F.slice("words", i, n), ""))))
    apple = titles.where(F.size("words") > 0).select("apple_app_id", F.length(F.array_join("words", "")).alias("letters"), F.explode(F.array_distinct(runs)).alias("name"))
    apple = _identifying(apple.where(F.length("name") >= LEAST_LETTERS))

    pairs = google.join(apple, "name")
    one = shares.where("source_system = 'google'").select(F.col("app_id").alias("google_app_id"), "country", "share")
    other = shares.where("source_system = 'apple'").select(F.col("app_id").alias("apple_app_id"), "country", F.col("share").alias("other_share"))
    alike = pairs.select("google_app_id", "apple_app_id").join(one, "google_app_id").join(other, ["apple_app_id", "country"])
    alike = alike.groupBy("google_app_id", "apple_app_id").agg(F.sum(F.col("share") * F.col("other_share")).alias("alike"))
    confidence = NAME_WEIGHT * F.length("name") / F.col("letters") + (1 - NAME_WEIGHT) * F.coalesce("alike", F.lit(0.0))
    scored = pairs.join(alike, ["google_app_id", "apple_app_id"], "left").withColumn("confidence", F.round(confidence, 6))

    def best(app: str, partner: str) -> Column:
        return F.row_number().over(Window.partitionBy(app).orderBy(F.desc("confidence"), partner))

    ranked = scored.withColumns({"for_google": best("google_app_id", "apple_app_id"), "for_apple": best("apple_app_id", "google_app_id")})
    return ranked.where("for_google = 1 and for_apple = 1").select("google_app_id", "apple_app_id", "name", "confidence")
