"""What is inside posts: tracked phrases, ranked search by hashtag, and posts within posts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import phrases, search
from tidewater.operators.decode import holds_one_object, parse_object, with_parsed
from tidewater.plans.posts import current_posts, upsert_documents
from tidewater.session import run_folder, setting, stored
from tidewater.sources.tables import read_table

#: Whether an object that names a field twice is read (the last one counts) or is an error.
REPEATED_FIELDS = "spark.sql.variant.allowDuplicateKeys"


def _json_text(value: str | Column) -> Column:
    """A VARIANT's text if it is a JSON string, else null."""
    v = F.col(value) if isinstance(value, str) else value
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))


def _json_long(post: str, field: str) -> Column:
    """A field of a VARIANT object if it is a JSON integer that fits a BIGINT, else null."""
    v = F.try_variant_get(post, f"$.{field}", "variant")
    return F.when(F.schema_of_variant(v) == "BIGINT", F.try_variant_get(v, "$", "bigint"))


def tracked_phrase_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current post that contains a tracked phrase, with the number of places.

    The phrases tracked are the beginnings of the stored documents: their first word, their first two, up to five.
    """
    documents = with_parsed(read_table(spark, data_dir, "tweet_index"), text=parse_object("doc", "text variant")["text"])
    tracked = phrases.leading_phrases(documents.select(_json_text("text").alias("text")))
    return phrases.find_phrases(current_posts(spark, data_dir, {"text": F.col("post.text")}), tracked)


def hashtag_search_results(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """For every hashtag in use, the documents of the search index whose text fits it best.

    The index is written once; ``operators.search.search`` answers further searches from it.
    """
    documents = upsert_documents(read_table(spark, data_dir, "tweet_index"), read_table(spark, data_dir, "tweet_log"))
    fields = parse_object("doc", "text variant, entities struct<hashtags:array<struct<text:variant>>>")
    parsed = stored(with_parsed(documents, _f=fields).select(
        "id_str", _json_text("_f.text").alias("text"),
        F.transform("_f.entities.hashtags", lambda h: F.lower(_json_text(h["text"]))).alias("hashtags")), "search-documents")
    index_dir = run_folder(spark, "search-index")
    search.write_index(parsed, index_dir)
    found = search.search(spark, index_dir, parsed.select(F.explode("hashtags").alias("search")).where("search IS NOT NULL"), top)
    return found.select("search", "rank", F.col("id").alias("id_str"), "score")


def _opened(posts: DataFrame, level: int) -> DataFrame:
    """Each post's own numbers in a row with a null ``post``, and a row for each post directly inside it."""
    fields = "struct<level:int,id:long,favorites:long,retweets:long,post:variant>"
    own = F.struct(F.lit(level).alias("level"), _json_long("post", "id").alias("id"), _json_long("post", "favorite_count").alias("favorites"),
                   _json_long("post", "retweet_count").alias("retweets"), F.lit(None).cast("variant").alias("post")).cast(fields)
    none = [F.lit(None).cast("long").alias(c) for c in ("id", "favorites", "retweets")]
    inner = [F.struct(F.lit(level + 1).alias("level"), *none, F.try_variant_get("post", f"$.{f}", "variant").alias("post")).cast(fields)
             for f in ("retweeted_status", "quoted_status")]
    rows = posts.select(F.inline(F.array(own, *inner)))
    return rows.where(((F.col("level") == level) & F.col("id").isNotNull()) | F.schema_of_variant("post").startswith("OBJECT"))


def sightings(records: DataFrame) -> DataFrame:
    """``level, id, favorites, retweets`` for every post in the payloads, however deep it lies
    inside retweets and quotes.

    Each pass opens the posts that the one before found inside others, so a payload is parsed
    once, and there are as many passes as levels.
    """
    with setting(records.sparkSession, REPEATED_FIELDS, "true"):
        whole = F.when(holds_one_object("value"), F.try_parse_json(F.col("value").cast("string")))
        posts, found, level = with_parsed(records.select("value"), post=whole).select("post").where("post IS NOT NULL"), [], 0
        while not found or not posts.isEmpty():
            opened = stored(_opened(posts, level), "posts-within")
            found.append(opened.where("post IS NULL").drop("post"))
            posts, level = opened.where("post IS NOT NULL").select("post"), level + 1
    return reduce(DataFrame.unionByName, found)


def post_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each post was seen by itself and inside other posts, how deep, and its
    highest engagement seen.  Every record counts, retries too."""
    seen = sightings(read_table(spark, data_dir, "tweet_log"))
    return (seen.groupBy("id").agg(F.count_if(F.col("level") == 0).alias("own_records"), F.count_if(F.col("level") > 0).alias("nested"),
                                   F.max("level").alias("deepest"), F.max("favorites").alias("max_favorites"),
                                   F.max("retweets").alias("max_retweets")))
