"""One job per report or pipeline step, each taking ``(spark, source_dir)``.

``source_dir`` holds the input tables as ``<name>.parquet``: Bronze stories and
comments, topic records, ranking snapshots, sentiment labels and dictionaries.
Jobs that store a table (Silver, Gold) overwrite it below the session's shared
checkpoint folder and return what they read back; later jobs of the same
application read the stored table instead of recomputing it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.functions.text import clean_html, extract_domain
from threadlens.operators import entities, feed, features, models, reports, sentiment, silver, text
from threadlens.operators import comment_search, front_page, influence, stories, threads
from threadlens.operators.thread_view import thread_view as view_threads
from threadlens.operators.versions import CHANGES, label_as_of
from threadlens.operators.bronze import bad_messages, catch_up, encode_messages
from threadlens.plans import layers, streams
from threadlens.plans.lake import Lake
from threadlens.schemas import COMMENT_ITEM, GOLD_SCHEMAS, ITEM, STORY_ITEM
from threadlens.sources import tables
from threadlens.sources.records import publish, published_records


def _lake(spark: SparkSession, source_dir: str) -> Lake:
    return Lake.open(spark, source_dir)


def middle_load(bronze: DataFrame) -> int:
    """The median load number of a Bronze table, a default cut for time travel."""
    loads = bronze.select("_batch_id").distinct()
    return int(loads.agg(F.percentile_approx("_batch_id", 0.5, 1_000_000)).first()[0])


# -- Bronze, storage and ingest --------------------------------------------------------
def ingest_bronze_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream both topics into Bronze (one partition per micro-batch); the comment rows."""
    return streams.streamed_bronze_comments(_lake(spark, source_dir))


def encode_item_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed story items as ``stories`` topic records: decimal id key, JSON value."""
    return encode_messages(_lake(spark, source_dir).source("bronze_stories"), "stories")


def bronze_as_of(spark: SparkSession, source_dir: str, version: int | None = None) -> DataFrame:
    """Bronze comments as they stood after load ``version`` (default: the middle load)."""
    bronze = _lake(spark, source_dir).source("bronze_comments")
    return tables.read_as_of(bronze, middle_load(bronze) if version is None else version)


def ingest_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per load of Bronze stories: its number, time and row count."""
    return tables.ingest_history(_lake(spark, source_dir).source("bronze_stories"))


def layer_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of Bronze and Silver stories and comments."""
    lake = _lake(spark, source_dir)
    return tables.layer_counts(bronze_stories=lake.source("bronze_stories"),
                               bronze_comments=lake.source("bronze_comments"),
                               silver_stories=layers.silver_stories(lake),
                               silver_comments=layers.silver_comments(lake))


def stream_dedup_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each comment item of the comment topic once; the first copy wins across restarts."""
    return streams.stream_dedup_items(_lake(spark, source_dir))


def gold_read_or_empty(spark: SparkSession, source_dir: str) -> DataFrame:
    """The dashboard's read of the Gold domain table (empty with its schema if unwritten)."""
    lake = _lake(spark, source_dir)
    layers.gold_sentiment_by_domain(lake)
    return layers.gold_table(lake, "sentiment_by_domain")


def full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Topic records through Bronze and Silver to the six Gold tables; their row counts."""
    from threadlens.plans.refresh import full_refresh as run
    return run(spark, source_dir)


def quarantine_bad_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Set aside topic records that can't become an item, with the reason, for repair."""
    lake = _lake(spark, source_dir)
    records = lake.source("story_messages").unionByName(lake.source("comment_messages"))
    return lake.rebuilt("bronze", "quarantine", lambda: bad_messages(records))


def bronze_catch_up(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the topic records that Bronze lacks and drop rows written twice; the comments."""
    lake = _lake(spark, source_dir)
    lake.rebuilt("bronze", "stories", lambda: catch_up(
        lake.source("bronze_stories"), lake.source("story_messages"), STORY_ITEM))
    comments = lake.rebuilt("bronze", "comments", lambda: catch_up(
        lake.source("bronze_comments"), lake.source("comment_messages"), COMMENT_ITEM))
    return comments.drop("_ingested_at", "_batch_id")


def gold_tables_by_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and columns of each Gold table after a first batch build; unwritten ones are empty."""
    lake = Lake(spark, source_dir, root=_lake(spark, source_dir).scratch("gold"))
    for build in (layers.gold_comments_sentiment, layers.gold_entities, layers.gold_keywords,
                  layers.gold_sentiment_by_domain):
        build(lake)
    read = [(name, layers.gold_table(lake, name)) for name in GOLD_SCHEMAS]
    return reduce(DataFrame.unionByName, [
        table.agg(F.count(F.lit(1)).alias("num_rows")).select(
            F.lit(name).alias("table_name"), "num_rows",
            F.array(*map(F.lit, table.columns)).alias("columns")) for name, table in read])


def purge_deleted_comments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Erase the words of comments deleted after landing from Bronze, Silver and Gold; one row each.

    The job keeps its own copy of the three tables, so other reports don't change.
    """
    from threadlens.plans.purge import purge_deleted_comments as run
    return run(Lake(spark, source_dir, root=f"{_lake(spark, source_dir).root}/purged"))


def publish_captured_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish what the front-page poller captures as keyed JSON records; the published records.

    Running it again publishes only items captured since.
    """
    lake = _lake(spark, source_dir)
    captured = feed.feed_capture(lake.source("rank_snapshots"), layers.items(lake))
    items = feed.captured_items(captured, lake.source("bronze_stories"), lake.source("bronze_comments"))
    target, topics_used = lake.path("published", "records"), ("stories", "comments")
    publish(encode_messages(items, F.when(F.col("kind") == "story", "stories").otherwise("comments"),
                            ITEM.fieldNames()), target, topics_used)
    return reduce(DataFrame.unionByName, [
        published_records(spark, target, topic).select(
            F.lit(topic).alias("topic"), F.col("key").cast("string").alias("key"),
            F.from_json(F.col("value").cast("string"), ITEM).alias("_item")).select("topic", "key", "_item.*")
        for topic in topics_used])


# -- feed replay ---------------------------------------------------------------------------
def feed_capture(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay the front-page poller: every captured item, where and under what story."""
    lake = _lake(spark, source_dir)
    return feed.feed_capture(lake.source("rank_snapshots"), layers.items(lake))


def feed_stories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per snapshot, the story items among the first 100 ranked ids."""
    lake = _lake(spark, source_dir)
    return feed.feed_stories(lake.source("rank_snapshots"), layers.items(lake))


def feed_comments(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each story, its first 30 kids that are items."""
    return feed.feed_comments(layers.items(_lake(spark, source_dir)))


def lookup_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every ranked id resolved to its item; unknown ids are skipped."""
    lake = _lake(spark, source_dir)
    return feed.lookup_items(lake.source("rank_snapshots"), layers.items(lake))


def unseen_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per snapshot, the ranked stories no earlier snapshot ranked."""
    lake = _lake(spark, source_dir)
    return feed.unseen_items(lake.source("rank_snapshots"), layers.items(lake))


def front_page_life(spark: SparkSession, source_dir: str) -> DataFrame:
    """When each story reached the front page, how high it rose and how long it stayed."""
    lake = _lake(spark, source_dir)
    return stories.front_page_life(lake.source("rank_snapshots"), layers.silver_stories(lake))


# -- Silver -----------------------------------------------------------------------------------
def silver_stories_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild Silver stories: one cleaned row per id with the link's domain."""
    lake = _lake(spark, source_dir)
    lake.refresh()
    return layers.silver_stories(lake)


def silver_comments_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild Silver comments: live copies, one row per id, cleaned non-empty text."""
    lake = _lake(spark, source_dir)
    lake.refresh()
    return layers.silver_comments(lake)


def ingest_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Comments by delay from event time to first landing, to size stream watermarks."""
    bronze = _lake(spark, source_dir).source("bronze_comments")
    return reports.ingest_lag(silver.first_live_copies(bronze))


def silver_upsert_increment(spark: SparkSession, source_dir: str,
                            version: int | None = None) -> DataFrame:
    """Merge the Bronze loads after ``version`` into a stored Silver comments table.

    The table first holds Silver comments of the loads up to ``version`` (default:
    the middle load); the merge then replaces only the id ranges the newer loads
    touch.
    """
    from threadlens.plans import upsert
    lake = _lake(spark, source_dir)
    bronze = lake.source("bronze_comments")
    version = middle_load(bronze) if version is None else version
    path = lake.path("silver", f"comments_upsert_{version}")
    upsert.build_table(tables.read_as_of(bronze, version), path)
    merged = upsert.merge_increment(spark, path, bronze.where(F.col("_batch_id") > version),
                                    bronze, lake.scratch("upsert"))
    return merged.select("id", "author", "parent", "text_clean", "timestamp", "_ingested_at")


def silver_comment_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append-only Silver comments fed from Bronze as a stream, each id once."""
    return streams.silver_comment_stream(_lake(spark, source_dir))


def story_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each story with the time it was current, stored as a table."""
    lake = _lake(spark, source_dir)
    return lake.rebuilt("silver", "story_history",
                        lambda: stories.story_history(lake.source("bronze_stories")))


def story_reposts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pages posted more than once, whatever the form of their address."""
    return stories.story_reposts(layers.silver_stories(_lake(spark, source_dir)))


def clean_page_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """The HTML cleaning and domain rules applied to raw web pages."""
    pages = _lake(spark, source_dir).source("pages")
    return pages.select("page_id", clean_html("html").alias("text_clean"),
                        extract_domain("url").alias("domain"))


def story_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver stories with raw text, comment count and has-url / has-text flags."""
    return layers.story_details(_lake(spark, source_dir))


def comment_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver comments with raw text, word and character counts and status flags."""
    return layers.comment_details(_lake(spark, source_dir)).select(
        "id", "author", "parent", "text_raw", "text_clean", "word_count", "char_count",
        "has_text", "has_replies", "is_deleted", "is_dead")


def comment_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of each Silver comment from length, word variety and replies (0 to 1)."""
    return layers.comment_details(_lake(spark, source_dir)).select(
        "id", "author", "word_count", "distinct_words", "has_replies", "points", "quality_score")


def high_quality_comments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Comments whose quality score is strictly above 0.9."""
    return features.high_quality_comments(layers.comment_details(_lake(spark, source_dir)))


def describe_stories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summary statistics of Silver story score and comment count."""
    return features.describe_columns(layers.silver_stories(_lake(spark, source_dir)),
                                     {"score": "score", "comment_count": "descendants"})


def describe_comments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summary statistics of Silver comment word count and quality score."""
    return features.describe_columns(layers.comment_details(_lake(spark, source_dir)),
                                     {"word_count": "word_count", "quality_score": "quality_score"})


# -- text pipeline -----------------------------------------------------------------------------
def split_sentences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each Silver comment's cleaned text as ordered sentences."""
    return layers.comment_sentences(_lake(spark, source_dir))


def tokenize_comments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ordered tokens of each sentence, case kept."""
    return text.tokenize(layers.comment_sentences(_lake(spark, source_dir)))


def normalize_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lower-case, letters-only tokens; tokens left empty are dropped."""
    return text.normalize_tokens(tokenize_comments(spark, source_dir))


def remove_stopwords(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalised tokens that are not stop words, repeats kept."""
    lake = _lake(spark, source_dir)
    return text.remove_stopwords(normalize_tokens(spark, source_dir), lake.stop_words()).select(
        "id", "sentence_pos", "token_pos", "normalized")


def lemmatize_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each remaining token with its dictionary base form."""
    lake = _lake(spark, source_dir)
    return text.lemmatize(remove_stopwords(spark, source_dir), lake.lemmas())


def extract_keywords(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each Silver comment's ordered keywords, repeats kept."""
    return layers.keywords(_lake(spark, source_dir))


def keyword_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Occurrences of every keyword of at least three characters."""
    return layers.keyword_counts(_lake(spark, source_dir))


def gold_keywords(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 50 most frequent keywords, stored as the Gold keywords table."""
    return layers.gold_keywords(_lake(spark, source_dir).forget("gold", "keywords"))


def embed_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every token with its word vector (zeros for unknown words)."""
    lake = _lake(spark, source_dir)
    return text.embed_tokens(text.by_word(tokenize_comments(spark, source_dir)), lake.source("word_vectors"))


# -- sentiment ---------------------------------------------------------------------------------
def gold_comments_sentiment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every Silver comment labelled pos, neg or neutral by the lexicon; stored in Gold."""
    return layers.gold_comments_sentiment(_lake(spark, source_dir).forget("gold", "comments_sentiment"))


def gold_sentiment_by_domain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which link domains draw the most positive direct discussion (top 20 by volume)."""
    return layers.gold_sentiment_by_domain(_lake(spark, source_dir).forget("gold", "sentiment_by_domain"))


def author_sentiment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Label counts and positive share of every author with three or more comments."""
    return sentiment.author_sentiment(layers.gold_comments_sentiment(_lake(spark, source_dir)))


def author_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Authors ranked by rounded positive share, then volume, ranks up to 20."""
    return sentiment.author_rank(author_sentiment(spark, source_dir))


def sentiment_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of comments per sentiment label."""
    return sentiment.sentiment_distribution(
        layers.gold_comments_sentiment(_lake(spark, source_dir)))


def domains_by_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 15 busiest domains of the domain report."""
    return reports.domains_by_volume(layers.gold_sentiment_by_domain(_lake(spark, source_dir)))


def most_positive_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 10 most positive domains among the domain report's 20 busiest."""
    return reports.most_positive_domains(
        layers.gold_sentiment_by_domain(_lake(spark, source_dir)))


def top_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 5 domains with the most Silver stories."""
    return reports.top_domains(layers.silver_stories(_lake(spark, source_dir)))


def story_sentiment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sentiment of each story's direct discussion, with title and domain."""
    lake = _lake(spark, source_dir)
    return sentiment.story_sentiment(layers.gold_comments_sentiment(lake),
                                     layers.silver_stories(lake))


def domain_sentiment_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per UTC day and link domain: direct comments, label counts and positive share."""
    lake = _lake(spark, source_dir)
    return sentiment.domain_sentiment_daily(layers.gold_comments_sentiment(lake),
                                            layers.silver_stories(lake))


def sentiment_windows_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Batch 5-minute sentiment windows over every comment, late ones included."""
    return layers.sentiment_windows_backfill(_lake(spark, source_dir).forget("gold", "sentiment_windows_backfill"))


def sentiment_real_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streamed 5-minute sentiment windows, each appended once when closed."""
    return streams.sentiment_real_time(_lake(spark, source_dir))


def keywords_real_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streamed keyword counts in 10-minute windows sliding by 2 minutes."""
    return streams.keywords_real_time(_lake(spark, source_dir))


def sentiment_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overall totals and shares across the closed sentiment windows."""
    return reports.sentiment_totals(sentiment_real_time(spark, source_dir))


def sentiment_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Positive ratio of each closed sentiment window, in window order."""
    return reports.sentiment_timeline(sentiment_real_time(spark, source_dir))


def trending_keywords(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top 20 keywords of every sliding keyword window."""
    return reports.trending_keywords(keywords_real_time(spark, source_dir))


# -- entities ----------------------------------------------------------------------------------
def tag_entities(spark: SparkSession, source_dir: str) -> DataFrame:
    """B-/I-/O gazetteer tag of every token."""
    return layers.tag_entities(_lake(spark, source_dir))


def chunk_entities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Entity mentions as spans with their text and type."""
    return layers.chunk_entities(_lake(spark, source_dir))


def comment_entities(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per mention in each Silver comment; one row of nulls when none."""
    lake = _lake(spark, source_dir)
    texts = layers.silver_comments(lake).select("id", "text_clean")
    return layers.comment_mentions(lake).join(texts, "id").select(
        "id", "author", "text_clean", "entity_text", "entity_type")


def gold_entities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mentions per entity text and type, stored as the Gold entities table."""
    return layers.gold_entities(_lake(spark, source_dir).forget("gold", "entities"))


def entity_type_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total mentions per entity type."""
    return reports.entity_type_totals(layers.gold_entities(_lake(spark, source_dir)))


def top_entities(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 most mentioned entities."""
    return reports.top_entities(layers.gold_entities(_lake(spark, source_dir)))


def top_entities_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 15 most mentioned people, organisations and products."""
    return reports.top_entities_by_type(layers.comment_mentions(_lake(spark, source_dir)))


def entity_sentiment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mentions of each entity split by the sentiment label of their comment."""
    return entities.entity_sentiment(layers.comment_mentions(_lake(spark, source_dir)))


# -- threads -----------------------------------------------------------------------------------
def resolve_story_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Root story and depth of every Silver comment."""
    return layers.resolved_comments(_lake(spark, source_dir)).select("id", "story_id", "depth")


def reply_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replies per (author, parent's author) over Silver comments."""
    lake = _lake(spark, source_dir)
    return threads.reply_pairs(layers.silver_comments(lake), layers.items(lake))


def thread_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each story's discussion as a reader sees it: its comments in display order with their level."""
    lake = _lake(spark, source_dir)
    return view_threads(layers.silver_comments(lake), layers.resolved_comments(lake), layers.items(lake))


def author_influence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Influence of each author by the replies they draw; replies of influential authors count more."""
    lake = _lake(spark, source_dir)
    return influence.author_influence(influence.reply_graph(
        layers.silver_comments(lake), layers.silver_stories(lake)))


def thread_descendants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Direct and whole-thread comment counts of every story, beside ``descendants``."""
    lake = _lake(spark, source_dir)
    return threads.thread_descendants(layers.silver_stories(lake), layers.resolved_comments(lake))


def late_comment_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Comments by age of their story and its best rank, to decide how long threads stay open."""
    lake = _lake(spark, source_dir)
    return stories.late_comment_report(layers.silver_stories(lake), layers.resolved_comments(lake),
                                       lake.source("rank_snapshots"))


def story_comment_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Comment count, average words and average quality per root story."""
    return threads.story_comment_stats(layers.resolved_comments(_lake(spark, source_dir)))


def stories_with_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every Silver story with its comment statistics (nulls without comments)."""
    lake = _lake(spark, source_dir)
    return threads.stories_with_stats(layers.silver_stories(lake),
                                      threads.story_comment_stats(layers.resolved_comments(lake)))


def top_story_discussions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 10 highest-scored discussions by title and score, with count and quality."""
    lake = _lake(spark, source_dir)
    return threads.top_story_discussions(layers.silver_stories(lake),
                                         layers.resolved_comments(lake))


def top_stories(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 10 highest-scored Silver stories."""
    return reports.top_stories(layers.silver_stories(_lake(spark, source_dir)))


def author_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many of each day's new authors come back to comment on later days."""
    return reports.author_retention(layers.silver_comments(_lake(spark, source_dir)))


def missing_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the ids to fetch: items that comments, stories or rankings name but that never landed."""
    lake = _lake(spark, source_dir)
    bronze_catch_up(spark, source_dir)
    stories, comments = (tables.table_scan(spark, lake.path("bronze", name)) for name in ("stories", "comments"))
    return lake.rebuilt("feed", "missing_items", lambda: threads.missing_items(
        stories, comments, lake.source("rank_snapshots")))


def active_authors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 10 authors with the most Silver comments."""
    return reports.active_authors(layers.silver_comments(_lake(spark, source_dir)))


def search_comments(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 10 comments that match each known entity phrase best, from a stored keyword index."""
    lake = _lake(spark, source_dir)
    postings, words, corpus = layers.comment_index(lake)
    phrases = lake.source("entity_phrases").where(F.col("phrase").isNotNull()).select(
        F.col("phrase").alias("id"), F.col("phrase").alias("text_clean")).distinct()
    terms = text.extract_keywords(phrases, lake.stop_words(), lake.lemmas(), keep=[])
    return comment_search.search_comments(terms.withColumnRenamed("id", "phrase"), postings, words, corpus)


# -- distributions -----------------------------------------------------------------------------
def quality_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Twenty equal-width bins of the comment quality score."""
    return reports.quality_histogram(layers.comment_details(_lake(spark, source_dir)))


def quality_density(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gaussian kernel density of the comment quality score on 200 points."""
    return reports.quality_density(layers.comment_details(_lake(spark, source_dir)))


# -- trained models ------------------------------------------------------------------------------
def learn_word_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Word vectors of length 100 fitted on the keyword sequences of Silver comments."""
    lake = _lake(spark, source_dir)
    stops, lemmas = lake.stop_words(), lake.lemmas()
    if isinstance(stops, list) and isinstance(lemmas, dict):
        seqs = layers.silver_comments(lake).select(
            text.keyword_array(F.col("text_clean"), stops, lemmas).alias("keywords"))
    else:
        # One comment's keywords are bounded by its own text.
        seqs = layers.keywords(lake).groupBy("id").agg(
            F.sort_array(F.collect_list(F.struct("pos", "keyword"))).alias("_k")) \
            .select(F.col("_k.keyword").alias("keywords"))
    return models.learn_word_vectors(seqs)


def embed_comments(spark: SparkSession, source_dir: str) -> DataFrame:
    """One TF-IDF vector per Silver comment, the classifier's input."""
    return models.embed_comments(layers.silver_comments(_lake(spark, source_dir)))


def held_out(item: str) -> Column:
    """Two in eleven comments are kept from training, to measure quality on them."""
    return F.pmod(F.col(item), F.lit(11)) < 2


def train_sentiment_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """A classifier trained on the hand labels that aren't held out, for every comment."""
    lake = _lake(spark, source_dir)
    comments = layers.silver_comments(lake)
    labelled = comments.join(lake.source("sentiment_labels"), "id").where(~held_out("id"))
    if labelled.limit(1).count() == 0:
        # Nothing to learn from: every comment gets the uninformative label.
        return comments.select("id", F.lit("neutral").alias("sentiment_result"))
    model = models.train_sentiment_classifier(labelled)
    return models.classify_sentiment(model, comments)


def train_entity_tagger(spark: SparkSession, source_dir: str) -> DataFrame:
    """A token tagger trained on gazetteer tags of comments that aren't held out, for every token."""
    lake = _lake(spark, source_dir)
    gaz = layers.gazetteer(lake)
    if isinstance(gaz, entities.Gazetteer):
        rows = models.token_neighbours(layers.comment_sentences(lake), gaz)
    else:
        rows = models.token_neighbours(layers.comment_sentences(lake)).join(
            layers.tag_entities(lake).drop("token"), ["id", "sentence_pos", "token_pos"])
    # Feature strings repeat each token several times, so they are made on reading.
    rows = models.token_features(lake.stored("silver", "token_features", lambda: rows))
    train = rows.where(~held_out("id"))
    if train.limit(1).count() == 0:
        # Nothing to learn from: every token is tagged outside any entity.
        return rows.select("id", "sentence_pos", "token_pos", F.lit("O").alias("tag"))
    model = models.train_entity_tagger(train)
    return models.apply_tagger(model, rows)


def forecast_front_page(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each story was to reach the front page, judged an hour after its posting."""
    lake = _lake(spark, source_dir)
    bronze = lake.source("bronze_stories")
    posted = silver.dedup_by_id(silver.valid_ids(bronze)).select("id", "type", "time", "title", "url")
    signals = front_page.first_hour_signals(posted, bronze, lake.source("bronze_comments"))
    listed = front_page.front_page_stories(lake.source("rank_snapshots")).withColumn("_listed", F.lit(True))
    rows = lake.rebuilt("silver", "first_hour_signals", lambda: signals.join(listed, "id", "left").withColumn(
        "on_front_page", F.coalesce("_listed", F.lit(False))).drop("_listed"))
    return front_page.forecast(rows, "on_front_page", ~held_out("id")).select("id", "on_front_page", "probability")


def fit_text_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit the keyword, lexicon and TF-IDF stages once; apply them to the comment stream."""
    lake = _lake(spark, source_dir)
    comments, (stops, lemmas, polarity) = layers.silver_comments(lake), (lake.stop_words(), lake.lemmas(), lake.polarity())
    if isinstance(stops, list) and isinstance(lemmas, dict) and isinstance(polarity, dict):
        return streams.model_on_stream(lake, models.text_pipeline(stops, lemmas, polarity).fit(comments))

    def labelled(batch: DataFrame) -> DataFrame:
        # Dictionaries too large to inline are joined.
        tables = [lake.source(name) for name in ("sentiment_words", "stop_words", "lemma_forms")]
        return label_as_of(batch, *tables, spark.createDataFrame([], CHANGES), at="_ingested_at").select(
            "id", "keywords", "sentiment_result")
    return streams.model_on_stream(lake, models.keyword_weights().fit(labelled(comments)), prepare=labelled)
