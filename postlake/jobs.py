"""Runnable jobs: each reads the lake tables from a folder and returns a DataFrame.

Every function takes ``(spark, tables_dir)``, where ``tables_dir`` holds one
Parquet table per name (``processed_posts``, ``landed_files``, ``handoffs``,
``lake_objects``, ``process_runs``). Jobs that write (sinks, pipelines, streams) write under a
fresh folder inside the session's shared checkpoint root and return what they
wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlake.operators import audit as AU
from postlake.operators import erase as ER
from postlake.operators import flatten as FL
from postlake.operators import maintenance as MT
from postlake.operators import merge as MG
from postlake.operators import monitoring as MO
from postlake.operators import quality as QY
from postlake.operators import replay as RP
from postlake.operators import schema_history as SH
from postlake.operators import summary as SM
from postlake.operators import validate as VAL
from postlake.operators import versions as VS
from postlake.plans import backfill as BF
from postlake.plans import catalog as Q
from postlake.plans import dashboard as D
from postlake.plans import forecast as FC
from postlake.plans import pipelines as PL
from postlake.plans import staged as SG
from postlake.plans import trends as TR
from postlake.plans import view_tables as VT
from postlake.plans import views as W
from postlake.schema import EXPORT, FLAT_COLUMNS, RAW_FIELDS, VALID_RECORD
from postlake.session import run_folder
from postlake.sinks import exports as EX
from postlake.sinks import lake as SK
from postlake.sources import lake as LK
from postlake.sources import landed as L
from postlake.sources import tables as T
from postlake.streaming import jobs as ST


def _posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.processed_posts(spark, tables_dir)


def _landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.landed_files(spark, tables_dir)


def _handoffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.handoffs(spark, tables_dir)


# ------------------------------------------------------------ analytics views

def daily_tweet_summary(spark, tables_dir):
    """Per post date and language: counts, sums, two-place averages and maxima."""
    return W.daily_tweet_summary(_posts(spark, tables_dir))


def hashtag_performance(spark, tables_dir):
    """Per whole hashtag string: posts, likes, engagement and average likes."""
    return W.hashtag_performance(_posts(spark, tables_dir))


def user_performance(spark, tables_dir):
    """Per (username, user_id): posts, totals, average likes and latest post date."""
    return W.user_performance(_posts(spark, tables_dir))


def language_trends(spark, tables_dir):
    """Per post date and language: posts and engagement."""
    return W.language_trends(_posts(spark, tables_dir))


def engagement_distribution(spark, tables_dir):
    """Posts per engagement band and each band's share in percent."""
    return W.engagement_distribution(_posts(spark, tables_dir))


def register_views(spark, tables_dir):
    """Register the five views for SQL; one row per view with its row count."""
    return W.register_views(spark, _posts(spark, tables_dir))


def refresh_view_tables(spark, tables_dir):
    """Keep the five views as stored tables, updated month by month; one row per refresh and view."""
    return VT.refresh_by_month(_posts(spark, tables_dir), run_folder(spark, "view-tables"))


# -------------------------------------------------------------- query catalogue

def tweet_volume(spark, tables_dir):
    """Posts per post date, newest first."""
    return Q.tweet_volume(_posts(spark, tables_dir))


def engagement_by_language(spark, tables_dir):
    """Per language: posts and whole-number average counters."""
    return Q.engagement_by_language(_posts(spark, tables_dir))


def top_tweets(spark, tables_dir):
    """The 100 stored rows with the most engagement."""
    return Q.top_tweets(_posts(spark, tables_dir))


def last_24_hours(spark, tables_dir):
    """Per date, minute and language over the 24 hours up to the newest post."""
    return Q.last_24_hours(_posts(spark, tables_dir))


def hashtag_combinations(spark, tables_dir):
    """The 50 most frequent whole hashtag strings with average likes."""
    return Q.hashtag_combinations(_posts(spark, tables_dir))


def user_stats(spark, tables_dir):
    """Per username: posts, average likes and most retweets."""
    return Q.user_stats(_posts(spark, tables_dir))


def hashtag_frequency(spark, tables_dir):
    """The ten most frequent non-empty whole hashtag strings."""
    return Q.hashtag_frequency(_posts(spark, tables_dir))


def user_like_retweet_total(spark, tables_dir):
    """Per username: likes plus retweets."""
    return Q.user_like_retweet_total(_posts(spark, tables_dir))


def hashtag_pairs(spark, tables_dir):
    """The 50 pairs of single tags that most posts hold together."""
    return TR.hashtag_pairs(_posts(spark, tables_dir))


def trending_hashtags(spark, tables_dir):
    """Per week, the ten single tags that rose most over the week before."""
    return TR.trending_hashtags(_posts(spark, tables_dir))


def engagement_growth(spark, tables_dir):
    """How the engagement of posts stored more than once changed."""
    return TR.engagement_growth(_posts(spark, tables_dir))


def engagement_forecast(spark, tables_dir, split=FC.SPLIT):
    """Train on posts before ``split``, store the model and forecast later posts with it."""
    posts = MG.merge_latest_posts(None, _posts(spark, tables_dir))
    return FC.engagement_forecast(posts, run_folder(spark, "forecast") + "/model", split)


# ------------------------------------------------------------------ dashboard

def chart_daily_count(spark, tables_dir):
    """Dashboard: posts per post date."""
    return D.chart_daily_count(_posts(spark, tables_dir))


def chart_hourly_count(spark, tables_dir):
    """Dashboard: posts per date-and-hour prefix."""
    return D.chart_hourly_count(_posts(spark, tables_dir))


def chart_language_engagement(spark, tables_dir):
    """Dashboard: per language average likes, retweets, replies and posts."""
    return D.chart_language_engagement(_posts(spark, tables_dir))


def chart_top_tweets(spark, tables_dir):
    """Dashboard: the 20 rows with the most engagement."""
    return D.chart_top_tweets(_posts(spark, tables_dir))


def chart_language_count(spark, tables_dir):
    """Dashboard: posts per language."""
    return D.chart_language_count(_posts(spark, tables_dir))


def chart_language_trend(spark, tables_dir):
    """Dashboard: posts per post date and language."""
    return D.chart_language_trend(_posts(spark, tables_dir))


def chart_top_hashtags(spark, tables_dir):
    """Dashboard: the 50 most frequent whole hashtag strings."""
    return D.chart_top_hashtags(_posts(spark, tables_dir))


def chart_hashtag_engagement(spark, tables_dir):
    """Dashboard: the 30 whole hashtag strings with the most engagement."""
    return D.chart_hashtag_engagement(_posts(spark, tables_dir))


def chart_top_users(spark, tables_dir):
    """Dashboard: the 50 usernames with the most engagement."""
    return D.chart_top_users(_posts(spark, tables_dir))


def chart_user_totals(spark, tables_dir):
    """Dashboard: exact distinct usernames and total rows."""
    return D.chart_user_totals(_posts(spark, tables_dir))


def approx_unique_users(spark, tables_dir):
    """Approximate distinct usernames (HyperLogLog++) and exact rows."""
    return D.approx_unique_users(_posts(spark, tables_dir))


def engagement_percentiles(spark, tables_dir):
    """Per language: approximate 50th, 90th and 99th engagement percentiles."""
    return D.engagement_percentiles(_posts(spark, tables_dir))


def language_share(spark, tables_dir):
    """Per language: posts and share of all rows in percent."""
    return D.language_share(_posts(spark, tables_dir))


def tweets_per_user(spark, tables_dir):
    """Distinct usernames, rows and rows per username."""
    return D.tweets_per_user(_posts(spark, tables_dir))


def daily_likes(spark, tables_dir):
    """Likes per post date."""
    return D.daily_likes(_posts(spark, tables_dir))


def single_hashtag_engagement(spark, tables_dir):
    """The 50 most used single tags with their mean engagement."""
    return D.single_hashtag_engagement(_posts(spark, tables_dir))


def low_volume_hours(spark, tables_dir):
    """Calendar hours with fewer than ten posts, empty hours included."""
    return D.low_volume_hours(_posts(spark, tables_dir))


def filtered_slice(spark, tables_dir):
    """The slice with every filter at its default (absent), i.e. all stored rows."""
    return D.filtered_slice(_posts(spark, tables_dir))


def pruned_count(spark, tables_dir):
    """Rows of June 2026's partitions created after 2026-06-15."""
    return D.pruned_count(_posts(spark, tables_dir))


def dashboard_refresh(spark, tables_dir):
    """All ten dashboard datasets over the processed table in one pass."""
    return D.dashboard_refresh(_posts(spark, tables_dir))


# ---------------------------------------------------------------- raw checks

def check_required(spark, tables_dir):
    """Raw rule: required fields present with their JSON types."""
    return VAL.raw_check(_landed(spark, tables_dir), "required")


def check_metric_range(spark, tables_dir):
    """Raw rule: whole-number counters within 0..10,000,000."""
    return VAL.raw_check(_landed(spark, tables_dir), "metric_range")


def check_id(spark, tables_dir):
    """Raw rule: post ID of at least ten decimal digits."""
    return VAL.raw_check(_landed(spark, tables_dir), "id")


def check_lengths(spark, tables_dir):
    """Raw rule: text 1..500 and username 1..50 characters."""
    return VAL.raw_check(_landed(spark, tables_dir), "lengths")


def check_created_at(spark, tables_dir):
    """Raw rule: creation time in the accepted ISO 8601 form, a real instant."""
    return VAL.raw_check(_landed(spark, tables_dir), "created_at")


def check_lang(spark, tables_dir):
    """Raw rule: language code of 2 to 5 letters (or absent)."""
    return VAL.raw_check(_landed(spark, tables_dir), "lang")


def check_hashtags(spark, tables_dir):
    """Raw rule: hashtags a list of non-empty strings (or absent)."""
    return VAL.raw_check(_landed(spark, tables_dir), "hashtags")


def check_flat_schema(spark, tables_dir):
    """Flat rule: string fields, whole non-negative counters."""
    return VAL.flat_check(_handoffs(spark, tables_dir), _landed(spark, tables_dir), "flat_schema")


def check_batch_id(spark, tables_dir):
    """Flat rule: batch ID of 32 lower-case hex characters."""
    return VAL.flat_check(_handoffs(spark, tables_dir), _landed(spark, tables_dir), "batch_id")


def check_batch_datetime(spark, tables_dir):
    """Flat rule: batch time as yyyy-MM-dd HH:mm:ss, a real time."""
    return VAL.flat_check(_handoffs(spark, tables_dir), _landed(spark, tables_dir),
                          "batch_datetime")


# ------------------------------------------------------------- quality stage

def validate_raw(spark, tables_dir):
    """Valid raw records of every landed file, normalised."""
    return VAL.validate_raw(_landed(spark, tables_dir))


def validation_errors(spark, tables_dir):
    """One row per failing field of each invalid raw record."""
    return VAL.validation_errors(_landed(spark, tables_dir))


def duplicate_warnings(spark, tables_dir):
    """Valid records repeating an earlier post ID of the same file."""
    return VAL.duplicate_warnings(_landed(spark, tables_dir))


def validate_flat(spark, tables_dir):
    """Flat rows of each hand-off's file that pass the flat rules."""
    return VAL.validate_flat(_handoffs(spark, tables_dir), _landed(spark, tables_dir))


def zero_engagement_warnings(spark, tables_dir):
    """Valid flat rows whose counters sum to zero."""
    return VAL.zero_engagement_warnings(validate_flat(spark, tables_dir))


def quote_reply_warnings(spark, tables_dir):
    """Valid flat rows with more quotes than replies."""
    return VAL.quote_reply_warnings(validate_flat(spark, tables_dir))


def quality_report(spark, tables_dir):
    """Per landed file: totals, valid, invalid, duplicates, error counts, pass flag."""
    return QY.quality_report(_landed(spark, tables_dir))


def quality_digest(spark, tables_dir):
    """Per landed file: report counters and the first ten warnings and errors."""
    return QY.quality_digest(_landed(spark, tables_dir))


def quality_gate(spark, tables_dir):
    """Per landed file: valid share and acceptance at the 0.8 minimum."""
    return QY.quality_gate(_landed(spark, tables_dir))


def quality_trend(spark, tables_dir):
    """Per landed day: files, unreadable files, valid share and duplicate rate."""
    return MO.quality_trend(_landed(spark, tables_dir))


def processing_lag(spark, tables_dir):
    """Per batch: delay from landing to hand-off and to the end of processing."""
    return MO.processing_lag(_landed(spark, tables_dir), _handoffs(spark, tables_dir),
                             T.load(spark, tables_dir, "process_runs"))


def nonempty_gate(spark, tables_dir):
    """Per hand-off: records, valid flat rows and acceptance."""
    return QY.nonempty_gate(_handoffs(spark, tables_dir), _landed(spark, tables_dir))


def audit_processed_zone(spark, tables_dir, extra_rules=None):
    """Failures per day and rule over the stored posts; failing rows are set aside."""
    posts = _posts(spark, tables_dir)
    AU.set_failing_aside(posts, run_folder(spark, "audit") + "/failing", extra_rules)
    return AU.audit_posts(posts, extra_rules)


# --------------------------------------------------------------- projections

def scan_raw_json(spark, tables_dir):
    """Typed nested records of the landed files."""
    return L.scan_raw_json(_landed(spark, tables_dir))


def raw_schema_history(spark, tables_dir):
    """Fields and JSON types that landed records hold, how often and since when."""
    return SH.raw_schema_history(_landed(spark, tables_dir))


def normalize_raw(spark, tables_dir):
    """Every parsed record with defaults filled and lang lower-cased."""
    return FL.normalize_raw(_landed(spark, tables_dir))


def stamp_batch(spark, tables_dir):
    """Per landed file: batch ID, batch time and zero-padded date parts."""
    return FL.stamp_batch(_landed(spark, tables_dir))


def flatten_clean(spark, tables_dir):
    """The 13-column stored row of every valid record."""
    return FL.flatten_clean(_landed(spark, tables_dir))


def flatten_export(spark, tables_dir):
    """The 11-column export row of every valid record."""
    return FL.flatten_export(VAL.validate_raw(_landed(spark, tables_dir)))


# ------------------------------------------------------- summaries and upkeep

def batch_summary(spark, tables_dir):
    """Per stored batch: counts, engagement, averages, maxima, languages, top tags."""
    return SM.batch_summary(_posts(spark, tables_dir))


def batch_language_distribution(spark, tables_dir):
    """Rows per batch and language."""
    return SM.batch_language_distribution(_posts(spark, tables_dir))


def batch_top_hashtags(spark, tables_dir):
    """Each batch's ten most frequent single tags."""
    return SM.batch_top_hashtags(_posts(spark, tables_dir)).drop("rank")


def storage_stats(spark, tables_dir):
    """Per bucket: objects and size under tweets/."""
    return MT.storage_stats(T.lake_objects(spark, tables_dir))


def retention_cleanup(spark, tables_dir):
    """Dry run: candidates are counted, nothing is deleted."""
    return MT.retention_cleanup(T.lake_objects(spark, tables_dir))


def archive_plan(spark, tables_dir):
    """Per object: age in days and archive or keep."""
    return MT.archive_plan(T.lake_objects(spark, tables_dir))


def merge_latest_posts(spark, tables_dir, table=None):
    """Upsert every stored row into the current table at ``table`` (default: a new one)."""
    path = table or run_folder(spark, "current-posts") + "/current"
    MG.upsert_latest_posts(_posts(spark, tables_dir), path)
    return MG.read_latest_posts(spark, path)


def versioned_posts(spark, tables_dir, as_of="2026-04"):
    """Commit the posts month by month; the current table as it stood after month ``as_of``."""
    path = run_folder(spark, "versioned-posts") + "/posts"
    VS.commit_months(_posts(spark, tables_dir), path)
    return VS.read_as_of(spark, path, as_of)


def erase_author(spark, tables_dir, user_ids=("3141592653",), usernames=("lumenwire_desk",)):
    """Erase authors from the raw and the processed zone; where they were found."""
    return ER.erase_authors(_posts(spark, tables_dir), _landed(spark, tables_dir), run_folder(spark, "erase"),
                            list(user_ids), list(usernames))


# ----------------------------------------------------------- sampling, replay

REPLAY_BASE_TIME = "2026-07-01 00:00:00"
SEED = 42


def sample_batch(spark, tables_dir):
    """A seeded draw of 20 records as compact JSON."""
    recs = L.explode_records(L.parse_bodies(_landed(spark, tables_dir)))
    return RP.sample_batch(recs, count=20, seed=SEED)


def replay_records(spark, tables_dir):
    """Every record re-timed within the day before 2026-07-01, counters rescaled."""
    return RP.replay_records(FL.normalize_raw(_landed(spark, tables_dir)), REPLAY_BASE_TIME, SEED)


# ---------------------------------------------------------- sinks and exports

def _flat_posts(spark, tables_dir):
    return _posts(spark, tables_dir).select(*FLAT_COLUMNS)


def sink_parquet_partitioned(spark, tables_dir):
    """Write the processed zone by batch date and read it back."""
    root = run_folder(spark, "sink-partitioned")
    return LK.read_partitioned(spark, SK.write_partitioned(_flat_posts(spark, tables_dir), root))


def sink_parquet_dated(spark, tables_dir):
    """Write tweets/YYYY/MM/DD by batch date and read it back."""
    root = run_folder(spark, "sink-dated")
    SK.write_dated(_flat_posts(spark, tables_dir), root)
    return LK.read_dated(spark, f"{root}/{SK.DATED_ZONE}")


def sink_json_backup(spark, tables_dir):
    """Write the JSON copy under tweets-raw/YYYY/MM/DD and read it back."""
    root = run_folder(spark, "sink-json-backup")
    SK.write_json_backup(_flat_posts(spark, tables_dir), root)
    return LK.read_dated(spark, f"{root}/{SK.BACKUP_ZONE}", fmt="json").select(*FLAT_COLUMNS)


def sink_raw_json(spark, tables_dir):
    """Land accepted batches' valid records in the raw zone and read them back."""
    root = run_folder(spark, "sink-raw")
    PL.etl_ingest(_landed(spark, tables_dir), root)
    return LK.read_raw_records(spark, f"{root}/{SK.RAW_ZONE}").select("raw_key", "pos", *RAW_FIELDS)


def export_json(spark, tables_dir):
    """Export valid records as JSON and read them back."""
    path = run_folder(spark, "export-json") + "/records"
    EX.export_json(VAL.validate_raw(_landed(spark, tables_dir)), path)
    return spark.read.schema(VALID_RECORD).json(path)


def export_csv(spark, tables_dir):
    """Export the 11-column rows as CSV with a header and read them back."""
    path = run_folder(spark, "export-csv") + "/flat"
    rows = FL.flatten_export(VAL.validate_raw(_landed(spark, tables_dir)))
    if not EX.export_csv(rows, path):
        return spark.createDataFrame([], EXPORT)
    return LK.read_export_csv(spark, path)


# ------------------------------------------------------------------ pipelines

def etl_batch(spark, tables_dir):
    """Validate, gate, flatten, re-check, write, summarise, expire and log; the loaded rows."""
    run = PL.etl_batch(_landed(spark, tables_dir), T.lake_objects(spark, tables_dir),
                       run_folder(spark, "etl-batch"))
    return run.loaded


def run_metrics(spark, tables_dir):
    """Run the batch load; one metrics record per landed file."""
    run = PL.etl_batch(_landed(spark, tables_dir), T.lake_objects(spark, tables_dir),
                       run_folder(spark, "etl-batch"))
    return run.metrics


def etl_ingest(spark, tables_dir):
    """Gate landed files and land valid records in the raw zone; one hand-off per file."""
    handoffs, _ = PL.etl_ingest(_landed(spark, tables_dir), run_folder(spark, "etl-ingest"))
    return handoffs


def etl_process(spark, tables_dir):
    """Flatten, re-check and store each hand-off's file; one status per hand-off."""
    return PL.etl_process(_handoffs(spark, tables_dir), _landed(spark, tables_dir),
                          run_folder(spark, "etl-process"))


def etl_staged(spark, tables_dir):
    """Land raw files and hand them on, then process what was handed on; the processed table."""
    return SG.run_staged_load(_landed(spark, tables_dir), run_folder(spark, "etl-staged"))


def etl_backfill(spark, tables_dir):
    """Load the landed files that never reached the processed zone; one status per file."""
    return BF.backfill(_landed(spark, tables_dir), _handoffs(spark, tables_dir), T.load(spark, tables_dir, "process_runs"),
                       run_folder(spark, "etl-backfill"))


# ------------------------------------------------------------------ streaming

def etl_incremental(spark, tables_dir, files_per_trigger=None):
    """Run the batch load as a stream over landed files; the loaded rows."""
    root = run_folder(spark, "etl-incremental")
    stream = ST.landed_stream(spark, T.table_glob(tables_dir, "landed_files"), files_per_trigger)
    ST.start_incremental_load(stream, root, f"{root}/_checkpoint")
    return ST.read_loaded(spark, root)


def stream_quality_report(spark, tables_dir, files_per_trigger=None):
    """Keep the per-file quality report as a stream."""
    root = run_folder(spark, "stream-quality")
    stream = ST.landed_stream(spark, T.table_glob(tables_dir, "landed_files"), files_per_trigger)
    ST.start_quality_report(stream, f"{root}/quality_report", f"{root}/_checkpoint")
    return ST.read_quality_report(spark, f"{root}/quality_report")


def stream_daily_volume(spark, tables_dir, files_per_trigger=None):
    """Keep posts per post date as a stream, late rows included."""
    root = run_folder(spark, "stream-volume")
    stream = ST.posts_stream(spark, T.table_glob(tables_dir, "processed_posts"), files_per_trigger)
    ST.start_daily_volume(stream, f"{root}/daily_volume", f"{root}/_checkpoint")
    return ST.read_daily_volume(spark, f"{root}/daily_volume")


def share_and_rate_kpis(spark, tables_dir):
    """Language shares and rows per username as one KPI table."""
    return D.share_and_rate_kpis(_posts(spark, tables_dir))
