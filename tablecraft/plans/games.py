"""Hockey game queries: feed audits, load results and lookups on deduplicated finished games."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.operators.keys import deduplicate_by_key
from tablecraft.operators.ordering import page
from tablecraft.operators.projection import find
from tablecraft.plans.game_feed import (
    KEY,
    KEYS_PER_SEASON,
    SUMMARY_PATHS,
    get_first_finished_responses,
    summarize_responses,
    to_games,
    to_plays,
)
from tablecraft.plans.game_store import GameStore, run_feed_load
from tablecraft.sources.tables import load_table
from tablecraft.workspace import checkpoint, new_staging_path

# Offset of the first regular-season game within a season's key range.
REGULAR_SEASON = 20_000
GAMES_PER_SEASON = 1500


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed responses from the data directory."""
    return load_table(spark, data_dir, "game_feeds")


def loaded_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all responses into a new store and return one row per stored game."""
    return run_feed_load(
        read_responses(spark, data_dir), new_staging_path(spark, "games")
    )


def rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per finished game and roster player, with the player's ice times."""
    games = to_games(
        get_first_finished_responses(read_responses(spark, data_dir), "payload")
    )
    players = games.select(KEY, F.explode("players").alias("player_key", "player"))
    return players.select(KEY, "player_key", "player.*")


def plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the play-by-play table for finished games."""
    return to_plays(
        get_first_finished_responses(read_responses(spark, data_dir), "payload")
    ).drop("players")


def play_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per play and participating player."""
    all_plays = to_plays(
        get_first_finished_responses(read_responses(spark, data_dir), "payload")
    )
    participants = all_plays.select(
        KEY, "play_index", F.explode("players").alias("player_id", "player")
    )
    return participants.select(KEY, "play_index", "player_id", "player.*")


def player_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all responses into a new store and aggregate statistics by player and season."""
    store = GameStore(spark, new_staging_path(spark, "games"))
    store.load(read_responses(spark, data_dir))
    return store.player_season_totals()


def games_page(
    spark: SparkSession, data_dir: str, offset: int = 5, limit: int = 8
) -> DataFrame:
    """Return one page of finished games in key order."""
    return page(_read_game_summaries(spark, data_dir), [KEY], offset, limit)


def matchups(
    spark: SparkSession,
    data_dir: str,
    away_team: str = "Quillmarsh Otters",
    home_team: str = "Drovessa Kestrels",
) -> DataFrame:
    """Return finished games between the given away and home teams."""
    filters = {"away_team": away_team, "home_team": home_team}
    return find(
        _read_game_summaries(spark, data_dir), filters, [KEY, "date_time", *filters]
    )


def duplicate_finals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List games with multiple finished responses, which a load must deduplicate.

    Versions are compared by SHA-256 digest to avoid shuffling payloads.
    """
    finished = summarize_responses(read_responses(spark, data_dir)).filter("finished")
    response_stats = finished.groupBy(KEY).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("fetch_id").alias("n_fetches"),
        F.count_distinct(F.sha2("payload", 256)).alias("n_versions"),
        F.min("fetch_id").alias("first_fetch_id"),
        F.max("fetch_id").alias("last_fetch_id"),
    )
    return response_stats.filter(F.col("n_rows") > 1)


def load_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fetches by season and outcome: 'stored', 'repeat', 'unfinished' or 'unreadable'."""
    is_readable = F.col(KEY).isNotNull()
    is_finished = F.col("finished")
    fetches = checkpoint(
        summarize_responses(read_responses(spark, data_dir))
        .select(
            "fetch_id",
            KEY,
            "finished",
            F.when(is_readable, F.col("season")).alias("season"),
        )
        .distinct()
    )
    # Count every finished fetch as 'repeat', then reclassify the first one per game as 'stored'.
    outcome = (
        F.when(is_finished, "repeat")
        .when(is_readable, "unfinished")
        .otherwise("unreadable")
    )
    base_counts = fetches.select(
        "season", outcome.alias("outcome"), F.lit(1).alias("n")
    )
    first_fetches = deduplicate_by_key(fetches.filter(is_finished), [KEY], ["fetch_id"])
    adjustments = first_fetches.selectExpr(
        "season", "stack(2, 'stored', 1, 'repeat', -1)"
    )
    totals = (
        base_counts.union(adjustments)
        .groupBy("season", "outcome")
        .agg(F.sum("n").alias("n"))
    )
    return totals.filter(F.col("n") > 0)


def key_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each observed season's candidate game keys with ``landed`` and ``finished`` flags.

    Only valid regular-season game numbers are collected, which bounds each set at 1500 entries.
    """
    responses = summarize_responses(read_responses(spark, data_dir)).filter(
        F.col(KEY).isNotNull()
    )
    key_offset = F.pmod(F.col(KEY), F.lit(KEYS_PER_SEASON))
    game_number = (key_offset - REGULAR_SEASON).cast("int")
    valid_game_number = F.when(
        game_number.between(0, GAMES_PER_SEASON - 1), game_number
    )
    seasons = responses.groupBy((F.col(KEY) - key_offset).alias("first_key")).agg(
        F.collect_set(valid_game_number).alias("landed"),
        F.collect_set(F.when(F.col("finished"), valid_game_number)).alias("finished"),
    )
    candidates = seasons.withColumn(
        "game_number", F.explode(F.sequence(F.lit(0), F.lit(GAMES_PER_SEASON - 1)))
    )
    return candidates.select(
        (F.col("first_key") + REGULAR_SEASON + F.col("game_number")).alias(KEY),
        F.expr(f"first_key div {KEYS_PER_SEASON}").alias("season_key"),
        "game_number",
        F.array_contains("landed", F.col("game_number")).alias("landed"),
        F.array_contains("finished", F.col("game_number")).alias("finished"),
    )


def _read_game_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_first_finished_responses(
        read_responses(spark, data_dir), *SUMMARY_PATHS
    ).drop("fetch_id")
