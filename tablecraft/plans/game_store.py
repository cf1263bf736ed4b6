"""Append-only store of finished hockey games, with raw, game and play tables kept in sync."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.execution import collect_bounded, run_concurrently, repartition_if_small
from tablecraft.operators.keys import (
    deduplicate_by_key,
    require_unique,
    filter_new_keys,
)
from tablecraft.operators.ordering import page
from tablecraft.operators.projection import find
from tablecraft.plans import game_feed
from tablecraft.plans.game_feed import KEY, season_key
from tablecraft.sources.batches import AppendTable
from tablecraft.sources.files import write_csv
from tablecraft.workspace import checkpoint, materialize_as_parquet

log = logging.getLogger(__name__)

MAX_BROADCAST_GAMES = 2_000_000
MAX_SEASONS = 1_000_000

ICE_TIME_PATTERN = r"\A([0-9]{1,4}):([0-5][0-9])\z"
ICE_SECONDS = {
    "ice_seconds": "time_on_ice",
    "power_play_seconds": "power_play_time_on_ice",
    "short_handed_seconds": "short_handed_time_on_ice",
}


class GameStore:
    """Stores one immutable copy of each finished game under ``folder``.

    A load commits its raw documents first and derives the other two tables from them. If it is
    interrupted, the next load backfills the missing batches to keep the tables consistent.
    Batches are compacted in groups of ``merge_every``, so many small loads don't slow down reads.
    """

    def __init__(self, spark: SparkSession, folder: str, merge_every: int = 16) -> None:
        self._spark = spark
        self._merge_every = merge_every
        self.raw = AppendTable(spark, f"{folder}/raw", game_feed.RAW_SCHEMA)
        self.games = AppendTable(spark, f"{folder}/games", game_feed.GAME_SCHEMA)
        self.plays = AppendTable(spark, f"{folder}/plays", game_feed.PLAY_SCHEMA)

    def load(self, responses: DataFrame, load_no: int | None = None) -> None:
        """Append the earliest finished response for each game that is not already stored.

        New games are tagged with ``load_no``, which defaults to the batch number. Nothing is
        committed if there are no new games.
        """
        batch_number = self.raw.next_number()
        new_documents = self.new_documents(responses).withColumn(
            "load_no", F.lit(load_no or batch_number)
        )
        batch = self.raw.add_unless_empty(new_documents, batch_number)
        self._derive_missing_batches()
        for table in (self.raw, self.games, self.plays):
            table.merge_newest(KEY, self._merge_every)
        log.info("the load added %s", f"batch {batch_number}" if batch else "nothing")

    def new_documents(self, responses: DataFrame) -> DataFrame:
        """Select the responses to store by key alone, so only new payloads are shuffled."""
        candidate_keys = materialize_as_parquet(
            game_feed.get_first_finished_responses(responses), "finished-games"
        )
        seasons = collect_bounded(
            candidate_keys.select(season_key()).distinct(), MAX_SEASONS, "seasons"
        )
        existing_keys = self.keys_of([season for (season,) in seasons])
        new_keys = materialize_as_parquet(
            filter_new_keys(candidate_keys, existing_keys, [KEY]), "new-games"
        )
        key_lookup = (
            F.broadcast(new_keys)
            if new_keys.count() <= MAX_BROADCAST_GAMES
            else new_keys
        )
        documents = responses.select("fetch_id", "payload").join(key_lookup, "fetch_id")
        deduplicated = deduplicate_by_key(
            documents.repartitionByRange(KEY), [KEY], ["fetch_id"]
        )
        return deduplicated.select("*", season_key()).sortWithinPartitions(KEY)

    def keys_of(self, season_keys: Sequence[int]) -> DataFrame:
        """Return stored game keys for these seasons. Range partitioning enables file skipping."""
        return (
            self.raw.read().filter(F.col("season_key").isin(*season_keys)).select(KEY)
        )

    def tables(self) -> list[str]:
        """Return the names of tables with at least one committed batch."""
        return [
            name for name in ("games", "plays", "raw") if getattr(self, name).batches()
        ]

    def page(self, offset: int, limit: int) -> DataFrame:
        """Return one page of stored games in key order, with all columns including the roster."""
        return page(self.games.read(), [KEY], offset, limit)

    def find(self, filters: Mapping[str, object], fields: Sequence[str]) -> DataFrame:
        """Return the key and ``fields`` of stored games that match all equality filters."""
        return find(self.games.read(), filters, list(dict.fromkeys([KEY, *fields])))

    def verify(self) -> None:
        """Raise ``DuplicateKeyError`` if the raw or game table contains duplicate game keys."""
        tables = (self.raw, self.games)
        run_concurrently(
            self._spark,
            [partial(require_unique, table.read(), [KEY]) for table in tables],
        )

    def games_per_season(self) -> DataFrame:
        """Count stored games per season."""
        return self.games.read().groupBy("season").agg(F.count("*").alias("n_games"))

    def overview(self) -> DataFrame:
        """Return each stored game with its roster size and play count."""
        play_counts = (
            self.plays.read()
            .groupBy(KEY)
            .agg(F.count("*").cast("int").alias("n_plays"))
        )
        games = (
            self.games.read().withColumn("n_players", F.size("players")).drop("players")
        )
        return games.join(play_counts, KEY, "left").fillna(0, "n_plays")

    def player_season_totals(self) -> DataFrame:
        """Aggregate games, ice times, plays, goals and assists by player and season.

        The name comes from the player's latest roster entry. Times not in minutes:seconds format
        are ignored. Players who appear in plays but not on a roster are included.
        """
        join_keys = ["season_key", "player_key"]
        exploded_players = F.explode("players").alias("id", "player")
        rosters = self.games.read().select(KEY, season_key(), exploded_players)
        roster_totals = rosters.groupBy(
            "season_key", F.col("id").alias("player_key")
        ).agg(
            F.max_by("player.full_name", KEY).alias("full_name"),
            F.count("*").alias("n_games"),
            *[
                F.sum(_parse_seconds(f"player.{field}")).alias(name)
                for name, field in ICE_SECONDS.items()
            ],
        )
        player_type = F.col("player.player_type")
        participants = self.plays.read().select(season_key(), exploded_players)
        play_totals = participants.groupBy(
            "season_key", F.concat(F.lit("ID"), "id").alias("player_key")
        ).agg(
            F.count("*").alias("n_plays"),
            F.count_if(player_type == "Scorer").alias("n_goals"),
            F.count_if(player_type == "Assist").alias("n_assists"),
        )
        totals = roster_totals.join(play_totals, join_keys, "full")
        return totals.fillna(0, ["n_games", "n_plays", "n_goals", "n_assists"])

    def _derive_missing_batches(self) -> None:
        transforms = {self.games: game_feed.to_games, self.plays: game_feed.to_plays}
        next_batch_numbers = {table: table.next_number() for table in transforms}
        for batch in self.raw.batches():
            if pending_tables := [
                table
                for table in transforms
                if batch.number >= next_batch_numbers[table]
            ]:
                parsed = checkpoint(
                    game_feed.parse_full_documents(
                        repartition_if_small(self.raw.read([batch]))
                    )
                )
                writes = [
                    partial(target.add, transforms[target](parsed), batch.number)
                    for target in pending_tables
                ]
                run_concurrently(self._spark, writes)


def run_feed_load(responses: DataFrame, folder: str) -> DataFrame:
    """Load responses, check key uniqueness, write the season report and return the overview."""
    store = GameStore(responses.sparkSession, folder)
    store.load(responses)
    write_report = partial(
        write_csv, store.games_per_season(), f"{folder}/season_report", replace=True
    )
    run_concurrently(responses.sparkSession, [store.verify, write_report])
    return store.overview().drop("load_no")


def _parse_seconds(time_col: str) -> Column:
    minutes, seconds = (
        F.regexp_extract(time_col, ICE_TIME_PATTERN, group).try_cast("long")
        for group in (1, 2)
    )
    return minutes * 60 + seconds
