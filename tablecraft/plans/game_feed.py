"""Schemas and transformations that turn hockey feed documents into game and play tables.

A feed response is a row with a ``fetch_id`` and a JSON ``payload``. Only the summary fields are
parsed for every response; the rest is parsed after deduplicating to one response per game.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecraft.execution import repartition_if_small
from tablecraft.functions.columns import prevent_inlining
from tablecraft.functions.nested import (
    lookup_with_fallback,
    parse_json_object,
    map_from_entries_last_wins,
)
from tablecraft.operators.keys import deduplicate_by_key
from tablecraft.operators.projection import flatten_paths

KEY = "game_pk"
FINISHED_STATE = "Final"

# Game key format: season key, 02 for the regular season, then a four-digit game number.
KEYS_PER_SEASON = 1_000_000

SUMMARY_FIELDS = """
    status: struct<detailedState: string>,
    game: struct<season: string>,
    datetime: struct<dateTime: string>,
    teams: struct<away: struct<name: string>, home: struct<name: string>>
"""
BOX_SCORE_SIDE = """struct<players: map<string, struct<stats: struct<skaterStats: struct<
    timeOnIce: string, powerPlayTimeOnIce: string, shortHandedTimeOnIce: string
>>>>>"""

GAME_DATA = f"""gameData: struct<
    {SUMMARY_FIELDS},
    players: map<string, struct<
        fullName: string, rosterStatus: string, active: boolean, currentTeam: struct<name: string>
    >>
>"""
BOX_SCORE = (
    f"boxscore: struct<teams: struct<away: {BOX_SCORE_SIDE}, home: {BOX_SCORE_SIDE}>>"
)
PLAYS = """plays: struct<allPlays: array<struct<
    result: struct<event: string, description: string>,
    about: struct<period: int, periodTime: string, goals: struct<away: int, home: int>>,
    coordinates: struct<x: double, y: double>,
    team: struct<name: string>,
    players: array<struct<player: struct<id: bigint, fullName: string>, playerType: string>>
>>>"""

SUMMARY_DOCUMENT_SCHEMA = f"struct<gamePk: bigint, gameData: struct<{SUMMARY_FIELDS}>>"
ROSTER_DOCUMENT_SCHEMA = f"struct<{GAME_DATA}, liveData: struct<{BOX_SCORE}>>"
PLAYS_DOCUMENT_SCHEMA = f"struct<liveData: struct<{PLAYS}>>"
FULL_DOCUMENT_SCHEMA = f"struct<{GAME_DATA}, liveData: struct<{BOX_SCORE}, {PLAYS}>>"

SUMMARY_PATHS = {
    "season": "gameData.game.season",
    "date_time": "gameData.datetime.dateTime",
    "away_team": "gameData.teams.away.name",
    "home_team": "gameData.teams.home.name",
}
PLAY_PATHS = {
    "event": "play.result.event",
    "description": "play.result.description",
    "period": "play.about.period",
    "period_time": "play.about.periodTime",
    "goals_away": "play.about.goals.away",
    "goals_home": "play.about.goals.home",
    "x": "play.coordinates.x",
    "y": "play.coordinates.y",
    "team": "play.team.name",
}
ICE_TIMES = {
    "time_on_ice": "timeOnIce",
    "power_play_time_on_ice": "powerPlayTimeOnIce",
    "short_handed_time_on_ice": "shortHandedTimeOnIce",
}

RAW_SCHEMA = (
    "game_pk bigint, season_key bigint, fetch_id bigint, load_no int, payload string"
)
GAME_SCHEMA = """
    game_pk bigint, fetch_id bigint, load_no int, season string, date_time string,
    away_team string, home_team string,
    players map<string, struct<
        full_name: string, roster_status: string, active: boolean, current_team_name: string,
        time_on_ice: string, power_play_time_on_ice: string, short_handed_time_on_ice: string
    >>
"""
PLAY_SCHEMA = """
    game_pk bigint, play_index int, event string, description string, period int,
    period_time string, goals_away int, goals_home int, x double, y double, team string,
    players map<string, struct<full_name: string, player_type: string>>
"""


def season_key() -> Column:
    """Extract the league and season prefix from the game key."""
    return F.expr(
        f"({KEY} - pmod({KEY}, {KEYS_PER_SEASON})) div {KEYS_PER_SEASON} AS season_key"
    )


def summarize_responses(responses: DataFrame) -> DataFrame:
    """Add ``game_pk``, ``finished`` and the summary fields to every response.

    ``game_pk`` is null unless the payload is a single valid JSON object with an integer game key.
    """
    paths = {KEY: "gamePk", "state": "gameData.status.detailedState", **SUMMARY_PATHS}
    parsed = _parse_payload(
        repartition_if_small(responses.select("fetch_id", "payload")),
        SUMMARY_DOCUMENT_SCHEMA,
    )
    summaries = flatten_paths(parsed, paths, keep=["fetch_id", "payload"])
    is_finished = F.col(KEY).isNotNull() & F.col("state").eqNullSafe(FINISHED_STATE)
    return summaries.withColumn("finished", is_finished).drop("state")


def get_first_finished_responses(responses: DataFrame, *columns: str) -> DataFrame:
    """Return the key, ``fetch_id`` and ``columns`` of each game's earliest finished response."""
    finished = summarize_responses(responses).filter("finished")
    return deduplicate_by_key(
        finished.select(KEY, "fetch_id", *columns), [KEY], ["fetch_id"]
    )


def parse_full_documents(documents: DataFrame) -> DataFrame:
    """Replace ``payload`` with its parsed fields, for reuse by ``to_games`` and ``to_plays``."""
    return _parse_payload(documents, FULL_DOCUMENT_SCHEMA).drop("payload")


def to_games(documents: DataFrame) -> DataFrame:
    """Replace ``payload`` with the game's summary fields and a roster map keyed by player key.

    The roster contains players with a non-null roster status, along with their ice times from the
    box score. If both teams list a player, the home team's entry takes precedence.
    """
    teams = F.col("liveData.boxscore.teams")

    def build_roster_entry(key: Column, player: Column) -> Column:
        box_score = lookup_with_fallback(
            key, teams["home"]["players"], teams["away"]["players"]
        )
        is_on_active_roster = (player["rosterStatus"] == "Y") & player["active"]
        return F.struct(
            player["fullName"].alias("full_name"),
            player["rosterStatus"].alias("roster_status"),
            player["active"].alias("active"),
            F.when(is_on_active_roster, player["currentTeam"]["name"]).alias(
                "current_team_name"
            ),
            *_alias_fields(box_score["stats"]["skaterStats"], ICE_TIMES),
        )

    players = map_from_entries_last_wins(F.map_entries("gameData.players"))
    roster_players = F.map_filter(
        players, lambda _, player: player["rosterStatus"].isNotNull()
    )
    games = _parse_payload(documents, ROSTER_DOCUMENT_SCHEMA)
    games = games.withColumn(
        "roster", F.transform_values(roster_players, build_roster_entry)
    )
    passthrough_cols = documents.drop("payload", "gameData", "liveData").columns
    return flatten_paths(
        games, {**SUMMARY_PATHS, "players": "roster"}, passthrough_cols
    )


def to_plays(documents: DataFrame) -> DataFrame:
    """Explode each ``payload`` into one row per play, with a participant map keyed by player ID."""

    def build_participant_entry(participant: Column) -> Column:
        details = F.struct(
            participant["player"]["fullName"].alias("full_name"),
            participant["playerType"].alias("player_type"),
        )
        return F.struct(
            participant["player"]["id"].cast("string").alias("key"),
            details.alias("value"),
        )

    plays = _parse_payload(documents, PLAYS_DOCUMENT_SCHEMA).select(
        KEY, F.posexplode("liveData.plays.allPlays").alias("play_index", "play")
    )
    plays = plays.withColumn(
        "participants",
        map_from_entries_last_wins(
            F.transform("play.players", build_participant_entry)
        ),
    )
    return flatten_paths(
        plays, {**PLAY_PATHS, "players": "participants"}, [KEY, "play_index"]
    )


def _parse_payload(df: DataFrame, schema: str) -> DataFrame:
    if "payload" not in df.columns:
        return df
    document = prevent_inlining(parse_json_object(F.col("payload"), schema))
    return df.withColumn("document", document).select(*df.columns, "document.*")


def _alias_fields(struct: Column, fields: Mapping[str, str]) -> list[Column]:
    return [struct[field].alias(name) for name, field in fields.items()]
