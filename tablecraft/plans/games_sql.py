"""DuckDB SQL equivalents of the hockey game queries."""

RESPONSES = """
SELECT fetch_id, fetched_at, payload, doc,
       if(json_type(doc, '$.gamePk') IN ('BIGINT', 'UBIGINT'),
          try_cast(doc ->> '$.gamePk' AS BIGINT), NULL) AS game_pk,
       game_pk IS NOT NULL
           AND (doc ->> '$.gameData.status.detailedState') IS NOT DISTINCT FROM 'Final' AS finished
FROM (SELECT *, if(json_valid(payload), payload, NULL)::JSON AS doc FROM game_feeds)
"""

DEDUPLICATED_GAMES = f"""
SELECT game_pk, fetch_id, doc, doc ->> '$.gameData.game.season' AS season,
       doc ->> '$.gameData.datetime.dateTime' AS date_time,
       doc ->> '$.gameData.teams.away.name' AS away_team,
       doc ->> '$.gameData.teams.home.name' AS home_team
FROM ({RESPONSES})
WHERE finished
QUALIFY row_number() OVER (PARTITION BY game_pk ORDER BY fetch_id) = 1
"""

LOADED_GAMES = f"""
SELECT * EXCLUDE (doc),
       list_count(doc ->> '$.gameData.players.*.rosterStatus')::INT AS n_players,
       coalesce(json_array_length(doc, '$.liveData.plays.allPlays'), 0)::INT AS n_plays
FROM ({DEDUPLICATED_GAMES})
"""

ROSTERS = f"""
WITH entries AS (
    SELECT game_pk, doc -> '$.gameData.players' AS players,
           doc -> '$.liveData.boxscore.teams' AS sides, unnest(json_keys(players)) AS player_key
    FROM ({DEDUPLICATED_GAMES})
),
players AS (
    SELECT game_pk, player_key, players -> player_key AS player,
           coalesce(sides -> 'home' -> 'players' -> player_key,
                    sides -> 'away' -> 'players' -> player_key) -> '$.stats.skaterStats' AS times
    FROM entries
)
SELECT game_pk, player_key, player ->> 'fullName' AS full_name,
       player ->> 'rosterStatus' AS roster_status, (player ->> 'active')::BOOLEAN AS active,
       if(roster_status = 'Y' AND active, player ->> '$.currentTeam.name', NULL)
           AS current_team_name,
       times ->> 'timeOnIce' AS time_on_ice,
       times ->> 'powerPlayTimeOnIce' AS power_play_time_on_ice,
       times ->> 'shortHandedTimeOnIce' AS short_handed_time_on_ice
FROM players
WHERE roster_status IS NOT NULL
"""

_PLAY_DOCUMENTS = f"""
SELECT game_pk, (generate_subscripts(plays, 1) - 1)::INT AS play_index, unnest(plays) AS play
FROM (SELECT game_pk, doc -> '$.liveData.plays.allPlays[*]' AS plays FROM ({DEDUPLICATED_GAMES}))
"""

PLAYS = f"""
SELECT game_pk, play_index, play ->> '$.result.event' AS event,
       play ->> '$.result.description' AS description, (play ->> '$.about.period')::INT AS period,
       play ->> '$.about.periodTime' AS period_time,
       (play ->> '$.about.goals.away')::INT AS goals_away,
       (play ->> '$.about.goals.home')::INT AS goals_home,
       (play ->> '$.coordinates.x')::DOUBLE AS x, (play ->> '$.coordinates.y')::DOUBLE AS y,
       play ->> '$.team.name' AS team
FROM ({_PLAY_DOCUMENTS})
"""

PLAY_PARTICIPANTS = f"""
SELECT game_pk, play_index, person ->> '$.player.id' AS player_id,
       person ->> '$.player.fullName' AS full_name, person ->> 'playerType' AS player_type
FROM (
    SELECT game_pk, play_index, generate_subscripts(people, 1) AS place, unnest(people) AS person
    FROM (SELECT game_pk, play_index, play -> '$.players[*]' AS people FROM ({_PLAY_DOCUMENTS}))
)
WHERE player_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY game_pk, play_index, player_id ORDER BY place DESC) = 1
"""

_SUM_SECONDS_TEMPLATE = """
sum(if(regexp_full_match({0}, '[0-9]{{1,4}}:[0-5][0-9]'),
       try_cast({0}[:-4] AS BIGINT) * 60 + try_cast({0}[-2:] AS BIGINT), NULL))::BIGINT
"""

PLAYER_SEASON_TOTALS = f"""
SELECT floor(game_pk / 1000000)::BIGINT AS season_key, player_key,
       arg_max_null(full_name, game_pk) FILTER (on_roster) AS full_name,
       count(*) FILTER (on_roster) AS n_games,
       {_SUM_SECONDS_TEMPLATE.format("time_on_ice")} AS ice_seconds,
       {_SUM_SECONDS_TEMPLATE.format("power_play_time_on_ice")} AS power_play_seconds,
       {_SUM_SECONDS_TEMPLATE.format("short_handed_time_on_ice")} AS short_handed_seconds,
       count(*) FILTER (NOT on_roster) AS n_plays,
       count(*) FILTER (player_type = 'Scorer') AS n_goals,
       count(*) FILTER (player_type = 'Assist') AS n_assists
FROM (
    SELECT *, true AS on_roster FROM ({ROSTERS})
    UNION ALL BY NAME
    SELECT game_pk, 'ID' || player_id AS player_key, player_type, false AS on_roster
    FROM ({PLAY_PARTICIPANTS})
)
GROUP BY season_key, player_key
"""

GAMES_PAGE = f"""
SELECT * EXCLUDE (fetch_id, doc) FROM ({DEDUPLICATED_GAMES}) ORDER BY game_pk LIMIT 8 OFFSET 5
"""

MATCHUPS = f"""
SELECT game_pk, date_time, away_team, home_team
FROM ({DEDUPLICATED_GAMES})
WHERE away_team = 'Quillmarsh Otters' AND home_team = 'Drovessa Kestrels'
"""

DUPLICATE_FINALS = f"""
SELECT game_pk, count(*) AS n_rows, count(DISTINCT fetch_id) AS n_fetches,
       count(DISTINCT payload) AS n_versions, min(fetch_id) AS first_fetch_id,
       max(fetch_id) AS last_fetch_id
FROM ({RESPONSES})
WHERE finished
GROUP BY game_pk
HAVING count(*) > 1
"""

LOAD_OUTCOMES = f"""
SELECT season, outcome, count(DISTINCT fetch_id) AS n
FROM (
    SELECT fetch_id, if(game_pk IS NULL, NULL, doc ->> '$.gameData.game.season') AS season,
           CASE WHEN game_pk IS NULL THEN 'unreadable'
                WHEN NOT finished THEN 'unfinished'
                WHEN fetch_id = min(fetch_id) OVER (PARTITION BY game_pk, finished) THEN 'stored'
                ELSE 'repeat' END AS outcome
    FROM ({RESPONSES})
)
GROUP BY ALL
"""

KEY_MANIFEST = f"""
WITH seen AS (
    SELECT game_pk, bool_or(finished) AS finished
    FROM ({RESPONSES}) WHERE game_pk IS NOT NULL GROUP BY game_pk
),
candidates AS (
    SELECT season_key, unnest(range(1500)) AS game_number
    FROM (SELECT DISTINCT floor(game_pk / 1000000)::BIGINT AS season_key FROM seen)
)
SELECT season_key * 1000000 + 20000 + game_number AS game_pk, season_key,
       game_number::INT AS game_number, seen.game_pk IS NOT NULL AS landed,
       coalesce(finished, false) AS finished
FROM candidates LEFT JOIN seen ON seen.game_pk = season_key * 1000000 + 20000 + game_number
"""
