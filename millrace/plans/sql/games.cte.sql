raw_games AS (
  SELECT DISTINCT * FROM spread_scores WHERE schedule_season >= 2015
),
team_ids AS (
  SELECT team_name, min(team_id) AS tid FROM franchises GROUP BY team_name
),
resolved_games AS (
  SELECT r.*, h.tid AS home_id, a.tid AS away_id,
    CAST(r.schedule_season AS VARCHAR)
      || CASE
           WHEN r.schedule_week IN ('Wildcard', 'Division', 'Conference', 'Superbowl') THEN
             CAST((CASE r.schedule_week WHEN 'Wildcard' THEN 18 WHEN 'Division' THEN 19
                   WHEN 'Conference' THEN 20 ELSE 21 END)
                  + (CASE WHEN r.schedule_season > 2020 THEN 1 ELSE 0 END) AS VARCHAR)
           WHEN length(r.schedule_week) = 1 THEN '0' || r.schedule_week
           ELSE r.schedule_week END
      || '-' || h.tid || '-' || a.tid AS raw_key
  FROM raw_games r
  LEFT JOIN team_ids h ON r.team_home = h.team_name
  LEFT JOIN team_ids a ON r.team_away = a.team_name
),
keyed_games AS (
  SELECT *,
    CASE WHEN raw_key LIKE '%2023%' THEN replace(replace(raw_key, 'LVR', 'LV'), 'JAX', 'JAC') ELSE raw_key END AS gkey
  FROM resolved_games
),
flagged_games AS (
  SELECT *,
    count(*) FILTER (WHERE home_id IS NOT NULL AND away_id IS NOT NULL) OVER (PARTITION BY gkey) AS rows_with_key
  FROM keyed_games
),
load_games AS (
  SELECT
    gkey AS game_id,
    CAST(try_strptime(schedule_date, '%m/%d/%Y') AS DATE) AS schedule_date,
    CAST(schedule_season AS INTEGER) AS schedule_season,
    schedule_week,
    CASE WHEN schedule_playoff THEN 'True' WHEN NOT schedule_playoff THEN 'False' END AS schedule_playoff,
    team_home,
    CAST(score_home AS SMALLINT) AS score_home,
    CAST(score_away AS SMALLINT) AS score_away,
    team_away,
    team_favorite_id,
    TRY_CAST(spread_favorite AS DECIMAL(3,1)) AS spread_favorite,
    TRY_CAST(over_under_line AS DECIMAL(4,1)) AS over_under_line,
    stadium,
    CASE WHEN stadium_neutral THEN 'True' WHEN NOT stadium_neutral THEN 'False' END AS stadium_neutral,
    CASE WHEN score_home + score_away > over_under_line THEN 'over'
         WHEN score_home + score_away < over_under_line THEN 'under' ELSE 'push' END AS winner_ou,
    CASE WHEN score_home > score_away THEN 'home' WHEN score_home < score_away THEN 'away' ELSE 'push' END AS winner_line,
    TRY_CAST(weather_temperature AS DECIMAL(4,1)) AS weather_temperature,
    coalesce(TRY_CAST(trunc(weather_wind_mph) AS SMALLINT), 0) AS weather_wind_mph,
    coalesce(CASE WHEN regexp_full_match(trim(weather_humidity), '[+-]?[0-9]+')
                  THEN TRY_CAST(trim(weather_humidity) AS SMALLINT) END, 0) AS weather_humidity,
    weather_detail
  FROM flagged_games
  WHERE home_id IS NOT NULL AND away_id IS NOT NULL
    AND score_home IS NOT NULL AND score_away IS NOT NULL AND rows_with_key = 1
)
