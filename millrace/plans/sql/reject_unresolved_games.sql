-- uses: games
SELECT * FROM (
  SELECT CAST(schedule_season AS INTEGER) AS schedule_season, schedule_week, schedule_date, team_home, team_away,
    list_filter([
      CASE WHEN home_id IS NULL THEN 'team_home' END,
      CASE WHEN away_id IS NULL THEN 'team_away' END,
      CASE WHEN score_home IS NULL OR score_away IS NULL THEN 'score' END,
      CASE WHEN home_id IS NOT NULL AND away_id IS NOT NULL AND rows_with_key > 1 THEN 'key_conflict' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM flagged_games
) WHERE len(reasons) > 0
