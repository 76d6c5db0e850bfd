SELECT CAST(row_number() OVER (ORDER BY team_name, team_name_short, team_id, team_id_pfr, team_division,
                                team_division_pre2002, team_conference, team_conference_pre2002) AS BIGINT) AS team_ticker,
  CAST(NULL AS INTEGER) AS stadium_id, team_name, team_name_short, team_id, team_id_pfr, team_division,
  team_division_pre2002, team_conference, team_conference_pre2002,
  list_filter([
    CASE WHEN team_conference IS NULL OR team_conference NOT IN ('AFC', 'NFC') THEN 'team_conference' END,
    CASE WHEN team_division IS NULL OR team_division NOT IN ('AFC East', 'AFC West', 'AFC North', 'AFC South',
         'NFC East', 'NFC West', 'NFC North', 'NFC South') THEN 'team_division' END
  ], lambda x: x IS NOT NULL) AS warnings
FROM franchises
