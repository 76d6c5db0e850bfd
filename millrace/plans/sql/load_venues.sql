SELECT CAST(row_number() OVER (ORDER BY stadium_name, stadium_address NULLS FIRST, stadium_location NULLS FIRST,
         stadium_weather_station_code NULLS FIRST) AS BIGINT) AS stadium_id,
  stadium_name, stadium_location, stadium_address, stadium_weather_station_code,
  coalesce(CASE WHEN regexp_full_match(trim(replace(stadium_capacity, ',', '')), '[+-]?[0-9]+')
                THEN TRY_CAST(trim(replace(stadium_capacity, ',', '')) AS INTEGER) END, 0) AS stadium_capacity,
  CASE WHEN contains(stadium_surface, 'Grass,') THEN 'Grass'
       WHEN suffix(stadium_surface, 'Turf') THEN 'FieldTurf' ELSE stadium_surface END AS stadium_surface,
  stadium_type, stadium_weather_type,
  CAST(coalesce(stadium_open, 0) AS INTEGER) AS stadium_open, CAST(coalesce(stadium_close, 0) AS INTEGER) AS stadium_close,
  station, name,
  TRY_CAST(latitude AS DECIMAL(10,6)) AS latitude, TRY_CAST(longitude AS DECIMAL(10,6)) AS longitude,
  CAST(elevation AS DOUBLE) AS elevation
FROM venues
