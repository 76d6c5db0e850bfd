-- uses: games
SELECT * FROM load_games
