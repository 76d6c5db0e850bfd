-- uses: games, bets
SELECT * FROM load_bets
