-- uses: customers
SELECT * FROM load_bettors
