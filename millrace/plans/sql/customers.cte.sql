load_bettors AS (
  SELECT customer_id,
    string_split(customer_name, ' ')[1] AS customer_fname,
    string_split(customer_name, ' ')[-1] AS customer_lname,
    CAST(customer_age AS SMALLINT) AS customer_age, customer_type,
    CAST(customer_since AS SMALLINT) AS customer_since, CAST(customer_income AS INTEGER) AS customer_income,
    CAST(household_size AS SMALLINT) AS household_size, mode_color
  FROM bettors
  WHERE customer_name IS NOT NULL AND customer_age IS NOT NULL AND customer_since IS NOT NULL
    AND customer_income IS NOT NULL AND household_size IS NOT NULL
)
