-- uses: branches
SELECT CAST(custid AS BIGINT) AS custid, cfirst AS custfname, clast AS custlname, custphone, custemail, custstate,
  contactpref, pmtid, TIMESTAMP '2000-01-01 00:00:00' AS addedstamp
FROM new_customer_rows
