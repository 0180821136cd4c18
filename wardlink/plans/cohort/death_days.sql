-- Every death row with its date as a day number.
-- uses: death_dates
SELECT lopnr, ulorsak, death_date - DATE '1970-01-01' AS death_day FROM death_dates
