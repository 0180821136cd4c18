-- The category of each dead patient's cause, from the rows with the earliest date.
-- uses: death_days, first_deaths
SELECT lopnr, min(upper(regexp_extract_all(replace(ulorsak, '.', ''), '[A-Za-z0-9]+')[1][:3])) AS cause
FROM death_days JOIN first_deaths USING (lopnr, death_day) GROUP BY ALL
