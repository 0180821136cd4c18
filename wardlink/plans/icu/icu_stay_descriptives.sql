-- All variables of each stay, once per copy of its arrival assessment.
-- uses: stay_variables
SELECT stay_variables.* FROM stay_variables LEFT JOIN sir_saps3 USING (vtfid_lopnr)
