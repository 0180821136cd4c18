-- Each stay's predecessor and the stay that its course began with.
-- uses: traceable_stays
WITH RECURSIVE predecessors AS (
    SELECT stay.vtfid_lopnr, stay.avdnamn, earlier.vtfid_lopnr AS previous_stay
    FROM traceable_stays stay
    LEFT JOIN traceable_stays earlier ON earlier.lopnr = stay.lopnr AND earlier.inskrtidpunkt < stay.inskrtidpunkt
        AND earlier.utskrtidpunkt BETWEEN stay.inskrtidpunkt - 4 * 3600 AND stay.inskrtidpunkt + 3600
    QUALIFY row_number() OVER (
        PARTITION BY stay.vtfid_lopnr ORDER BY earlier.inskrtidpunkt DESC, earlier.vtfid_lopnr DESC
    ) = 1
),
chains AS (
    SELECT vtfid_lopnr, previous_stay, vtfid_lopnr AS first_stay, avdnamn AS first_unit, 0 AS n_transfers
    FROM predecessors WHERE previous_stay IS NULL
    UNION ALL
    SELECT p.vtfid_lopnr, p.previous_stay, first_stay, first_unit, n_transfers + 1
    FROM predecessors p JOIN chains ON chains.vtfid_lopnr = p.previous_stay
)
SELECT * FROM chains
