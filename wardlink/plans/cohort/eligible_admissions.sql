-- Admissions of adults from 2010 on.
SELECT lopnr, indatum, utdatum, sjukhus, alder, mvo, diagnos, op, kon
FROM par
WHERE alder >= 18 AND indatum >= DATE '2010-01-01' - DATE '1970-01-01'
