-- Frequent sets of two to four diagnosis categories, each grown from its frequent beginning.
WITH items AS (
    SELECT DISTINCT basket, upper(unnest(regexp_extract_all(replace(diagnos, '.', ''), '[A-Za-z0-9]+'))[:3]) AS item
    FROM (SELECT row_number() OVER () AS basket, diagnos FROM par)
),
singles AS (
    SELECT *, (SELECT count(DISTINCT basket) FROM items) AS total, count(*) OVER (PARTITION BY item) AS n
    FROM items QUALIFY n >= 10 AND n * 1000 >= total
),
pairs AS (
    SELECT basket, s.item, s.total, p.item || ' ' || s.item AS name, p.n / s.total * s.n / s.total AS chance
    FROM singles p JOIN singles s USING (basket) WHERE s.item > p.item
    QUALIFY count(*) OVER (PARTITION BY p.item, s.item) >= greatest(10, s.total / 1000)
),
triples AS (
    SELECT basket, s.item, s.total, p.name || ' ' || s.item AS name, p.chance * s.n / s.total AS chance
    FROM pairs p JOIN singles s USING (basket) WHERE s.item > p.item
    QUALIFY count(*) OVER (PARTITION BY p.name, s.item) >= greatest(10, s.total / 1000)
),
quadruples AS (
    SELECT basket, s.item, s.total, p.name || ' ' || s.item AS name, p.chance * s.n / s.total AS chance
    FROM triples p JOIN singles s USING (basket) WHERE s.item > p.item
    QUALIFY count(*) OVER (PARTITION BY p.name, s.item) >= greatest(10, s.total / 1000)
)
SELECT name AS item_set, len(string_split(name, ' '))::INTEGER AS set_size, count(*) AS n_baskets,
    count(*) / min(total) / min(chance) AS lift
FROM (FROM pairs UNION ALL FROM triples UNION ALL FROM quadruples) GROUP BY name
