-- uses: roster
WITH RECURSIVE steps AS (
    SELECT DISTINCT * FROM (SELECT individual_id AS child, unnest([fk220, fk230]) AS parent FROM roster)
    WHERE child <> parent
), search(individual_id, reached, seen, generations) AS (
    SELECT child, list(parent), list_append(list(parent), child), 1 FROM steps GROUP BY child
    UNION ALL
    SELECT individual_id, list(DISTINCT parent), seen || list(DISTINCT parent), generations + 1
    FROM (SELECT *, unnest(reached) AS child FROM search) JOIN steps USING (child)
    WHERE NOT list_contains(seen, parent)
    GROUP BY individual_id, seen, generations
)
SELECT individual_id, unnest(reached) AS ancestor_id, generations FROM search
