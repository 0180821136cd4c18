-- The links outside group OTHER, with their group's place in the hierarchy.
-- uses: links_with_dx_groups
SELECT *, coalesce(list_position(
    ['TBI', 'ASAH', 'AIS', 'ICH', 'ABM', 'CFX', 'ENC', 'TUM', 'SEP', 'HC'], dx_group
), 11) AS dx_rank
FROM links_with_dx_groups WHERE dx_group <> 'OTHER'
