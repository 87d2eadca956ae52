-- uses: scored_cells AS scores
SELECT stay_id, bin, position, coalesce(carried, 0) AS mean, n FROM scores
